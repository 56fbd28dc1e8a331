"""Declared schemas of the raw inputs and readers that bind columns by name.

Raw monthly files arrive as CSV with a header or as Parquet.  Columns are always bound by
their header name and cast to the declared type, so a file with extra or reordered
columns reads the same, and a month never changes a column's type by inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Raw on-time flight record columns and their declared types, in file order.
FLIGHT_RECORD_TYPES: list[tuple[str, str]] = [
    ("Year", "int"), ("Quarter", "int"), ("Month", "int"), ("DayofMonth", "int"),
    ("DayOfWeek", "int"), ("FlightDate", "date"), ("IATA_CODE_Reporting_Airline", "string"),
    ("Tail_Number", "string"), ("Flight_Number_Reporting_Airline", "int"), ("Origin", "string"),
    ("OriginCityName", "string"), ("OriginState", "string"), ("Dest", "string"),
    ("DestCityName", "string"), ("DestState", "string"), ("CRSDepTime", "int"), ("DepTime", "int"),
    ("DepDelayMinutes", "double"), ("DepDel15", "double"), ("TaxiOut", "double"),
    ("TaxiIn", "double"), ("CRSArrTime", "int"), ("ArrTime", "int"), ("ArrDelayMinutes", "double"),
    ("ArrDel15", "double"), ("Cancelled", "double"), ("CancellationCode", "string"),
    ("Diverted", "double"), ("CRSElapsedTime", "double"), ("ActualElapsedTime", "double"),
    ("AirTime", "double"), ("Distance", "double"), ("CarrierDelay", "double"),
    ("WeatherDelay", "double"), ("NASDelay", "double"), ("SecurityDelay", "double"),
    ("LateAircraftDelay", "double"), ("file_period", "int"),
]

# The eleven hourly weather measures, as the station and airport feeds name them.
WEATHER_MEASURES: list[str] = [
    "temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "coco",
]

AIRPORT_WEATHER_TYPES: list[tuple[str, str]] = (
    [("IATA_code", "string"), ("time", "timestamp_ntz")]
    + [(m, "double") for m in WEATHER_MEASURES]
    + [("feed_period", "int")]
)

STATION_HOURLY_TYPES: list[tuple[str, str]] = (
    [("station", "string"), ("time", "timestamp_ntz")] + [(m, "double") for m in WEATHER_MEASURES]
)

AIRLINE_LOOKUP_TYPES = [("line_no", "long"), ("Code", "string"), ("Description", "string")]


def ddl(types: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in types)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def bind_by_name(df: DataFrame, types: list[tuple[str, str]]) -> DataFrame:
    """Select the declared columns by name (case-insensitive) and cast to the declared types.

    Text such as ``1.00`` is read through double before an integer type, because a direct
    cast of that text to int fails; text that is no number becomes null.  A declared
    column missing from the input becomes a null column.
    """
    actual = dict(df.dtypes)
    lower = {c.lower(): c for c in df.columns}
    exprs: list[str] = []
    for name, typ in types:
        src = lower.get(name.lower())
        if src is None:
            exprs.append(f"CAST(NULL AS {typ}) AS `{name}`")
        elif actual[src] == "string" and typ in ("int", "long", "bigint"):
            exprs.append(f"TRY_CAST(TRY_CAST(`{src}` AS DOUBLE) AS {typ}) AS `{name}`")
        elif actual[src] == "string" and typ != "string":
            exprs.append(f"TRY_CAST(`{src}` AS {typ}) AS `{name}`")
        elif actual[src] == typ or (typ == "long" and actual[src] == "bigint"):
            exprs.append(f"`{src}` AS `{name}`")
        else:
            exprs.append(f"CAST(`{src}` AS {typ}) AS `{name}`")
    return df.selectExpr(*exprs)


def read_csv(spark: SparkSession, path: str, types: list[tuple[str, str]]) -> DataFrame:
    """Read CSV files with a header as text and bind the declared columns by name."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return bind_by_name(raw, types)


def flight_records(spark: SparkSession, root: str) -> DataFrame:
    return bind_by_name(read_table(spark, root, "flight_records"), FLIGHT_RECORD_TYPES)


def airport_weather(spark: SparkSession, root: str) -> DataFrame:
    return bind_by_name(read_table(spark, root, "airport_weather"), AIRPORT_WEATHER_TYPES)


def station_hourly(spark: SparkSession, root: str) -> DataFrame:
    return bind_by_name(read_table(spark, root, "station_hourly"), STATION_HOURLY_TYPES)


def airline_lookup(spark: SparkSession, root: str) -> DataFrame:
    return bind_by_name(read_table(spark, root, "airline_lookup"), AIRLINE_LOOKUP_TYPES)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every period of a partitioned table, with partition discovery (e.g. ``file_period=...``)."""
    return spark.read.option("mergeSchema", "false").parquet(path)


def register_views(spark: SparkSession, root: str, names: list[str]) -> None:
    """Expose raw tables as temporary SQL views under their own names."""
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
