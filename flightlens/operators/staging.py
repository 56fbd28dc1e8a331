"""Staging: raw flight records and weather feeds into typed, renamed, cleaned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.calendar import is_holiday
from flightlens.functions.clock import hhmm_to_timestamp, in_period, period_of
from flightlens.functions.weather_codes import condition_of, extreme_of
from flightlens.session import stored
from flightlens.sources.tables import FLIGHT_RECORD_TYPES

# Carriers kept in the staged flights.
ACCEPTED_CARRIERS: list[str] = [
    "9E", "AA", "AS", "B6", "DL", "F9", "G4", "HA", "MQ", "NK", "OH", "OO", "UA", "WN", "YX",
]

# Raw flight column -> staged name, in staged order.  Cause columns come last.
FLIGHT_RENAMES: list[tuple[str, str]] = [
    ("Year", "Year"), ("Quarter", "Quarter"), ("Month", "Month"), ("DayofMonth", "DayOfMonth"),
    ("DayOfWeek", "DayOfWeek"), ("FlightDate", "FlightDate"),
    ("IATA_CODE_Reporting_Airline", "IATACode"),
    ("Origin", "OriginAirport"), ("OriginCityName", "OriginCity"), ("OriginState", "OriginState"),
    ("Dest", "DestinationAirport"), ("DestCityName", "DestinationCity"),
    ("DestState", "DestinationState"),
    ("CRSDepTime", "ScheduledDepartureTime"), ("DepTime", "ActualDepartureTime"),
    ("DepDelayMinutes", "DepartureDelayMinutes"), ("DepDel15", "DepartureDelayed"),
    ("TaxiOut", "TaxiOutTime"), ("TaxiIn", "TaxiInTime"),
    ("CRSArrTime", "ScheduledArrivalTime"), ("ArrTime", "ActualArrivalTime"),
    ("ArrDelayMinutes", "ArrivalDelayMinutes"), ("ArrDel15", "ArrivalDelayed"),
    ("CRSElapsedTime", "ScheduledElapsedTime"), ("ActualElapsedTime", "ActualElapsedTime"),
    ("AirTime", "AirTime"), ("Cancelled", "Cancelled"),
]
CAUSE_RENAMES: list[tuple[str, str]] = [
    ("CarrierDelay", "CarrierDelayMinutes"), ("WeatherDelay", "WeatherDelayMinutes"),
    ("NASDelay", "NASDelayMinutes"), ("SecurityDelay", "SecurityDelayMinutes"),
    ("LateAircraftDelay", "LateAircraftDelayMinutes"),
]
FLAG_COLUMNS = ["DepartureDelayed", "ArrivalDelayed", "Cancelled"]

# The 27 raw columns that must be present for a flight to be staged.
REQUIRED_RAW: list[str] = [raw for raw, _ in FLIGHT_RENAMES]

STAGED_FLIGHT_COLUMNS: list[str] = (
    [staged for _, staged in FLIGHT_RENAMES[:7]] + ["AirlineName"]
    + [staged for _, staged in FLIGHT_RENAMES[7:]]
    + [staged for _, staged in CAUSE_RENAMES]
    + ["Holiday", "ScheduledDepartureTimestamp", "ActualDepartureTimestamp",
       "ScheduledArrivalTimestamp", "ActualArrivalTimestamp", "file_period"]
)

# Staged weather measures: raw name, staged name, fill default.
WEATHER_FILL: list[tuple[str, str, float]] = [
    ("temp", "Temperature", 15.2),
    ("dwpt", "DewPoint", 8.0),
    ("rhum", "Humidity", 67.2),
    ("prcp", "Precipitation", 0.2),
    ("wspd", "WindSpeed", 12.8),
    ("pres", "Pressure", 1014.8),
    ("coco", "WeatherCode", 1.0),
]
MEASURES: list[str] = [staged for _, staged, _ in WEATHER_FILL[:6]]
STAGED_WEATHER_COLUMNS: list[str] = (
    ["feed_period", "Airport", "Timestamp"] + [s for _, s, _ in WEATHER_FILL]
    + ["WeatherCondition", "ExtremeWeather"])


def accepted_airlines(airlines: DataFrame, carriers: list[str] = ACCEPTED_CARRIERS) -> DataFrame:
    """The airline dimension restricted to the accepted carriers.

    The dimension has one row per code, so this table holds at most ``len(carriers)`` rows
    and is safe to broadcast whatever the size of the lookup file.
    """
    return airlines.filter(F.col("Code").isin(carriers)).select(
        F.col("Code").alias("_code"), F.col("Description").alias("AirlineName"))


def stage_flights(raw: DataFrame, airlines: DataFrame,
                  carriers: list[str] = ACCEPTED_CARRIERS,
                  required: list[str] = REQUIRED_RAW) -> DataFrame:
    """Clean, type and rename raw flight records into the staged flights table.

    Keeps rows of the accepted carriers that have a dimension row and no null among the
    required raw columns (cause columns may be null).  Flags become booleans, the holiday
    flag and the four wall-clock timestamps are added; arrivals keep the flight date.
    All filters sit below the broadcast join, so they reach the Parquet scan.
    """
    keep = F.col("IATA_CODE_Reporting_Airline").isin(carriers)
    for c in required:
        keep = keep & F.col(c).isNotNull()
    kept = raw.filter(keep)
    joined = kept.join(F.broadcast(accepted_airlines(airlines, carriers)),
                       F.col("IATA_CODE_Reporting_Airline") == F.col("_code"), "inner")
    cols: dict[str, Column] = {}
    for rawname, staged in FLIGHT_RENAMES + CAUSE_RENAMES:
        c = F.col(rawname)
        cols[staged] = (c != 0) if staged in FLAG_COLUMNS else c
    cols["AirlineName"] = F.col("AirlineName")
    date = F.col("FlightDate")
    cols["Holiday"] = is_holiday(date)
    cols["ScheduledDepartureTimestamp"] = hhmm_to_timestamp(date, F.col("CRSDepTime"))
    cols["ActualDepartureTimestamp"] = hhmm_to_timestamp(date, F.col("DepTime"))
    cols["ScheduledArrivalTimestamp"] = hhmm_to_timestamp(date, F.col("CRSArrTime"))
    cols["ActualArrivalTimestamp"] = hhmm_to_timestamp(date, F.col("ArrTime"))
    cols["file_period"] = F.col("file_period")
    return joined.select(*[cols[n].alias(n) for n in STAGED_FLIGHT_COLUMNS])


#: Most record hashes (8 bytes each) that are broadcast to find repeated rows.
BROADCAST_RECORDS = 5_000_000


def repeated_records(raw: DataFrame, columns: list[str], most: int) -> DataFrame | None:
    """Hashes (``_record``) that several rows have over ``columns``, for a broadcast; None if over ``most``."""
    repeated = stored(raw.groupBy(F.xxhash64(*columns).alias("_record")).agg(F.count("*").alias("_n"))
                      .filter(F.col("_n") > 1).select("_record"), "repeated-records")
    return F.broadcast(repeated) if repeated.count() <= most else None


def corrected_records(raw: DataFrame, broadcast_records: int = BROADCAST_RECORDS) -> DataFrame:
    """Raw flight records counted once each, in the month they flew.

    Rows equal in every column but ``file_period`` are one record, whichever files brought them.
    Only rows whose hash repeats are compared, unless more than ``broadcast_records`` hashes do.
    """
    own = [c for c in raw.columns if c != "file_period"]
    repeated = repeated_records(raw, own, broadcast_records)
    if repeated is None:
        records = raw.select(*own).distinct()
    else:
        hashed = raw.select(*own, F.xxhash64(*own).alias("_record"))
        records = (hashed.join(repeated, "_record", "left_anti").select(*own)
                   .unionByName(hashed.join(repeated, "_record", "left_semi").select(*own).distinct()))
    return records.select(*own, period_of(F.col("FlightDate")).alias("file_period"))


def changed_months(raw: DataFrame) -> DataFrame:
    """Flight months (``month``, yyyymm) that late or repeated records change.

    Records are compared by a hash; a collision would only name a month too many.
    """
    own = [c for c in raw.columns if c != "file_period"]
    month = period_of(F.col("FlightDate"))
    return (raw.select(month.alias("month"), (month != F.col("file_period")).alias("late"),
                       F.xxhash64(*own).alias("record"))
            .groupBy("month", "record").agg(F.max("late").alias("late"), F.count("*").alias("n"))
            .where("late OR n > 1").select("month").distinct())


def _valid_clock(c: Column) -> Column:
    return (c >= 1) & (c <= 2400) & ((c % 100) < 60)


def flight_record_checks(raw: DataFrame, airlines: DataFrame,
                         carriers: list[str] = ACCEPTED_CARRIERS) -> DataFrame:
    """Raw flight rows that fail a check, each with the first failed check as ``reason``.

    Checks in order: missing_required, bad_clock, date_mismatch, late_row,
    unlisted_carrier, unknown_carrier.  The dimension lookup is a left join against the
    accepted-carrier slice of the airline table, which is bounded by the carrier list.
    """
    dims = accepted_airlines(airlines, carriers).select("_code", F.lit(True).alias("_known"))
    d = F.col("FlightDate")
    missing = F.lit(False)
    for c in REQUIRED_RAW:
        missing = missing | F.col(c).isNull()
    bad_clock = ~(_valid_clock(F.col("CRSDepTime")) & _valid_clock(F.col("DepTime"))
                  & _valid_clock(F.col("CRSArrTime")) & _valid_clock(F.col("ArrTime")))
    date_mismatch = ((F.col("Year") != F.year(d)) | (F.col("Quarter") != F.quarter(d))
                     | (F.col("Month") != F.month(d)) | (F.col("DayofMonth") != F.dayofmonth(d))
                     | (F.col("DayOfWeek") != F.weekday(d) + 1))
    late = period_of(d) != F.col("file_period")
    unlisted = ~F.col("IATA_CODE_Reporting_Airline").isin(carriers)
    unknown = F.col("_known").isNull()
    reason = (F.when(missing, "missing_required")
              .when(F.coalesce(bad_clock, F.lit(True)), "bad_clock")
              .when(F.coalesce(date_mismatch, F.lit(True)), "date_mismatch")
              .when(F.coalesce(late, F.lit(True)), "late_row")
              .when(unlisted, "unlisted_carrier")
              .when(unknown, "unknown_carrier"))
    raw_cols = [n for n, _ in FLIGHT_RECORD_TYPES]
    joined = raw.join(F.broadcast(dims), F.col("IATA_CODE_Reporting_Airline") == F.col("_code"), "left")
    return (joined.select(*raw_cols, reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def duplicate_flight_rows(raw: DataFrame, broadcast_records: int = BROADCAST_RECORDS) -> DataFrame:
    """Distinct raw rows delivered more than once, with their number of copies.

    Hashes of the rows are counted first, so that only rows whose hash repeats are shuffled with all
    their columns.  The rows themselves are then grouped, so equal hashes of different rows do no
    harm.  With more than ``broadcast_records`` repeated hashes, all rows are grouped.
    """
    cols = [n for n, _ in FLIGHT_RECORD_TYPES]
    repeated = repeated_records(raw, cols, broadcast_records)
    if repeated is not None:
        raw = raw.withColumn("_record", F.xxhash64(*cols)).join(repeated, "_record", "left_semi")
    return (raw.groupBy(*cols).agg(F.count("*").alias("copies"))
            .filter(F.col("copies") > 1))


def decode_weather(weather: DataFrame, code_col: str = "coco") -> DataFrame:
    """Condition name and extreme flag for each distinct non-null code of a feed."""
    codes = weather.select(F.col(code_col).cast("double").alias("coco")).filter(
        F.col("coco").isNotNull()).distinct()
    return codes.select("coco", condition_of(F.col("coco")).alias("WeatherCondition"),
                        extreme_of(F.col("coco")).alias("ExtremeWeather"))


def merge_repeated_hours(weather: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Collapse rows repeating a key into one; each measure takes its largest non-null value."""
    return weather.groupBy(*keys).agg(*[F.max(m).alias(m) for m in measures])


def forward_fill(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """Replace each null by the latest earlier non-null value of the same key, no age limit."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.select(*[F.last(c, ignorenulls=True).over(w).alias(c) if c in cols else F.col(c)
                       for c in df.columns])


def stage_weather(feed: DataFrame) -> DataFrame:
    """Gap-fill and decode hourly airport weather feeds, each feed month on its own.

    Repeated (feed, airport, hour) rows merge into one, nulls take the latest earlier
    value of the same airport and feed, remaining nulls take fixed defaults, and the
    filled code is decoded.  The feed is hash-partitioned once by (feed, airport): the
    merge and the fill window both reuse that partitioning, so only one shuffle runs.
    """
    raw = [r for r, _, _ in WEATHER_FILL]
    keys = ["feed_period", "IATA_code"]
    merged = merge_repeated_hours(feed.repartition(*keys), keys + ["time"], raw)
    filled = forward_fill(merged, keys, "time", raw)
    return decoded(filled.withColumn("feed_period", F.col("feed_period").cast("int")), ["feed_period"])


def weather_series(feed: DataFrame) -> DataFrame:
    """One gap-filled and decoded series per airport, whichever feeds brought its hours.

    Merged, filled and decoded as in :func:`stage_weather`, but across month ends.  An airport has
    one row per hour, so its series grows with the years alone.
    """
    raw = [r for r, _, _ in WEATHER_FILL]
    merged = merge_repeated_hours(feed.repartition("IATA_code"), ["IATA_code", "time"], raw)
    return decoded(forward_fill(merged, ["IATA_code"], "time", raw), [])


def decoded(filled: DataFrame, keep: list[str]) -> DataFrame:
    """Staged names and defaults of filled measures, and the condition that the code stands for."""
    out = [*keep, F.col("IATA_code").alias("Airport"), F.col("time").alias("Timestamp")]
    out += [F.coalesce(F.col(r), F.lit(d)).alias(s) for r, s, d in WEATHER_FILL]
    staged = filled.select(*out)
    return staged.select("*", condition_of(F.col("WeatherCode")).alias("WeatherCondition"),
                         extreme_of(F.col("WeatherCode")).alias("ExtremeWeather"))
