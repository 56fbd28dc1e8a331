"""Weather jobs: staging, decoding, series features and feed quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.functions.clock import period_of
from flightlens.operators import archive, dimensions, quality, staging, timeseries
from flightlens.operators.staging import MEASURES
from flightlens.plans import inputs
from flightlens.session import scratch_path
from flightlens.sources import sinks, tables


def stage_weather(spark: SparkSession, root: str) -> DataFrame:
    """Gap-filled, decoded hourly weather per airport and feed month."""
    return inputs.staged_weather(spark, root)


def decode_weather(spark: SparkSession, root: str) -> DataFrame:
    return staging.decode_weather(tables.airport_weather(spark, root))


def weather_shift_features(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.shift_features(timeseries.month_rows(inputs.staged_weather(spark, root)), n=2)


def wide_shift_features(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.shift_features(timeseries.month_rows(inputs.staged_weather(spark, root)), n=3)


def weather_shifts_by_time(spark: SparkSession, root: str) -> DataFrame:
    """Weather of the hours before and after each airport hour, across missing hours and month ends."""
    return inputs.weather_by_time(spark, root)


def rolling_weather_stats(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.rolling_stats(timeseries.month_rows(inputs.staged_weather(spark, root)))


def weather_extreme_features(spark: SparkSession, root: str) -> DataFrame:
    in_month = timeseries.month_rows(inputs.staged_weather(spark, root))
    shifted = timeseries.shift_features(
        in_month, n=2, keep=["feed_period", "Airport", "Timestamp", *MEASURES])
    return timeseries.extreme_features(shifted)


def weather_hour_repeats(spark: SparkSession, root: str) -> DataFrame:
    return quality.weather_hour_repeats(tables.airport_weather(spark, root))


def feed_overlap_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.feed_overlap_check(tables.airport_weather(spark, root))


def weather_gap_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.weather_gap_report(tables.airport_weather(spark, root))


def station_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.station_month_coverage(tables.read_table(spark, root, "weather_stations"),
                                             tables.station_hourly(spark, root))


def write_repaired_archive(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the weather of every airport and hour at ``path``, partitioned by month, and return it."""
    rows = archive.repair_weather(tables.airport_weather(spark, root), inputs.airports(spark, root),
                                  inputs.nearest_stations(spark, root), tables.station_hourly(spark, root))
    months = rows.withColumn("month", period_of(F.col("Timestamp"))).checkpoint()
    sinks.write_clustered(months, path, "month", ["Airport", "Timestamp"])
    # An archive without rows has no files to take a schema from.
    return spark.read.schema(months.schema).parquet(path).select(*rows.columns)


def repair_weather_archive(spark: SparkSession, root: str) -> DataFrame:
    """The weather archive without holes, in a new table."""
    return write_repaired_archive(spark, root, scratch_path(spark, "weather-archive"))
