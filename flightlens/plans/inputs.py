"""Shared inputs of the jobs, derived from the raw tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.operators import dimensions, enrich, staging, timeseries
from flightlens.sources import tables


def airlines(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.clean_airlines(tables.airline_lookup(spark, root))


def airports(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.clean_airports(tables.read_table(spark, root, "airport_registry"))


def staged_flights(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_flights(tables.flight_records(spark, root), airlines(spark, root))


def staged_weather(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_weather(tables.airport_weather(spark, root))


def weather_by_time(spark: SparkSession, root: str) -> DataFrame:
    """One weather series per airport over all feeds, with shifts by clock time."""
    return timeseries.shifts_by_time(staging.weather_series(tables.airport_weather(spark, root)))


def airport_zones(spark: SparkSession, root: str) -> DataFrame:
    return tables.read_table(spark, root, "airport_zones")


def matched_flights(spark: SparkSession, root: str) -> DataFrame:
    return enrich.weather_matched_flights(staged_flights(spark, root), staged_weather(spark, root))


def dashboard(spark: SparkSession, root: str) -> DataFrame:
    return enrich.build_dashboard(staged_flights(spark, root), staged_weather(spark, root))


def nearest_stations(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    stations = tables.read_table(spark, root, "weather_stations")
    return dimensions.nearest_stations(airports(spark, root), stations, k=k)


def stand_in_prediction(dashboard_rows: DataFrame) -> DataFrame:
    """Label and a fixed rule-based prediction (evening departures predicted late)."""
    return dashboard_rows.select(
        F.col("DepartureDelayed").cast("int").alias("label"),
        (F.col("ScheduledDepartureHour") >= 17).cast("int").alias("prediction"),
        (F.col("ScheduledDepartureHour") / 23.0).alias("score"))
