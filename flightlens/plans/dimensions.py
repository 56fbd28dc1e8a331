"""Dimension jobs: airlines, airports, nearest stations and per-airport observations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import dimensions
from flightlens.plans import inputs
from flightlens.sources import tables


def clean_airlines(spark: SparkSession, root: str) -> DataFrame:
    return inputs.airlines(spark, root)


def clean_airports(spark: SparkSession, root: str) -> DataFrame:
    return inputs.airports(spark, root)


def parse_airport_registry(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.parse_airport_registry(tables.read_table(spark, root, "airport_registry"))


def nearest_stations(spark: SparkSession, root: str) -> DataFrame:
    return inputs.nearest_stations(spark, root)


def airport_positions(spark: SparkSession, root: str) -> DataFrame:
    """Real airport positions, and the airports whose weather came from the wrong station."""
    return dimensions.airport_positions(tables.read_table(spark, root, "airport_registry"),
                                        tables.read_table(spark, root, "weather_stations"))


def airport_observations(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.airport_observations(inputs.nearest_stations(spark, root),
                                           tables.station_hourly(spark, root))


def station_fallback_report(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.station_fallback_report(inputs.airports(spark, root),
                                              inputs.nearest_stations(spark, root),
                                              tables.station_hourly(spark, root))
