"""Flight record jobs: staging, validation and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import staging
from flightlens.plans import inputs
from flightlens.sources import tables


def stage_flights(spark: SparkSession, root: str) -> DataFrame:
    return inputs.staged_flights(spark, root)


def flight_record_checks(spark: SparkSession, root: str) -> DataFrame:
    return staging.flight_record_checks(tables.flight_records(spark, root), inputs.airlines(spark, root))


def duplicate_flight_rows(spark: SparkSession, root: str) -> DataFrame:
    return staging.duplicate_flight_rows(tables.flight_records(spark, root))
