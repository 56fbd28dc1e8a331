"""Streaming jobs run over the raw tables of a folder until the stream is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import staging
from flightlens.plans import inputs
from flightlens.session import scratch_path
from flightlens.streaming import jobs

#: A stored table waits as one backlog, which a few large batches drain.
BACKLOG_FILES = 1000


def _table(root: str, name: str) -> str:
    """Pattern that matches just this raw table, be it one file or a folder of part files.

    As a plain path, a stream takes folders only.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def stream_stage_flights(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-flights")
    q = jobs.stage_flights_stream(spark, _table(root, "flight_records"), inputs.airlines(spark, root),
                                  f"{base}/staged", f"{base}/checkpoint", files_per_batch=BACKLOG_FILES)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/staged").select(*staging.STAGED_FLIGHT_COLUMNS)


def stream_month_totals(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-totals")
    q = jobs.month_totals_stream(spark, _table(root, "flight_records"), inputs.airlines(spark, root),
                                 f"{base}/totals", f"{base}/checkpoint", files_per_batch=BACKLOG_FILES)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/totals")


def stream_stage_weather(spark: SparkSession, root: str) -> DataFrame:
    base = scratch_path(spark, "stream-weather")
    q = jobs.stage_weather_stream(spark, _table(root, "airport_weather"), f"{base}/landing", f"{base}/staged",
                                  f"{base}/checkpoint", files_per_batch=BACKLOG_FILES)
    q.awaitTermination()
    return spark.read.parquet(f"{base}/staged").select(*staging.STAGED_WEATHER_COLUMNS)
