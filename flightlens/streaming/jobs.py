"""Streaming staging and running totals, each restartable from its checkpoint.

* Flights: a file stream staged row by row into a Parquet file sink.  The sink's commit
  log makes every micro-batch land exactly once, so a restart neither loses nor doubles
  a row, and repeated source rows stay repeated.
* Month totals: a stateful aggregation by flight month without a watermark, so records
  that arrive in a later month's file still update their own month.
* Weather: forward fill needs a feed's earlier hours, which may arrive later or out of
  order.  Each micro-batch is landed under its batch id (a replay overwrites the same
  folder), partitioned by feed, and the feeds it touches are restaged from all that has
  landed of them; the staged partitions of those feeds are replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightlens.operators import staging
from flightlens.sources import sinks
from flightlens.sources.tables import (
    AIRPORT_WEATHER_TYPES, FLIGHT_RECORD_TYPES, bind_by_name, ddl)


def file_stream(spark: SparkSession, folder: str, types: list[tuple[str, str]], glob: str = "*.parquet",
                files_per_batch: int = 1) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, bound by name to declared types.

    ``folder`` may be a pattern.  A large backlog is read faster with more
    ``files_per_batch``, since every micro-batch has a fixed cost.
    """
    raw = (spark.readStream.schema(ddl(types)).option("pathGlobFilter", glob)
           .option("maxFilesPerTrigger", files_per_batch).parquet(folder))
    return bind_by_name(raw, types)


def stage_flights_stream(spark: SparkSession, folder: str, airlines: DataFrame, out_path: str,
                         checkpoint: str, glob: str = "*.parquet", available_now: bool = True,
                         files_per_batch: int = 1) -> StreamingQuery:
    """Stage flight files as they arrive; appends to the staged table by file period."""
    staged = staging.stage_flights(file_stream(spark, folder, FLIGHT_RECORD_TYPES, glob, files_per_batch), airlines)
    writer = (staged.writeStream.format("parquet").option("checkpointLocation", checkpoint)
              .option("path", out_path).partitionBy("file_period").outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def month_totals_stream(spark: SparkSession, folder: str, airlines: DataFrame, out_path: str,
                        checkpoint: str, glob: str = "*.parquet", available_now: bool = True,
                        files_per_batch: int = 1) -> StreamingQuery:
    """Running flights, delayed flights and delay minutes per flight month.

    The complete result is rewritten after every micro-batch; the aggregation state lives
    in the checkpoint, so a restart continues the totals.
    """
    staged = staging.stage_flights(file_stream(spark, folder, FLIGHT_RECORD_TYPES, glob, files_per_batch), airlines)
    totals = (staged.groupBy(F.year("FlightDate").cast("int").alias("Year"),
                             F.month("FlightDate").cast("int").alias("Month"))
              .agg(F.count("*").alias("flights"), F.count_if(F.col("DepartureDelayed")).alias("delayed"),
                   F.sum("DepartureDelayMinutes").alias("delay_minutes")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (totals.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stage_weather_stream(spark: SparkSession, folder: str, landing: str, out_path: str, checkpoint: str,
                         glob: str = "*.parquet", available_now: bool = True,
                         files_per_batch: int = 1) -> StreamingQuery:
    """Stage weather feed rows as they arrive, restaging every feed a batch touches."""
    stream = file_stream(spark, folder, AIRPORT_WEATHER_TYPES, glob, files_per_batch)

    def restage(batch: DataFrame, batch_id: int) -> None:
        touched = [r["feed_period"] for r in batch.select("feed_period").distinct().collect()]
        if not touched:
            return
        batch.write.mode("overwrite").partitionBy("feed_period").parquet(f"{landing}/batch_id={batch_id}")
        landed = batch.sparkSession.read.parquet(landing).drop("batch_id")
        rows = landed.filter(F.col("feed_period").isin(touched))
        sinks.write_partitions(staging.stage_weather(rows), out_path, ["feed_period"])

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(restage)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
