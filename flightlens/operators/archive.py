"""A weather archive without holes, its gaps closed from nearby stations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions.clock import floor_hour

ARCHIVE_MEASURES = ["temp", "dwpt", "rhum", "prcp", "wspd", "pres", "coco"]


def repair_weather(feeds: DataFrame, airports: DataFrame, candidates: DataFrame, observations: DataFrame,
                   measures: list[str] = ARCHIVE_MEASURES, stations: int = 5) -> DataFrame:
    """One row per airport and hour, from the first hour of ``feeds`` to the last.

    Airports are those of ``feeds`` and the ones in ``airports`` that have a position.  A measure is
    the largest one that any feed delivered for the hour; where none did, that of the best ranked
    of the airport's ``candidates`` which has one in this hour; else null.  ``from_stations`` counts
    the measures taken from stations.  Rows without an airport or a time are left out.

    Empty hours, feeds and stations are stacked and meet in a single aggregation, so nothing is
    joined but the short list of candidates.
    """
    feeds = feeds.filter(F.col("IATA_code").isNotNull() & F.col("time").isNotNull())
    bounds = feeds.agg(F.min("time").alias("first"), F.max("time").alias("last")).first()
    # Without feeds there are no hours; any bounds do, as no airport is kept.
    first, last = (floor_hour(F.lit(str(t or "1970-01-01")).cast("timestamp_ntz")) for t in bounds)
    located = airports.filter((F.col("Latitude") != 0) | (F.col("Longitude") != 0))
    codes = feeds.select("IATA_code").union(located.select("IATA_code")).distinct()
    if bounds["first"] is None:
        codes = codes.limit(0)

    def ranked(rows: DataFrame, hour, rank) -> DataFrame:
        return rows.select(F.col("IATA_code").alias("Airport"), hour.alias("Timestamp"), rank.alias("_rank"), *measures)

    empty = codes.select("IATA_code", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 HOUR"))).alias("time"),
                         *[F.lit(None).cast("double").alias(m) for m in measures])
    hour = floor_hour(F.col("time"))
    near = (observations.filter(hour.between(first, last))
            .join(candidates.join(codes, "IATA_code", "left_semi").withColumnRenamed("station_id", "station"), "station"))
    stacked = (ranked(empty, F.col("time"), F.lit(0)).union(ranked(feeds, hour, F.lit(0)))
               .union(ranked(near, hour, F.col("rank"))))
    # The largest value per rank; 0 stands for the feeds.
    best = stacked.groupBy("Airport", "Timestamp").agg(*[
        F.max(F.when(F.col("_rank") == r, F.col(m))).alias(f"{m}_{r}") for m in measures for r in range(stations + 1)])
    filled = {m: F.coalesce(*[F.col(f"{m}_{r}") for r in range(stations + 1)]) for m in measures}
    lent = [(F.col(f"{m}_0").isNull() & value.isNotNull()).cast("int") for m, value in filled.items()]
    return best.select("Airport", "Timestamp", *[value.alias(m) for m, value in filled.items()],
                       sum(lent[1:], lent[0]).alias("from_stations"))
