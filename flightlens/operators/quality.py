"""Data-quality reports on the weather feeds and the dashboard table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions.clock import floor_hour, hours_between, period_start
from flightlens.sources.tables import WEATHER_MEASURES


def _distinct_copies(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Rows per key and number of distinct measure tuples (nulls equal to nulls).

    Two aggregations, both with partial aggregation: first by (key, values), then by key.
    """
    values = F.struct(*[F.col(m) for m in measures]).alias("_v")
    by_value = df.groupBy(*keys, values).agg(F.count("*").alias("_n"))
    return by_value.groupBy(*keys).agg(F.sum("_n").alias("rows"), F.count("*").alias("variants"))


def weather_hour_repeats(feed: DataFrame, measures: list[str] = WEATHER_MEASURES) -> DataFrame:
    """Airport-hours delivered more than once within one feed, and whether copies agree."""
    keys = ["feed_period", "IATA_code", "time"]
    d = _distinct_copies(feed, keys, measures).filter(F.col("rows") > 1)
    return d.select(*keys, F.col("rows").cast("long").alias("copies"),
                    (F.col("variants") == 1).alias("identical"))


def feed_overlap_check(feed: DataFrame, measures: list[str] = WEATHER_MEASURES) -> DataFrame:
    """(airport, hour) pairs delivered by more than one monthly feed, and their consistency."""
    keys = ["IATA_code", "time"]
    d = _distinct_copies(feed, keys, measures)
    feeds = feed.groupBy(*keys).agg(F.count_distinct("feed_period").alias("feeds"))
    return (d.join(feeds, keys).filter(F.col("feeds") > 1)
            .select(*keys, F.col("feeds").cast("long").alias("feeds"),
                    F.col("rows").cast("long").alias("rows"),
                    (F.col("variants") == 1).alias("consistent")))


def weather_gap_report(feed: DataFrame, pad_hours: int = 3) -> DataFrame:
    """Missing hours and the longest temperature gap per airport and feed.

    The window of a feed is its month padded by ``pad_hours`` whole hours on both sides.
    Gaps come from the distance between consecutive hours holding a temperature, found
    with a window over the (bounded) hours of one airport's feed.
    """
    start = F.timestamp_add("HOUR", F.lit(-pad_hours), period_start(F.col("feed_period")))
    end = F.timestamp_add("HOUR", F.lit(pad_hours - 1),
                          F.timestamp_add("MONTH", F.lit(1), period_start(F.col("feed_period"))))
    keys = ["feed_period", "IATA_code"]
    hours = (feed.select(*keys, floor_hour(F.col("time")).alias("h"),
                         F.col("temp"), start.alias("w0"), end.alias("w1"))
             .filter((F.col("h") >= F.col("w0")) & (F.col("h") <= F.col("w1")))
             .groupBy(*keys, "h", "w0", "w1")
             .agg(F.max(F.col("temp").isNotNull().cast("int")).alias("has_temp")))
    idx = hours_between(F.col("w0"), F.col("h"))
    temp_hours = hours.filter(F.col("has_temp") == 1).select(*keys, idx.cast("long").alias("i"))
    w = Window.partitionBy(*keys).orderBy("i")
    gaps = (temp_hours.select(*keys, "i", (F.col("i") - F.lag("i", 1, -1).over(w) - 1).alias("gap"))
            .groupBy(*keys).agg(F.max("gap").alias("inner_gap"), F.max("i").alias("last_i")))
    present = hours.groupBy(*keys, "w0", "w1").agg(
        F.count("*").alias("present_hours"), F.sum("has_temp").alias("temp_hours"))
    all_groups = feed.select(*keys).distinct()
    expected = hours_between(start, end) + 1
    out = (all_groups.join(present.drop("w0", "w1"), keys, "left").join(gaps, keys, "left")
           .select(*keys, expected.cast("long").alias("expected_hours"),
                   F.coalesce("present_hours", F.lit(0)).cast("long").alias("present_hours"),
                   F.coalesce("temp_hours", F.lit(0)).cast("long").alias("temp_hours"),
                   "inner_gap", "last_i"))
    longest = F.when(F.col("last_i").isNull(), F.col("expected_hours")).otherwise(
        F.greatest(F.col("inner_gap"), F.col("expected_hours") - 1 - F.col("last_i")))
    return out.select(*keys, "expected_hours", "present_hours",
                      (F.col("expected_hours") - F.col("present_hours")).alias("missing_hours"),
                      "temp_hours", longest.cast("long").alias("longest_temp_gap"))


def contract_check(df: DataFrame, schema: list[tuple[str, str]], optional: list[str]) -> DataFrame:
    """Per declared column: declared type, whether required, null count and an ok flag.

    All null counts come from one aggregation over the table.
    """
    actual = dict(df.dtypes)
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) if c in actual
                      else F.lit(None).cast("long").alias(c) for c, _ in schema])
    stack = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(t).alias("declared_type"),
                 F.lit(c not in optional).alias("required"),
                 F.col(c).cast("long").alias("null_count"),
                 F.lit(actual.get(c) == t).alias("_type_ok"))
        for c, t in schema]))
    rows = counts.select(stack.alias("r")).select("r.*")
    ok = F.col("_type_ok") & (~F.col("required") | (F.col("null_count") == 0))
    return rows.select("column", "declared_type", "required", "null_count",
                       F.coalesce(ok, F.lit(False)).alias("ok"))
