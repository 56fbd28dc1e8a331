"""How far the latest month's model inputs differ from those of all months before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.session import shared_dir

_WEATHER = ["Temperature", "DewPoint", "Humidity", "Precipitation", "WindSpeed", "Pressure", "ExtremeWeather"]
NUMBERS = (["DayOfWeek", "ScheduledDepartureHour", "ScheduledElapsedTime", "DepartureDelayed"]
           + [f"{end}{m}" for end in ("Departure", "Arrival") for m in _WEATHER])
TEXTS = ["AirlineName", "OriginAirport", "OriginState", "DestinationAirport", "DestinationState",
         "DepartureWeatherCondition", "ArrivalWeatherCondition"]


def input_drift(dashboard: DataFrame, numbers: list[str] = NUMBERS, texts: list[str] = TEXTS) -> DataFrame:
    """Per column, the distance between its values in the latest month and in all earlier ones.

    For numbers it is the greatest gap between the two cumulative shares (Kolmogorov-Smirnov), for
    texts half the sum of the gaps between the shares of each value (total variation): 0 for equal
    distributions, 1 for disjoint ones, null without earlier rows.  Nulls count as the largest value.

    Flights are counted by month and value in one pass.  Only these counts are sorted, and the
    columns hold whole numbers or names, so each has a few thousand values at most.
    """
    spark = dashboard.sparkSession
    shared_dir(spark)
    cells = [F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("number"),
                      F.lit(None).cast("string").alias("text")) for c in numbers]
    cells += [F.struct(F.lit(c).alias("column"), F.lit(None).cast("double").alias("number"),
                       F.col(c).alias("text")) for c in texts]
    counts = (dashboard.select((F.col("Year") * 100 + F.col("Month")).alias("month"),
                               F.explode(F.array(*cells)).alias("cell"))
              .groupBy("month", "cell.column", "cell.number", "cell.text").count().checkpoint())
    months = counts.filter(F.col("column") == (numbers + texts)[0]).groupBy("month").agg(F.sum("count").alias("rows"))
    sizes = sorted((r["month"], r["rows"]) for r in months.collect())
    latest, latest_rows = sizes[-1] if sizes else (0, 0)
    earlier_rows = sum(rows for _, rows in sizes[:-1])

    def gap(earlier, late):
        return F.abs(F.try_divide(earlier, F.lit(earlier_rows)) - F.try_divide(late, F.lit(latest_rows)))

    values = counts.groupBy("column", "number", "text").agg(
        F.sum(F.when(F.col("month") < latest, F.col("count")).otherwise(0)).alias("earlier"),
        F.sum(F.when(F.col("month") == latest, F.col("count")).otherwise(0)).alias("late"))
    up_to = Window.partitionBy("column").orderBy(F.col("number").asc_nulls_last())
    drift = (values.withColumn("below", gap(F.sum("earlier").over(up_to), F.sum("late").over(up_to)))
             .groupBy("column").agg(F.max("below").alias("below"), (F.sum(gap(F.col("earlier"), F.col("late"))) / 2)
                                    .alias("apart")))
    return (spark.createDataFrame([(c, c in texts) for c in numbers + texts], "column string, is_text boolean")
            .join(drift, "column", "left")
            .select("column", F.lit(earlier_rows).cast("long").alias("earlier_rows"),
                    F.lit(latest_rows).cast("long").alias("latest_rows"),
                    F.when(F.col("is_text"), F.col("apart")).otherwise(F.col("below")).alias("drift")))
