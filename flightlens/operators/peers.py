"""Weather for airports that have none, taken from a peer airport of the same state and hour.

Which airport donates depends only on the airports, states and hours that flights use.  These
spots are far fewer and narrower than the flights, so donors are found among them, and
their weather joins the hourly weather as further rows.  Flights then find matched and borrowed
weather by the same join, and are never shuffled to be filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPOT = ["Airport", "State", "Timestamp"]


def used_spots(flights: DataFrame, airport: str, state: str, hour: str, period: str | None) -> DataFrame:
    """Distinct airports, states and hours of one end of the flights, within each month if ``period`` is given."""
    named = {"feed_period": period} if period else {}
    named |= {"Airport": airport, "State": state, "Timestamp": hour}
    return flights.select(*(F.col(c).alias(n) for n, c in named.items())).where("Timestamp IS NOT NULL").distinct()


def with_peer_weather(weather: DataFrame, spots: DataFrame, blocks: list[list[str]]) -> DataFrame:
    """Hourly weather and, for spots that lack some of it, rows with what peers have.

    ``weather`` is unique on its airport and hour (and ``feed_period``, if ``spots`` has one).  Each
    of ``blocks`` names columns that are null together.  A block that a spot lacks comes from
    the lowest airport code that has it among the spots of the same state and hour.

    Returns the columns of ``weather``, ``State`` and ``Hit``.  A row from ``weather`` has no state
    and holds for flights of any; a completed row holds for its own state.  ``Hit`` tells whether
    the airport itself had the hour.  Columns that no peer has either are null.
    """
    keys = [c for c in spots.columns if c not in SPOT]
    whole = " AND ".join(f"`{b[0]}` IS NOT NULL" for b in blocks)
    marks = weather.select(*keys, "Airport", "Timestamp", F.lit(True).alias("Hit"),
                           *(F.col(b[0]).isNotNull().alias(f"has_{i}") for i, b in enumerate(blocks)))
    marked = spots.join(marks, [*keys, "Airport", "Timestamp"], "left")
    donors = marked.groupBy(*keys, "State", "Timestamp").agg(
        *(F.min(F.when(F.col(f"has_{i}"), F.col("Airport"))).alias(f"donor_{i}") for i in range(len(blocks))))
    lacking = marked.where(" OR ".join(f"has_{i} IS NOT TRUE" for i in range(len(blocks))))
    filled = lacking.join(donors, [*keys, "State", "Timestamp"])
    for i, block in enumerate(blocks):
        given = weather.select(*keys, "Timestamp", F.col("Airport").alias(f"donor_{i}"), *block)
        own = F.when(F.col(f"has_{i}"), F.col("Airport")).otherwise(F.col(f"donor_{i}"))
        filled = filled.withColumn(f"donor_{i}", own).join(given, [*keys, "Timestamp", f"donor_{i}"], "left")
    columns = [c for b in blocks for c in b]
    rows = weather.where(whole).select(*keys, "Airport", "Timestamp", *columns, F.lit(None).cast("string").alias("State"),
                                       F.lit(True).alias("Hit"))
    return rows.unionByName(filled.select(*keys, "Airport", "Timestamp", *columns, "State", F.coalesce("Hit", F.lit(False)).alias("Hit")))
