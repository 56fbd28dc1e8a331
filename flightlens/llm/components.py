"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked id.

    ``links`` has the columns ``a`` and ``b`` (long).  Links are rewired to ever smaller ids
    (large-star and small-star steps in turn) until every id hangs on the smallest of its
    component; the number of steps grows with the logarithm of a component's diameter.  Each
    step is written to the shared checkpoint folder, which cuts the lineage.

    Returns ``id``, ``component`` for ids that have a link to another one.  Null ends and
    links of an id to itself are ignored; an empty table gives an empty result.
    """
    shared_dir(links.sparkSession)
    edges = (links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low"))
             .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select("low", "id")).toDF("id", "other")
        least = both.groupBy("id").agg(F.min("other").alias("m"))
        stars = (both.join(least, "id").where("other > id")
                 .select(F.col("other").alias("id"), F.least("id", "m").alias("low")).distinct())
        least = stars.groupBy("id").agg(F.min("low").alias("m"))
        edges = (stars.join(least, "id")
                 .select(F.explode(F.array("id", "low")).alias("id"), "m")
                 .where("id > m").toDF("id", "low").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("id", "component").union(edges.select("low", "low").distinct())
        before = now
