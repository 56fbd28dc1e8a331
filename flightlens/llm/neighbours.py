"""Approximate nearest neighbours by inner product, with multiprobe p-stable hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows and queries that one task holds at once, and the fewest blocks of rows.
ROW_BLOCK, QUERY_BLOCK, LEAST_BLOCKS = 100_000, 100_000, 8
#: Vectors that the similarity of a neighbour is estimated from.
SAMPLE_ROWS, SAMPLE_QUERIES = 20_000, 200


@dataclass(frozen=True)
class Hashing:
    """Random projections of each table (tables, functions, dimensions), their shifts and cell width."""

    directions: np.ndarray
    shifts: np.ndarray
    width: float

    @classmethod
    def drawn(cls, dimensions: int, tables: int = 2, functions: int = 6, width: float = 1.5) -> Hashing:
        draw = np.random.default_rng(11)
        return cls(draw.normal(size=(tables, functions, dimensions + 1)),
                   draw.uniform(0, width, (tables, functions)), width)


def longest(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors scaled to the longest one's norm of 1, with a last component that fills them up to 1.

    Among these the nearest to a query is the one with the largest inner product.
    """
    scaled = vectors / norm
    rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
    return np.c_[scaled, rest]


def success(hashing: Hashing, table: int, queries: np.ndarray, cells: np.ndarray,
            likeness: np.ndarray) -> np.ndarray:
    """Estimated chance that a neighbour of each query lies in each bucket (queries, buckets).

    A neighbour's projection is normal around the query's times its ``likeness`` (one per query).  ``cells`` has the
    cell of every function for each bucket.  (The normal distribution is taken as logistic.)
    """
    middle = likeness[:, None] * (queries @ hashing.directions[table].T) + hashing.shifts[table]
    spread = np.sqrt(np.maximum(1e-6, 1 - likeness**2))[:, None]
    low, high = cells.min(axis=0), cells.max(axis=0)
    chance = np.ones((len(queries), len(cells)))
    for f in range(cells.shape[1]):
        edges = hashing.width * np.arange(low[f], high[f] + 2)
        below = 0.5 * (1 + np.tanh(0.851 * (edges - middle[:, f, None]) / spread))
        chance *= np.diff(below, axis=1)[:, cells[:, f] - low[f]]
    return chance


def visited(hashing: Hashing, tables: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray,
            likeness: np.ndarray, reach: float, least: int) -> list[np.ndarray]:
    """Marks the buckets (queries, buckets) of each table that the queries visit.

    They go in the order of estimated success until the chances add up to ``reach`` and the
    buckets hold ``least`` rows.
    """
    marks = []
    for t, (cells, bucket) in enumerate(tables):
        chance = success(hashing, t, queries, cells, likeness)
        order = np.argsort(-chance, axis=1)
        sums = np.cumsum(np.take_along_axis(chance, order, axis=1), axis=1)
        rows = np.cumsum(np.bincount(bucket, minlength=len(cells))[order], axis=1)
        seen = np.zeros(chance.shape, dtype=bool)
        more = (sums[:, :-1] < reach) | (rows[:, :-1] < least)
        np.put_along_axis(seen, order, np.c_[np.ones(len(queries), bool), more], axis=1)
        marks.append(seen)
    return marks


def products(vectors: np.ndarray, rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Inner products of some rows with a query; copying many rows would take longer than all products."""
    return vectors[rows] @ query if len(rows) < len(vectors) // 8 else (vectors @ query)[rows]


def search_block(hashing: Hashing, norm: float, likeness: float, reach: float, k: int, own: int, ids: np.ndarray,
                 vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> Iterator[tuple]:
    """Query id, ids and scores of the best ``k`` candidates of each query among a block of rows.

    Buckets are first visited for neighbours of a typical ``likeness``.  Where the ``own``-th best
    candidate is less alike than that, the query goes on for neighbours like this one.  The tables'
    candidates are merged and ranked by exact inner product.
    """
    points = longest(vectors, norm)
    tables = []
    for t in range(len(hashing.directions)):
        cells = np.floor((points @ hashing.directions[t].T + hashing.shifts[t]) / hashing.width).astype(np.int64)
        cells, bucket = np.unique(cells, axis=0, return_inverse=True)
        tables.append((cells, bucket.ravel()))
    units = np.c_[queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros(len(queries))]
    for at in range(0, len(queries), 256):
        part = units[at:at + 256]
        seen = visited(hashing, tables, part, np.full(len(part), likeness), reach, k + 1)
        candidates = lambda q: np.flatnonzero(
            np.logical_or.reduce([marks[q][bucket] for marks, (_, bucket) in zip(seen, tables)])
            & (ids != query_ids[at + q]))
        reached = np.zeros(len(part))
        for q in range(len(part)):
            scores = products(points, candidates(q), part[q])
            if len(scores) >= own:
                reached[q] = max(0, np.partition(scores, len(scores) - own)[len(scores) - own])
        low = np.flatnonzero(reached < likeness)
        if len(low):
            for marks, more in zip(seen, visited(hashing, tables, part[low], reached[low], reach, k + 1)):
                marks[low] |= more
        for q in range(len(part)):
            found = candidates(q)
            query = queries[at + q]
            if len(found) > k:
                rough = products(vectors, found, query)
                cut = np.partition(rough, len(rough) - k)[len(rough) - k]
                found = found[rough >= cut - 1e-9 * norm * np.linalg.norm(query)]
            # Summed row by row, so that equal vectors get equal scores.
            scores = (vectors[found] * query).sum(axis=1)
            best = np.lexsort((ids[found], -scores))[:k]
            yield query_ids[at + q], ids[found][best], scores[best]


def matrix(table: pa.Table, name: str) -> np.ndarray:
    lists = table.column(name).combine_chunks()
    return lists.flatten().to_numpy().astype(np.float64).reshape(len(lists), -1)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, reach: float = 0.75) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, by approximate search.

    ``vectors`` has ``vec_id`` and ``embedding`` (an array of numbers); ``is_query`` picks the
    queries, which are compared with every other row.  Rows are dealt over blocks by a hash, each
    with its own hash tables, and every query searches all blocks; so many equal or alike vectors
    are spread evenly.  ``reach`` is the chance with which one table finds a
    neighbour as alike as the query's farthest; a query gets ``k`` rows wherever there are as many.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the inner product in double
    precision); ties go to the smaller id.  Vectors that are null, zero, of another length than
    most, or have null, infinite or NaN components take no part.
    """
    rows = (vectors.select(F.col("vec_id").cast("long"), is_query.alias("is_query"),
                           F.col("embedding").cast("array<double>").alias("v"))
            .withColumn("norm", F.sqrt(F.expr("aggregate(v, 0D, (s, x) -> s + x * x)")))
            .where("vec_id IS NOT NULL AND norm > 0 AND NOT isnan(norm) AND norm < double('infinity')"))
    sizes = rows.groupBy(F.size("v").alias("n")).agg(
        F.count("*").alias("rows"), F.max("norm").alias("norm"),
        F.sum(F.col("is_query").cast("long")).alias("queries")).orderBy(F.desc("rows"), "n").first()
    schema = "query_id long, vec_id long, score double"
    if sizes is None or not sizes["queries"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    count, norm = sizes["rows"], sizes["norm"]
    rows = rows.where(F.size("v") == sizes["n"])

    share = min(1.0, SAMPLE_ROWS / count)
    sample = matrix(rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(10**6)) < int(share * 10**6) + 1)
                    .select("v").toArrow(), "v")
    units = sample[:SAMPLE_QUERIES] / np.linalg.norm(sample[:SAMPLE_QUERIES], axis=1, keepdims=True)
    alike = np.sort(units @ sample.T / norm, axis=1)[:, :-1]
    place = max(1, round(k * len(sample) / count))
    likeness = float(np.clip(np.median(alike[:, -min(place, alike.shape[1])]), 0.05, 0.99)) if alike.shape[1] else 0.5
    hashing = Hashing.drawn(sizes["n"])

    blocks = max(LEAST_BLOCKS, -(-count // ROW_BLOCK))
    parts = -(-sizes["queries"] // QUERY_BLOCK)
    # A block rarely holds more of a query's k neighbours than this: two deviations above the mean.
    most = min(k, int(np.ceil(k / blocks + 2 * np.sqrt(k / blocks))))
    held = rows.select("vec_id", F.col("v").cast("array<float>").alias("v") if dict(vectors.dtypes)["embedding"]
                       == "array<float>" else "v", "is_query")
    own = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = held.select("vec_id", "v", own(blocks, 1).alias("block"), every(parts).alias("part"))
    asked = held.where("is_query").select("vec_id", "v", own(parts, 2).alias("part"), every(blocks).alias("block"))

    def searched(block: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if block.num_rows and queries.num_rows:
            found = list(search_block(
                hashing, norm, likeness, reach, k, most, block.column("vec_id").to_numpy(), matrix(block, "v"),
                queries.column("vec_id").to_numpy(), matrix(queries, "v")))
        joined = lambda i, t: pa.array(np.concatenate([f[i] for f in found]) if found else [], t)
        names = np.repeat([f[0] for f in found], [len(f[1]) for f in found]) if found else []
        return pa.table([pa.array(names, pa.int64()), joined(1, pa.int64()), joined(2, pa.float64())],
                        names=["query_id", "vec_id", "score"])

    found = data.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInArrow(searched, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
