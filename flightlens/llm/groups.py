"""Walk through the groups of sorted partitions, and cut oversized groups into blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]
                 ) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups, with the first row of each group (plus the total).

    The batches of a partition must be sorted by ``keys``, which are never null.  The last
    group of a batch waits for the next one.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = starts_of(batch, keys)
        if held and same_key(held[-1], batch, keys):
            if len(ends) == 2:
                held.append(batch)
                continue
            held.append(batch.slice(0, int(ends[1])))
            batch, ends = batch.slice(int(ends[1])), ends[1:] - ends[1]
        if held:
            yield from parts(held, keys)
        if len(ends) > 2:
            yield from parts([batch.slice(0, int(ends[-2]))], keys)
        held = [batch.slice(int(ends[-2]))]
    if held:
        yield from parts(held, keys)


def parts(batches: list[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    table = pa.Table.from_batches(batches).combine_chunks()
    yield table, starts_of(table, keys)


def column(table, name: str) -> np.ndarray:
    values = table.column(name)
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    return values.to_numpy(zero_copy_only=False)


def same_key(left: pa.RecordBatch, right: pa.RecordBatch, keys: list[str]) -> bool:
    return all(left.column(k)[-1].as_py() == right.column(k)[0].as_py() for k in keys)


def starts_of(table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for k in keys:
        values = column(table, k)
        new[1:] |= values[1:] != values[:-1]
    return np.r_[np.flatnonzero(new), table.num_rows]


def in_blocks(rows: DataFrame, keys: list[str], sizes: DataFrame, limit: int, row_id: str
              ) -> DataFrame:
    """Add ``block_a``, ``block_b``: groups of rows small enough for one task.

    ``sizes`` has the keys and the ``weight`` of each group; groups missing there are
    dropped.  A group up to ``limit`` is one block.  The rows of a larger one are dealt over
    blocks by a hash of ``row_id`` and every pair of blocks becomes a group of its own, so
    that any two rows still meet.
    """
    cut = F.ceil(F.col("weight") / F.lit(limit)).cast("int")
    own = F.pmod(F.xxhash64(row_id), F.col("cuts").cast("long")).cast("int")
    return (rows.join(sizes.select(*keys, F.greatest(cut, F.lit(1)).alias("cuts")), keys)
            .withColumn("own", own)
            .withColumn("with", F.explode(F.expr(
                "IF(cuts = 1, array(0), filter(sequence(0, cuts - 1), x -> x <> own))")))
            .withColumn("block_a", F.least("own", "with"))
            .withColumn("block_b", F.greatest("own", "with"))
            .drop("own", "with", "cuts"))
