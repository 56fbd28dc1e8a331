"""Shards cut from a Hilbert curve through several metadata columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.session import shared_dir


def ordered(df: DataFrame, name: str) -> Column:
    """The column as a string or number, with nulls before all else."""
    if dict(df.dtypes)[name] == "string":
        return F.coalesce(name, F.lit(""))
    return F.coalesce(F.col(name).cast("double"), F.lit(-1.0))


def hilbert_index(df: DataFrame, names: list[str], bits: int, out: str) -> DataFrame:
    """Add the place of each cell on the Hilbert curve; cell coordinates have ``bits`` bits.

    The curve is found from the coordinates' bits, highest first: where a coordinate has the bit,
    the lower bits of the first one are flipped, elsewhere the two exchange them.  A Gray code over
    all coordinates and interleaving of their bits give the index.
    """
    axes = [f"_axis_{i}" for i in range(len(names))]
    df = df.withColumns(dict(zip(axes, map(F.col, names))))
    first = F.col(axes[0])
    for bit in reversed(range(1, bits)):
        low = F.lit(2**bit - 1)
        for axis in axes:
            has = F.col(axis).bitwiseAND(2**bit) != 0
            swap = first.bitwiseXOR(F.col(axis)).bitwiseAND(low)
            changed = {axes[0]: F.when(has, first.bitwiseXOR(low)).otherwise(first.bitwiseXOR(swap))}
            if axis != axes[0]:
                changed[axis] = F.when(has, F.col(axis)).otherwise(F.col(axis).bitwiseXOR(swap))
            df = df.withColumns(changed)
    for before, axis in zip(axes, axes[1:]):
        df = df.withColumn(axis, F.col(axis).bitwiseXOR(F.col(before)))
    last, flips = F.col(axes[-1]), F.lit(0)
    for bit in reversed(range(1, bits)):
        flips = flips.bitwiseXOR(F.when(last.bitwiseAND(2**bit) != 0, 2**bit - 1).otherwise(0))
    df = df.withColumn("_flips", flips)
    index = F.lit(0)
    for bit in reversed(range(bits)):
        for axis in axes:
            one = F.shiftright(F.col(axis).bitwiseXOR(F.col("_flips")), bit).bitwiseAND(1)
            index = index * 2 + one
    return df.withColumn(out, index).drop(*axes, "_flips")


def string_cuts(df: DataFrame, name: str, shares: Column) -> list[str]:
    """Strings that cut a column's distinct values, in their order, into parts of equal number."""
    numbered = (df.select(name).distinct().repartitionByRange(name).sortWithinPartitions(name)
                .withColumn("_number", F.monotonically_increasing_id()).checkpoint())
    places = numbered.agg(F.percentile_approx("_number", shares, 1000)).first()[0]
    return [r[0] for r in numbered.filter(F.col("_number").isin(places or [])).select(name).collect()]


def quantised(df: DataFrame, names: list[str], bits: int) -> DataFrame:
    """Replace each column by the number of its quantile, 0 to 2 ** ``bits`` - 1.

    Numbers have quantiles of rows, strings those of distinct values.
    """
    parts = 2**bits
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    strings = [n for n in names if dict(df.dtypes)[n] == "string"]
    cuts = {n: string_cuts(df, n, shares) for n in strings}
    numbers = [n for n in names if n not in strings]
    if numbers:
        cuts |= df.agg(*[F.percentile_approx(n, shares, 1000).alias(n) for n in numbers]).first().asDict()
    return df.withColumns({
        n: sum((F.col(n) > F.lit(c)).cast("int") for c in sorted(set(cuts[n] or []))) + F.lit(0) for n in names})


def curve_shards(documents: DataFrame, dimensions: list[str], shards: int = 8, bits: int = 5) -> DataFrame:
    """Put documents into shards whose row counts differ by one at most.

    Rows are ordered along a Hilbert curve through the quantiles of ``dimensions``, so each shard
    (and each file of it) covers a small range in all of them and readers can skip the others.
    Texts that are equal in these columns follow each other.  ``size`` is a dimension too if named:
    the UTF-8 bytes of the text, plus 1.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``law`` (``rows``), ``shard``, ``slot`` (place in
    the shard, from 0) and ``grown_shard`` (null).  A null text counts as empty; nulls in
    dimensions sort first; an empty table gives no rows.
    """
    shared_dir(documents.sparkSession)
    own = [d for d in dimensions if d != "size"]
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        *[ordered(documents, d).alias(f"_{d}") for d in own]).checkpoint()
    rows = rows.withColumn("_size", F.col("size").cast("double"))
    axes = [f"_{d}" for d in dimensions]
    placed = hilbert_index(quantised(rows, axes, bits), axes, bits, "_curve")
    order = ["_curve", "text_crc32", "doc_id"]
    # The upper bits of the number name the partition, the lower 33 the row within it.
    numbered = (placed.repartitionByRange(*order).sortWithinPartitions(*order)
                .withColumn("_number", F.monotonically_increasing_id())
                .select("doc_id", "size", "text_crc32", F.shiftright("_number", 33).alias("_part"),
                        F.col("_number").bitwiseAND(2**33 - 1).alias("_row")).checkpoint())
    parts = sorted(numbered.groupBy("_part").count().collect())
    total, before = sum(p["count"] for p in parts), 0
    starts = []
    for part, count in parts:
        starts.append((part, before))
        before += count
    offsets = documents.sparkSession.createDataFrame(starts, "_part long, _before long")
    return (numbered.join(F.broadcast(offsets), "_part")
            .withColumn("_rank", F.col("_before") + F.col("_row"))
            .withColumn("shard", F.expr(f"CAST(_rank * {shards} DIV {max(total, 1)} AS INT)"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                    F.expr(f"_rank - (shard * {total}L + {shards - 1}) DIV {shards}").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
