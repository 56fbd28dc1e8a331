"""Best-fit packing of tokenized documents into sequences of fixed length, certified by bounds."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.merges import ByteLevelCoder
from flightlens.llm.texts import buffers, slices
from flightlens.session import shared_dir


@cache
def byte_level_coder(vocabulary_file: str) -> ByteLevelCoder:
    """One coder for each worker process."""
    return ByteLevelCoder(vocabulary_file)


#: Pieces that one task packs at once.
GROUP_PIECES = 200_000
#: Loosest sequences that a group hands over for each sequence above its bound.
HANDED_OVER = 50
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED = PIECES + ", sequence_id long, offset long, loose boolean"


def pieces(documents: DataFrame, vocabulary_file: str, capacity: int, end_id: int) -> DataFrame:
    """Token ids of each text and ``end_id``, cut from the end into runs of ``capacity`` ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = byte_level_coder(vocabulary_file)
        for batch in batches:
            offsets, data = buffers(batch.column(1))
            for a, b in slices(offsets):
                ids, first = coder.encode(offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]])
                # One end id follows each text.
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                first = first + np.arange(len(first))
                sizes = np.diff(first)
                counts = -(-sizes // capacity)
                number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                ends = np.repeat(sizes, counts) - (np.repeat(counts, counts) - 1 - number) * capacity
                starts = np.maximum(ends - capacity, 0)
                text, base = ids.tobytes(), np.repeat(first[:-1], counts)
                sums = [crc32(text[4 * x:4 * y]) for x, y in
                        zip((base + starts).tolist(), (base + ends).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).take(pa.array(np.repeat(np.arange(b - a), counts))),
                     pa.array(number.astype(np.int32)), pa.array(starts), pa.array(ends - starts),
                     pa.array(sums, pa.int64())],
                    names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A count of bins that no packing can go below, from dual feasible functions.

    One family counts items longer than ``capacity - t`` as whole bins and leaves out those
    shorter than ``t``; the other rounds lengths to steps of ``capacity / k``.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(counts * np.arange(capacity + 1))]
    t = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - t + 1]
    between = total[capacity - t + 1] - total[t]
    best = int((whole + -(-between // capacity)).max())
    x = np.arange(capacity + 1)
    for k in range(1, 21):
        scaled = (k + 1) * x
        # In units of 1 / (k * capacity).
        value = np.where(scaled % capacity == 0, k * x, scaled // capacity * capacity)
        best = max(best, int(-(-(counts * value).sum() // (k * capacity))))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, and what is free in each bin.

    Items go longest first to the fullest bin that has room.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, free = 0, []  # rooms has bit r set if a bin has r free
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            own = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = own, capacity - room
        free[own] = left = room - length
        if left:
            open_bins[left].append(own)
            rooms |= 1 << left
    return bins, offsets, np.array(free)


def pack_once(rows: DataFrame, groups: int, capacity: int, turn: int) -> DataFrame:
    """Deal pieces over groups, pack each group, and mark sequences to hand over as loose."""
    def packed(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins, offsets, free = best_fit_decreasing(lengths, capacity)
        loose = np.zeros(len(free), dtype=bool)
        gap = len(free) - fewest_bins(lengths, capacity)
        if gap:
            loose[np.argsort(-free, kind="stable")[:HANDED_OVER * gap]] = True
        first = turn << 56 | table.column("group")[0].as_py() << 32
        return pa.table([*(table.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                         pa.array(first + bins), pa.array(offsets), pa.array(loose[bins])],
                        names=["doc_id", "piece", "start", "length", "ids_crc32",
                               "sequence_id", "offset", "loose"])

    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", F.lit(turn)), F.lit(groups))
    return (rows.select("doc_id", "piece", "start", "length", "ids_crc32", group.alias("group"))
            .groupBy("group").applyInArrow(packed, PACKED))


def pack_documents(documents: DataFrame, vocabulary_file: str, capacity: int = 2048, end_id: int = 0,
                   turns: int = 4) -> DataFrame:
    """Pack the tokens of all documents into as few sequences of ``capacity`` tokens as it can.

    A document is its token ids and ``end_id``.  Only longer ones are cut: all pieces but the
    first have ``capacity`` ids.  Pieces are dealt over groups of bounded size; each group is
    packed best-fit decreasing, and a lower bound tells how many sequences could be saved at
    most.  Groups at their bound are final.  The others hand over their loosest sequences,
    whose pieces are dealt anew and packed again; a turn that saves nothing is the last.

    Returns a row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it),
    ``length``, ``ids_crc32`` (of little-endian 32-bit ids), ``sequence_id`` and ``offset``
    there.  A null or empty text has one piece with the end id alone.  Repeated rows are packed
    as often as they come.  ``vocabulary_file`` must be readable on every executor.
    """
    shared_dir(documents.sparkSession)
    rows = pieces(documents, vocabulary_file, capacity, end_id).checkpoint()
    count = rows.count()
    packed = pack_once(rows, -(-count // GROUP_PIECES) or 1, capacity, 0).checkpoint()
    done = []
    for turn in range(1, turns):
        loose = packed.where("loose")
        count, before = loose.agg(F.count("*"), F.countDistinct("sequence_id")).first()
        groups = -(-count // GROUP_PIECES)
        if not count or turn > 1 and groups == 1 and before == last:
            break
        again = pack_once(loose, groups, capacity, turn).checkpoint()
        last = again.agg(F.countDistinct("sequence_id")).first()[0]
        if last >= before:
            break
        done.append(packed.where("NOT loose"))
        packed = again
    for part in done:
        packed = packed.union(part)
    return packed.drop("loose")
