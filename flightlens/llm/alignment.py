"""Alignment of the tokens that two vocabularies cut the same text into."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.merges import ByteLevelCoder, PieceCoder
from flightlens.llm.texts import buffers, slices
from flightlens.session import shared_dir

#: First-vocabulary tokens that one lane of the merge walks through; a long text has many lanes.
LANE = 128
#: Linked pairs whose counts are broadcast, 17 bytes each; those of the rarer ones are joined.
BROADCAST_PAIRS = 2_000_000
#: Pairs that a task gathers before it adds up their counts.
GATHERED = 4_000_000


@dataclass
class Aligned:
    """Tokens of a slice of texts, and which of them overlap."""

    ids_a: np.ndarray
    first_a: np.ndarray
    ids_b: np.ndarray
    first_b: np.ndarray
    #: Links, as places of tokens, in no order.
    link_a: np.ndarray
    link_b: np.ndarray
    #: Tokens with which a group ends, in order.
    cut_a: np.ndarray
    cut_b: np.ndarray


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, first_a: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Walk through both token lists from all lanes' starts at once.

    ``ends`` are byte offsets over all texts together, where every text has the same bytes in both
    lists.  In each step every lane links the tokens it stands on and passes the one that ends
    first; if both end there, a group ends.  Lanes that are through are taken out.
    """
    counts = -(-np.diff(first_a) // LANE)
    begin = np.repeat(first_a[:-1], counts) + LANE * (np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts))
    stop = np.minimum(begin + LANE, np.repeat(first_a[1:], counts))
    a, b = begin, np.searchsorted(ends_b, np.r_[0, ends_a][begin], side="right")
    links_a, links_b, cuts_a, cuts_b = [a[:0]], [a[:0]], [a[:0]], [a[:0]]
    while len(a):
        # No lane can be through before so many steps.
        for _ in range(int((stop - a).min())):
            links_a.append(a)
            links_b.append(b)
            end_a, end_b = ends_a[a], ends_b[b]
            cut = end_a == end_b
            cuts_a.append(a[cut])
            cuts_b.append(b[cut])
            a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        open_ = a < stop
        a, b, stop = a[open_], b[open_], stop[open_]
    return (np.concatenate(links_a), np.concatenate(links_b), np.sort(np.concatenate(cuts_a)),
            np.sort(np.concatenate(cuts_b)))


class Aligner:
    """Encodes texts with a byte-level and a piece vocabulary and aligns the tokens."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        self.coders = ByteLevelCoder(byte_vocabulary), PieceCoder(piece_vocabulary)
        self.coders[0].special = {}
        self.sizes = self.coders[0].sizes(), self.coders[1].sizes()
        #: Each id as text, with the mark that follows it in a group.
        self.texts = pa.array([f"{i}{mark}" for size, marks in zip(map(len, self.sizes), (",|", (",", ";", "")))
                               for mark in marks for i in range(size)], pa.large_string())

    def align(self, offsets: np.ndarray, data: np.ndarray) -> Aligned:
        """``data`` has every text with one space put before it, or nothing for a text without tokens."""
        (ids_a, first_a), (ids_b, first_b) = (c.encode(offsets, data) for c in self.coders)
        ends = (np.cumsum(size[ids]) for size, ids in zip(self.sizes, (ids_a, ids_b)))
        return Aligned(ids_a, first_a, ids_b, first_b, *lockstep(*ends, first_a))

    def groups(self, found: Aligned) -> pa.Array:
        """Each text's groups of tokens, written as ``a1,a2|b1;a3|b2,b3``."""
        group_a = np.searchsorted(found.cut_a, np.arange(len(found.ids_a)))
        group_b = np.searchsorted(found.cut_b, np.arange(len(found.ids_b)))
        size_a, size_b = map(len, self.sizes)
        code_a, code_b = found.ids_a.astype(np.int64), found.ids_b + np.int64(2 * size_a)
        code_a[found.cut_a] += size_a
        code_b[found.cut_b] += size_b
        # The last group of a text has no mark after it.
        code_b[found.first_b[1:][np.diff(found.first_b) > 0] - 1] += size_b
        codes = np.empty(len(code_a) + len(code_b), dtype=np.int64)
        codes[np.arange(len(code_a)) + np.r_[0, found.cut_b + 1][group_a]] = code_a
        codes[np.arange(len(code_b)) + np.r_[found.cut_a + 1, 0][group_b]] = code_b
        at, text = buffers(self.texts.take(pa.array(codes)))
        first = np.ascontiguousarray(at[found.first_a + found.first_b])
        return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(first), pa.py_buffer(text)).cast(pa.string())

    def pairs(self, found: Aligned) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked id pairs of each text (text, pair, links); a pair is one number."""
        size = len(self.sizes[0]) * len(self.sizes[1])
        text = np.repeat(np.arange(len(found.first_a) - 1), np.diff(found.first_a))
        keys = (text[found.link_a] * size + found.ids_a[found.link_a].astype(np.int64) * len(self.sizes[1])
                + found.ids_b[found.link_b])
        keys.sort()
        new = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
        return keys[new] // size, keys[new] % size, np.diff(np.r_[new, len(keys)])


@cache
def aligner(byte_vocabulary: str, piece_vocabulary: str) -> Aligner:
    """One aligner for each worker process."""
    return Aligner(byte_vocabulary, piece_vocabulary)


def spaced(texts: pa.Array) -> pa.Array:
    """The texts with a space before; empty where a text is null, empty, or holds the mark that the
    piece vocabulary writes for spaces, so that its tokens don't spell it."""
    texts = pc.fill_null(texts, "")
    none = pc.or_(pc.equal(texts, ""), pc.match_substring(texts, "▁"))
    return pc.if_else(none, "", pc.binary_join_element_wise("", texts, " "))


def aligned_slices(batches: Iterator[pa.RecordBatch], tool: Aligner) -> Iterator[tuple[pa.Array, Aligned]]:
    """``doc_id`` and aligned tokens of the texts, slice by slice."""
    for batch in batches:
        offsets, data = buffers(spaced(batch.column(1)))
        for a, b in slices(offsets):
            yield batch.column(0).slice(a, b - a), tool.align(offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]])


def pair_counts(documents: DataFrame, byte_vocabulary: str, piece_vocabulary: str) -> DataFrame:
    """How many texts link each pair of ids: ``pair``, ``docs``, and ``best``, whether no other pair
    with the same first id is linked in more.  Counts are added up within tasks first."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(byte_vocabulary, piece_vocabulary)
        held, size = [], 0

        def added_up() -> pa.RecordBatch:
            pairs, docs = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs)], names=["pair", "docs"])

        for _, found in aligned_slices(batches, tool):
            held.append(tool.pairs(found)[1])
            size += len(held[-1])
            if size > GATHERED:
                yield added_up()
                held, size = [], 0
        if held:
            yield added_up()

    own = len(aligner(byte_vocabulary, piece_vocabulary).sizes[1])
    counts = (documents.mapInArrow(counted, "pair long, docs long").groupBy("pair").agg(F.sum("docs").alias("docs"))
              .withColumn("first", F.expr(f"pair DIV {own}")).checkpoint())
    most = counts.groupBy("first").agg(F.max("docs").alias("most"))
    return counts.join(most, "first").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def frequent_from(counts: DataFrame, room: int) -> int:
    """The least count, a power of two, that at most ``room`` pairs reach; 0 if all pairs fit."""
    sizes = counts.groupBy(F.length(F.bin("docs")).alias("bits")).count().orderBy(F.desc("bits")).collect()
    total = 0
    for row in sizes:
        total += row["count"]
        if total > room:
            return 2**row["bits"]
    return 0


def align_tokens(documents: DataFrame, byte_vocabulary: str, piece_vocabulary: str,
                 broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """Align the tokens of every text under a byte-level vocabulary (A) and a piece vocabulary (B).

    A gets each text with a space before it, which B adds itself.  Where tokens of both end at the
    same byte, a group ends.  Tokens that share a byte are linked.  A pair of ids counts in as many
    documents as link it; the counts of the most frequent pairs are broadcast, at most
    ``broadcast_pairs``, and those of the others joined.

    Returns one row per input row: ``doc_id``; the numbers ``n_a``, ``n_b``, ``n_groups`` and
    ``n_links``; ``n_best``, links whose pair is in most documents for its A id, ties included;
    ``count_sum``, the pairs' counts over all links; and ``groups``, the ids written as
    ``a1,a2|b1;a3|b2,b3``.  A text that is null, empty or not spelled by its pieces has zeros
    and an empty string.  Strings of special tokens are plain text.  Repeated rows count as often as they come; other columns of
    the input are ignored.  Both vocabulary files must be readable on every executor.
    """
    shared_dir(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    counts = pair_counts(texts, byte_vocabulary, piece_vocabulary).checkpoint()
    least = frequent_from(counts, broadcast_pairs)
    frequent = counts.where(F.col("docs") >= least).toArrow().sort_by("pair")
    table = documents.sparkSession.sparkContext.broadcast(
        tuple(frequent.column(c).to_numpy() for c in ("pair", "docs", "best")))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(byte_vocabulary, piece_vocabulary)
        known, docs, best = table.value
        for ids, found in aligned_slices(batches, tool):
            text, pairs, links = tool.pairs(found)
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            here = known[at] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
            rows = len(ids)

            def total(values: np.ndarray) -> pa.Array:
                sums = np.r_[0, np.cumsum(values)]
                return pa.array(np.diff(sums[np.searchsorted(text, np.arange(rows + 1))]))

            counted = [np.where(here, links * values[at], 0) if len(known) else np.zeros(len(pairs), np.int64)
                       for values in (best, docs)]
            rare = pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(~here)][np.searchsorted(text, np.arange(rows + 1))].astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(pairs[~here]), pa.array(links[~here])], ["pair", "links"]))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.diff(found.first_a)), pa.array(np.diff(found.first_b)),
                 pa.array(np.diff(np.searchsorted(found.cut_a, found.first_a))), total(links), *map(total, counted),
                 tool.groups(found), rare],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups", "rare"])

    rows = texts.mapInArrow(aligned, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                            "count_sum long, groups string, rare array<struct<pair: long, links: long>>")
    if not least:
        return rows.drop("rare")
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rest = (rows.select("row", F.inline("rare")).join(counts.where(F.col("docs") < least), "pair")
            .groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"),
                                F.sum(F.col("links") * F.col("docs")).alias("more_count")))
    return rows.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"), "groups")
