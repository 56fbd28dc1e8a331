"""Near-duplicate documents: MinHash signatures joined through inverted coordinate lists."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.components import connected_components
from flightlens.llm.groups import column, in_blocks, whole_groups
from flightlens.llm.texts import mix, shingle_sets
from flightlens.session import shared_dir

COORDINATES = 24
#: Highest chance that two documents exactly at the similarity share too few coordinates.
MISSED = 1e-5
#: Postings of one list, and shingles of one family, that a task takes at once.
LIST_LIMIT = 20_000
FAMILY_LIMIT = 4_000_000

SEEDS = np.random.default_rng(7).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)


def least_matches(similarity: float, coordinates: int = COORDINATES, missed: float = MISSED) -> int:
    """Most coordinates that similar documents may be asked to share without losing pairs."""
    chance, count = 0.0, 0
    while count < coordinates:
        chance += comb(coordinates, count) * similarity**count * (1 - similarity)**(coordinates - count)
        if chance > missed:
            break
        count += 1
    return max(1, count)


def signatures(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, set size, two hashes that name the shingle set, and its MinHash coordinates."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, values, first in shingle_sets(batch.column(1), words):
                counts = np.diff(first)
                full = np.flatnonzero(counts)
                heads = first[:-1][full]
                names = np.zeros((2, b - a), dtype=np.uint64)
                marks = np.zeros((b - a, COORDINATES), dtype=np.uint32)
                if len(full):
                    names[0, full] = np.add.reduceat(values, heads)
                    names[1, full] = np.add.reduceat(mix(values), heads)
                    for k, seed in enumerate(SEEDS):
                        marks[full, k] = np.minimum.reduceat(values * seed, heads) >> np.uint64(32)
                ends = pa.array(np.arange(0, marks.size + 1, COORDINATES, dtype=np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a).cast(pa.int64()), pa.array(counts.astype(np.int64)),
                    pa.array(names[0].view(np.int64)), pa.array(names[1].view(np.int64)),
                    pa.ListArray.from_arrays(ends, pa.array(marks.ravel().view(np.int32))),
                ], names=["doc_id", "n_shingles", "set_a", "set_b", "signature"])

    return documents.select("doc_id", "text").mapInArrow(
        signed, "doc_id long, n_shingles long, set_a long, set_b long, signature array<int>")


def linked(size: int, near) -> np.ndarray:
    """First row of each row's component, where ``near(i, rows)`` tells which rows are linked to i.

    A row that has joined a component isn't compared with its other members again.
    """
    roots = np.arange(size)
    left = np.arange(1, size)
    root, queue = 0, [0]
    while len(left):
        if not queue:
            root, left = int(left[0]), left[1:]
            queue = [root]
            continue
        hit = near(queue.pop(), left)
        roots[left[hit]] = root
        queue += left[hit].tolist()
        left = left[~hit]
    return roots


def links(ids: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    moved = roots != np.arange(len(roots))
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[moved]), pa.array(ids[roots[moved]])], names=["a", "b"])


def families(sets: DataFrame, matches: int) -> DataFrame:
    """Documents joined by chains of signatures that share at least ``matches`` coordinates.

    Two such signatures agree on one of the first ``COORDINATES - matches + 1`` coordinates, so
    only these are posted.  Collisions are counted within each list of documents that have
    the same value there; pairs already joined through others are skipped.
    """
    posted = sets.select(
        "doc_id", "signature",
        F.posexplode(F.slice("signature", 1, COORDINATES - matches + 1)).alias("place", "value"))
    sizes = posted.groupBy("place", "value").agg(F.count("*").alias("weight")).where("weight > 1")
    keys = ["place", "value", "block_a", "block_b"]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, keys):
            ids = column(table, "doc_id")
            marks = table.column("signature").combine_chunks().flatten().to_numpy()
            marks = marks.reshape(-1, COORDINATES)
            roots = np.arange(len(ids))
            pairs = starts[:-1][np.diff(starts) == 2]
            hit = (marks[pairs] == marks[pairs + 1]).sum(axis=1) >= matches
            roots[pairs[hit] + 1] = pairs[hit]
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                if b - a > 2:
                    own = marks[a:b]
                    roots[a:b] = a + linked(
                        b - a, lambda i, rows: (own[rows] == own[i]).sum(axis=1) >= matches)
            yield links(ids, roots)

    postings = in_blocks(posted, ["place", "value"], sizes, LIST_LIMIT, "doc_id")
    return connected_components(
        postings.repartition(*keys).sortWithinPartitions(*keys, "doc_id")
        .select(*keys, "doc_id", "signature").mapInArrow(counted, "a long, b long"))


def confirmed(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each family that hold on the full shingle sets of whole texts."""
    keys = ["component", "block_a", "block_b"]
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("weight"))
    members = in_blocks(members, ["component"], sizes, FAMILY_LIMIT, "doc_id")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, keys):
            ids, texts = column(table, "doc_id"), table.column("text").combine_chunks()
            for a, b in zip(starts[:-1].tolist(), starts[1:].tolist()):
                sets = [values[x:y] for _, _, values, first in shingle_sets(texts.slice(a, b - a), words)
                        for x, y in zip(first[:-1], first[1:])]
                yield links(ids[a:b], linked(b - a, similar(sets, percent)))

    return (documents.select("doc_id", "text").join(members.select(*keys, "doc_id"), "doc_id")
            .repartition(*keys).sortWithinPartitions(*keys, "doc_id")
            .select(*keys, "doc_id", "text").mapInArrow(compared, "a long, b long"))


def similar(sets: list[np.ndarray], percent: int):
    """A test of one set against many: 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    names, places = np.unique(np.concatenate(sets), return_inverse=True)
    first = np.r_[0, np.cumsum(sizes)]
    marked = np.zeros(len(names), dtype=np.int32)
    held = {"rows": np.arange(len(sets)), "places": places}

    def near(i: int, rows: np.ndarray) -> np.ndarray:
        if 2 * len(rows) < len(held["rows"]):
            held["rows"] = rows
            held["places"] = np.concatenate([places[first[r]:first[r + 1]] for r in rows])
        marked[places[first[i]:first[i + 1]]] = 1
        kept = held["rows"]
        shared = np.add.reduceat(marked[held["places"]], np.r_[0, np.cumsum(sizes[kept])[:-1]])
        marked[places[first[i]:first[i + 1]]] = 0
        shared = shared[np.searchsorted(kept, rows)]
        return 100 * shared >= percent * (sizes[rows] + sizes[i] - shared)

    return near


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles are at least ``percent`` % alike.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  The
    set of a shorter text is its whole word sequence; a text without words (or null) has an
    empty set and is like no other.

    1. Each distinct shingle set gets a MinHash signature; equal sets go on as one.
    2. An inverted join over signature coordinates finds families that may be alike.
    3. Each family's links are confirmed on the full shingle sets, one family to a task.
       Oversized lists and families are cut into pairs of blocks that cover all pairs.
    4. Connected documents get the smallest ``doc_id`` of their component.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``
    (whether the document is the one of its component that stays).  Other columns of the
    input are ignored.  Rows without a ``doc_id`` are left out; of rows that repeat a
    ``doc_id`` each is returned, and all are joined.
    """
    shared_dir(documents.sparkSession)
    documents = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    signed = signatures(documents, words).checkpoint()
    same = ["n_shingles", "set_a", "set_b"]
    sets = (signed.where("n_shingles > 0").groupBy(*same)
            .agg(F.min(F.struct("doc_id", "signature")).alias("first"))
            .select(*same, "first.*").checkpoint())
    groups = families(sets, least_matches(percent / 100))
    members = groups.join(sets, groups.id == sets.doc_id).select("component", "doc_id", "n_shingles")
    found = confirmed(documents, members, words, percent)
    copies = signed.join(sets.select(*same, F.col("doc_id").alias("first_id")), same, "left")
    twice = (signed.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1"))
    repeated = (copies.join(twice, "doc_id", "left_semi").where("first_id IS NOT NULL")
                .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    components = connected_components(found.union(repeated))
    label = F.coalesce("component", "first_id", "doc_id")
    return (copies.join(components, copies.first_id == components.id, "left")
            .select("doc_id", "n_shingles", label.alias("component_id"),
                    (F.col("doc_id") == label).alias("kept")))
