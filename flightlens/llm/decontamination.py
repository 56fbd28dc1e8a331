"""Benchmark passages in documents: SimHash windows of each item's size, then exact similarity."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.tables import KeyTable
from flightlens.llm.texts import AT_PUNCTUATION, BASE, buffers, mix, shingles, slices, word_hashes

SHINGLE = 5
#: Fingerprints of 64 bits in 8 blocks: within 20 bits, some block differs in 2 bits at most.
RADIUS, BLOCKS, BLOCK_RADIUS = 20, 8, 2
#: Items that the tasks hold at once; more are searched in several passes.
ITEMS_AT_ONCE = 20_000

#: Characters of scripts that put no spaces between words, and the punctuation of East Asian texts.
UNSPACED = (r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Bopomofo}\p{Yi}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
            r"\p{Tai_Le}\p{New_Tai_Lue}\p{Tai_Tham}\p{Tai_Viet}\p{Javanese}\p{Balinese}])")
EAST_ASIAN_SIGNS = (r"[\x{3000}-\x{3003}\x{3008}-\x{3020}\x{3030}\x{30FB}"
                    r"\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]")

BITS = np.array([bin(x).count("1") for x in range(256)], dtype=np.uint8)


def fingerprints(votes: np.ndarray) -> np.ndarray:
    """Eight bytes per row from summed votes of 64 bits each."""
    return np.packbits(votes > 0, axis=1)


def bit_votes(values: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of the 64 bits of a hash."""
    return np.unpackbits(values[:, None].view(np.uint8), axis=1).astype(np.int32) * 2 - 1


def pairs_of(words: np.ndarray) -> np.ndarray:
    """Hashes of all two words in a row."""
    return mix(words[:-1] * BASE + words[1:])


def prepared(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with each character of an unspaced script as a word of its own."""
    texts = pc.utf8_lower(texts)
    for pattern, put in ((EAST_ASIAN_SIGNS, " "), (UNSPACED, r" \1 ")):
        found = pc.fill_null(pc.match_substring_regex(texts, pattern), False)
        if pc.any(found).as_py():
            texts = pc.replace_with_mask(texts, found, pc.replace_substring_regex(texts.filter(found), pattern, put))
    return texts


class Items:
    """Benchmark items by their number of words, with a Hamming index for each number.

    Items too short for a shingle are kept by the hash of their whole word sequence.
    """

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        offsets, data = buffers(prepared(texts))
        words, begin = word_hashes(offsets, data, AT_PUNCTUATION)
        self.ids = ids
        self.runs, first = shingles(words, begin, SHINGLE)
        self.runs = [self.runs[a:b] for a, b in zip(first[:-1], first[1:])]
        known = np.unique(pairs_of(words))
        self.pairs = KeyTable(int(len(known)).bit_length() + 2)
        self.pairs.add(known)
        self.counts = [Counter(r.tolist()) for r in self.runs]
        self.of_size: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        sizes = np.diff(begin)
        self.short: dict[int, dict[int, list[int]]] = {}
        for row in np.flatnonzero((sizes > 0) & (sizes < SHINGLE)).tolist():
            size = int(sizes[row])
            name = int(shingles(words[begin[row]:begin[row + 1]], np.array([0, size]), size)[0][0])
            self.short.setdefault(size, {}).setdefault(name, []).append(row)
        for size in np.unique(sizes[sizes >= SHINGLE]).tolist():
            rows = np.flatnonzero(sizes == size)
            marks = fingerprints(np.array([bit_votes(self.runs[r]).sum(axis=0) for r in rows]))
            near = BITS[np.arange(256)[:, None] ^ np.arange(256)] <= BLOCK_RADIUS
            # index[block, value] marks the items whose block is near the value.
            index = np.stack([near[:, marks[:, block]] for block in range(BLOCKS)])
            self.of_size[size] = rows, marks, index

    def similarity(self, item: int, runs: np.ndarray) -> float:
        """Jaccard similarity of the shingles, each weighing as often as it comes in a text.

        It depends on the two texts alone, not on what other items hold.
        """
        shared = (self.counts[item] & Counter(runs.tolist())).total()
        return shared / (len(self.runs[item]) + len(runs) - shared)

    def search_short(self, words: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """Like ``search``, for the items under five words: the first place where all words agree."""
        for size, items in self.short.items():
            runs, first = shingles(words, begin, size)
            at = np.flatnonzero(np.isin(runs, np.array(list(items), dtype=np.uint64)))
            own = np.searchsorted(first, at, side="right") - 1
            seen = set()
            for text, name, place in zip(own.tolist(), runs[at].tolist(), (at - first[own]).tolist()):
                if (text, name) not in seen:
                    seen.add((text, name))
                    for item in items[name]:
                        yield text, item, 1.0, place, size

    def search(self, words: np.ndarray, begin: np.ndarray, least: float) -> Iterator[tuple[int, int, float, int, int]]:
        """Text, item, similarity, first word and size of the window for each pair that matches.

        Of the windows that match an item, it gives the one with the nearest fingerprint.

        A shingle of an item has no pair of words that no item has.  So a window with more than
        ``lost`` of such pairs can't reach the similarity and gets no fingerprint; and a text
        where all windows of the least size have too many needs no closer look.
        """
        yield from self.search_short(words, begin)
        if not self.of_size or len(words) < min(self.of_size):
            return
        lost = (1 - least) / (1 + least)
        unknown = np.r_[0, np.cumsum(self.pairs.find(pairs_of(words)) < 0)]
        size = min(self.of_size)
        most = max(int(lost * n) // (n // size) for n in self.of_size)
        some = np.flatnonzero(unknown[size - 1:] - unknown[:len(unknown) - size + 1] <= most)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        for own in np.unique(np.searchsorted(begin, some, side="right") - 1).tolist():
            low, high = int(begin[own]), int(begin[own + 1])
            inside = unknown[low:high]
            windows = [(size, np.flatnonzero(inside[size - 1:] - inside[:len(inside) - size + 1] <= int(lost * size)))
                       for size in self.of_size if size <= high - low]
            windows = [(size, first) for size, first in windows if len(first)]
            if not windows:
                continue
            runs, _ = shingles(words[low:high], np.array([0, high - low]), SHINGLE)
            votes = np.r_[np.zeros((1, 64), np.int32), np.cumsum(bit_votes(runs), axis=0, dtype=np.int32)]
            for size, first in windows:
                rows, marks, index = self.of_size[size]
                prints = fingerprints(votes[first + size - SHINGLE + 1] - votes[first])
                near = np.zeros((len(first), len(rows)), dtype=bool)
                for block in range(BLOCKS):
                    near |= index[block, prints[:, block]]
                window, item = np.nonzero(near)
                apart = BITS[prints[window] ^ marks[item]].sum(axis=1)
                for n in np.argsort(apart, kind="stable")[:np.count_nonzero(apart <= RADIUS)].tolist():
                    w, i = int(window[n]), int(rows[item[n]])
                    if (own, i) not in best:
                        alike = self.similarity(i, runs[first[w]:first[w] + size - SHINGLE + 1])
                        if alike >= least:
                            best[own, i] = alike, int(first[w]), size
        for (own, item), (alike, first, size) in sorted(best.items()):
            yield own, item, alike, first, size


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Find the documents that hold a passage of a benchmark.

    Every run of as many words as an item has is compared with it: first by SimHash fingerprint
    through a multi-index over its blocks, which finds all items within 20 of 64 bits, then by the
    exact similarity of their five-word shingles, with repeats.  Words are runs of letters and digits
    in lower case; in scripts without spaces, such as Chinese, Japanese and Thai, each character is one.
    Items of under five words match where a document holds exactly these words in a row.

    Returns ``doc_id``, ``item_id``, ``similarity``, ``first_word`` and ``n_words`` of the
    window with the nearest fingerprint, one row per pair.  Null and empty texts match nothing.
    Items that repeat are each reported.
    """
    schema = "doc_id long, item_id long, similarity double, first_word int, n_words int"
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL")
    passes = max(1, -(-benchmark.count() // ITEMS_AT_ONCE))
    result = None
    for number in range(passes):
        part = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).toArrow()
        ids, texts = part.column(0).to_numpy(), part.column(1).combine_chunks()

        def searched(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts) -> Iterator[pa.RecordBatch]:
            items = Items(ids, texts)
            for batch in batches:
                offsets, data = buffers(prepared(batch.column(1)))
                names = batch.column(0)
                for a, b in slices(offsets):
                    words, begin = word_hashes(
                        offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]], AT_PUNCTUATION)
                    rows = [(names[a + own].as_py(), int(ids[item]), *rest)
                            for own, item, *rest in items.search(words, begin, similarity)]
                    if rows:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), (
                                pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32()))],
                            names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

        matches = documents.mapInArrow(searched, schema)
        result = matches if result is None else result.union(matches)
    return result
