"""Toxicity severity by cumulative-link ordinal regression on the words of a text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.samples import labelled
from flightlens.llm.tables import KeyTable
from flightlens.llm.texts import AT_PUNCTUATION, buffers, distinct, slices, word_hashes

#: Besides whole words, their first bytes are features, which stand for stems.
HEADS = (4, 5, 6)
GRADES = 4
#: Distinct marker words from which a toxic document has grade 2 and grade 3.
GRADE_MARKERS = (3, 5)


@dataclass(frozen=True)
class SeverityModel:
    """Weights of words (by hash), shared by all grades, and an ascending threshold per grade."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def features(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature hashes of the words of each text, and the first of each text."""
    words, begin = word_hashes(offsets, data, AT_PUNCTUATION, HEADS)
    return words.ravel(), begin * (1 + len(HEADS))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def fit_severity(present: np.ndarray, grades: np.ndarray, steps: int = 400, rate: float = 0.05,
                 sparsity: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of P(grade > k) = sigmoid(x . w - threshold k).

    ``present`` has a row per text and a 0/1 column per word.  Small weights are pulled to 0.
    """
    top = int(grades.max())
    weights = np.zeros(present.shape[1])
    start, gaps = 2.0, np.zeros(max(top - 1, 0))
    moment = [np.zeros(len(weights) + 1 + len(gaps)) for _ in range(2)]
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        thresholds = start + np.r_[0, np.cumsum(np.exp(gaps))]
        score = present @ weights
        above = np.c_[np.ones(len(score)), sigmoid(score[:, None] - thresholds), np.zeros(len(score))]
        chance = np.maximum(above[rows, grades] - above[rows, grades + 1], 1e-9)
        slope = above * (1 - above)
        by_score = (slope[rows, grades] - slope[rows, grades + 1]) / chance
        by_threshold = np.zeros((len(score), top + 2))
        by_threshold[rows, grades] = -slope[rows, grades] / chance
        by_threshold[rows, grades + 1] += slope[rows, grades + 1] / chance
        each = by_threshold[:, 1:-1].mean(axis=0)
        gradient = -np.r_[by_score @ present / len(score), each.sum(),
                          np.cumsum(each[::-1])[::-1][1:] * np.exp(gaps)]
        moment[0] = 0.9 * moment[0] + 0.1 * gradient
        moment[1] = 0.99 * moment[1] + 0.01 * gradient**2
        move = rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-6)
        weights = weights - move[:len(weights)]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * sparsity * 50, 0)
        start, gaps = start - move[len(weights)], gaps - move[len(weights) + 1:]
    return weights, start + np.r_[0, np.cumsum(np.exp(gaps))]


def one_of_copies(places: np.ndarray, owner: np.ndarray, texts: int, words: int) -> np.ndarray:
    """Marks one text of each group that has the same two of its rarer words in front.

    Copies would make all their words look telling.  Words are ordered by two random draws.
    """
    rare = np.bincount(places, minlength=words)[places] <= max(3, texts // 50)
    heads = []
    for seed in range(2):
        head = np.full(texts, words)
        np.minimum.at(head, owner[rare], np.random.default_rng(seed).permutation(words)[places[rare]])
        heads.append(head)
    _, first = np.unique(np.stack(heads, axis=1), axis=0, return_index=True)
    one = np.zeros(texts, dtype=bool)
    one[first] = True
    return one | (heads[0] == words)


def association(a: np.ndarray, b: np.ndarray, all_a: int, all_b: int) -> np.ndarray:
    """The G statistic of words found in ``a`` of ``all_a`` and in ``b`` of ``all_b`` texts."""
    total = 0
    for found, out_of in ((a, all_a), (b, all_b)):
        share = (a + b) / (all_a + all_b)
        for n, expected in ((found, out_of * share), (out_of - found, out_of * (1 - share))):
            total = total + np.where(n > 0, n * np.log(np.maximum(n, 1e-9) / np.maximum(expected, 1e-9)), 0)
    return 2 * total


def train_severity(documents: DataFrame, labels: DataFrame, rows: int = 4_000) -> SeverityModel:
    """Fit a model on about ``rows`` labelled documents; ``labels`` has ``doc_id`` and 0/1 ``toxic``.

    Labels don't tell how severe a toxic text is, so grades are made from them: toxic texts get
    grade 1, or more with more distinct markers, the words found almost only in toxic texts.
    The model sees only words whose link with the label is beyond chance among all words, and
    at least a twenty-fifth as strong as the strongest.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = buffers(pc.utf8_lower(batch.column(0)))
            for a, b in slices(offsets):
                values, first = distinct(*features(offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]]))
                yield pa.RecordBatch.from_arrays([
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.view(np.int64))),
                    batch.column(1).slice(a, b - a)], names=["words", "toxic"])

    sample = (labelled(documents, labels.select("doc_id", F.col("toxic").cast("int").alias("label")), rows)
              .mapInArrow(hashed, "words array<long>, toxic int").toArrow().combine_chunks())
    toxic = sample.column("toxic").to_numpy() > 0
    if not toxic.any() or toxic.all():
        limit = -np.inf if toxic.any() else np.inf
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(GRADES - 1, limit))
    lists = sample.column("words").combine_chunks()
    names, places = np.unique(lists.flatten().to_numpy().view(np.uint64), return_inverse=True)
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    one = one_of_copies(places, owner, len(lists), len(names))
    toxic, places, owner = toxic[one], places[one[owner]], (np.cumsum(one) - 1)[owner[one[owner]]]
    of_toxic = np.bincount(places, toxic[owner], len(names))
    of_others = np.bincount(places, ~toxic[owner], len(names))
    strength = association(of_toxic, of_others, toxic.sum(), (~toxic).sum())
    chosen = np.flatnonzero(strength > max(2 * np.log(len(names)) + 5, strength.max() / 25))
    column = np.full(len(names), -1)
    column[chosen] = np.arange(len(chosen))
    present = np.zeros((len(toxic), len(chosen)), dtype=np.float32)
    known = column[places] >= 0
    present[owner[known], column[places[known]]] = 1
    markers = of_toxic[chosen] / toxic.sum() > 20 * (of_others[chosen] + 0.5) / (~toxic).sum()
    count = present[:, markers].sum(axis=1)
    grades = np.where(toxic, 1 + sum(count >= m for m in GRADE_MARKERS), 0)
    weights, thresholds = fit_severity(present, grades)
    used = weights != 0
    return SeverityModel(names[chosen][used], weights[used],
                         np.r_[thresholds, np.full(GRADES - 1 - len(thresholds), np.inf)])


def toxicity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Grade the severity of every whole text.

    Returns one row per input row: ``doc_id``, ``severity`` (expected grade, 0 to 3), ``grade``
    (the likeliest) and ``toxic`` (grade 1 or more is likelier than not).  A null or empty text
    has no words and is scored as such.  Other columns of the input are ignored.
    """
    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = KeyTable(len(model.words).bit_length() + 2)
        table.add(model.words)
        for batch in batches:
            offsets, data = buffers(pc.utf8_lower(batch.column(1)))
            for a, b in slices(offsets):
                words, begin = features(offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]])
                found = table.find(words)
                hits = np.flatnonzero(found >= 0)
                owner = np.searchsorted(begin, hits, side="right") - 1
                pairs = np.unique(owner * (len(model.words) + 1) + found[hits])
                owner, found = np.divmod(pairs, len(model.words) + 1)
                score = np.bincount(owner, model.weights[found], b - a)
                above = sigmoid(score[:, None] - model.thresholds)
                chances = -np.diff(np.c_[np.ones(b - a), above, np.zeros(b - a)], axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(above.sum(axis=1)),
                     pa.array(chances.argmax(axis=1).astype(np.int32)), pa.array(above[:, 0] > 0.5)],
                    names=["doc_id", "severity", "grade", "toxic"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(graded, "doc_id long, severity double, grade int, toxic boolean"))
