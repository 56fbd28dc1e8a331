"""Text quality by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.samples import excerpts, labelled
from flightlens.llm.texts import buffers, slices

WIDTH, FILTERS = 6, 8
#: Bytes of a chunk, and from one chunk's start to the next; chunks overlap by half.
CHUNK = 256
STEP = CHUNK // 2


@dataclass
class QualityModel:
    """Filters (place, byte, filter), and the weights and bias that combine their pooled answers."""

    filters: np.ndarray
    weights: np.ndarray
    bias: float


def padded(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with zero bytes after each, and where every byte stands there."""
    place = np.arange(len(data)) + np.repeat(np.arange(len(offsets) - 1) * WIDTH, np.diff(offsets))
    wide = np.zeros(len(data) + len(offsets) * WIDTH, dtype=np.uint8)
    wide[place] = data
    return wide, place


def answers(filters: np.ndarray, wide: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Every filter's answer at every byte of the padded texts."""
    pairs = wide[:-1].astype(np.int32) << 8 | wide[1:]
    total = 0
    for k in range(0, WIDTH, 2):
        table = (filters[k][:, None] + filters[k + 1][None]).reshape(-1, filters.shape[2])
        total = total + table[pairs[place + k]]
    return total


def steps(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First bytes of the half chunks of all texts, and the first half chunk of each text."""
    counts = -(-np.diff(offsets) // STEP)
    first = np.r_[0, np.cumsum(counts)]
    return np.arange(first[-1]) * STEP + np.repeat(offsets[:-1] - first[:-1] * STEP, counts), first


def chunks(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second half of each chunk, and its text; ``first`` is the first half chunk of each text.

    Two half chunks in a row make a chunk; a text of up to half a chunk is one by itself.
    """
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    follows = np.r_[owner[1:] == owner[:-1], False][:len(owner)]
    keep = np.flatnonzero(follows | np.r_[True, ~follows[:-1]][:len(owner)])
    return keep, keep + follows[keep], owner[keep]


def pooled(filters: np.ndarray, offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Highest answer of each filter in each chunk, and the text of each chunk."""
    starts, first = steps(offsets)
    if not len(starts):
        return np.zeros((0, filters.shape[2])), np.zeros(0, dtype=np.int64)
    half = np.maximum.reduceat(answers(filters, *padded(offsets, data)), starts, axis=0)
    one, other, owner = chunks(first)
    return np.maximum(half[one], half[other]), owner


def probability(model: QualityModel, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Each text's chance of label 1, from the mean over all its chunks; 0 for an empty text."""
    highest, owner = pooled(model.filters, offsets, data)
    texts = len(offsets) - 1
    score = np.bincount(owner, np.tanh(highest) @ model.weights, texts) / np.maximum(np.bincount(owner, minlength=texts), 1)
    return np.where(np.diff(offsets) > 0, 0.5 * (1 + np.tanh((score + model.bias) / 2)), 0.0)


def train_quality(documents: DataFrame, labels: DataFrame, rows: int = 3_000, pieces: int = 4,
                  turns: int = 25, rate: float = 0.02) -> QualityModel:
    """Fit a network on about ``rows`` texts; ``labels`` has ``doc_id`` and the 0/1 ``label``.

    Of a longer text, ``pieces`` chunks from its start to its end are learned from, and only these are
    gathered.  Both labels weigh the same.
    """
    sample = (labelled(documents, labels, rows).select(excerpts(F.col("text"), pieces, CHUNK).alias("parts"), "label")
              .toArrow().combine_chunks())
    parts = sample.column("parts").combine_chunks()
    offsets, data = buffers(parts.flatten())
    # First part of each text.
    heads = np.r_[0, np.cumsum(parts.value_lengths().to_numpy())]
    truth = sample.column("label").to_numpy().astype(float)
    draw = np.random.default_rng(5)
    model = QualityModel(draw.normal(0, 0.3, (WIDTH, 256, FILTERS)), draw.normal(0, 0.5, FILTERS), 0.0)
    if not 0 < truth.sum() < len(truth):
        model.weights, model.bias = np.zeros(FILTERS), 20.0 if truth.any() else -20.0
        return model
    share = np.where(truth > 0, 0.5 / truth.mean(), 0.5 / (1 - truth.mean()))
    full = np.flatnonzero(offsets[heads[1:]] > offsets[heads[:-1]])
    weights = [model.filters, model.weights, np.zeros(1)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    turn = 0
    for _ in range(turns):
        for part in np.array_split(draw.permutation(full), max(1, len(truth) // 150)):
            turn += 1
            text = np.concatenate([data[offsets[heads[i]]:offsets[heads[i + 1]]] for i in part])
            own = np.r_[0, np.cumsum(np.concatenate([np.diff(offsets[heads[i]:heads[i + 1] + 1]) for i in part]))]
            wide, place = padded(own, text)
            begin, halves = steps(own)
            given = answers(model.filters, wide, place)
            half = np.maximum.reduceat(given, begin, axis=0)
            one, other, piece = chunks(halves)
            owner = np.repeat(np.arange(len(part)), np.diff(heads)[part])[piece]
            count = np.bincount(owner, minlength=len(part))[owner]
            bent = np.tanh(np.maximum(half[one], half[other]))
            score = np.bincount(owner, bent @ model.weights / count, len(part)) + weights[2][0]
            miss = (truth[part] - 0.5 * (1 + np.tanh(score / 2))) * share[part] / len(part)
            back = (miss[owner] / count)[:, None]
            slope = back * model.weights * (1 - bent**2)
            by_filter = np.zeros_like(model.filters)
            # The slope goes to the place of the highest answer only.
            step = np.repeat(np.arange(len(begin)), np.diff(np.r_[begin, len(text)]))
            for f in range(FILTERS):
                at = np.flatnonzero(given[:, f] == half[step, f])
                at = place[at[np.r_[True, np.diff(step[at]) > 0]]]
                at = np.where(half[one, f] >= half[other, f], at[one], at[other])
                for k in range(WIDTH):
                    by_filter[k, :, f] = np.bincount(wide[at + k], slope[:, f], 256)
            for w, m, v, g in zip(weights, first, second, (by_filter, (back * bent).sum(axis=0), np.array([miss.sum()]))):
                m += 0.1 * (g - m)
                v += 0.01 * (g**2 - v)
                w += rate * (m / (1 - 0.9**turn)) / (np.sqrt(v / (1 - 0.99**turn)) + 1e-8)
    model.bias = float(weights[2][0])
    model.filters = model.filters.astype(np.float32)
    return model


def text_quality(documents: DataFrame, model: QualityModel, good: float = 0.7) -> DataFrame:
    """Score every whole text.

    Returns one row per input row: ``doc_id``, ``score`` (0 to 1, higher for better texts) and
    ``predicted`` (1 if the score is ``good`` or more).  A null or empty text scores 0.  Other
    columns of the input are ignored.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets, data = buffers(batch.column(1))
            for a, b in slices(offsets):
                chances = probability(model, offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(chances), pa.array((chances >= good).astype(np.int32))],
                    names=["doc_id", "score", "predicted"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(scored, "doc_id long, score double, predicted int"))
