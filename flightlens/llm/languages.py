"""Language of texts by a linear-chain conditional random field over their words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.samples import excerpts, labelled
from flightlens.llm.texts import AT_PUNCTUATION, CODES, Powers, buffers, mix, slices, word_spans

#: Words of one chain; longer texts are read as several.
CHAIN = 64
BUCKETS = 1 << 16
#: First and last bytes of a word that are features, besides the whole word and all its trigrams.
HEADS, TAILS = (2, 3, 4), (2, 3, 4)
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Per label: weights of word features and byte trigrams by hash, and of moves between labels."""

    labels: list[str]
    words: np.ndarray
    trigrams: np.ndarray
    moves: np.ndarray


def word_features(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Feature buckets of each word, trigram bucket at each byte, word spans and first words of texts."""
    starts, ends, begin = word_spans(offsets, data, AT_PUNCTUATION)
    up, down = Powers.of(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(CODES[data] * up[:-1], out=sums[1:])
    spans = [(starts, ends), *((starts, np.minimum(starts + n, ends)) for n in HEADS),
             *((np.maximum(ends - n, starts), ends) for n in TAILS)]
    buckets = np.stack([(mix((sums[b] - sums[a]) * down[a] + np.uint64(k)) & np.uint64(BUCKETS - 1)).astype(np.int32)
                        for k, (a, b) in enumerate(spans)], axis=1)
    wide = np.r_[data, data[:1], data[:1]].astype(np.int32)
    trigrams = (wide[:-2] * 40503 ^ wide[1:-1] * 2671 ^ wide[2:] * 97) & (BUCKETS - 1)
    return buckets, trigrams, np.stack([starts, np.maximum(ends - 2, starts)], axis=1), begin


def emissions(model: LanguageModel, buckets: np.ndarray, trigrams: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Score of each label for each word: its features' weights and the mean of its trigrams'."""
    scores = sum(model.words[buckets[:, k]] for k in range(buckets.shape[1]))
    sums = np.zeros((len(trigrams) + 1, len(model.labels)))
    np.cumsum(model.trigrams[trigrams], axis=0, out=sums[1:])
    counts = np.maximum(np.diff(spans), 1)
    return scores + (sums[spans[:, 1]] - sums[spans[:, 0]]) / counts


def marginals(scores: np.ndarray, moves: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Chance of each label at each place of each chain (chains, places, labels), forward-backward.

    Places from a chain's length on are empty and take no part.
    """
    local = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    forward, back = np.empty_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0]
    for t in range(1, local.shape[1]):
        now = forward[:, t - 1] @ step * local[:, t]
        forward[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in reversed(range(local.shape[1] - 1)):
        now = (back[:, t + 1] * local[:, t + 1]) @ step.T
        back[:, t] = np.where((t < lengths - 1)[:, None], now / now.sum(axis=1, keepdims=True), 1.0)
    both = forward * back
    return both / both.sum(axis=2, keepdims=True)


def train_languages(documents: DataFrame, languages: DataFrame, rows: int = 1_500, pieces: int = 4,
                    length: int = 400, turns: int = 6, rate: float = 0.3) -> LanguageModel:
    """Fit a model on about ``rows`` texts; ``languages`` has ``doc_id`` and the string ``label``.

    Of a longer text, ``pieces`` parts of ``length`` characters from its start to its end are
    learned from, and only these are gathered.  Words are dealt out in runs of random length, so
    that chains change between languages as code-switched text does.
    """
    parts = F.array_join(excerpts(F.col("text"), pieces, length), " ")
    sample = labelled(documents, languages, rows).select(parts.alias("text"), "label").toArrow().combine_chunks()
    texts = pc.utf8_lower(pc.fill_null(sample.column("text").combine_chunks(), ""))
    names = sample.column("label").to_pylist()
    labels = sorted(set(names))
    size = len(labels)
    model = LanguageModel(labels, np.zeros((BUCKETS, size)), np.zeros((BUCKETS, size)), np.zeros((size, size)))
    draw = np.random.default_rng(3)
    buckets, spans, lists, truth, runs = [], [], [], [], []
    offsets, data = buffers(texts)
    base = count = 0
    for a, b in slices(offsets):
        own, trigrams, edges, begin = word_features(offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]])
        lists.append(trigrams)
        for row in range(a, b):
            first, last = begin[row - a], begin[row - a + 1]
            while first < last:
                end = min(last, first + int(draw.integers(4, 40)))
                buckets.append(own[first:end])
                spans.append(edges[first:end] + base)
                truth.append(np.full(end - first, labels.index(names[row])))
                runs.append(np.arange(count, count + end - first))
                count += end - first
                first = end
        base += len(trigrams)
    if size < 2 or count < CHAIN:
        return model
    order = np.concatenate([runs[i] for i in draw.permutation(len(runs))])
    chains = order[:len(order) // CHAIN * CHAIN].reshape(-1, CHAIN)
    buckets, spans, truth = np.concatenate(buckets), np.concatenate(spans), np.concatenate(truth)
    trigrams = np.concatenate(lists)
    squares = [np.full(w.shape, 1e-2) for w in (model.words, model.trigrams, model.moves)]

    def update(weights: np.ndarray, square: np.ndarray, gradient: np.ndarray) -> None:
        square += gradient**2
        weights += rate * gradient / np.sqrt(square)

    for _ in range(turns):
        for part in np.array_split(draw.permutation(len(chains)), max(1, len(chains) // 200)):
            at = chains[part].ravel()
            lengths = np.maximum(np.diff(spans[at])[:, 0], 1)
            places = np.repeat(spans[at, 0] - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())
            owner = np.repeat(np.arange(len(at)), lengths)
            tri = trigrams[places]
            scores = sum(model.words[buckets[at, k]] for k in range(buckets.shape[1]))
            for k in range(size):
                scores[:, k] += np.bincount(owner, model.trigrams[tri, k], len(at)) / lengths
            chance = marginals(scores.reshape(-1, CHAIN, size), model.moves, np.full(len(part), CHAIN))
            right = np.eye(size)[truth[at]].reshape(chance.shape)
            miss = (right - chance).reshape(-1, size)
            by_word, by_trigram = np.zeros_like(model.words), np.zeros_like(model.trigrams)
            for k in range(size):
                by_word[:, k] = np.bincount(buckets[at].ravel(), np.repeat(miss[:, k], buckets.shape[1]), BUCKETS)
                by_trigram[:, k] = np.bincount(tri, (miss[:, k] / lengths)[owner], BUCKETS)
            moved = (np.einsum("cti,ctj->ij", right[:, :-1], right[:, 1:])
                     - np.einsum("cti,ctj->ij", chance[:, :-1], chance[:, 1:]))
            for weights, square, gradient in zip((model.words, model.trigrams, model.moves), squares,
                                                 (by_word, by_trigram, moved / CHAIN)):
                update(weights, square, gradient)
    return model


def text_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every word of every whole text, and name the language that most words have.

    Returns one row per input row: ``doc_id``, ``lang_pred`` and ``score``, the language's share of
    all words by their chances.  A null text, or one without a letter, is ``und`` with score 0.
    Other columns of the input are ignored.
    """
    size = len(model.labels)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column(1), "")
            lettered = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            offsets, data = buffers(pc.utf8_lower(texts))
            for a, b in slices(offsets, 1 << 19):
                buckets, trigrams, spans, begin = word_features(
                    offsets[a:b + 1] - offsets[a], data[offsets[a]:offsets[b]])
                counts = np.diff(begin)
                chains = -(-counts // CHAIN)
                first = np.r_[0, np.cumsum(chains)]
                place = np.arange(begin[-1]) + np.repeat(first[:-1] * CHAIN - begin[:-1], counts)
                scores = np.zeros((first[-1] * CHAIN, size))
                scores[place] = emissions(model, buckets, trigrams, spans)
                # Only a text's last chain may be shorter.
                lengths = np.full(first[-1], CHAIN)
                full = counts > 0
                lengths[first[1:][full] - 1] = (counts[full] - 1) % CHAIN + 1
                chance = marginals(scores.reshape(-1, CHAIN, size), model.moves, lengths).reshape(-1, size)[place]
                owner = np.repeat(np.arange(b - a), counts)
                shares = np.stack([np.bincount(owner, chance[:, k], b - a) for k in range(size)], axis=1)
                shares = shares / np.maximum(counts, 1)[:, None]
                good = lettered[a:b] & (counts > 0)
                best = shares.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a),
                     pa.array([model.labels[i] if g else UNKNOWN for i, g in zip(best.tolist(), good.tolist())]),
                     pa.array(np.where(good, np.minimum(shares.max(axis=1), 1), 0.0))],
                    names=["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    if not size:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(named, "doc_id long, lang_pred string, score double")
