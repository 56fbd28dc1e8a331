"""Classifiers by held-out accuracy, neighbours by recall, and the pipeline from end to end."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightlens.llm import queries
from flightlens.llm.languages import marginals, text_languages, train_languages
from flightlens.llm.neighbours import nearest_neighbours
from flightlens.llm.quality import text_quality, train_quality
from flightlens.llm.samples import held_out
from flightlens.llm.toxicity import SeverityModel, toxicity, train_severity

ODD = "doc_id long, text string, score string"
ODD_ROWS = [(1, None, "x"), (2, "", None), (3, "123 !!", None), (None, "words", None), (3, "word " * 30_000, None)]


@pytest.fixture(scope="module")
def larger(data_root):
    return os.path.join(data_root, "sf0.1")


def test_languages_of_held_out_texts(spark, larger):
    docs = spark.read.parquet(f"{larger}/documents.parquet")
    found = queries.document_languages(spark, larger).join(docs.select("doc_id", "lang"), "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_label_chances_equal_a_sum_over_all_sequences():
    draw = np.random.default_rng(4)
    scores, moves, lengths = draw.normal(0, 2, (4, 5, 3)), draw.normal(0, 2, (3, 3)), np.array([1, 3, 4, 5])
    found = marginals(scores, moves, lengths)
    for chain, length in enumerate(lengths):
        want = np.zeros((length, 3))
        for labels in itertools.product(range(3), repeat=int(length)):
            weight = np.exp(sum(scores[chain, t, k] for t, k in enumerate(labels)) + sum(moves[a, b] for a, b in zip(labels, labels[1:])))
            for t, k in enumerate(labels):
                want[t, k] += weight
        assert found[chain, :length] == pytest.approx(want / want.sum(axis=1, keepdims=True))


def test_quality_of_held_out_texts(spark, larger):
    labels = spark.read.parquet(f"{larger}/labels.parquet")
    found = queries.document_quality(spark, larger).join(labels, "doc_id").where("held_out")
    right = {r[0]: r[1] for r in found.groupBy("quality").agg(
        F.avg((F.col("quality") == F.col("predicted")).cast("int"))).collect()}
    assert right[0] > 0.85 and right[1] > 0.97


def test_quality_scores_each_text_by_itself(spark):
    from flightlens.llm.quality import CHUNK, FILTERS, STEP, WIDTH, QualityModel
    draw = np.random.default_rng(3)
    model = QualityModel(draw.normal(0, 1, (WIDTH, 256, FILTERS)), draw.normal(0, 1, FILTERS), 0.3)
    # Invented texts of lengths around those of a chunk and half a chunk.
    texts = ["".join(map(chr, draw.integers(32, 300, n))) for n in (1, 5, 100, STEP, STEP + 1, CHUNK, CHUNK + 1, 1_000, 5_000)]

    def plainly(text: str) -> float:
        data = text.encode()
        starts = range(0, max(1, len(data) - STEP), STEP)
        chances = []
        for start in starts:
            places = range(start, min(start + CHUNK, len(data)))
            highest = [max(sum(model.filters[k, data[i + k] if i + k < len(data) else 0, f] for k in range(WIDTH)) for i in places)
                       for f in range(FILTERS)]
            chances.append(np.tanh(highest) @ model.weights)
        return 1 / (1 + np.exp(-np.mean(chances) - model.bias))

    rows = list(enumerate(texts))
    for order in (rows, rows[::-1], rows[4:] + rows[:4]):
        found = text_quality(spark.createDataFrame(order, "doc_id long, text string").coalesce(1), model).collect()
        assert [r.score for r in found] == [pytest.approx(plainly(text), abs=1e-9) for _, text in order]


def test_toxicity_of_held_out_texts(spark, larger):
    docs, labels = (spark.read.parquet(f"{larger}/{t}.parquet") for t in ("documents", "labels"))
    model = train_severity(docs, labels.where(~held_out("doc_id", 4, 2)))
    found = toxicity(docs, model).withColumnRenamed("toxic", "found").join(
        labels.where(held_out("doc_id", 4, 2)), "doc_id")
    share = {r[0]: r[1] for r in found.groupBy("toxic").agg(F.avg(F.col("found").cast("int"))).collect()}
    assert share[1] > 0.7 and share[0] < 0.01


def test_toxicity_model_of_many_words(spark):
    words = np.unique(np.random.default_rng(4).integers(1, 2**63, 20_000, dtype=np.uint64))
    model = SeverityModel(words, np.ones(len(words)), np.array([1.0, 2.0, 3.0]))
    docs = spark.createDataFrame([(1, "some made up words"), (2, None)], "doc_id long, text string")
    assert [r.toxic for r in toxicity(docs, model).collect()] == [False, False]


def test_models_take_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame(ODD_ROWS, ODD)
    none = spark.createDataFrame([], "doc_id long, label int, toxic int")
    names = spark.createDataFrame([(3, "en"), (1, "de")], "doc_id long, label string")
    for found in (toxicity(docs, train_severity(docs, none)), text_quality(docs, train_quality(docs, none)),
                  text_languages(docs, train_languages(docs, names)),
                  text_languages(docs, train_languages(docs, names.limit(0)))):
        assert found.count() == len(ODD_ROWS)
    named = {r.doc_id: r.lang_pred for r in text_languages(docs.where("doc_id < 3"), train_languages(docs, names)).collect()}
    assert named == {1: "und", 2: "und"}


def test_neighbours_reach_recall_and_skip_bad_vectors(spark):
    draw = np.random.default_rng(6)
    points = draw.normal(size=(3000, 32)) * draw.uniform(0.5, 2, (3000, 1))
    points[100:200] = points[100]
    rows = [(i, p.tolist(), 1.0) for i, p in enumerate(points)]
    nan = float("nan")
    rows += [(5000, None, 1.0), (5020, [0.0] * 32, 1.0), (5040, [nan] + [1.0] * 31, 1.0), (5060, [1.0], 1.0),
             (5080, [None] + [1.0] * 31, 1.0)]
    found = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double"),
                               F.col("vec_id") % 20 == 0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(got) == list(range(0, 3000, 20)) and all(len(v) == 20 for v in got.values())
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    right = [len(set(np.argsort(-scores[q], kind="stable")[:20]) & set(v)) for q, v in got.items()]
    assert np.mean(right) / 20 >= 0.9
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).isEmpty()


def test_neighbours_of_vectors_outside_tight_groups(spark):
    draw = np.random.default_rng(4)
    grouped = np.repeat(draw.normal(size=(100, 64)), 60, axis=0) + 0.05 * draw.normal(size=(6000, 64))
    apart = np.repeat(draw.normal(size=(50, 64)), 40, axis=0) + draw.normal(size=(2000, 64))
    points = np.r_[grouped, apart]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_neighbours(rows, F.expr("vec_id >= 6000 AND vec_id % 20 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    assert sorted(got) == list(range(6000, 8000, 20)) and all(len(v) == 20 for v in got.values())
    scores = points @ points.T
    np.fill_diagonal(scores, -np.inf)
    right = [len(set(np.argsort(-scores[q], kind="stable")[:20]) & v) for q, v in got.items()]
    assert np.mean(right) / 20 >= 0.9


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = before = spark.read.parquet(f"{folder}/documents.parquet").cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder).cache()
        assert after.columns == before.columns and 0 < after.count() <= docs.count(), name
        docs = after
    packed = corpus_pipeline.run(spark, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
