"""Model jobs over whole tables: training set, feature vector, saved models and their scores."""

from __future__ import annotations

import threading

import pytest
from pyspark.sql import functions as F
from flightlens.operators.enrich import DASHBOARD_COLUMNS
from flightlens.plans import inputs, loads, model, reporting


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    return model.training_rows(spark, sf0001)


def test_retraining_promotes_the_better_model(spark, rows, tmp_path):
    months = sorted(r[0] for r in rows.select("file_period").distinct().collect())
    folder = str(tmp_path / "models")
    found = {r.model: r for r in model.retrain(rows, folder, {"maxIter": 3}).collect()}
    champion, challenger = found["champion"], found["challenger"]
    assert (champion.first_period, champion.last_period) == (months[0], months[-3])
    assert (challenger.first_period, challenger.last_period) == (months[0], months[-2])
    assert challenger.train_rows == rows.where(F.col("file_period") < months[-1]).count() > champion.train_rows
    assert champion.test_rows == challenger.test_rows == rows.where(F.col("file_period") == months[-1]).count()
    assert challenger.serving == (challenger.pr_area > champion.pr_area) != champion.serving
    path = model.serving_model(spark, folder)
    assert path.endswith("challenger" if challenger.serving else "champion")
    assert model.score_saved(spark, path, rows.limit(5)).count() == 5
    with pytest.raises(ValueError, match="three months"):
        model.retrain(rows.where(F.col("file_period") >= months[-2]), folder)


def test_contract_check_names_a_broken_column(spark, sf0001):
    report = reporting.dashboard_contract_check(spark, sf0001).collect()
    assert [r.column for r in report] == DASHBOARD_COLUMNS and all(r.ok for r in report)
    broken = inputs.dashboard(spark, sf0001).withColumn("OriginState", F.lit(None).cast("string"))
    with pytest.raises(loads.RefusedLoad, match="OriginState"):
        loads.check_dashboard(broken)
