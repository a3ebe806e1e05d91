"""The training job's metrics, runs and saved models against reports that compute the same in other ways."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, evaluation
from shelfwise.plans import queries as q
from shelfwise.plans import workflow
from shelfwise.plans.prepare import prepare

MODELS = ["knnbasic", "knnmeans", "svd"]


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    """Metrics of two runs of the job over the same tables, and where it wrote."""
    root = str(tmp_path_factory.mktemp("training"))
    run = lambda: workflow.compare_models(spark, sf001, metrics_path=f"{root}/metrics", registry_root=f"{root}/models")
    return [{(r["model"], r["metric"]): r["value"] for r in run().collect()} for _ in range(2)], root


def test_neighbourhood_metrics_equal_the_reports(spark, sf001, trained):
    (found, again), _ = trained
    assert sorted({m for m, _ in found}) == MODELS and len(found) == 12
    assert np.allclose([found[k] for k in sorted(found)], [again[k] for k in sorted(found)])
    for row in q.cv_summary(spark, sf001).collect():
        assert np.isclose(found[row["model"], "crossval_rmse"], row["crossval_rmse"])
        assert np.isclose(found[row["model"], "crossval_mae"], row["crossval_mae"])
    held = evaluation.holdout_errors(q.holdout_with_last_fold_model(spark, sf001), "knnmeans").first()
    assert np.isclose(found["knnmeans", "test_rmse"], held["test_rmse"]) and np.isclose(found["knnmeans", "test_mae"], held["test_mae"])


def test_the_default_factor_model_beats_the_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    prep = prepare(spark, folder)
    mean = prep.train.agg(F.avg("rating")).first()[0]
    held = q.factor_holdout_predictions(spark, folder).agg(
        F.count("*").alias("n"), F.avg((F.col("rating") - F.col("estimate")) ** 2).alias("own"), F.avg((F.col("rating") - mean) ** 2).alias("mean")
    ).first()
    assert held["n"] == prep.test.count() and held["own"] < held["mean"]
    folds = evaluation.factor_fold_errors(prep.folds).join(
        prep.folds.groupBy("fold").agg(F.count("*").alias("rows"), F.stddev_pop("rating").alias("spread")), "fold"
    )
    assert all(r["n"] == r["rows"] and r["rmse"] < r["spread"] for r in folds.collect())


def test_splits_of_one_job_share_the_cleaning(spark, data_root, monkeypatch):
    tables, done, curate = os.path.join(data_root, "sf0.001"), [], cleaning.curate
    monkeypatch.setattr(cleaning, "curate", lambda *given: done.append(1) or curate(*given))
    shared = workflow.Evaluations(spark, tables)
    for seed, fraction in ((1, 0.8), (2, 0.5)):
        found, alone = shared.split(seed, fraction), prepare(spark, tables, seed, fraction)
        assert sorted(found.split.collect()) == sorted(alone.split.collect())
    assert len(done) == 3  # one for both splits, and one for each that was made alone
