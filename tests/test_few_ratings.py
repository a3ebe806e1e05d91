"""Training, scoring and recommending before any reader or book passes the activity thresholds."""

import os

import pytest

from shelfwise.plans import queries as q


@pytest.fixture(scope="module")
def young_service(spark, data_root, tmp_path_factory):
    """The tables of a service with a hundred ratings."""
    folder = str(tmp_path_factory.mktemp("young"))
    for name in ("book_ratings", "book_catalog", "score_requests", "reader_profiles", "run_settings", "dump_archives"):
        table = spark.read.parquet(os.path.join(data_root, "sf0.001", f"{name}.parquet"))
        few = {"book_ratings": ("received_at", 100), "run_settings": ("setting_id", 4)}.get(name)
        (table.orderBy(few[0]).limit(few[1]) if few else table).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", [q.score_requests_with_factor_model])
def test_requests_get_null_estimates(spark, young_service, query):
    scored = query(spark, young_service).collect()
    assert len(scored) == spark.read.parquet(f"{young_service}/score_requests.parquet").count()
    assert all(r["estimate"] is None for r in scored)


@pytest.mark.parametrize("query", [q.compare_models, q.compare_models_refit, q.run_workflow])
def test_comparisons_have_null_errors(spark, young_service, query):
    metrics = query(spark, young_service).collect()
    assert len(metrics) % 12 == 0 and metrics
    assert all(r["value"] is None for r in metrics)


def test_other_training_reports_are_empty(spark, young_service):
    for query in (q.knn_means_item_predictions, q.rank_heldout_books, q.item_pearson_baseline_similarity, q.baseline_biases):
        assert query(spark, young_service).filter("false").count() == 0
        query(spark, young_service).collect()
    assert q.evaluate_holdout(spark, young_service).count() == 2
    q.tune_neighbourhood_model(spark, young_service).collect()
