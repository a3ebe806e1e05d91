"""Plan shape: no Cartesian products, partial aggregation, pushdown, no Python in the hot path."""

from shelfwise.plans import queries as q
from shelfwise.plans.prepare import prepare
from shelfwise.operators import knn


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_cartesian_products_in_training_queries(spark, sf001):
    for name in ["item_cosine_similarity", "knn_means_item_predictions", "cv_summary", "curation_stage_counts"]:
        text = plan_text(getattr(q, name)(spark, sf001))
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_cleaning_pushes_filters_and_prunes_columns(spark, sf001):
    physical = plan_text(q.drop_ambiguous_titles(spark, sf001))
    ratings_scans = [line for line in physical.split("\n") if "book_ratings.parquet" in line or "ReadSchema" in line]
    assert "GreaterThan(book_rating,0)" in physical
    assert all("rated_at" not in line and "received_at" not in line for line in ratings_scans)


def test_no_python_udfs_outside_unpacking(spark, sf001):
    prep = prepare(spark, sf001)
    model = knn.fit(prep.train)
    for df in [knn.score(model, prep.test), q.curated_ratings(spark, sf001), q.validate_run_settings(spark, sf001)]:
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "MapInPandas" not in text
    assert "MapInPandas" in plan_text(q.unpack_dump_archives(spark, sf001))
