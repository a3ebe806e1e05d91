"""Fits that hold only the similarities their targets need."""

import numpy as np
import pytest

from shelfwise.operators import knn, scoring, similarity
from shelfwise.plans import queries as q
from tests.oracle import compare


@pytest.fixture(scope="module")
def ratings(spark):
    """Made-up ratings: 80 readers, 60 books, some of them popular, and one reader of everything."""
    rng = np.random.default_rng(11)
    rated = {(u, int(b)) for u in range(80) for b in 60 * rng.random(12) ** 2} | {(0, b) for b in range(60)}
    return spark.createDataFrame([(u, f"b{b:02}", float(1 + (u * b) % 10)) for u, b in sorted(rated)], "user_id long, isbn string, rating double")


@pytest.mark.parametrize("user_based", [False, True])
@pytest.mark.parametrize("measure", similarity.MEASURES)
def test_targets_are_scored_as_by_a_whole_fit(spark, ratings, monkeypatch, measure, user_based):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 7)
    targets = spark.createDataFrame([(3, "b50"), (3, "b50"), (4, "b01"), (99, "b02"), (5, "new"), (None, "b03"), (6, None)], "user_id long, isbn string")
    whole, small = knn.fit(ratings, measure, user_based), knn.fit(ratings, measure, user_based, targets=targets)
    columns = ["user_id", "isbn", "actual_k", "round(means_estimate, 9)", "round(basic_estimate, 9)"]
    expected, found = (sorted(map(str, knn.score(model, targets).selectExpr(*columns).collect())) for model in (whole, small))
    assert found == expected and len(found) == 7
    needed = small.sims.count()
    assert 0 < needed < whole.sims.count() / 3


def test_no_requests_and_no_ratings(spark, ratings):
    requests = ratings.selectExpr("user_id AS request_id", "user_id", "isbn")
    assert scoring.score_afresh(ratings, requests.limit(0)).count() == 0
    assert {r["estimate"] for r in scoring.score_afresh(ratings.limit(0), requests.limit(3)).collect()} == {None}


def test_query_matches_reference_sql(spark, data_root):
    for scale in ("sf0.01", "odd"):
        folder = f"{data_root}/{scale}"
        assert not compare(q.score_requests_afresh(spark, folder), folder, scoring.SCORE_REQUESTS_AFRESH_SQL)
