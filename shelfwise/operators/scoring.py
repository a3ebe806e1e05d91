"""Scoring requested (reader, book) pairs with a stored neighbourhood model.

Requests may repeat a pair; the neighbour search runs once per distinct
pair and every request of that pair gets the same estimate.  A book the
reader already rated in training is scored like any other pair (its own
rating is never a neighbour, since neighbours exclude the target book).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import knn


def score_requests(model: knn.NeighbourhoodFit, requests: DataFrame, k: int = knn.K) -> DataFrame:
    """(request_id, user_id, isbn) -> estimate, actual_k, was_impossible (mean-centred kNN)."""
    scored = knn.score(model, requests.select("request_id", "user_id", "isbn").withColumn("vid", F.lit(0)), k)
    return scored.select(
        "request_id",
        "user_id",
        "isbn",
        F.col("means_estimate").alias("estimate"),
        "actual_k",
        F.col("means_impossible").alias("was_impossible"),
    )


def score_afresh(ratings: DataFrame, requests: DataFrame, measure: str = "cosine", user_based: bool = False) -> DataFrame:
    """`score_requests` from the ratings themselves (user_id, isbn, rating), without a stored model.

    Only books (or readers) that a request compares get a similarity, so the work follows
    the requests, not the square of what readers rated.
    """
    return score_requests(knn.fit(ratings, measure, user_based, targets=requests), requests)


def _requests_sql(train: str) -> str:
    from shelfwise.operators.splitting import training_sql

    ctes = ",\n".join(
        [
            f"lf_train AS (SELECT user_id, isbn, rating FROM {train})",
            "req_pairs AS (SELECT DISTINCT user_id, isbn, CAST(NULL AS DOUBLE) AS rating FROM score_requests)",
            knn.knn_sql_ctes("lf_train", "req_pairs", "sm", "cosine", False),
        ]
    )
    return training_sql(
        ctes,
        "SELECT r.request_id, r.user_id, r.isbn, p.means_estimate AS estimate, p.actual_k, "
        "p.means_impossible AS was_impossible "
        "FROM score_requests r JOIN sm_pred p ON p.user_id = r.user_id AND p.isbn = r.isbn",
    )


# Requests scored by the model the default training run saves (fitted on the
# training rows outside the last fold).
SCORE_REQUESTS_WITH_SAVED_MODEL_SQL = _requests_sql("folds WHERE fold <> 4")

# Requests scored from all curated ratings.
SCORE_REQUESTS_AFRESH_SQL = _requests_sql("triples")
