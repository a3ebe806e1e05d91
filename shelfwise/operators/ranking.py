"""Where the recommender would have placed each held-out book.

A reader's candidates are all books of the training rows that they did not rate there.
Each gets its estimate, but only the counts of those above a held-out book are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import every_book, knn
from shelfwise.session import cut_lineage

#: Estimates that agree to this many decimals share a position.
DECIMALS = 9


def heldout_positions(model: knn.NeighbourhoodFit, test: DataFrame) -> DataFrame:
    """user_id, isbn, rating, estimate, n_candidates, position for each test row whose reader and book are known.

    `model` is item-based and fitted on the training rows; `test` has (user_id, isbn) pairs
    that are not among them.  `position` is 1 plus the reader's candidates with a higher estimate.
    """
    trained = model.rows.select(F.col("y").alias("user_id"), F.col("x").alias("isbn"))
    known = test.join(model.x_stats.select(F.col("x").alias("isbn")), "isbn", "left_semi").join(
        model.y_stats.select(F.col("y").alias("user_id")), "user_id", "left_semi"
    )
    asked = cut_lineage(
        knn.score(model, known.select("user_id", "isbn", "rating")).select("user_id", "isbn", "rating", F.col("means_estimate").alias("estimate"))
    )
    rated = trained.join(asked, "user_id", "left_semi")
    n_rated = rated.groupBy("user_id").agg(F.count("*").alias("_rated"))
    return (
        asked.join(every_book.books_above(model, asked, rated, DECIMALS), ["user_id", "isbn"])
        .join(n_rated, "user_id")
        .select(
            "user_id",
            "isbn",
            "rating",
            F.round("estimate", DECIMALS).alias("estimate"),
            (F.lit(model.x_stats.count()) - F.col("_rated")).cast("long").alias("n_candidates"),
            (F.col("higher") + 1).cast("long").alias("position"),
        )
    )


def _positions_sql() -> str:
    from shelfwise.operators.splitting import training_sql

    ctes = ",\n".join(
        [
            """offered AS MATERIALIZED (
  SELECT u.user_id, b.isbn, t.rating
  FROM (SELECT DISTINCT user_id FROM train) u CROSS JOIN (SELECT DISTINCT isbn FROM train) b
  LEFT JOIN test t ON t.user_id = u.user_id AND t.isbn = b.isbn
  WHERE NOT EXISTS (SELECT 1 FROM train r WHERE r.user_id = u.user_id AND r.isbn = b.isbn))""",
            knn.knn_sql_ctes("train", "offered", "o", "cosine", False),
            f"""placed AS (
  SELECT user_id, isbn, rating, means_estimate AS estimate, count(*) OVER (PARTITION BY user_id) AS n_candidates,
         rank() OVER (PARTITION BY user_id ORDER BY round(means_estimate, {DECIMALS}) DESC) AS position
  FROM o_pred)""",
        ]
    )
    return training_sql(ctes, "SELECT * FROM placed WHERE rating IS NOT NULL")


# Every candidate scored one by one.
HELDOUT_POSITIONS_SQL = _positions_sql()
