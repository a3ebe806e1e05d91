"""The log of arriving ratings as a history: what was known of each rating, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rating_history(ratings: DataFrame) -> DataFrame:
    """user_id, isbn, book_rating, valid_from and valid_to, one row for each span with the same rating.

    At any moment a reader's rating of a book is the latest one by the time of rating (of arrival
    where that is null) among those that had arrived.  Late rows therefore never overrule a rating
    made after them, and repeated deliveries change nothing.  Spans have no gaps; the open one has
    no end.  Only ratings above zero with a book code count.
    """
    pair = ["user_id", "isbn"]
    order = F.struct(F.coalesce("rated_at", "received_at").alias("rated_at"), "received_at", "book_rating")
    # Rows that arrive together take effect together, so the latest of them stands for all.
    arrived = ratings.where("book_rating > 0 AND isbn IS NOT NULL").groupBy(*pair, "received_at").agg(F.max(order).alias("latest"))
    time = Window.partitionBy(*pair).orderBy("received_at")
    known = arrived.withColumn("book_rating", F.max("latest").over(time.rowsBetween(Window.unboundedPreceding, 0))["book_rating"])
    changed = known.withColumn("before", F.lag("book_rating").over(time)).where(~F.col("before").eqNullSafe(F.col("book_rating")))
    return changed.select(*pair, "book_rating", F.col("received_at").alias("valid_from"), F.lead("received_at").over(time).alias("valid_to"))


RATING_HISTORY_SQL = """
WITH rows AS (SELECT *, coalesce(rated_at, received_at) AS at FROM book_ratings WHERE book_rating > 0 AND isbn IS NOT NULL),
moments AS (SELECT DISTINCT user_id, isbn, received_at AS t FROM rows),
known AS (
  SELECT m.user_id, m.isbn, m.t, arg_max(r.book_rating, (r.at, r.received_at, r.book_rating)) AS book_rating
  FROM moments m JOIN rows r ON r.user_id = m.user_id AND r.isbn = m.isbn AND r.received_at <= m.t GROUP BY ALL),
starts AS (
  SELECT * FROM known
  QUALIFY book_rating IS DISTINCT FROM lag(book_rating) OVER (PARTITION BY user_id, isbn ORDER BY t))
SELECT user_id, isbn, book_rating, t AS valid_from, lead(t) OVER (PARTITION BY user_id, isbn ORDER BY t) AS valid_to FROM starts
"""
