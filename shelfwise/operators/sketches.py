"""Approximate per-book statistics over explicit ratings.

* distinct raters per book: (book, reader) pairs are made distinct and then
  counted.  A rating repeated within a task is dropped before the shuffle, and
  no task holds the readers of a book together, so the count is exact and
  needs less memory than one sketch per book.
* quartiles per book: ``percentile_approx`` (a mergeable quantile summary,
  target rank ceil(q * n)) with a relative rank error of
  1 / ``QUANTILE_ACCURACY``; below that many ratings the answer is exact.
* heavy hitters: the books with the most explicit ratings.  Counting per
  book is a partial aggregation (one partial row per book and task), and
  ``orderBy().limit()`` is a distributed top-n, so the exact counts are as
  cheap as a sketch here and meet any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 2_000
TOP_ITEMS = 100


def explicit_with_isbn(ratings: DataFrame) -> DataFrame:
    return ratings.filter((F.col("book_rating") > 0) & F.col("isbn").isNotNull())


def distinct_raters_per_item(ratings: DataFrame) -> DataFrame:
    pairs = explicit_with_isbn(ratings).select("isbn", "user_id").distinct()
    return pairs.groupBy("isbn").agg(F.count("user_id").alias("n_raters"))


def rating_quartiles(ratings: DataFrame) -> DataFrame:
    rows = explicit_with_isbn(ratings)
    q = F.percentile_approx("book_rating", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        rows.groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "isbn",
            "n",
            F.col("_q")[0].cast("int").alias("p25"),
            F.col("_q")[1].cast("int").alias("p50"),
            F.col("_q")[2].cast("int").alias("p75"),
        )
    )


def top_items(ratings: DataFrame, n: int = TOP_ITEMS) -> DataFrame:
    counts = explicit_with_isbn(ratings).groupBy("isbn").agg(F.count(F.lit(1)).alias("n_est"))
    return counts.orderBy(F.col("n_est").desc(), F.col("isbn")).limit(n)
