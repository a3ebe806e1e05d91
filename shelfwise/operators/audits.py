"""Data-quality reports on the raw ratings and the catalog.

They explain what the cleaning job removes: book codes that match no
catalog row, titles shared by several codes, catalog codes on several rows,
and the spread of raw rating values.  All are aggregations with partial
(map-side) combining; distinct counts are planned by Spark as a two-level
aggregation, so a hot key never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def normalised_isbn(col: str = "isbn"):
    """The code with spaces and hyphens removed, upper-cased."""
    return F.upper(F.regexp_replace(F.col(col), "[ -]", ""))


def unmatched_rating_isbns(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Explicitly rated codes with no exact catalog match, and a suggested fix."""
    codes = catalog.select("isbn").filter(F.col("isbn").isNotNull()).distinct()
    unmatched = (
        ratings.filter((F.col("book_rating") > 0) & F.col("isbn").isNotNull())
        .join(codes, "isbn", "left_anti")
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users"))
    )
    fixes = codes.select(F.col("isbn").alias("fixed_match"))
    return unmatched.join(fixes, normalised_isbn("isbn") == F.col("fixed_match"), "left").select(
        "isbn", "n_rows", "n_users", "fixed_match"
    )


def shared_title_groups(catalog: DataFrame) -> DataFrame:
    """Exact titles carried by two or more distinct codes, with the sorted codes."""
    pairs = catalog.filter(F.col("book_title").isNotNull()).select("book_title", "isbn").distinct()
    return (
        pairs.groupBy("book_title")
        .agg(F.count(F.lit(1)).alias("n_isbns"), F.sort_array(F.collect_list("isbn")).alias("isbns"))
        .filter(F.col("n_isbns") >= 2)
    )


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows, distinct readers and share of rows per raw rating value (null included)."""
    counts = ratings.groupBy("book_rating").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users")
    )
    # One row per distinct rating value: a handful of rows, so a global window is cheap.
    total = F.sum("n_rows").over(Window.partitionBy())
    return counts.select("book_rating", "n_rows", "n_users", (F.col("n_rows") / total).alias("share"))


def conflicting_catalog_rows(catalog: DataFrame) -> DataFrame:
    """Codes on two or more catalog rows, and whether their titles disagree."""
    return (
        catalog.groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("book_title").alias("n_titles"))
        .filter(F.col("n_rows") >= 2)
        .select("isbn", "n_rows", "n_titles", (F.col("n_titles") > 1).alias("conflicting"))
    )


UNMATCHED_RATING_ISBNS_SQL = """
WITH codes AS (SELECT DISTINCT isbn FROM book_catalog WHERE isbn IS NOT NULL),
u AS (
  SELECT isbn, count(*) AS n_rows, count(DISTINCT user_id) AS n_users
  FROM book_ratings r
  WHERE book_rating > 0 AND isbn IS NOT NULL AND isbn NOT IN (SELECT isbn FROM codes)
  GROUP BY isbn)
SELECT u.isbn, u.n_rows, u.n_users, c.isbn AS fixed_match
FROM u LEFT JOIN codes c ON upper(replace(replace(u.isbn, ' ', ''), '-', '')) = c.isbn
"""

SHARED_TITLE_GROUPS_SQL = """
WITH p AS (SELECT DISTINCT book_title, isbn FROM book_catalog WHERE book_title IS NOT NULL)
SELECT book_title, count(*) AS n_isbns, list_sort(list(isbn)) AS isbns
FROM p GROUP BY book_title HAVING count(*) >= 2
"""

RATING_VALUE_HISTOGRAM_SQL = """
SELECT book_rating, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       count(*) / (SELECT count(*) FROM book_ratings) AS share
FROM book_ratings GROUP BY book_rating
"""

CONFLICTING_CATALOG_ROWS_SQL = """
SELECT isbn, count(*) AS n_rows, count(DISTINCT book_title) AS n_titles,
       count(DISTINCT book_title) > 1 AS conflicting
FROM book_catalog GROUP BY isbn HAVING count(*) >= 2
"""
