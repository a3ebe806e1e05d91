"""Cleaning the raw ratings into the curated training table.

The cleaning job keeps explicit ratings, attaches book titles, drops every
row of a reader's repeated title (a title that maps to several book codes is
ambiguous), and keeps only active readers and popular books.  Both activity
counts are taken on the title-cleaned rows *before* either filter runs, so
this is one pass, not an iterated k-core.

Scale notes
-----------
* Every count is a ``groupBy`` with partial (map-side) aggregation, so a
  best-selling book or a very active reader only contributes one partial
  row per task to the shuffle.
* Repeated titles are found by aggregating ``(user_id, book_title)`` and
  anti-joining the repeated keys, not by a window: a window would put all
  rows of one key (for example one reader's untitled rows) into one task.
* Joins on ``isbn`` and ``user_id`` are left to the planner; with AQE on,
  a skewed key (the best-seller holds ~10% of rows) is split at run time
  and small sides are broadcast after their size is measured.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CURATED_COLUMNS = ["user_id", "isbn", "book_rating", "book_title"]

USER_THRESHOLD = 100
ITEM_THRESHOLD = 50


def item_titles(catalog: DataFrame) -> DataFrame:
    """The two catalog columns the jobs use, repeats kept."""
    return catalog.select("isbn", "book_title")


def explicit_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a positive rating; zero (implicit), negative and null go."""
    return ratings.filter(F.col("book_rating") > 0)


def attach_titles(explicit: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join titles by exact isbn; repeated catalog codes fan out."""
    titles = item_titles(catalog).filter(F.col("isbn").isNotNull())
    return explicit.select("user_id", "isbn", "book_rating").join(titles, "isbn", "left").select(*CURATED_COLUMNS)


def _repeated_titles(titled: DataFrame, include_null: bool) -> DataFrame:
    """(user_id, book_title) keys that occur on more than one row."""
    rows = titled if include_null else titled.filter(F.col("book_title").isNotNull())
    return (
        rows.groupBy("user_id", "book_title")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .filter(F.col("_rows") > 1)
        .select("user_id", "book_title")
    )


def mark_duplicate_titles(titled: DataFrame) -> DataFrame:
    """Flag every row whose (user_id, book_title) repeats; null titles group together."""
    keys = _repeated_titles(titled, include_null=True).withColumnRenamed("user_id", "_u").withColumnRenamed(
        "book_title", "_t"
    )
    cond = (titled.user_id == keys._u) & titled.book_title.eqNullSafe(keys._t)
    return titled.join(keys, cond, "left").select(*CURATED_COLUMNS, F.col("_u").isNotNull().alias("is_dup"))


def drop_ambiguous_titles(titled: DataFrame) -> DataFrame:
    """Remove all rows of a repeated (user, title); untitled rows always stay."""
    keys = _repeated_titles(titled, include_null=False)
    return titled.join(keys, ["user_id", "book_title"], "left_anti").select(*CURATED_COLUMNS)


def user_activity(unambiguous: DataFrame) -> DataFrame:
    """Ratings per reader (non-null ratings, repeats counted)."""
    return unambiguous.groupBy("user_id").agg(F.count("book_rating").alias("n"))


def active_users(activity: DataFrame, threshold: int = USER_THRESHOLD) -> DataFrame:
    return activity.filter(F.col("n") > threshold)


def item_popularity(unambiguous: DataFrame) -> DataFrame:
    """Ratings per exact book code; a null code is no group."""
    return unambiguous.filter(F.col("isbn").isNotNull()).groupBy("isbn").agg(F.count("book_rating").alias("n"))


def popular_items(popularity: DataFrame, threshold: int = ITEM_THRESHOLD) -> DataFrame:
    return popularity.filter(F.col("n") > threshold)


def keep_active_users(unambiguous: DataFrame, active: DataFrame) -> DataFrame:
    return unambiguous.join(active.select("user_id"), "user_id", "left_semi").select(*CURATED_COLUMNS)


def keep_popular_items(rows: DataFrame, popular: DataFrame) -> DataFrame:
    return rows.join(popular.select("isbn"), "isbn", "left_semi").select(*CURATED_COLUMNS)


def curate(
    ratings: DataFrame,
    catalog: DataFrame,
    user_threshold: int = USER_THRESHOLD,
    item_threshold: int = ITEM_THRESHOLD,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The whole cleaning plan as one lazy DataFrame (see ``curate_titled`` for ``stage``)."""
    return curate_titled(attach_titles(explicit_ratings(ratings), catalog), user_threshold, item_threshold, stage)


def curate_titled(
    titled: DataFrame,
    user_threshold: int = USER_THRESHOLD,
    item_threshold: int = ITEM_THRESHOLD,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Cleaning steps after the title join: drop ambiguous titles, then both thresholds.

    The title-cleaned rows feed three branches (reader counts, book counts
    and the rows themselves).  Left lazy, each branch re-scans the ratings
    and re-joins the titles; jobs that run the plan once pass
    ``stage=cut_lineage`` to store those rows once and read them three
    times.
    """
    unambiguous = drop_ambiguous_titles(titled)
    if stage is not None:
        unambiguous = stage(unambiguous)
    active = active_users(user_activity(unambiguous), user_threshold)
    popular = popular_items(item_popularity(unambiguous), item_threshold)
    return keep_popular_items(keep_active_users(unambiguous, active), popular)


def rating_triples(curated: DataFrame) -> DataFrame:
    """One (user, book, mean rating) triple per distinct pair, for training."""
    return curated.groupBy("user_id", "isbn").agg(F.avg(F.col("book_rating").cast("double")).alias("rating"))


def curated_row_order(curated: DataFrame, n: int = 1000) -> DataFrame:
    """First ``n`` rows in the written order: readers descending.

    ``orderBy(...).limit(n)`` plans as a distributed top-n
    (TakeOrderedAndProject); the final numbering only sees ``n`` rows.
    """
    order = [
        F.col("user_id").desc(),
        F.col("isbn").asc(),
        F.col("book_rating").asc(),
        F.col("book_title").asc_nulls_first(),
    ]
    top = curated.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("position"), *CURATED_COLUMNS)


def top_users_by_activity(activity: DataFrame, n: int = 100) -> DataFrame:
    order = [F.col("n").desc(), F.col("user_id").asc()]
    top = activity.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "user_id", "n")


def top_items_by_popularity(popularity: DataFrame, n: int = 100) -> DataFrame:
    order = [F.col("n").desc(), F.col("isbn").asc()]
    top = popularity.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "isbn", "n")


def curated_shape(curated: DataFrame) -> DataFrame:
    return curated.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(CURATED_COLUMNS)).alias("n_columns")
    )


def curation_stage_counts(
    ratings: DataFrame,
    catalog: DataFrame,
    user_threshold: int = USER_THRESHOLD,
    item_threshold: int = ITEM_THRESHOLD,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Row count after each cleaning stage, computed as one union of counts.

    ``stage`` (for example ``cut_lineage``) stores the titled and the
    title-cleaned rows once; six of the eight counts read them.
    """
    keep = stage or (lambda df: df)
    explicit = explicit_ratings(ratings)
    titled = keep(attach_titles(explicit, catalog))
    unambiguous = keep(drop_ambiguous_titles(titled))
    active = keep_active_users(unambiguous, active_users(user_activity(unambiguous), user_threshold))
    curated = keep_popular_items(active, popular_items(item_popularity(unambiguous), item_threshold))
    triples = rating_triples(curated)

    def count(stage: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(stage).alias("stage"), "n_rows")

    stages = [
        ("raw", ratings),
        ("explicit", explicit),
        ("titled", titled),
        ("unambiguous", unambiguous),
        ("null_title", unambiguous.filter(F.col("book_title").isNull())),
        ("active", active),
        ("curated", curated),
        ("triples", triples),
    ]
    out = count(*stages[0])
    for stage in stages[1:]:
        out = out.unionByName(count(*stage))
    return out


# Reference SQL (DuckDB dialect) over views named after the tables.  The
# cleaning stages are shared by many queries, so they are one CTE chain.
CLEANING_CTES = """
explicit AS (SELECT * FROM book_ratings WHERE book_rating > 0),
titled AS (
  SELECT e.user_id, e.isbn, e.book_rating, c.book_title
  FROM explicit e LEFT JOIN book_catalog c ON e.isbn = c.isbn),
marked AS (
  SELECT *, count(*) OVER (PARTITION BY user_id, book_title) > 1 AS is_dup FROM titled),
unambiguous AS (
  SELECT user_id, isbn, book_rating, book_title FROM marked
  WHERE NOT (is_dup AND book_title IS NOT NULL)),
activity AS (SELECT user_id, count(book_rating) AS n FROM unambiguous GROUP BY user_id),
popularity AS (
  SELECT isbn, count(book_rating) AS n FROM unambiguous WHERE isbn IS NOT NULL GROUP BY isbn),
active AS (SELECT user_id, n FROM activity WHERE n > {user_threshold}),
popular AS (SELECT isbn, n FROM popularity WHERE n > {item_threshold}),
kept_users AS (
  SELECT * FROM unambiguous WHERE user_id IN (SELECT user_id FROM active)),
curated AS (
  SELECT * FROM kept_users WHERE isbn IN (SELECT isbn FROM popular)),
triples AS (
  SELECT user_id, isbn, avg(CAST(book_rating AS DOUBLE)) AS rating
  FROM curated GROUP BY user_id, isbn)
"""


def cleaning_sql(select: str, user_threshold: int = USER_THRESHOLD, item_threshold: int = ITEM_THRESHOLD) -> str:
    ctes = CLEANING_CTES.format(user_threshold=user_threshold, item_threshold=item_threshold)
    return f"WITH {ctes} {select}"


ITEM_TITLES_SQL = "SELECT isbn, book_title FROM book_catalog"
EXPLICIT_RATINGS_SQL = cleaning_sql("SELECT user_id, isbn, book_rating, rated_at, received_at FROM explicit")
ATTACH_TITLES_SQL = cleaning_sql("SELECT user_id, isbn, book_rating, book_title FROM titled")
MARK_DUPLICATE_TITLES_SQL = cleaning_sql("SELECT user_id, isbn, book_rating, book_title, is_dup FROM marked")
DROP_AMBIGUOUS_TITLES_SQL = cleaning_sql("SELECT * FROM unambiguous")
USER_ACTIVITY_SQL = cleaning_sql("SELECT * FROM activity")
ACTIVE_USERS_SQL = cleaning_sql("SELECT * FROM active")
ITEM_POPULARITY_SQL = cleaning_sql("SELECT * FROM popularity")
POPULAR_ITEMS_SQL = cleaning_sql("SELECT * FROM popular")
KEEP_ACTIVE_USERS_SQL = cleaning_sql("SELECT * FROM kept_users")
CURATE_RATINGS_SQL = cleaning_sql("SELECT * FROM curated")
RATING_TRIPLES_SQL = cleaning_sql("SELECT * FROM triples")
CURATED_SHAPE_SQL = cleaning_sql("SELECT count(*) AS n_rows, 4 AS n_columns FROM curated")
CURATED_ROW_ORDER_SQL = cleaning_sql(
    """SELECT row_number() OVER (ORDER BY user_id DESC, isbn, book_rating, book_title NULLS FIRST) AS position,
              user_id, isbn, book_rating, book_title
       FROM curated ORDER BY position LIMIT 1000"""
)
TOP_USERS_BY_ACTIVITY_SQL = cleaning_sql(
    """SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n
       FROM activity ORDER BY rank LIMIT 100"""
)
TOP_ITEMS_BY_POPULARITY_SQL = cleaning_sql(
    """SELECT CAST(row_number() OVER (ORDER BY n DESC, isbn) AS INTEGER) AS rank, isbn, n
       FROM popularity ORDER BY rank LIMIT 100"""
)
CURATION_STAGE_COUNTS_SQL = cleaning_sql(
    """SELECT 'raw' AS stage, count(*) AS n_rows FROM book_ratings
       UNION ALL SELECT 'explicit', count(*) FROM explicit
       UNION ALL SELECT 'titled', count(*) FROM titled
       UNION ALL SELECT 'unambiguous', count(*) FROM unambiguous
       UNION ALL SELECT 'null_title', count(*) FROM unambiguous WHERE book_title IS NULL
       UNION ALL SELECT 'active', count(*) FROM kept_users
       UNION ALL SELECT 'curated', count(*) FROM curated
       UNION ALL SELECT 'triples', count(*) FROM triples"""
)
