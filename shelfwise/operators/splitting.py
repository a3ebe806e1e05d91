"""Reproducible shuffles, the holdout split and cross-validation folds.

A row's place in the shuffle is the lower-case hex MD5 of
``'seed|salt|user_id|isbn'``, ties broken by the ids.  Positions 1..n are a
global ranking by that key.  No task ever sorts all rows: they are dealt into
ranges of the order, numbered within each range, and shifted by the number of
rows in the ranges before.

The result does not depend on partitioning or input order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import CLEANING_CTES, ITEM_THRESHOLD, USER_THRESHOLD
from shelfwise.session import cut_lineage

SEED = 42
TRAIN_FRACTION = 0.8
FOLDS = 5


def shuffle_key(seed: int, salt: str, user_col: str = "user_id", item_col: str = "isbn"):
    text = F.concat(
        F.lit(f"{int(seed)}|{salt}|"),
        F.col(user_col).cast("string"),
        F.lit("|"),
        F.col(item_col),
    )
    return F.md5(text)


def ordered_positions(df: DataFrame, *order: Column | str, ranges: int | None = None) -> DataFrame:
    """Add ``position`` (1..n, long): the exact rank of each row under ``order``.

    ``order`` should tell all rows apart; rows that tie share a range and are numbered at will.
    ``ranges`` is the number of ranges, each numbered by one task (default: the session's
    shuffle partitions).
    """
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    # The id holds the number of the partition, which is a range, and from bit 33 down the row's place in it.
    # Stored, so that ranges and offsets stay as they are when a lost task runs again.
    ranged = cut_lineage(dealt.sortWithinPartitions(*order).withColumn("_row", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_range", F.shiftright("_row", 33)).withColumn("_place", F.col("_row") % F.lit(1 << 33) + 1)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    )
    # One row per range: few enough for every task.
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn("position", (F.col("_place") + F.col("_offset")).cast("long"))
        .drop("_row", "_range", "_place", "_offset")
    )


def shuffle_positions(triples: DataFrame, seed: int = SEED, salt: str = "split") -> DataFrame:
    """Each triple with its reproducible shuffle position."""
    keyed = triples.withColumn("_key", shuffle_key(seed, salt))
    return ordered_positions(keyed, "_key", "user_id", "isbn").drop("_key")


def holdout_split(
    triples: DataFrame, seed: int = SEED, train_fraction: float = TRAIN_FRACTION
) -> DataFrame:
    """Label each triple 'train' or 'test'; the train part has exactly floor(fraction * n) rows."""
    n = triples.count()
    cut = int(float(train_fraction) * n)
    ranked = shuffle_positions(triples, seed, "split")
    return ranked.withColumn("part", F.when(F.col("position") <= cut, "train").otherwise("test"))


def assign_folds(train: DataFrame, seed: int = SEED, folds: int = FOLDS) -> DataFrame:
    """Cut the train rows into ``folds`` contiguous folds of a fresh shuffle.

    Fold f gets floor(m / folds) rows, plus one when f < m mod folds.
    """
    m = train.count()
    base, extra = divmod(m, folds)
    ranked = shuffle_positions(train.select("user_id", "isbn", "rating"), seed, "fold")
    idx = F.col("position") - 1
    big = extra * (base + 1)
    fold = (
        F.when(idx < big, F.floor(idx / (base + 1)))
        .otherwise(F.lit(extra) + F.floor((idx - big) / F.lit(max(base, 1))))
        .cast("int")
    )
    return ranked.withColumn("fold", fold)


SHUFFLE_POSITIONS_SELECT = """
SELECT user_id, isbn, rating,
       row_number() OVER (ORDER BY md5('{seed}|{salt}|' || CAST(user_id AS VARCHAR) || '|' || isbn),
                                   user_id, isbn) AS position
FROM {source}
"""

SPLIT_CTES = """
positions AS ({positions}),
split AS (
  SELECT user_id, isbn, rating, position,
         CASE WHEN position <= CAST(floor(CAST({fraction} AS DOUBLE) * (SELECT count(*) FROM positions)) AS BIGINT)
              THEN 'train' ELSE 'test' END AS part
  FROM positions),
train AS (SELECT user_id, isbn, rating FROM split WHERE part = 'train'),
test AS (SELECT user_id, isbn, rating FROM split WHERE part = 'test'),
fold_positions AS ({fold_positions}),
fold_sizes AS (
  SELECT count(*) // {folds} AS base, count(*) % {folds} AS extra FROM fold_positions),
folds AS (
  SELECT p.user_id, p.isbn, p.rating,
         CAST(CASE WHEN p.position - 1 < s.extra * (s.base + 1)
                   THEN (p.position - 1) // (s.base + 1)
                   ELSE s.extra + (p.position - 1 - s.extra * (s.base + 1)) // greatest(s.base, 1) END AS INTEGER)
           AS fold
  FROM fold_positions p, fold_sizes s)
"""


def split_ctes(seed: int = SEED, fraction: float = TRAIN_FRACTION, folds: int = FOLDS) -> str:
    """DuckDB CTEs ``positions, split, train, test, folds`` over the ``triples`` CTE."""
    return SPLIT_CTES.format(
        positions=SHUFFLE_POSITIONS_SELECT.format(seed=int(seed), salt="split", source="triples"),
        fold_positions=SHUFFLE_POSITIONS_SELECT.format(seed=int(seed), salt="fold", source="train"),
        fraction=repr(float(fraction)),
        folds=folds,
    )


def training_sql(extra_ctes: str, select: str, seed: int = SEED, fraction: float = TRAIN_FRACTION) -> str:
    """A DuckDB query over the cleaning and split CTEs plus ``extra_ctes``."""
    ctes = CLEANING_CTES.format(user_threshold=USER_THRESHOLD, item_threshold=ITEM_THRESHOLD)
    extra = f",\n{extra_ctes}" if extra_ctes else ""
    return f"WITH {ctes},\n{split_ctes(seed, fraction)}{extra}\n{select}"


SHUFFLE_POSITIONS_SQL = training_sql("", "SELECT user_id, isbn, rating, position FROM split")
HOLDOUT_SPLIT_SQL = training_sql("", "SELECT user_id, isbn, rating, part FROM split")
ASSIGN_FOLDS_SQL = training_sql("", "SELECT user_id, isbn, rating, fold FROM folds")
GLOBAL_RATING_MEAN_SQL = training_sql("", "SELECT count(*) AS n, avg(rating) AS mean FROM train")
USER_RATING_MEANS_SQL = training_sql(
    "", "SELECT user_id, count(*) AS n, avg(rating) AS mean FROM train GROUP BY user_id"
)
ITEM_RATING_MEANS_SQL = training_sql("", "SELECT isbn, count(*) AS n, avg(rating) AS mean FROM train GROUP BY isbn")
