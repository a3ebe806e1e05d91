"""The shared front half of every training job: curate, triples, split, folds.

The steps of a job read the same curated triples and split.  A job calls
``prepare`` once and hands the result on; each part is stored in the shared
folder, so later stages (and a lost executor) re-read a
small table instead of re-running the cleaning plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, splitting
from shelfwise.session import cut_lineage
from shelfwise.sources import tables


@dataclass
class Prepared:
    curated: DataFrame  # user_id, isbn, book_rating, book_title
    triples: DataFrame  # user_id, isbn, rating
    split: DataFrame  # user_id, isbn, rating, position, part
    train: DataFrame  # user_id, isbn, rating
    test: DataFrame  # user_id, isbn, rating
    folds: DataFrame  # user_id, isbn, rating, fold (train rows only)
    seed: int
    train_fraction: float


def curated_triples(
    spark: SparkSession,
    data_dir: str,
    user_threshold: int = cleaning.USER_THRESHOLD,
    item_threshold: int = cleaning.ITEM_THRESHOLD,
) -> tuple[DataFrame, DataFrame]:
    """The curated ratings and their triples, which don't depend on how they are split."""
    curated = cleaning.curate(
        tables.ratings(spark, data_dir), tables.catalog(spark, data_dir), user_threshold, item_threshold, cut_lineage
    )
    return curated, cut_lineage(cleaning.rating_triples(curated))


def prepare(
    spark: SparkSession,
    data_dir: str,
    seed: int = splitting.SEED,
    train_fraction: float = splitting.TRAIN_FRACTION,
    user_threshold: int = cleaning.USER_THRESHOLD,
    item_threshold: int = cleaning.ITEM_THRESHOLD,
    folds: int = splitting.FOLDS,
    cleaned: tuple[DataFrame, DataFrame] | None = None,
) -> Prepared:
    """Split the curated triples; several splits of the same tables can share ``cleaned`` (see ``curated_triples``)."""
    curated, triples = cleaned or curated_triples(spark, data_dir, user_threshold, item_threshold)
    split = cut_lineage(splitting.holdout_split(triples, seed, train_fraction))
    train = split.filter(F.col("part") == "train").select("user_id", "isbn", "rating")
    test = split.filter(F.col("part") == "test").select("user_id", "isbn", "rating")
    fold_rows = cut_lineage(splitting.assign_folds(train, seed, folds).select("user_id", "isbn", "rating", "fold"))
    return Prepared(curated, triples, split, train, test, fold_rows, int(seed), float(train_fraction))
