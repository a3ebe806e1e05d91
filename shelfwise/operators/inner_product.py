"""The best books of a factor model for every reader, found exactly without scoring all pairs.

An estimate is the reader's part plus an inner product of two vectors, the reader's with a 1 and
the book's with its bias.  Such a product is at most the product of the vectors' lengths.  So
books are sorted by length and cut into blocks.  Every reader is scored against the first block;
the tenth best estimate there tells how many of the further blocks could hold a better book, and
the rest are skipped.  Blocks of readers meet blocks of books in one matrix product per task.
"""

from __future__ import annotations

import logging

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.factors import FactorModel
from shelfwise.operators.splitting import ordered_positions
from shelfwise.session import cut_lineage

log = logging.getLogger(__name__)

TOP_N = 10
#: Books and readers of one matrix product, and most blocks of books; beyond that blocks grow.
BLOCK = 4096
MOST_BLOCKS = 2000
_SCORED = "user_id long, place long, estimate double"


def _length(last: Column) -> Column:
    """Length of the vector `features` with `last` after it."""
    return F.sqrt(F.aggregate("features", last * last, lambda total, x: total + x.cast("double") * x))


def _score(asked: DataFrame, books: DataFrame, seen: DataFrame, n: int) -> DataFrame:
    """The `n` best unseen books of each block that a reader asks for: user_id, place and estimate (without mean and reader's bias)."""
    chunks = asked.groupBy("block").agg(F.ceil(F.count("*") / BLOCK).alias("chunks"))
    left = asked.join(seen, ["user_id", "block"], "left").join(chunks, "block")
    left = left.select("user_id", "features", "seen", "block", F.pmod(F.xxhash64("user_id"), "chunks").alias("chunk"))
    right = books.join(chunks, "block").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))

    def best(readers: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        block = block.sort_values("place")
        place = block["place"].to_numpy()
        if len(readers) and len(place):
            vectors = np.column_stack([np.stack(block["features"]).astype(float), block["bias"]])
            for start in range(0, len(readers), 256):
                some = readers[start : start + 256]
                own = np.stack(some["features"]).astype(float)
                estimates = np.column_stack([own, np.ones(len(own))]) @ vectors.T
                for reader, row, known in zip(some["user_id"], estimates, some["seen"]):
                    if known is not None:
                        row[np.searchsorted(place, known)] = -np.inf
                    top = np.argpartition(-row, min(n, len(row)) - 1)[:n]
                    found += [(reader, place[k], row[k]) for k in top if np.isfinite(row[k])]
        return pd.DataFrame(found, columns=["user_id", "place", "estimate"])

    return left.groupBy("block", "chunk").cogroup(right.groupBy("block", "chunk")).applyInPandas(best, _SCORED)


def best_books(model: FactorModel, ratings: DataFrame, n: int = TOP_N, block: int = BLOCK) -> DataFrame:
    """user_id, rank, isbn, estimate and n_candidates for the `n` best books of each reader of the model.

    A reader's candidates are the model's books without a row of that reader in `ratings`.
    Estimates are not clipped; equal ones come by isbn within a block of books.  A model
    without readers gives no rows.
    """
    bias = F.col("bias").cast("double")
    sized = model.items.select("isbn", bias.alias("bias"), "features", _length(bias).alias("length"))
    total = sized.count()
    block = max(block, -(-total // MOST_BLOCKS))
    books = ordered_positions(sized, F.col("length").desc(), "isbn").withColumn("place", F.col("position") - 1)
    books = cut_lineage(books.withColumn("block", F.floor(F.col("place") / block)).drop("position"))
    lengths = [r["longest"] for r in books.groupBy("block").agg(F.max("length").alias("longest")).orderBy("block").collect()]

    seen = ratings.select("user_id", "isbn").distinct().join(books.select("isbn", "place", "block"), "isbn")
    seen = cut_lineage(seen.groupBy("user_id", "block").agg(F.collect_list("place").alias("seen")))
    readers = model.users.select("user_id", "features", _length(F.lit(1.0)).alias("length"), bias.alias("bias"))

    first = cut_lineage(_score(readers.withColumn("block", F.lit(0).cast("long")), books, seen, n))
    reached = first.groupBy("user_id").agg(F.when(F.count("*") >= n, F.min("estimate")).alias("reached"))
    # Lengths fall from block to block, so a reader needs some blocks after the first and none after those.
    longest = F.array(*map(F.lit, lengths[1:])).cast("array<double>")
    needed = F.size(F.filter(longest, lambda most: F.col("reached").isNull() | (F.col("length") * most >= F.col("reached") - 1e-9)))
    blocks = F.filter(F.sequence(F.lit(0).cast("long"), needed.cast("long")), lambda b: b > 0)
    asked = cut_lineage(readers.join(reached, "user_id", "left").select("user_id", "features", F.explode(blocks).alias("block")))
    possible = readers.count() * (len(lengths) - 1)
    if possible > 0:
        log.info("skipped %.1f %% of the blocks after the first", 100 * (1 - asked.count() / possible))
    scored = first.unionByName(_score(asked, books, seen, n))

    mu = F.lit(model.mu).cast("double")
    order = Window.partitionBy("user_id").orderBy(F.col("estimate").desc(), "place")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    known = seen.groupBy("user_id").agg(F.sum(F.size("seen")).alias("known"))
    return (
        best.join(books.select("place", "isbn"), "place")
        .join(readers.select("user_id", "bias"), "user_id")
        .join(known, "user_id", "left")
        .select(
            "user_id", F.col("rank").cast("int").alias("rank"), "isbn", (mu + F.col("bias") + F.col("estimate")).alias("estimate"),
            (F.lit(total) - F.coalesce("known", F.lit(0))).cast("long").alias("n_candidates"),
        )
    )
