"""How strict both activity thresholds can be when everybody left must really pass them.

Core t is the largest set of ratings in which every reader has more than 2t of them and every
book more than t.  Removing a reader can push a book below its threshold, and so on.  Instead
of peeling one core after another, all levels are found together (Montresor et al.,
"Distributed k-Core Decomposition"): everybody starts with the level that the own number of
ratings allows, and lowers it to what the levels at the other end still support, until nothing
moves.

Somebody loses support only when a level at the other end falls below the own one.  So a step
looks only at the ratings of those to whom that happened.  They soon are few, while the last
levels take many steps to settle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage, drop_stages

#: Ratings a reader and a book must exceed, for each level.
PER_LEVEL = {"user": 2, "item": 1}


def _allowed(side: str, ratings: F.Column) -> F.Column:
    """The highest level for which so many ratings are more than the threshold."""
    return F.floor((ratings - 1) / PER_LEVEL[side]).cast("int")


def _supported(pairs: DataFrame, side: str, key: str, others: DataFrame, other: str) -> DataFrame:
    """(key, level): the highest level at which enough ratings lead to others of that level."""
    steps = pairs.join(others, other).groupBy(key, "level").agg(F.sum("n").alias("n"))
    above = Window.partitionBy(key).orderBy(F.desc("level"))
    level = F.least("level", _allowed(side, F.sum("n").over(above)))
    return steps.select(key, level.alias("level")).groupBy(key).agg(F.max("level").alias("level"))


def _fallen(pairs: DataFrame, side: str, key: str, own: DataFrame, others: DataFrame, other: str, moved: DataFrame) -> DataFrame:
    """(key, level, before) of those in `own` whose level has to fall, now that `moved` fell from `before` to `level`."""
    news = pairs.join(moved.withColumnRenamed("level", "after"), other).select(key, "before", "after")
    # Both are stored, so that the planner knows when they are small enough to leave the larger tables in place.
    touched = cut_lineage(news.join(own, key).where("after < level AND level <= before").select(key).distinct())
    near = cut_lineage(pairs.join(touched, key, "left_semi"))
    found = _supported(near, side, key, others, other).join(own.withColumnRenamed("level", "before"), key)
    fallen = cut_lineage(found.where("level < before").select(key, "level", "before"))
    drop_stages(touched, near)
    return fallen


def core_levels(ratings: DataFrame) -> DataFrame:
    """side ('user' or 'item'), id, n, level and n_core of every reader and book in `ratings`.

    Repeated ratings count.  `level` is the largest t whose core holds the reader or book,
    `n_core` its ratings there, `n` all of them.  Rows without a book code or reader don't count.
    """
    keys = {"user": "user_id", "item": "isbn"}
    pairs = ratings.where("isbn IS NOT NULL AND user_id IS NOT NULL").groupBy("user_id", "isbn").agg(F.count("*").alias("n"))
    pairs = cut_lineage(pairs)
    levels = {
        side: cut_lineage(pairs.groupBy(key).agg(_allowed(side, F.sum("n")).alias("level"))) for side, key in keys.items()
    }
    steps, moved = 0, None
    while steps < 2 or not moved.isEmpty():
        side, other = ("item", "user") if steps % 2 else ("user", "item")
        key, own = keys[side], levels[side]
        # Each side has to see all levels of the other once, and then those that fell.
        news = moved if steps > 1 else levels[other].withColumn("before", F.lit(2**31 - 1))
        fallen = _fallen(pairs, side, key, own, levels[other], keys[other], news)
        lower = F.coalesce("lower", "level").alias("level")
        levels[side] = cut_lineage(own.join(fallen.select(key, F.col("level").alias("lower")), key, "left").select(key, lower))
        drop_stages(own, moved)
        steps, moved = steps + 1, fallen
    drop_stages(moved)
    out = []
    for side, other in (("user", "item"), ("item", "user")):
        key = keys[side]
        ends = levels[other].withColumnRenamed("level", "end")
        inside = F.sum(F.when(F.col("end") >= F.col("level"), F.col("n")).otherwise(0)).alias("n_core")
        core = pairs.join(ends, keys[other]).join(levels[side], key).groupBy(key, "level").agg(inside, F.sum("n").alias("n"))
        out.append(core.select(F.lit(side).alias("side"), F.col(key).cast("string").alias("id"), "n", "level", "n_core"))
    return out[0].union(out[1])
