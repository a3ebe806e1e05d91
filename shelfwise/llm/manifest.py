"""Merkle manifest of a dataset: one root hash, and for every row a proof that it belongs to it.

Rows are the leaves of a tree per group, and the groups' roots are the leaves of one more
tree.  In a tree every `FAN` consecutive nodes become one parent.  Nodes lie in aligned
blocks, and a block keeps each of its levels as one string of hex digests: a run of
siblings is then a substring, its hash is the parent, and what flanks a node in its run is
the node's proof on that level.  The blocks' own roots are the nodes of the next round.
No task holds more than one block, however many rows a group has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

#: Nodes under one parent, and digits of a SHA-256 digest.
FAN = 16
DIGITS = 64
#: Nodes of a block: two levels of the tree.
BLOCK = FAN * FAN
_RUN = FAN * DIGITS


def leaf_digest(*values: Column) -> Column:
    """SHA-256 (hex) of the values in order, each as its UTF-8 byte count, a colon and its text; null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts)), 256)


def prove_rows(rows: DataFrame, group: str, order: list[str], leaf: str) -> DataFrame:
    """`rows` with a column `proof`: struct of path, subroot and root.

    `leaf` names the column with each row's digest.  Rows of a group stand in the order of the
    columns `order`; groups stand in the order of their names, null first.  `path` has, level by
    level up to the root, the digests left and right of the node among its siblings.  Rows that
    tie in `order` stand by their digest, repeated rows each have a leaf, and an empty table gives
    an empty one.  An existing column `proof` is replaced.
    """
    kept = [c for c in rows.columns if c != "proof"]
    nodes = rows.select(
        F.struct(F.col(group).isNotNull().alias("named"), F.coalesce(F.col(group).cast("string"), F.lit("")).alias("name")).alias("tree"),
        F.struct(*order).alias("key"),
        F.col(leaf).alias("digest"),
        F.struct(*kept).alias("row"),
    )
    blocks, subroots = _grow(nodes)
    groups = subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "digest", F.struct("tree", F.col("digest").alias("subroot")).alias("row"))
    group_blocks, top = _grow(groups)
    above = _spread(group_blocks, top.select("tree", _no_path().alias("path"), F.struct(F.col("digest").alias("root")).alias("known")))
    above = above.select("row.tree", "path", F.struct("row.subroot", "known.root").alias("known"))
    return _spread(blocks, above).select("row.*", F.struct("path", "known.subroot", "known.root").alias("proof"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path; it equals the true root only for the true leaf."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def siblings(path: Column) -> Column:
    """All digests of a path as one string, from the leaf's level to the root's, left to right."""
    return F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), "")


def _no_path() -> Column:
    return F.array().cast("array<struct<left:string,right:string>>")


def _placed(nodes: DataFrame) -> DataFrame:
    """`nodes` (tree, key, digest, row) with their place in the tree and the tree's size.

    The nodes are sorted over ranges; one number per range and tree then gives every node its place.
    """
    columns = ["tree", "key", "digest"]
    ranged = cut_lineage(
        nodes.repartitionByRange(*columns).sortWithinPartitions(*columns).withColumn("at", F.monotonically_increasing_id())
    ).withColumn("range", F.shiftright("at", 33))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        ranged.groupBy("tree", "range")
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .select(
            "tree", "range",
            (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("n").over(Window.partitionBy("tree")).alias("size"),
        )
    )
    return ranged.join(shifts, ["tree", "range"]).select("tree", (F.col("at") + F.col("shift")).alias("place"), "size", "digest", "row")


def _grow(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every round (tree, block, size, members), from the leaves up, and the root of each tree (tree, digest)."""
    rounds, placed = [], _placed(nodes)
    while True:
        block = F.floor(F.col("place") / BLOCK).alias("block")
        blocks = cut_lineage(placed.groupBy("tree", block, "size").agg(F.collect_list(F.struct("place", "digest", "row")).alias("members")))
        rounds.append(blocks)
        roots = _levels(blocks).select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest"))
        if (blocks.agg(F.max("size")).first()[0] or 0) <= BLOCK:
            return rounds, roots.select("tree", "digest")
        placed = roots.withColumn("row", F.lit(None).cast("string"))


def _levels(blocks: DataFrame) -> DataFrame:
    """`blocks` with their levels as strings: nodes, parents, and the digest at the top."""
    in_order = F.array_sort("members", lambda a, b: (a["place"] - b["place"]).cast("int"))
    return (
        blocks.withColumn("members", in_order)
        .withColumn("nodes", F.array_join("members.digest", ""))
        .withColumn("parents", F.when(F.col("size") > 1, _hashed(F.col("nodes"))))
        .withColumn("top", F.when(F.col("size") > FAN, _hashed(F.col("parents"))).otherwise(F.coalesce("parents", "nodes")))
    )


def _hashed(level: Column) -> Column:
    """The level above: the hash of every run of digests."""
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / _RUN).cast("int"))
    return F.array_join(F.transform(runs, lambda n: F.sha2(F.substring(level, n * _RUN + 1, _RUN), 256)), "")


def _spread(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Row, path and `known` of every leaf, from those (tree, path, known) of the trees' roots."""
    above = above.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        levels = _levels(blocks).join(above, ["tree", "block"])
        found = levels.select("tree", "path", "known", "size", "nodes", "parents", F.posexplode("members").alias("n", "member"))
        run, parent = F.floor(F.col("n") / FAN).cast("int"), F.col("n") % FAN
        beside = F.substring(F.col("nodes"), run * _RUN + 1, F.lit(_RUN))
        own = F.when(F.col("size") > FAN, F.array(_flanks(beside, parent), _flanks(F.col("parents"), run))).otherwise(
            F.when(F.col("size") > 1, F.array(_flanks(beside, parent))).otherwise(_no_path())
        )
        above = found.select("tree", F.col("member.place").alias("block"), F.concat(own, "path").alias("path"), "known", "member.row")
    return above.select("row", "path", "known")


def _flanks(run: Column, n: Column) -> Column:
    """The digests before and after the n-th one of a run."""
    return F.struct(F.substring(run, F.lit(1), n * DIGITS).alias("left"), F.substring(run, n * DIGITS + DIGITS + 1, F.lit(_RUN)).alias("right"))
