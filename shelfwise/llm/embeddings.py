"""Near-duplicate vectors by sorted projection passes over each label.

Each pass gives every vector a key, the concatenated signs of its projections on
random directions, and sorts the vectors of a label by it.  Close vectors agree
in most signs, so they tend to be neighbours in some pass.  A bounded window of
neighbours is compared exactly, and the pairs found in all passes are united
into groups.  Projections start from the label's centre, which lets a sign halve a
label whose vectors all point the same way.

How many passes it takes depends on how densely a label's vectors lie, so that is
measured: sampled vectors get an invented partner right at the threshold, which is sorted
and compared like any other.  Labels in which too many partners went unseen get as many passes
again, or, where that costs more than comparing all their pairs, are compared whole.  What is
known of the labels stays in a table, so their number doesn't matter.

All partners of a vector lie in its group, so links are then counted there, in
blocks of bounded size.  Pairs are never written out: a group of a thousand near
copies gives a thousand counts per block, not a million pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components, join_roots
from shelfwise.llm.ordering import running_total
from shelfwise.session import cut_lineage

#: Neighbours in the order that each vector is compared with, on one side.
WINDOW = 256
#: Sorted vectors that one comparison task holds at once.
BLOCK_ROWS = 8192
#: Vectors of a group that are counted against each other in one step.
COUNT_ROWS = 4096
#: Signs in a key; more than any order of vectors can use.
SIGNS = 62
#: Share of the pairs at the threshold that passes are planned for, and share of invented partners that may go unseen.
RECALL, UNSEEN = 0.9995, 0.001
#: Comparisons that take about as long as one pass does for a vector.
PASS_PAIRS = 2048
#: Vectors of a label, about, that get an invented partner; at most every eighth does.
PROBES = 2000
SEED = 20_011


def _passes(cosine: float) -> F.Column:
    """Passes after which a pair at the cosine has met in a window with probability `RECALL`, if the `size` vectors of a label lie evenly.

    Two vectors at angle t agree in a sign with probability 1 - t/pi, and share a window
    when they agree in as many leading signs as it takes to leave `WINDOW` vectors.  A label that
    fits in a window needs one pass.
    """
    agree = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
    meet = F.pow(F.lit(agree), F.greatest(F.lit(1.0), F.log2(F.col("size") / WINDOW)))
    planned = F.ceil(F.lit(math.log(1 - RECALL)) / F.ln(1 - meet))
    return F.when(F.col("size") <= WINDOW, 1).otherwise(F.greatest(F.lit(3), planned)).cast("int")


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.stack([np.asarray(v, np.float64) for v in vectors])
    # Scaled first: squares of very small or very large components would leave the range.
    found /= np.abs(found).max(axis=1, keepdims=True)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _usable(vector: str) -> F.Column:
    """A label, and a vector that is not null, empty or zero and whose components are all finite."""
    return (
        F.col("label").isNotNull()
        & F.col(vector).isNotNull()
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )


def _labels(classes: DataFrame, cosine: float) -> DataFrame:
    """One row for each label and number of dimensions: its vectors, planned passes and mean unit vector (null if one window holds all)."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, dims), same in batch.groupby(["label", "dims"]):
                total = _unit(same["vector"]).sum(axis=0)
                yield pd.DataFrame({"label": [label], "dims": [dims], "n": [len(same)], "total": [total]})

    def mean(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"label": [key[0]], "dims": [key[1]], "centre": [np.sum(parts["total"].to_list(), axis=0) / parts["n"].sum()]})

    sizes = classes.groupBy("label", "dims").agg(F.count("*").alias("size"))
    centres = (
        classes.join(sizes.where(F.col("size") > WINDOW), ["label", "dims"], "left_semi")
        .select("label", "dims", "vector")
        .mapInPandas(sums, "label string, dims int, n long, total array<double>")
        .groupBy("label", "dims")
        .applyInPandas(mean, "label string, dims int, centre array<double>")
    )
    found = sizes.join(centres, ["label", "dims"], "left")
    return cut_lineage(found.withColumns({"label_id": F.monotonically_increasing_id(), "passes": _passes(cosine)}))


def _signs(offsets: np.ndarray, number: int) -> np.ndarray:
    """Sort keys in a pass of vectors that start from their label's centre."""
    directions = np.random.default_rng([SEED, number, offsets.shape[1]]).standard_normal((offsets.shape[1], SIGNS))
    return (offsets @ directions > 0) @ (1 << np.arange(SIGNS, dtype=np.int64)[::-1])


def _keys(rows: DataFrame, cosine: float, turn: int) -> DataFrame:
    """The sort key of each vector in each pass of a turn, and of each invented partner (`probe`).

    The first turn has a label's planned passes, and every later one as many as all before it.
    """

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (label, size, planned), same in batch.groupby(["label_id", "size", "passes"]):
                units, ids, centre = _unit(same["vector"]), same["class_id"].to_numpy(), same["centre"].iloc[0]
                centre = 0.0 if centre is None else centre
                drawn = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
                some = drawn % np.uint64(max(8, size // PROBES)) == 0
                if size <= WINDOW or units.shape[1] == 1:
                    some[:] = False
                if some.any():
                    units = np.concatenate([units, _partners(units[some], ids[some], cosine)])
                probe = np.arange(len(units)) >= len(ids)
                ids = np.concatenate([ids, ids[some]])
                for number in range(planned * 2 ** (turn - 1) if turn else 0, planned * 2**turn):
                    yield pd.DataFrame(
                        {"label_id": label, "pass": number, "key": _signs(units - centre, number), "class_id": ids, "probe": probe}
                    )

    return rows.select("class_id", "vector", "label_id", "size", "passes", "centre").mapInPandas(
        keys, "label_id long, pass int, key long, class_id long, probe boolean"
    )


def _window_links(cosine: float):
    """Links between each row and the next `WINDOW` rows of its pass and label, thinned to one per row.

    Rows with `met` tell instead whether the invented partner of vector `a` was seen there.
    """

    def links(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        ids, probe = block["class_id"].to_numpy(), block["probe"].to_numpy(bool)
        roots, met = np.arange(len(block)), np.zeros(len(block), bool)
        for _, own in block.groupby(["label_id", "pass"]):
            at = own.index.to_numpy()
            units, invented = _unit(own["vector"]), probe[at]
            if invented.any():
                units[invented] = _partners(units[invented], ids[at[invented]], cosine)
            for start in range(0, len(at), WINDOW):
                near = units[start : start + WINDOW] @ units[start : start + 2 * WINDOW].T
                # An invented partner lies right at the threshold, so rounding may not hide it.
                i, j = np.nonzero(near >= cosine - 1e-9)
                ahead = (j > i) & (j - i <= WINDOW)
                i, j = i[ahead], j[ahead]
                high, i, j = near[i, j] >= cosine, at[start + i], at[start + j]
                real = ~probe[i] & ~probe[j]
                roots = join_roots(roots, i[real & high], j[real & high])
                met[i[~probe[j]]] = met[j[~probe[i]]] = True
        below = np.flatnonzero(roots != np.arange(len(roots)))
        found = pd.DataFrame({"a": ids[below], "b": ids[roots[below]]})
        seen = pd.DataFrame({"a": ids[probe], "met": met[probe], "label_id": block["label_id"][probe]})
        return pd.concat([found, seen]).reindex(columns=["a", "b", "met", "label_id"]).astype(
            {"b": "Int64", "met": "boolean", "label_id": "Int64"}
        )

    return links


def _partners(units: np.ndarray, ids: np.ndarray, cosine: float) -> np.ndarray:
    """For each vector one at the cosine, the same whenever its id comes."""
    away = np.stack([np.random.default_rng([SEED, i]).standard_normal(units.shape[1]) for i in ids.tolist()])
    away -= (away * units).sum(axis=1, keepdims=True) * units
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    return cosine * units + math.sqrt(1 - cosine**2) * away


def _whole_links(cosine: float):
    """Links among all rows of a label, or between two blocks of it, thinned to one per row."""

    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.reset_index(drop=True)
        ids, roots = rows["class_id"].to_numpy(), np.arange(len(rows))
        units = _unit(rows["vector"])
        for start in range(0, len(rows), WINDOW):
            i, j = np.nonzero(units[start : start + WINDOW] @ units[start:].T >= cosine)
            roots = join_roots(roots, start + i, start + j)
        below = np.flatnonzero(roots != np.arange(len(roots)))
        return pd.DataFrame({"a": ids[below], "b": ids[roots[below]]})

    return links


def _compare_whole(rows: DataFrame, cosine: float) -> DataFrame:
    """Links (a, b) that join all close vectors of each label, from comparing every pair."""
    dealt = rows.withColumn("blocks", F.expr(f"(size + {BLOCK_ROWS - 1}) div {BLOCK_ROWS}"))
    return (
        _meetings(dealt.withColumn("block", F.expr("pmod(xxhash64(class_id), blocks)")))
        .select("label_id", "low", "high", "class_id", "vector")
        .groupBy("label_id", "low", "high")
        .applyInPandas(_whole_links(cosine), "a long, b long")
    )


def _meetings(rows: DataFrame) -> DataFrame:
    """Each row once for every block that its own meets; `low` and `high` name the two."""
    return rows.withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)"))).withColumns(
        {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    )


def _close_links(classes: DataFrame, cosine: float) -> DataFrame:
    """Links (a, b) between class ids that join the close vectors of each label."""
    labels, found, probes, turn = _labels(classes, cosine), [], None, 0
    while True:
        own = classes.join(labels, ["label", "dims"])
        placed = running_total(
            _keys(own, cosine, turn).withColumn("one", F.lit(1).cast("long")),
            ["label_id", "pass", "key", "class_id", "probe"],
            "one",
            "place",
        )
        block, within = F.expr(f"place div {BLOCK_ROWS}"), F.col("place") % BLOCK_ROWS
        # The first rows of a block are seen by the block before it as well.
        blocks = placed.select(
            "label_id", "pass", "class_id", "probe", "place",
            F.explode(F.when((within < WINDOW) & (block > 0), F.array(block, block - 1)).otherwise(F.array(block))).alias("block"),
        )
        links = cut_lineage(
            blocks.join(classes.select("class_id", "vector"), "class_id")
            .groupBy("block")
            .applyInPandas(_window_links(cosine), "a long, b long, met boolean, label_id long")
        )
        found.append(links.where("met IS NULL").select("a", "b"))
        met = links.where("met IS NOT NULL").select("label_id", "a", "met")
        probes = met if probes is None else probes.union(met)
        seen = probes.groupBy("label_id", "a").agg(F.max("met").alias("met")).groupBy("label_id")
        unsure = seen.agg(F.avg(F.when(F.col("met"), 0).otherwise(1)).alias("missed")).where(F.col("missed") > UNSEEN)
        labels = cut_lineage(labels.join(unsure, "label_id", "left_semi"))
        if labels.isEmpty():
            return reduce(DataFrame.union, found)
        turn += 1
        whole = F.col("size") <= PASS_PAIRS * F.col("passes") * 2 ** (turn - 1)
        found.append(cut_lineage(_compare_whole(classes.join(labels.where(whole), ["label", "dims"]), cosine)))
        labels = labels.where(~whole)
        if labels.isEmpty():
            return reduce(DataFrame.union, found)


def _count_links(cosine: float):
    """Links of each member of a group with the members of one block of the group."""

    def counts(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for (_, low, high), part in rows.groupby(["root", "low", "high"], sort=False):
            units = _unit(part["vector"])
            copies, block = part["copies"].to_numpy(), part["block"].to_numpy()
            links = np.zeros(len(part), np.int64)
            for start in range(0, len(part), WINDOW):
                own = np.arange(start, min(start + WINDOW, len(part)))
                near = units[own] @ units.T >= cosine
                if low != high:
                    near &= block[own, None] != block[None]
                near[own - start, own] = False
                links[own] = near @ copies
            out.append(pd.DataFrame({"class_id": part["class_id"], "links": links}))
        return pd.concat(out)

    return counts


def embedding_groups(vectors: DataFrame, vec_id: str, vector: str, label: str, cosine: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Only vectors with equal, non-null labels and as many dimensions are compared.
    `n_links` counts the other vectors linked directly, `component_id` is the smallest
    id reachable, and `kept` marks the vector that has it.  Vectors that are null, empty
    or zero, or hold null or non-finite components, link with nothing.  Identical vectors
    are linked with each other and searched as one; repeated rows count as separate
    vectors.  A row without an id is a vector too, and takes the smallest id of its group.
    """
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).alias("vector"), F.col(label).cast("string").alias("label"))
    usable = _usable("vector")
    classes = cut_lineage(
        rows.where(usable)
        .groupBy("label", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns({"class_id": F.monotonically_increasing_id(), "dims": F.size("vector")})
    )
    links = _close_links(classes, cosine)
    rooted = cut_lineage(
        classes.join(connected_components(links).withColumnRenamed("node", "class_id"), "class_id", "left").withColumn(
            "root", F.coalesce("root", "class_id")
        )
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("size"))
    members = rooted.join(groups.where("size > 1"), "root").withColumn("blocks", F.expr(f"(size + {COUNT_ROWS - 1}) div {COUNT_ROWS}"))
    members = members.withColumn("block", F.expr("pmod(xxhash64(class_id), blocks)"))
    met = _meetings(members).withColumn(
        "task", F.when(F.col("blocks") == 1, F.expr("root div 256")).otherwise(F.xxhash64("root", "low", "high"))
    )
    counted = (
        met.select("task", "root", "low", "high", "block", "class_id", "vector", "copies")
        .groupBy("task")
        .applyInPandas(_count_links(cosine), "class_id long, links long")
        .groupBy("class_id")
        .agg(F.sum("links").alias("links"))
    )
    found = (
        rooted.join(groups, "root")
        .join(counted, "class_id", "left")
        .select("label", "vector", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    linked = rows.where(usable).join(found, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable | usable.isNull()).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
