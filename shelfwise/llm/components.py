"""Connected components of an edge table that is too large for one machine.

Alternating star contraction (Kiveris et al., "Connected Components in
MapReduce and Beyond"): every pass hangs nodes under the smallest neighbour
they know, until each component is a star around its smallest node.  A pass is
two aggregations and two joins; a node with very many edges is pre-aggregated
before its shuffle, and its join side can be split by adaptive execution.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage, drop_stages


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for every node with an edge to another one.

    `edges` has two columns of one orderable type; direction, repeats, loops and
    nulls don't matter.  `root` is the smallest node of the component and
    appears as a node itself.  No edges give no rows.
    """
    a, b = edges.columns
    stars = cut_lineage(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    )
    state = _state(stars)
    while state[0]:
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        last, stars = stars, cut_lineage(small.union(least).distinct())
        drop_stages(last)
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )


def _state(stars: DataFrame) -> tuple:
    """Number of edges and a digest of them, equal when a pass changed nothing."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def join_roots(roots: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the links i[k]-j[k] into `roots`, the smallest known member of each position's group."""
    while True:
        a, b = roots[i], roots[j]
        open_ = a != b
        if not open_.any():
            return roots
        i, j, low, high = i[open_], j[open_], np.minimum(a, b)[open_], np.maximum(a, b)[open_]
        np.minimum.at(roots, high, low)
        while (deeper := roots[roots]).tobytes() != roots.tobytes():
            roots = deeper
