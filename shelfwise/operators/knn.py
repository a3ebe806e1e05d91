"""Neighbourhood rating predictors (basic and mean-centred kNN).

For a target (reader u, book i) on the book axis, the neighbours are the
books j != i that u rated in the training rows with sim(i, j) > 0, ranked
by sim rounded to 12 decimals (descending) and then j, first ``k`` kept.
Neighbours are chosen per target, never from a global per-book top list.
On the reader axis the roles swap: neighbours are readers v != u who rated
i.

* basic:      sum(sim * r_uj) / sum(sim); fewer than ``min_k`` neighbours
              is "impossible" and falls back to mu.
* with means: m_i + sum(sim * (r_uj - m_j)) / sum(sim); no neighbour gives
              m_i and is not impossible.
* unknown reader or book (absent from the training rows): mu, impossible.
* estimates are clipped to the rating scale (after the fallback).
* without any training row there is no mu, so all estimates are null.

Both models come from the same neighbour aggregates, and every training
variant (all rows, or all rows but fold f) is scored in the same pass: each
target carries ``vid``, the index of the variant that scores it.

Plan shape: the books are dealt into blocks.  A block's task gets its targets and the
ratings of the readers who rated one of its books, works out the similarities of one book
after the other and returns one row per target.  The table of all similarities, which grows
with the square of the books, is neither stored nor shuffled.  Only scalars (mu per variant)
reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.metrics import clip
from shelfwise.operators.similarity import (
    Ratings,
    blocked_join,
    Variants,
    axis_columns,
    excluded,
    included,
    per_variant,
    similarities,
    to_axis,
    with_residuals,
)
from shelfwise.operators.splitting import ordered_positions
from shelfwise.session import cut_lineage

K = 40
MIN_K = 1
SIM_DECIMALS = 12
#: Most books (or readers) of a block.
BLOCK = 2048

PREDICTION_COLUMNS = ["user_id", "isbn", "rating", "estimate", "actual_k", "was_impossible"]


@dataclass
class NeighbourhoodFit:
    """Everything a neighbourhood model needs to score, for each training variant.

    Similarities follow from the rows.  Scoring works out those that it needs; the table
    of all of them is made when it is first asked for.
    """

    rows: DataFrame  # axis frame x, y, r, fold[, res: the residuals of each variant]
    x_stats: DataFrame  # x, n_<v>, mean_<v>
    y_stats: DataFrame  # y, n_<v>
    mus: list[float]
    variants: list[int | None]
    user_based: bool
    measure: str | list[str]
    targets: DataFrame | None = None  # x, y: if given, `sims` holds only what these need

    @cached_property
    def sims(self) -> DataFrame:
        """x, x2, n_<v>, sim_<v>"""
        pairs = None if self.targets is None else needed_pairs(self.rows, self.targets)
        return cut_lineage(similarities(self.rows, self.measure, self.variants, pairs))

    @cached_property
    def numbered(self) -> DataFrame:
        """x, id (from 0, in the order of x) and mean_<v>"""
        means = [f"mean_{v}" for v in range(len(self.variants))]
        placed = ordered_positions(self.x_stats.where("x IS NOT NULL").select("x", *means), "x")
        return cut_lineage(placed.select("x", (F.col("position") - 1).cast("int").alias("id"), *means))

    @cached_property
    def lists(self) -> DataFrame:
        """Each y with its ratings as arrays in the order of ids: ids, r, fold, and above<v> (less the mean) and res<v>.

        Variants that leave out the same fold share the columns of the first of them.
        """
        columns = {"r": F.col("r"), "fold": F.coalesce("fold", F.lit(-2))}
        measures = per_variant(self.measure, self.variants)
        for v, first in enumerate(self.shared):
            columns[f"above{first}"] = F.col("r") - F.col(f"mean_{first}")
            if measures[v] == "pearson_baseline":
                columns[f"res{first}"] = F.col("res")[v]
        rated = self.rows.where("y IS NOT NULL").join(self.numbered, "x")
        one = F.struct(F.col("id").alias("ids"), *(c.alias(name) for name, c in columns.items()))
        every = rated.groupBy("y").agg(F.array_sort(F.collect_list(one)).alias("_all"))
        return cut_lineage(every.select("y", *(F.col("_all")[c].alias(c) for c in ("ids", *columns))))

    @property
    def shared(self) -> list[int]:
        """For each variant the first one that leaves out the same fold."""
        return [self.variants.index(v) for v in self.variants]

    def raters(self, ids: DataFrame) -> DataFrame:
        """Distinct (y, block) of those who rated one of the ids (id, block)."""
        met = self.rows.where("y IS NOT NULL").select("x", "y").join(self.numbered.select("x", "id"), "x")
        return met.join(ids, "id").select("y", "block").distinct()


MODEL_TABLES = ["rows", "x_stats", "y_stats", "meta"]


def single_variant(model: NeighbourhoodFit, v: int) -> NeighbourhoodFit:
    """The fit of one training variant as a stand-alone single-variant model."""
    excl = excluded(model.variants)[v]
    rows = model.rows.filter(included(F.col("fold"), excl)).withColumn("fold", F.lit(None).cast("int"))
    if "res" in rows.columns:
        rows = rows.withColumn("res", F.array(F.col("res")[v]))
    x_stats = model.x_stats.filter(F.col(f"n_{v}") > 0).select(
        "x", F.col(f"n_{v}").alias("n_0"), F.col(f"mean_{v}").alias("mean_0")
    )
    y_stats = model.y_stats.filter(F.col(f"n_{v}") > 0).select("y", F.col(f"n_{v}").alias("n_0"))
    measure = model.measure if isinstance(model.measure, str) else model.measure[v]
    return NeighbourhoodFit(rows, x_stats, y_stats, [model.mus[v]], [None], model.user_based, measure)


def model_tables(model: NeighbourhoodFit) -> dict[str, DataFrame]:
    """Tables that store a single-variant model (see :func:`single_variant`); its similarities follow from the rows."""
    if len(model.variants) != 1:
        raise ValueError("store one training variant at a time")
    spark = model.rows.sparkSession
    meta = spark.createDataFrame(
        [(model.mus[0], model.measure, bool(model.user_based))], "mu double, measure string, user_based boolean"
    )
    return {
        "rows": model.rows,
        "x_stats": model.x_stats,
        "y_stats": model.y_stats,
        "meta": meta,
    }


def from_tables(tables: dict[str, DataFrame]) -> NeighbourhoodFit:
    meta = tables["meta"].first()
    return NeighbourhoodFit(
        tables["rows"],
        tables["x_stats"],
        tables["y_stats"],
        [meta["mu"]],
        [None],
        bool(meta["user_based"]),
        meta["measure"],
    )


def _pick(prefix: str, count: int) -> Column:
    """The per-variant column ``<prefix>_<vid>`` for each row's ``vid``."""
    return F.element_at(F.array(*[F.col(f"{prefix}_{v}") for v in range(count)]), F.col("vid") + 1)


def side_stats(rows: DataFrame, key: str, variants: Variants, with_mean: bool) -> DataFrame:
    aggs = []
    for v, e in enumerate(excluded(variants)):
        inc = included(F.col("fold"), e)
        aggs.append(F.count(F.when(inc, F.lit(1))).alias(f"n_{v}"))
        if with_mean:
            aggs.append(F.avg(F.when(inc, F.col("r"))).alias(f"mean_{v}"))
    return rows.groupBy(key).agg(*aggs)


def fit(
    train: DataFrame,
    measure: str | list[str] = "cosine",
    user_based: bool = False,
    variants: Variants = (None,),
    targets: DataFrame | None = None,
) -> NeighbourhoodFit:
    """Fit similarities, means and known-sets for each variant.

    ``train`` has user_id, isbn, rating and (when variants leave folds out)
    fold.  ``measure`` is one name, or one per variant (several measures
    are then scored together).  With ``targets`` (user_id, isbn) the fit's table of
    similarities holds only those that scoring these needs.
    """
    variants = list(variants)
    measures = per_variant(measure, variants)
    data = train
    if "pearson_baseline" in measures:
        # Biases depend on the training rows only, so variants that differ only in
        # measure share one bias fit; residuals are fitted per distinct fold left out.
        distinct = list(dict.fromkeys(variants))
        data = with_residuals(train, distinct)
        if len(distinct) != len(variants):
            data = data.withColumn(
                "res", F.array(*[F.element_at("res", distinct.index(v) + 1) for v in variants])
            )
    rows = to_axis(data, user_based)
    x_stats = side_stats(rows, "x", variants, with_mean=True)
    y_stats = side_stats(rows, "y", variants, with_mean=False)
    mu_row = rows.agg(
        *[F.avg(F.when(included(F.col("fold"), e), F.col("r"))).alias(f"mu_{v}") for v, e in enumerate(excluded(variants))]
    ).collect()[0]
    mus = [mu_row[f"mu_{v}"] for v in range(len(variants))]
    needed = None if targets is None else _targets_axis(targets, user_based)
    return NeighbourhoodFit(rows, x_stats, y_stats, mus, variants, user_based, measure, needed)


def _targets_axis(targets: DataFrame, user_based: bool) -> DataFrame:
    x, y = axis_columns(user_based)
    vid = F.col("vid") if "vid" in targets.columns else F.lit(0)
    return targets.select(F.col(x).alias("x"), F.col(y).alias("y"), vid.cast("int").alias("vid")).distinct()


def needed_pairs(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Distinct pairs (x < x2) of a target's x and any other x that has a row for the target's y."""
    others = rows.select("y", F.col("x").alias("xn"))
    met = blocked_join(targets.select("x", "y").distinct(), others, "y", "x", "xn").filter(F.col("x") != F.col("xn"))
    return cut_lineage(met.select(F.least("x", "xn").alias("x"), F.greatest("x", "xn").alias("x2")).distinct())


def _highest(values: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest values, highest first; of equal ones the first."""
    values = -np.round(values, SIM_DECIMALS)
    some = np.arange(len(values)) if len(values) <= k else np.flatnonzero(values <= np.partition(values, k - 1)[k - 1])
    return some[np.argsort(values[some], kind="stable")[:k]]


def _per_target(model: NeighbourhoodFit, targets: DataFrame, k: int, describe: Callable[..., tuple], columns: str) -> DataFrame:
    """x, y, vid and what `describe` makes of the neighbours' ids, similarities, ratings and ratings above the mean.

    Targets without a neighbour give no row.
    """
    total = model.numbered.count()
    size = min(BLOCK, max(16, total // 32))
    blocks = max(1, -(-total // size))
    measures, folds, shared = per_variant(model.measure, model.variants), excluded(model.variants), model.shared
    block = (F.col("id") % blocks).alias("block")

    asked = cut_lineage(_targets_axis(targets, model.user_based).join(model.numbered.select("x", "id"), "x").select("y", "vid", "id", block))
    asking = asked.groupBy("y", "block").agg(F.collect_list("id").alias("asked"), F.collect_list("vid").alias("vids"))
    sent = model.raters(asked.select("id", "block").distinct()).join(asking, ["y", "block"], "full").join(model.lists, "y")

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("y", ignore_index=True)
        ratings = Ratings(part, total)
        begin = np.concatenate(([0], ratings.ends))
        asks = [(i, v, n) for n, (ids, vids) in enumerate(zip(part["asked"], part["vids"])) if ids is not None for i, v in zip(ids, vids)]
        found, last = [], None
        for book, v, n in sorted(asks):
            if last != (book, v):
                last, sims = (book, v), ratings.similarities(book, measures[v], folds[v], f"res{shared[v]}")
                sims[book] = 0
            own = slice(begin[n], begin[n + 1])
            ids = ratings.ids[own]
            alike = np.where(ratings.fold[own] != folds[v], sims[ids], 0)
            near = np.flatnonzero(alike > 0)
            near = near[_highest(alike[near], k)]
            if len(near):
                values = (ratings.columns[c][own][near] for c in ("r", f"above{shared[v]}"))
                found.append((part["y"].iat[n], book, v, *describe(ids[near], alike[near], *values)))
        return pd.DataFrame(found, columns=names)

    kind = model.rows.schema["y"].dataType.simpleString()
    schema = f"y {kind}, id int, vid int, {columns}"
    names = ["y", "id", "vid", *(c.split()[0] for c in columns.split(", "))]
    # The number of tasks is given, since few bytes mean much work here.
    chosen = sent.repartition(blocks, "block").groupBy("block").applyInPandas(choose, schema)
    return chosen.join(model.numbered.select("x", "id"), "id").drop("id")


def neighbours(model: NeighbourhoodFit, targets: DataFrame, k: int = K) -> DataFrame:
    """Chosen neighbours per target: x, y, vid, xn, sim, rank, rn (the neighbour's rating)."""
    listed = lambda ids, sims, ratings, above: (ids, sims, ratings)
    chosen = _per_target(model, targets, k, listed, "ids array<int>, sim array<double>, rn array<double>")
    each = chosen.select("x", "y", "vid", F.posexplode(F.arrays_zip("ids", "sim", "rn")).alias("place", "one"))
    each = each.select("x", "y", "vid", F.col("one.ids").alias("id"), "one.sim", (F.col("place") + 1).alias("rank"), "one.rn")
    return each.join(model.numbered.select("id", F.col("x").alias("xn")), "id").select("x", "y", "vid", "xn", "sim", "rank", "rn")


def neighbour_table(model: NeighbourhoodFit, targets: DataFrame, k: int = K) -> DataFrame:
    """Neighbours in reader/book terms: user_id, isbn, neighbour, sim, rank, neighbour_rating."""
    x, y = axis_columns(model.user_based)
    return neighbours(model, targets, k).select(
        F.col("x" if x == "user_id" else "y").alias("user_id"),
        F.col("x" if x == "isbn" else "y").alias("isbn"),
        F.col("xn").alias("neighbour"),
        "sim",
        F.col("rank").cast("int").alias("rank"),
        F.col("rn").alias("neighbour_rating"),
    )


def score(model: NeighbourhoodFit, targets: DataFrame, k: int = K, min_k: int = MIN_K) -> DataFrame:
    """Score targets with both models.

    ``targets`` has user_id, isbn, optional vid and any other columns,
    which are kept.  Adds ``actual_k``, ``basic_estimate``,
    ``basic_impossible``, ``means_estimate`` and ``means_impossible``.
    Repeated (user, book, vid) targets are scored once and get equal
    estimates.
    """
    nv = len(model.variants)
    x, y = axis_columns(model.user_based)
    summed = lambda ids, sims, ratings, above: (len(ids), sims.sum(), sims @ ratings, sims @ above)
    agg = _per_target(model, targets, k, summed, "_k long, _ssim double, _sr double, _sd double")
    vid = F.col("vid") if "vid" in targets.columns else F.lit(0)
    t = targets.withColumn("vid", vid.cast("int")).withColumn("x", F.col(x)).withColumn("y", F.col(y))
    xs = model.x_stats.select("x", *[F.col(f"n_{v}").alias(f"xn_{v}") for v in range(nv)], *[F.col(f"mean_{v}") for v in range(nv)])
    ys = model.y_stats.select("y", *[F.col(f"n_{v}").alias(f"yn_{v}") for v in range(nv)])
    mu = F.element_at(F.array(*[F.lit(m).cast("double") for m in model.mus]), F.col("vid") + 1)
    joined = t.join(xs, "x", "left").join(ys, "y", "left").join(agg, ["x", "y", "vid"], "left")
    known = (F.coalesce(_pick("xn", nv), F.lit(0)) > 0) & (F.coalesce(_pick("yn", nv), F.lit(0)) > 0)
    kk = F.coalesce(F.col("_k"), F.lit(0)).cast("long")
    m_x = _pick("mean", nv)
    basic_ok = known & (kk >= min_k)
    basic = F.when(basic_ok, F.col("_sr") / F.col("_ssim")).otherwise(mu)
    means = F.when(known & (kk > 0), m_x + F.col("_sd") / F.col("_ssim")).when(known, m_x).otherwise(mu)

    drop = ["x", "y", "_k", "_ssim", "_sr", "_sd"] + [f"xn_{v}" for v in range(nv)] + [f"mean_{v}" for v in range(nv)] + [
        f"yn_{v}" for v in range(nv)
    ]
    return (
        joined.withColumn("actual_k", F.when(known, kk).otherwise(F.lit(0).cast("long")))
        .withColumn("basic_estimate", clip(basic))
        .withColumn("basic_impossible", ~basic_ok)
        .withColumn("means_estimate", clip(means))
        .withColumn("means_impossible", ~known)
        .drop(*drop)
    )


def predictions(scored: DataFrame, model_name: str, keep: list[str] | None = None) -> DataFrame:
    """Select one model's predictions in the standard columns (plus ``keep``)."""
    prefix = {"knnbasic": "basic", "knnmeans": "means"}[model_name]
    return scored.select(
        *(keep or []),
        "user_id",
        "isbn",
        F.col("rating").cast("double").alias("rating"),
        F.col(f"{prefix}_estimate").alias("estimate"),
        "actual_k",
        F.col(f"{prefix}_impossible").alias("was_impossible"),
    )


# Reference SQL (DuckDB dialect) for the neighbourhood models.


def knn_sql_ctes(train: str, targets: str, prefix: str, measure: str, user_based: bool, k: int = K) -> str:
    """CTEs ending in ``<prefix>_pred`` and ``<prefix>_chosen`` scoring ``targets`` from ``train``."""
    from shelfwise.operators.similarity import similarity_sql_ctes

    x, y = axis_columns(user_based)
    p = prefix
    return ",\n".join(
        [
            similarity_sql_ctes(train, p, measure, user_based),
            f"{p}_xm AS MATERIALIZED (SELECT {x} AS x, count(*) AS n, avg(rating) AS mean FROM {train} GROUP BY {x})",
            f"{p}_yk AS MATERIALIZED (SELECT DISTINCT {y} AS y FROM {train})",
            f"{p}_mu AS MATERIALIZED (SELECT avg(rating) AS mu FROM {train})",
            f"""{p}_cand AS MATERIALIZED (
  SELECT t.user_id, t.isbn, n.{x} AS nb, n.rating AS rn, s.sim
  FROM {targets} t JOIN {train} n ON n.{y} = t.{y} AND n.{x} <> t.{x}
  JOIN {p}_sims s ON s.x = least(t.{x}, n.{x}) AND s.x2 = greatest(t.{x}, n.{x})
  WHERE s.sim > 0)""",
            f"""{p}_chosen AS MATERIALIZED (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id, isbn ORDER BY round(sim, {SIM_DECIMALS}) DESC, nb) AS rank
    FROM {p}_cand) WHERE rank <= {k})""",
            f"""{p}_agg AS MATERIALIZED (
  SELECT c.user_id, c.isbn, count(*) AS k, sum(c.sim) AS ssim, sum(c.sim * c.rn) AS sr,
         sum(c.sim * (c.rn - m.mean)) AS sd
  FROM {p}_chosen c JOIN {p}_xm m ON m.x = c.nb GROUP BY c.user_id, c.isbn)""",
            f"""{p}_scored AS MATERIALIZED (
  SELECT t.user_id, t.isbn, t.rating, (xm.x IS NOT NULL AND yk.y IS NOT NULL) AS known,
         coalesce(a.k, 0) AS k, a.ssim, a.sr, a.sd, xm.mean AS m_x, mu.mu
  FROM {targets} t LEFT JOIN {p}_xm xm ON xm.x = t.{x} LEFT JOIN {p}_yk yk ON yk.y = t.{y}
  LEFT JOIN {p}_agg a ON a.user_id = t.user_id AND a.isbn = t.isbn CROSS JOIN {p}_mu mu)""",
            f"""{p}_pred AS MATERIALIZED (
  SELECT user_id, isbn, rating,
         least(10.0, greatest(1.0, CASE WHEN known AND k >= {MIN_K} THEN sr / ssim ELSE mu END)) AS basic_estimate,
         NOT (known AND k >= {MIN_K}) AS basic_impossible,
         least(10.0, greatest(1.0, CASE WHEN known AND k > 0 THEN m_x + sd / ssim WHEN known THEN m_x ELSE mu END))
           AS means_estimate,
         NOT known AS means_impossible,
         CAST(CASE WHEN known THEN k ELSE 0 END AS BIGINT) AS actual_k
  FROM {p}_scored)""",
        ]
    )


def _prediction_sql(model: str, user_based: bool, measure: str = "cosine") -> str:
    from shelfwise.operators.splitting import training_sql

    m = {"knnbasic": "basic", "knnmeans": "means"}[model]
    return training_sql(
        knn_sql_ctes("train", "test", "h", measure, user_based),
        f"SELECT user_id, isbn, rating, {m}_estimate AS estimate, actual_k, {m}_impossible AS was_impossible FROM h_pred",
    )


def _neighbour_sql(user_based: bool) -> str:
    from shelfwise.operators.splitting import training_sql

    return training_sql(
        knn_sql_ctes("train", "test", "h", "cosine", user_based),
        "SELECT user_id, isbn, nb AS neighbour, sim, CAST(rank AS INTEGER) AS rank, rn AS neighbour_rating FROM h_chosen",
    )


KNN_BASIC_ITEM_PREDICTIONS_SQL = _prediction_sql("knnbasic", False)
KNN_MEANS_ITEM_PREDICTIONS_SQL = _prediction_sql("knnmeans", False)
KNN_BASIC_USER_PREDICTIONS_SQL = _prediction_sql("knnbasic", True)
KNN_MEANS_USER_PREDICTIONS_SQL = _prediction_sql("knnmeans", True)
ITEM_NEIGHBOURS_SQL = _neighbour_sql(False)
USER_NEIGHBOURS_SQL = _neighbour_sql(True)
