"""Similarities between books (or readers) over the entities that rated both.

Terminology: ``x`` is the entity compared (a book by default, a reader with
``user_based=True``) and ``y`` the other side.  For a pair ``(x, x2)`` the
sums run over the ``y`` both share only.

Training-set variants
---------------------
Cross-validation needs five similarity tables, one per training set "T
without fold f".  A pair's contribution from a shared ``y`` belongs to the
training set of fold f exactly when neither of its two ratings is in fold
f.  So one comparison, carrying each rating's fold, feeds every variant.  A variant
is described by the fold it leaves out (``None`` = use every row).  Sums
are taken directly per variant (no "total minus fold" subtraction), so a
variant's numbers are the same as a fit on its rows alone.

Scale
-----
Exact similarities look at sum(deg(y)^2) pairs of ratings.  These are never
shuffled: the compared side is dealt into blocks, the rows of each two blocks
meet in one task, and that task adds up all pairs between them.  So what moves
is one copy of the rows per block, and a task's memory depends on the size of
the blocks, not on how many ratings a reader or book has.

The table of all pairs grows with the square of the books.  Where similarities are only
a step to something smaller, :class:`Ratings` gives those of one book at a time, inside
the task that needs them.

Only ``x < x2`` is returned; lookups use ``least``/``greatest``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.splitting import training_sql
from shelfwise.session import cut_lineage, drop_stages

MEASURES = ("cosine", "msd", "pearson", "pearson_baseline")
SHRINKAGE = 100
BASELINE_EPOCHS = 10
REG_USER = 15
REG_ITEM = 10

#: Rows of a key that meet in one join task, on each side.
BLOCK_ROWS = 5_000
#: Books (or readers) whose rows meet as many others in one task; several variants share the memory, so their blocks are smaller.
BLOCK = 1_000
#: Pairs of ratings looked at together, and most tasks that blocks are dealt to.
CHUNK = 2_000_000
MOST_TASKS = 4_000

Variants = Sequence[int | None]


def check_measure(name: str) -> str:
    if name not in MEASURES:
        raise ValueError(f"unknown similarity {name!r}; expected one of {', '.join(MEASURES)}")
    return name


def axis_columns(user_based: bool) -> tuple[str, str]:
    """(x, y) column names: the compared side and the shared side."""
    return ("user_id", "isbn") if user_based else ("isbn", "user_id")


def to_axis(triples: DataFrame, user_based: bool) -> DataFrame:
    """Rename a (user_id, isbn, rating[, fold]) frame to (x, y, r, fold)."""
    x, y = axis_columns(user_based)
    fold = F.col("fold").cast("int") if "fold" in triples.columns else F.lit(None).cast("int")
    cols = [F.col(x).alias("x"), F.col(y).alias("y"), F.col("rating").cast("double").alias("r"), fold.alias("fold")]
    if "res" in triples.columns:
        cols.append(F.col("res"))
    return triples.select(*cols)


def excluded(variants: Variants) -> list[int]:
    """Fold left out by each variant; -1 stands for "none"."""
    return [-1 if v is None else int(v) for v in variants]


def included(fold: Column, excl: int | Column) -> Column:
    """True when a row with this fold belongs to the variant leaving out ``excl``."""
    excl_col = excl if isinstance(excl, Column) else F.lit(excl)
    return ~fold.eqNullSafe(excl_col)


def blocked_join(left: DataFrame, right: DataFrame, key: str, left_spread: str, right_spread: str) -> DataFrame:
    """Equi-join on ``key`` in which no key is too large for a task.

    Each side of a key is cut into blocks of about ``BLOCK_ROWS`` rows by a hash of its
    spread column, and every pair of blocks is joined on its own.  The rule is the same
    for all keys; a key with few rows simply has one block on each side.
    """

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias(name))

    sizes = blocks(left, "_left").join(blocks(right, "_right"), key)

    def dealt(rows: DataFrame, own: str, spread: str, block: str, other: str, other_block: str) -> DataFrame:
        return (
            rows.join(sizes, key)
            .withColumn(block, F.pmod(F.xxhash64(spread), F.col(own)).cast("int"))
            .withColumn(other_block, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .drop("_left", "_right")
        )

    a = dealt(left, "_left", left_spread, "_a", "_right", "_b")
    b = dealt(right, "_right", right_spread, "_b", "_left", "_a")
    return a.join(b, [key, "_a", "_b"]).drop("_a", "_b")


def _sums_needed(measure: str) -> tuple[str, ...]:
    return {
        "cosine": ("n", "sab", "saa", "sbb"),
        "msd": ("n", "sdd"),
        "pearson": ("n", "sab", "saa", "sbb", "sa", "sb", "la", "ha", "lb", "hb"),
        "pearson_baseline": ("n", "rab", "raa", "rbb"),
    }[measure]


def per_variant(measure: str | Sequence[str], variants: Variants) -> list[str]:
    """The measure of each variant: one name for all, or one name per variant."""
    measures = [measure] * len(variants) if isinstance(measure, str) else list(measure)
    if len(measures) != len(variants):
        raise ValueError("give one measure, or one per variant")
    return [check_measure(m) for m in measures]


#: Sums of a pair's first and second side, which change places with the sides.
_SIDES = (("saa", "sbb"), ("sa", "sb"), ("la", "lb"), ("ha", "hb"), ("raa", "rbb"))


def _block_sums(measures: list[str], variants: Variants) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A function from the rows of two blocks to the sums of every pair between them.

    Pairs of ratings are looked at `CHUNK` at a time, so memory depends on the size of the blocks alone.
    """
    excl = excluded(variants)
    needed = {e: sorted({s for m, other in zip(measures, excl) if other == e for s in _sums_needed(m)}) for e in excl}

    def of_fold(fold: int, rows: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, dict]:
        """Cells (first times number of entities, plus second) that share ratings outside the fold, and their sums."""
        x, y, r, res = rows["x"], rows["y"], rows["r"], rows.get(f"res{fold}")
        left, right = (side[rows["fold"][side] != fold] for side in (left, right))
        firsts, seconds = np.unique(x[left]), np.unique(x[right])
        cells = len(firsts) * len(seconds)
        total = _no_sums(needed[fold], cells)
        right = right[np.argsort(y[right], kind="stable")]
        counts = np.bincount(y[right], minlength=y.max() + 1)
        begin = np.cumsum(counts) - counts
        ends = np.cumsum(counts[y[left]])
        cuts = np.searchsorted(ends, np.arange(CHUNK, ends[-1] if len(ends) else 0, CHUNK))
        for some in np.split(left, np.unique(cuts)):
            n = counts[y[some]]
            i = np.repeat(some, n)
            j = right[np.repeat(begin[y[some]] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            if rows["alone"]:
                once = x[i] < x[j]
                i, j = i[once], j[once]
            at = np.searchsorted(firsts, x[i]) * len(seconds) + np.searchsorted(seconds, x[j])
            _add(total, at, r, res, i, j)
        some = np.flatnonzero(total["n"])
        width = max(1, len(seconds))
        return firsts[some // width] * len(rows["names"]) + seconds[some % width], {s: t[some] for s, t in total.items()}

    def sums(part: pd.DataFrame) -> pd.DataFrame:
        x, names = pd.factorize(part["x"], sort=True)
        rows = {"x": x, "names": names, "y": pd.factorize(part["y"])[0], "r": part["r"].to_numpy(float)}
        rows |= {"fold": part["fold"].to_numpy(float), "alone": part["low"].iat[0] == part["high"].iat[0]}
        if "res" in part:
            res = np.array([*part["res"]], float)
            rows |= {f"res{e}": res[:, v] for v, e in enumerate(excl) if measures[v] == "pearson_baseline"}
        left, right = (np.flatnonzero(part["block"] == part[side]) for side in ("low", "high"))
        found = {e: of_fold(e, rows, left, right) for e in needed}
        pairs = np.unique(np.concatenate([cells for cells, _ in found.values()]))
        first, second = pairs // len(names), pairs % len(names)
        turned = first > second
        out = {"x": names[np.minimum(first, second)], "x2": names[np.maximum(first, second)]}
        for v, e in enumerate(excl):
            cells, own = found[e]
            values = {s: np.zeros(len(pairs)) for s in _sums_needed(measures[v])}
            for s in values:
                values[s][np.searchsorted(pairs, cells)] = own[s]
            for a, b in _SIDES:
                if a in values:
                    values[a], values[b] = np.where(turned, values[b], values[a]), np.where(turned, values[a], values[b])
            out |= {f"{s}_{v}": t.astype(int) if s == "n" else t for s, t in values.items()}
        return pd.DataFrame(out)

    return sums


def _no_sums(names: Sequence[str], cells: int) -> dict[str, np.ndarray]:
    return {s: np.full(cells, {"l": np.inf, "h": -np.inf}.get(s[0], 0.0)) for s in names}


def _add(total: dict[str, np.ndarray], at: np.ndarray, r: np.ndarray, res: np.ndarray | None, i: np.ndarray, j: np.ndarray) -> None:
    """Add the pairs of ratings (i, j) to the sums in their cells."""
    a, b = r[i], r[j]
    for s, sums in total.items():
        if s in ("la", "lb"):
            np.minimum.at(sums, at, a if s == "la" else b)
        elif s in ("ha", "hb"):
            np.maximum.at(sums, at, a if s == "ha" else b)
        else:
            sums += np.bincount(at, _terms(s, a, b, res, i, j), len(sums))


def _terms(name: str, a: np.ndarray, b: np.ndarray, res: np.ndarray | None, i: np.ndarray, j: np.ndarray) -> np.ndarray | None:
    """What each pair of ratings adds to a sum; None counts them."""
    if name == "n":
        return None
    if name == "sdd":
        return (a - b) ** 2
    if name[0] == "r":
        a, b = res[i], res[j]
    return {"ab": a * b, "aa": a * a, "bb": b * b, "a": a, "b": b}[name[1:]]


def pair_stats(
    rows: DataFrame, measure: str | Sequence[str], variants: Variants = (None,), pairs: DataFrame | None = None
) -> DataFrame:
    """Per pair (x < x2) and variant v: the sums v's measure needs, as ``<sum>_<v>``.

    ``rows`` is an axis frame (x, y, r, fold[, res]); ``res`` is an array of
    per-variant baseline residuals, required for pearson_baseline.  Variants
    may use different measures, so several measures share one comparison.
    With ``pairs`` (distinct x, x2) only those are returned, and only rows of their x are read.
    """
    measures = per_variant(measure, variants)
    rows = rows.where("x IS NOT NULL AND y IS NOT NULL")
    if pairs is not None:
        rows = rows.join(pairs.select("x").union(pairs.select("x2")).distinct(), "x", "left_semi")
    columns = ["x", "y", "r", "fold"] + (["res"] if "pearson_baseline" in measures else [])
    entities = rows.select("x").distinct().count()
    size = min(int(BLOCK / len(measures) ** 0.5), max(64, entities // 8))
    blocks = max(1, -(-entities // size))
    dealt = rows.select(*columns, F.pmod(F.xxhash64("x"), F.lit(blocks)).cast("int").alias("block")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    )
    dealt = dealt.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    kind = rows.schema["x"].dataType.simpleString()
    sums = [f"{s}_{v} {'long' if s == 'n' else 'double'}" for v, m in enumerate(measures) for s in _sums_needed(m)]
    found = (
        # The number is given, since few bytes can mean much work and would be put into one task.
        dealt.repartition(min(blocks * (blocks + 1) // 2, MOST_TASKS), "low", "high")
        .groupBy("low", "high")
        .applyInPandas(_block_sums(measures, variants), ", ".join([f"x {kind}", f"x2 {kind}", *sums]))
    )
    return found if pairs is None else found.join(pairs, ["x", "x2"], "left_semi")


def similarity_expr(measure: str, v: int, shrinkage: int = SHRINKAGE) -> Column:
    """Similarity of variant ``v`` from the columns of :func:`pair_stats`; null if unshared."""

    def c(name: str) -> Column:
        return F.col(f"{name}_{v}")

    n = c("n").cast("double")
    if measure == "cosine":
        den = F.sqrt(c("saa") * c("sbb"))
        sim = F.when(den == 0, F.lit(0.0)).otherwise(c("sab") / den)
    elif measure == "msd":
        sim = F.lit(1.0) / (F.lit(1.0) + c("sdd") / n)
    elif measure == "pearson":
        # Rounding can leave a constant side with a tiny spread, so it is told by its range.
        constant = (c("la") == c("ha")) | (c("lb") == c("hb"))
        num = n * c("sab") - c("sa") * c("sb")
        var_a = n * c("saa") - c("sa") * c("sa")
        var_b = n * c("sbb") - c("sb") * c("sb")
        sim = F.when(constant | (var_a <= 0) | (var_b <= 0), F.lit(0.0)).otherwise(num / F.sqrt(var_a * var_b))
    else:
        den = F.sqrt(c("raa") * c("rbb"))
        shrunk = (n - 1) / (n - 1 + F.lit(float(shrinkage)))
        sim = F.when((c("n") < 2) | (den == 0), F.lit(0.0)).otherwise((c("rab") / den) * shrunk)
    return F.when(c("n") > 0, sim)


def _similarity(measure: str, c: dict[str, np.ndarray]) -> np.ndarray:
    """The rules of :func:`similarity_expr` for arrays of sums; 0 where nothing is shared."""
    n = c["n"]
    if measure == "msd":
        return np.where(n > 0, 1 / (1 + c["sdd"] / np.maximum(n, 1)), 0.0)
    if measure == "pearson":
        constant = (c["la"] == c["ha"]) | (c["lb"] == c["hb"])
        above = n * c["sab"] - c["sa"] * c["sb"]
        var_a, var_b = n * c["saa"] - c["sa"] ** 2, n * c["sbb"] - c["sb"] ** 2
        none = (n == 0) | constant | (var_a <= 0) | (var_b <= 0)
        below = np.sqrt(np.where(none, 1, var_a * var_b))
    else:
        kind = "r" if measure == "pearson_baseline" else "s"
        above, below = c[f"{kind}ab"], np.sqrt(c[f"{kind}aa"] * c[f"{kind}bb"])
        none = below == 0
        if kind == "r":
            none |= n < 2
            above = above * ((n - 1) / np.maximum(n - 1 + SHRINKAGE, 1))
    return np.where(none, 0.0, above / np.where(none, 1, below))


class Ratings:
    """Ratings of some readers within one task, which give the similarities of single books.

    ``lists`` has a row per reader: ``ids`` (ascending numbers of books, below ``total``), ``r``,
    ``fold`` and, for baseline residuals, ``res<number>``.  A book's similarities are right if all its readers are there.
    """

    def __init__(self, lists: pd.DataFrame, total: int):
        self.total = total
        sizes = np.array([len(ids) for ids in lists["ids"]], int)
        self.ends = np.cumsum(sizes)
        self.begin, self.size = np.repeat(self.ends - sizes, sizes), np.repeat(sizes, sizes)
        self.columns = {
            c: np.concatenate([np.empty(0, int if c in ("ids", "fold") else float), *lists[c]])
            for c in lists
            if c in ("ids", "r", "fold") or c.startswith(("res", "above"))
        }
        self.ids, self.fold = self.columns["ids"], self.columns["fold"]
        self.by_book = np.argsort(self.ids, kind="stable")
        self.first = np.searchsorted(self.ids[self.by_book], np.arange(total + 1))

    def similarities(self, book: int, measure: str, fold: int, res: str = "") -> np.ndarray:
        """Similarity of the book to every book over the ratings outside the fold; 0 where they share no reader."""
        own = self.by_book[self.first[book] : self.first[book + 1]]
        own = own[self.fold[own] != fold]
        sums = _no_sums(_sums_needed(measure), self.total)
        ends = np.cumsum(self.size[own])
        cuts = np.searchsorted(ends, np.arange(CHUNK, ends[-1] if len(ends) else 0, CHUNK))
        for some in np.split(own, np.unique(cuts)):
            n = self.size[some]
            i = np.repeat(some, n)
            j = np.repeat(self.begin[some] - np.cumsum(n) + n, n) + np.arange(n.sum())
            if fold >= 0:
                kept = self.fold[j] != fold
                i, j = i[kept], j[kept]
            _add(sums, self.ids[j], self.columns["r"], self.columns.get(res), i, j)
        return _similarity(measure, sums)


def similarities(
    rows: DataFrame, measure: str | Sequence[str], variants: Variants = (None,), pairs: DataFrame | None = None
) -> DataFrame:
    """Pairs (x, x2), all or the given ones, with ``n_<v>`` support and ``sim_<v>`` per variant."""
    measures = per_variant(measure, variants)
    stats = pair_stats(rows, measures, variants, pairs)
    cols = ["x", "x2"]
    for v in range(len(variants)):
        cols += [F.col(f"n_{v}"), similarity_expr(measures[v], v).alias(f"sim_{v}")]
    return stats.select(*cols)


def baselines(
    triples: DataFrame,
    variants: Variants = (None,),
    epochs: int = BASELINE_EPOCHS,
    reg_user: float = REG_USER,
    reg_item: float = REG_ITEM,
) -> tuple[DataFrame, DataFrame, list[float]]:
    """Reader and book biases per variant by alternating regularised averages.

    Each epoch sets b_i = sum(r - mu - b_u) / (reg_item + n_i) and then
    b_u = sum(r - mu - b_i) / (reg_user + n_u).  All variants are fitted
    together: each rating is copied once per variant it belongs to and the
    variant id ``vid`` is part of every key.  Returns (user biases
    (vid, user_id, bu), book biases (vid, isbn, bi), mu per variant).
    """
    excl = excluded(variants)
    fold = F.col("fold") if "fold" in triples.columns else F.lit(None).cast("int")
    member = F.filter(
        F.array(*[F.when(included(fold, e), F.lit(v)) for v, e in enumerate(excl)]), lambda c: c.isNotNull()
    )
    vrows = triples.select("user_id", "isbn", F.col("rating").cast("double").alias("r"), F.explode(member).alias("vid"))
    vrows = stored = cut_lineage(vrows)
    mu_rows = vrows.groupBy("vid").agg(F.avg("r").alias("mu")).collect()
    mus = {row["vid"]: row["mu"] for row in mu_rows}
    mu_list = [mus.get(v) for v in range(len(variants))]
    mu_col = F.element_at(F.array(*[F.lit(m).cast("double") for m in mu_list]), F.col("vid") + 1)
    vrows = vrows.withColumn("_mu", mu_col)

    bu = None
    bi = None
    for _ in range(epochs):
        rows = vrows if bu is None else vrows.join(bu, ["vid", "user_id"], "left")
        resid = F.col("r") - F.col("_mu") - (F.lit(0.0) if bu is None else F.coalesce(F.col("bu"), F.lit(0.0)))
        books = rows.groupBy("vid", "isbn").agg((F.sum(resid) / (F.lit(float(reg_item)) + F.count(F.lit(1)))).alias("bi"))
        # Stored before the readers' half-step, which would otherwise compute it again.
        last, bi = bi, cut_lineage(books)
        drop_stages(last, bu)
        rows = vrows.join(bi, ["vid", "isbn"])
        bu = rows.groupBy("vid", "user_id").agg(
            (F.sum(F.col("r") - F.col("_mu") - F.col("bi")) / (F.lit(float(reg_user)) + F.count(F.lit(1)))).alias("bu")
        )
        bu = cut_lineage(bu)
    drop_stages(stored)
    return bu, bi, mu_list


def with_residuals(triples: DataFrame, variants: Variants) -> DataFrame:
    """Add ``res``: per-variant residual r - mu - b_u - b_i (null where the row is not in the variant)."""
    bu, bi, mus = baselines(triples, variants)
    excl = excluded(variants)
    fold = F.col("fold") if "fold" in triples.columns else F.lit(None).cast("int")
    base = triples.select("user_id", "isbn", F.col("rating").cast("double").alias("rating"), fold.alias("fold"))
    member = F.filter(
        F.array(*[F.when(included(F.col("fold"), e), F.lit(v)) for v, e in enumerate(excl)]), lambda c: c.isNotNull()
    )
    mu_col = F.element_at(F.array(*[F.lit(m).cast("double") for m in mus]), F.col("vid") + 1)
    per_variant = (
        base.select("user_id", "isbn", "rating", F.explode(member).alias("vid"))
        .join(bu, ["vid", "user_id"])
        .join(bi, ["vid", "isbn"])
        .select("user_id", "isbn", "vid", (F.col("rating") - mu_col - F.col("bu") - F.col("bi")).alias("res"))
        .groupBy("user_id", "isbn")
        .agg(F.map_from_entries(F.collect_list(F.struct("vid", "res"))).alias("_res"))
    )
    res = F.array(*[F.element_at(F.col("_res"), F.lit(v)) for v in range(len(excl))])
    rows = base.join(per_variant, ["user_id", "isbn"], "left").select(
        "user_id", "isbn", "rating", "fold", res.alias("res")
    )
    # The self-join reads its rows several times; stored, they aren't joined with the biases each time.
    return cut_lineage(rows)


def similarity_table(triples: DataFrame, measure: str, user_based: bool = False) -> DataFrame:
    """All pairs sharing a rater in ``triples`` with support and similarity.

    Columns are ``isbn, isbn2`` (or ``user_id, user_id2``), ``support``, ``sim``.
    """
    check_measure(measure)
    data = with_residuals(triples, (None,)) if measure == "pearson_baseline" else triples
    sims = similarities(to_axis(data, user_based), measure, (None,))
    x, _ = axis_columns(user_based)
    return sims.select(
        F.col("x").alias(x), F.col("x2").alias(f"{x}2"), F.col("n_0").alias("support"), F.col("sim_0").alias("sim")
    )


def baseline_table(triples: DataFrame) -> DataFrame:
    """Biases as (side, id, bias) rows: 'user' with the decimal user_id, 'item' with the isbn."""
    bu, bi, _ = baselines(triples, (None,))
    users = bu.select(F.lit("user").alias("side"), F.col("user_id").cast("string").alias("id"), F.col("bu").alias("bias"))
    items = bi.select(F.lit("item").alias("side"), F.col("isbn").alias("id"), F.col("bi").alias("bias"))
    return users.unionByName(items)


# Reference SQL (DuckDB dialect).  Builders return CTE text over a source
# relation with user_id, isbn, rating (and res for pearson_baseline).

SIMILARITY_SQL_EXPR = {
    "cosine": "CASE WHEN saa * sbb = 0 THEN 0.0 ELSE sab / sqrt(saa * sbb) END",
    "msd": "1.0 / (1.0 + sdd / n)",
    "pearson": (
        "CASE WHEN n * saa - sa * sa <= 0 OR n * sbb - sb * sb <= 0 THEN 0.0 "
        "ELSE (n * sab - sa * sb) / sqrt((n * saa - sa * sa) * (n * sbb - sb * sb)) END"
    ),
    "pearson_baseline": (
        "CASE WHEN n < 2 OR raa * rbb = 0 THEN 0.0 "
        "ELSE (rab / sqrt(raa * rbb)) * ((n - 1) / (n - 1 + 100.0)) END"
    ),
}


def baseline_sql_ctes(source: str, prefix: str, epochs: int = BASELINE_EPOCHS) -> str:
    """CTEs ``<prefix>_mu``, ``<prefix>_bu``, ``<prefix>_bi`` and ``<prefix>_res`` (source plus res)."""
    ctes = [f"{prefix}_mu AS MATERIALIZED (SELECT avg(rating) AS mu FROM {source})"]
    prev = None
    for e in range(1, epochs + 1):
        bu_term = "coalesce(u.bu, 0)" if prev else "0"
        join = f"LEFT JOIN {prev} u ON u.user_id = t.user_id" if prev else ""
        ctes.append(
            f"{prefix}_bi{e} AS MATERIALIZED (SELECT t.isbn, sum(t.rating - m.mu - {bu_term}) / ({REG_ITEM} + count(*)) AS bi "
            f"FROM {source} t {join} CROSS JOIN {prefix}_mu m GROUP BY t.isbn)"
        )
        ctes.append(
            f"{prefix}_bu{e} AS MATERIALIZED (SELECT t.user_id, sum(t.rating - m.mu - b.bi) / ({REG_USER} + count(*)) AS bu "
            f"FROM {source} t JOIN {prefix}_bi{e} b ON b.isbn = t.isbn CROSS JOIN {prefix}_mu m GROUP BY t.user_id)"
        )
        prev = f"{prefix}_bu{e}"
    ctes.append(f"{prefix}_bu AS (SELECT * FROM {prefix}_bu{epochs})")
    ctes.append(f"{prefix}_bi AS (SELECT * FROM {prefix}_bi{epochs})")
    ctes.append(
        f"{prefix}_res AS MATERIALIZED (SELECT t.user_id, t.isbn, t.rating, t.rating - m.mu - u.bu - b.bi AS res "
        f"FROM {source} t JOIN {prefix}_bu u ON u.user_id = t.user_id JOIN {prefix}_bi b ON b.isbn = t.isbn "
        f"CROSS JOIN {prefix}_mu m)"
    )
    return ",\n".join(ctes)


def similarity_sql_ctes(source: str, prefix: str, measure: str, user_based: bool) -> str:
    """CTEs ending in ``<prefix>_sims(x, x2, n, sim)`` over ``source``."""
    x, y = axis_columns(user_based)
    ctes = []
    if measure == "pearson_baseline":
        ctes.append(baseline_sql_ctes(source, f"{prefix}_bl"))
        source = f"{prefix}_bl_res"
        res = ", sum(a.res * b.res) AS rab, sum(a.res * a.res) AS raa, sum(b.res * b.res) AS rbb"
    else:
        res = ""
    ctes.append(
        f"""{prefix}_pairs AS MATERIALIZED (
  SELECT a.{x} AS x, b.{x} AS x2, count(*) AS n,
         sum(a.rating * b.rating) AS sab, sum(a.rating * a.rating) AS saa, sum(b.rating * b.rating) AS sbb,
         sum(a.rating) AS sa, sum(b.rating) AS sb,
         sum((a.rating - b.rating) * (a.rating - b.rating)) AS sdd{res}
  FROM {source} a JOIN {source} b ON a.{y} = b.{y} AND a.{x} < b.{x}
  GROUP BY a.{x}, b.{x})"""
    )
    ctes.append(
        f"{prefix}_sims AS MATERIALIZED (SELECT x, x2, n, {SIMILARITY_SQL_EXPR[measure]} AS sim FROM {prefix}_pairs)"
    )
    return ",\n".join(ctes)


def _similarity_query_sql(measure: str, user_based: bool) -> str:
    x, _ = axis_columns(user_based)
    return training_sql(
        similarity_sql_ctes("train", "s", measure, user_based),
        f"SELECT x AS {x}, x2 AS {x}2, n AS support, sim FROM s_sims",
    )


ITEM_COSINE_SIMILARITY_SQL = _similarity_query_sql("cosine", False)
ITEM_MSD_SIMILARITY_SQL = _similarity_query_sql("msd", False)
ITEM_PEARSON_SIMILARITY_SQL = _similarity_query_sql("pearson", False)
ITEM_PEARSON_BASELINE_SIMILARITY_SQL = _similarity_query_sql("pearson_baseline", False)
USER_COSINE_SIMILARITY_SQL = _similarity_query_sql("cosine", True)
USER_MSD_SIMILARITY_SQL = _similarity_query_sql("msd", True)
USER_PEARSON_SIMILARITY_SQL = _similarity_query_sql("pearson", True)
USER_PEARSON_BASELINE_SIMILARITY_SQL = _similarity_query_sql("pearson_baseline", True)
BASELINE_BIASES_SQL = training_sql(
    baseline_sql_ctes("train", "b"),
    "SELECT 'user' AS side, CAST(user_id AS VARCHAR) AS id, bu AS bias FROM b_bu "
    "UNION ALL SELECT 'item', isbn, bi FROM b_bi",
)
