"""Biased matrix factorisation: estimate = mu + b_u + b_i + p_u . q_i.

Fitting is done in two Spark-native stages instead of one sequential SGD
loop:

1. reader and book biases by alternating regularised averages (the same
   fit the baseline-corrected similarity uses), one ``groupBy`` per
   half-step;
2. ``pyspark.ml.recommendation.ALS`` on the residuals r - mu - b_u - b_i,
   which spreads the least-squares half-steps over user and item blocks.

Both minimise squared error plus an L2 penalty.  ALS needs integer ids;
they come from an exact MD5 ranking of the distinct ids (see
``splitting.ordered_positions``), so no label list is ever collected on the
driver, unlike ``StringIndexer``.

Scoring leaves out the terms of an unknown reader or book: both unknown
gives mu, and the dot product only counts when both sides are known.
Estimates are clipped to the rating scale and never impossible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.metrics import clip
from shelfwise.operators.similarity import Variants, baselines, excluded, included
from shelfwise.operators.splitting import ordered_positions
from shelfwise.session import cut_lineage, drop_stages

RANK = 100
ALS_ITERATIONS = 10
ALS_REG = 0.5
SEED = 42
# The alternating bias fit settles within two epochs on these data (fold and
# holdout errors agree with ten epochs to 1e-3); ALS absorbs what remains.
BIAS_EPOCHS = 2


@dataclass
class FactorModel:
    """Model tables: users (user_id, bias, features), items (isbn, bias, features) and mu."""

    users: DataFrame
    items: DataFrame
    mu: float | None  # None without any ratings; estimates are then null

    def table(self) -> DataFrame:
        """One row per reader, book and the global mean: side, id, bias, features."""
        users = self.users.select(
            F.lit("user").alias("side"), F.col("user_id").cast("string").alias("id"), "bias", "features"
        )
        items = self.items.select(F.lit("item").alias("side"), F.col("isbn").alias("id"), "bias", "features")
        spark = self.users.sparkSession
        glob = spark.createDataFrame(
            [("global", "", self.mu, None)], "side string, id string, bias double, features array<float>"
        )
        return users.unionByName(items).unionByName(glob)


MODEL_TABLES = ["users", "items", "meta"]


def model_tables(model: FactorModel) -> dict[str, DataFrame]:
    meta = model.users.sparkSession.createDataFrame([(model.mu,)], "mu double")
    return {"users": model.users, "items": model.items, "meta": meta}


def from_tables(tables: dict[str, DataFrame]) -> FactorModel:
    return FactorModel(tables["users"], tables["items"], tables["meta"].first()["mu"])


def dense_ids(keys: DataFrame, key_cols: list[str], id_col: str) -> DataFrame:
    """Map each distinct key tuple to an integer 0..n-1 by an exact, partition-independent ranking."""
    distinct = keys.select(*key_cols).distinct()
    order = F.md5(F.concat_ws("|", *[F.col(c).cast("string") for c in key_cols]))
    ranked = ordered_positions(distinct, order, *key_cols)
    return ranked.select(*key_cols, (F.col("position") - 1).cast("int").alias(id_col))


@dataclass
class FactorFit:
    """Factor models of several training variants: users/items carry ``vid``."""

    users: DataFrame  # vid, user_id, bias, features
    items: DataFrame  # vid, isbn, bias, features
    mus: list[float]

    def single(self, v: int) -> FactorModel:
        users = self.users.filter(F.col("vid") == v).drop("vid")
        items = self.items.filter(F.col("vid") == v).drop("vid")
        return FactorModel(users, items, self.mus[v])


def fit_variants(
    train: DataFrame,
    variants: Variants = (None,),
    rank: int = RANK,
    iterations: int = ALS_ITERATIONS,
    reg: float = ALS_REG,
    seed: int = SEED,
    bias_epochs: int = BIAS_EPOCHS,
) -> FactorFit:
    """Fit the factor model of every training variant in one bias loop and one ALS run.

    Ratings are copied once per variant they belong to, and ALS sees the ids
    (variant, reader) and (variant, book).  The variants' rating blocks do
    not share any id, and ALS regularises each id by its own rating count,
    so one run solves every variant exactly as separate runs would.  Without
    any rating the tables are empty.
    """
    fold = F.col("fold").cast("int") if "fold" in train.columns else F.lit(None).cast("int")
    rows = train.select("user_id", "isbn", F.col("rating").cast("double").alias("rating"), fold.alias("fold"))
    bu, bi, mus = baselines(rows, variants, epochs=bias_epochs)
    if all(mu is None for mu in mus):
        none = F.array().cast("array<float>").alias("features")
        return FactorFit(
            bu.select("vid", "user_id", F.col("bu").alias("bias"), none), bi.select("vid", "isbn", F.col("bi").alias("bias"), none), mus
        )
    member = F.filter(
        F.array(*[F.when(included(F.col("fold"), e), F.lit(v)) for v, e in enumerate(excluded(variants))]),
        lambda c: c.isNotNull(),
    )
    vrows = rows.select("user_id", "isbn", "rating", F.explode(member).alias("vid"))
    uid = cut_lineage(dense_ids(vrows, ["vid", "user_id"], "uid"))
    iid = cut_lineage(dense_ids(vrows, ["vid", "isbn"], "iid"))
    mu_col = F.element_at(F.array(*[F.lit(m).cast("double") for m in mus]), F.col("vid") + 1)
    resid = (
        vrows.join(bu, ["vid", "user_id"])
        .join(bi, ["vid", "isbn"])
        .join(uid, ["vid", "user_id"])
        .join(iid, ["vid", "isbn"])
        .select("uid", "iid", (F.col("rating") - mu_col - F.col("bu") - F.col("bi")).alias("res"))
    )
    # One block per core of the cluster (at least ALS's default of 10), so each
    # half-step of ALS runs as wide as the cluster instead of on ten tasks.
    blocks = max(10, train.sparkSession.sparkContext.defaultParallelism)
    als = ALS(
        rank=rank,
        maxIter=iterations,
        regParam=reg,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        userCol="uid",
        itemCol="iid",
        ratingCol="res",
        seed=seed,
        nonnegative=False,
        implicitPrefs=False,
        coldStartStrategy="nan",
    )
    model = als.fit(resid)
    users = (
        uid.join(model.userFactors.withColumnRenamed("id", "uid"), "uid")
        .join(bu, ["vid", "user_id"])
        .select("vid", "user_id", F.col("bu").alias("bias"), "features")
    )
    items = (
        iid.join(model.itemFactors.withColumnRenamed("id", "iid"), "iid")
        .join(bi, ["vid", "isbn"])
        .select("vid", "isbn", F.col("bi").alias("bias"), "features")
    )
    fitted = FactorFit(cut_lineage(users), cut_lineage(items), mus)
    drop_stages(uid, iid, bu, bi)
    return fitted


def fit(
    train: DataFrame,
    rank: int = RANK,
    iterations: int = ALS_ITERATIONS,
    reg: float = ALS_REG,
    seed: int = SEED,
    bias_epochs: int = BIAS_EPOCHS,
) -> FactorModel:
    """Fit biases, then ALS factors on the residuals, from (user_id, isbn, rating) rows."""
    rows = train.select("user_id", "isbn", "rating")
    return fit_variants(rows, (None,), rank, iterations, reg, seed, bias_epochs).single(0)


def dot(p: Column, q: Column) -> Column:
    return F.aggregate(F.zip_with(p, q, lambda a, b: a * b), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def score(users: DataFrame, items: DataFrame, mu: float | Column | None, pairs: DataFrame) -> DataFrame:
    """Add estimate, user_known and item_known to ``pairs`` (user_id, isbn, ...).

    When users, items and pairs all carry ``vid``, each pair is scored by its
    variant's model and ``mu`` is a column picking the variant's mean.
    """
    by_variant = "vid" in users.columns
    u_keys = ["vid", "user_id"] if by_variant else ["user_id"]
    i_keys = ["vid", "isbn"] if by_variant else ["isbn"]
    u = users.select(*u_keys, F.col("bias").alias("_bu"), F.col("features").alias("_p"))
    i = items.select(*i_keys, F.col("bias").alias("_bi"), F.col("features").alias("_q"))
    scored = pairs.join(u, u_keys, "left").join(i, i_keys, "left")
    mu_col = mu if isinstance(mu, Column) else F.lit(mu).cast("double")
    user_known = F.col("_bu").isNotNull()
    item_known = F.col("_bi").isNotNull()
    est = (
        mu_col
        + F.coalesce(F.col("_bu"), F.lit(0.0))
        + F.coalesce(F.col("_bi"), F.lit(0.0))
        + F.when(user_known & item_known, F.coalesce(dot(F.col("_p"), F.col("_q")), F.lit(0.0))).otherwise(0.0)
    )
    return (
        scored.withColumn("estimate", clip(est))
        .withColumn("user_known", user_known)
        .withColumn("item_known", item_known)
        .drop("_bu", "_p", "_bi", "_q")
    )


def predict(model: FactorModel, pairs: DataFrame) -> DataFrame:
    return score(model.users, model.items, model.mu, pairs)


def predict_variants(fit: FactorFit, pairs: DataFrame) -> DataFrame:
    """Score pairs carrying ``vid`` with their variant's model."""
    mu = F.element_at(F.array(*[F.lit(m).cast("double") for m in fit.mus]), F.col("vid") + 1)
    return score(fit.users, fit.items, mu, pairs)
