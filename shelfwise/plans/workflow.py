"""The cleaning, training and whole-workflow jobs.

``compare_models`` is the training job: one split, five folds, three
models (mean-centred kNN, basic kNN, biased factorisation), each with
cross-validated and holdout RMSE and MAE.  Metrics are appended to a
metrics table (the two other runs nested under the knnmeans run) and every
model is registered as a new version.

With ``refit=False`` the model scored on the test rows (and saved) is the
one the last cross-validation step leaves behind: fitted on the training
rows outside the last fold.  ``refit=True`` fits on all training rows.

``run_workflow`` validates a table of parameter sets first, then runs the
selected steps of each valid set in order: ingest the dumps, curate, train.
Parameter sets are parameters, not data, so iterating over them on the
driver is fine; every step inside is a distributed job.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.params import validate_settings
from shelfwise.operators import evaluation, factors, knn
from shelfwise.operators.cleaning import curate
from shelfwise.plans.prepare import Prepared, curated_triples, prepare
from shelfwise.session import cut_lineage
from shelfwise.sources import curated as curated_io
from shelfwise.sources import dumps, runs, tables

log = logging.getLogger(__name__)

METRICS = ("crossval_rmse", "crossval_mae", "test_rmse", "test_mae")
MODELS = ("knnmeans", "knnbasic", "svd")


@dataclass
class Comparison:
    metrics: DataFrame  # model, metric, value (4 rows per model)
    knn_model: knn.NeighbourhoodFit | None  # single-variant fit that scored the test rows
    factor_model: factors.FactorModel | None


def _model_metrics(model: str, fold_metrics: DataFrame, test_predictions: DataFrame) -> DataFrame:
    """Four (model, metric, value) rows: unweighted fold means and holdout errors."""
    error = F.col("rating") - F.col("estimate")
    values = {
        "crossval_rmse": fold_metrics.agg(F.avg("rmse").alias("value")),
        "crossval_mae": fold_metrics.agg(F.avg("mae").alias("value")),
        "test_rmse": test_predictions.agg(F.sqrt(F.avg(F.pow(error, 2))).alias("value")),
        "test_mae": test_predictions.agg(F.avg(F.abs(error)).alias("value")),
    }
    out = None
    for metric in METRICS:
        row = values[metric].select(F.lit(model).alias("model"), F.lit(metric).alias("metric"), "value")
        out = row if out is None else out.unionByName(row)
    return out


def evaluate_models(
    prep: Prepared,
    similarity: str = "cosine",
    user_based: bool = False,
    refit: bool = False,
    models: tuple[str, ...] = MODELS,
) -> Comparison:
    """Compute the metrics of ``models`` and the fitted models that scored the test rows."""
    n_folds = 5
    test_vid = n_folds if refit else n_folds - 1
    parts = []
    knn_model = factor_model = None
    if "knnmeans" in models or "knnbasic" in models:
        knn_parts, knn_model = _evaluate_knn(prep, similarity, user_based, refit, n_folds, test_vid, models)
        parts += knn_parts
    if "svd" in models:
        svd_part, factor_model = _evaluate_factors(prep, refit, n_folds, test_vid)
        parts.append(svd_part)
    return Comparison(cut_lineage(_union(parts)), knn_model, factor_model)


def _evaluate_knn(prep, similarity, user_based, refit, n_folds, test_vid, models):
    """Both neighbourhood models, all folds and the holdout in one fit and one scoring pass."""
    variants: list[int | None] = list(range(n_folds)) + ([None] if refit else [])
    fit = knn.fit(prep.folds, similarity, user_based, variants)
    targets = prep.folds.select(
        "user_id", "isbn", "rating", F.col("fold").alias("vid"), F.lit("cv").alias("target"), "fold"
    ).unionByName(
        prep.test.select(
            "user_id",
            "isbn",
            "rating",
            F.lit(test_vid).alias("vid"),
            F.lit("test").alias("target"),
            F.lit(None).cast("int").alias("fold"),
        )
    )
    scored = cut_lineage(knn.score(fit, targets))
    parts = []
    for name in ("knnmeans", "knnbasic"):
        if name in models:
            folds = evaluation.fold_errors(scored, name)
            test = knn.predictions(scored.filter(F.col("target") == "test"), name)
            parts.append(_model_metrics(name, folds, test))
    return parts, knn.single_variant(fit, test_vid)


def _evaluate_factors(prep, refit, n_folds, test_vid):
    """The factor model of every fold (and the refit) in one bias loop and one ALS run."""
    factor_variants: list[int | None] = list(range(n_folds)) + ([None] if refit else [])
    factor_fit = factors.fit_variants(prep.folds, factor_variants)
    cv_scored = factors.predict_variants(factor_fit, prep.folds.withColumn("vid", F.col("fold")))
    error = F.col("rating") - F.col("estimate")
    fold_metrics = cv_scored.groupBy("fold").agg(
        F.sqrt(F.avg(F.pow(error, 2))).alias("rmse"), F.avg(F.abs(error)).alias("mae")
    )
    factor_model = factor_fit.single(test_vid)
    return _model_metrics("svd", fold_metrics, factors.predict(factor_model, prep.test)), factor_model


def _evaluate_knn_measures(prep, measures, user_based, refit, n_folds):
    """Several measures on one axis: one fit whose variants are (measure, fold left out).

    Returns {measure: (metric parts for both kNN models, single-variant test model)}.
    """
    per = n_folds + (1 if refit else 0)
    folds_left_out: list[int | None] = list(range(n_folds)) + ([None] if refit else [])
    variants = [f for _ in measures for f in folds_left_out]
    fit = knn.fit(prep.folds, [m for m in measures for _ in folds_left_out], user_based, variants)
    test_offset = n_folds if refit else n_folds - 1
    index = F.explode(F.array(*[F.lit(i) for i in range(len(measures))])).alias("mi")
    cv = prep.folds.select("user_id", "isbn", "rating", "fold", index)
    cv = cv.select(
        "user_id", "isbn", "rating", (F.col("mi") * per + F.col("fold")).alias("vid"),
        F.lit("cv").alias("target"), "fold", "mi",
    )
    test = prep.test.select("user_id", "isbn", "rating", index).select(
        "user_id", "isbn", "rating", (F.col("mi") * per + test_offset).alias("vid"),
        F.lit("test").alias("target"), F.lit(None).cast("int").alias("fold"), "mi",
    )
    scored = cut_lineage(knn.score(fit, cv.unionByName(test)))
    out = {}
    for i, measure in enumerate(measures):
        mine = scored.filter(F.col("mi") == i)
        parts = []
        for name in ("knnmeans", "knnbasic"):
            folds = evaluation.fold_errors(mine, name)
            held = knn.predictions(mine.filter(F.col("target") == "test"), name)
            parts.append(_model_metrics(name, folds, held))
        out[measure] = (parts, knn.single_variant(fit, i * per + test_offset))
    return out


class Evaluations:
    """Splits and evaluations that the training runs of one job share.

    A job makes one of these and drops it at its end, so another job over changed tables
    computes everything anew.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self._done: dict[tuple, object] = {}

    def _once(self, key: tuple, compute):
        if key not in self._done:
            self._done[key] = compute()
        return self._done[key]

    def split(self, seed: int, split: float) -> Prepared:
        cleaned = self._once(("cleaned",), lambda: curated_triples(self.spark, self.data_dir))
        return self._once(("split", seed, split), lambda: prepare(self.spark, self.data_dir, seed, split, cleaned=cleaned))

    def prime_knn(self, seed: int, split: float, user_based: bool, refit: bool, measures: list[str]) -> None:
        """Evaluate several measures of one split and axis together, in one self-join."""
        names = ("knnmeans", "knnbasic")
        keys = {m: ("knn", seed, split, refit, m, user_based, names) for m in measures}
        todo = [m for m, key in keys.items() if key not in self._done]
        if todo:
            results = _evaluate_knn_measures(self.split(seed, split), todo, user_based, refit, 5)
            for measure, (parts, fit) in results.items():
                self._done[keys[measure]] = Comparison(cut_lineage(_union(parts)), fit, None)

    def compare(self, seed, split, similarity, user_based, refit, models) -> Comparison:
        """Metrics and models of one parameter set; the factor half depends on the split only."""
        prep = self.split(seed, split)
        n_folds = 5
        test_vid = n_folds if refit else n_folds - 1

        def neighbours() -> Comparison:
            parts, fit = _evaluate_knn(prep, similarity, user_based, refit, n_folds, test_vid, names)
            return Comparison(cut_lineage(_union(parts)), fit, None)

        def factorised() -> Comparison:
            part, fit = _evaluate_factors(prep, refit, n_folds, test_vid)
            return Comparison(cut_lineage(part), None, fit)

        found = []
        names = tuple(m for m in ("knnmeans", "knnbasic") if m in models)
        if names:
            found.append(self._once(("knn", seed, split, refit, similarity, user_based, names), neighbours))
        if "svd" in models:
            found.append(self._once(("svd", seed, split, refit), factorised))
        return Comparison(
            _union([c.metrics for c in found]),
            next((c.knn_model for c in found if c.knn_model), None),
            next((c.factor_model for c in found if c.factor_model), None),
        )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def compare_models(
    spark: SparkSession,
    data_dir: str,
    seed: int = 42,
    split: float = 0.8,
    similarity: str = "cosine",
    user_based: bool = False,
    refit: bool = False,
    metrics_path: str | None = None,
    registry_root: str | None = None,
    models: tuple[str, ...] = MODELS,
    shared: Evaluations | None = None,
) -> DataFrame:
    """Run the training job; log metrics and register models when paths are given.

    Returns (model, metric, value), four rows per model (twelve by
    default).  Every call trains anew, except that runs given the same
    ``shared`` evaluations reuse what they have in common.
    """
    shared = shared or Evaluations(spark, data_dir)
    result = shared.compare(int(seed), float(split), similarity, bool(user_based), bool(refit), models)

    run_ids = {m: runs.new_run_id() for m in MODELS}
    if metrics_path:
        parent = F.when(F.col("model") == "knnmeans", F.lit(None).cast("string")).otherwise(F.lit(run_ids["knnmeans"]))
        run_id = F.coalesce(*[F.when(F.col("model") == m, F.lit(r)) for m, r in run_ids.items()])
        runs.append_metrics(
            result.metrics.select(run_id.alias("run_id"), parent.alias("parent_run_id"), "model", "metric", "value"),
            metrics_path,
        )
    if registry_root:
        params = {
            "seed": str(int(seed)),
            "split": repr(float(split)),
            "similarity": similarity,
            "user_based": str(bool(user_based)).lower(),
        }
        if result.knn_model is not None:
            knn_tables = knn.model_tables(result.knn_model)
            for name in ("knnmeans", "knnbasic"):
                if name in models:
                    runs.save_model(spark, registry_root, name, knn_tables, run_ids[name], params)
        if result.factor_model is not None:
            runs.save_model(
                spark, registry_root, "svd", factors.model_tables(result.factor_model), run_ids["svd"], params
            )
    return result.metrics


def curate_job(
    spark: SparkSession, data_dir: str, out_path: str, user_threshold: int = 100, item_threshold: int = 50
) -> dict[str, int]:
    """The cleaning job: write the curated table (overwrite), log its shape and return it."""
    curated = curate(
        tables.ratings(spark, data_dir), tables.catalog(spark, data_dir), user_threshold, item_threshold, cut_lineage
    )
    shape = curated_io.write_curated(curated, out_path, fmt="parquet")
    log.info("curated ratings: %d rows, %d columns", shape["n_rows"], shape["n_columns"])
    return shape


def ingest_job(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """The download-and-unpack job over the landed archives."""
    return dumps.ingest(tables.archives(spark, data_dir), out_dir)


def run_workflow(spark: SparkSession, data_dir: str, work_dir: str) -> DataFrame:
    """Validate every parameter set, then run the selected steps of each valid one in order.

    Returns (setting_id, model, metric, value) for each valid set that
    trains.  Metrics are appended per run and models registered per run
    under ``work_dir``.
    """
    checked = cut_lineage(validate_settings(tables.settings(spark, data_dir)))
    valid = checked.filter(F.col("valid")).orderBy("setting_id").collect()
    metrics_path = os.path.join(work_dir, "metrics")
    registry_root = os.path.join(work_dir, "models")
    groups: dict[tuple, list[str]] = {}
    for s in valid:
        if s["train_model"]:
            groups.setdefault((s["seed"], s["split"], s["user_based"]), []).append(s["similarity"])
    out = None
    shared = Evaluations(spark, data_dir)
    for s in valid:
        if s["get_data"]:
            ingest_job(spark, data_dir, os.path.join(work_dir, "external"))
        if s["process_data"]:
            curate_job(spark, data_dir, os.path.join(work_dir, "processed", "curated"))
        if not s["train_model"]:
            continue
        # Settings sharing a split and an axis share one neighbourhood fit over all their measures.
        group = (s["seed"], s["split"], s["user_based"])
        shared.prime_knn(int(s["seed"]), float(s["split"]), bool(s["user_based"]), False, groups[group])
        metrics = compare_models(
            spark,
            data_dir,
            seed=s["seed"],
            split=s["split"],
            similarity=s["similarity"],
            user_based=s["user_based"],
            metrics_path=metrics_path,
            registry_root=registry_root,
            shared=shared,
        )
        rows = metrics.select(F.lit(s["setting_id"]).cast("long").alias("setting_id"), "model", "metric", "value")
        out = rows if out is None else out.unionByName(rows)
    if out is None:
        return spark.createDataFrame([], "setting_id bigint, model string, metric string, value double")
    return out
