"""Cross-validation and holdout evaluation of the neighbourhood models.

One neighbourhood fit covers every training variant the evaluation needs:

* variants 0..F-1 leave out fold f; the rows of fold f are scored by
  variant f (cross-validation);
* holdout scoring uses either the variant that leaves out the last fold
  (the fit the last cross-validation step leaves behind) or an extra
  variant over every training row (a refit).

So a whole model comparison costs one similarity self-join and one
neighbour pass, not one per fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.metrics import error_metrics
from shelfwise.operators import factors, knn

KNN_MODELS = ("knnmeans", "knnbasic")


def knn_evaluation(
    folds: DataFrame,
    test: DataFrame,
    measure: str = "cosine",
    user_based: bool = False,
    n_folds: int = 5,
    refit: bool = False,
    k: int = knn.K,
) -> DataFrame:
    """Score CV folds and the test rows in one pass.

    Returns scored rows with ``target`` ('cv' or 'test'), ``fold`` (the
    scored fold for cv rows) and both models' estimates.
    """
    variants: list[int | None] = list(range(n_folds))
    if refit:
        variants.append(None)
    model = knn.fit(folds, measure, user_based, variants)
    test_vid = n_folds if refit else n_folds - 1
    targets = folds.select(
        "user_id", "isbn", "rating", F.col("fold").alias("vid"), F.lit("cv").alias("target"), "fold"
    ).unionByName(
        test.select(
            "user_id",
            "isbn",
            "rating",
            F.lit(test_vid).alias("vid"),
            F.lit("test").alias("target"),
            F.lit(None).cast("int").alias("fold"),
        )
    )
    return knn.score(model, targets, k)


def every_fold(metrics: DataFrame, n_folds: int = 5) -> DataFrame:
    """One row per fold 0..n_folds-1; an empty fold gets n = 0 and null errors."""
    folds = metrics.sparkSession.range(n_folds).select(F.col("id").cast("int").alias("fold"))
    return folds.join(metrics, "fold", "left").select(
        "fold", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "rmse", "mae"
    )


def fold_errors(scored: DataFrame, model_name: str, n_folds: int = 5) -> DataFrame:
    """fold, n, rmse, mae of one model over the cross-validation rows."""
    cv = scored.filter(F.col("target") == "cv")
    preds = knn.predictions(cv, model_name, keep=["fold"])
    metrics = error_metrics(preds, ["fold"]).select(F.col("fold").cast("int").alias("fold"), "n", "rmse", "mae")
    return every_fold(metrics, n_folds)


def factor_fold_errors(folds: DataFrame, n_folds: int = 5) -> DataFrame:
    """Fit the factor model of every fold at once and score each fold with its model."""
    fit = factors.fit_variants(folds, list(range(n_folds)))
    scored = factors.predict_variants(fit, folds.withColumn("vid", F.col("fold")))
    metrics = error_metrics(scored, ["fold"]).select(F.col("fold").cast("int").alias("fold"), "n", "rmse", "mae")
    return every_fold(metrics, n_folds)


def cv_summary(fold_metrics: DataFrame, model_name: str) -> DataFrame:
    """Unweighted mean of the fold errors (not a pooled error)."""
    return fold_metrics.agg(
        F.lit(model_name).alias("model"), F.avg("rmse").alias("crossval_rmse"), F.avg("mae").alias("crossval_mae")
    )


def holdout_errors(predictions: DataFrame, model_name: str) -> DataFrame:
    m = error_metrics(predictions)
    return m.select(F.lit(model_name).alias("model"), "n", F.col("rmse").alias("test_rmse"), F.col("mae").alias("test_mae"))


# Reference SQL (DuckDB dialect): every fold fitted and scored on its own.


def _cv_ctes(measure: str = "cosine", user_based: bool = False, folds: int = 5) -> str:
    parts = []
    for f in range(folds):
        parts.append(f"cv{f}_train AS (SELECT user_id, isbn, rating FROM folds WHERE fold <> {f})")
        parts.append(f"cv{f}_test AS (SELECT user_id, isbn, rating FROM folds WHERE fold = {f})")
        parts.append(knn.knn_sql_ctes(f"cv{f}_train", f"cv{f}_test", f"cv{f}", measure, user_based))
    return ",\n".join(parts)


def _fold_errors_sql(model: str, folds: int = 5) -> str:
    from shelfwise.operators.splitting import training_sql

    m = {"knnbasic": "basic", "knnmeans": "means"}[model]
    selects = [
        f"SELECT CAST({f} AS INTEGER) AS fold, count(*) AS n, sqrt(avg((rating - {m}_estimate) ^ 2)) AS rmse, "
        f"avg(abs(rating - {m}_estimate)) AS mae FROM cv{f}_pred"
        for f in range(folds)
    ]
    return training_sql(_cv_ctes(), "\nUNION ALL ".join(selects))


def _cv_summary_sql(folds: int = 5) -> str:
    from shelfwise.operators.splitting import training_sql

    rows = []
    for model, m in (("knnmeans", "means"), ("knnbasic", "basic")):
        for f in range(folds):
            rows.append(
                f"SELECT '{model}' AS model, sqrt(avg((rating - {m}_estimate) ^ 2)) AS rmse, "
                f"avg(abs(rating - {m}_estimate)) AS mae FROM cv{f}_pred"
            )
    return training_sql(
        _cv_ctes() + ",\nfe AS (" + "\nUNION ALL ".join(rows) + ")",
        "SELECT model, avg(rmse) AS crossval_rmse, avg(mae) AS crossval_mae FROM fe GROUP BY model",
    )


def _last_fold_sql() -> str:
    from shelfwise.operators.splitting import training_sql

    return training_sql(
        "lf_train AS (SELECT user_id, isbn, rating FROM folds WHERE fold <> 4),\n"
        + knn.knn_sql_ctes("lf_train", "test", "lf", "cosine", False),
        "SELECT user_id, isbn, rating, means_estimate AS estimate, actual_k, means_impossible AS was_impossible "
        "FROM lf_pred",
    )


def _holdout_sql(select: str) -> str:
    from shelfwise.operators.splitting import training_sql

    return training_sql(knn.knn_sql_ctes("train", "test", "h", "cosine", False), select)


KNN_MEANS_CV_FOLD_ERRORS_SQL = _fold_errors_sql("knnmeans")
KNN_BASIC_CV_FOLD_ERRORS_SQL = _fold_errors_sql("knnbasic")
CV_SUMMARY_SQL = _cv_summary_sql()
HOLDOUT_WITH_LAST_FOLD_MODEL_SQL = _last_fold_sql()
HOLDOUT_RMSE_SQL = _holdout_sql("SELECT count(*) AS n, sqrt(avg((rating - means_estimate) ^ 2)) AS rmse FROM h_pred")
HOLDOUT_MAE_SQL = _holdout_sql("SELECT count(*) AS n, avg(abs(rating - means_estimate)) AS mae FROM h_pred")
EVALUATE_HOLDOUT_SQL = _holdout_sql(
    "SELECT 'knnmeans' AS model, count(*) AS n, sqrt(avg((rating - means_estimate) ^ 2)) AS test_rmse, "
    "avg(abs(rating - means_estimate)) AS test_mae FROM h_pred UNION ALL "
    "SELECT 'knnbasic', count(*), sqrt(avg((rating - basic_estimate) ^ 2)), avg(abs(rating - basic_estimate)) FROM h_pred"
)


def _sweep_sql() -> str:
    from shelfwise.operators.similarity import MEASURES
    from shelfwise.operators.splitting import training_sql

    ctes, selects = [], []
    for m_i, measure in enumerate(MEASURES):
        for user_based in (False, True):
            p = f"sw{m_i}{'u' if user_based else 'i'}"
            ctes.append(knn.knn_sql_ctes("train", "test", p, measure, user_based))
            selects.append(
                f"SELECT '{measure}' AS similarity, {str(user_based).lower()} AS user_based, count(*) AS n, "
                f"sqrt(avg((rating - means_estimate) ^ 2)) AS test_rmse, avg(abs(rating - means_estimate)) AS test_mae, "
                f"count(*) FILTER (WHERE means_impossible) AS impossible FROM {p}_pred"
            )
    return training_sql(",\n".join(ctes), "\nUNION ALL ".join(selects))


SIMILARITY_MEASURE_SWEEP_SQL = _sweep_sql()
