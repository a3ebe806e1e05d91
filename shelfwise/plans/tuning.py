"""Choosing the neighbourhood model's settings by cross-validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.metrics import error_metrics
from shelfwise.operators import knn
from shelfwise.operators.evaluation import KNN_MODELS
from shelfwise.operators.similarity import MEASURES
from shelfwise.plans.prepare import Prepared
from shelfwise.session import cut_lineage
from shelfwise.sources import runs

RESULT = (
    "model string, similarity string, user_based boolean, crossval_rmse double, crossval_mae double, "
    "chosen boolean, test_rmse double, test_mae double"
)


def crossval_errors(folds: DataFrame, user_based: bool, n_folds: int = 5) -> dict[tuple[str, str], tuple[float, float]]:
    """Mean fold errors (rmse, mae) of each (model, measure) on one axis; all come from one self-join.

    Each fold is scored by a fit that leaves it out, biases included.
    """
    measures = list(MEASURES)
    model = knn.fit(folds, [m for m in measures for _ in range(n_folds)], user_based, list(range(n_folds)) * len(measures))
    targets = folds.withColumn("_measure", F.explode(F.array(*map(F.lit, range(len(measures)))))).withColumn(
        "vid", F.col("_measure") * n_folds + F.col("fold")
    )
    scored = cut_lineage(knn.score(model, targets))
    found = {}
    for name in KNN_MODELS:
        by_fold = error_metrics(knn.predictions(scored, name, keep=["_measure", "fold"]), ["_measure", "fold"])
        for row in by_fold.groupBy("_measure").agg(F.avg("rmse").alias("rmse"), F.avg("mae").alias("mae")).collect():
            found[name, measures[row["_measure"]]] = (row["rmse"], row["mae"])
    return found


def tune_neighbourhood_model(spark: SparkSession, prep: Prepared, registry_root: str) -> DataFrame:
    """One row per candidate (model, similarity, user_based), with the best one refitted, tested and registered.

    The lowest cross-validated RMSE wins, to 9 decimals; ties go to the candidate listed
    first.  The test rows are scored once, by the winner fitted on the whole training part.
    """
    errors = {user_based: crossval_errors(prep.folds, user_based) for user_based in (False, True)}
    candidates = [(name, measure, user_based) for name in KNN_MODELS for measure in MEASURES for user_based in (False, True)]
    crossval = {c: errors[c[2]].get(c[:2], (None, None)) for c in candidates}
    best = min(candidates, key=lambda c: float("inf") if crossval[c][0] is None else round(crossval[c][0], 9))

    name, measure, user_based = best
    model = knn.fit(prep.train, measure, user_based)
    tested = error_metrics(knn.predictions(knn.score(model, prep.test), name)).first()
    if model.mus[0] is not None:
        settings = {"seed": prep.seed, "split": prep.train_fraction, "similarity": measure, "user_based": user_based}
        runs.save_model(spark, registry_root, name, knn.model_tables(model), runs.new_run_id(), settings)
    rows = [
        (*c, *crossval[c], c == best, *((tested["rmse"], tested["mae"]) if c == best else (None, None))) for c in candidates
    ]
    return spark.createDataFrame(rows, RESULT)
