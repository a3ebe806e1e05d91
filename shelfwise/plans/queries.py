"""One function per report or job, each taking ``(spark, data_dir)``.

``data_dir`` holds the service's Parquet tables (``book_ratings.parquet``,
``book_catalog.parquet``, ...).  Every function returns a lazy DataFrame
(some run Spark jobs first, to fit a model or cut lineage).  Training
reports use the defaults of the training job: seed 42, 80/20 split, five
folds, item-based cosine similarity, k = 40, thresholds 100 and 50.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import audits, bootstrap, cleaning, codes, cores, evaluation, factors, history, inner_product, knn, newcomers, ranking, similarity, sketches
from shelfwise.functions.metrics import error_metrics
from shelfwise.functions.params import validate_settings
from shelfwise.operators import scoring
from shelfwise.plans import tuning, workflow
from shelfwise.plans.prepare import prepare
from shelfwise.session import cut_lineage, fresh_path
from shelfwise.sources import curated as curated_io
from shelfwise.sources import dumps, tables


def _unambiguous(spark: SparkSession, data_dir: str) -> DataFrame:
    explicit = cleaning.explicit_ratings(tables.ratings(spark, data_dir))
    return cleaning.drop_ambiguous_titles(cleaning.attach_titles(explicit, tables.catalog(spark, data_dir)))


# ---------------------------------------------------------------- cleaning


def item_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.item_titles(tables.catalog(spark, data_dir))


def explicit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.explicit_ratings(tables.ratings(spark, data_dir))


def attach_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    explicit = cleaning.explicit_ratings(tables.ratings(spark, data_dir))
    return cleaning.attach_titles(explicit, tables.catalog(spark, data_dir))


def mark_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.mark_duplicate_titles(attach_titles(spark, data_dir))


def drop_ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _unambiguous(spark, data_dir)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.user_activity(_unambiguous(spark, data_dir))


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.active_users(user_activity(spark, data_dir))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.item_popularity(_unambiguous(spark, data_dir))


def popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.popular_items(item_popularity(spark, data_dir))


def keep_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cut_lineage(_unambiguous(spark, data_dir))
    return cleaning.keep_active_users(rows, cleaning.active_users(cleaning.user_activity(rows)))


def keep_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = cut_lineage(_unambiguous(spark, data_dir))
    kept = cleaning.keep_active_users(rows, cleaning.active_users(cleaning.user_activity(rows)))
    return cleaning.keep_popular_items(kept, cleaning.popular_items(cleaning.item_popularity(rows)))


def curated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated table (thresholds 100 and 50); only its titled rows are stored, which it reads three times."""
    return cleaning.curate(tables.ratings(spark, data_dir), tables.catalog(spark, data_dir), stage=cut_lineage)


def curated_row_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.curated_row_order(curated_ratings(spark, data_dir))


def curated_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.curated_shape(curated_ratings(spark, data_dir))


def top_users_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.top_users_by_activity(user_activity(spark, data_dir))


def top_items_by_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.top_items_by_popularity(item_popularity(spark, data_dir))


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(spark, data_dir).triples


def curation_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.curation_stage_counts(
        tables.ratings(spark, data_dir), tables.catalog(spark, data_dir), stage=cut_lineage
    )


# ----------------------------------------------------------------- audits


def unmatched_rating_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.unmatched_rating_isbns(tables.ratings(spark, data_dir), tables.catalog(spark, data_dir))


def shared_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.shared_title_groups(tables.catalog(spark, data_dir))


def rating_value_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.rating_value_histogram(tables.ratings(spark, data_dir))


def conflicting_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.conflicting_catalog_rows(tables.catalog(spark, data_dir))


def approx_distinct_raters_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.distinct_raters_per_item(tables.ratings(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.rating_quartiles(tables.ratings(spark, data_dir))


def approx_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.top_items(tables.ratings(spark, data_dir))


# ------------------------------------------------------------- splitting


def shuffle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(spark, data_dir).split.select("user_id", "isbn", "rating", "position")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(spark, data_dir).split.select("user_id", "isbn", "rating", "part")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(spark, data_dir).folds


def global_rating_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    train = prepare(spark, data_dir).train
    return train.agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))


def user_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    train = prepare(spark, data_dir).train
    return train.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))


def item_rating_means(spark: SparkSession, data_dir: str) -> DataFrame:
    train = prepare(spark, data_dir).train
    return train.groupBy("isbn").agg(F.count(F.lit(1)).alias("n"), F.avg("rating").alias("mean"))


# ---------------------------------------------------------- similarities


def baseline_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    return similarity.baseline_table(prepare(spark, data_dir).train)


def _similarity(spark: SparkSession, data_dir: str, measure: str, user_based: bool) -> DataFrame:
    return similarity.similarity_table(prepare(spark, data_dir).train, measure, user_based)


def item_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _similarity(spark, data_dir, "cosine", False)


def item_msd_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _similarity(spark, data_dir, "msd", False)


def item_pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _similarity(spark, data_dir, "pearson", False)


def item_pearson_baseline_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _similarity(spark, data_dir, "pearson_baseline", False)


def user_cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _similarity(spark, data_dir, "cosine", True)


def user_msd_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _similarity(spark, data_dir, "msd", True)


def user_pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _similarity(spark, data_dir, "pearson", True)


def user_pearson_baseline_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _similarity(spark, data_dir, "pearson_baseline", True)


# ------------------------------------------------------ neighbourhood models


def holdout_scores(spark: SparkSession, data_dir: str, measure: str = "cosine", user_based: bool = False) -> DataFrame:
    """Test rows scored by both neighbourhood models fitted on all training rows."""
    prep = prepare(spark, data_dir)
    return cut_lineage(knn.score(knn.fit(prep.train, measure, user_based), prep.test))


def _neighbours(spark: SparkSession, data_dir: str, user_based: bool) -> DataFrame:
    prep = prepare(spark, data_dir)
    return knn.neighbour_table(knn.fit(prep.train, "cosine", user_based), prep.test)


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _neighbours(spark, data_dir, False)


def user_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    return _neighbours(spark, data_dir, True)


def knn_basic_item_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn.predictions(holdout_scores(spark, data_dir, "cosine", False), "knnbasic")


def knn_means_item_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn.predictions(holdout_scores(spark, data_dir, "cosine", False), "knnmeans")


def knn_basic_user_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn.predictions(holdout_scores(spark, data_dir, "cosine", True), "knnbasic")


def knn_means_user_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return knn.predictions(holdout_scores(spark, data_dir, "cosine", True), "knnmeans")


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = knn_means_item_predictions(spark, data_dir)
    return error_metrics(preds).select("n", "rmse")


def holdout_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = knn_means_item_predictions(spark, data_dir)
    return error_metrics(preds).select("n", "mae")


def evaluate_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = holdout_scores(spark, data_dir, "cosine", False)
    return evaluation.holdout_errors(knn.predictions(scored, "knnmeans"), "knnmeans").unionByName(
        evaluation.holdout_errors(knn.predictions(scored, "knnbasic"), "knnbasic")
    )


def cv_scores(spark: SparkSession, data_dir: str, measure: str = "cosine", user_based: bool = False) -> DataFrame:
    """Cross-validation rows and last-fold-model test rows, scored in one pass."""
    prep = prepare(spark, data_dir)
    return cut_lineage(evaluation.knn_evaluation(prep.folds, prep.test, measure, user_based))


def knn_means_cv_fold_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.fold_errors(cv_scores(spark, data_dir), "knnmeans")


def knn_basic_cv_fold_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.fold_errors(cv_scores(spark, data_dir), "knnbasic")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = cv_scores(spark, data_dir)
    return evaluation.cv_summary(evaluation.fold_errors(scored, "knnmeans"), "knnmeans").unionByName(
        evaluation.cv_summary(evaluation.fold_errors(scored, "knnbasic"), "knnbasic")
    )


def holdout_with_last_fold_model(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = cv_scores(spark, data_dir).filter(F.col("target") == "test")
    return knn.predictions(scored, "knnmeans")


def similarity_measure_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout errors of the mean-centred model for every measure on both axes.

    The measures are variants of one fit per axis: one self-join computes
    the sums of all four measures and one neighbour pass scores the test
    rows once per measure.
    """
    prep = prepare(spark, data_dir)
    names = list(similarity.MEASURES)
    out = None
    for user_based in (False, True):
        model = knn.fit(prep.train, names, user_based, [None] * len(names))
        targets = prep.test.withColumn("vid", F.explode(F.array(*[F.lit(v) for v in range(len(names))])))
        preds = knn.predictions(cut_lineage(knn.score(model, targets)), "knnmeans", keep=["vid"])
        error = F.col("rating") - F.col("estimate")
        row = preds.groupBy("vid").agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(F.pow(error, 2))).alias("test_rmse"),
            F.avg(F.abs(error)).alias("test_mae"),
            F.count(F.when(F.col("was_impossible"), F.lit(1))).alias("impossible"),
        )
        row = row.select(
            F.element_at(F.array(*[F.lit(m) for m in names]), F.col("vid") + 1).alias("similarity"),
            F.lit(user_based).alias("user_based"),
            "n",
            "test_rmse",
            "test_mae",
            "impossible",
        )
        out = row if out is None else out.unionByName(row)
    return out


# ------------------------------------------------------------ factor model


def factor_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = prepare(spark, data_dir)
    scored = factors.predict(factors.fit(prep.train), prep.test)
    return scored.select("user_id", "isbn", "rating", "estimate", F.lit(False).alias("was_impossible"))


def factor_cv_fold_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    folds = prepare(spark, data_dir).folds
    return evaluation.factor_fold_errors(folds)


def score_requests_with_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = tables.requests(spark, data_dir).select("request_id", "user_id", "isbn")
    scored = factors.predict(factors.fit(prepare(spark, data_dir).train), requests)
    return scored.select("request_id", "user_id", "isbn", "estimate", "user_known", "item_known")


# ------------------------------------------------------------- jobs and I/O


def curate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaning job: write the curated table, log its shape, return it."""
    path = fresh_path(spark, "curated")
    workflow.curate_job(spark, data_dir, path)
    return curated_io.read_curated(spark, path, "parquet")


def write_curated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the curated rows as CSV with a header, then read the folder back."""
    path = fresh_path(spark, "curated_csv")
    curated_io.write_curated(curated_ratings(spark, data_dir), path, "csv")
    return curated_io.read_curated(spark, path, "csv")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_path(spark, "training")
    return workflow.compare_models(
        spark, data_dir, metrics_path=os.path.join(root, "metrics"), registry_root=os.path.join(root, "models")
    )


def score_requests_afresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every request by the latest ratings, which a saved model doesn't know yet, without training a whole model."""
    requests = tables.requests(spark, data_dir).select("request_id", "user_id", "isbn")
    return scoring.score_afresh(rating_triples(spark, data_dir), requests)


def validate_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_settings(tables.settings(spark, data_dir))


def run_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    return workflow.run_workflow(spark, data_dir, fresh_path(spark, "workflow"))


def unpack_dump_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.unpack_archives(tables.archives(spark, data_dir))


def _dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.unpack_archives(tables.archives(spark, data_dir))


def load_book_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.parse_ratings(_dump_lines(spark, data_dir))


def load_book_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.parse_catalog(_dump_lines(spark, data_dir))


def load_reader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.parse_profiles(_dump_lines(spark, data_dir))


def quarantine_bad_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dumps.quarantine(_dump_lines(spark, data_dir))


def ingest_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    return workflow.ingest_job(spark, data_dir, fresh_path(spark, "dumps"))


def compare_models_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training job with every model refitted on the whole training part before the holdout.

    Cross-validated errors equal those of ``compare_models``; holdout errors
    come from models trained on all training rows rather than the fit the
    last fold leaves behind.
    """
    root = fresh_path(spark, "training")
    return workflow.compare_models(
        spark,
        data_dir,
        refit=True,
        metrics_path=os.path.join(root, "metrics"),
        registry_root=os.path.join(root, "models"),
    )


def recommend_to_new_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten books per requesting reader without an explicit rating, by what their country's readers rated."""
    return newcomers.recommend_to_newcomers(
        tables.requests(spark, data_dir),
        tables.ratings(spark, data_dir),
        tables.catalog(spark, data_dir),
        tables.profiles(spark, data_dir),
    )


def repair_rating_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ratings with their book codes repaired, then read the table back."""
    path = fresh_path(spark, "repaired_ratings")
    codes.repair_codes(tables.ratings(spark, data_dir), tables.catalog(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def rank_heldout_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place that the recommender would have given each held-out book among all books new to its reader."""
    prep = prepare(spark, data_dir)
    return ranking.heldout_positions(knn.fit(prep.train), prep.test)


def tune_neighbourhood_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the neighbourhood model's settings, then refit, test and register the best."""
    return tuning.tune_neighbourhood_model(
        spark, prepare(spark, data_dir), os.path.join(fresh_path(spark, "training"), "models")
    )


def recommend_with_factor_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten books that the factor model rates highest for each reader it knows, among those new to the reader."""
    model = factors.fit(prepare(spark, data_dir).train)
    return inner_product.best_books(model, tables.ratings(spark, data_dir))


def rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every span of time in which a reader's rating of a book was known to be the same."""
    return history.rating_history(tables.ratings(spark, data_dir))


def rating_core_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strict both thresholds can get before each reader and book drops out."""
    return cores.core_levels(_unambiguous(spark, data_dir))


def compare_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the models' holdout errors, with 95 % intervals."""
    prep = prepare(spark, data_dir)
    scored = knn.score(knn.fit(prep.train), prep.test)
    scored = factors.predict(factors.fit(prep.train), scored)
    estimates = {"knnmeans": "means_estimate", "knnbasic": "basic_estimate", "svd": "estimate"}
    errors = scored.select("user_id", "isbn", *((F.col("rating") - F.col(e)).alias(m) for m, e in estimates.items()))
    return bootstrap.compare_errors(cut_lineage(errors), ["user_id", "isbn"], list(estimates))
