"""Properties of splits, similarities, scoring, stored models and the factor model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.functions.metrics import error_metrics
from shelfwise.operators import factors, knn, splitting
from shelfwise.plans.prepare import prepare


def test_positions_are_a_permutation_independent_of_partitioning(spark, sf001):
    triples = prepare(spark, sf001).triples
    a = {(r.user_id, r.isbn): r.position for r in splitting.shuffle_positions(triples).collect()}
    b = {
        (r.user_id, r.isbn): r.position
        for r in splitting.shuffle_positions(triples.repartition(7).orderBy(F.rand(3))).collect()
    }
    assert a == b
    assert sorted(a.values()) == list(range(1, len(a) + 1))


def test_many_ranges_match_a_single_sort(spark):
    rows = spark.range(5000).select(F.col("id").alias("user_id"), F.format_string("b%04d", F.col("id") % 97).alias("isbn"))
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = {(r.user_id, r.isbn): r.position for r in splitting.shuffle_positions(rows, 7, "x").collect()}
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    keyed = rows.withColumn("k", splitting.shuffle_key(7, "x")).orderBy("k", "user_id", "isbn").collect()
    expected = {(r.user_id, r.isbn): i + 1 for i, r in enumerate(keyed)}
    assert got == expected


def test_split_and_folds_sizes(spark, sf001):
    prep = prepare(spark, sf001)
    n = prep.triples.count()
    train, test = prep.train.count(), prep.test.count()
    assert train == int(0.8 * n) and train + test == n
    assert prep.train.join(prep.test, ["user_id", "isbn"]).count() == 0
    sizes = sorted(r["count"] for r in prep.folds.groupBy("fold").count().collect())
    assert sum(sizes) == train and max(sizes) - min(sizes) <= 1


def test_similarities_symmetric_and_bounded(spark, sf001):
    from shelfwise.operators.similarity import similarity_table

    train = prepare(spark, sf001).train
    for measure, lo, hi in [("cosine", 0, 1), ("msd", 0, 1), ("pearson", -1, 1)]:
        sims = similarity_table(train, measure)
        assert sims.filter(F.col("isbn") >= F.col("isbn2")).count() == 0
        bad = sims.filter((F.col("sim") < lo - 1e-12) | (F.col("sim") > hi + 1e-12)).count()
        assert bad == 0


def test_scoring_keeps_rows_and_scale(spark, sf001):
    prep = prepare(spark, sf001)
    model = knn.fit(prep.train)
    scored = knn.score(model, prep.test)
    assert scored.count() == prep.test.count()
    assert scored.filter((F.col("means_estimate") < 1) | (F.col("means_estimate") > 10)).count() == 0
    m = error_metrics(knn.predictions(scored, "knnmeans")).first()
    assert m.rmse >= m.mae


def test_held_out_rating_never_changes_estimates(spark, sf001):
    prep = prepare(spark, sf001)
    model = knn.fit(prep.train)
    a = {(r.user_id, r.isbn): r.means_estimate for r in knn.score(model, prep.test).collect()}
    changed = prep.test.withColumn("rating", F.lit(1.0))
    b = {(r.user_id, r.isbn): r.means_estimate for r in knn.score(model, changed).collect()}
    assert a == b


def test_factor_model_beats_biases_on_planted_low_rank_data(spark):
    # Made-up ratings with a planted rank-3 structure, 25% of cells observed.
    rng = np.random.default_rng(7)
    n_users, n_items, rank = 500, 200, 3
    bu, bi = rng.normal(0, 0.5, n_users), rng.normal(0, 0.5, n_items)
    p, q = rng.normal(0, 0.8, (n_users, rank)), rng.normal(0, 0.8, (n_items, rank))
    rows = []
    for u in range(n_users):
        for i in np.flatnonzero(rng.random(n_items) < 0.25):
            r = 5.5 + bu[u] + bi[i] + p[u] @ q[i] + rng.normal(0, 0.3)
            rows.append((int(u), f"b{i:03d}", float(min(10, max(1, r))), int(rng.random() < 0.2)))
    df = spark.createDataFrame(rows, "user_id bigint, isbn string, rating double, held_out int")
    train = df.filter("held_out = 0").select("user_id", "isbn", "rating")
    test = df.filter("held_out = 1").select("user_id", "isbn", "rating")
    model = factors.fit(train, rank=10, iterations=10, reg=0.05)
    full = error_metrics(factors.predict(model, test)).first().rmse
    no_factors = factors.FactorModel(
        model.users.withColumn("features", F.array_repeat(F.lit(0.0).cast("float"), 10)), model.items, model.mu
    )
    biases_only = error_metrics(factors.predict(no_factors, test)).first().rmse
    assert full < 0.8 * biases_only


def test_refit_holdout_equals_full_training_fit(spark, sf001):
    from shelfwise.plans import queries as q

    refit = {(r.model, r.metric): r.value for r in q.compare_models_refit(spark, sf001).collect()}
    holdout = {r.model: r for r in q.evaluate_holdout(spark, sf001).collect()}
    for model in ("knnmeans", "knnbasic"):
        assert refit[(model, "test_rmse")] == pytest.approx(holdout[model].test_rmse, rel=1e-12)
        assert refit[(model, "test_mae")] == pytest.approx(holdout[model].test_mae, rel=1e-12)
    assert refit[("svd", "test_rmse")] >= refit[("svd", "test_mae")] > 0


def test_blocks_of_any_size_give_the_same_results(spark, sf001, monkeypatch):
    from shelfwise.operators import similarity

    train = prepare(spark, sf001).train
    test = prepare(spark, sf001).test
    plain_sims = {(r.isbn, r.isbn2): (r.support, r.sim) for r in similarity.similarity_table(train, "cosine").collect()}
    plain_pred = {(r.user_id, r.isbn): r.means_estimate for r in knn.score(knn.fit(train), test).collect()}
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 2)
    salted_sims = {(r.isbn, r.isbn2): (r.support, r.sim) for r in similarity.similarity_table(train, "cosine").collect()}
    assert salted_sims.keys() == plain_sims.keys()
    for pair, (n, sim) in plain_sims.items():
        assert salted_sims[pair][0] == n and salted_sims[pair][1] == pytest.approx(sim, rel=1e-12)
    salted_pred = {(r.user_id, r.isbn): r.means_estimate for r in knn.score(knn.fit(train), test).collect()}
    assert salted_pred == pytest.approx(plain_pred, rel=1e-12)


def test_workflow_runs_selected_steps_in_order(spark, sf001, tmp_path):
    import os

    from shelfwise.plans import workflow

    data = tmp_path / "data"
    data.mkdir()
    for name in ("book_ratings", "book_catalog", "dump_archives"):
        os.symlink(os.path.join(sf001, f"{name}.parquet"), data / f"{name}.parquet")
    # Made-up parameter sets: one ingests and curates without training, one is invalid.
    settings = spark.createDataFrame(
        [(1, 42.0, 0.8, "cosine", "no", "yes", "true", "off"), (2, 42.0, 2.0, "cosine", "no", "yes", "yes", "yes")],
        "setting_id bigint, seed double, split double, similarity string, user_based string, "
        "get_data string, process_data string, train_model string",
    )
    settings.write.parquet(str(data / "run_settings.parquet"))
    work = str(tmp_path / "work")
    out = workflow.run_workflow(spark, str(data), work)
    assert out.count() == 0
    assert spark.read.parquet(os.path.join(work, "external", "ratings")).count() > 0
    assert spark.read.parquet(os.path.join(work, "processed", "curated")).count() == prepare(spark, sf001).curated.count()
    assert not os.path.exists(os.path.join(work, "metrics"))


def test_measures_sharing_one_fit_match_separate_fits(spark, sf001):
    from shelfwise.plans import workflow

    prep = prepare(spark, sf001)
    shared = workflow._evaluate_knn_measures(prep, ["cosine", "pearson_baseline"], False, False, 5)
    for measure, (parts, _) in shared.items():
        alone, _ = workflow._evaluate_knn(prep, measure, False, False, 5, 4, ("knnmeans", "knnbasic"))
        a = {(r.model, r.metric): r.value for part in parts for r in part.collect()}
        b = {(r.model, r.metric): r.value for part in alone for r in part.collect()}
        assert a.keys() == b.keys()
        for key, value in b.items():
            assert a[key] == pytest.approx(value, rel=1e-12), (measure, key)
