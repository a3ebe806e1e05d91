"""The best books of a made-up factor model against scoring every pair."""

import logging

import numpy as np

from shelfwise.operators import factors, inner_product


def test_lists_equal_brute_force_and_skip_blocks(spark, caplog):
    rng = np.random.default_rng(2)
    p, q = rng.normal(size=(60, 5)), rng.normal(size=(400, 5)) * np.geomspace(3, 0.01, 400)[:, None]
    bu, bi = rng.normal(size=60), rng.normal(size=400) * 0.1
    kinds = "bias double, features array<float>"
    users = spark.createDataFrame([(n, float(b), v.tolist()) for n, (b, v) in enumerate(zip(bu, p))], f"user_id bigint, {kinds}")
    items = spark.createDataFrame([(f"b{n:03}", float(b), v.tolist()) for n, (b, v) in enumerate(zip(bi, q))], f"isbn string, {kinds}")
    seen = {(u, b) for u in range(60) for b in rng.choice(400, 30).tolist()} | {(0, b) for b in range(395)}
    ratings = spark.createDataFrame([(u, f"b{b:03}") for u, b in seen] * 2 + [(1, "unknown"), (99, "b001")], "user_id bigint, isbn string")
    with caplog.at_level(logging.INFO):
        found = inner_product.best_books(factors.FactorModel(users, items, 7.0), ratings, block=40).collect()
    estimates = 7 + bu[:, None] + bi + p.astype("f4").astype(float) @ q.astype("f4").astype(float).T
    for user in range(60):
        left = [b for b in range(400) if (user, b) not in seen]
        own = sorted((r for r in found if r["user_id"] == user), key=lambda r: r["rank"])
        best = sorted(left, key=lambda b: -estimates[user, b])[:10]
        assert [r["isbn"] for r in own] == [f"b{b:03}" for b in best]
        assert np.allclose([r["estimate"] for r in own], estimates[user, best])
        assert {r["n_candidates"] for r in own} == {len(left)}
    skipped = float(caplog.text.split("skipped ")[1].split()[0])
    assert skipped > 50
    none = factors.FactorModel(users.limit(0), items.limit(0), None)
    assert inner_product.best_books(none, ratings).count() == 0
