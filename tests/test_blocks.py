"""Pair sums that are worked out block by block, against a plain loop over made-up ratings."""

import itertools
import tracemalloc

import numpy as np
import pandas as pd

from shelfwise.operators import similarity


def _ratings(spark):
    rng = np.random.default_rng(3)
    rated = {(int(u), int(b)): float(rng.integers(1, 11)) for u in range(30) for b in rng.choice(150, 20, replace=False)}
    rows = [(u, f"b{b:03}", r, (u + b) % 3) for (u, b), r in rated.items()]
    return rows, spark.createDataFrame(rows, "user_id long, isbn string, rating double, fold int")


def test_sums_do_not_depend_on_blocks_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 40)
    monkeypatch.setattr(similarity, "CHUNK", 50)
    rows, table = _ratings(spark)
    found = {(r["x"], r["x2"]): r for r in similarity.pair_stats(similarity.to_axis(table, False), ["cosine", "pearson"], (None, 1)).collect()}
    expected = {}
    for user in range(30):
        for a, b in itertools.combinations(sorted(r[1:] for r in rows if r[0] == user), 2):
            expected.setdefault((a[0], b[0]), []).append((a, b))
    assert set(found) == set(expected)
    for pair, shared in expected.items():
        kept = [(a[1], b[1]) for a, b in shared if 1 not in (a[2], b[2])]
        row = found[pair]
        assert (row["n_0"], row["saa_0"], row["sbb_0"]) == (len(shared), sum(a[1] ** 2 for a, _ in shared), sum(b[1] ** 2 for _, b in shared))
        assert row["n_1"] == len(kept)
        if kept:
            assert (row["sa_1"], row["la_1"], row["hb_1"]) == (sum(a for a, _ in kept), min(a for a, _ in kept), max(b for _, b in kept))


def test_two_full_blocks_fit_into_a_task():
    """One made-up reader who rated everything gives every pair of books a row."""
    size = similarity.BLOCK
    books = np.arange(2 * size)
    rows = pd.DataFrame({"x": [f"{b:06}" for b in books], "y": 0, "r": 1.0 + books % 10, "fold": np.nan, "block": books // size, "low": 0, "high": 1})
    tracemalloc.start()
    try:
        found = similarity._block_sums(["pearson"], (None,))(rows)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == size**2
    assert peak < 600e6
