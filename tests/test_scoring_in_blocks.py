"""Scoring, ranking and saving without the table of all similarities, which grows with the square of the books."""

import numpy as np
import pytest

from shelfwise.operators import evaluation, knn, ranking


@pytest.fixture
def no_table(monkeypatch):
    def refuse(*_):
        raise AssertionError("the table of all similarities was made")

    monkeypatch.setattr(knn, "similarities", refuse)


def test_no_table_of_all_pairs_is_made(spark, no_table):
    # Made-up ratings.
    rng = np.random.default_rng(5)
    rows = [(u, f"b{b:02}", float(rng.integers(1, 11)), int(rng.integers(0, 6))) for u in range(12) for b in rng.choice(40, 15, replace=False)]
    table = spark.createDataFrame(rows, "user_id long, isbn string, rating double, fold int").coalesce(1)
    folds, test = table.where("fold < 5"), table.where("fold = 5").drop("fold")
    model = knn.fit(folds.drop("fold"))
    assert "sims" not in knn.model_tables(model)
    loaded = knn.from_tables(knn.model_tables(model))
    estimates = [{(r["user_id"], r["isbn"]): r["means_estimate"] for r in knn.score(m, test).collect()} for m in (model, loaded)]
    assert estimates[0] == estimates[1] and len(estimates[0]) == test.count()
    for row in ranking.heldout_positions(model, test).collect():
        assert row["estimate"] == pytest.approx(estimates[0][row["user_id"], row["isbn"]])
        assert 1 <= row["position"] <= row["n_candidates"]
    assert evaluation.knn_evaluation(folds, test).count() == len(rows)
