"""Approximate reports against exact answers, within their stated tolerances."""

import math
import os

import pytest

from shelfwise.plans import queries as q
from tests.oracle import duckdb_rows

EXPLICIT = "FROM book_ratings WHERE book_rating > 0 AND isbn IS NOT NULL"


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_raters(spark, data_dir):
    _, exact = duckdb_rows(data_dir, f"SELECT isbn, count(DISTINCT user_id) {EXPLICIT} GROUP BY isbn")
    exact = dict(exact)
    got = {r.isbn: r.n_raters for r in q.approx_distinct_raters_per_item(spark, data_dir).collect()}
    assert got.keys() == exact.keys()
    for isbn, n in exact.items():
        if n <= 100:
            assert got[isbn] == n
        else:
            assert abs(got[isbn] - n) <= 0.05 * n


def test_quartiles(spark, data_dir):
    _, rows = duckdb_rows(data_dir, f"SELECT isbn, list_sort(list(book_rating)) {EXPLICIT} GROUP BY isbn")
    got = {r.isbn: r for r in q.approx_rating_quantiles(spark, data_dir).collect()}
    assert got.keys() == {isbn for isbn, _ in rows}
    for isbn, values in rows:
        n = len(values)
        r = got[isbn]
        assert r.n == n and r.p25 <= r.p50 <= r.p75
        slack = math.floor(0.01 * n)
        for quantile, value in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = max(1, math.ceil(quantile * n))
            window = values[max(0, target - 1 - slack) : target + slack]
            assert value in window


def test_top_items(spark, data_dir):
    _, rows = duckdb_rows(data_dir, f"SELECT isbn, count(*) AS n {EXPLICIT} GROUP BY isbn ORDER BY n DESC")
    exact = dict(rows)
    total = sum(exact.values())
    c = rows[min(100, len(rows)) - 1][1]
    got = {r.isbn: r.n_est for r in q.approx_top_items(spark, data_dir).collect()}
    assert len(got) == min(100, len(exact))
    for isbn, n_est in got.items():
        assert abs(n_est - exact[isbn]) <= 0.001 * total
        assert exact[isbn] >= c - 0.002 * total
    for isbn, n in exact.items():
        if n > c + 0.002 * total:
            assert isbn in got
