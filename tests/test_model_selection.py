"""Tuning and monthly replay against results computed one model at a time."""

import os

import pytest
from shelfwise.operators import codes
from shelfwise.plans.tuning import tune_neighbourhood_model
from tests.oracle import compare


def test_codes_are_repaired_once_and_for_all(spark):
    # Made-up codes; the last two books need the check characters X and 0.
    books = ["0195153448", "019515344X", "0385504209", "a-1", "080442957X", "0000000000", None, "0195153448"]
    cases = {
        "0195153448": ("0195153448", "exact"),
        "0-19 515344-8": ("0195153448", "cleaned"),
        "019515344x": ("019515344X", "cleaned"),
        "978-0-385-50420-0": ("0385504209", "isbn13"),
        "9780804429570": ("080442957X", "isbn13"),
        "9780000000009": ("0000000000", "isbn13"),
        "9780385504200\n": ("9780385504200\n", "unmatched"),
        "9790385504200": ("9790385504200", "unmatched"),
        "a-1": ("a-1", "exact"),
        "A 1": ("A 1", "unmatched"),
        "": ("", "unmatched"),
        None: (None, "unmatched"),
    }
    ratings = spark.createDataFrame(
        [(n, code, 5) for n, code in enumerate(cases)] * 2, "user_id long, isbn string, book_rating int"
    ).selectExpr("*", "timestamp '2024-01-01' AS rated_at", "timestamp '2024-01-02' AS received_at")
    catalog = spark.createDataFrame([(b,) for b in books], "isbn string")
    once = codes.repair_codes(ratings, catalog)
    assert sorted((r["user_id"], r["isbn"], r["status"]) for r in once.collect() if r["isbn"] is not None) == sorted(
        2 * [(n, *want) for n, want in enumerate(cases.values()) if want[0] is not None]
    )
    again = codes.repair_codes(once.drop("raw_isbn", "status"), catalog)
    assert again.count() == 2 * len(cases) and again.where("NOT isbn <=> raw_isbn").count() == 0
