"""Odd dump lines, empty titles, changed tables and constant ratings.  All rows are made up."""

import logging

import pytest

from shelfwise import session
from shelfwise.operators import similarity, splitting
from shelfwise.plans import queries as q
from shelfwise.sources import curated, dumps


def lines(spark, member, *texts):
    rows = [("a.zip", member, n, t) for n, t in enumerate(("header", *texts), 1)]
    return spark.createDataFrame(rows, dumps.LINES_SCHEMA)


def test_stray_quotes_do_not_shift_fields(spark):
    books = lines(spark, "books.csv", r'"0385";"The 6\" rule";"Ann"', '"1";"a;b ""c""";"d"', '2;plain;x', '"3";"open; end')
    assert [(r.isbn, r.book_title) for r in dumps.parse_catalog(books).collect()] == [
        ("0385", "The 6\\"), ("1", 'a;b "c"'), ("2", "plain"), ("3", "open; end")
    ]
    ratings = lines(spark, "book-ratings.csv", '"1";"00"X";"5"', '"2";"";""', '"3";"a";"4";"more"')
    assert [(r.user_id, r.isbn, r.book_rating) for r in dumps.parse_ratings(ratings).collect()] == [(1, "00", 5), (2, None, None)]
    assert dumps.quarantine(ratings).count() == 1
    users = lines(spark, "users.csv", '"1";"x "y" z";"30"')
    assert [(r.user_id, r.age) for r in dumps.parse_profiles(users).collect()] == [(1, 30)]


def test_very_long_fields_are_read(spark):
    title = "long title; " * 20_000
    rows = dumps.parse_catalog(lines(spark, "books.csv", f'"1";"{title}";"x"')).collect()
    assert [r.book_title for r in rows] == [title]


def test_titles_survive_the_csv_round_trip(spark, tmp_path):
    titles = [None, "", "NA", 'say "hi"', "a,b", "two\nlines", " padded ", "\\"]
    table = spark.createDataFrame([(n, "x", 5, t) for n, t in enumerate(titles)], curated.CURATED_SCHEMA)
    for fmt in ("csv", "parquet"):
        path = str(tmp_path / fmt)
        curated.write_curated(table, path, fmt)
        assert [r.book_title for r in curated.read_curated(spark, path, fmt).orderBy("user_id").collect()] == titles


def test_changed_tables_change_the_results(spark, sf001, tmp_path, caplog):
    data = str(tmp_path / "data")
    for name in ("book_ratings", "book_catalog"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    assert q.rating_triples(spark, data).count() > 0
    with caplog.at_level(logging.INFO):
        before = q.curate_ratings(spark, data)
    assert any("rows, 4 columns" in r.getMessage() for r in caplog.records)
    rows = before.count()
    ratings = spark.read.parquet(f"{sf001}/book_ratings.parquet")
    ratings.limit(0).write.mode("overwrite").parquet(f"{data}/book_ratings.parquet")
    assert q.rating_triples(spark, data).count() == 0
    assert q.curate_ratings(spark, data).count() == 0
    assert before.count() == rows


def test_a_constant_side_has_no_correlation(spark):
    rows = [(u, "A", 29 / 3) for u in range(7)] + [(u, "B", float(u + 1)) for u in range(7)]
    triples = spark.createDataFrame(rows, "user_id long, isbn string, rating double")
    assert [r.sim for r in similarity.similarity_table(triples, "pearson").collect()] == [pytest.approx(0, abs=0)]


def test_positions_hold_for_keys_with_one_prefix_and_nulls(spark):
    rows = [(f"0000{n:05d}",) for n in range(5000)] + [(None,)]
    ranked = splitting.ordered_positions(spark.createDataFrame(rows, "key string").repartition(5), "key")
    want = sorted((k for (k,) in rows), key=lambda k: k or "")
    assert [r.key for r in ranked.orderBy("position").collect()] == want
    assert ranked.agg({"position": "max"}).first()[0] == len(rows)


def test_only_stored_stages_are_deleted(spark, tmp_path):
    path = str(tmp_path / "given")
    spark.range(3).write.parquet(path)
    given, stage = spark.read.parquet(path), session.cut_lineage(spark.range(4))
    folder = stage.inputFiles()[0].rsplit("/", 1)[0]
    session.drop_stages(given, stage, None)
    assert given.count() == 3 and not session.path_exists(spark, folder)
