"""Streaming jobs over a made-up landing folder, stopped and restarted halfway."""

import datetime
import os

from shelfwise.operators import cleaning
from shelfwise.streaming import jobs

T0 = datetime.datetime(2023, 3, 1, 12, 0, 0)


def _rows():
    # Made-up arrivals: a re-delivery, a re-rating, a late row, a null rating and an implicit zero.
    r = [
        (1, "A", 8, T0, T0),
        (1, "A", 8, T0, T0),
        (1, "A", 5, T0, T0 + datetime.timedelta(minutes=5)),
        (2, "B", 7, T0 - datetime.timedelta(days=90), T0 + datetime.timedelta(minutes=10)),
        (3, None, None, None, T0 + datetime.timedelta(minutes=20)),
        (2, "A", 0, T0, T0 + datetime.timedelta(minutes=30)),
        (3, "B", 9, T0 + datetime.timedelta(days=1), T0 + datetime.timedelta(days=1, minutes=1)),
    ]
    return r


def _land(spark, rows, landing, name):
    df = spark.createDataFrame(rows, jobs.RATINGS_SCHEMA)
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(landing + "_staging", name))
    folder = os.path.join(landing + "_staging", name)
    part = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
    os.makedirs(landing, exist_ok=True)
    os.replace(os.path.join(folder, part), os.path.join(landing, f"{name}.parquet"))


def _two_phase(spark, tmp_path, start):
    landing = str(tmp_path / "landing")
    checkpoint = str(tmp_path / "checkpoint")
    rows = _rows()
    for name, chunk in (("a", rows[:3]), ("b", rows[3:])):
        _land(spark, chunk, landing, name)
        jobs.run_to_end(start(jobs.read_stream(spark, landing, jobs.RATINGS_SCHEMA), checkpoint))


def test_ingest_stores_redeliveries_once(spark, tmp_path):
    out = str(tmp_path / "table")
    _two_phase(spark, tmp_path, lambda s, c: jobs.ingest_ratings(s, out, c))
    landed = jobs.read_landed(spark, out)
    assert landed.count() == len(set(_rows()))


def test_running_counts_survive_restart(spark, tmp_path):
    out = str(tmp_path / "counts")
    _two_phase(spark, tmp_path, lambda s, c: jobs.user_activity(s, out, c))
    got = {r.user_id: r.n for r in jobs.read_user_activity(spark, out).collect()}
    assert got == {1: 3, 2: 1, 3: 1}


def test_late_rows_count_on_their_own_day(spark, tmp_path):
    out = str(tmp_path / "days")
    _two_phase(spark, tmp_path, lambda s, c: jobs.daily_rating_counts(s, out, c))
    got = {r.day: (r.n_rows, r.n_explicit) for r in jobs.read_daily_rating_counts(spark, out).collect()}
    assert got[datetime.date(2022, 12, 1)] == (1, 1)
    assert got[T0.date()] == (4, 3)


def test_streamed_curation_equals_batch_curation(spark, tmp_path):
    catalog = spark.createDataFrame([("A", "Alpha"), ("B", "Beta")], "isbn string, book_title string")
    store, curated = str(tmp_path / "store"), str(tmp_path / "curated")
    _two_phase(spark, tmp_path, lambda s, c: jobs.curate(s, catalog, store, curated, c, 0, 0))
    streamed = sorted(tuple(r) for r in jobs.read_curated_snapshot(spark, curated).collect())
    batch = cleaning.curate(spark.createDataFrame(_rows(), jobs.RATINGS_SCHEMA), catalog, 0, 0)
    assert streamed == sorted(tuple(r) for r in batch.collect())


def test_archive_stream_loads_each_zip_once(spark, tmp_path):
    import io
    import zipfile

    def archive(user):
        # Made-up dump archive with one rating line.
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as z:
            z.writestr("book-ratings.csv", f'"User-ID";"ISBN";"Book-Rating"\n"{user}";"001";"5"\n')
            z.writestr("books.csv", '"ISBN";"Book-Title"\n"001";"T"\n')
            z.writestr("users.csv", '"User-ID";"Location";"Age"\n')
        return buf.getvalue()

    landing = tmp_path / "landing"
    landing.mkdir()
    out, checkpoint = str(tmp_path / "tables"), str(tmp_path / "checkpoint")
    for name, user in (("a.zip", 1), ("b.zip", 2)):
        (landing / name).write_bytes(archive(user))
        stream = jobs.read_archive_stream(spark, str(landing) + "/*.zip")
        jobs.run_to_end(jobs.ingest_dumps(stream, out, checkpoint))
    summary = sorted((os.path.basename(r.path), r.member, r.lines, r.loaded) for r in jobs.read_dump_summary(spark, out).collect())
    assert summary == [
        ("a.zip", "book-ratings.csv", 1, 1), ("a.zip", "books.csv", 1, 1), ("a.zip", "users.csv", 0, 0),
        ("b.zip", "book-ratings.csv", 1, 1), ("b.zip", "books.csv", 1, 1), ("b.zip", "users.csv", 0, 0),
    ]
    users = sorted(r.user_id for r in spark.read.parquet(out + "/ratings").collect())
    assert users == [1, 2]


def test_ratings_that_arrive_hours_late_are_landed_once(spark, tmp_path):
    landing, checkpoint, out = (str(tmp_path / n) for n in ("landing", "checkpoint", "table"))
    rows = [(u, "A", 5, T0, T0 + datetime.timedelta(hours=h)) for u, h in ((1, 9), (2, 3), (1, 9), (3, 0), (2, 3))]
    rows += [(4, None, None, None, None)] * 2
    for n, row in enumerate(rows):
        _land(spark, [row], landing, str(n))
        jobs.run_to_end(jobs.ingest_ratings(jobs.read_stream(spark, landing, jobs.RATINGS_SCHEMA), out, checkpoint))
    assert sorted(r.user_id for r in jobs.read_landed(spark, out).collect()) == [1, 2, 3, 4]


def test_a_snapshot_without_rows_replaces_the_one_before(spark, tmp_path):
    catalog = spark.createDataFrame([("A", "Alpha"), ("B", "Alpha")], "isbn string, book_title string")
    landing, checkpoint, store, curated = (str(tmp_path / n) for n in ("landing", "checkpoint", "store", "curated"))
    # The second rating makes the reader's title ambiguous, which removes both.
    for name, isbn, left in (("a", "A", 1), ("b", "B", 0)):
        _land(spark, [(1, isbn, 5, T0, T0)], landing, name)
        stream = jobs.read_stream(spark, landing, jobs.RATINGS_SCHEMA)
        jobs.run_to_end(jobs.curate(stream, catalog, store, curated, checkpoint, 0, 0))
        assert jobs.read_curated_snapshot(spark, curated).count() == left
