"""Curation from changes against a full cleaning run, on small, made-up ratings."""

import os
import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning
from shelfwise.streaming import curation

SCHEMA = "user_id bigint, isbn string, book_rating int, book_title string"


def curated(rows, thresholds):
    return sorted((tuple(r) for r in cleaning.curate_titled(rows, *thresholds).collect()), key=str)


@pytest.mark.parametrize("seed", [1, 2])
def test_every_batch_equals_a_full_run(spark, tmp_path, seed):
    draw = random.Random(seed)
    state, out, thresholds = curation.CurationState(spark, str(tmp_path / "state"), 8), str(tmp_path / "out"), (4, 3)
    arrived = []
    for batch_id in range(6):
        batch = []
        for _ in range(draw.choice([0, 3, 25])):
            book = draw.randrange(9)
            batch.append((draw.choice([1, 2, 3, 4, 5, None]), draw.choice([f"b{book}", f"b{book}", None]), draw.randrange(1, 4), draw.choice([f"t{book // 2}", f"u{len(arrived)}{draw.random()}", None])))
        arrived += batch
        titled = spark.createDataFrame(batch, SCHEMA)
        # A batch that was interrupted is repeated.
        for _ in range(1 + (batch_id == 3)):
            curation.curate_batch(state, titled, out, batch_id, *thresholds)
        found = sorted((tuple(r) for r in curation.read_curated(spark, out).collect()), key=str)
        assert found == curated(spark.createDataFrame(arrived, SCHEMA), thresholds), batch_id


def test_a_small_batch_reads_only_its_readers_and_books(spark, tmp_path):
    state, out = curation.CurationState(spark, str(tmp_path / "state"), 64), str(tmp_path / "out")
    first = [(user, f"b{user}", 5, f"t{user}") for user in range(300)]
    curation.curate_batch(state, spark.createDataFrame(first, SCHEMA), out, 0, 0, 0)
    batch = spark.createDataFrame([(7, "b7", 5, "other title")], SCHEMA)
    keys = {"rows": ("user_id", 7), "activity": ("user_id", 7), "popularity": ("isbn", "b7"), "book_rows": ("isbn", "b7")}
    spoiled = 0
    for name, (key, _) in keys.items():
        own = batch.select(curation.bucket_of(key, 64)).first()[0]
        for folder, _, files in os.walk(tmp_path / "state" / name):
            if f"bucket={own}" not in folder.split(os.sep):
                for file in files:
                    # Unreadable on purpose: a batch that opened it would fail.
                    if file.endswith(".parquet"):
                        with open(os.path.join(folder, file), "wb") as handle:
                            handle.write(b"no Parquet")
                        spoiled += 1
                    elif file.endswith(".crc"):
                        open(os.path.join(folder, file), "wb").close()
    assert spoiled > 200
    curation.curate_batch(state, batch, out, 1, 0, 0)
    assert curation.read_curated(spark, out).where(F.col("user_id") == 7).count() == 2
    assert curation.read_curated(spark, out).count() == 301
