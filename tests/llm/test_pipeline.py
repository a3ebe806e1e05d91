"""The pipeline's stages on small, made-up documents with repeated rows and nulls."""

import os

import numpy as np
import pytest

from shelfwise.llm import mixing, queries

pipeline = pytest.importorskip("corpus_pipeline")


def test_copies_leave_one_row_and_nothing_else_is_lost(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(1, "a b c d e", "en", "s", 9), (1, "a b c d e", "en", "s", 9), (2, "abcde", "en", "s", 5), (None, "own text here", None, None, None), (3, "other words", "en", "s", 11)]
    docs = spark.createDataFrame(rows, schema)
    exact = pipeline.drop_exact_copies(spark, docs, folder)
    assert sorted(str(r["doc_id"]) for r in exact.collect()) == ["1", "3", "None"]
    near = pipeline.drop_near_copies(spark, docs, folder)
    assert sorted(str(r["doc_id"]) for r in near.collect()) == ["1", "2", "3", "None"]
    assert exact.columns == near.columns == docs.columns
    clashing = spark.createDataFrame([(*r, 7, "a", 0.5) for r in rows], schema + ", id int, place string, row double")
    for _, stage in pipeline.STAGES[:4]:
        kept = stage(spark, clashing, folder)
        assert kept.columns == clashing.columns and set(kept.collect()) <= set(clashing.collect())
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs.limit(0), folder).count() == 0


def test_scarce_languages_are_repeated_up_to_their_targets(spark, monkeypatch):
    rows = [(i, " ".join(f"{d}{i * k % 97}" for k in range(1, 21)), d) for d, n in (("en", 900), ("de", 50), ("fr", 40), ("es", 10)) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = mixing.fit_domains(docs, "text", "lang", list(queries.LANGUAGE_TARGETS))
    monkeypatch.setattr(queries, "fitted_languages", lambda *_: model)
    mixed = pipeline.mix_languages(spark, docs, "").collect()
    assert {(r["lang"], r["doc_id"]) for r in mixed} == {(d, i) for i, _, d in rows}
    own, size = model.posteriors([r["text"] for r in mixed])
    assert np.allclose(size @ own / size.sum(), list(queries.LANGUAGE_TARGETS.values()), atol=0.02)
