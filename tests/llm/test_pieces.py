"""SentencePiece ids, spans and decoded texts against the library, on small, made-up texts."""

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import pieces, queries

TEXTS = ["", " ", "  a  b ", "Hello\n\n  world\t!", "naïve ½ ﬁne ㍿ ＡＢ", "a▁b ▁▁ c", "日本語テスト。🎉🎉", "a\x00b​  c", "é Å", "word " * 9_000, "x" * 5_000]


@pytest.fixture(scope="module", params=["identity", "nmt_nfkc", "nmt_nfkc_cf"])
def encoder(request, tmp_path_factory):
    """The public model as it is, and with the library's own character maps put into it."""
    path = pieces.model_path()
    if request.param != "identity":
        with open(path, "rb") as file:
            model = file.read()
        rules = sentencepiece.SentencePieceNormalizer(rule_name=request.param).serialized_normalizer_spec()
        rules += bytes([3 << 3, 1, 4 << 3, request.param == "nmt_nfkc"])
        size = len(rules)
        length = bytes([size & 127 | 128, size >> 7 & 127 | 128, size >> 14])
        path = str(tmp_path_factory.mktemp("model") / f"{request.param}.model")
        with open(path, "wb") as file:
            file.write(model + bytes([3 << 3 | 2]) + length + rules)
    return pieces.PieceEncoder(path)


def check(encoder, text):
    ids, bounds = encoder.encode(text)
    wanted = encoder.library.encode(text, return_type="offset_mapping", return_bytes=True)
    assert ids.tolist() == wanted["ids"]
    assert len(bounds) == len(ids) + 1 and (np.diff(bounds) >= 0).all()
    spans = zip(ids.tolist(), bounds.tolist(), bounds[1:].tolist(), wanted["offsets"])
    for piece, start, end, offsets in spans:
        if not encoder.library.is_byte(piece):
            assert (start, end) == tuple(offsets), (text[:40], piece)


@pytest.mark.parametrize("text", TEXTS)
def test_ids_and_spans_equal_the_library(encoder, text):
    check(encoder, text)


@settings(max_examples=300, deadline=None)
@given(text=st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n▁aeſｱﾞ한ᄒ"), max_size=30))
def test_random_texts_equal_the_library(encoder, text):
    check(encoder, text)


def test_documents_are_encoded_and_decoded(spark):
    rows = [(n, t, "x") for n, t in enumerate(TEXTS)] + [(1, " ", "x"), (None, "no id", None), (99, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    path = pieces.model_path()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    found = pieces.encode_and_decode(table, "doc_id", "text", path).collect()
    assert [r["doc_id"] for r in found] == [r[0] for r in rows]
    for row, (_, text, _) in zip(found, rows):
        ids = library.encode(text or "", add_eos=True)
        data = (text or "").encode()
        assert row["ids"] == ids and row["decoded"] == library.decode(ids)
        assert b"".join(data[a:b] for a, b in zip(row["starts"], row["ends"])) == data
    assert pieces.encode_and_decode(table.limit(0), "doc_id", "text", path).count() == 0
