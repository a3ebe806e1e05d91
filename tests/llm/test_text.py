"""Packing, mixing, scoring, classifiers and chat formatting on small, made-up rows and with held-out labels."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.llm import chat, language, lm, mixing, packing, quality, queries, subwords, toxicity

ODD = [None, "", " \n\t", "İstanbul ΣΑΣ <|endoftext|> don't", "日本語 テスト।", "a\x00b é ½", "!!!", "word " * 30_000]


@pytest.fixture(scope="module")
def odd_documents(spark):
    rows = [(i, t, "x", 0) for i, t in enumerate(ODD)] + [(3, ODD[3], "x", 0), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, ids int")


def test_packed_pieces_hold_every_id_once(odd_documents):
    path = subwords.tokenizer_path()
    tokenizer = subwords.encoder(path).tokenizer
    pieces = packing.pack(odd_documents, "doc_id", "text", path, length=64)
    rows = sorted(pieces.collect(), key=lambda r: (r["sequence_id"], r["offset"]))
    end = 0
    for r in rows:
        assert r["sequence_id"] * 64 + r["offset"] == end and r["offset"] + r["length"] <= 64
        end += r["length"]
    for doc, text in enumerate(ODD):
        if doc != 3:
            own = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
            ids = np.frombuffer(b"".join(r["ids"] for r in own), "<u4").tolist()
            assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
    joined = packing.sequences(pieces).collect()
    assert sorted(len(r["ids"]) // 4 for r in joined)[1:] == [64] * (len(joined) - 1)
    assert packing.pack(odd_documents.limit(0), "doc_id", "text", path).count() == 0


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aİıéßΣσ.,!?-'’_ 1½\u0307日e\u0301") | st.characters(exclude_categories=["Cs"]), max_size=12))
def test_random_texts_have_the_ids_of_the_tokenizer(text):
    words = subwords.encoder(subwords.tokenizer_path())
    for some in (text, text + "İ.", "DENİZİ!" + text):
        assert np.frombuffer(words.encode(some), "<u2").tolist() == words.tokenizer.encode(some, add_special_tokens=False).ids


def test_hilbert_neighbours_are_one_step_apart():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_key(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_mixing_reaches_the_targets(spark):
    texts = [(i, f"the cat and dog {i} " * 20, "en") for i in range(150)] + [(i, f"der hund und katze {i} " * 20, "de") for i in range(150, 200)]
    table = spark.createDataFrame([*texts, (None, None, None), (1, "", "en")], "doc_id long, text string, mix string")
    model = mixing.fit_domains(table, "text", "mix", ["en", "de"])
    rated = mixing.mixing_rates(table, "text", model, {"en": 1, "de": 1}).select("doc_id", "mix.*").collect()
    tokens = np.array([r["rate"] * r["tokens"] * np.array(r["posteriors"]) for r in rated]).sum(axis=0)
    assert abs(tokens[0] / tokens.sum() - 0.5) < 0.03
    mixed = mixing.mix(table, "text", model, {"en": 1, "de": 1}, lowest=1.0)
    assert mixed.columns == table.columns
    assert set(mixed.collect()) == set(table.collect())
    assert {r["doc_id"] for r in mixed.collect()} == {r["doc_id"] for r in table.collect()}
    assert mixing.mix(table.limit(0), "text", model, {"en": 1, "de": 1}).count() == 0


@pytest.fixture(scope="module")
def skewed(spark):
    """Documents of which nine in ten are of one language, and the classifier for them."""
    rows = [(i, " ".join(f"{d}{i * k % 97}" for k in range(1, 21)), d) for d, n in (("en", 900), ("de", 50), ("fr", 40), ("es", 10)) for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    return table, mixing.fit_domains(table, "text", "lang", list(queries.LANGUAGE_TARGETS))


def rated_shares(rows):
    tokens = np.array([r["rate"] * r["tokens"] * np.array(r["posteriors"]) for r in rows]).sum(axis=0)
    return tokens / tokens.sum()


def test_mixing_settles_on_skewed_documents(skewed):
    table, model = skewed
    rated = mixing.mixing_rates(table, "text", model, queries.LANGUAGE_TARGETS, highest=4.0).select("mix.*").collect()
    assert np.allclose(rated_shares(rated), list(queries.LANGUAGE_TARGETS.values()), atol=0.002)
    assert all(0 <= r["rate"] <= 4 for r in rated)


def test_rates_are_the_nearest_that_meet_the_targets(skewed):
    """Against a plain solver that holds all documents: the point nearest to 1 on a plane, with projections onto rates of 0 or more."""
    table, model = skewed
    weights = np.array(list(queries.LANGUAGE_TARGETS.values()))
    rated = mixing.mixing_rates(table, "text", model, queries.LANGUAGE_TARGETS).select("mix.*").collect()
    assert np.allclose(rated_shares(rated), weights, atol=0.001)
    own, tokens = np.array([r["posteriors"] for r in rated]), np.array([r["tokens"] for r in rated], float)
    share = tokens / tokens.sum()
    miss = (own * share[:, None]).T - weights[:, None] * share  # rates @ miss.T is 0 on target
    rates, left, right = np.ones(len(rated)), 0.0, 0.0
    for _ in range(20_000):  # Dykstra's alternating projections, in the metric of the tokens
        start = rates + left
        plane = start - (miss / share).T @ np.linalg.lstsq(miss @ (miss / share).T, miss @ start, rcond=1e-10)[0]
        left, start = start - plane, plane + right
        rates = np.maximum(start, 0)
        right = start - rates
        if np.abs(plane - rates).max() < 1e-7:
            break
    assert np.allclose([r["rate"] for r in rated], rates, atol=0.05)


def test_equal_texts_keep_their_rate_together(spark, skewed):
    table = skewed[0].union(spark.createDataFrame([(i, "en1 en2 en3 en4", "en") for i in range(600)], skewed[0].schema))
    rated = mixing.mixing_rates(table, "text", skewed[1], {"en": 0.8, "de": 0.08, "fr": 0.07, "es": 0.05})
    common = rated.where("text = 'en1 en2 en3 en4'").select("mix.*").toPandas()
    assert 0.1 < common["rate"].iloc[0] % 1 < 0.9
    assert abs(common["copies"].mean() - common["rate"].mean()) < 0.08


def test_each_id_is_scored_once_from_the_ids_before_it():
    rng = np.random.default_rng(1)
    texts = [rng.integers(0, 50, n).astype(np.int32) for n in (40, 1, 17, 200)]
    model = lm.first_model(texts, np.bincount(np.concatenate(texts), minlength=49408))
    trainer = lm.Trainer(model)
    for text in texts:
        trainer.feed(text)
    trainer.step()
    assert trainer.total == sum(map(len, texts))
    log10 = lambda *texts: model.log10(np.concatenate(texts), np.array([len(t) for t in texts]))
    scores = log10(*texts)
    assert len(scores) == sum(map(len, texts)) and (scores < 0).all()
    changed = texts[3].copy()
    changed[100:] = 7
    assert np.allclose(log10(texts[3])[:100], log10(changed)[:100], atol=1e-5)
    assert np.allclose(scores[58:], log10(texts[3]), atol=1e-5)
    # One id by plain loops: it sees its own block of ids and the one before.
    rows = model.row[np.concatenate(([lm.START_ID] * (lm.SPAN + 1), texts[3]))]
    for at in (0, 7, 8, 100, 199):
        last = lm.SPAN + at
        seen = range(at - at % lm.SPAN, last + 1)
        near = np.array([np.exp(model.query[rows[last]] @ model.key[rows[k]] + model.bias[last - k]) for k in seen])
        hidden = sum(w * model.value[rows[k]] for w, k in zip(near / near.sum(), seen)) + model.own[rows[last]]
        logits = np.maximum(hidden, 0) @ model.out + model.level
        target = texts[3][at]
        slow = logits[model.class_of[target]] - np.log(np.exp(logits).sum()) + model.log_share[target]
        assert np.isclose(slow / np.log(10), scores[58 + at], atol=1e-4)
    # The ids of a class share its whole probability.
    shares = np.bincount(model.class_of, np.exp(model.log_share), lm.CLASSES)
    assert np.allclose(shares[shares > 0], 1)


def test_all_training_words_tell_what_ids_stand_beside(spark):
    """Against plain loops over every word, also of texts that are few among many."""
    texts = [f"common words again {n % 7}" for n in range(1500)] + ["Quixotry, zymurgic", "quixotry zymurgic!", None]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    path = subwords.tokenizer_path()
    size = subwords.encoder(path).tokenizer.get_vocab_size()
    every, last, beside = lm._id_counts(lm._word_counts(table), path, size)
    words = [np.frombuffer(subwords.encoder(path).encode(w), "<u2") for t in texts for w in (t or "").split()]
    words += [np.array([lm.END_ID])] * len(texts)
    slow = [np.zeros(size), np.zeros(size), np.zeros((size, 2 * lm.BESIDE))]
    signs = np.random.default_rng(lm.SEED).choice([-1.0, 1.0], (lm.BESIDE, size))
    for word in words:
        slow[1][word[-1]] += 1
        for at, one in enumerate(word):
            slow[0][one] += 1
            before, after = word[at - 1] if at else lm.START_ID, word[at + 1] if at + 1 < len(word) else lm.END_ID
            slow[2][one] += np.concatenate([signs[:, before], signs[:, after]])
    assert all(np.array_equal(a, b) for a, b in zip((every, last, beside), slow))


def test_gradients_equal_small_steps():
    rng = np.random.default_rng(2)
    texts = [rng.integers(0, 30, n).astype(np.int32) for n in (20, 3, 33)]
    model = lm.first_model(texts, np.bincount(np.concatenate(texts), minlength=49408))
    ids, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
    for name in ("query", "key", "value", "own", "bias", "out", "level"):
        setattr(model, name, getattr(model, name).astype(float))
    loss = lambda: -(model.log10(ids, sizes) * np.log(10) - model.log_share[ids]).mean()
    for table, slope in zip(model.tables(), lm._slopes(model, ids, sizes)):
        for at in np.argsort(-np.abs(slope).ravel())[:3]:
            place = np.unravel_index(at, table.shape)
            table[place] += 1e-4
            more = loss()
            table[place] -= 2e-4
            assert np.isclose((more - loss()) / 2e-4, slope[place], rtol=0.02, atol=1e-5)
            table[place] += 1e-4


def test_all_texts_together_have_at_most_the_probability_one(spark):
    signs = ["a", "b", "é", "É", ",", "'"]
    words = [*signs, *(a + b for a in signs for b in signs), *(a + b + c for a in signs for b in signs for c in signs)]
    texts = ["", *words, *(f"{a} {b}" for a in words[:42] for b in words[:42])]
    trained = [(n, " ".join(words[(n * k) % len(words)] for k in range(1 + n % 2)), True) for n in range(400)]
    table = spark.createDataFrame([*trained, *((1000 + n, t, False) for n, t in enumerate(texts))], "doc_id long, text string, trains boolean")
    found = lm.score_texts(table, "doc_id", "text", F.col("trains"), subwords.tokenizer_path()).where("doc_id >= 1000").collect()
    assert len(found) == len(texts)
    total = sum(10 ** r["score"] for r in found)
    assert 0.1 < total <= 1


def test_scores_count_words_of_the_training_rows(spark, odd_documents, monkeypatch):
    monkeypatch.setattr(lm, "HEAD_WORDS", 3)
    trains = F.coalesce(F.col("doc_id") != 3, F.lit(True))
    found = lm.score_texts(odd_documents, "doc_id", "text", trains, subwords.tokenizer_path()).collect()
    assert len(found) == odd_documents.count()
    counts = {}
    words = lambda t: [*(t or "").encode().lower().split(), b"\n"]
    rows = [(r["doc_id"], r["text"]) for r in odd_documents.collect()]
    for i, t in rows:
        for w in words(t) if i != 3 else ():
            counts[w] = counts.get(w, 0) + 1
    whole = sum(counts.values()) + len(counts) + 1
    for r in found:
        own = words(dict(rows)[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(w in counts for w in own))
        assert r["train_tokens"] == sum(counts.values())
        assert np.isclose(r["base_score"], sum(np.log10((counts.get(w, 0) + 1) / whole) for w in own))
        assert r["score"] < 0


def test_classifiers_take_odd_texts(spark, odd_documents):
    labelled = spark.createDataFrame(
        [(f"the cat sat here {i}", 1, "en") for i in range(20)] + [(f"DER || HUND !! {i}", 0, "de") for i in range(20)],
        "text string, label int, lang string",
    )
    text = F.col("text")
    for data in (labelled, labelled.limit(0)):
        scored = odd_documents.select(
            quality.quality_of(text, quality.fit_line_field(data, "text", "label")).alias("q"),
            toxicity.toxicity_of(text, toxicity.fit_word_net(data, "text", "label", "lang")).alias("t"),
        ).collect()
        assert len(scored) == odd_documents.count()
        assert all(0 <= r["q"] <= 1 and 0 <= r["t"] <= 1 for r in scored)
    filters = language.fit_language_filters(labelled, "text", "lang")
    named = odd_documents.select("doc_id", language.language_of(text, filters).alias("l")).select("doc_id", "l.*").collect()
    assert {r["doc_id"] for r in named if r["language"] == "und"} == {0, 1, 2, 6}


def test_languages_without_end_and_without_any(spark):
    # Made-up languages, each with letters of its own.
    alphabet = [chr(0x4E00 + n) for n in range(300)]
    texts = [(" ".join("".join(alphabet[3 * n : 3 * n + 3]) * 3 for _ in range(9)), f"l{n:02}") for n in range(80)]
    table = spark.createDataFrame(texts, "text string, lang string")
    filters = language.fit_language_filters(table, "text", "lang")
    assert filters.predict([t for t, _ in texts])[0] == [name for _, name in texts]
    assert filters.predict(["½ ² ③", "½ a"])[0][0] == "und"
    hits, size = filters.hits([texts[70][0]])
    assert hits[0][70] > 0.9 * size[0]
    nothing = language.fit_language_filters(table.where("lang IS NULL"), "text", "lang")
    assert nothing.predict(["some text", ""])[0] == ["und", "und"]


def test_copies_leave_room_for_other_texts_of_their_language(spark):
    rng = np.random.default_rng(4)
    words = lambda letters: " ".join("".join(rng.choice(list(letters), 6)) for _ in range(20))
    rows = [(words("abcdefghijklm"), "fr") for _ in range(40)] + [(words("nopqrstuvwxyz"), "de") for _ in range(40)]
    table = spark.createDataFrame(rows, "text string, lang string")
    first = table.where("lang = 'fr'").orderBy(F.xxhash64("text")).first()["text"]
    copied = table.union(spark.createDataFrame([(first, "fr")] * 700, table.schema))
    found, _ = language.fit_language_filters(copied, "text", "lang").predict([t for t, _ in rows])
    assert found == [name for _, name in rows]


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    checks = (
        (queries.toxicity_scores, labels, "predicted = toxic", 0.95),
        (queries.quality_scores, labels, "predicted = quality", 0.97),
        (queries.predicted_languages, documents.select("doc_id", "lang"), "lang_pred = lang", 0.98),
    )
    for query, truth, right, least in checks:
        held = query(spark, folder).where("held_out").join(truth, "doc_id")
        assert held.agg(F.avg(F.expr(right).cast("double"))).first()[0] >= least


def test_chat_round_trip(spark):
    # Made-up turns with control strings of this and other chat formats.
    texts = ["<|end|>", "\\", "<|", "<\\|end|>", "a\nb\\<|text|>", "", "|>", "### User: hi", "é<|turn|>x"]
    events = []
    for n, text in enumerate(texts):
        role = "assistant" if n % 2 else "us<|er"
        steps = [("open", role, None), ("delta", None, "dropped"), ("regenerate", None, None), ("delta", None, "x"), ("edit", None, text[:2]), ("delta", None, text[2:]), ("noise", None, "?")]
        events += [(1, 10 * n + k, n, kind, who, what) for k, (kind, who, what) in enumerate(steps)]
    events += [(None, 1, 0, "delta", None, "no opening"), (2, None, None, "open", "assistant", None)]
    log = spark.createDataFrame(events[::-1], "conv_id long, seq long, message long, kind string, role string, text string")
    formatted = chat.render(chat.fold_events(log))
    found = {
        r["conv_id"]: r
        for r in formatted.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("loss")).alias("learned")).collect()
    }
    assert [t["text"] for t in found[1]["turns"]] == texts
    assert [t["role"] for t in found[1]["turns"]] == ["assistant" if n % 2 else "us<|er" for n in range(len(texts))]
    assert found[1]["learned"] == "".join(texts[1::2])
    assert [t["text"] for t in found[None]["turns"]] == ["no opening"] and found[2]["learned"] == ""
    assert chat.render(chat.fold_events(log.limit(0))).count() == 0
