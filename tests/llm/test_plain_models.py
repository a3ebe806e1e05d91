"""Fingerprints, digests and the classifiers' arithmetic against plain loops."""

import hashlib
import itertools
import re

import numpy as np
import pytest
import xxhash

from shelfwise.llm import chat, language, quality, queries, simhash, toxicity


def plain_fingerprint(text, k):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints():
    rng = np.random.default_rng(1)
    texts = [None, "", " \n", "One", "ÀB c\x1cd e f", "a b c d", "a a a a a a", "x\x00y z\x0bw É é"]
    texts += [" ".join(rng.choice(["a", "B", "ß", "dé", "　"], n)) for n in range(1, 60)]
    for k in (1, 4, 5):
        assert [simhash.fingerprint(t, k) for t in texts] == [plain_fingerprint(t, k) for t in texts]
    # More shingles than a 16-bit lane counts.
    assert simhash.fingerprint("a b c d e " * 14_000) == plain_fingerprint("a b c d e " * 14_000, 4)


@pytest.mark.parametrize("seed", range(3))
def test_filters_keep_their_strongest_response(seed):
    rng = np.random.default_rng(seed)
    net = toxicity.WordNet(
        rng.standard_normal((toxicity.WORD_ROWS, toxicity.DIMS)).astype(np.float32),
        rng.standard_normal((toxicity.PREFIX_ROWS, toxicity.DIMS)).astype(np.float32),
        [rng.standard_normal((k, toxicity.DIMS, toxicity.FILTERS)).astype(np.float32) for k in toxicity.WIDTHS],
        rng.standard_normal(toxicity.FILTERS * len(toxicity.WIDTHS)).astype(np.float32),
        rng.standard_normal(toxicity.FILTERS * len(toxicity.WIDTHS)).astype(np.float32),
        0.3,
    )
    texts = ["", "one", "two words", "three more words", "", " ".join(f"w{n}" for n in range(40)), "!!", "end"]
    for text, logit in zip(texts, net.logit(texts)[0]):
        own, first, _ = toxicity.hashed([text])
        vectors = [net.words[a] + net.prefixes[b] for a, b in zip(own, first)]
        best = []
        for taps in net.filters:
            for f in range(toxicity.FILTERS):
                sums = [sum(vectors[i + j] @ taps[j, :, f] for j in range(len(taps)) if i + j < len(vectors)) for i in range(len(vectors))]
                best.append(max(sums, default=-np.inf))
        assert np.isclose(logit, np.maximum(np.array(best) + net.level, 0) @ net.out + 0.3, rtol=1e-3, atol=1e-3)


def test_languages_are_told_by_their_common_words():
    # Made-up languages that share the word "all".
    rng = np.random.default_rng(5)
    texts, names = [], []
    for name, words in (("x", ["uno", "due", "all"]), ("y", ["ett", "tva", "all"])):
        texts += [" ".join([*rng.permutation(words), f"{name}{n}"]) for n in range(50)]
        names += [name] * 50
    texts, names = [*texts, "ett tva uno due"], [*names, None]
    net = toxicity.train(texts, np.arange(101) % 2.0, names)
    assert net.logit(["due x", "tva", "all", "", "uno ett ett"])[1].tolist() == [1, 2, 0, 0, 2]
    assert len(toxicity.train(texts, np.arange(101) % 2.0, [None] * 101).thresholds) == 1


def test_line_marginals_sum_over_all_labellings():
    rng = np.random.default_rng(2)
    sizes = [3, 1, 5, 0, 2]
    first = np.concatenate(([0], np.cumsum(sizes)))
    bad, switch = rng.standard_normal(first[-1]) * 2, rng.standard_normal((2, 2))
    single, pairs = quality.marginals(bad, switch, first)
    expected, expected_pairs = [], []
    for a, b in zip(first, first[1:]):
        every = list(itertools.product((0, 1), repeat=b - a))
        weight = np.array([np.exp(sum(bad[a + n] * y for n, y in enumerate(ys)) + sum(switch[p, q] for p, q in zip(ys, ys[1:]))) for ys in every])
        weight /= weight.sum()
        expected += [sum(w for w, ys in zip(weight, every) if ys[n]) for n in range(b - a)]
        expected_pairs += [[[sum(w for w, ys in zip(weight, every) if ys[n - 1 : n + 1] == (p, q)) for q in (0, 1)] for p in (0, 1)] for n in range(1, b - a)]
    assert np.allclose(single, expected) and np.allclose(pairs, expected_pairs)


def test_filters_hold_the_grams_of_their_languages(spark):
    rows = [("the cat sat on the mat", "en"), ("der hund und die katze", "de"), ("le chat est sur la table", "fr")]
    filters = language.fit_language_filters(spark.createDataFrame(rows, "text string, lang string"), "text", "lang")
    assert filters.languages == ["de", "en", "fr"]

    def grams(text):
        data = text.lower().encode() + b"\n" * 4
        return [data[n : n + 4] for n in range(len(data) - 3)]

    known = {name: set(grams(text)) for text, name in rows}
    texts = ["the hund est la table", "", "zzzz", "Der Chat"]
    found, size = filters.hits(texts)
    for text, own, total in zip(texts, found, size):
        assert total == len(grams(text))
        expected = np.array([sum(g in known[name] for g in grams(text)) for name in filters.languages])
        assert np.allclose(own, np.maximum(0, expected - total * filters.chance) / (1 - filters.chance))


def test_digests_of_conversations(spark):
    # Made-up turns; the first holds control strings of this and another format.
    turns = {1: [("user", "<|end|>\\### User: é"), ("assistant", "a\n<|text|>"), ("assistant", ""), ("assistant", "b")], 2: [("user", "")]}
    events = [
        (conv, 2 * n + k, n, kind, role if kind == "open" else None, text if kind == "delta" else None)
        for conv, said in turns.items() for n, (role, text) in enumerate(said) for k, kind in enumerate(("open", "delta"))
    ]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, kind string, role string, text string")
    formatted = {r["conv_id"]: len(r["formatted"]) for r in chat.render(chat.fold_events(log)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = {r["conv_id"]: tuple(r)[1:] for r in queries.chat_digests(log).collect()}
    for conv, said in turns.items():
        learned = "".join(text for role, text in said if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in said)
        assert found[conv] == (len(said), sha(whole), len(learned), sha(learned), formatted[conv])


def test_thresholds_lean_on_all_languages_where_texts_are_few():
    # Both groups are parted at 0 by most texts, but group 1 by its own at 4.
    values = np.concatenate([np.linspace(-5, -1, 500), np.linspace(1, 5, 500), np.linspace(1, 3, 200), np.linspace(5, 7, 200), [3.0, 6.0]])
    high = np.repeat([False, True, False, True, False, True], [500, 500, 200, 200, 1, 1])
    group = np.repeat([0, 1, 2], [1000, 400, 2])
    own = toxicity.best_cuts(values, high, group, 4)
    assert -1 < own[0] < 1.1 and 3 < own[1] < 5
    assert own[2] == own[3]
