"""Deduplication operators against brute force on small, made-up rows."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import embeddings, exact, simhash
from shelfwise.llm.components import connected_components


def groups(nodes, pairs):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    nodes = {n for a, b in pairs if a != b and None not in (a, b) for n in (a, b)}
    assert found == groups(nodes, [p for p in pairs if None not in p])
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_tree_search_gives_the_groups_of_all_close_pairs(monkeypatch):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(1500)}
    for base in list(prints)[:200]:
        near = base
        for _ in range(3):
            for bit in rng.sample(range(64), rng.randint(1, 5)):
                near ^= 1 << bit
            prints.add(near)
    own = np.array(sorted(prints), np.uint64)
    close = np.bitwise_count(own[:, None] ^ own[None]) <= 4
    expected = groups(range(len(own)), zip(*np.nonzero(np.triu(close, 1))))
    monkeypatch.setattr(simhash, "LEAF_ROWS", 16)
    place = {p: n for n, p in enumerate(own.tolist())}
    pairs = []
    for mask in simhash.band_masks(3):
        tree = simhash.fit_tree(own[::7], mask, 3)
        row, leaf, home = simhash.shards(own, tree, mask, 1)
        assert sorted(row[home]) == list(range(len(own)))
        for one in np.unique(leaf):
            at = leaf == one
            a, b = simhash.link_shard(own[row[at & home]], own[row[at & ~home]], mask, 1, 4)
            pairs += [(place[x], place[y]) for x, y in zip(a.tolist(), b.tolist())]
    assert groups(range(len(own)), pairs) == expected


def test_simhash_of_odd_documents(spark):
    long = " ".join(f"word{i % 977}" for i in range(60_000))
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "ONE  two"), (6, long), (7, long + " end"), (7, long), (None, "one two"), (None, "alone here")]
    table = spark.createDataFrame([(i, t, "x", -1) for i, t in rows], "doc_id long, text string, fingerprint string, component_id int")
    found = simhash.simhash_groups(table, "doc_id", "text").collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found if r["doc_id"]}
    assert [by_id[i]["component_id"] for i in range(1, 8)] == [1, 1, 1, 4, 4, 6, 6]
    assert by_id[1]["fingerprint"] == 0
    assert sorted(str(r["component_id"]) for r in found if r["doc_id"] is None) == ["4", "None"]
    assert simhash.simhash_groups(table.limit(0), "doc_id", "text").count() == 0


def test_exact_duplicates_also_when_hashes_collide(spark):
    rows = [(1, "a b"), (2, "ab\t"), (3, "a  b"), (4, None), (5, " "), (6, "b"), (7, "c"), (7, "c"), (None, "c    "), (8, "x y"), (9, "xy")]
    table = spark.createDataFrame([(i, t, "?") for i, t in rows], "doc_id long, text string, kept string")

    def plain(t):
        return re.sub(r"[\x20\x09-\x0d]", "", t or "")

    for content_hash in (F.md5, lambda text: F.substring(F.md5(text), 1, 0), lambda text: F.lit("00")):
        found = exact.exact_duplicates(table, "doc_id", "text", content_hash).collect()
        assert len(found) == len(rows)
        got = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"], r["text_sha256"]) for r in found)
        want = []
        for i, t in rows:
            same = [(j is None, -len(u or ""), j) for j, u in rows if plain(u) == plain(t)]
            best = min(same, key=lambda s: (s[0], s[1], s[2] or 0))
            own = (i is None, -len(t or ""), i)
            want.append((i or 0, best[2], len(same), own == best, hashlib.sha256(plain(t).encode()).hexdigest()))
        assert got == sorted(want)
    assert exact.exact_duplicates(table.limit(0), "doc_id", "text").count() == 0


@pytest.mark.parametrize("pass_pairs", [2048, 40])
def test_pairs_are_found_where_a_label_lies_close_together(spark, monkeypatch, pass_pairs):
    monkeypatch.setattr(embeddings, "WINDOW", 8)
    monkeypatch.setattr(embeddings, "PASS_PAIRS", pass_pairs, raising=False)
    rng = np.random.default_rng(8)
    unit = lambda v: v / np.linalg.norm(v, axis=-1, keepdims=True)
    # Vectors with a mutual cosine of about 0.9, and for each of them one partner at 0.982.
    own = unit(3 * unit(rng.standard_normal(64)) + unit(rng.standard_normal((3000, 64))))
    away = rng.standard_normal(own.shape)
    away = unit(away - (away * own).sum(axis=1, keepdims=True) * own)
    both = np.concatenate([own, 0.982 * own + np.sqrt(1 - 0.982**2) * away])
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(both.tolist())], "vec_id long, vector array<double>, label int")
    found = {r["vec_id"]: r["component_id"] for r in embeddings.embedding_groups(table, "vec_id", "vector", "label").collect()}
    assert np.mean([found[i] == found[i + 3000] for i in range(3000)]) >= 0.998


def test_embedding_groups_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "WINDOW", 16)
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", 64)
    monkeypatch.setattr(embeddings, "COUNT_ROWS", 40)
    rng = np.random.default_rng(3)
    rows = [(i, (rng.standard_normal(16)).tolist(), i % 3) for i in range(300)]
    centre = rng.standard_normal(16)
    rows += [(1000 + i, (centre + 0.05 * rng.standard_normal(16)).tolist(), 1) for i in range(120)]
    rows += [(2000 + i, rows[5][1], 2) for i in range(30)] + [(2100, [2 * x for x in rows[5][1]], 2), (2101, rows[5][1], None)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] * 16, [1e-30] * 16, [1e30] * 16]
    rows += [(3000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>, label int").withColumn("root", F.lit(1))
    found = {r["vec_id"]: r for r in embeddings.embedding_groups(table, "vec_id", "vector", "label").collect()}
    assert len(found) == len(rows)
    good = [r for r in rows if r[2] is not None and r[0] not in range(3000, 3006)]
    units = np.array([r[1] for r in good], np.float32).astype(float)
    units /= np.linalg.norm(units, axis=1)[:, None]
    label = np.array([r[2] for r in good])
    close = (units @ units.T >= 0.98) & (label[:, None] == label[None])
    np.fill_diagonal(close, False)
    ids = [r[0] for r in good]
    roots = groups(ids, [(ids[i], ids[j]) for i, j in zip(*np.nonzero(np.triu(close)))])
    links = dict(zip(ids, close.sum(axis=1).tolist()))
    exact_rows = sum(found[i]["n_links"] == links[i] and found[i]["component_id"] == roots[i] for i in ids)
    assert exact_rows >= 0.99 * len(ids)
    assert all(found[i]["n_links"] <= links[i] for i in ids)
    for i in (2101, *range(3000, 3006)):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    assert embeddings.embedding_groups(table.limit(0), "vec_id", "vector", "label").count() == 0
