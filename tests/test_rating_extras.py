"""Typing errors, core levels and intervals against brute force, on small, made-up rows."""

import random

import numpy as np
import pytest

from shelfwise.operators import bootstrap, cores, typos


def edits(code, letters):
    """All texts one error away from the code."""
    out = {code[:n] + code[n + 1 :] for n in range(len(code))}
    out |= {code[:n] + x + code[n:] for n in range(len(code) + 1) for x in letters}
    out |= {code[:n] + x + code[n + 1 :] for n in range(len(code)) for x in letters}
    return out | {code[:n] + code[n + 1] + code[n] + code[n + 2 :] for n in range(len(code) - 1)}


def test_codes_meet_books_one_error_away(spark):
    draw = random.Random(1)
    code = lambda: "".join(draw.choice("ab7é") for _ in range(draw.randrange(6)))
    books, typed = {code() for _ in range(60)}, [code() for _ in range(300)] + [None]
    catalog = spark.createDataFrame([(b,) for b in [*books, *books]] + [(None,)], "isbn string")
    found = {r["typed"]: tuple(r)[1:] for r in typos.match_codes(spark.createDataFrame([(t,) for t in typed], "typed string"), catalog).collect()}
    for text in set(typed) - {None}:
        near = [text] if text in books else sorted(edits(text, "ab7é") & books)
        errors = None if not near else int(text not in books)
        assert found[text] == (errors, len(near), near[0] if len(near) == 1 else None), text


def plain_levels(rows):
    level, t, left = {}, 0, list(rows)
    while left:
        while True:
            n = {}
            for user, book in left:
                n[user] = n.get(user, 0) + 1
                n[book] = n.get(book, 0) + 1
            kept = [(u, b) for u, b in left if n[u] > 2 * t and n[b] > t]
            if len(kept) == len(left):
                break
            left = kept
        level |= {key: (t, count) for key, count in n.items()} if left else {}
        t += 1
    return level


@pytest.mark.parametrize("kind", ["random", "chain"])
def test_core_levels_equal_peeling(spark, kind):
    draw = random.Random(7)
    if kind == "random":
        rows = [(draw.randrange(12), f"b{int(draw.random() ** 2 * 20)}") for _ in range(300)]
    else:  # Removals that follow one another from one end to the other.
        rows = [(n, f"b{n + k}") for n in range(12) for k in (0, 1)] + [(0, "b0")]
    table = spark.createDataFrame([*rows, (1, None)], "user_id bigint, isbn string")
    found = {(int(r["id"]) if r["side"] == "user" else r["id"]): (r["level"], r["n_core"]) for r in cores.core_levels(table).collect()}
    assert found == plain_levels(rows)
    assert cores.core_levels(table.limit(0)).count() == 0


def test_core_levels_look_again_only_at_those_who_lost_support(spark, monkeypatch):
    # Sixteen steps along a chain, beside a block in which every level is settled at once.
    rows = [(n, f"b{n + k}") for n in range(16) for k in (0, 1)] + [(n, "c0") for n in range(1, 16)]
    rows += [(100 + n, f"c{k}") for n in range(20) for k in range(20)]
    looked, supported = [], cores._supported
    monkeypatch.setattr(cores, "_supported", lambda pairs, *rest: looked.append(pairs.count()) or supported(pairs, *rest))
    found = {(int(r["id"]) if r["side"] == "user" else r["id"]): (r["level"], r["n_core"]) for r in cores.core_levels(spark.createDataFrame(rows, "user_id bigint, isbn string")).collect()}
    assert found == plain_levels(rows)
    assert len(looked) > 16 and sum(looked) < 3 * len(rows)


def test_intervals_equal_plain_draws_and_cover_the_truth(spark):
    rng = np.random.default_rng(3)
    covered, worlds, n = 0, 12, 300
    for world in range(worlds):
        a, b = rng.normal(0, 1.0, n), rng.normal(0, 1.1, n)
        table = spark.createDataFrame([(world * n + k, float(x), float(y)) for k, (x, y) in enumerate(zip(a, b))], "id long, a double, b double")
        row = bootstrap.compare_errors(table, ["id"], ["a", "b"]).first()
        covered += row["low"] <= -0.1 <= row["high"]
        if world < 2:
            drawn = rng.integers(0, n, (20_000, n))
            low, high = np.quantile(np.sqrt((a[drawn] ** 2).mean(axis=1)) - np.sqrt((b[drawn] ** 2).mean(axis=1)), [0.025, 0.975])
            assert abs(row["low"] - low) < 0.1 * (high - low) and abs(row["high"] - high) < 0.1 * (high - low)
            assert bootstrap.compare_errors(table.repartition(5), ["id"], ["a", "b"]).first()[6:8] == row[6:8]
    assert covered >= worlds - 3
    assert tuple(bootstrap.compare_errors(table.limit(0), ["id"], ["a", "b"]).first()) == ("a", "b", 0, *[None] * 6)
