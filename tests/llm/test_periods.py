"""Runs of repeated words against a search that tries every period at every place, on small, made-up texts."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import periods, queries


def plain_runs(words, least, times):
    """Every (start, length, period) by definition."""
    found = {}
    for q in range(1, len(words) // times + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, times * q) and (start, end) not in found:
                found[start, end] = q  # periods ascend, so the first one is the smallest
            start = max(start + 1, end - q + 1)
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(2, 4))
def test_runs_equal_the_plain_search(symbols, times):
    assert periods.runs_of(symbols, 2, times) == plain_runs(symbols, 2, times)


def test_texts_with_loops_among_others(spark):
    draw = random.Random(5)
    rows = [(None, "no id no id no id no id"), (1, None), (2, ""), (2, ""), (3, " \t\n "), (4, "ha " * 50_000), (5, "a b é a b é a b é a b é x")]
    for n in range(200):
        words = [draw.choice("abcdefgh" * 3 + "xyz") * 9 for _ in range(draw.randrange(400))]
        at, size = draw.randrange(len(words) + 1), draw.randrange(1, 30)
        rows.append((100 + n, " ".join(words[:at] + words[at : at + size] * draw.randrange(1, 7) + words[at:])))
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    found = periods.repeated_runs(table, "doc_id", "text").collect()
    assert len(found) == len(rows)
    for row, (doc, text) in zip(found, rows):
        words = periods.WORD.findall(text or "")
        runs = [(0, 50_000, 1)] if doc == 4 else plain_runs(words, 6, 4)
        gone = {n for a, size, q in runs for n in range(a + q, a + size)}
        assert row["doc_id"] == doc and [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for n, w in enumerate(words) if n not in gone)
    assert periods.repeated_runs(table.limit(0), "doc_id", "text").count() == 0
    digests = {r["doc_id"]: r for r in queries.run_digests(table).collect()}
    assert digests[4][1:6] == (1, 0, 50_000, 1, 50_000_000)
    assert digests[1][1:6] == (0, None, None, None, None)
