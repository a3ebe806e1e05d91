"""Words and phrases that a text repeats again and again without a break.

A run is a stretch of words with a smallest period q, so that words q apart are equal, which
no neighbouring word extends.  Every run holds a word that is smaller than all its own ends
(a Lyndon word) of length q, and that word is the longest such one from its first position,
under the order of words or the reversed order (Bannai et al., "The Runs Theorem").  So two
candidates per position are enough.  How far a candidate's period reaches to either side is a
longest common extension: the depth of the lowest common ancestor of two leaves, in the
suffix tree of the text (forwards) or of its reversal (backwards).  Ukkonen's algorithm builds
the trees; an Euler tour with a table of range minima answers each ancestor in constant time.

Trees cost some microseconds a word, so they are built only where a run can lie: all
sequences of three words inside a run occur at least three times in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import eight_bytes, joined, mixed, slices

#: Runs have at least so many words and so many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Slots (as a power of two) in which sequences of three words are counted; those that share one only cost time.
_SLOT_BITS = 22


class SuffixTree:
    """Suffix tree of a list of numbers, which it ends with a number of its own that is smaller than all others."""

    def __init__(self, symbols: list[int]):
        self.symbols = s = [*symbols, -1]
        self.children: list[dict[int, int]] = [{}]
        #: Where each node's edge starts and ends in the symbols; leaves end with the text.
        self.start, self.end = [0], [0]
        #: Suffix of each leaf; -1 for inner nodes.
        self.suffix = [-1]
        self._grow(s)

    def _node(self, start: int, end: int, suffix: int) -> int:
        self.children.append({})
        self.start.append(start)
        self.end.append(end)
        self.suffix.append(suffix)
        return len(self.start) - 1

    def _grow(self, s: list[int]) -> None:
        children, start, end, links = self.children, self.start, self.end, {}
        node, edge, length, suffix = 0, 0, 0, 0  # where the next suffix to be added branches off
        for at, symbol in enumerate(s):
            waiting = None  # inner node that still lacks its suffix link
            while suffix <= at:
                if not length:
                    edge = at
                child = children[node].get(s[edge])
                if child is None:
                    children[node][s[edge]] = self._node(at, len(s), suffix)
                    branch = node
                else:
                    whole = end[child] - start[child]
                    if length >= whole:
                        node, edge, length = child, edge + whole, length - whole
                        continue
                    middle = start[child] + length
                    if s[middle] == symbol:
                        length += 1
                        if waiting is not None:
                            links[waiting] = node
                        break
                    branch = self._node(start[child], middle, -1)
                    children[node][s[edge]] = branch
                    children[branch][s[middle]] = child
                    start[child] = middle
                    children[branch][symbol] = self._node(at, len(s), suffix)
                if waiting is not None:
                    links[waiting] = branch
                waiting = branch if branch else None
                suffix += 1
                if node:
                    node = links.get(node, 0)
                elif length:
                    length -= 1
                    edge = suffix

    def tour(self, reverse: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Depths along the Euler tour, and where each suffix's leaf comes in it.

        Leaves come in the order of their suffixes, with numbers compared backwards if
        `reverse`; a suffix that begins another one comes first either way.
        """
        depths, place, size = [], [0] * len(self.symbols), len(self.symbols)
        stack = [(0, 0)]
        while stack:
            node, depth = stack.pop()
            if node < 0:  # back at an inner node between two of its children
                depths.append(depth)
                continue
            if self.suffix[node] >= 0:
                place[self.suffix[node]] = len(depths)
                depths.append(size - self.suffix[node])
                continue
            depth += self.end[node] - self.start[node]
            order = sorted(self.children[node].items(), reverse=not reverse)
            if reverse and order[0][0] == -1:
                order.append(order.pop(0))
            for n, (_, child) in enumerate(order):  # the last one is taken off the stack first
                if n:
                    stack.append((-1, depth))
                stack.append((child, depth))
        return np.array(depths, np.int32), np.array(place)


class CommonExtensions:
    """Length of the longest common beginning of any two suffixes, in constant time."""

    def __init__(self, tree: SuffixTree):
        depths, self.place = tree.tour()
        self.minima = [depths]
        while (half := 1 << len(self.minima) - 1) * 2 <= len(depths):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For each pair of different suffixes; the suffix after the last symbol is empty."""
        a, b = self.place[i], self.place[j]
        low, high = np.minimum(a, b), np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        out = np.empty(len(a), np.int64)
        for n in np.unique(level):
            at = np.flatnonzero(level == n)
            out[at] = np.minimum(self.minima[n][low[at]], self.minima[n][high[at] - (1 << int(n))])
        return out


def _next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each position, the next one with a smaller rank."""
    out, open_ = [0] * len(ranks), []
    for at, rank in enumerate(ranks.tolist()):
        while open_ and open_[-1][0] > rank:
            out[open_.pop()[1]] = at
        open_.append((rank, at))
    return np.array(out[:-1], np.int64)


def runs_of(symbols: list[int], least: int = LEAST_WORDS, periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) of at least `least` symbols and `periods` periods, two or more, by start, then period."""
    n = len(symbols)
    if n < max(least, periods):
        return []
    tree = SuffixTree(symbols)
    ahead, behind = CommonExtensions(tree), CommonExtensions(SuffixTree(symbols[::-1]))
    found = set()
    for reverse in (False, True):
        follower = _next_smaller(tree.tour(True)[1] if reverse else ahead.place)
        i = np.arange(n)
        some = follower - i <= n // periods
        i, j = i[some], follower[some]
        period = j - i
        end = j + ahead(i, j)
        # Suffix n - i of the reversal holds the symbols before i, last one first.
        start = i - behind(n - i, n - j)
        size = end - start
        long_ = size >= np.maximum(least, periods * period)
        found.update(zip(start[long_].tolist(), size[long_].tolist(), period[long_].tolist()))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(texts: list[str]) -> Iterator[tuple[int, int, int]]:
    """Text, first word and end of each stretch where every three words occur three times or more, as they do in runs."""
    data, starts = joined(texts)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begin, end = edges[::2], edges[1::2]
    if len(begin) < LEAST_WORDS:
        return
    size = np.minimum(end - begin, 8).astype(np.uint64)
    # The first eight bytes and the length; words that look alike by these only cost time.
    head = eight_bytes(data, begin) << (np.uint64(64) - size * np.uint64(8))
    word = mixed(head ^ (end - begin).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.searchsorted(begin, starts)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    three = word[:-2] * np.uint64(3) + word[1:-1] * np.uint64(5) + word[2:] * np.uint64(7)
    some, part = np.flatnonzero(text[:-2] == text[2:]), None
    while len(some):
        # A stretch is counted apart from the others, so that it shrinks until all of it recurs in itself.
        within = text[some] if part is None else part
        slot = mixed(three[some] + within.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(64 - _SLOT_BITS)
        slot = slot.astype(np.int64)
        left = some[np.bincount(slot, minlength=1 << _SLOT_BITS)[slot] >= 3]
        broken = (np.diff(left, prepend=-9) != 1) | (text[left] != text[left - 1])
        part = np.cumsum(broken) - 1
        long_ = (np.bincount(part) >= LEAST_WORDS - 2)[part] if len(left) else np.zeros(0, bool)
        left, part = left[long_], part[long_]
        if len(left) == len(some):
            break
        some = left
    if len(some):
        at = np.flatnonzero(np.diff(part, prepend=-1))
        for a, b in zip(some[at].tolist(), some[np.append(at[1:], len(some)) - 1].tolist()):
            yield int(text[a]), int(a - first[text[a]]), int(b + 3 - first[text[a]])


def text_runs(texts: list[str]) -> dict[int, list[tuple[int, int, int]]]:
    """Runs (start, length, period) of those texts that have any, by the text's number."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    for text, first, end in _stretches(texts):
        numbers: dict[str, int] = {}
        symbols = [numbers.setdefault(w, len(numbers)) for w in WORD.findall(texts[text])[first:end]]
        if runs := [(start + first, size, period) for start, size, period in runs_of(symbols)]:
            found.setdefault(text, []).extend(runs)
    return {text: sorted(runs, key=lambda run: (run[0], run[2])) for text, runs in found.items()}


def without_repeats(text: str, runs: list[tuple[int, int, int]]) -> str:
    """The words joined by one space; of every run only the first period stays."""
    words = WORD.findall(text)
    for start, size, period in runs:
        words[start + period : start + size] = [None] * (size - period)
    return " ".join(w for w in words if w is not None) if runs else " ".join(words)


def repeated_runs(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per document: doc_id, runs (array of start, length, period; in words) and collapsed.

    Runs have at least `LEAST_WORDS` words and `LEAST_PERIODS` periods, and come by start, then
    period.  `collapsed` has the words joined by one space, without those that any run repeats.
    Words are told apart by ASCII white space.  A null or empty text has no runs and an empty
    `collapsed`; repeated rows and rows without an id are treated one by one.  A task holds one
    text at a time where texts are long, and about a kilobyte for each word of a run.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for texts in slices(batch["text"]):
                runs = text_runs(texts)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[done : done + len(texts)].astype("Int64"),
                        "runs": [[{"start": a, "length": n, "period": q} for a, n, q in runs.get(k, ())] for k in range(len(texts))],
                        "collapsed": [without_repeats(t, runs.get(k, [])) for k, t in enumerate(texts)],
                    }
                )
                done += len(texts)

    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInPandas(search, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
