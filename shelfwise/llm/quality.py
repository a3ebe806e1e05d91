"""Text quality by a linear-chain conditional random field over lines.

Junk comes in runs of lines: a shouted paragraph, a menu, a table of symbols.  The
field labels every line good or bad from its own features and those of the lines
next to it, and neighbouring labels support each other.  A document's quality is
the mean probability of a good line, weighted by the lines' lengths.

Reviews exist for documents only.  Training therefore starts with every line of a
bad document as bad, and then repeatedly keeps that label only for the lines which
the field itself finds suspicious, always the worst line among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import eight_bytes, joined, slices, sums

#: Reviewed documents of each class that the field is fitted on.
SAMPLE_PER_CLASS = 1500
ROUNDS, STEPS, RATE, PENALTY = 3, 120, 0.1, 1e-3

#: Kinds of bytes that a line's features count: capitals, digits, spaces, full stops and commas, other punctuation.
#: After the lead byte of Latin-1 letters, 0x80-0x9E are capitals.
_KINDS = np.zeros((5, 256), bool)
_KINDS[0, 65:91] = _KINDS[0, 0x80:0x9F] = True
_KINDS[1, 48:58] = True
_KINDS[2, [9, 11, 12, 13, 32]] = True
_KINDS[3, [ord(c) for c in ".,"]] = True
_KINDS[4, 33:127] = True
_KINDS[4] &= ~(_KINDS[0] | _KINDS[1] | _KINDS[3])
_KINDS[4, 97:123] = False


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, length of every line, and the first line of each text.

    Features: shares of the kinds of bytes, share of words that repeat the word before,
    words per space-separated length, log length, whether the line repeats the one
    before; then the same for the line before and the line after, and a constant.
    """
    data, texts_at = joined(texts)
    data = data[: texts_at[-1] + 16]
    breaks = np.flatnonzero(data == 10)
    breaks = breaks[(breaks >= texts_at[0]) & (breaks < texts_at[-1])]
    lines_at = np.concatenate(([texts_at[0]], breaks + 1))
    first = np.searchsorted(lines_at, texts_at)
    size = np.diff(lines_at) - 1
    shares = [sums(kind[data[lines_at[0] : lines_at[-1]]], lines_at - lines_at[0]) / np.maximum(size, 1) for kind in _KINDS]
    gap = (data == 32) | (data == 10)
    words = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
    ends = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    length = ends - words
    keep = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)[np.minimum(length, 8)]
    head = (eight_bytes(data, words) & keep) + length.astype(np.uint64)
    again = np.concatenate(([False], head[1:] == head[:-1]))
    words_at = np.searchsorted(words, lines_at)
    count = np.diff(words_at)
    repeats = sums(again, words_at) / np.maximum(count, 1)
    own = np.stack([*shares, repeats, count / np.maximum(size, 1) * 5, np.log1p(size) / 8, size == 0], axis=1)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    filled = first[:-1][np.diff(first) > 0]
    before[filled] = 0
    after[first[1:][np.diff(first) > 0] - 1] = 0
    return np.column_stack([own, before, after, np.ones(len(own))]), size, first


def marginals(bad: np.ndarray, switch: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all texts at once, one line of each per step.

    `bad` holds each line's log-odds for a bad label, `switch` the log-weights of label
    pairs.  Gives P(bad) of each line, and for each line but a text's first the
    probabilities of its label pair with the line before.
    """
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, size = first[:-1][order], size[order]
    steps = int(size.max(initial=0))
    active = [int(np.searchsorted(-size, -s, side="left")) for s in range(steps)]
    odds = np.clip(bad, -30, 30)
    emit = np.column_stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))])
    move = np.exp(switch)
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    for s in range(steps):
        at = start[: active[s]] + s
        f = emit[at] * (forward[at - 1] @ move if s else 0.5)
        forward[at] = f / f.sum(axis=1, keepdims=True)
    for s in range(steps - 2, -1, -1):
        at = start[: active[s + 1]] + s
        b = (emit[at + 1] * backward[at + 1]) @ move.T
        backward[at] = b / b.sum(axis=1, keepdims=True)
    single = forward * backward
    single /= single.sum(axis=1, keepdims=True)
    later = np.ones(len(bad), bool)
    later[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(later)
    pairs = forward[at - 1][:, :, None] * move * (emit[at] * backward[at])[:, None]
    return single[:, 1], pairs / pairs.sum(axis=(1, 2), keepdims=True)


@dataclass
class LineField:
    """Weights of the line features, of label pairs, and the calibration of a document's mean."""

    weights: np.ndarray
    switch: np.ndarray
    slope: float = 1.0
    centre: float = 0.5

    def good_share(self, texts: list[str]) -> np.ndarray:
        """Length-weighted mean probability of a good line; empty texts have none."""
        features, size, first = line_features(texts)
        bad, _ = marginals(features @ self.weights, self.switch, first)
        weight = sums(size.astype(float), first)
        return np.divide(sums((1 - bad) * size, first), weight, out=np.zeros(len(texts)), where=weight > 0)

    def score(self, texts: list[str]) -> np.ndarray:
        """Quality from 0 to 1; at 0.5 good and bad are as likely."""
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.good_share(texts) - self.centre), -30, 30)))


def _fit_field(features: np.ndarray, first: np.ndarray, labels: np.ndarray, start: LineField, weight: np.ndarray) -> LineField:
    """Maximum likelihood by Adam steps: observed feature sums less those the field expects."""
    later = np.ones(len(labels), bool)
    later[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(later)
    seen = np.zeros((len(at), 2, 2))
    seen[np.arange(len(at)), labels[at - 1].astype(int), labels[at].astype(int)] = 1
    x = np.concatenate([start.weights, start.switch.ravel()])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, STEPS + 1):
        bad, pairs = marginals(features @ x[:-4], x[-4:].reshape(2, 2), first)
        slope = np.concatenate(
            [((labels - bad) * weight) @ features, ((seen - pairs) * weight[at, None, None]).sum(axis=0).ravel()]
        ) / weight.sum() - PENALTY * x
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x = x + RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(x[:-4], x[-4:].reshape(2, 2))


def fit_line_field(labelled: DataFrame, text: str, label: str) -> LineField:
    """The field from at most `SAMPLE_PER_CLASS` good (1) and bad (0) texts, chosen by a hash of the text."""
    rows = labelled.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(label).alias("label"))
    texts, good = [], []
    for value in (0, 1):
        some = rows.where(F.col("label") == value).orderBy(F.xxhash64("text"), "text").limit(SAMPLE_PER_CLASS).collect()
        texts += [r["text"] for r in some]
        good += [value] * len(some)
    good = np.array(good, bool)
    if not texts:
        return LineField(np.zeros(28), np.zeros((2, 2)))
    features, size, first = line_features(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    # Each document weighs the same, and so does each class.
    weight = size / np.maximum(sums(size, first), 1)[text_of] / np.maximum(np.bincount(good, minlength=2), 1)[good.astype(int)][text_of]
    labels = ~good[text_of]
    field = LineField(np.zeros(features.shape[1]), np.zeros((2, 2)))
    for _ in range(ROUNDS):
        field = _fit_field(features, first, labels, field, weight)
        bad, _ = marginals(features @ field.weights, field.switch, first)
        worst = np.zeros(len(texts))
        np.maximum.at(worst, text_of, bad)
        labels = ~good[text_of] & ((bad > 0.5) | (bad >= worst[text_of]))
    share = field.good_share(texts)
    field.slope, field.centre = _calibrated(share, good)
    return field


def _calibrated(share: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and centre of a logistic curve through the classes' shares; the centre parts them with the fewest errors."""
    if good.all() or not good.any():
        return 10.0, 0.5
    cuts = np.unique(np.quantile(share, np.linspace(0, 1, 401)))
    cuts = (cuts[1:] + cuts[:-1]) / 2 if len(cuts) > 1 else cuts
    wrong = np.array([(share[good] < c).mean() + (share[~good] >= c).mean() for c in cuts])
    best = np.flatnonzero(wrong == wrong.min())
    return 10.0, float(cuts[best[len(best) // 2]])


def quality_of(text: Column, field: LineField) -> Column:
    """Quality score of each text from 0 to 1; a null text counts as empty, and an empty one scores low."""

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([field.score(part) for part in slices(texts)] or [np.zeros(0)]))

    return F.pandas_udf(of, "double").asNondeterministic()(text)
