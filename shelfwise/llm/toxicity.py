"""Toxicity by a small convolutional network over words.

A word's vector is the sum of two hashed embeddings, one of the whole word and one
of its first letters, so that inflected and newly coined insults resemble those
seen in training.  Filters of several widths run over the text, each keeps its
strongest response anywhere in it, and a logistic layer weighs those.  A single
insult in a very long text therefore counts as much as in a short one.

The score is shifted so that 0.5 parts the classes best.  That threshold is found
for each language apart; the language is guessed from the text's own words, by what
training texts of each language have in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import joined, slices, word_hashes

#: Labelled texts of each class that the network is fitted on; a fifth of them calibrate the thresholds.
SAMPLE_PER_CLASS = 3000
WORD_ROWS, PREFIX_ROWS, PREFIX_BYTES = 2**16, 2**14, 4
WIDTHS, FILTERS, DIMS = (1, 2, 3), 8, 16
EPOCHS, BATCH, RATE = 5, 64, 0.05
#: A language's threshold heeds the errors in all languages as much as those in so many texts of its own rarer class.
LEAN = 60
SEED = 7_001
#: A word speaks for a language if at least this share of its texts have the word, and so many times the share of any other language's.
COMMON, DISTINCT = 0.1, 4


@dataclass
class WordNet:
    """Embeddings, filters and output weights, and each language's threshold on the logit.

    `speaks` holds the language that each word's row speaks for.  Languages count from 1; 0 is none.
    """

    words: np.ndarray
    prefixes: np.ndarray
    filters: list[np.ndarray]
    level: np.ndarray
    out: np.ndarray
    constant: float = 0.0
    thresholds: np.ndarray = field(default_factory=lambda: np.zeros(1))
    speaks: np.ndarray = field(default_factory=lambda: np.zeros(WORD_ROWS, np.int32))

    def responses(self, own: np.ndarray, first: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest response of each filter in each text (0 where none is positive), and all responses by width.

        Windows at a text's end see zeros behind it.
        """
        vectors = self.words.take(own, axis=0)
        vectors += self.prefixes.take(first, axis=0)
        size = np.diff(begin)
        best, every = [], []
        for taps in self.filters:
            found = vectors @ taps[0]
            for j in range(1, len(taps)):
                ahead = vectors[j:] @ taps[j]
                # The last j words of a text have no word j places on.
                for back in range(1, j + 1):
                    last = begin[1:][size >= back] - back
                    ahead[last[last < len(ahead)]] = 0
                found[: len(ahead)] += ahead
            every.append(found)
            best.append(_strongest(found, begin))
        return np.maximum(np.concatenate(best, axis=1) + self.level, 0), every

    def logit(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Logit of each text before its threshold, and the number of its guessed language."""
        own, first, begin = hashed(texts)
        return self.responses(own, first, begin)[0] @ self.out + self.constant, self.languages(own, begin)

    def languages(self, own: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """The language for which most words of each text speak, the first of equals; 0 if none does."""
        spoken, text = self.speaks[own], np.repeat(np.arange(len(begin) - 1), np.diff(begin))
        counts = np.bincount(text * len(self.thresholds) + spoken, minlength=(len(begin) - 1) * len(self.thresholds))
        counts = counts.reshape(len(begin) - 1, -1)
        counts[:, 0] = 0
        return counts.argmax(axis=1)

    def score(self, texts: list[str]) -> np.ndarray:
        logit, language = self.logit(texts)
        return 1 / (1 + np.exp(-np.clip(logit - self.thresholds[language], -30, 30)))


def _strongest(found: np.ndarray, begin: np.ndarray) -> np.ndarray:
    padded = np.concatenate([found, np.full((1, found.shape[1]), -np.inf, found.dtype)])
    best = np.maximum.reduceat(padded, begin[:-1], axis=0)
    best[begin[1:] == begin[:-1]] = -1e9
    return best


def common_words(texts: list[np.ndarray], languages: list[str | None]) -> tuple[np.ndarray, int]:
    """The language (from 1 on, by name) that each word row speaks for, and the number of languages."""
    names = sorted({name for name in languages if name is not None})
    shares = np.zeros((len(names), WORD_ROWS))
    for text, name in zip(texts, languages):
        if name is not None:
            shares[names.index(name), np.unique(text)] += 1 / languages.count(name)
    speaks = np.zeros(WORD_ROWS, np.int32)
    for n in range(len(names)):
        others = np.delete(shares, n, axis=0).max(axis=0, initial=0)
        speaks[(shares[n] >= COMMON) & (shares[n] >= DISTINCT * others)] = n + 1
    return speaks, len(names)


def hashed(texts: list[str]) -> tuple[np.ndarray, ...]:
    """Embedding rows of all words and their prefixes, and the number of each text's first word."""
    data, starts = joined(t.lower() for t in texts)
    own, first, begin = word_hashes(data, starts, PREFIX_BYTES)
    return (own % np.uint64(WORD_ROWS)).astype(np.int32), (first % np.uint64(PREFIX_ROWS)).astype(np.int32), begin


def fit_word_net(labelled: DataFrame, text: str, label: str, language: str | None = None) -> WordNet:
    """The network from at most `SAMPLE_PER_CLASS` toxic (1) and other (0) texts, chosen by a hash of the text.

    `language` names the column with the texts' languages; without it, or where it is null, all share one threshold.
    """
    spoken = F.lit(None).cast("string") if language is None else F.col(language)
    rows = labelled.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(label).alias("label"), spoken.alias("language"))
    texts, toxic, languages = [], [], []
    for value in (0, 1):
        some = rows.where(F.col("label") == value).orderBy(F.xxhash64("text"), "text").limit(SAMPLE_PER_CLASS).collect()
        texts += [r["text"] for r in some]
        toxic += [value] * len(some)
        languages += [r["language"] for r in some]
    return train(texts, np.array(toxic, float), languages)


def train(texts: list[str], toxic: np.ndarray, languages: list[str | None]) -> WordNet:
    """Adagrad steps on the logistic loss; both classes weigh the same."""
    rng = np.random.default_rng(SEED)
    net = WordNet(
        np.zeros((WORD_ROWS, DIMS), np.float32),
        np.zeros((PREFIX_ROWS, DIMS), np.float32),
        [(rng.standard_normal((k, DIMS, FILTERS)) * 0.3).astype(np.float32) for k in WIDTHS],
        np.full(FILTERS * len(WIDTHS), 0.1, np.float32),
        np.abs(rng.standard_normal(FILTERS * len(WIDTHS))).astype(np.float32) * np.where(np.arange(FILTERS * len(WIDTHS)) % 2, -0.3, 0.3).astype(np.float32),
    )
    if not toxic.any() or toxic.all():
        net.constant = 5.0 if len(toxic) and toxic.all() else -5.0
        return net
    order = rng.permutation(len(texts))
    held, learned = order[: len(order) // 5], order[len(order) // 5 :]
    weight = np.where(toxic > 0, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    squares = {name: 1e-6 for name in ("words", "prefixes", "level", "out", "constant", 0, 1, 2)}
    squares["words"], squares["prefixes"] = np.full(WORD_ROWS, 1e-6), np.full(PREFIX_ROWS, 1e-6)
    ready = [hashed([t])[:2] for t in texts]
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(learned), max(1, len(learned) // BATCH)):
            _step(net, [ready[i] for i in batch], toxic[batch], weight[batch], squares)
    net.speaks, known = common_words([own for own, _ in ready], languages)
    net.thresholds = np.zeros(known + 1)
    logits, language = np.zeros(len(texts)), np.zeros(len(texts), int)
    at = 0
    for part in slices(texts):
        logits[at : at + len(part)], language[at : at + len(part)] = net.logit(part)
        at += len(part)
    net.thresholds[:] = best_cuts(logits[held], toxic[held] > 0, language[held], known + 1)
    return net


def best_cuts(values: np.ndarray, high: np.ndarray, group: np.ndarray, groups: int) -> np.ndarray:
    """For each group the value that parts `high` rows from the others with the fewest errors per class; the middle of a gap.

    A group with few rows of a class leans on the errors among all rows.
    """
    if high.all() or not high.any():
        return np.zeros(groups)
    ranked = np.unique(values)
    cuts = np.concatenate([ranked[:1], (ranked[1:] + ranked[:-1]) / 2])

    def wrong(rows: np.ndarray) -> np.ndarray:
        above, below = np.sort(values[rows & high]), np.sort(values[rows & ~high])
        return np.searchsorted(above, cuts) / len(above) + 1 - np.searchsorted(below, cuts) / len(below)

    common, best = wrong(np.ones(len(values), bool)), np.zeros(groups)
    for n in range(groups):
        own = group == n
        rarer = min((own & high).sum(), (own & ~high).sum())
        best[n] = cuts[(common * LEAN + (wrong(own) * rarer if rarer else 0)).argmin()]
    return best


def _step(net: WordNet, batch: list, toxic: np.ndarray, weight: np.ndarray, squares: dict) -> None:
    begin = np.cumsum([0, *(len(own) for own, _ in batch)])
    own, first = (np.concatenate([b[k] for b in batch]) for k in (0, 1))
    best, every = net.responses(own, first, begin)
    slope = (1 / (1 + np.exp(-np.clip(best @ net.out + net.constant, -30, 30))) - toxic) * weight / len(batch)

    def update(name, value, gradient):
        squares[name] += float((gradient**2).mean())
        return value - RATE * gradient / np.sqrt(squares[name])

    d_best = slope[:, None] * net.out * (best > 0)
    net.out = update("out", net.out, slope @ best).astype(np.float32)
    net.constant = float(update("constant", net.constant, np.array(slope.sum())))
    rows, values = [], []
    for k, (taps, found) in enumerate(zip(net.filters, every)):
        d_taps = np.zeros_like(taps)
        top = _strongest(found, begin)
        for f in range(FILTERS):
            peak = _first_peaks(found[:, f], top[:, f], begin)
            g = d_best[:, k * FILTERS + f]
            for j in range(len(taps)):
                ok = (g != 0) & (peak + j < begin[1:])
                at = peak[ok] + j
                vector = net.words[own[at]] + net.prefixes[first[at]]
                d_taps[j, :, f] += g[ok] @ vector
                rows.append(at)
                values.append(g[ok][:, None] * taps[j, :, f])
        net.filters[k] = update(k, taps, d_taps).astype(np.float32)
    net.level = update("level", net.level, d_best.sum(axis=0)).astype(np.float32)
    at, gradient = np.concatenate(rows), np.concatenate(values)
    for name, table, index in (("words", net.words, own[at]), ("prefixes", net.prefixes, first[at])):
        touched, back = np.unique(index, return_inverse=True)
        total = np.zeros((len(touched), DIMS))
        np.add.at(total, back, gradient)
        squares[name][touched] += (total**2).mean(axis=1)
        table[touched] -= (RATE * total / np.sqrt(squares[name][touched])[:, None]).astype(np.float32)


def _first_peaks(values: np.ndarray, top: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """First position in each text where the values reach its maximum; its start for a text without words."""
    hits = np.flatnonzero(values == np.repeat(top, np.diff(begin)))
    at = np.searchsorted(hits, begin[:-1])
    return np.where(np.diff(begin) > 0, np.append(hits, 0)[np.minimum(at, len(hits))], begin[:-1])


def toxicity_of(text: Column, net: WordNet) -> Column:
    """Toxicity of each text from 0 to 1; null counts as empty, and an empty text gets the score of no evidence."""

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.concatenate([net.score(part) for part in slices(texts)] or [np.zeros(0)]))

    return F.pandas_udf(of, "double").asNondeterministic()(text)
