"""Language identification by n-gram filters that answer for all languages at once.

One Bloom filter per language would need a look-up for each.  Here the filters lie
side by side: a slot holds one bit per language, so two look-ups joined by AND give
all languages that contain an n-gram.  A text's hits are counted for each language,
the hits that a filter of that fill gives by chance are taken off, and the language
with the largest share of n-grams wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import joined, slices, sums

#: Labelled texts per language that the filters are made of.
SAMPLE_PER_LANGUAGE = 600
#: Bytes of an n-gram; white space and word ends count.
GRAM_BYTES = 4
SLOTS = 2**20
#: An n-gram belongs to a language that uses it at least once in so many n-grams,
#: and at least this share as often as the language that uses it most.
ONCE_IN = 200_000
SHARE = 0.1
#: Languages whose bits share a slot; further ones have slots of their own.
SLOT_LANGUAGES = 64


@dataclass
class LanguageFilters:
    """Names of the languages, the filters' slots (a bit for each of `SLOT_LANGUAGES` languages), and each filter's false-positive rate."""

    languages: list[str]
    slots: list[np.ndarray]
    chance: np.ndarray

    def hits(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hits of each language in each text, corrected for chance, and the number of n-grams looked up."""
        data, starts, across = _apart(texts)
        first, second = _places(data[: starts[-1] + 7])
        size = np.diff(starts) - (GRAM_BYTES - 1)
        found = np.zeros((len(texts), len(self.languages)))
        for n in range(len(self.languages)):
            group, bit = divmod(n, SLOT_LANGUAGES)
            if not bit:
                masks = self.slots[group][first] & self.slots[group][second]
                masks[across] = 0
            found[:, n] = sums((masks >> masks.dtype.type(bit)) & masks.dtype.type(1), starts)
        return np.maximum(0, found - size[:, None] * self.chance) / (1 - self.chance), size

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and its share of all hits for each text; `und` and 0 for a text without letters or if no language is known."""
        if not self.languages:
            return ["und"] * len(texts), np.zeros(len(texts))
        hits, _ = self.hits(texts)
        total = hits.sum(axis=1)
        best = hits.argmax(axis=1)
        score = np.divide(hits.max(axis=1), total, out=np.full(len(texts), 1 / max(1, len(self.languages))), where=total > 0)
        lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool)
        return [self.languages[b] if ok else "und" for b, ok in zip(best, lettered)], np.where(lettered, score, 0.0)


def _apart(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of the texts, line feeds after each, where each starts, and the places whose n-gram would reach into the next text."""
    data, starts = joined(t.lower() + "\n" * (GRAM_BYTES - 1) for t in texts)
    return data, starts, (starts[1:, None] - np.arange(1, GRAM_BYTES)).ravel()


def _places(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of the n-gram that starts at each byte."""
    grams = np.ndarray(len(data) - 7, "<u4", data, 0, (1,))
    first = (grams * np.uint32(0x9E3779B1)) >> np.uint32(12)
    second = ((grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA77)) >> np.uint32(12)
    return first, second


def fit_language_filters(labelled: DataFrame, text: str, language: str) -> LanguageFilters:
    """Filters from at most `SAMPLE_PER_LANGUAGE` different texts of each language, chosen by a hash of the text.

    Without any text that names a language there are no filters, and every text is `und`.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(text).alias("text"), F.col(language).alias("language")
    )
    texts = F.approx_count_distinct(F.xxhash64("text")).alias("texts")
    counts = rows.groupBy("language").agg(texts).collect()
    names = sorted(r["language"] for r in counts)
    used = []
    for name, count in sorted((r["language"], r["texts"]) for r in counts):
        own = rows.where(F.col("language") == name)
        # A share of the texts first, with room to spare, so that only those are compared and sorted.
        share = min(1.0, 4 * SAMPLE_PER_LANGUAGE / max(1, count))
        order = F.xxhash64("text")
        drawn = own.where(F.pmod(order, F.lit(10_000)) < int(10_000 * share) + 1).select("text").distinct()
        some = drawn.orderBy(order, "text").limit(SAMPLE_PER_LANGUAGE)
        grams, times = np.unique(
            np.concatenate([_grams(part) for part in slices([r["text"] for r in some.collect()])]), return_counts=True
        )
        used.append((grams, times / times.sum()))
    every = np.unique(np.concatenate([g for g, _ in used])) if used else np.zeros(0, np.uint32)
    rates = np.zeros((len(names), len(every)))
    for n, (grams, rate) in enumerate(used):
        rates[n, np.searchsorted(every, grams)] = rate
    belongs = (rates >= 1 / ONCE_IN) & (rates >= SHARE * rates.max(axis=0, initial=0))
    slots = []
    for n in range(len(names)):
        group, bit = divmod(n, SLOT_LANGUAGES)
        if not bit:
            more = min(SLOT_LANGUAGES, len(names) - n)
            slots.append(np.zeros(SLOTS, next(k for k in (np.uint8, np.uint16, np.uint32, np.uint64) if np.iinfo(k).bits >= more)))
        own = every[belongs[n]]
        for places in _places(np.concatenate([own.view(np.uint8).reshape(-1, 4), np.zeros((len(own), 4), np.uint8)], axis=1).ravel()):
            slots[group][places[::8]] |= slots[group].dtype.type(1 << bit)
    fill = np.array([(slots[n // SLOT_LANGUAGES] >> slots[n // SLOT_LANGUAGES].dtype.type(n % SLOT_LANGUAGES) & 1).mean() for n in range(len(names))])
    return LanguageFilters(names, slots, fill**2)


def _grams(texts: list[str]) -> np.ndarray:
    data, starts, across = _apart(texts)
    return np.delete(np.ndarray(starts[-1] - starts[0], "<u4", data, int(starts[0]), (1,)), across - starts[0])


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """Struct (language, score) for each text: the best language and its share of all hits, or `und` and 0 without letters or languages."""

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [filters.predict(part) for part in slices(texts)]
            yield pd.DataFrame(
                {"language": [x for names, _ in found for x in names], "score": [x for _, scores in found for x in scores]}
            )

    return F.pandas_udf(of, "language string, score double").asNondeterministic()(text)
