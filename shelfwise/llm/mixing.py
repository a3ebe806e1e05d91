"""Mixing documents so that domains reach target shares of the tokens.

A document seldom belongs to one domain alone.  A classifier fitted on a labelled
table gives each document a probability for every domain, so a document of 1,000
tokens can count as 700 of one domain and 300 of another.  Each document then gets a
rate, how often it should appear, such that the expected tokens of each domain match
the targets, while rates stay as near to 1 as they can.

With one multiplier per domain, a document's rate is 1 plus the sum of its probabilities
times the multipliers, within bounds.  Newton steps find the multipliers: a step is one
distributed aggregation, and only its few sums reach the driver.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import joined, slices, sums, word_hashes
from shelfwise.session import cut_lineage

#: Labelled texts per domain that the classifier is fitted on.
SAMPLE_PER_DOMAIN = 500
WORD_ROWS = 2**16
OWN_SHARE = 0.95
#: How much a missed share may stay missed to spare the rates, fading, and the miss that is small enough.
PULLS, MISS = [10.0**-n for n in range(2, 9)], 1e-4
#: Most Newton steps for one pull; they end by themselves long before.
STEPS = 50


@dataclass
class DomainModel:
    """Names of the domains, each word row's log-probability in them, and how much a word's evidence counts."""

    domains: list[str]
    words: np.ndarray
    sharpness: float = 1.0

    def posteriors(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Probability of each domain for each text, and the number of words."""
        mean, size = _evidence(self.words, texts)
        odds = self.sharpness * (mean - mean.max(axis=1, keepdims=True))
        odds = np.exp(odds)
        return odds / odds.sum(axis=1, keepdims=True), size


def _evidence(words: np.ndarray, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    data, starts = joined(t.lower() for t in texts)
    own, _, begin = word_hashes(data, starts)
    size = np.diff(begin)
    return sums(words.take((own % np.uint64(WORD_ROWS)).astype(np.int32), axis=0), begin) / np.maximum(size, 1)[:, None], size


def fit_domains(labelled: DataFrame, text: str, domain: str, domains: list[str]) -> DomainModel:
    """Word frequencies of each domain from at most `SAMPLE_PER_DOMAIN` of its texts, chosen by a hash of the text.

    How sharp the probabilities are is fitted on every fourth of those texts, which the frequencies
    leave out.  There a text's own domain counts as `OWN_SHARE` of it, since most texts hold some words of
    others; without that the fit would call every text purely one domain.
    """
    rows = labelled.where(F.col(text).isNotNull()).select(F.col(text).alias("text"), F.col(domain).alias("domain"))
    samples = [
        [r["text"] for r in rows.where(F.col("domain") == d).orderBy(F.xxhash64("text"), "text").limit(SAMPLE_PER_DOMAIN).collect()]
        for d in domains
    ]
    counts = np.full((WORD_ROWS, len(domains)), 0.1)
    for n, texts in enumerate(samples):
        for part in slices([t for i, t in enumerate(texts) if i % 4]):
            own = word_hashes(*joined(t.lower() for t in part))[0] % np.uint64(WORD_ROWS)
            counts[:, n] += np.bincount(own.astype(np.int64), minlength=WORD_ROWS)
    model = DomainModel(domains, np.log(counts / counts.sum(axis=0)).astype(np.float32))
    tests = [(n, t) for n, texts in enumerate(samples) for t in texts[::4]]
    if tests:
        truth = np.array([n for n, _ in tests])
        mean = np.concatenate([_evidence(model.words, part)[0] for part in slices([t for _, t in tests])])
        mean -= mean.max(axis=1, keepdims=True)
        belongs = np.full(mean.shape, (1 - OWN_SHARE) / max(1, len(domains) - 1))
        belongs[np.arange(len(truth)), truth] = OWN_SHARE
        loss = lambda s: (np.log(np.exp(s * mean).sum(axis=1)) - s * (belongs * mean).sum(axis=1)).mean()
        model.sharpness = float(min(np.geomspace(0.5, 100, 40), key=loss))
    return model


def _rate(posteriors: Column, multipliers: np.ndarray, lowest: float, highest: float) -> Column:
    """1 plus the domains' multipliers weighted by the document's probabilities, within bounds."""
    moved = sum((posteriors[n] * F.lit(float(m)) for n, m in enumerate(multipliers)), F.lit(1.0))
    return F.greatest(F.lit(float(lowest)), F.least(F.lit(float(highest)), moved))


def _multipliers(classed: DataFrame, weights: np.ndarray, lowest: float, highest: float) -> tuple[np.ndarray, np.ndarray]:
    """The domains' multipliers for which the rated tokens have the shares `weights`, and the shares they give.

    They minimise the squared distance of the rates from 1 plus the squared miss over a pull.
    The pull fades until the miss is below `MISS`.  Where the bounds or the documents don't
    allow that, the mildest rates that come about as near as any are taken.
    """
    domains = range(len(weights))
    total = classed.agg(F.sum("mix.tokens")).first()[0]
    if not total:
        return np.zeros(len(weights)), weights
    surplus = np.eye(len(weights)) - np.outer(weights, np.ones(len(weights)))
    own = F.col("mix.posteriors")

    def sums(dual: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Value of the dual problem without its pull, rated tokens by domain, and the curvature."""
        moved = _rate(own, dual @ surplus, -np.inf, np.inf)
        rate = _rate(own, dual @ surplus, lowest, highest)
        share = F.col("mix.tokens") / F.lit(float(total))
        free = F.when(rate == moved, share).otherwise(0.0)
        row = classed.agg(
            F.sum(share * (rate * (moved - 1) - (rate - 1) * (rate - 1) / 2)),
            *(F.sum(share * rate * own[n]) for n in domains),
            *(F.sum(free * own[n] * own[m]) for n in domains for m in domains),
        ).first()
        found = np.array(row, float)
        return found[0], found[1 : 1 + len(weights)], surplus @ found[1 + len(weights) :].reshape(surplus.shape) @ surplus.T

    dual = np.zeros(len(weights))
    value, tokens, curve = sums(dual)
    tried = []
    for pull in PULLS:
        for _ in range(STEPS):
            slope = surplus @ tokens + pull * dual
            if np.abs(slope).max() <= 0.1 * MISS * tokens.sum():
                break
            step = -np.linalg.solve(curve + pull * np.eye(len(weights)), slope)
            before = value + pull * dual @ dual / 2
            while True:
                value, tokens, curve = sums(dual + step)
                after = value + pull * (dual + step) @ (dual + step) / 2
                if after <= before + 1e-4 * slope @ step + 1e-12 or np.abs(step).max() < 1e-9:
                    break
                step = step / 2
            dual = dual + step
        if not tokens.sum():
            break
        tried.append((tokens / tokens.sum(), dual))
        if np.abs(tried[-1][0] - weights).max() <= MISS:
            return dual @ surplus, tried[-1][0]
    missed = [((shares - weights) ** 2).sum() for shares, _ in tried]
    shares, dual = next(t for t, miss in zip(tried, missed) if miss <= 1.1 * min(missed))
    return dual @ surplus, shares


def _reachable(classed: DataFrame, weights: np.ndarray, lowest: float, highest: float) -> np.ndarray:
    """The multipliers for `weights`, or with a warning those for the nearest shares that the documents can have.

    Aiming at shares out of reach would drop nearly every document.  The nearest ones are found by repeating only.
    """
    found, shares = _multipliers(classed, weights, lowest, highest)
    if np.abs(shares - weights).max() > 10 * MISS:
        if lowest < 1:
            nearest = _multipliers(classed, weights, 1.0, np.inf)[1]
            found, shares = _multipliers(classed, nearest, lowest, highest)
        warnings.warn(f"Target shares {weights.round(3)} are out of reach; mixing gives {shares.round(3)}.", stacklevel=3)
    return found


def mixing_rates(
    documents: DataFrame, text: str, model: DomainModel, targets: dict[str, float], lowest: float = 0.0, highest: float = np.inf
) -> DataFrame:
    """All rows and columns of `documents` plus `mix`, a struct (posteriors, tokens, rate, copies).

    `targets` gives each domain's weight; weights are scaled to a sum of 1.  `tokens` counts
    words.  `copies` is the rate rounded up or down, by a hash of the text and the row's place in
    `documents`, so that its expectation is the rate; rows with equal texts round one by one, and
    so keep the rate together.  A null or empty text has no
    tokens, equal probabilities and the rate that those give.  `lowest=1` repeats scarce
    domains and drops nothing.  An existing column named `mix` is replaced.
    """

    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [model.posteriors(part) for part in slices(texts)]
            yield pd.DataFrame(
                {"posteriors": [p for own, _ in found for p in own.astype(float)], "tokens": [n for _, size in found for n in size]}
            )

    given = F.pandas_udf(classify, "posteriors array<double>, tokens long").asNondeterministic()
    placed = F.col("mix").withField("place", F.monotonically_increasing_id())
    classed = cut_lineage(documents.withColumn("mix", given(F.col(text))).withColumn("mix", placed))
    weights = np.array([targets[d] for d in model.domains], float)
    weights /= weights.sum()
    rate = _rate(F.col("mix.posteriors"), _reachable(classed, weights, lowest, highest), lowest, highest)
    chance = F.pmod(F.xxhash64(F.coalesce(F.col(text), F.lit("")), "mix.place"), F.lit(1_000_000)) / 1_000_000
    return classed.withColumn("mix", F.col("mix").withField("rate", rate)).withColumn(
        "mix", F.col("mix").withField("copies", F.floor(F.col("mix.rate") + chance).cast("long")).dropFields("place")
    )


def mix(documents: DataFrame, text: str, model: DomainModel, targets: dict[str, float], lowest: float = 0.0, highest: float = np.inf) -> DataFrame:
    """The documents themselves, each as often as its copies say; all columns keep their values, one named `mix` too."""
    names = [f"c{n}" for n in range(len(documents.columns))]
    rated = mixing_rates(documents.toDF(*names), names[documents.columns.index(text)], model, targets, lowest, highest)
    repeated = rated.where("mix.copies > 0").withColumn("mix", F.explode(F.sequence(F.lit(1).cast("long"), F.col("mix.copies"))))
    return repeated.select(*names).toDF(*documents.columns)
