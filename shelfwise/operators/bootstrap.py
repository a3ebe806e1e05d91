"""Is one model really better than another, or was it luck with the test rows?

The test rows are drawn anew many times, and the errors of all models computed on each draw.
Drawing with replacement from rows that lie on many machines is done row by row: how often a row
occurs in a draw is a Poisson number made from a hash of the row and the draw's number.  So no
row needs to know of the others, a lost task draws the same again, and all models see the same
rows.  Tasks return a few sums per draw, whatever the number of rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 2000
#: Squared errors are added as whole numbers of this size, whose sum doesn't depend on their order.
UNIT = 1e-6
#: Chances that a Poisson number with mean 1 is at most 0, 1, 2 and so on.
_AT_MOST = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 16)]))


def occurrences(rows: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """How often each row (a hash) occurs in each draw."""
    x = rows.astype(np.uint64)[:, None] + draws.astype(np.uint64)[None] * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_AT_MOST, (x >> np.uint64(11)) * 2.0**-53, side="right")


def compare_errors(errors: DataFrame, key: list[str], models: list[str], draws: int = DRAWS) -> DataFrame:
    """One row per pair of models: model_a, model_b, n, rmse_a, rmse_b, difference, low, high, better.

    `errors` has the columns `key`, which tell rows apart, and each model's error.  `low` and
    `high` hold the middle 95 % of the difference over all draws, and `better` names the model
    with the smaller error if 0 lies outside.  Without rows, or where an error is null, the
    figures are null.
    """

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((draws, len(models) + 1), np.int64)
        for batch in batches:
            squares = np.rint(batch[models].to_numpy(float) ** 2 / UNIT).astype(np.int64)
            parts = np.column_stack([np.ones(len(batch), np.int64), squares])
            for start in range(0, len(batch), 1000):
                some = slice(start, start + 1000)
                sums += occurrences(batch["row"].to_numpy()[some], np.arange(draws)).T @ parts[some]
        yield pd.DataFrame(sums, columns=["n", *models]).assign(draw=np.arange(draws))

    known = errors.dropna(subset=models).select(F.xxhash64(*key).alias("row"), *(F.col(m).cast("double").alias(m) for m in models))
    kinds = ", ".join(f"`{c}` long" for c in ("n", *models, "draw"))
    drawn = known.mapInPandas(draw, kinds).groupBy("draw").agg(*(F.sum(c).alias(c) for c in ("n", *models))).where("n > 0")
    pairs = list(itertools.combinations(models, 2))
    rmse = lambda m: F.sqrt(F.col(m) * UNIT / F.col("n"))
    bounds = drawn.agg(*(F.percentile(rmse(a) - rmse(b), F.array(F.lit(0.025), F.lit(0.975))).alias(f"{a}-{b}") for a, b in pairs))
    whole = errors.agg(F.count("*").alias("n"), *(F.sqrt(F.avg(F.col(m) ** 2)).alias(m) for m in models))
    rows = [
        F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), F.col(a).alias("rmse_a"), F.col(b).alias("rmse_b"), F.col(f"`{a}-{b}`").alias("bounds"))
        for a, b in pairs
    ]
    # Both sides have one row.
    found = whole.crossJoin(bounds).select("n", F.explode(F.array(*rows)).alias("r")).select("r.*", "n")
    low, high, difference = F.col("bounds")[0], F.col("bounds")[1], F.col("rmse_a") - F.col("rmse_b")
    better = F.when(high < 0, F.col("model_a")).when(low > 0, F.col("model_b"))
    return found.select("model_a", "model_b", "n", "rmse_a", "rmse_b", difference.alias("difference"), low.alias("low"), high.alias("high"), better.alias("better"))
