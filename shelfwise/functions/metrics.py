"""Error metrics over prediction frames (rating, estimate)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def squared_error() -> Column:
    return F.pow(F.col("rating") - F.col("estimate"), 2)


def rmse() -> Column:
    return F.sqrt(F.avg(squared_error()))


def mae() -> Column:
    return F.avg(F.abs(F.col("rating") - F.col("estimate")))


def error_metrics(predictions: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """n, rmse and mae (optionally per group), fallback rows included."""
    aggs = [F.count(F.lit(1)).alias("n"), rmse().alias("rmse"), mae().alias("mae")]
    if by:
        return predictions.groupBy(*by).agg(*aggs)
    return predictions.agg(*aggs)


def clip(c: Column, lo: float = 1.0, hi: float = 10.0) -> Column:
    """The estimate within the rating scale; null, without any ratings to learn from, stays null."""
    return F.when(c.isNotNull(), F.least(F.lit(hi), F.greatest(F.lit(lo), c)))
