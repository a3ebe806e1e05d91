"""Running totals over a total order that no single task ever sees whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage


def running_total(rows: DataFrame, order: list[str], weight: str, total: str) -> DataFrame:
    """`rows` with `total`: the sum of `weight` over all rows before this one in `order`.

    `order` must tell all rows apart.  Rows are dealt into ranges of the order,
    summed within each range, and shifted by the sums of the ranges before it;
    only one number per range meets in one task.
    """
    own = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranged = cut_lineage(
        rows.repartitionByRange(*order)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(total, F.coalesce(F.sum(weight).over(own), F.lit(0).cast("long")))
    )
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        ranged.groupBy("_range")
        .agg(F.sum(weight).alias("_sum"))
        .select("_range", F.coalesce(F.sum("_sum").over(before), F.lit(0).cast("long")).alias("_shift"))
    )
    # One row per range: as many as there are shuffle partitions.
    return (
        ranged.join(F.broadcast(shifts), "_range")
        .withColumn(total, F.col(total) + F.col("_shift"))
        .drop("_range", "_shift")
    )
