"""Idempotent micro-batch sinks.

``foreachBatch`` hands each micro-batch its ``batch_id``.  After a failure
Spark replays the last uncommitted batch with the same id and the same
input (the source offsets are in the checkpoint).  Writing every batch to
its own ``batch_id=N`` folder with overwrite makes a replay replace its
earlier partial output, so the sink ends up exactly-once.

Two ways to read such a table back:

* ``read_appended`` - every row of every batch (append-style outputs);
* ``read_latest`` - per key, the row of the latest batch that touched it
  (update-mode aggregations emit a key's new value each time it changes).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_appended(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root).drop("batch_id")


def read_latest(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """Each key's row from the highest batch that wrote it (a partial aggregation per key)."""
    df = spark.read.parquet(root)
    values = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
