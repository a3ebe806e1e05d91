"""Storing the curated ratings as CSV or Parquet, and reading them back.

CSV is UTF-8, ',' separated, one header line per part file, no index
column, quotes doubled inside quoted fields.  Nulls are written as an empty
unquoted field and empty strings as ``""``.  Reading takes ``""`` for an empty
string only when the null marker is something else, so it gets one that no
title holds; leading and trailing white space is kept, and ``multiLine`` reading
keeps line breaks inside quoted titles.  The schema is explicit on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CURATED_SCHEMA = "user_id bigint, isbn string, book_rating int, book_title string"

#: A control character: stands for null while reading, and no title consists of it.
NO_TITLE = "\x1a"

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_curated(df: DataFrame, path: str, fmt: str = "csv") -> dict[str, int]:
    """Write (overwriting) and return the row and column count observed during the write."""
    obs = Observation("curated_shape")
    observed = df.select("user_id", "isbn", "book_rating", "book_title").observe(
        obs, F.count(F.lit(1)).alias("n_rows")
    )
    writer = observed.write.mode("overwrite")
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return {"n_rows": int(obs.get["n_rows"]), "n_columns": len(df.columns)}


def read_curated(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    if fmt == "csv":
        reader = spark.read.schema(CURATED_SCHEMA).options(**CSV_OPTIONS).option("multiLine", "true")
        return reader.option("nullValue", NO_TITLE).option("emptyValue", "").csv(path)
    if fmt == "parquet":
        return spark.read.schema(CURATED_SCHEMA).parquet(path)
    raise ValueError(f"unknown format {fmt!r}")
