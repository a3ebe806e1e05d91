"""Documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where `docs` is what the stage before kept, and
returns a DataFrame that is written as Parquet before the next stage reads it.  All but the
last return the columns of `documents`.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import exact, mixing, packing, queries, quality, simhash, subwords
from shelfwise.session import cut_lineage


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the line field rejects."""
    field = queries.fitted_quality(spark, sf_dir)
    return docs.where(quality.quality_of(F.col("text"), field) >= 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    rows = _with_row_ids(docs)
    found = exact.exact_duplicates(rows, "id", "text")
    return _without(rows, found.where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of SimHash near-duplicates, the one with the smallest id."""
    rows = _with_row_ids(docs)
    found = simhash.simhash_groups(rows, "id", "text")
    return _without(rows, found.where("doc_id <> component_id"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of scarce languages, as often as it takes for the target shares; nothing is dropped."""
    model = queries.fitted_languages(spark, sf_dir)
    return mixing.mix(docs, "text", model, queries.LANGUAGE_TARGETS, lowest=1.0, highest=math.inf)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in training sequences of 4,096 tokens."""
    return packing.pack(docs, "doc_id", "text", subwords.tokenizer_path())


def _with_row_ids(docs: DataFrame) -> DataFrame:
    """Each row of `docs` as `row`, with its text and an `id` that orders rows by doc_id, nulls last, and tells repeated rows apart by their place in the files."""
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    try:
        placed = docs.select(row, "doc_id", "text", F.concat_ws("#", "_metadata.file_path", "_metadata.row_index").alias("place"))
    except AnalysisException:  # not read from files: store it first
        return _with_row_ids(cut_lineage(docs))
    return placed.select("row", "text", "place", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "place").alias("id"))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(dropped.select(F.col("doc_id.place").alias("place")), "place", "left_anti").select("row.*")


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("mixing to target weights", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over `documents`; the result has the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir))
    return docs
