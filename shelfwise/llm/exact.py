"""Exact duplicates by content hash, with the bytes checked.

Documents are grouped by a 128-bit hash of their normalised text.  Whether a
hash stands for one text is checked on the bytes: the smallest and the largest
text under a hash must be equal.  Texts under a hash where they are not are told
apart by the text itself, so a collision never merges different documents.
All steps are built-in DataFrame functions, and groups shrink to one row per
task before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import cut_lineage

#: The ASCII white space that texts may differ in: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; empty for null."""
    out = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def exact_duplicates(
    documents: DataFrame, doc_id: str, text: str, content_hash: Callable[[Column], Column] = F.md5
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they are identical without ASCII white space; null counts
    as empty.  Of equal texts the row with the most characters stays, then the one
    with the smallest id.  `kept` marks that row; where an id occurs in several rows,
    all of them that tie are marked.  A row without an id can stay only in a group
    where no row has one.
    """
    texts = documents.select(
        F.col(doc_id).alias("doc_id"),
        F.length(F.coalesce(F.col(text), F.lit(""))).alias("chars"),
        without_white_space(F.col(text)).alias("plain"),
    ).withColumn("hash", F.unhex(content_hash(F.col("plain"))))
    collided = cut_lineage(
        texts.groupBy("hash").agg(F.min("plain").alias("low"), F.max("plain").alias("high")).where("low != high").select("hash")
    ).withColumn("shared", F.lit(True))
    marked = cut_lineage(
        texts.join(collided, "hash", "left").select(
            "doc_id",
            "chars",
            "hash",
            F.when(F.col("shared"), F.col("plain")).otherwise("").alias("told_by"),
            F.sha2("plain", 256).alias("text_sha256"),
        )
    )
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), (-F.col("chars")).alias("shorter"), F.col("doc_id").alias("id"))
    groups = marked.groupBy("hash", "told_by").agg(F.count("*").alias("group_size"), F.min(rank).alias("best"))
    return marked.join(groups, ["hash", "told_by"]).select(
        "doc_id", F.col("best.id").alias("keep_id"), "group_size", rank.eqNullSafe(F.col("best")).alias("kept"), "text_sha256"
    )
