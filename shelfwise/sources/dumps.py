"""ZIP dumps of the rating service: unpacking, parsing and the ingest job.

A dump archive holds ``book-ratings.csv``, ``books.csv``, ``users.csv`` and
a notes file.  Members are ISO-8859-1, ';'-separated, quoted, one header.

Plain files are read by byte range, so one large file keeps a whole cluster busy.

Unpacking is the only Python step: a ZIP cannot be split, so each archive
is expanded by one ``mapInPandas`` task into (path, member, line_no, line)
rows, yielded in bounded chunks.  Many archives spread over many tasks.
Everything after that - field splitting, unquoting, typing, quarantine and
the per-member summary - is built-in column expressions and aggregations.

A damaged archive (bad central directory or CRC) raises in its task and
fails the job rather than giving partial rows.
"""

from __future__ import annotations

import fnmatch
import io
import itertools
import sys
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.csv_fields import field, integer_or_null, split_fields, text_or_null
from shelfwise.session import cut_lineage

RATINGS_MEMBER = "book-ratings.csv"
BOOKS_MEMBER = "books.csv"
USERS_MEMBER = "users.csv"
HEADER_FIELDS = 3
CHUNK_LINES = 50_000

LINES_SCHEMA = "path string, member string, line_no bigint, line string"

# The unpack function runs in Python workers; ship it with the task so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_archive_files(spark: SparkSession, path_glob: str) -> DataFrame:
    """Landed ``.zip`` files as (path, received_at, content) rows, read as binary files."""
    return spark.read.format("binaryFile").load(path_glob).select(
        "path", F.col("modificationTime").alias("received_at"), "content"
    )


def _member_lines(path: str, content: bytes, member_glob: str) -> Iterator[pd.DataFrame]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for info in archive.infolist():
            name = info.filename
            if info.is_dir() or not fnmatch.fnmatchcase(name.rsplit("/", 1)[-1], member_glob):
                continue
            with archive.open(info) as member:
                yield from _chunks(path, name, io.TextIOWrapper(member, "iso-8859-1", newline="\n"))


def _chunks(path: str, member: str, lines: Iterator[str]) -> Iterator[pd.DataFrame]:
    """The lines in frames of ``CHUNK_LINES``, without their line ends."""
    start = 1
    while chunk := [line.removesuffix("\n").removesuffix("\r") for line in itertools.islice(lines, CHUNK_LINES)]:
        numbers = range(start, start + len(chunk))
        yield pd.DataFrame({"path": path, "member": member, "line_no": numbers, "line": chunk})
        start += len(chunk)


def read_csv_lines(spark: SparkSession, path_glob: str) -> DataFrame:
    """Plain dump CSV files (not zipped) as (path, member, line_no, line), read in parallel byte ranges.

    Spark cuts a file into ranges and gives each line to the range it starts in.  A line's number
    is its place within its range plus the lines of the ranges before it, so it doesn't depend on
    where the cuts are.  ``member`` is the file name, so the member parsers below apply as they do
    to unpacked archives.
    """
    ranged = spark.read.text(path_glob, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("range"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").cast("binary").alias("line"),
    )
    before = Window.partitionBy("path").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        ranged.groupBy("path", "range")
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
        .select("path", "range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    )
    return ranged.join(shifts, ["path", "range"]).select(
        "path",
        F.element_at(F.split("path", "/"), -1).alias("member"),
        (F.col("at") + F.col("shift")).alias("line_no"),
        F.regexp_replace(F.decode("line", "ISO-8859-1"), "\r$", "").alias("line"),
    )


def read_ratings(spark: SparkSession, path_glob: str, member: str = RATINGS_MEMBER) -> DataFrame:
    """Typed ratings from plain CSV files named ``member``."""
    return parse_ratings(read_csv_lines(spark, path_glob), member)


def read_items(spark: SparkSession, path_glob: str, member: str = BOOKS_MEMBER) -> DataFrame:
    """(isbn, book_title) from plain catalog CSV files named ``member``."""
    return parse_catalog(read_csv_lines(spark, path_glob), member)


def read_users(spark: SparkSession, path_glob: str, member: str = USERS_MEMBER) -> DataFrame:
    """Typed reader profiles from plain CSV files named ``member``."""
    return parse_profiles(read_csv_lines(spark, path_glob), member)


def unpack_archives(archives: DataFrame, member_glob: str = "*.csv") -> DataFrame:
    """One row per physical line of every matching member: path, member, line_no, line."""

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                yield from _member_lines(path, bytes(content), member_glob)

    # Archives that lie in one split of their table are dealt to tasks of their own.
    return archives.select("path", "content").repartition("path").mapInPandas(expand, LINES_SCHEMA)


def data_lines(lines: DataFrame, member: str) -> DataFrame:
    """Non-empty lines after the header of one member, with their split fields."""
    base = F.element_at(F.split(F.col("member"), "/"), -1)
    return (
        lines.filter((base == member) & (F.col("line_no") > 1) & (F.col("line") != ""))
        .withColumn("fields", split_fields(F.col("line")))
        .withColumn("n_fields", F.size("fields"))
    )


def parse_ratings(lines: DataFrame, member: str = RATINGS_MEMBER) -> DataFrame:
    rows = data_lines(lines, member).filter(F.col("n_fields") <= HEADER_FIELDS)
    f = F.col("fields")
    return rows.select(
        "path",
        "line_no",
        integer_or_null(field(f, 0)).alias("user_id"),
        text_or_null(field(f, 1)).alias("isbn"),
        integer_or_null(field(f, 2), "int").alias("book_rating"),
    )


def parse_catalog(lines: DataFrame, member: str = BOOKS_MEMBER) -> DataFrame:
    """Only isbn and title are read; lines with extra fields are kept."""
    f = F.col("fields")
    return data_lines(lines, member).select(
        "path",
        "line_no",
        text_or_null(field(f, 0)).alias("isbn"),
        text_or_null(field(f, 1)).alias("book_title"),
    )


def parse_profiles(lines: DataFrame, member: str = USERS_MEMBER) -> DataFrame:
    rows = data_lines(lines, member).filter(F.col("n_fields") <= HEADER_FIELDS)
    f = F.col("fields")
    age_raw = field(f, 2)
    return rows.select(
        "path",
        "line_no",
        integer_or_null(field(f, 0)).alias("user_id"),
        text_or_null(field(f, 1)).alias("location"),
        F.when(age_raw == "NULL", F.lit(None).cast("int")).otherwise(integer_or_null(age_raw, "int")).alias("age"),
    )


def quarantine(lines: DataFrame) -> DataFrame:
    """Ratings and users lines with more fields than the header, with the reason."""
    out = None
    for member in (RATINGS_MEMBER, USERS_MEMBER):
        bad = data_lines(lines, member).filter(F.col("n_fields") > HEADER_FIELDS)
        bad = bad.select(
            "path",
            F.lit(member).alias("member"),
            "line_no",
            "line",
            F.col("n_fields").cast("int").alias("n_fields"),
            F.lit("too_many_fields").alias("reason"),
        )
        out = bad if out is None else out.unionByName(bad)
    return out


def member_summary(lines: DataFrame) -> DataFrame:
    """Per archive and member: data lines, loaded rows and quarantined rows, in one aggregation.

    A member that holds a header only has a row of zeros.
    """
    base = F.element_at(F.split(F.col("member"), "/"), -1)
    members = [RATINGS_MEMBER, BOOKS_MEMBER, USERS_MEMBER]
    rows = lines.filter(base.isin(members)).select(
        "path",
        base.alias("member"),
        ((F.col("line_no") > 1) & (F.col("line") != "")).alias("data"),
        F.size(split_fields(F.col("line"))).alias("n_fields"),
    )
    too_many = (F.col("n_fields") > HEADER_FIELDS) & (F.col("member") != BOOKS_MEMBER)
    return rows.groupBy("path", "member").agg(
        F.count(F.when(F.col("data"), F.lit(1))).alias("lines"),
        F.count(F.when(F.col("data") & ~too_many, F.lit(1))).alias("loaded"),
        F.count(F.when(F.col("data") & too_many, F.lit(1))).alias("quarantined"),
    )


def ingest(archives: DataFrame, out_dir: str) -> DataFrame:
    """Unpack every archive, write the four tables (overwriting) and return the summary.

    The summary counts rows from the written tables, so it reports what was
    actually stored.
    """
    lines = unpack_archives(archives).persist()
    outputs = {
        "ratings": parse_ratings(lines),
        "catalog": parse_catalog(lines),
        "profiles": parse_profiles(lines),
        "quarantine": quarantine(lines),
    }
    for name, df in outputs.items():
        df.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    spark = archives.sparkSession
    written = {name: spark.read.parquet(f"{out_dir}/{name}") for name in outputs}
    loaded = (
        written["ratings"].select("path", F.lit(RATINGS_MEMBER).alias("member"))
        .unionByName(written["catalog"].select("path", F.lit(BOOKS_MEMBER).alias("member")))
        .unionByName(written["profiles"].select("path", F.lit(USERS_MEMBER).alias("member")))
        .groupBy("path", "member")
        .agg(F.count(F.lit(1)).alias("loaded"))
    )
    quarantined = written["quarantine"].groupBy("path", "member").agg(F.count(F.lit(1)).alias("quarantined"))
    base = F.element_at(F.split(F.col("member"), "/"), -1)
    totals = (
        lines.filter(base.isin(RATINGS_MEMBER, BOOKS_MEMBER, USERS_MEMBER))
        .groupBy("path", base.alias("member"))
        .agg(F.count(F.when((F.col("line_no") > 1) & (F.col("line") != ""), F.lit(1))).alias("lines"))
    )
    result = (
        totals.join(loaded, ["path", "member"], "left")
        .join(quarantined, ["path", "member"], "left")
        .select(
            "path",
            "member",
            "lines",
            F.coalesce("loaded", F.lit(0)).cast("long").alias("loaded"),
            F.coalesce("quarantined", F.lit(0)).cast("long").alias("quarantined"),
        )
    )
    result = cut_lineage(result)
    lines.unpersist()
    return result
