"""Structured Streaming versions of the ingest, counting, cleaning and scoring jobs.

Every job takes a streaming DataFrame and output/checkpoint folders, starts
a query and returns it; ``run_to_end`` drives a query with an
``availableNow`` trigger (process what has landed, then stop), which is
also how a scheduled incremental job runs.  Restarting a job with the same
checkpoint folder resumes after the last committed batch: nothing is lost
and nothing is written twice.

* ``ingest_ratings``: lands each batch's distinct rows that are not in the
  table yet.  No watermark is involved, so a row may arrive in any order.
* ``user_activity``, ``item_popularity``, ``daily_rating_counts``: stateful
  update-mode aggregations.  No watermark drops late rows: a late rating
  still updates its own day.  Each batch writes the keys it changed; the
  table is read back as each key's latest row.  With many keys, run the
  session with the RocksDB state store provider.
* ``curate``: writes what each batch changes in the curated table, rows of
  earlier batches included.
* ``score_requests``: scores each batch with a fixed stored model.
* ``ingest_dumps``: unpacks and loads each landed archive once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators import cleaning, knn
from shelfwise.operators.scoring import score_requests as score_request_rows
from shelfwise.session import path_exists
from shelfwise.sources import dumps
from shelfwise.streaming import curation
from shelfwise.streaming.sinks import read_appended, read_latest, write_batch

RATING_COLUMNS = ["user_id", "isbn", "book_rating", "rated_at", "received_at"]
RATINGS_SCHEMA = "user_id bigint, isbn string, book_rating int, rated_at timestamp, received_at timestamp"
REQUESTS_SCHEMA = "request_id bigint, user_id bigint, isbn string, requested_at timestamp"
ARCHIVES_SCHEMA = "path string, received_at timestamp, content binary"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_stream(spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int = 1) -> DataFrame:
    """A Parquet landing folder as a stream, ``files_per_batch`` files per micro-batch."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def read_archive_stream(spark: SparkSession, landing_glob: str, files_per_batch: int = 1) -> DataFrame:
    """Landed ``.zip`` files as a stream of (path, received_at, content)."""
    raw = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .load(landing_glob)
    )
    return raw.select("path", F.col("modificationTime").alias("received_at"), "content")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an availableNow query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def _start(df: DataFrame, checkpoint: str, mode: str, batch_fn=None, path: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").option("path", path).start()


# ------------------------------------------------------------ ratings


def ingest_ratings(stream: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Land ratings, storing identical re-deliveries once, however late they arrive.

    Identical rows share their arrival time, so a batch is compared only with the landed
    rows of its own span of arrival times; the others are skipped by file statistics.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(*RATING_COLUMNS).distinct()
        first, last = rows.agg(F.min("received_at"), F.max("received_at")).first()
        if batch_id > 0 and path_exists(spark, table_dir):
            span = F.col("received_at").between(F.lit(first), F.lit(last)) | F.col("received_at").isNull()
            landed = spark.read.parquet(table_dir).where((F.col("batch_id") < batch_id) & span)
            landed = landed.select(*(F.col(c).alias(f"_{c}") for c in RATING_COLUMNS))
            same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RATING_COLUMNS]
            rows = rows.join(landed, same, "left_anti")
        write_batch(rows, table_dir, batch_id)

    return _start(stream, checkpoint, "append", per_batch)


def read_landed(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_appended(spark, table_dir).select(*RATING_COLUMNS)


def user_activity(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Running count of explicit ratings and latest arrival per reader."""
    counts = (
        stream.filter(F.col("book_rating") > 0)
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("last_received_at"))
    )
    return _start(counts, checkpoint, "update", lambda df, bid: write_batch(df, out_dir, bid))


def read_user_activity(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, ["user_id"]).select("user_id", "n", "last_received_at")


def item_popularity(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Running count and mean of explicit ratings per exact book code."""
    counts = (
        stream.filter((F.col("book_rating") > 0) & F.col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(F.col("book_rating").cast("double")).alias("mean_rating"))
    )
    return _start(counts, checkpoint, "update", lambda df, bid: write_batch(df, out_dir, bid))


def read_item_popularity(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, ["isbn"]).select("isbn", "n", "mean_rating")


def utc_date(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def daily_rating_counts(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Ratings per UTC day of rating time; late rows update their own (earlier) day."""
    explicit = F.col("book_rating") > 0
    counts = (
        stream.filter(F.col("rated_at").isNotNull())
        .groupBy(utc_date("rated_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count(F.when(explicit, F.lit(1))).alias("n_explicit"),
            F.avg(F.when(explicit, F.col("book_rating").cast("double"))).alias("mean_explicit"),
        )
    )
    return _start(counts, checkpoint, "update", lambda df, bid: write_batch(df, out_dir, bid))


def read_daily_rating_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_latest(spark, out_dir, ["day"]).select("day", "n_rows", "n_explicit", "mean_explicit")


def curate(
    stream: DataFrame,
    catalog: DataFrame,
    store_dir: str,
    curated_dir: str,
    checkpoint: str,
    user_threshold: int = cleaning.USER_THRESHOLD,
    item_threshold: int = cleaning.ITEM_THRESHOLD,
    buckets: int = curation.BUCKETS,
) -> StreamingQuery:
    """Keep the curated table equal to a full cleaning run over what has arrived.

    Each batch changes only the readers and books that it touches; see
    :mod:`shelfwise.streaming.curation`.  ``store_dir`` holds the state,
    ``curated_dir`` the changes of the curated table.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        titled = cleaning.attach_titles(cleaning.explicit_ratings(batch), catalog)
        state = curation.CurationState(batch.sparkSession, store_dir, buckets)
        curation.curate_batch(state, titled, curated_dir, batch_id, user_threshold, item_threshold)

    return _start(stream, checkpoint, "append", per_batch)


def read_curated_snapshot(spark: SparkSession, curated_dir: str) -> DataFrame:
    """The curated table as of the newest batch."""
    return curation.read_curated(spark, curated_dir)


def score_requests(
    stream: DataFrame, model: knn.NeighbourhoodFit, out_dir: str, checkpoint: str
) -> StreamingQuery:
    """Score arriving requests with a fixed neighbourhood model."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(score_request_rows(model, batch), out_dir, batch_id)

    return _start(stream, checkpoint, "append", per_batch)


def read_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, out_dir).select(
        "request_id", "user_id", "isbn", "estimate", "actual_k", "was_impossible"
    )


def ingest_dumps(stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Unpack and load each landed archive once; tables are appended per batch."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        lines = dumps.unpack_archives(batch).persist()
        write_batch(dumps.parse_ratings(lines), f"{out_dir}/ratings", batch_id)
        write_batch(dumps.parse_catalog(lines), f"{out_dir}/catalog", batch_id)
        write_batch(dumps.parse_profiles(lines), f"{out_dir}/profiles", batch_id)
        write_batch(dumps.quarantine(lines), f"{out_dir}/quarantine", batch_id)
        write_batch(dumps.member_summary(lines), f"{out_dir}/summary", batch_id)
        lines.unpersist()

    return _start(stream, checkpoint, "append", per_batch)


def read_dump_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_appended(spark, f"{out_dir}/summary").select(
        "path", "member", F.col("lines").cast("long"), F.col("loaded").cast("long"), F.col("quarantined").cast("long")
    )


# Reference SQL (DuckDB dialect): what each stream's output equals once the
# whole table has arrived, whatever the batches and restarts.
INGEST_RATINGS_SQL = "SELECT DISTINCT user_id, isbn, book_rating, rated_at, received_at FROM book_ratings"
USER_ACTIVITY_SQL = """
SELECT user_id, count(*) AS n, max(received_at) AS last_received_at
FROM book_ratings WHERE book_rating > 0 GROUP BY user_id
"""
ITEM_POPULARITY_SQL = """
SELECT isbn, count(*) AS n, avg(CAST(book_rating AS DOUBLE)) AS mean_rating
FROM book_ratings WHERE book_rating > 0 AND isbn IS NOT NULL GROUP BY isbn
"""
DAILY_RATING_COUNTS_SQL = """
SELECT CAST(timezone('UTC', rated_at) AS DATE) AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE book_rating > 0) AS n_explicit,
       avg(CAST(book_rating AS DOUBLE)) FILTER (WHERE book_rating > 0) AS mean_explicit
FROM book_ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""
