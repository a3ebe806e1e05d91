"""The curated table kept current from the changes that each batch of ratings brings.

A new rating can do more than add a row: it can make a title of its reader ambiguous, and it
can take its reader or its book over (or back under) a threshold, which moves rows that came
long ago.  So every batch works out what changed, from the reader outwards:

1. the earlier rows of the batch's readers, with and without the new ones, give the rows that
   are unambiguous before and after, and each reader's activity before and after;
2. the differences, by book, give the popularity of these readers' books before and after;
3. a row of these readers is curated if reader and book pass; for books that crossed their
   threshold, the rows of all other active readers change as well.

The state lies in four tables, dealt into buckets by reader or by book.  A batch reads only the
buckets of the readers and books it touches, so its cost follows the batch, not the history.
Changes are written as signed counts under the batch's number; a batch that is repeated after a
failure reads only earlier batches and replaces what it wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import cleaning
from shelfwise.session import cut_lineage, drop_stages, path_exists
from shelfwise.streaming.sinks import batch_path, write_batch

#: Buckets of each state table; a batch that touches few readers reads few of them.  More of them
#: suit large tables, but a large batch writes a file to each.
BUCKETS = 32
_ROW = "user_id bigint, isbn string, book_rating int, book_title string"
_TABLES = {"rows": ("user_id", _ROW), "book_rows": ("isbn", f"{_ROW}, n bigint"), "activity": ("user_id", "user_id bigint, n bigint"), "popularity": ("isbn", "isbn string, n bigint")}


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@dataclass
class CurationState:
    """The state tables of one stream, under `root`."""

    spark: SparkSession
    root: str
    buckets: int = BUCKETS

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        key, _ = _TABLES[name]
        dealt = rows.withColumn("bucket", bucket_of(key, self.buckets)).hint("rebalance", "bucket")
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(batch_path(f"{self.root}/{name}", batch_id))

    def earlier(self, name: str, keys: DataFrame, batch_id: int) -> DataFrame:
        """Rows that batches before this one wrote for the keys; only the keys' buckets are read."""
        key, schema = _TABLES[name]
        path = f"{self.root}/{name}"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        # At most as many numbers as there are buckets.
        touched = [r[0] for r in keys.select(bucket_of(key, self.buckets)).distinct().collect()]
        stored = self.spark.read.schema(f"{schema}, batch_id bigint, bucket int").parquet(path)
        stored = stored.where(F.col("bucket").isin(touched) & (F.col("batch_id") < batch_id)).drop("bucket", "batch_id")
        return stored.join(keys.select(key).distinct(), key, "left_semi")


def curate_batch(
    state: CurationState, titled: DataFrame, curated_dir: str, batch_id: int, user_threshold: int, item_threshold: int
) -> None:
    """Bring state and curated table up to date with a batch of titled explicit ratings."""
    columns = cleaning.CURATED_COLUMNS
    new = cut_lineage(titled.select(*columns))
    old = cut_lineage(state.earlier("rows", new.select("user_id"), batch_id).select(*columns))
    before = cleaning.drop_ambiguous_titles(old).withColumns({"old": F.lit(1), "new": F.lit(0)})
    after = cleaning.drop_ambiguous_titles(old.unionByName(new)).withColumns({"old": F.lit(0), "new": F.lit(1)})
    rows = cut_lineage(before.unionByName(after).groupBy(*columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    change = F.sum(F.col("new") - F.col("old"))

    readers = rows.groupBy("user_id").agg(F.sum("old").alias("was"), F.sum("new").alias("now"))
    active = readers.select("user_id", *((F.col(c) > user_threshold).cast("int").alias(f"active_{c}") for c in ("was", "now")))
    coded = rows.where("isbn IS NOT NULL")
    changed = coded.groupBy("isbn").agg(change.alias("change"))
    counted = state.earlier("popularity", changed, batch_id).groupBy("isbn").agg(F.sum("n").alias("n"))
    was = F.coalesce("n", F.lit(0))
    popular = cut_lineage(
        changed.join(counted, "isbn", "left").select(
            "isbn", (was > item_threshold).cast("int").alias("popular_was"), (was + F.col("change") > item_threshold).cast("int").alias("popular_now")
        )
    )
    own = coded.join(active, "user_id").join(popular, "isbn")
    own = own.select(*columns, (F.col("new") * F.col("active_now") * F.col("popular_now") - F.col("old") * F.col("active_was") * F.col("popular_was")).alias("n"))

    crossed = cut_lineage(popular.where("popular_was <> popular_now"))
    others = state.earlier("book_rows", crossed, batch_id).join(readers, "user_id", "left_anti")
    others = cut_lineage(others.groupBy(*columns).agg(F.sum("n").alias("n")).where("n <> 0"))
    activity = state.earlier("activity", others, batch_id).groupBy("user_id").agg(F.sum("n").alias("ratings"))
    others = others.join(activity.where(F.col("ratings") > user_threshold), "user_id").join(crossed, "isbn")
    others = others.select(*columns, (F.col("n") * (F.col("popular_now") - F.col("popular_was"))).alias("n"))
    write_batch(own.unionByName(others).where("n <> 0"), curated_dir, batch_id)

    state.write("rows", new, batch_id)
    state.write("book_rows", coded.select(*columns, (F.col("new") - F.col("old")).alias("n")).where("n <> 0"), batch_id)
    state.write("activity", readers.select("user_id", (F.col("now") - F.col("was")).alias("n")).where("n <> 0"), batch_id)
    state.write("popularity", changed.select("isbn", F.col("change").alias("n")).where("n <> 0"), batch_id)
    drop_stages(new, old, rows, popular, crossed)


def read_curated(spark: SparkSession, curated_dir: str) -> DataFrame:
    """The curated rows: all changes added up, repeated rows as often as they occur."""
    columns = cleaning.CURATED_COLUMNS
    total = spark.read.parquet(curated_dir).groupBy(*columns).agg(F.sum("n").cast("int").alias("n")).where("n > 0")
    return total.withColumn("n", F.explode(F.array_repeat(F.lit(0), F.col("n")))).select(*columns)
