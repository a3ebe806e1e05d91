"""Session helpers: work folders and lineage cuts.

Jobs that write intermediate tables (checkpoints, model versions, metrics,
streaming state) put them under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting points to shared storage, so every executor sees
the same files and a lost executor never loses a stage's input.  Only when
the setting is missing (a local run or a test) do we create a private
temporary folder and record it in the session; on a cluster a missing setting
is an error, since executors can't see each other's local folders.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import weakref

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"
#: Folder of each table that `cut_lineage` wrote in this process.
_STAGES: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one if unset."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CONF_KEY} to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="shelfwise-")
        spark.conf.set(_CONF_KEY, root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint root, e.g. ``work_path(spark, "models")``."""
    return os.path.join(checkpoint_root(spark), *parts)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run of a job."""
    return work_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Iterative jobs (bias fitting, the split reused by many stages) call this
    so that a lost executor only re-reads the table instead of replaying the
    whole plan.  Unlike ``checkpoint()``, the write is a single pass, and the
    table read back carries file sizes the planner uses for join choices.
    """
    spark = df.sparkSession
    path = fresh_path(spark, "stage")
    df.write.parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    _STAGES[stored] = path
    return stored


def drop_stages(*tables: DataFrame | None) -> None:
    """Delete tables that ``cut_lineage`` returned, once nothing reads them any more.

    Loops call this for the tables of the step before, so that they hold two steps on disk
    and not all of them.  DataFrames from anywhere else, and None, are left alone.
    """
    for table in tables:
        path = _STAGES.pop(table, None) if table is not None else None
        if path:
            fs, folder = _file_system(table.sparkSession, path)
            fs.delete(folder, True)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system that a path names (local, HDFS, object store), and the path for it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.exists(hadoop_path))


def claim_path(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists, so that of several jobs only one gets the path."""
    fs, hadoop_path = _file_system(spark, path)
    return bool(fs.createNewFile(hadoop_path))


def keep(df: DataFrame) -> DataFrame:
    """Cache a DataFrame that several later stages read (memory, spill to disk)."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def local_session(app: str = "shelfwise", cores: int = 8, partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
