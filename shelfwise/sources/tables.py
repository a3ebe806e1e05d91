"""Reading the Parquet tables of the rating service.

Each table lives at ``<data_dir>/<name>.parquet``.  Parquet carries its own
schema, so nothing is inferred; column pruning and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

RATINGS = "book_ratings"
CATALOG = "book_catalog"
PROFILES = "reader_profiles"
REQUESTS = "score_requests"
ARCHIVES = "dump_archives"
SETTINGS = "run_settings"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ratings: user_id, isbn, book_rating, rated_at, received_at."""
    return read_table(spark, data_dir, RATINGS)


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book catalog: isbn, book_title, book_author, ... ."""
    return read_table(spark, data_dir, CATALOG)


def profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PROFILES)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REQUESTS)


def archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, ARCHIVES)


def settings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SETTINGS)
