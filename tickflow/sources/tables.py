"""Batch readers for the landed Parquet tables.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
files).  Readers return lazy DataFrames, so Spark prunes the columns and
pushes the filters of the query that uses them down into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("trade_wire", "feed_frames", "trade_history", "listings", "watch_settings")


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Lazy scan of one landed table."""
    return spark.read.parquet(table_path(data_dir, name))


def trade_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-topic records: key, value, topic, partition, offset, timestamp, timestampType."""
    return read_table(spark, data_dir, "trade_wire")


def feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw socket messages: frame_id, received_at, frame."""
    return read_table(spark, data_dir, "feed_frames")


def trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse trade table: c, p, s, t, v."""
    return read_table(spark, data_dir, "trade_history")


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbol reference data, one row per symbol."""
    return read_table(spark, data_dir, "listings")


def watch_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved watchlists: setting_id, symbols (comma-separated), updated_at."""
    return read_table(spark, data_dir, "watch_settings")
