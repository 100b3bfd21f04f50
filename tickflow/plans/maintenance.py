"""Queries that keep tables: each runs its job into a fresh work folder and returns the table written."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickflow.plans import jobs
from tickflow.session import new_work_dir
from tickflow.sinks.tables import read_table


def new_table(spark: SparkSession, label: str) -> tuple[str, str]:
    """A name for a table of its own and the folder for its files."""
    root = new_work_dir(spark, label)
    return os.path.basename(root).replace("-", "_"), root


def warehouse_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table after merging in the decoded topic without duplicating trades."""
    name, root = new_table(spark, "merged-warehouse")
    jobs.merge_topic_into_warehouse(spark, data_dir, name, root)
    return read_table(spark, name)


def warehouse_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table without the all-null rows of failed parses and the copies of replayed writes."""
    name, root = new_table(spark, "clean-warehouse")
    jobs.clean_warehouse(spark, data_dir, name, root)
    return read_table(spark, name)


def summary_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-symbol summary table after upserting the topic's records into the history's."""
    return jobs.upsert_topic_summary(spark, data_dir, *new_table(spark, "summary-table"))


def history_day_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse rows as a table with one folder per UTC trade date."""
    return jobs.rewrite_history_by_date(spark, data_dir, new_work_dir(spark, "history-by-date"))


def trade_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report table: per arrival day, records failing each validation rule."""
    return jobs.write_quality_report(spark, data_dir, new_work_dir(spark, "quality-report"))


def undecodable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of records that decode to an all-null trade, with the reason."""
    return jobs.quarantine_undecodable(spark, data_dir, new_work_dir(spark, "undecodable")).drop("day")


def malformed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table of frames that cannot be processed, with their text."""
    return jobs.quarantine_malformed_frames(spark, data_dir, new_work_dir(spark, "malformed-frames")).drop("day")
