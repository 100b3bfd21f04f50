"""Batch jobs that write tables: quarantines, reports, merges and upserts.

Each job takes the folder of landed tables and a target folder, runs the
matching query and writes its result with the rules of
:mod:`tickflow.sinks.tables`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions.timeutil import utc_date_of_timestamp
from tickflow.operators import history
from tickflow.operators import watchlist as wl
from tickflow.operators.decode import decode_trades, undecodable_records
from tickflow.operators.frames import malformed_frames
from tickflow.operators.quality import trade_quality_report
from tickflow.sinks import tables as sink
from tickflow.sources import tables


def quarantine_undecodable(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the records that decode to an all-null trade, with reasons, to a quarantine table.

    One folder per UTC day of arrival; a second run replaces the days it covers.
    """
    bad = undecodable_records(tables.trade_wire(spark, data_dir))
    return sink.write_date_partitions(bad.withColumn("day", utc_date_of_timestamp(F.col("timestamp"))), path, "day")


def quarantine_malformed_frames(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the frames that cannot be processed to their own table, one folder per UTC day of arrival."""
    bad = malformed_frames(tables.feed_frames(spark, data_dir))
    return sink.write_date_partitions(bad.withColumn("day", utc_date_of_timestamp(F.col("received_at"))), path, "day")


def write_quality_report(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the daily trade-quality report table, one folder per arrival day.

    Days present in the new report replace their earlier folders; other
    days are left as they are.
    """
    report = trade_quality_report(tables.trade_wire(spark, data_dir), tables.listings(spark, data_dir))
    return sink.write_date_partitions(report, path, "day")


def rewrite_history_by_date(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Rewrite the warehouse table as one folder per UTC trade date, replacing only those dates."""
    return sink.write_date_partitions(history.with_trade_date(tables.trade_history(spark, data_dir)), path)


def open_warehouse(spark: SparkSession, data_dir: str, name: str, root: str) -> None:
    """Begin the warehouse table ``name`` with the landed warehouse rows, unless it exists."""
    if sink.table_folder(spark, name) is None:
        sink.replace_table(tables.trade_history(spark, data_dir), name, root)


def merge_topic_into_warehouse(spark: SparkSession, data_dir: str, name: str, root: str) -> int:
    """Merge the decoded topic into the warehouse table; returns rows added."""
    open_warehouse(spark, data_dir, name, root)
    return sink.merge_into_warehouse(spark, name, decode_trades(tables.trade_wire(spark, data_dir)))


def clean_warehouse(spark: SparkSession, data_dir: str, name: str, root: str) -> None:
    """Replace the warehouse table by its cleaned rows in one commit."""
    open_warehouse(spark, data_dir, name, root)
    sink.rewrite_table(spark, name, root, history.cleaned_history)


def upsert_topic_summary(spark: SparkSession, data_dir: str, name: str, root: str) -> DataFrame:
    """Fold the decoded topic into the summary table (seeded from the warehouse rows).

    Returns the table's current summary rows.
    """
    sink.seed_summary(spark, name, root, tables.trade_history(spark, data_dir))
    sink.upsert_summary(spark, name, decode_trades(tables.trade_wire(spark, data_dir)))
    return sink.read_summary(spark, name)


def send_subscriptions(spark: SparkSession, data_dir: str, setting_id: int, send: Callable[[str], None]) -> int:
    """Send the subscribe requests of one saved setting, in entry order, through ``send``.

    Called once the feed connection opens.  One setting's entries are a
    bounded list, so they are streamed to the caller with ``toLocalIterator``.
    Returns the number of requests sent.
    """
    settings = tables.watch_settings(spark, data_dir).filter(F.col("setting_id") == setting_id)
    sent = 0
    for row in wl.subscribe_requests(settings).orderBy("pos").toLocalIterator():
        send(row["request"])
        sent += 1
    return sent
