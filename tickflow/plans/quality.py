"""Data-quality and topic-health queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import quality, sequence, sketches
from tickflow.operators.decode import decode_trades, recovered_trades
from tickflow.plans.decoding import decoded_wire
from tickflow.sources import tables


def _decoded_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_trades(tables.trade_wire(spark, data_dir), keep=["topic", "partition", "offset", "timestamp"])


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record contents sent more than once, with copies and first and last record time."""
    return quality.duplicate_records(tables.trade_wire(spark, data_dir))


def trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic decoded with each distinct content kept once (its first copy)."""
    return quality.trade_dedup(tables.trade_wire(spark, data_dir))


def warehouse_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse rows stored more than once."""
    return quality.warehouse_duplicate_rows(tables.trade_history(spark, data_dir))


def late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that arrived after a later trade of the same symbol in their partition."""
    return sequence.late_trades(decoded_wire(spark, data_dir))


def ingest_lag_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: how long trades took from trade time to the topic."""
    return quality.ingest_lag_hourly(_decoded_with_time(spark, data_dir))


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour: estimated median and 99th-percentile ingest lag."""
    return sketches.ingest_lag_quantiles(_decoded_with_time(spark, data_dir))


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset ranges in each topic partition."""
    return sequence.offset_gaps(tables.trade_wire(spark, data_dir))


def partition_load_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, bytes and offsets per topic partition and hour."""
    return quality.partition_load_hourly(tables.trade_wire(spark, data_dir))


def timestamp_unit_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose time is not plausible epoch milliseconds, with the likely unit."""
    return quality.timestamp_unit_check(decoded_wire(spark, data_dir))


def active_symbols_hourly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct trading symbols per arrival hour."""
    return sketches.active_symbols_hourly(_decoded_with_time(spark, data_dir))


def trade_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON keys that trade-topic records carry, by type of value."""
    return quality.payload_fields(tables.trade_wire(spark, data_dir))


def recover_lost_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades and fields that decoding loses to long objects and to numbers written as text."""
    return recovered_trades(tables.trade_wire(spark, data_dir))
