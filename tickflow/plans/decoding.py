"""Queries over decoded trade-topic records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import decode as dec
from tickflow.operators import summary as summ
from tickflow.sources import tables


def decoded_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """All trade-topic records decoded into c, p, s, t, v, keyed by topic, partition, offset."""
    return dec.decode_trades(tables.trade_wire(spark, data_dir))


def parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's raw text beside its parsed trade."""
    return dec.parse_audit(tables.trade_wire(spark, data_dir))


def strict_trade_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records decoded so that any mistyped field voids the whole trade."""
    return dec.strict_decode(tables.trade_wire(spark, data_dir))


def tag_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per condition tag of each decoded trade."""
    return summ.tag_explode(decoded_wire(spark, data_dir))


def symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stream job's tag-weighted per-symbol summary over all trade-topic records."""
    return summ.symbol_summary(decoded_wire(spark, data_dir))


def symbol_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same per-symbol summary over the warehouse trade table."""
    return summ.symbol_summary(tables.trade_history(spark, data_dir))


def symbol_summary_by_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol summary counting each decoded trade once."""
    return summ.symbol_summary_by_trade(decoded_wire(spark, data_dir))


def symbol_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct condition tags per symbol."""
    return summ.symbol_tag_sets(decoded_wire(spark, data_dir))


def daily_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag-weighted summary per symbol and UTC trade day."""
    return summ.daily_symbol_summary(decoded_wire(spark, data_dir))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and records per symbol and condition tag."""
    return summ.tag_counts(decoded_wire(spark, data_dir))
