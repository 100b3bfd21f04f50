"""Queries over landed socket frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import frames as ops
from tickflow.sources import tables


def frame_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route and message type of every distinct frame (heartbeats found by substring)."""
    return ops.frame_routing(tables.feed_frames(spark, data_dir))


def frame_routing_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route and message type of every distinct frame, heartbeats found by their parsed type."""
    return ops.frame_routing(tables.feed_frames(spark, data_dir), by_type=True)


def frame_trades_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trade object of every trade frame, with its position in the frame."""
    return ops.frame_trades_all(tables.feed_frames(spark, data_dir))


def trade_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed client's readable line for each published trade."""
    return ops.trade_log_lines(tables.feed_frames(spark, data_dir))


def frame_type_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames and carried trades per arrival hour and route."""
    return ops.frame_type_hourly(tables.feed_frames(spark, data_dir))


def dropped_trades_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, trades in frames versus those published as first trades."""
    return ops.dropped_trades_by_symbol(ops.frame_trades_all(tables.feed_frames(spark, data_dir)))
