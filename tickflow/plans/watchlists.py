"""Queries over watchlist settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import watchlist as ops
from tickflow.plans.decoding import decoded_wire
from tickflow.sources import tables


def subscribe_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One subscribe request per entry of every watchlist setting."""
    return ops.subscribe_requests(tables.watch_settings(spark, data_dir))


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trades whose symbol is on the current watchlist."""
    watchlist = ops.current_watchlist(tables.watch_settings(spark, data_dir))
    return ops.watchlist_filter(decoded_wire(spark, data_dir), watchlist)


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per entry of the current watchlist, zero included."""
    watchlist = ops.current_watchlist(tables.watch_settings(spark, data_dir))
    return ops.watchlist_coverage(decoded_wire(spark, data_dir), watchlist)


def watchlist_symbol_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every watchlist entry checked against the listings, with a suggestion."""
    entries = ops.watchlist_entries(tables.watch_settings(spark, data_dir))
    return ops.watchlist_symbol_check(entries, tables.listings(spark, data_dir))


def symbol_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed symbols one typo away from unlisted symbols in watchlists and trades."""
    settings, listings = tables.watch_settings(spark, data_dir), tables.listings(spark, data_dir)
    return ops.symbol_near_misses(settings, decoded_wire(spark, data_dir), listings)
