"""Joins with the symbol listings.

Listings are a reference table, far smaller than the trade tables, but they
still grow with the number of listed symbols.  The joins are plain: Spark
broadcasts the listings while their size in bytes allows it and otherwise
shuffles, where adaptive execution splits a busy symbol's partition.

Wherever the question allows, trades are aggregated per symbol before the
join, so the join sees one row per symbol rather than one per trade.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.decode import all_null
from tickflow.functions.timeutil import MS_PER_HOUR, ceil_ms, ms_to_timestamp, utc_day
from tickflow.operators.sequence import usable_trades
from tickflow.schemas import TRADE_FIELDS


def listed_symbols(listings: DataFrame) -> DataFrame:
    """Distinct listed symbols, one ``_listed`` column."""
    return listings.select(F.col("symbol").alias("_listed")).filter(F.col("_listed").isNotNull()).distinct()


def trades_enriched(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Decoded trades (all-null rows left out) with type, currency and venue of their listing."""
    ref = listings.select(F.col("symbol").alias("_symbol"), "security_type", "currency", "venue")
    rows = trades.filter(~all_null(F.struct(*TRADE_FIELDS)))
    joined = rows.join(ref, rows["s"] == ref["_symbol"], "left")
    return joined.select(
        "topic",
        "partition",
        "offset",
        "s",
        "p",
        "t",
        "v",
        "security_type",
        "currency",
        "venue",
        F.col("_symbol").isNotNull().alias("listed"),
    )


def unknown_symbol_trades(trades: DataFrame, listings: DataFrame) -> DataFrame:
    """Symbols of decoded trades missing from the listings: records, first and last t.

    Trades are reduced to one row per symbol before the anti join.
    """
    rows = trades.filter(~all_null(F.struct(*TRADE_FIELDS)))
    per_symbol = rows.groupBy("s").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("t").alias("first_t"),
        F.max("t").alias("last_t"),
    )
    listed = listed_symbols(listings)
    return per_symbol.join(listed, per_symbol["s"] == listed["_listed"], "left_anti")


def notional_rollup(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Notional and trades by day, venue and security type, with subtotals.

    level 0: day, venue, security_type; 1: day, venue; 2: day; 3: all.
    Notional is summed per (day, symbol) before the join with the listings.
    """
    rows = usable_trades(history).filter(F.col("v").isNotNull()).withColumn("day", utc_day(F.col("t")))
    per_symbol = rows.groupBy("day", "s").agg(
        F.sum(F.col("p") * F.col("v")).alias("_notional"),
        F.count(F.lit(1)).alias("_trades"),
    )
    ref = listings.select(F.col("symbol").alias("_symbol"), "venue", "security_type")
    joined = per_symbol.join(ref, per_symbol["s"] == ref["_symbol"], "left")
    rolled = joined.rollup("day", "venue", "security_type").agg(
        F.sum("_notional").alias("notional"),
        F.sum("_trades").alias("trades"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(
        level.cast("int").alias("level"),
        "day",
        "venue",
        "security_type",
        "notional",
        F.col("trades").cast("long").alias("trades"),
    )


def asof_prices_hourly(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Every listed symbol's last usable price at each whole UTC hour mark.

    Marks run from the first hour at or after the earliest usable trade to
    the first at or after the latest.  Trades are reduced to the last one
    per (symbol, mark) they fall before; the grid of marks is generated per
    listed symbol, and a per-symbol running maximum over marks carries the
    last price forward.  The per-symbol window holds one row per hour mark,
    however many trades the symbol has.
    """
    rows = usable_trades(history)
    span = rows.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).collect()[0]
    if span["lo"] is None:
        return listings.select(
            "symbol",
            F.lit(None).cast("timestamp").alias("at"),
            F.lit(None).cast("double").alias("price"),
            F.lit(None).cast("long").alias("price_t"),
        ).limit(0)
    first_mark = -(-span["lo"] // MS_PER_HOUR) * MS_PER_HOUR
    last_mark = -(-span["hi"] // MS_PER_HOUR) * MS_PER_HOUR

    last_per_mark = rows.groupBy(F.col("s"), ceil_ms(F.col("t"), MS_PER_HOUR).alias("_mark")).agg(
        F.max(F.struct("t", "p")).alias("_last")
    )
    grid = listings.select(
        "symbol",
        F.explode(F.sequence(F.lit(first_mark), F.lit(last_mark), F.lit(MS_PER_HOUR))).alias("_mark"),
    )
    joined = grid.join(
        last_per_mark,
        (grid["symbol"] == last_per_mark["s"]) & (grid["_mark"] == last_per_mark["_mark"]),
        "left",
    ).select("symbol", grid["_mark"].alias("_mark"), "_last")
    upto = Window.partitionBy("symbol").orderBy("_mark").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = joined.withColumn("_asof", F.max("_last").over(upto))
    return carried.select(
        "symbol",
        ms_to_timestamp(F.col("_mark")).alias("at"),
        F.col("_asof.p").alias("price"),
        F.col("_asof.t").alias("price_t"),
    )
