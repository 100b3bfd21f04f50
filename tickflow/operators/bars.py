"""Price bars and traded-value aggregates over warehouse trades.

Every bar is a plain grouped aggregation: open and close come from ``min``
and ``max`` over ``struct(t, p)``, so they aggregate partially in each task
like the sums do, and a busy symbol never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.timeutil import MS_PER_HOUR, MS_PER_MINUTE, floor_ms, ms_to_timestamp, utc_day
from tickflow.operators.sequence import time_bucket, usable_trades


def _ohlcv(rows: DataFrame, bucket_cols: list) -> DataFrame:
    return rows.groupBy("s", *bucket_cols).agg(
        F.min(F.struct("t", "p"))["p"].alias("open"),
        F.max("p").alias("high"),
        F.min("p").alias("low"),
        F.max(F.struct("t", "p"))["p"].alias("close"),
        F.sum("v").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )


def ohlcv_bars_1m(history: DataFrame) -> DataFrame:
    """One-minute bars per symbol: open (earliest t, smallest p on ties), high,
    low, close (latest t, largest p on ties), volume and trade count."""
    rows = usable_trades(history).withColumn("minute_start", ms_to_timestamp(floor_ms(F.col("t"), MS_PER_MINUTE)))
    return _ohlcv(rows, ["minute_start"])


def ohlcv_bars_daily(history: DataFrame) -> DataFrame:
    """Daily bars per symbol and UTC date of the trade time."""
    rows = usable_trades(history).withColumn("day", utc_day(F.col("t")))
    return _ohlcv(rows, ["day"])


def vwap_daily(history: DataFrame) -> DataFrame:
    """Daily volume-weighted average price, notional and volume per symbol.

    Only rows with a volume count; vwap is null when the volume sums to 0.
    """
    rows = usable_trades(history).filter(F.col("v").isNotNull()).withColumn("day", utc_day(F.col("t")))
    agg = rows.groupBy("s", "day").agg(
        F.sum(F.col("p") * F.col("v")).alias("notional"),
        F.sum("v").alias("volume"),
    )
    vwap = F.when(F.col("volume") != 0, F.col("notional") / F.col("volume"))
    return agg.select("s", "day", vwap.alias("vwap"), "notional", "volume")


def rolling_volume(history: DataFrame, window_minutes: int = 5) -> DataFrame:
    """Volume and trade count per symbol over windows sliding by one minute.

    Windows are [start, start + window) with a start on every whole minute.
    Trades are first reduced to one row per symbol and minute. The first
    minute with trades in a window makes that window and adds up the later
    ones. For this, minutes go to the hour their windows start in; only one
    whose windows start in two hours goes to both.
    """
    rows = usable_trades(history).withColumn("_minute", floor_ms(F.col("t"), MS_PER_MINUTE))
    minutes = rows.groupBy("s", "_minute").agg(F.sum("v").alias("_v"), F.count(F.lit(1)).alias("_n"))
    at, hour = F.expr(f"_minute div {MS_PER_MINUTE}"), MS_PER_HOUR // MS_PER_MINUTE
    hours = F.sequence(time_bucket(at - (window_minutes - 1), hour), time_bucket(at, hour))
    dealt = minutes.select("s", at.alias("_at"), "_v", "_n", F.explode_outer(hours).alias("_hour")).repartition("s", "_hour")

    within = Window.partitionBy("s", "_hour").orderBy("_at")

    def window_from(earlier: int) -> Column:
        covered = within.rangeBetween(0, window_minutes - 1 - earlier)
        sums = F.sum("_v").over(covered).alias("volume"), F.sum("_n").over(covered).alias("trades")
        return F.struct((F.col("_at") - earlier).alias("_from"), *sums)

    # Times too low to have a whole minute get one window without a start, which counts them for each they would be in.
    lowest = F.struct(F.col("_at").alias("_from"), (F.col("_v") * window_minutes).alias("volume"), (F.col("_n") * window_minutes).alias("trades"))
    made = F.when(F.col("_at").isNull(), F.array(lowest)).otherwise(F.array(*map(window_from, range(window_minutes))))
    windows = dealt.select("s", "_hour", F.lag("_at").over(within).alias("_before"), made.alias("_made")).select("s", "_hour", "_before", F.inline("_made"))
    first = F.col("_before").isNull() | (F.col("_before") < F.col("_from"))
    start = F.try_multiply(F.col("_from"), F.lit(MS_PER_MINUTE))
    return windows.where(first & F.col("_hour").eqNullSafe(time_bucket(F.col("_from"), hour))).select(
        "s",
        ms_to_timestamp(start).alias("window_start"),
        ms_to_timestamp(F.try_add(start, F.lit(window_minutes * MS_PER_MINUTE))).alias("window_end"),
        "volume",
        "trades",
    )


def top_symbols_by_notional_daily(history: DataFrame, top: int = 10) -> DataFrame:
    """Per UTC day, the ``top`` symbols by notional (ties: symbol ascending).

    Notional is summed per (day, symbol) first; the ranking window then runs
    over one row per symbol and day.
    """
    rows = usable_trades(history).filter(F.col("v").isNotNull()).withColumn("day", utc_day(F.col("t")))
    notional = rows.groupBy("day", "s").agg(F.sum(F.col("p") * F.col("v")).alias("notional"))
    w = Window.partitionBy("day").orderBy(F.col("notional").desc(), F.col("s").asc())
    ranked = notional.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "s", "notional")


def symbol_activity_rank(history: DataFrame) -> DataFrame:
    """All symbols by number of usable warehouse trades, dense-ranked (1 = most).

    A dense rank only depends on the distinct counts, so the global ordering
    runs over the distinct trade counts (far fewer than symbols) and the
    ranks are joined back to the symbols.
    """
    counts = usable_trades(history).groupBy("s").agg(F.count(F.lit(1)).alias("trades"))
    levels = counts.select("trades").distinct()
    ranked = levels.withColumn("rank", F.dense_rank().over(Window.orderBy(F.col("trades").desc())).cast("int"))
    return counts.join(ranked, "trades").select("s", "trades", "rank")
