"""Trends: moving averages, notional in US dollars, live volume against its usual level, and the last day's market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.timeutil import MS_PER_HOUR, timestamp_ms, utc_day, utc_hour
from tickflow.operators.sequence import usable_trades
from tickflow.schemas import TRADE_FIELDS

# Bars an exponential average looks back on; what lies before weighs less than rounding.
EMA_BARS = 500


def moving_averages(daily_bars: DataFrame, bars: int = 10) -> DataFrame:
    """Each daily close with its simple and exponential average over ``bars`` bars.

    The simple average is null until there are enough bars. The exponential
    one begins with the first close and then takes 2 / (bars + 1) of each new
    close. A symbol has one row a day, so its window stays small.
    """
    by_day = Window.partitionBy("s").orderBy("day")
    recent = by_day.rowsBetween(1 - bars, 0)
    closes = F.collect_list("close").over(by_day.rowsBetween(1 - EMA_BARS, 0))
    staged = daily_bars.select(
        "s",
        "day",
        "close",
        F.avg("close").over(recent).alias("_mean"),
        F.count("*").over(recent).alias("_bars"),
        closes.alias("_closes"),
    )
    share = 2.0 / (bars + 1)
    ema = F.aggregate("_closes", F.get("_closes", F.lit(0)), lambda average, close: average + share * (close - average))
    sma = F.when(F.col("_bars") == bars, F.col("_mean"))
    return staged.select("s", "day", "close", sma.alias(f"sma_{bars}"), ema.alias(f"ema_{bars}"))


def notional_usd_daily(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Each symbol's daily notional, in its own currency and in US dollars.

    A currency's rate is the plain mean, over that day's trades of listed
    pairs with the dollar, of the price or its inverse. Trades are summed per
    symbol and day before any join.
    """
    rows = usable_trades(history).where("v is not null and not isnan(v)").withColumn("day", utc_day(F.col("t")))
    positive = F.when(F.col("p") > 0, F.col("p"))
    sums = rows.groupBy("s", "day").agg(
        F.sum(F.col("p") * F.col("v")).alias("notional"),
        F.sum(positive).alias("_p"),
        F.sum(1 / positive).alias("_inverse"),
        F.count(positive).alias("_n"),
    )
    listed = listings.select(F.col("symbol").alias("s"), "currency", F.lit(True).alias("_listed"))
    daily = sums.join(listed, "s", "left")
    quoted, based = (F.nullif(F.regexp_extract("s", pattern, 1), F.lit("")) for pattern in (":([^:]*)_USD$", ":USD_([^:]*)$"))
    pairs = daily.where("_listed").select(
        "day",
        F.coalesce(quoted, based).alias("currency"),
        F.when(quoted.isNotNull(), F.col("_p")).otherwise(F.col("_inverse")).alias("_sum"),
        "_n",
    )
    quotes = pairs.where("currency is not null and _n > 0").groupBy("day", "currency")
    rates = quotes.agg((F.sum("_sum") / F.sum("_n")).alias("_rate"))
    rate = F.when(F.col("currency") == "USD", 1.0).otherwise(F.col("_rate"))
    priced = daily.join(rates, ["day", "currency"], "left").withColumn("usd_rate", rate)
    notional_usd = F.col("notional") * F.col("usd_rate")
    return priced.select("s", "day", "currency", "notional", "usd_rate", notional_usd.alias("notional_usd"))


def live_volume_vs_history(live: DataFrame, history: DataFrame) -> DataFrame:
    """Each symbol's live volume per hour beside its mean volume at that hour of the day.

    ``live`` has s, v and the record's ``timestamp``, each content once. Past
    rows that are equal in all fields are copies of one trade.
    """
    countable = "s is not null and v is not null and not isnan(v)"
    now = live.where(countable).groupBy("s", utc_hour(F.col("timestamp")).alias("hour")).agg(F.sum("v").alias("volume"))
    past = history.select(*TRADE_FIELDS).where(countable).where("t is not null").distinct()
    hour_of_day = F.pmod(F.floor(F.col("t") / MS_PER_HOUR), F.lit(24))
    days = past.groupBy("s", utc_day(F.col("t")).alias("_day"), hour_of_day.alias("_hour_of_day"))
    sums = days.agg(F.sum("v").alias("_volume"))
    usual = sums.groupBy("s", "_hour_of_day").agg(F.avg("_volume").alias("usual_volume"), F.count("*").alias("days"))
    live_hour = F.pmod(F.floor(F.unix_seconds("hour") / 3600), F.lit(24))
    joined = now.withColumn("_hour_of_day", live_hour).join(usual, ["s", "_hour_of_day"], "left")
    ratio = F.when(F.col("usual_volume") != 0, F.col("volume") / F.col("usual_volume"))
    n_days = F.coalesce("days", F.lit(0)).cast("long")
    return joined.select("s", "hour", "volume", "usual_volume", n_days.alias("days"), ratio.alias("ratio"))


def market_overview(trades: DataFrame, now: Column, listings: DataFrame, hours: int = 24) -> DataFrame:
    """Each symbol's last price, change, high, low and volume over the ``hours`` up to ``now``.

    ``change`` compares the last price with the last one at or before the
    start of that time, and is null without one or if it is 0. Symbols without a trade
    in that time are left out. All of a symbol's figures come from one grouped
    aggregation, which the listings join after it.
    """
    rows = usable_trades(trades).withColumn("_until", timestamp_ms(now)).filter(F.col("t") <= F.col("_until"))
    recent = F.col("t") > F.col("_until") - hours * MS_PER_HOUR
    last_price = F.struct("t", "p")
    symbols = rows.groupBy("s").agg(
        F.max(F.when(recent, last_price))["p"].alias("last_price"),
        F.max(F.when(~recent, last_price))["p"].alias("_old"),
        F.max(F.when(recent, F.col("p"))).alias("high"),
        F.min(F.when(recent, F.col("p"))).alias("low"),
        F.sum(F.when(recent, F.col("v"))).alias("volume"),
        F.count(F.when(recent, 1)).alias("trades"),
    ).filter("trades > 0")
    named = listings.select(F.col("symbol").alias("_symbol"), "display_symbol", "currency")
    change = F.when(F.col("_old") != 0, F.col("last_price") / F.col("_old") - 1).alias("change")
    return symbols.join(named, symbols["s"] == named["_symbol"], "left").select(
        "s", "display_symbol", "currency", "last_price", change, "high", "low", "volume", "trades"
    )
