"""Price and activity analytics over the warehouse trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import bars, quality, reference, selection, sequence, sketches, summary, swings, trends
from tickflow.plans.decoding import decoded_wire
from tickflow.sources import tables


def ohlcv_bars_1m(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars per symbol."""
    return bars.ohlcv_bars_1m(tables.trade_history(spark, data_dir))


def ohlcv_bars_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLCV bars per symbol."""
    return bars.ohlcv_bars_daily(tables.trade_history(spark, data_dir))


def vwap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume-weighted average price, notional and volume per symbol."""
    return bars.vwap_daily(tables.trade_history(spark, data_dir))


def rolling_volume_5m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume and trades over five-minute windows sliding by one minute."""
    return bars.rolling_volume(tables.trade_history(spark, data_dir), window_minutes=5)


def top_symbols_by_notional_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten symbols with the largest notional on each day."""
    return bars.top_symbols_by_notional_daily(tables.trade_history(spark, data_dir), top=10)


def symbol_activity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """All symbols dense-ranked by their number of warehouse trades."""
    return bars.symbol_activity_rank(tables.trade_history(spark, data_dir))


def trade_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable trade with the previous trade's price and the return."""
    return sequence.trade_returns(tables.trade_history(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose price moved more than 20% from the previous trade."""
    return sequence.price_spikes(sequence.trade_returns(tables.trade_history(spark, data_dir)), 0.2)


def trade_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of trades separated by more than a minute of silence."""
    return sequence.trade_bursts(tables.trade_history(spark, data_dir), silence_ms=60_000)


def quiet_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of more than five minutes without a trade, per symbol."""
    return sequence.quiet_gaps(tables.trade_history(spark, data_dir), min_gap_ms=300_000)


def daily_close_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily close and its return from the previous bar day's close."""
    return sequence.daily_close_returns(bars.ohlcv_bars_daily(tables.trade_history(spark, data_dir)))


def asof_prices_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed symbol's last traded price at each hour mark."""
    return reference.asof_prices_hourly(tables.trade_history(spark, data_dir), tables.listings(spark, data_dir))


def notional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notional by day, venue and security type, with subtotals and a grand total."""
    return reference.notional_rollup(tables.trade_history(spark, data_dir), tables.listings(spark, data_dir))


def trades_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded trades with their listing's type, currency and venue."""
    return reference.trades_enriched(decoded_wire(spark, data_dir), tables.listings(spark, data_dir))


def unknown_symbol_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade symbols missing from the listings, with counts and first and last times."""
    return reference.unknown_symbol_trades(decoded_wire(spark, data_dir), tables.listings(spark, data_dir))


def last_trade_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest trade on the topic: its time, price and volume."""
    return summary.last_trade_per_symbol(decoded_wire(spark, data_dir))


def price_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated daily median and 95th-percentile price per symbol."""
    return sketches.price_quantiles_daily(tables.trade_history(spark, data_dir))


def approx_distinct_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct condition tags per symbol."""
    return sketches.approx_distinct_tags(decoded_wire(spark, data_dir))


def heavy_hitter_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols carrying more than 1% of decoded trades, from one sketch pass."""
    return sketches.heavy_hitter_symbols(decoded_wire(spark, data_dir), share=0.01)


def moving_averages_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's daily close with its simple and exponential ten-day averages."""
    return trends.moving_averages(ohlcv_bars_daily(spark, data_dir))


def notional_usd_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's daily notional in its own currency and in US dollars."""
    return trends.notional_usd_daily(tables.trade_history(spark, data_dir), tables.listings(spark, data_dir))


def live_volume_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's hourly volume on the topic beside its usual volume at that hour."""
    live = quality.trade_dedup(tables.trade_wire(spark, data_dir), ["timestamp"])
    return trends.live_volume_vs_history(live, tables.trade_history(spark, data_dir))


def trades_near_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades within a minute of each price spike of their symbol, to tell real moves from bad ticks."""
    history = tables.trade_history(spark, data_dir)
    return swings.trades_near_spikes(history, sequence.price_spikes(sequence.trade_returns(history)))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's largest fall from a price to a later one."""
    return swings.max_drawdown(tables.trade_history(spark, data_dir))


def price_dip_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Steady falls of at least 5 % that a steady rise made good, on one-minute closes."""
    return swings.dip_recoveries(ohlcv_bars_1m(spark, data_dir))


def large_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trades larger than 99 % of their symbol's trades."""
    return selection.large_trades(tables.trade_history(spark, data_dir))


def market_overview_24h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's last price, change, high, low and volume over the last 24 hours of the topic."""
    wire = tables.trade_wire(spark, data_dir)
    now = wire.agg(F.max("timestamp")).scalar()
    return trends.market_overview(quality.trade_dedup(wire), now, tables.listings(spark, data_dir))
