"""Approximate aggregates with small, fixed memory per group.

Each estimate is a mergeable sketch, so Spark builds partial sketches in
every task and merges them after the shuffle; no group's rows are ever
gathered in one place.

* distinct counts: HyperLogLog++ (``approx_count_distinct``);
* quantiles: Greenwald-Khanna summaries (``percentile_approx``), which return
  observed values;
* heavy hitters: the frequent-items sketch behind ``approx_top_k``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.decode import all_null
from tickflow.functions.timeutil import timestamp_ms, utc_day, utc_hour
from tickflow.operators.sequence import usable_trades
from tickflow.schemas import TRADE_FIELDS

# Relative standard deviation of the distinct-count sketches (about 12 KB each).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_tags(trades: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated number of distinct non-null tags per symbol (null is a group)."""
    tags = trades.select("s", F.explode("c").alias("client")).filter(F.col("client").isNotNull())
    return tags.groupBy("s").agg(F.approx_count_distinct("client", rsd).cast("long").alias("n_tags"))


def active_symbols_hourly(trades: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct symbols per UTC hour of arrival."""
    rows = trades.filter(F.col("s").isNotNull()).select(utc_hour(F.col("timestamp")).alias("hour"), "s")
    return rows.groupBy("hour").agg(F.approx_count_distinct("s", rsd).cast("long").alias("symbols"))


def price_quantiles_daily(history: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact trade count and estimated median and 95th-percentile price per symbol and day."""
    rows = usable_trades(history).withColumn("day", utc_day(F.col("t")))
    agg = rows.groupBy("s", "day").agg(
        F.count(F.lit(1)).alias("trades"),
        F.percentile_approx("p", [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.select("s", "day", "trades", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def ingest_lag(trades: DataFrame) -> DataFrame:
    """Records with a trade time: arrival ``hour`` and ``lag_ms`` from trade time to the topic."""
    rows = trades.filter(F.col("t").isNotNull())
    return rows.select(
        utc_hour(F.col("timestamp")).alias("hour"),
        F.try_subtract(timestamp_ms(F.col("timestamp")), F.col("t")).alias("lag_ms"),
    )


def ingest_lag_quantiles(trades: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per arrival hour: exact record count, estimated median and 99th-percentile lag."""
    agg = ingest_lag(trades).groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag_ms", [0.5, 0.99], accuracy).alias("_q"),
    )
    return agg.select("hour", "records", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p99_ms"))


def heavy_hitter_symbols(
    trades: DataFrame,
    share: float = 0.01,
    candidates: int = 1000,
    tracked: int = 10_000,
    groups: int = 64,
) -> DataFrame:
    """Symbols carrying more than ``share`` of all decoded trades, in one pass.

    One frequent-items sketch (``tracked`` counters) is built per task; tasks
    merge theirs in ``groups`` groups, whose sketches are then merged into
    one.  The estimates err by a small fraction of N (about 3.5 / tracked).
    The sketch's ``candidates`` most frequent items are kept, which must be
    at least ``1 / share`` so that no symbol above the share is missed.
    """
    if candidates * share < 1:
        raise ValueError("candidates must be at least 1 / share")
    rows = trades.filter(~all_null(F.struct(*TRADE_FIELDS))).select("s")
    partial = rows.groupBy(F.pmod(F.spark_partition_id(), F.lit(groups)).alias("_group")).agg(
        F.count(F.lit(1)).alias("_n"), F.expr(f"approx_top_k_accumulate(s, {int(tracked)})").alias("_sketch")
    )
    sketch = partial.agg(F.sum("_n").alias("_n"), F.expr("approx_top_k_combine(_sketch)").alias("_sketch")).select(
        "_n", F.expr(f"approx_top_k_estimate(_sketch, {int(candidates)})").alias("_top")
    )
    items = sketch.select("_n", F.explode("_top").alias("_item"))
    est = items.select(
        F.col("_item")["item"].alias("s"),
        F.col("_item")["count"].cast("long").alias("est_records"),
        "_n",
    )
    return est.filter(F.col("s").isNotNull() & (F.col("est_records") > F.col("_n") * share)).select("s", "est_records")
