"""Data-quality checks on the trade topic and the warehouse table.

Each check is a grouped aggregation arranged so the expensive shuffle moves
as little as possible: counts are pre-aggregated per (day, symbol) or per
(value, day) before any join, and joins touch only those small aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import decode as D
from tickflow.functions.timeutil import utc_date_of_timestamp, utc_hour
from tickflow.operators.decode import decode_trades
from tickflow.operators.reference import listed_symbols
from tickflow.schemas import TRADE_FIELDS, WIRE_ID
from tickflow.session import keeping_repeated_keys

# Plausible trade times: epoch milliseconds in [2026-01-01, 2027-01-01) UTC.
PLAUSIBLE_FROM_MS = 1_767_225_600_000
PLAUSIBLE_UNTIL_MS = 1_798_761_600_000


def duplicate_records(wire: DataFrame) -> DataFrame:
    """Non-null values carried by more than one record, with copies and time span."""
    groups = wire.filter(F.col("value").isNotNull()).groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
    return groups.filter(F.col("copies") > 1)


def first_copies(wire: DataFrame) -> DataFrame:
    """One record per distinct non-null value: the first by (timestamp, partition, offset)."""
    firsts = wire.filter(F.col("value").isNotNull()).groupBy("value").agg(
        F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("_first")
    )
    return firsts.select("_first.*", "value")


def trade_dedup(wire: DataFrame, keep: Sequence[str] = tuple(WIRE_ID)) -> DataFrame:
    """The first copy of each distinct value, decoded; redelivered copies are dropped."""
    return decode_trades(first_copies(wire), keep)


def payload_fields(wire: DataFrame) -> DataFrame:
    """The top-level keys of the records' JSON objects by type of value, with counts and record times.

    The object begins at the first ``{``, has no length limit, and what
    follows it is ignored. Of a key that an object repeats, the last value
    counts.
    """
    text = D.json_slice(D.payload_text(F.col("value")), max_chars=None)
    entries = F.map_entries(F.from_json(text, "map<string,variant>"))
    parsed = keeping_repeated_keys(wire).where(F.col("value").isNotNull()).select("timestamp", entries.alias("_entries"))
    keys = parsed.withColumn("_keys", F.transform("_entries", lambda entry: entry["key"]))
    last = F.filter(
        "_entries", lambda entry, at: ~F.array_contains(F.slice("_keys", at + 2, F.size("_keys")), entry["key"])
    )
    fields = keys.select("timestamp", F.explode(last).alias("_entry"))
    kind = D.variant_kind(F.col("_entry.value"))
    named = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}
    label = F.when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object")
    for name, short in named.items():
        label = label.when(kind == name, short)
    return fields.groupBy(F.col("_entry.key").alias("field"), label.otherwise("number").alias("type")).agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp")
    )


def warehouse_duplicate_rows(history: DataFrame) -> DataFrame:
    """Groups of two or more equal warehouse rows (nulls equal, NaN equal), not all-null."""
    rows = history.filter(~D.all_null(F.struct(*TRADE_FIELDS)))
    groups = rows.groupBy(*TRADE_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") > 1)


def ingest_lag_hourly(trades: DataFrame, late_ms: int = 60_000) -> DataFrame:
    """Per arrival hour: records with a trade time, mean and max lag, and late ones."""
    from tickflow.operators.sketches import ingest_lag

    return (
        ingest_lag(trades)
        .groupBy("hour")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.avg("lag_ms").alias("avg_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.count(F.when(F.col("lag_ms") > late_ms, F.lit(1))).alias("late_records"),
        )
    )


def partition_load_hourly(wire: DataFrame) -> DataFrame:
    """Records, value bytes and offset range per topic partition and UTC hour."""
    rows = wire.select(
        "topic",
        "partition",
        utc_hour(F.col("timestamp")).alias("hour"),
        F.coalesce(F.length("value"), F.lit(0)).cast("long").alias("_bytes"),
        "offset",
    )
    return rows.groupBy("topic", "partition", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("_bytes").alias("value_bytes"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
    )


def timestamp_unit_check(trades: DataFrame) -> DataFrame:
    """Records whose t is not a plausible epoch-millisecond time, with the likely unit."""
    t = F.col("t")

    def between(lo: int, hi: int):
        return (t >= F.lit(lo)) & (t < F.lit(hi))

    in_ms = between(PLAUSIBLE_FROM_MS, PLAUSIBLE_UNTIL_MS)
    in_s = between(PLAUSIBLE_FROM_MS // 1000, PLAUSIBLE_UNTIL_MS // 1000)
    in_us = between(PLAUSIBLE_FROM_MS * 1000, PLAUSIBLE_UNTIL_MS * 1000)
    guess = F.when(in_s, F.lit("seconds")).when(in_us, F.lit("microseconds")).otherwise(F.lit("unknown"))
    rows = trades.filter(t.isNotNull() & ~in_ms)
    return rows.select("topic", "partition", "offset", "s", "t", guess.alias("guessed_unit"))


def repeated_values_by_day(wire: DataFrame) -> DataFrame:
    """Per UTC arrival day: records whose value repeats an earlier record's value.

    Earlier means smaller (timestamp, partition, offset).  Counted per
    (value, day) first, so only one row per distinct value and day is
    shuffled twice; the first copy of each value is not counted.
    """
    rows = wire.filter(F.col("value").isNotNull()).select(
        "value",
        utc_date_of_timestamp(F.col("timestamp")).alias("day"),
        F.struct("timestamp", "partition", "offset").alias("_key"),
    )
    per_day = rows.groupBy("value", "day").agg(F.count(F.lit(1)).alias("_n"), F.min("_key").alias("_first_key"))
    per_value = per_day.groupBy("value").agg(
        F.min("_first_key").alias("_first"),
        F.collect_list(F.struct("day", "_n", "_first_key")).alias("_days"),
    )
    days = per_value.select("_first", F.explode("_days").alias("_d"))
    repeated = days.select(
        F.col("_d.day").alias("day"),
        (F.col("_d._n") - F.when(F.col("_d._first_key") == F.col("_first"), 1).otherwise(0)).alias("_rep"),
    )
    return repeated.groupBy("day").agg(F.sum("_rep").alias("repeated_value"))


def trade_quality_report(wire: DataFrame, listings: DataFrame) -> DataFrame:
    """Per UTC arrival day, records failing each validation rule.

    undecodable: all five fields null.  Among the others: null_symbol,
    unlisted_symbol, bad_price (null, NaN or <= 0), null_volume,
    zero_volume, null_time.  repeated_value: see
    :func:`repeated_values_by_day`.  A record may count under several rules.
    """
    decoded = decode_trades(wire.withColumn("day", utc_date_of_timestamp(F.col("timestamp"))), keep=["day"])
    rows = decoded.select("day", F.struct(*TRADE_FIELDS).alias("_t"))
    ok = ~D.all_null(F.col("_t"))
    p, v = F.col("_t.p"), F.col("_t.v")

    def n(cond):
        return F.count(F.when(cond, F.lit(1)))

    per_symbol = rows.groupBy("day", F.col("_t.s").alias("s")).agg(
        F.count(F.lit(1)).alias("records"),
        n(~ok).alias("undecodable"),
        n(ok & F.col("_t.s").isNull()).alias("null_symbol"),
        n(ok & F.col("_t.s").isNotNull()).alias("_named"),
        n(ok & (p.isNull() | F.isnan(p) | (p <= 0))).alias("bad_price"),
        n(ok & v.isNull()).alias("null_volume"),
        n(ok & (v == 0)).alias("zero_volume"),
        n(ok & F.col("_t.t").isNull()).alias("null_time"),
    )
    listed = listed_symbols(listings)
    flagged = per_symbol.join(listed, per_symbol["s"] == listed["_listed"], "left")
    daily = flagged.groupBy("day").agg(
        F.sum("records").alias("records"),
        F.sum("undecodable").alias("undecodable"),
        F.sum("null_symbol").alias("null_symbol"),
        F.sum(F.when(F.col("_listed").isNull(), F.col("_named")).otherwise(0)).alias("unlisted_symbol"),
        F.sum("bad_price").alias("bad_price"),
        F.sum("null_volume").alias("null_volume"),
        F.sum("zero_volume").alias("zero_volume"),
        F.sum("null_time").alias("null_time"),
    )
    repeated = repeated_values_by_day(wire)
    report = daily.join(repeated, "day", "left")
    cols = [
        "records",
        "undecodable",
        "null_symbol",
        "unlisted_symbol",
        "bad_price",
        "null_volume",
        "zero_volume",
        "null_time",
    ]
    return report.select(
        "day",
        *[F.col(c).cast("long").alias(c) for c in cols],
        F.coalesce(F.col("repeated_value"), F.lit(0)).cast("long").alias("repeated_value"),
    )
