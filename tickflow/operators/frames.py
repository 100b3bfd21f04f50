"""Transforms over landed socket frames.

Frames can land more than once after a reconnect, always with identical
values, so each transform keeps one row per ``frame_id``.  Because copies are
identical, every derived row is too, and a plain ``distinct`` removes them:
a hash aggregation on the output columns, with no per-column buffers.  The
de-duplication runs after routing and projection, so the shuffle carries
only small columns (ids, routes, single trades), never whole frame texts,
except for the malformed frames that are quarantined with their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions import frames as FR
from tickflow.functions.timeutil import utc_hour
from tickflow.operators.decode import with_trade
from tickflow.session import keeping_repeated_keys


def routed(frames: DataFrame, by_type: bool = False) -> DataFrame:
    """Frames with ``route`` and ``msg_type``; heartbeats are not parsed.

    With ``by_type=False`` (the feed client's rule) ``msg_type`` is null for
    heartbeats; with ``by_type=True`` heartbeats are found by parsing, so
    their type is kept.  Of a key that an object repeats, the last value
    counts.  Keeps the input columns and adds ``_json``.
    """
    frame = F.col("frame")
    if by_type:
        parsed = FR.parse_frame(frame)
    else:
        parsed = F.when(~FR.contains_ping(frame), FR.parse_frame(frame))
    # The parsed value comes out of a one-row generator, so that filters on
    # the route stay above it and do not parse the frame again.
    arrays = keeping_repeated_keys(frames).withColumn("_array", parsed)
    value = F.struct(FR.whole_value(F.col("_array")).alias("_json"))
    staged = arrays.select(*frames.columns, F.inline(F.array(value)))
    staged = staged.withColumn("msg_type", FR.message_type(F.col("_json")))
    return staged.withColumn("route", FR.route(frame, F.col("_json"), F.col("msg_type"), by_type))


def frame_routing(frames: DataFrame, by_type: bool = False) -> DataFrame:
    """One row per distinct frame_id: its route and message type."""
    return routed(frames, by_type).select("frame_id", "route", "msg_type").distinct()


def malformed_frames(frames: DataFrame) -> DataFrame:
    """Frames that cannot be processed, with their text, one row per frame_id."""
    return (
        routed(frames)
        .filter(F.col("route") == FR.MALFORMED)
        .select("frame_id", "received_at", "frame")
        .distinct()
    )


def trade_frames(frames: DataFrame) -> DataFrame:
    """Trade-routed frames (not yet de-duplicated), heartbeats dropped before parsing."""
    live = frames.filter(~FR.contains_ping(F.col("frame")))
    return routed(live).filter(F.col("route") == FR.TRADE)


def first_trades(frames: DataFrame) -> DataFrame:
    """One row per trade-routed frame_id: ``value``, its first trade as JSON text.

    The element is forwarded whole: unknown keys and explicit nulls are kept.
    """
    return trade_frames(frames).select("frame_id", FR.first_trade_text(F.col("frame")).alias("value")).distinct()


def frame_trades_all(frames: DataFrame) -> DataFrame:
    """Every object element of every trade frame's ``data``, with its position."""
    is_object = F.transform(F.try_variant_get(F.col("_json"), "$.data", "array<variant>"), FR.is_object_variant)
    both = F.arrays_zip(FR.trade_texts(F.col("frame")).alias("text"), is_object.alias("is_object"))
    elements = trade_frames(frames).select("frame_id", F.posexplode(both).alias("pos", "_elem"))
    trades = with_trade(elements.filter("_elem.is_object"), F.col("_elem.text"), ["frame_id", "pos"])
    return trades.distinct()


def _present_or(element, key: str, value, default):
    """A lookup with a default: the default applies only when the key is absent."""
    present = F.try_variant_get(element, f"$.{key}", "variant").isNotNull()
    return F.when(present, value).otherwise(default)


def _text(col):
    return F.coalesce(col.cast("string"), F.lit("None"))


def trade_log_lines(frames: DataFrame) -> DataFrame:
    """The feed client's readable view of each published trade.

    Defaults ("N/A", 0.0, 0, 0) apply to absent keys only; a key holding
    JSON null, or a value of the wrong type, gives null.
    """
    first = trade_frames(frames).select(
        "frame_id", FR.first_trade(F.col("_json")).alias("_e"), FR.first_trade_text(F.col("frame")).alias("_text")
    )
    typed = with_trade(first, F.col("_text"), ["frame_id", "_e"])
    view = typed.select(
        "frame_id",
        _present_or(F.col("_e"), "s", F.col("s"), F.lit("N/A")).alias("symbol"),
        _present_or(F.col("_e"), "p", F.col("p"), F.lit(0.0)).alias("price"),
        _present_or(F.col("_e"), "v", F.col("v"), F.lit(0.0)).alias("volume"),
        _present_or(F.col("_e"), "t", F.col("t"), F.lit(0).cast("long")).alias("timestamp"),
    )
    line = F.format_string(
        "Received trade data for %s: Price=%s, Volume=%s, Timestamp=%s",
        _text(F.col("symbol")),
        _text(F.col("price")),
        _text(F.col("volume")),
        _text(F.col("timestamp")),
    )
    return view.withColumn("line", line).distinct()


def frame_type_hourly(frames: DataFrame) -> DataFrame:
    """Frames and carried trades per UTC hour of arrival and route."""
    per_frame = routed(frames).select(
        "frame_id",
        utc_hour(F.col("received_at")).alias("hour"),
        "route",
        F.when(
            F.col("route") == FR.TRADE,
            F.coalesce(F.size(F.try_variant_get(F.col("_json"), "$.data", "array<variant>")), F.lit(0)),
        )
        .otherwise(F.lit(0))
        .cast("long")
        .alias("n_trades"),
    )
    distinct = per_frame.distinct()
    return distinct.groupBy("hour", "route").agg(
        F.count(F.lit(1)).alias("frames"),
        F.sum("n_trades").alias("trades"),
    )


def dropped_trades_by_symbol(all_trades: DataFrame) -> DataFrame:
    """Trades per symbol in frames, those published (first of their frame) and dropped."""
    return (
        all_trades.groupBy("s")
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count(F.when(F.col("pos") == 0, F.lit(1))).alias("published"),
        )
        .withColumn("dropped", F.col("trades") - F.col("published"))
    )
