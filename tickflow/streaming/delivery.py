"""Watching the feed as it streams: when it was connected, and which published trades never reached the topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickflow.functions import frames as FR
from tickflow.functions.decode import all_null
from tickflow.operators.decode import decode_trades, with_trade
from tickflow.operators.frames import trade_frames
from tickflow.schemas import TRADE_FIELDS
from tickflow.sinks.batches import write_batch_partition
from tickflow.streaming.jobs import start_query

# ---------------------------------------------------------------- sessions


def distinct_frames_query(
    frames: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Write each frame's id and arrival time once, however often the frame lands."""
    distinct = frames.select("frame_id", "received_at").dropDuplicates(["frame_id"])
    return start_query(distinct.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def sessions_query(
    distinct: DataFrame, path: str, checkpoint: str, silence_seconds: int = 300, trigger: dict | None = None
) -> StreamingQuery:
    """Group frames into sessions that end when more than ``silence_seconds`` pass without one.

    ``distinct`` has one row per frame. Sessions are never closed for good: a
    frame that is read late counts at its ``received_at`` and may join two of
    them. Each batch writes all sessions anew, of which there are few, as the
    partition of its id; see :func:`latest_sessions`.
    """
    # Sessions that touch are one, so a silence of exactly this length does not end them.
    window = F.session_window("received_at", f"{silence_seconds} seconds")
    # Streams want a key beside the window; here all frames have the same.
    sessions = distinct.groupBy(window, F.col("received_at").isNotNull().alias("_received")).agg(
        F.min("received_at").alias("first_frame_at"), F.max("received_at").alias("last_frame_at"), F.count("*").alias("frames")
    ).drop("session_window", "_received")

    def replace(found: DataFrame, batch_id: int) -> None:
        write_batch_partition(found, path, batch_id)

    return start_query(sessions.writeStream.outputMode("complete").foreachBatch(replace), checkpoint, trigger)


def latest_sessions(written: DataFrame) -> DataFrame:
    """The sessions as of the last batch of :func:`sessions_query`."""
    last = written.agg(F.max("batch_id").alias("batch_id"))
    return written.join(last, "batch_id").drop("batch_id")


# ---------------------------------------------------------------- delivery


def published_trades(frames: DataFrame) -> DataFrame:
    """The trade that each trade frame publishes, with the frame's id and arrival time; none if all its fields are null."""
    first = trade_frames(frames).select("frame_id", "received_at", FR.first_trade_text(F.col("frame")).alias("_text"))
    return with_trade(first, F.col("_text"), ["frame_id", "received_at"]).where(~all_null(F.struct(*TRADE_FIELDS)))


def arrivals_query(
    published: DataFrame,
    wire: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    near: str = "10 minutes",
    delay: str = "1 day",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Write the ``frame_id`` of each published trade that a record of the trade topic equals.

    A join of two streams: all five fields must be equal, nulls and NaN
    included, and the record's time within ``near`` of the frame's arrival.
    Either side may be read first. Spark keeps both until the slower stream is
    ``delay`` further on; a partner read later than that is not found.
    """
    records = decode_trades(wire, ["timestamp"], max_chars=None).where(~all_null(F.struct(*TRADE_FIELDS)))
    sent = published.withWatermark("received_at", delay)
    come = records.select("timestamp", *[F.col(name).alias(f"_{name}") for name in TRADE_FIELDS]).withWatermark("timestamp", delay)
    span = F.expr(f"timestamp between received_at - interval {near} and received_at + interval {near}")
    for name in TRADE_FIELDS:
        span = span & F.col(name).eqNullSafe(F.col(f"_{name}"))
    arrived = sent.join(come, span).select("frame_id")
    return start_query(arrived.writeStream.outputMode("append").foreachBatch(write), checkpoint, trigger)


def missing_trades(published: DataFrame, arrived: DataFrame | None) -> DataFrame:
    """The published trades without an arrival, one row per frame however often it landed."""
    distinct = published.dropDuplicates(["frame_id"])
    return distinct if arrived is None else distinct.join(arrived.select("frame_id"), "frame_id", "left_anti")
