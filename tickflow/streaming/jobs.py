"""Structured Streaming jobs over the trade topic and the socket frames.

Each job takes a streaming DataFrame (from Kafka or a replayed folder, see
:mod:`tickflow.sources.streams`), applies the same transforms as the batch
queries, and starts a query with its own checkpoint folder, so a restart
resumes from the last committed batch.  ``trigger`` is passed to
``DataStreamWriter.trigger`` (for example ``{"availableNow": True}`` to
process what is there and stop); ``None`` keeps Spark's default.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickflow.functions import frames as FR
from tickflow.functions.timeutil import MS_PER_HOUR, ms_to_timestamp, timestamp_ms
from tickflow.operators import frames as frame_ops
from tickflow.operators.decode import decode_trades
from tickflow.operators.sequence import usable_trades
from tickflow.operators.summary import finish_summary
from tickflow.sinks.batches import BatchWriter, write_batch_partition
from tickflow.sinks.topics import as_json_records
from tickflow.streaming.totals import rocksdb_state, running_totals


def start_query(writer: DataStreamWriter, checkpoint: str, trigger: dict | None, name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint folder and, if given, its trigger and name."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def trades_from_topic(wire: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The stream job's decoded trades: the ``keep`` columns, then c, p, s, t, v, one row per record."""
    return decode_trades(wire, keep=keep)


# ---------------------------------------------------------------- warehouse


def warehouse_query(
    trades: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    on_error: str = "fail",
    batch_log_path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each non-empty micro-batch of trades to the warehouse table.

    ``write(batch_df, batch_id)`` performs the write (see
    :mod:`tickflow.sinks.batches`); empty batches make no write call, each
    write is logged with its row count, and ``on_error`` picks whether a
    failed write stops the query (replayed on restart) or is skipped.
    """
    writer = BatchWriter(write, on_error=on_error, batch_log_path=batch_log_path, name="warehouse")
    return start_query(trades.writeStream.outputMode("append").foreachBatch(writer), checkpoint, trigger, "warehouse")


def console_query(trades: DataFrame, checkpoint: str | None = None, rows: int = 20, trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``rows`` trades, untruncated, of each micro-batch (no checkpoint needed).

    Only those rows come to the driver; Spark's own console sink collects the whole batch there.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch: {batch_id}")
        batch.withColumn("_place", F.monotonically_increasing_id()).orderBy("_place").drop("_place").show(rows, truncate=False)

    writer = trades.writeStream.outputMode("append").foreachBatch(show)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.queryName("console").start()


# ---------------------------------------------------------------- summary


def summary_query(
    trades: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    clients: str = "list",
) -> StreamingQuery:
    """The running per-symbol summary: each micro-batch's changed rows go to ``publish(rows, batch_id)``.

    Spark keeps the totals of each symbol's tags as keyed state in the
    checkpoint, without expiry, so late and repeated records always count, a
    restart continues them, and the state of a busy symbol is no larger than
    its number of distinct tags.  ``clients`` is that of
    :func:`tickflow.operators.summary.finish_summary`.
    """

    def apply(changed: DataFrame, batch_id: int) -> None:
        publish(finish_summary(changed, clients=clients), batch_id)

    with rocksdb_state(trades.sparkSession):
        return start_query(running_totals(trades).writeStream.outputMode("update").foreachBatch(apply), checkpoint, trigger, "summary")


def summary_topic_query(
    trades: DataFrame,
    publish: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    clients: str = "list",
) -> StreamingQuery:
    """Publish each micro-batch's changed summary rows as JSON records.

    ``publish(records, batch_id)`` receives a DataFrame with one ``value``
    column (see :mod:`tickflow.sinks.topics`).
    """

    def as_records(rows: DataFrame, batch_id: int) -> None:
        publish(as_json_records(rows), batch_id)

    return summary_query(trades, as_records, checkpoint, trigger, clients)


def summary_changelog_query(trades: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's changed summary rows, with the batch id, to their own table."""

    def append(rows: DataFrame, batch_id: int) -> None:
        write_batch_partition(rows, path, batch_id)

    return summary_query(trades, append, checkpoint, trigger)


# ---------------------------------------------------------------- dedup


def dedup_query(
    wire: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Decode the topic into the warehouse, keeping each distinct record content once.

    The set of seen contents lives in the checkpointed state and is never
    expired, so a content is never emitted twice, across restarts too.
    """
    distinct = wire.filter(F.col("value").isNotNull()).select("value").dropDuplicates(["value"])
    trades = decode_trades(distinct, keep=[])
    writer = BatchWriter(write, name="dedup")
    return start_query(trades.writeStream.outputMode("append").foreachBatch(writer), checkpoint, trigger, "dedup")


def watermark_dedup_query(
    wire: DataFrame,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    delay: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Drop repeated contents, remembering each for at least ``delay`` after it arrived.

    State is bounded by a watermark on the time of arrival, so no record is
    ever too late: a first copy always passes, and a content repeated after
    its first copy was forgotten is treated as new.
    """
    recent = (
        wire.filter(F.col("value").isNotNull())
        .select("value", "timestamp", F.current_timestamp().alias("_arrived"))
        .withWatermark("_arrived", delay)
        .dropDuplicatesWithinWatermark(["value"])
    )
    trades = decode_trades(recent, keep=["timestamp"])
    writer = BatchWriter(write, name="watermark_dedup")
    return start_query(trades.writeStream.outputMode("append").foreachBatch(writer), checkpoint, trigger)


# ---------------------------------------------------------------- bars


def windowed_bars(
    trades: DataFrame, delay: str = "10 minutes", width: str = "1 minute", ahead_ms: int = MS_PER_HOUR
) -> DataFrame:
    """One-minute OHLCV bars per symbol on trade time, finalized by a watermark.

    In append mode a bar is emitted once the watermark (largest trade time
    seen minus ``delay``) passes its end; trades older than the watermark
    are dropped.  ``trades`` keeps each record's ``timestamp``: a trade more
    than ``ahead_ms`` after it has a time in a wrong unit and is set aside,
    since it would move the watermark past all others.
    """
    plausible = F.try_subtract("t", timestamp_ms(F.col("timestamp"))) <= ahead_ms
    rows = usable_trades(trades).filter(plausible).withColumn("event_time", ms_to_timestamp(F.col("t")))
    rows = rows.filter(F.col("event_time").isNotNull())
    bars = (
        rows.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", width).alias("w"), "s")
        .agg(
            F.min(F.struct("t", "p"))["p"].alias("open"),
            F.max("p").alias("high"),
            F.min("p").alias("low"),
            F.max(F.struct("t", "p"))["p"].alias("close"),
            F.sum("v").alias("volume"),
            F.count(F.lit(1)).alias("trades"),
        )
    )
    return bars.select(
        "s",
        F.col("w.start").alias("minute_start"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        "trades",
    )


def windowed_bars_query(
    trades: DataFrame, path: str, checkpoint: str, delay: str = "10 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Append finalized one-minute bars to a folder table, one partition per batch."""

    def append(df: DataFrame, batch_id: int) -> None:
        if not df.isEmpty():
            write_batch_partition(df, path, batch_id)

    return start_query(windowed_bars(trades, delay).writeStream.outputMode("append").foreachBatch(append), checkpoint, trigger)


# ---------------------------------------------------------------- frames


def feed_query(
    frames: DataFrame,
    publish: Callable[[DataFrame, int], None],
    tables_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """The feed client as a stream: landed frames to trade-topic records.

    Heartbeats are dropped before parsing; each remaining frame is routed.
    Per micro-batch, under ``tables_path``: malformed frames go to
    ``quarantine``, and the route and type of every frame that is not a trade
    to ``routing_log``.  Each trade frame's first trade is published as a
    keyless JSON record (``publish(records, batch_id)`` gets ``frame_id`` and
    ``value``).

    Every frame counts once, however late it arrives: the stream's state keeps
    the ids of all frames, so those landed again after a reconnect drop out.
    """
    live = frames.filter(~FR.contains_ping(F.col("frame"))).dropDuplicates(["frame_id"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = frame_ops.routed(batch).withColumn("value", FR.first_trade_text(F.col("frame"))).drop("_json").persist()
        try:
            if routed.isEmpty():
                return
            bad = routed.filter(F.col("route") == FR.MALFORMED).select("frame_id", "received_at", "frame")
            write_batch_partition(bad, f"{tables_path}/quarantine", batch_id)
            others = routed.filter(F.col("route") != FR.TRADE).select("frame_id", "received_at", "route", "msg_type")
            write_batch_partition(others, f"{tables_path}/routing_log", batch_id)
            publish(routed.filter(F.col("route") == FR.TRADE).select("frame_id", "value"), batch_id)
        finally:
            routed.unpersist()

    with rocksdb_state(frames.sparkSession):
        return start_query(live.writeStream.outputMode("append").foreachBatch(handle), checkpoint, trigger, "feed")


# ---------------------------------------------------------------- the job


def stream_job(
    wire: DataFrame,
    warehouse_write: Callable[[DataFrame, int], None],
    summary_publish: Callable[[DataFrame, int], None],
    work_path: str,
    on_error: str = "fail",
    console: bool = True,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the console, warehouse and summary queries on one trade-topic source.

    The queries are independent: each reads the source itself and keeps its
    own checkpoint under ``work_path``.
    See :func:`await_any`.
    """
    wire.sparkSession.streams.resetTerminated()
    trades = trades_from_topic(wire)
    queries = [console_query(trades, trigger=trigger)] if console else []
    queries.append(warehouse_query(trades, warehouse_write, f"{work_path}/warehouse", on_error, trigger=trigger))
    queries.append(summary_topic_query(trades, summary_publish, f"{work_path}/summary", trigger))
    return queries


def await_any(spark: SparkSession, queries: list[StreamingQuery]) -> None:
    """Block until one query ends, then stop the others; re-raise its failure.

    Queries that ended before :func:`stream_job` started these do not count.
    """
    try:
        spark.streams.awaitAnyTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish (for ``availableNow`` runs) and re-raise failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
