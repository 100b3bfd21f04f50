"""Streaming queries, driven to completion and read back.

Each query streams the landed records from where they lie, with an
``availableNow`` trigger, into a fresh folder under the session's checkpoint
folder, and returns what the stream wrote.  The same jobs run unchanged on a
Kafka source with a continuous trigger.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.decode import decode_trades
from tickflow.operators.summary import symbol_summary
from tickflow.schemas import SUMMARY_SCHEMA, TRADE_FIELDS, WIRE_ID
from tickflow.session import new_work_dir
from tickflow.sinks import batches
from tickflow.sinks.tables import read_if_present
from tickflow.sinks.topics import folder_topic_publisher
from tickflow.sources import streams, tables
from tickflow.streaming import corrections, delivery, jobs

log = logging.getLogger("tickflow.plans")

ONCE = {"availableNow": True}
# Files per micro-batch, for topics landed as many files.
FILES_PER_BATCH = 1000
TAG_COUNTS = (
    "s string, avg_price double, total_volume double, latest_timestamp long,"
    " tag_counts array<struct<client:string,occurrences:long>>"
)
SESSIONS = "first_frame_at timestamp, last_frame_at timestamp, frames long"


def _wire_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.wire_stream(spark, tables.table_path(data_dir, "trade_wire"), FILES_PER_BATCH)


def _frame_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.frame_stream(spark, tables.table_path(data_dir, "feed_frames"), FILES_PER_BATCH)


def read_final_summary(spark: SparkSession, topic_path: str, schema=SUMMARY_SCHEMA) -> DataFrame:
    """The last published summary message per symbol, parsed back into summary rows."""
    messages = spark.read.parquet(topic_path).select("batch_id", F.from_json("value", schema).alias("m"))
    last = messages.groupBy(F.col("m.s").alias("_s")).agg(F.max_by("m", "batch_id").alias("_last"))
    return last.select("_last.*")


def trade_topic_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a warehouse table, one row per record, none dropped; the table's rows.

    The rows keep their record's topic, partition and offset, so each can be
    traced back.
    """
    work = new_work_dir(spark, "warehouse")
    trades = jobs.trades_from_topic(_wire_stream(spark, data_dir), WIRE_ID)
    write = batches.append_to_path(f"{work}/warehouse")
    jobs.await_all([jobs.warehouse_query(trades, write, f"{work}/checkpoint", trigger=ONCE)])
    return spark.read.parquet(f"{work}/warehouse").select(*WIRE_ID, *TRADE_FIELDS)


def _published_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed client over the landed frames; the records it published, with their frame ids."""
    work = new_work_dir(spark, "feed")
    publish = batches.append_to_path(f"{work}/trade_topic")
    jobs.await_all([jobs.feed_query(_frame_stream(spark, data_dir), publish, f"{work}/tables", f"{work}/checkpoint", ONCE)])
    return spark.read.parquet(f"{work}/trade_topic").select("frame_id", "value")


def feed_to_trade_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed frames to the trade topic: each trade frame's first trade as JSON."""
    return _published_feed(spark, data_dir)


def feed_trade_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed frames to the trade topic and decode the topic back, joined on the frame id."""
    records = _published_feed(spark, data_dir).withColumn("_text", F.col("value"))
    trades = decode_trades(records.withColumn("value", F.encode("value", "UTF-8")), ["frame_id", "_text"])
    return trades.withColumnRenamed("_text", "value")


def _summary_topic(spark: SparkSession, data_dir: str, clients: str) -> str:
    """Run the running summary over the topic; the folder of its messages."""
    work = new_work_dir(spark, "summary-topic")
    trades = jobs.trades_from_topic(_wire_stream(spark, data_dir))
    publish = folder_topic_publisher(f"{work}/topic")
    jobs.await_all([jobs.summary_topic_query(trades, publish, f"{work}/checkpoint", ONCE, clients)])
    return f"{work}/topic"


def summary_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the running summary over the topic, publish changes, return the final state."""
    return read_final_summary(spark, _summary_topic(spark, data_dir, "list"))


def symbol_summary_tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running summary with each tag's count instead of the repeated tag list; the final state."""
    return read_final_summary(spark, _summary_topic(spark, data_dir, "counts"), TAG_COUNTS)


def summary_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each micro-batch's changed summary rows with their batch id."""
    work = new_work_dir(spark, "summary-changelog")
    trades = jobs.trades_from_topic(_wire_stream(spark, data_dir))
    jobs.await_all([jobs.summary_changelog_query(trades, f"{work}/changelog", f"{work}/checkpoint", ONCE)])
    return spark.read.parquet(f"{work}/changelog")


def _land_in_two_parts(wire: DataFrame, folder: str, run: Callable[[], None]) -> None:
    """Lands the first half of the arrival period and calls ``run``, then does so with the rest."""
    span = wire.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).collect()[0]
    middle = span["lo"] + (span["hi"] - span["lo"]) / 2 if span["lo"] else None
    first = F.coalesce(F.col("timestamp") <= F.lit(middle), F.lit(True))
    for part in (first, ~first):
        wire.filter(part).write.mode("append").parquet(folder)
        run()


def late_trade_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one-minute bars that late trades correct, through a stop and a restart; each bar as last published."""
    work = new_work_dir(spark, "revised-bars")

    def run() -> None:
        trades = jobs.trades_from_topic(streams.wire_stream(spark, f"{work}/topic", FILES_PER_BATCH), ["timestamp"])
        jobs.await_all([corrections.revised_bars_query(trades, f"{work}/bars", f"{work}/checkpoint", trigger=ONCE)])

    _land_in_two_parts(tables.trade_wire(spark, data_dir), f"{work}/topic", run)
    return corrections.latest_bars(spark.read.parquet(f"{work}/bars"))


def summary_restart_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the running summary mid-stream, restart it on its checkpoint, return the final state.

    The first half of the arrival period is landed and processed, the query
    stops, the second half lands, and the query restarts on the same
    checkpoint.  ``matches_batch`` compares each final row with the batch
    summary over all records.
    """
    work = new_work_dir(spark, "summary-restart")
    wire = tables.trade_wire(spark, data_dir)
    source = f"{work}/topic"
    publish = folder_topic_publisher(f"{work}/summary_topic")

    def run() -> None:
        trades = jobs.trades_from_topic(streams.wire_stream(spark, source, FILES_PER_BATCH))
        jobs.await_all([jobs.summary_topic_query(trades, publish, f"{work}/checkpoint", ONCE)])

    _land_in_two_parts(wire, source, run)
    final = read_final_summary(spark, f"{work}/summary_topic")
    expected = symbol_summary(decode_trades(wire)).select(
        F.col("s").alias("_s"),
        *[F.col(c).alias(f"_{c}") for c in ("avg_price", "total_volume", "latest_timestamp", "clients")],
    )
    joined = final.join(expected, final["s"].eqNullSafe(expected["_s"]), "full")

    def close(a: str) -> F.Column:
        # Sums differ in the last bits when added in another order.
        x, y = F.col(a), F.col(f"_{a}")
        both_nan = F.isnan(x) & F.isnan(y)
        near = F.abs(x - y) <= F.lit(1e-9) * F.greatest(F.abs(x), F.abs(y), F.lit(1.0))
        return (x.isNull() & y.isNull()) | F.coalesce(both_nan | near, F.lit(False))

    matches = (
        close("avg_price")
        & close("total_volume")
        & F.col("latest_timestamp").eqNullSafe(F.col("_latest_timestamp"))
        & F.col("clients").eqNullSafe(F.col("_clients"))
        & final["s"].eqNullSafe(F.col("_s"))
    )
    return joined.select(
        F.coalesce(final["s"], F.col("_s")).alias("s"),
        *[final[c] for c in SUMMARY_SCHEMA.fieldNames() if c != "s"],
        F.coalesce(matches, F.lit(False)).alias("matches_batch"),
    )


def stream_trade_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a warehouse table keeping each distinct content once."""
    work = new_work_dir(spark, "stream-dedup")
    query = jobs.dedup_query(
        _wire_stream(spark, data_dir), batches.append_to_path(f"{work}/warehouse"), f"{work}/checkpoint", ONCE
    )
    jobs.await_all([query])
    return spark.read.parquet(f"{work}/warehouse").select(*TRADE_FIELDS)


def stream_dedup_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic dropping contents repeated within ten minutes of their arrival."""
    work = new_work_dir(spark, "stream-dedup-watermark")
    write = batches.append_to_path(f"{work}/warehouse")
    jobs.await_all(
        [jobs.watermark_dedup_query(_wire_stream(spark, data_dir), write, f"{work}/checkpoint", "10 minutes", ONCE)]
    )
    return spark.read.parquet(f"{work}/warehouse")


def windowed_bars_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one-minute bars per symbol, finalized once a ten-minute watermark passes."""
    work = new_work_dir(spark, "windowed-bars")
    trades = jobs.trades_from_topic(_wire_stream(spark, data_dir), ["timestamp"])
    jobs.await_all([jobs.windowed_bars_query(trades, f"{work}/bars", f"{work}/checkpoint", "10 minutes", ONCE)])
    return spark.read.parquet(f"{work}/bars")


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each micro-batch of the warehouse stream, as logged by its writer."""
    work = new_work_dir(spark, "batch-counts")
    trades = jobs.trades_from_topic(_wire_stream(spark, data_dir))
    write, batch_log = batches.append_to_path(f"{work}/warehouse"), f"{work}/batch_log"
    jobs.await_all([jobs.warehouse_query(trades, write, f"{work}/checkpoint", batch_log_path=batch_log, trigger=ONCE)])
    return spark.read.parquet(batch_log).select("batch_id", "sink", "rows", "status")


def failing_once(write: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``write`` during an outage: its first call fails, later ones succeed."""
    calls = []

    def attempt(df: DataFrame, batch_id: int) -> None:
        calls.append(batch_id)
        if len(calls) == 1:
            raise ConnectionError("the warehouse does not answer")
        write(df, batch_id)

    return attempt


def sink_error_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse stream through an outage of one write, under both error policies.

    With ``skip`` the failed batch is logged and the stream goes on, without
    its rows.  With ``fail`` the stream stops; after a restart the batch of
    the same id is written.  One row per policy, attempt and batch logged by
    the end of that attempt, with the warehouse rows there are then.
    """
    work = new_work_dir(spark, "sink-policy")
    logs = []
    for policy, attempts in (("skip", 1), ("fail", 2)):
        folder = f"{work}/{policy}"
        write = failing_once(batches.append_to_path(f"{folder}/warehouse"))
        for attempt in range(1, attempts + 1):
            trades = jobs.trades_from_topic(_wire_stream(spark, data_dir))
            query = jobs.warehouse_query(trades, write, f"{folder}/checkpoint", policy, f"{folder}/batch_log", ONCE)
            try:
                jobs.await_all([query])
            except Exception as err:
                log.info("policy %s, attempt %d stopped: %s", policy, attempt, type(err).__name__)
            stored = read_if_present(spark, f"{folder}/warehouse")
            rows = [row.asDict() for row in spark.read.parquet(f"{folder}/batch_log").collect()]
            found = 0 if stored is None else stored.count()
            logs += [(policy, attempt, row["batch_id"], row["rows"], row["status"], found) for row in rows]
    return spark.createDataFrame(
        logs, "policy string, attempt int, batch_id long, rows long, status string, warehouse_rows long"
    )


def stream_job_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start console, warehouse and summary queries on one source and report each one's work.

    Runs until any of them ends; since the landed records do end, the others
    are let finish theirs.
    """
    work = new_work_dir(spark, "stream-job")
    queries = jobs.stream_job(
        _wire_stream(spark, data_dir),
        batches.append_to_path(f"{work}/warehouse"),
        folder_topic_publisher(f"{work}/summary_topic"),
        f"{work}/job",
        trigger=ONCE,
    )
    spark.streams.awaitAnyTermination()
    jobs.await_all(queries)
    rows = []
    for q in queries:
        progress = q.recentProgress
        rows.append((q.name, len(progress), sum(int(p.get("numInputRows", 0)) for p in progress)))
    status = spark.createDataFrame(rows, "query string, batches int, input_rows long")
    written = spark.read.parquet(f"{work}/warehouse").count()
    published = spark.read.parquet(f"{work}/summary_topic").count()
    return status.select(
        "*",
        F.lit(written).cast("long").alias("warehouse_rows"),
        F.lit(published).cast("long").alias("summary_messages"),
    )


def feed_connection_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed frames into sessions without more than five minutes of silence."""
    work = new_work_dir(spark, "feed-sessions")
    seen = f"{work}/frames"
    write = batches.append_to_path(seen)
    jobs.await_all([delivery.distinct_frames_query(_frame_stream(spark, data_dir), write, f"{work}/distinct", ONCE)])
    if read_if_present(spark, seen) is None:
        return spark.createDataFrame([], SESSIONS)
    distinct = spark.readStream.schema("frame_id long, received_at timestamp, batch_id long").parquet(seen)
    jobs.await_all([delivery.sessions_query(distinct, f"{work}/sessions", f"{work}/checkpoint", trigger=ONCE)])
    return delivery.latest_sessions(spark.read.parquet(f"{work}/sessions"))


def published_trades_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream frames and topic side by side; the published trades that no topic record within ten minutes equals."""
    work = new_work_dir(spark, "published-trades")
    write = batches.append_to_path(f"{work}/arrived")
    published = delivery.published_trades(_frame_stream(spark, data_dir))
    jobs.await_all([delivery.arrivals_query(published, _wire_stream(spark, data_dir), write, f"{work}/checkpoint", trigger=ONCE)])
    landed = delivery.published_trades(tables.feed_frames(spark, data_dir))
    return delivery.missing_trades(landed, read_if_present(spark, f"{work}/arrived"))
