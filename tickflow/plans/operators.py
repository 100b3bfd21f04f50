"""Single-step queries: each exposes one building block of the pipeline on the landed tables.

They make each stage of the feed and stream jobs inspectable on its own:
the scans, the decoding steps, the routing steps and the record encodings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.functions import decode as D
from tickflow.functions import frames as FR
from tickflow.operators import frames as frame_ops
from tickflow.operators import watchlist as wl
from tickflow.operators.summary import symbol_summary
from tickflow.plans.decoding import decoded_wire
from tickflow.schemas import TRADE_FIELDS, WIRE_ID
from tickflow.sinks.topics import as_json_records
from tickflow.sources import tables


def frame_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed socket frames, one row per message as received."""
    return tables.feed_frames(spark, data_dir).select("frame_id", "received_at", "frame")


def topic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-topic records with Kafka's columns."""
    return tables.trade_wire(spark, data_dir)


def heartbeat_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frames left after dropping heartbeats (text containing ``ping``), before any parsing."""
    frames = tables.feed_frames(spark, data_dir)
    return frames.filter(~FR.contains_ping(F.col("frame"))).select("frame_id", "received_at", "frame")


def frame_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each frame parsed as one standard JSON value: ``valid`` and the parsed value re-serialized."""
    arrays = tables.feed_frames(spark, data_dir).select("frame_id", FR.parse_frame(F.col("frame")).alias("_array"))
    parsed = arrays.select("frame_id", FR.whole_value(F.col("_array")).alias("_j"))
    return parsed.select("frame_id", F.col("_j").isNotNull().alias("valid"), F.to_json("_j").alias("json"))


def first_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first trade of each trade frame, as JSON text."""
    return frame_ops.first_trades(tables.feed_frames(spark, data_dir))


def trade_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade-topic records the feed client publishes: no key, the first trade as UTF-8 bytes."""
    firsts = frame_ops.first_trades(tables.feed_frames(spark, data_dir))
    return firsts.select("frame_id", F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"))


def trade_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed client's default-filled view of each published trade."""
    lines = frame_ops.trade_log_lines(tables.feed_frames(spark, data_dir))
    return lines.select("frame_id", "symbol", "price", "volume", "timestamp")


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value bytes as UTF-8 text (invalid bytes replaced)."""
    wire = tables.trade_wire(spark, data_dir)
    return wire.select(*WIRE_ID, D.payload_text(F.col("value")).alias("raw"))


def json_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position (1-based, 0 if none) of the first ``{`` in each record's text."""
    text = payload_decode(spark, data_dir)
    return text.select(*WIRE_ID, D.json_start(F.col("raw")).alias("start_idx"))


def json_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON text the decoder parses: at most 1000 characters from the first ``{``."""
    text = payload_decode(spark, data_dir)
    return text.select(*WIRE_ID, D.json_slice(F.col("raw")).alias("json_str"))


def trade_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's parsed trade as one struct (never null; fields may be)."""
    return decoded_wire(spark, data_dir).select(*WIRE_ID, F.struct(*TRADE_FIELDS).alias("parsed"))


def trade_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five trade columns the stream job writes, one row per record, none dropped."""
    return decoded_wire(spark, data_dir).select(*TRADE_FIELDS)


def summary_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each per-symbol summary row as the JSON text published to the summary topic."""
    return as_json_records(symbol_summary(decoded_wire(spark, data_dir)))


def watchlist_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every watchlist setting split at commas into positioned entries."""
    return wl.watchlist_entries(tables.watch_settings(spark, data_dir))


def _summary_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    return symbol_summary(decoded_wire(spark, data_dir)).select("s", column)


def avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag-weighted mean price per symbol."""
    return _summary_column(spark, data_dir, "avg_price")


def total_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag-weighted total volume per symbol."""
    return _summary_column(spark, data_dir, "total_volume")


def latest_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest trade time per symbol among tagged trades."""
    return _summary_column(spark, data_dir, "latest_timestamp")


def tag_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null tag per symbol, repeats kept, sorted."""
    return _summary_column(spark, data_dir, "clients")
