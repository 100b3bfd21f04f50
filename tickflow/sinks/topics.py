"""Publishing records to a topic.

The stream job publishes JSON text, one record per row, with no key.  With
Spark's Kafka connector that is a write in format ``kafka``; without a
broker the same records land in a folder table (``value`` text plus the
``batch_id`` that produced them), written idempotently per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.sinks.batches import write_batch_partition


def as_json_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as one JSON text ``value`` (null fields left out), optionally keyed by a column."""
    cols = [F.to_json(F.struct(*df.columns)).alias("value")]
    if key is not None:
        cols.insert(0, F.col(key).cast("string").alias("key"))
    return df.select(*cols)


def topic_publisher(fmt: str, options: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch's ``value`` records through a data source.

    With format ``kafka`` the options name the servers and the topic.
    Records carry no key, as the feed publishes them.
    """

    def publish(df: DataFrame, batch_id: int) -> None:
        df.select(F.col("value").cast("string").alias("value")).write.format(fmt).options(**options).mode("append").save()

    return publish


def folder_topic_publisher(path: str):
    """``foreachBatch`` function landing each batch's ``value`` records in a folder table."""

    def publish(df: DataFrame, batch_id: int) -> None:
        write_batch_partition(df.select("value"), path, batch_id)

    return publish
