"""Micro-batch writers for ``foreachBatch``.

A stream's micro-batch is handed to a Python callback with its batch id.
:class:`BatchWriter` wraps the actual write with the stream job's rules:

* an empty batch makes no write call;
* every write is logged with its batch id and row count, and the count is
  recorded in an optional batch log table;
* a failed write stops the query by default (``on_error="fail"``), so the
  batch is replayed from the checkpoint on restart; ``on_error="skip"``
  logs the error and moves on; the batch is then lost.

Writes are idempotent per batch id: a replayed batch overwrites the folder
of its own id instead of appending a second copy (dynamic partition
overwrite), so at-least-once delivery still lands each batch once.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger("tickflow.sinks")

ON_ERROR = ("fail", "skip")


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one batch as the ``batch_id=<id>`` partition of the folder table at ``path``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .format(fmt)
        .save(path)
    )


def append_to_path(path: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A write function appending each batch to the folder table at ``path``, idempotently."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch_partition(df, path, batch_id, fmt)

    return write


def append_with_format(fmt: str, options: dict[str, str]) -> Callable[[DataFrame, int], None]:
    """A write function appending each batch through any data source (warehouse connectors).

    A batch that is replayed after a crash between its write and its commit
    is appended again; sources that need better offer keys to merge on.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.format(fmt).options(**options).mode("append").save()

    return write


class BatchWriter:
    """``foreachBatch`` callback: skip empty batches, log, count, apply the error policy."""

    def __init__(
        self,
        write: Callable[[DataFrame, int], None],
        on_error: str = "fail",
        batch_log_path: str | None = None,
        name: str = "warehouse",
    ):
        if on_error not in ON_ERROR:
            raise ValueError(f"on_error must be one of {ON_ERROR}")
        self.write = write
        self.on_error = on_error
        self.batch_log_path = batch_log_path
        self.name = name

    def _record(self, df: DataFrame, batch_id: int, rows: int, status: str) -> None:
        if self.batch_log_path is None:
            return
        spark = df.sparkSession
        entry = spark.createDataFrame([(self.name, rows, status)], "sink string, rows long, status string")
        write_batch_partition(entry, self.batch_log_path, batch_id)

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        # The batch is cached so the count and the write read the source once.
        df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = df.count()
            if rows == 0:
                log.info("%s: batch %d is empty, no write", self.name, batch_id)
                self._record(df, batch_id, 0, "empty")
                return
            log.info("%s: writing batch %d with %d records", self.name, batch_id, rows)
            try:
                self.write(df, batch_id)
            except Exception:
                if self.on_error == "fail":
                    log.error("%s: batch %d failed; stopping so it is replayed", self.name, batch_id)
                    self._record(df, batch_id, rows, "failed")
                    raise
                log.exception("%s: batch %d failed and is skipped", self.name, batch_id)
                self._record(df, batch_id, rows, "failed")
                return
            self._record(df, batch_id, rows, "written")
        finally:
            df.unpersist()
