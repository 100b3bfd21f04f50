"""Stream readers for the trade topic and the socket frames.

In production the trade topic is read with Spark's Kafka source.  The same
records, landed as Parquet with Kafka's columns, are replayed with the file
source: one landed file or a folder of them, a few files per micro-batch.
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tickflow.schemas import FRAME_SCHEMA, WIRE_SCHEMA


def topic_stream(spark: SparkSession, fmt: str, options: dict[str, str]) -> DataFrame:
    """The trade topic from any stream source with Kafka's columns.

    With format ``kafka``, which needs Spark's Kafka connector, the options
    name the servers and the topic.  File sources get the columns as schema.
    """
    reader = spark.readStream.format(fmt).options(**options)
    return (reader if fmt == "kafka" else reader.schema(WIRE_SCHEMA)).load()


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream over ``path``: one Parquet file, or a folder of them.

    The file source watches folders, so a single file is read through its
    folder with a file-name filter. Spark tells which it is, since the path
    may be in a store that only Spark reads.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    folder, name = os.path.split(path)
    if [os.path.basename(unquote(file)) for file in spark.read.schema(schema).parquet(path).inputFiles()] == [name]:
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def wire_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed trade-topic records (Kafka's columns) replayed as a stream."""
    return parquet_stream(spark, path, WIRE_SCHEMA, max_files_per_trigger)


def frame_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed socket frames replayed as a stream: frame_id, received_at, frame."""
    return parquet_stream(spark, path, FRAME_SCHEMA, max_files_per_trigger)
