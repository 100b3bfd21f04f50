"""Batch writes of the warehouse, quarantine, report and summary tables.

The warehouse and summary tables are views in Spark's catalog over a Parquet
folder with one partition per load. Adding rows commits a partition of its own,
so writers never touch each other's files; rewriting a table writes a new
folder and then replaces the view, so readers see all of it or none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import history
from tickflow.operators import summary as summ
from tickflow.schemas import TRADE_FIELDS
from tickflow.session import checkpoint_root

OFFSETS = "topic string, partition int, offset long"
TOTALS = ["s", "client", "_psum", "_pn", "_vsum", "_tmax", "_n"]


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The folder table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_date_partitions(df: DataFrame, path: str, date_column: str = "trade_date") -> DataFrame:
    """Write one folder per date, replacing only the dates present in ``df``; the whole table.

    Dynamic partition overwrite leaves the other dates untouched; rows with a
    null date land in Spark's default-partition folder.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_column)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# ---------------------------------------------------------------- tables


def table_folder(spark: SparkSession, name: str) -> str | None:
    """The folder that holds the rows of the table ``name``; None if there is no such table."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.sql(f"SHOW TBLPROPERTIES {name} ('folder')").first()["value"]


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """All rows of a table, as of now."""
    return spark.table(name)


def _new_load() -> str:
    return f"load-{uuid.uuid4().hex}"


def _write_loads(rows: DataFrame, folder: str) -> None:
    """Write each ``load`` of the rows as a partition, in place of an earlier try of the same load."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load").parquet(folder)


def replace_table(rows: DataFrame, name: str, root: str) -> None:
    """Make ``rows`` the whole content of the table, all at once; its files go to a new folder under ``root``."""
    folder, spark = f"{root}/{uuid.uuid4().hex}", rows.sparkSession
    rows.write.parquet(f"{folder}/load={_new_load()}")
    columns = ", ".join(f"`{column}`" for column in rows.columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('folder' = '{folder}') AS SELECT {columns} FROM parquet.`{folder}`")


def add_rows(rows: DataFrame, name: str) -> int:
    """Add ``rows`` to the table in one commit; returns how many there were.

    If the table was rewritten meanwhile, the same load goes to its new folder
    too: :func:`rewrite_table` looks for late loads after the switch, and this
    looks for the switch after the load, so one of them carries it over.
    """
    spark, load = rows.sparkSession, _new_load()
    while True:
        folder = table_folder(spark, name)
        _write_loads(rows.withColumn("load", F.lit(load)), folder)
        if table_folder(spark, name) == folder:
            return spark.read.parquet(folder).where(F.col("load") == load).count()


def rewrite_table(spark: SparkSession, name: str, root: str, change: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the table's rows by ``change(rows)`` in one commit; rows that others add meanwhile stay as they are.

    Any number of writers may add rows at that time, but rewrite a table one job at a time.
    """
    folder = table_folder(spark, name)
    before = spark.read.parquet(folder)
    loads = [row["load"] for row in before.select("load").distinct().collect()]
    replace_table(change(before.where(F.col("load").isin(loads)).drop("load")), name, root)
    _write_loads(spark.read.parquet(folder).where(~F.col("load").isin(loads)), table_folder(spark, name))


def compact_table(spark: SparkSession, name: str, root: str, file_mb: int = 256) -> None:
    """Rewrite the table's small files into few of about ``file_mb`` MB, without a shuffle or a change to any row.

    Spark packs files into read tasks by their sizes, and each task writes one file.
    """
    packing = {"spark.sql.files.maxPartitionBytes": f"{file_mb}m", "spark.sql.files.openCostInBytes": "0", "spark.sql.files.minPartitionNum": "1"}
    before = {key: spark.conf.get(key, None) for key in packing}
    try:
        for key, value in packing.items():
            spark.conf.set(key, value)
        rewrite_table(spark, name, root, lambda rows: rows)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def merge_into_warehouse(spark: SparkSession, name: str, decoded: DataFrame) -> int:
    """Add the decoded trades that the warehouse table does not hold yet; returns how many.

    A second run with the same input finds nothing new. Two runs at once lose
    nothing, but both add a trade that both were given.
    """
    return add_rows(history.new_trades(read_table(spark, name), decoded), name)


# ---------------------------------------------------------------- summary


def applied_offsets(records: DataFrame) -> DataFrame:
    """The offsets of each topic partition as bitmaps: one row, of 4 KB, per 32,768 offsets."""
    return records.groupBy("topic", "partition", F.bitmap_bucket_number("offset").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits")
    )


def not_applied(records: DataFrame, applied: DataFrame) -> DataFrame:
    """The records whose offset is in none of the ``applied`` bitmaps."""
    place = F.bitmap_bit_position("offset")
    keyed = records.withColumns({"bucket": F.bitmap_bucket_number("offset"), "_place": place})
    joined = keyed.join(applied, ["topic", "partition", "bucket"], "left")
    byte = "cast(conv(hex(substring(bits, cast(_place div 8 as int) + 1, 1)), 16, 10) as int)"
    known = F.expr(f"shiftright({byte}, cast(_place % 8 as int)) & 1") == 1
    return joined.where(~F.coalesce(known, F.lit(False))).select(*records.columns)


def seed_summary(spark: SparkSession, name: str, root: str, history_rows: DataFrame) -> None:
    """Start a summary table from warehouse rows, which carry no offsets; an existing table stays as it is."""
    if table_folder(spark, name) is None:
        state = summ.summary_state(history_rows.select(*TRADE_FIELDS))
        replace_table(state.unionByName(applied_offsets(spark.createDataFrame([], OFFSETS)), allowMissingColumns=True), name, root)


def upsert_summary(spark: SparkSession, name: str, records: DataFrame) -> int:
    """Fold decoded topic records into a summary table that :func:`seed_summary` began.

    ``records`` has topic, partition, offset and the five trade fields. Each
    call adds the partial sums of new records per (symbol, tag), and which
    offsets they had, in one commit. Each record counts once, in whatever order
    records land and however often they are offered, as long as two calls at
    once don't get the same ones. Returns the number of rows added.
    """
    checkpoint_root(spark)
    bitmaps = read_table(spark, name).where("bits is not null")
    applied = bitmaps.groupBy("topic", "partition", "bucket").agg(F.bitmap_or_agg("bits").alias("bits"))
    fresh = not_applied(records, applied).checkpoint()
    if fresh.isEmpty():
        return 0
    state = summ.summary_state(fresh.select(*TRADE_FIELDS))
    return add_rows(state.unionByName(applied_offsets(fresh), allowMissingColumns=True).checkpoint(), name)


def read_summary(spark: SparkSession, name: str) -> DataFrame:
    """The current summary rows of a table kept by :func:`upsert_summary`."""
    totals = read_table(spark, name).where("bits is null").select(*TOTALS)
    return summ.finish_summary(summ.merge_states(totals, totals.limit(0)))
