"""The running summary's totals per symbol and condition tag, in Spark's own keyed state."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

TOTALS = "_psum double, _pn long, _vsum double, _tmax long, _n long"
STATE = f"s string, client string, {TOTALS}"
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started within keep their state in RocksDB, which map states need."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


def partial_totals(trades: DataFrame) -> DataFrame:
    """Trades added up per symbol and tag within each Arrow batch, so that a busy symbol shuffles few rows.

    A trade counts once for each element of ``c``, null elements included.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by(["s", "client"]).aggregate(
                [("p", "sum"), ("p", "count"), ("v", "sum"), ("t", "max"), ("client", "count")]
            )
            columns = ["s", "client", "p_sum", "p_count", "v_sum", "t_max", "client_count"]
            yield from found.select(columns).rename_columns([part.split()[0] for part in STATE.split(", ")]).to_batches()

    return trades.select("s", F.explode("c").alias("client"), "p", "t", "v").mapInArrow(add_up, STATE)


def added(one: float | None, other: float | None) -> float | None:
    """The sum of two numbers, of which a null adds nothing."""
    return other if one is None else one if other is None else one + other


def merged(old: tuple, new: tuple) -> tuple:
    """Two groups of totals as if their trades had been added up together."""
    latest = max((time for time in (old[3], new[3]) if time is not None), default=None)
    return added(old[0], new[0]), old[1] + new[1], added(old[2], new[2]), latest, old[4] + new[4]


class RunningTotals(StatefulProcessor):
    """Keeps one map per symbol, from tag to totals, and returns all of a symbol's totals when one of them changes."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getMapState("totals", "client string", TOTALS)

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: object) -> Iterator[Row]:
        new: dict[str | None, tuple] = {}
        for row in rows:
            client, totals = row[1], tuple(row[2:])
            new[client] = merged(new[client], totals) if client in new else totals
        changed = False
        for client, totals in new.items():
            old = tuple(self.totals.getValue((client,))) if self.totals.containsKey((client,)) else None
            now = totals if old is None else merged(old, totals)
            if now != old:
                self.totals.updateValue((client,), now)
                changed = True
        if changed:
            for client, totals in self.totals.iterator():
                yield Row(s=key[0], client=client[0], **dict(zip(("_psum", "_pn", "_vsum", "_tmax", "_n"), totals)))

    def close(self) -> None:
        pass


def running_totals(trades: DataFrame) -> DataFrame:
    """A stream of the current totals of every symbol that a batch changed: ``s``, ``client`` and sums.

    The rows are those of :func:`tickflow.operators.summary.summary_state`
    over all trades so far. State never expires, so late and repeated trades
    always count; per symbol it is one entry for each distinct tag.
    """
    return partial_totals(trades).groupBy("s").transformWithState(RunningTotals(), STATE, "Update", "None")
