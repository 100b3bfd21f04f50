"""One-minute bars that are published once their minute is over, and again whenever a late trade changes them."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from tickflow.functions.timeutil import MS_PER_DAY, MS_PER_MINUTE, floor_ms, ms_to_timestamp
from tickflow.operators.sequence import usable_trades
from tickflow.sinks.batches import write_batch_partition
from tickflow.streaming.jobs import start_query
from tickflow.streaming.totals import added, rocksdb_state

PUBLISHED = ("open", "high", "low", "close", "volume", "trades")
Published = Row("s", "minute", *PUBLISHED, "revision")


class Bar(NamedTuple):
    """A bar's values, the times of its first and last trade, and how often it was published."""

    open_at: int
    open: float
    high: float
    low: float
    close_at: int
    close: float
    volume: float | None
    trades: int
    revision: int


def with_trade_added(bar: Bar | None, t: int, p: float, v: float | None) -> Bar:
    """The bar with one more trade, whatever the order in which trades come."""
    if bar is None:
        return Bar(t, p, p, p, t, p, v, 1, 0)
    open_at, first = min((bar.open_at, bar.open), (t, p))
    close_at, last = max((bar.close_at, bar.close), (t, p))
    high, low = max(bar.high, p), min(bar.low, p)
    return Bar(open_at, first, high, low, close_at, last, added(bar.volume, v), bar.trades + 1, bar.revision)


def minute_end(minute: int | None) -> int:
    return 0 if minute is None else minute + MS_PER_MINUTE


class RevisedBars(StatefulProcessor):
    """Keeps the bars of each symbol and day and returns each one whenever it changes or its minute is over.

    ``revision`` counts how often the bar was published; it is 0 while the
    minute can still get trades in time. A day's bars are one state value,
    read and written once a batch, with one timer for the next minute to end.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.bars = handle.getValueState("bars", "bars binary")

    def handleInputRows(self, key: tuple, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        bars = self.stored()
        timer = self.next_end(bars)
        changed: dict[int | None, Bar] = {}
        for _, _, minute, t, p, v in rows:
            bar = changed.get(minute)
            if bar is None and minute in bars:
                bar = Bar(*bars[minute])
            changed[minute] = with_trade_added(bar, t, p, v)
        watermark = timerValues.getCurrentWatermarkInMs()
        for minute, bar in changed.items():
            over = bar.revision or minute_end(minute) <= watermark
            bars[minute] = tuple(bar._replace(revision=bar.revision + 1) if over else bar)
        self.store(bars, timer)
        for minute in changed:
            yield self.output(key, minute, bars[minute])

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        bars = self.stored()
        watermark = timerValues.getCurrentWatermarkInMs()
        over = [minute for minute, bar in bars.items() if not bar[-1] and minute_end(minute) <= watermark]
        for minute in over:
            bars[minute] = (*bars[minute][:-1], 1)
        self.store(bars, expiredTimerInfo.getExpiryTimeInMs())
        for minute in over:
            yield self.output(key, minute, bars[minute])

    def stored(self) -> dict[int | None, tuple]:
        """The day's bars by minute."""
        found = self.bars.get()
        return {} if found is None else pickle.loads(found[0])

    def store(self, bars: dict[int | None, tuple], timer: int | None) -> None:
        """Keep the bars, and set a timer for the next minute to end unless it is ``timer``."""
        self.bars.update((pickle.dumps(bars),))
        following = self.next_end(bars)
        if following is not None and following != timer:
            self.handle.registerTimer(following)

    @staticmethod
    def next_end(bars: dict[int | None, tuple]) -> int | None:
        """When the first minute ends of those not published yet."""
        return min((minute_end(minute) for minute, bar in bars.items() if not bar[-1]), default=None)

    @staticmethod
    def output(key: tuple, minute: int | None, bar: tuple) -> Row:
        _, first, high, low, _, last, volume, trades, revision = bar
        return Published(key[0], minute, first, high, low, last, volume, trades, revision)

    def close(self) -> None:
        pass


def revised_bars_query(
    trades: DataFrame, path: str, checkpoint: str, delay: str = "10 minutes", trigger: dict | None = None
) -> StreamingQuery:
    """Write each batch's new and changed bars, with their ``revision``, to its own partition of ``path``.

    ``trades`` keeps each record's ``timestamp``. A minute is over when trade
    times are ``delay`` past its end; a trade with a time later than its record's counts
    as one of that time, so times in a wrong unit end no minute early. No
    trade is too late: the state keeps every bar.
    """
    start = floor_ms(F.col("t"), MS_PER_MINUTE)
    timed = usable_trades(trades).withColumn("event_time", F.least(ms_to_timestamp(F.col("t")), F.col("timestamp")))
    # Without the event time Spark has nothing by which to drop late trades.
    minute = F.when(ms_to_timestamp(start).isNotNull(), start)
    rows = timed.withWatermark("event_time", delay).select(
        "s", floor_ms(minute, MS_PER_DAY).alias("day"), minute.alias("minute"), "t", "p", "v"
    )
    schema = "s string, minute long, open double, high double, low double, close double, volume double, trades long, revision long"
    bars = rows.groupBy("s", "day").transformWithState(RevisedBars(), schema, "Update", "EventTime")

    def append(found: DataFrame, batch_id: int) -> None:
        named = found.select("s", ms_to_timestamp(F.col("minute")).alias("minute_start"), *PUBLISHED, "revision")
        write_batch_partition(named, path, batch_id)

    with rocksdb_state(trades.sparkSession):
        return start_query(bars.writeStream.outputMode("update").foreachBatch(append), checkpoint, trigger, "revised_bars")


def latest_bars(written: DataFrame) -> DataFrame:
    """Each bar as last written by :func:`revised_bars_query`, once the input has ended.

    That end publishes the bars whose minute was not over yet for the first time.
    """
    values = F.struct(*PUBLISHED, F.greatest("revision", F.lit(1)).alias("revision"))
    last = written.groupBy("s", "minute_start").agg(F.max_by(values, F.struct("batch_id", "revision")).alias("bar"))
    return last.select("s", "minute_start", "bar.*")
