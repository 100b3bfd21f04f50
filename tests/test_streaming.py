import datetime as dt
import threading
import time

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tests.oracle_compare import compare
from tickflow.operators import frames as frame_ops
from tickflow.operators.bars import ohlcv_bars_1m
from tickflow.operators.decode import decode_trades
from tickflow.operators.summary import symbol_summary
from tickflow.plans import streams as plans
from tickflow.schemas import FRAME_SCHEMA, TRADE_FIELDS, WIRE_SCHEMA
from tickflow.sinks import batches
from tickflow.sinks.topics import topic_publisher
from tickflow.sources import streams
from tickflow.streaming import jobs
from tickflow.streaming.__main__ import main as stream_command

ONCE = {"availableNow": True}


def land(df, path, slices=4):
    """Lands records as files in order of arrival, so that a stream takes a file per batch."""
    times = F.unix_micros("timestamp")
    cuts = df.select(times.cast("double").alias("x")).approxQuantile("x", [i / slices for i in range(1, slices)], 0.001)
    for low, high in zip([float("-inf"), *cuts], [*cuts, float("inf")]):
        df.where((times > low) & (times <= high)).coalesce(1).write.mode("append").parquet(path)
    return path


def rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def summary_rows(df):
    return rows(df, ["s", "avg_price", "total_volume", "latest_timestamp", "clients"])


def test_stream_summary_equals_batch(spark, sf0001):
    streamed = plans.summary_to_topic(spark, sf0001)
    batch = symbol_summary(decode_trades(spark.read.parquet(f"{sf0001}/trade_wire.parquet")))
    assert not compare(summary_rows(streamed), summary_rows(batch))


def test_summary_restart_continues_totals(spark, sf0001):
    out = plans.summary_restart_check(spark, sf0001).collect()
    assert out and all(r.matches_batch for r in out)


def test_changelog_last_rows_are_final(spark, sf0001, scratch):
    wire = spark.read.parquet(f"{sf0001}/trade_wire.parquet")
    trades = jobs.trades_from_topic(streams.wire_stream(spark, land(wire, f"{scratch}/topic"), 1))
    query = jobs.summary_changelog_query(trades, f"{scratch}/log", f"{scratch}/ck", ONCE)
    jobs.await_all([query])
    log = spark.read.parquet(f"{scratch}/log")
    assert log.select("batch_id").distinct().count() > 1
    last = log.groupBy(F.col("s").alias("_s")).agg(F.max(F.struct("batch_id", *[c for c in log.columns if c != "batch_id"])).alias("r"))
    batch = symbol_summary(decode_trades(wire))
    assert not compare(summary_rows(last.select("r.*")), summary_rows(batch))


def topic_rows(values, start=0):
    """Made-up trade-topic records, one a minute."""
    noon = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
    return [
        (None, bytearray(value, "utf-8"), "trades", 0, start + n, noon + dt.timedelta(minutes=start + n), 0)
        for n, value in enumerate(values)
    ]


def run_batches(spark, path, schema, batches_of_rows, start):
    """Lands and streams one batch after the other, with a restart between them."""
    for rows_of_batch in batches_of_rows:
        spark.createDataFrame(rows_of_batch, schema).coalesce(1).write.mode("append").parquet(path)
        jobs.await_all([start()])


def test_summary_state_survives_untagged_batches_and_replays(spark, scratch):
    trades = [
        ['{"s":"A","p":1,"v":1,"t":1}', '{"s":"B","c":[],"p":1}'],
        ['{"s":"A","c":["x","x",null],"p":2,"v":1,"t":2}', '{"c":["y"],"p":5}', '{"s":"B","c":[null],"v":2}'],
        ['{"s":"A","c":["w"],"p":5,"v":3,"t":1}', '{"s":"B","p":9}'],
    ]
    topic, published = f"{scratch}/topic", f"{scratch}/published"

    def publish(df, batch_id):
        batches.write_batch_partition(df, published, batch_id)

    def start():
        stream = jobs.trades_from_topic(streams.wire_stream(spark, topic, 1))
        return jobs.summary_topic_query(stream, publish, f"{scratch}/ck", ONCE, "counts")

    run_batches(spark, topic, WIRE_SCHEMA, [topic_rows(part, 10 * n) for n, part in enumerate(trades)], start)
    final = {r.s: tuple(r)[1:] for r in plans.read_final_summary(spark, published, plans.TAG_COUNTS).collect()}
    assert final == {
        "A": (2.75, 6.0, 2, [("w", 1), ("x", 2)]), None: (5.0, None, None, [("y", 1)]), "B": (None, 2.0, None, [])
    }
    changed = {(r.batch_id, r.s) for r in spark.read.parquet(published).select("batch_id", F.get_json_object("value", "$.s").alias("s")).collect()}
    assert changed == {(1, "A"), (1, None), (1, "B"), (2, "A")}


def test_batch_writer_skips_empty_batches(spark, scratch):
    calls = []
    writer = batches.BatchWriter(lambda df, i: calls.append(i), batch_log_path=f"{scratch}/log")
    writer(spark.range(0), 0)
    writer(spark.range(3), 1)
    assert calls == [1]
    log = {r.batch_id: (r.rows, r.status) for r in spark.read.parquet(f"{scratch}/log").collect()}
    assert log == {0: (0, "empty"), 1: (3, "written")}


def test_batch_writer_error_policies(spark, scratch):
    def broken(df, batch_id):
        raise OSError("warehouse unavailable")

    with pytest.raises(OSError):
        batches.BatchWriter(broken, on_error="fail")(spark.range(2), 0)
    batches.BatchWriter(broken, on_error="skip", batch_log_path=f"{scratch}/log")(spark.range(2), 0)
    (entry,) = spark.read.parquet(f"{scratch}/log").collect()
    assert entry.status == "failed"


def test_warehouse_stream_restart_no_loss_no_repeat(spark, sf0001, scratch):
    wire = spark.read.parquet(f"{sf0001}/trade_wire.parquet")
    middle = wire.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).collect()[0][0]
    source = f"{scratch}/topic"
    wire.filter(F.unix_micros("timestamp") <= middle).write.parquet(source)
    write = batches.append_to_path(f"{scratch}/warehouse")

    def run():
        trades = jobs.trades_from_topic(streams.wire_stream(spark, source, 1))
        jobs.await_all([jobs.warehouse_query(trades, write, f"{scratch}/ck", trigger=ONCE)])

    run()
    first = spark.read.parquet(f"{scratch}/warehouse").count()
    wire.filter(F.unix_micros("timestamp") > middle).write.mode("append").parquet(source)
    run()
    stored = spark.read.parquet(f"{scratch}/warehouse")
    assert 0 < first < stored.count()
    assert not compare(rows(stored, TRADE_FIELDS), rows(decode_trades(wire), TRADE_FIELDS))


def test_replayed_batch_overwrites_its_own_partition(spark, scratch):
    write = batches.append_to_path(f"{scratch}/table")
    write(spark.range(3), 7)
    write(spark.range(3), 7)
    write(spark.range(2), 8)
    assert spark.read.parquet(f"{scratch}/table").count() == 5


def test_stream_dedup_matches_batch_and_survives_restart(spark, sf0001, scratch):
    wire = spark.read.parquet(f"{sf0001}/trade_wire.parquet")
    source = f"{scratch}/topic"
    wire.write.parquet(source)
    write = batches.append_to_path(f"{scratch}/warehouse")

    def run():
        jobs.await_all([jobs.dedup_query(streams.wire_stream(spark, source), write, f"{scratch}/ck", ONCE)])

    run()
    # The same contents landed again after a restart are not emitted twice.
    wire.write.mode("append").parquet(source)
    run()
    got = spark.read.parquet(f"{scratch}/warehouse")
    distinct = wire.filter(F.col("value").isNotNull()).select("value").distinct()
    assert got.count() == distinct.count()
    assert not compare(rows(got, TRADE_FIELDS), rows(decode_trades(distinct, keep=[]), TRADE_FIELDS))


def test_watermark_dedup_keeps_late_first_copies(spark, scratch):
    values = [[f'{{"t":{n}}}' for n in part] for part in ([50, 51], [1, 50], [2, 51, 1])]
    topic, stored = f"{scratch}/topic", f"{scratch}/warehouse"

    def start():
        wire = streams.wire_stream(spark, topic, 1)
        return jobs.watermark_dedup_query(wire, batches.append_to_path(stored), f"{scratch}/ck", trigger=ONCE)

    # The later batches were created hours before the first one.
    parts = [topic_rows(part, start) for part, start in zip(values, (600, 0, 10))]
    run_batches(spark, topic, WIRE_SCHEMA, parts, start)
    assert sorted(r.t for r in spark.read.parquet(stored).collect()) == [1, 2, 50, 51]


def test_feed_stream_matches_batch(spark, sf0001, scratch):
    frames = spark.read.parquet(f"{sf0001}/feed_frames.parquet")
    published = plans.feed_to_trade_topic(spark, sf0001).collect()
    assert len({r.frame_id for r in published}) == len(published)
    assert {r.frame_id: r.value for r in published} == {r.frame_id: r.value for r in frame_ops.first_trades(frames).collect()}


def test_feed_stream_takes_late_frames_once(spark, scratch):
    """Made-up frames: new ones that arrive two days late, and frames landed again in later batches."""
    noon = dt.datetime(2026, 3, 4, 12, tzinfo=dt.timezone.utc)

    def frame(number, text='{"type":"trade","data":[{"s":"A"}]}'):
        return (number, noon - dt.timedelta(hours=number), text)

    parts = [[frame(0), frame(1, "broken"), frame(0)], [frame(48), frame(49, "{"), frame(0)], [frame(48), frame(1, "broken"), frame(2, "ping")]]
    landed, topic = f"{scratch}/frames", f"{scratch}/topic"

    def start():
        stream = streams.frame_stream(spark, landed, 1)
        return jobs.feed_query(stream, batches.append_to_path(topic), f"{scratch}/tables", f"{scratch}/ck", ONCE)

    run_batches(spark, landed, FRAME_SCHEMA, parts, start)
    assert sorted(r.frame_id for r in spark.read.parquet(topic).collect()) == [0, 48]
    assert sorted(r.frame_id for r in spark.read.parquet(f"{scratch}/tables/quarantine").collect()) == [1, 49]


def test_published_frames_decode_back(spark, sf0001):
    got = plans.feed_trade_topic_stream(spark, sf0001)
    assert got.columns == ["frame_id", "value", *TRADE_FIELDS]
    for r in got.collect():
        c, p, s, t, v = bf.decode(r.value.encode())
        assert (r.c, r.s, r.t) == (c, s, t) and bf.same_float(r.p, p) and bf.same_float(r.v, v)


def test_windowed_bars_equal_batch_bars(spark, scratch):
    """One made-up trade a minute; one time in microseconds must not close the other bars."""
    values = [f'{{"s":"A","p":{n + 1},"v":1,"t":{1772452800000 + 60000 * n}}}' for n in range(60)]
    values[10] = '{"s":"A","p":1,"v":1,"t":1772452800000000}'
    topic = f"{scratch}/topic"

    def start():
        trades = jobs.trades_from_topic(streams.wire_stream(spark, topic, 1), ["timestamp"])
        return jobs.windowed_bars_query(trades, f"{scratch}/bars", f"{scratch}/ck", trigger=ONCE)

    run_batches(spark, topic, WIRE_SCHEMA, [topic_rows(values[n : n + 20], n) for n in (0, 20, 40)], start)
    bars = spark.read.parquet(f"{scratch}/bars").drop("batch_id")
    history = decode_trades(spark.createDataFrame(topic_rows(values), WIRE_SCHEMA), [])
    final = F.col("minute_start") < F.lit(dt.datetime(2026, 3, 2, 12, 49, tzinfo=dt.timezone.utc))
    want = ohlcv_bars_1m(history).where(final)
    assert want.count() == 48
    assert not compare([tuple(r) for r in bars.select(want.columns).collect()], [tuple(r) for r in want.collect()])


def test_stream_job_entry_runs_every_query(spark, sf0001):
    report = {r.query: r for r in plans.stream_job_entry(spark, sf0001).collect()}
    assert set(report) == {"console", "warehouse", "summary"}
    n = spark.read.parquet(f"{sf0001}/trade_wire.parquet").count()
    assert report["warehouse"].warehouse_rows == n
    assert all(r.input_rows == n for r in report.values())


def test_stream_job_reads_one_file_by_its_url(spark, sf0001):
    report = {r.query: r for r in plans.stream_job_entry(spark, f"file://{sf0001}").collect()}
    n = spark.read.parquet(f"{sf0001}/trade_wire.parquet").count()
    assert {name: r.input_rows for name, r in report.items()} == {"console": n, "warehouse": n, "summary": n}
    assert all(r.warehouse_rows == n for r in report.values())


def test_console_brings_only_the_shown_rows_to_the_driver(spark, scratch, capsys):
    spark.range(4000, numPartitions=2).selectExpr("id", "repeat(uuid(), 30) as text").write.parquet(f"{scratch}/rows")
    conf = spark.sparkContext._jsc.sc().conf()
    before = conf.get("spark.driver.maxResultSize", "1g")
    conf.set("spark.driver.maxResultSize", "1m")
    try:
        query = jobs.console_query(spark.readStream.schema("id long, text string").parquet(f"{scratch}/rows"), rows=5, trigger=ONCE)
        jobs.await_all([query])
    finally:
        conf.set("spark.driver.maxResultSize", before)
    printed = capsys.readouterr().out
    assert "Batch: 0" in printed and "only showing top 5 rows" in printed
    assert sum(p["numInputRows"] for p in query.recentProgress) == 4000


def test_await_any_waits_after_earlier_streams(spark, sf0001, scratch):
    plans.batch_row_counts(spark, sf0001)
    wire = streams.wire_stream(spark, f"{sf0001}/trade_wire.parquet")
    queries = jobs.stream_job(
        wire, batches.append_to_path(f"{scratch}/warehouse"), lambda df, i: df.count(), f"{scratch}/job", console=False
    )
    stopper = threading.Timer(8, queries[0].stop)
    stopper.start()
    began = time.monotonic()
    jobs.await_any(spark, queries)
    assert time.monotonic() - began > 6
    assert not any(q.isActive for q in queries)
    assert spark.read.parquet(f"{scratch}/warehouse").count() > 0


def test_sink_error_policies_through_an_outage(spark, sf0001):
    log = {(r.policy, r.attempt, r.batch_id): (r.status, r.warehouse_rows) for r in plans.sink_error_policy(spark, sf0001).collect()}
    n = spark.read.parquet(f"{sf0001}/trade_wire.parquet").count()
    assert log == {("skip", 1, 0): ("failed", 0), ("fail", 1, 0): ("failed", 0), ("fail", 2, 0): ("written", n)}


def test_warehouse_query_returns_every_record(spark, sf0001):
    stored = plans.trade_topic_to_warehouse(spark, sf0001)
    want = decode_trades(spark.read.parquet(f"{sf0001}/trade_wire.parquet"))
    assert stored.columns == want.columns
    assert not compare(rows(stored, TRADE_FIELDS), rows(want, TRADE_FIELDS))


def test_writers_through_a_data_source(spark, scratch):
    batches.append_with_format("parquet", {"path": f"{scratch}/table"})(spark.range(3), 0)
    topic_publisher("parquet", {"path": f"{scratch}/topic"})(spark.range(2).withColumn("value", F.lit("{}")), 0)
    assert spark.read.parquet(f"{scratch}/table").count() == 3
    assert spark.read.parquet(f"{scratch}/topic").columns == ["value"]


def test_stream_command_continues_where_it_stopped(spark, sf0001, scratch):
    topic = land(spark.read.parquet(f"{sf0001}/trade_wire.parquet"), f"{scratch}/topic", 2)
    command = ["--source", "parquet", "--source-option", f"path={topic}", "--source-option", "maxFilesPerTrigger=1"]
    command += ["--warehouse-option", f"path={scratch}/warehouse", "--summary", "parquet", "--summary-option", f"path={scratch}/summary"]
    for _ in range(2):
        stream_command([*command, "--work", f"{scratch}/work", "--once"])
        assert spark.read.parquet(f"{scratch}/warehouse").count() == spark.read.parquet(topic).count()
        assert spark.read.parquet(f"{scratch}/summary").count() > 0
