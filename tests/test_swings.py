"""Price swings, exact ranks and near misses against plain loops over made-up trades and listings."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tickflow.functions.timeutil import ms_to_timestamp
from tickflow.operators import swings
from tickflow.operators.bars import ohlcv_bars_1m
from tickflow.operators.sequence import price_spikes, trade_returns
from tickflow.operators.watchlist import symbol_near_misses
from tickflow.schemas import TRADE_SCHEMA

START = 1_772_452_800_000


def made_up_trades(rng, count=400, step=40_000):
    prices = [None, math.nan, math.inf, 0.0, -1.0, *[float(price) for price in range(80, 130)] * 2]
    times = [None, *[START + step * at for at in range(120)]]
    return [
        (None, rng.choice(prices), rng.choice(["A", "B", "B", "B", "a", None]), rng.choice(times), rng.choice([None, math.nan, 0.0, 1.0, 2.5]))
        for _ in range(count)
    ] + [(None, 5.0, "lone", START, 1.0), (None, 5.0, "far", 2**63 - 1, 1.0), (None, 9.0, "far", -(2**63), 1.0)]


def plain(rows):
    return sorted(repr(tuple(row)) for row in rows)


def shuffled_rows(found):
    """The rows that each shuffle wrote in the run of ``found``; a shuffle that is read again counts once."""
    found.collect()
    plan, rows = found._jdf.queryExecution().executedPlan().executedPlan(), []
    nodes = [plan]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            rows.append(node.metrics().apply("shuffleRecordsWritten").value())
        below = [node.plan()] if "QueryStage" in node.nodeName() else [node.children().apply(at) for at in range(node.children().size())]
        nodes += below
    return rows


def test_trades_near_spikes_equal_a_plain_loop(spark):
    history = spark.createDataFrame(made_up_trades(random.Random(1)), TRADE_SCHEMA)
    spikes = price_spikes(trade_returns(history))
    trades = [r for r in history.collect() if r.s is not None and r.t is not None and r.p is not None and not math.isnan(r.p)]
    want = [
        (spike.s, spike.t, spike.p, r.t, r.p, r.v) for spike in spikes.collect() for r in trades
        if r.s == spike.s and abs(r.t - spike.t) <= 60_000
    ]
    assert len(want) > 50
    assert plain(swings.trades_near_spikes(history, spikes).collect()) == plain(want)


@pytest.mark.parametrize("bucket_ms", [1, 100_000, 10**15])
def test_drawdown_equals_a_plain_loop(spark, bucket_ms):
    rows = made_up_trades(random.Random(2))
    found = {r.s: r for r in swings.max_drawdown(spark.createDataFrame(rows, TRADE_SCHEMA), bucket_ms).collect()}
    usable = [(s, t, p) for _, p, s, t, _ in rows if s is not None and t is not None and p is not None and 0 < p < math.inf]
    assert set(found) == {s for s, _, _ in usable}
    for s, row in found.items():
        falls = [1 - p2 / p1 for s1, t1, p1 in usable for s2, t2, p2 in usable if s1 == s2 == s and t1 < t2 and p2 < p1]
        largest = max(falls, default=0.0)
        assert math.isclose(row.drawdown, largest)
        pair = [1 - p2 / p1 for s1, t1, p1 in usable for s2, t2, p2 in usable if s1 == s2 == s and (t1, t2) == (row.peak_t, row.trough_t)]
        assert math.isclose(max(pair), largest) if largest else (row.peak_t, row.trough_t) == (None, None)


def test_drawdown_shuffles_each_trade_once(spark):
    prices = [(at, 100.0 + at) for at in range(5000)] + [(5000, 9000.0), (5000, 50.0), (5000, 50.0)]
    found = swings.max_drawdown(spark.createDataFrame([(None, p, "A", START + at, 1.0) for at, p in prices], TRADE_SCHEMA))
    moved = shuffled_rows(found)
    assert [tuple(row) for row in found.collect()] == [("A", 1 - 50 / 5099, START + 4999, START + 5000)]
    assert sum(moved) < 1.1 * len(prices)


def plain_dips(bars):
    found = []
    for at in range(len(bars) - 1):
        start = bars[at][1]
        if bars[at + 1][1] >= start or (at and bars[at - 1][1] > start):
            continue
        low = at + 1
        while low + 1 < len(bars) and bars[low + 1][1] < bars[low][1]:
            low += 1
        back = low
        while back + 1 < len(bars) and bars[back + 1][1] > bars[back][1] and bars[back][1] < start:
            back += 1
        if bars[back][1] >= start and bars[low][1] <= 0.95 * start:
            found.append((bars[at][0], bars[low][0], bars[back][0], start, bars[low][1], bars[back][1]))
    return found


@pytest.mark.parametrize("bucket_days", [1, 1000])
def test_dips_equal_a_plain_scan(spark, bucket_days):
    rng = random.Random(3)
    rows = [(s, START + 3_600_000 * at, float(rng.choice([90, 94, 97, 100, 100, 103]))) for s in "AB" for at in range(400) if rng.random() < 0.9]
    bars = spark.createDataFrame(rows, "s string, ms long, close double").select("s", ms_to_timestamp(F.col("ms")).alias("minute_start"), "close")
    want = [(s, *dip) for s in "AB" for dip in plain_dips([row[1:] for row in rows if row[0] == s])]
    assert len(want) > 20
    millis = [F.unix_millis(name) for name in ("dip_start", "bottom_at", "recovered_at")]
    found = swings.dip_recoveries(bars, bucket_days=bucket_days).select("s", *millis, "start_close", "bottom_close", "recovered_close")
    assert plain(found.collect()) == plain(want)


def test_dips_of_odd_trades_equal_a_plain_scan(spark):
    # Made-up trades, among them nulls, prices that are no numbers or below 0, times out of range and repeated rows.
    rows = made_up_trades(random.Random(4), count=900) * 2
    bars = ohlcv_bars_1m(spark.createDataFrame(rows, TRADE_SCHEMA))
    closes = sorted((r.s, r.ms, r.close) for r in bars.select("s", F.unix_millis("minute_start").alias("ms"), "close").collect() if r.ms is not None)
    want = [(s, *dip) for s in {s for s, _, _ in closes} for dip in plain_dips([row[1:] for row in closes if row[0] == s])]
    assert len(want) > 5
    millis = [F.unix_millis(name) for name in ("dip_start", "bottom_at", "recovered_at")]
    found = swings.dip_recoveries(bars).select("s", *millis, "start_close", "bottom_close", "recovered_close")
    assert plain(found.collect()) == plain(want)
    assert swings.dip_recoveries(bars.where("false")).count() == 0


def test_dips_shuffle_few_of_the_bars_again(spark):
    rng = random.Random(5)
    rows = [("A", START + 60_000 * at, 100 + rng.random()) for at in range(5000)] + [("B", START + 60_000 * at, p) for at, p in enumerate([100.0, 90.0, 101.0])]
    bars = spark.createDataFrame(rows, "s string, ms long, close double").select("s", ms_to_timestamp(F.col("ms")).alias("minute_start"), "close")
    found = swings.dip_recoveries(bars)
    moved = shuffled_rows(found)
    assert found.count() == 1
    assert max(moved) == len(rows) and sum(moved) < 1.1 * len(rows)


def edits_apart(one, other):
    """Whether one insertion, removal or replacement of a character turns one text into the other."""
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other)) == 1
    short, long = sorted((one, other), key=len)
    return len(long) == len(short) + 1 and any(long[:at] + long[at + 1 :] == short for at in range(len(long)))


def test_near_misses_equal_all_pairs(spark):
    listed = ["AB", "ABC", "AAB", "XYZ.A", "🙂B", "", "VENUE:AAA_BBB"]
    used = ["AB", "A", "B", "AC", "BA", "ABCD", "ABD", "AAAB", "ab", " AB", "XYZA", "XYZ.B", "🙂", "🙃B", "А" + "B", "VENUE:AAB_BBB", "x" * 20_000]
    settings = spark.createDataFrame([(1, ",".join(used + ["AC", ""]), None), (2, None, None)], "setting_id long, symbols string, updated_at timestamp")
    trades = spark.createDataFrame([("AC",), ("AC",), ("ABX",), (None,)], "s string")
    found = symbol_near_misses(settings, trades, spark.createDataFrame([(symbol,) for symbol in listed], "symbol string"))
    want = [
        (text, symbol, used.count(text) + (text == "AC"), {"AC": 2, "ABX": 1}.get(text, 0))
        for text in {*used, "ABX"} - set(listed) for symbol in listed if edits_apart(text, symbol)
    ]
    assert plain(found.collect()) == plain(want)
