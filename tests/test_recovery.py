"""Corrected bars, recovered trades and the market overview against plain Python over the landed tables."""

import datetime as dt
import json
import math
import random
import re

import pytest

from tests import bruteforce as bf
from tests.test_streaming import ONCE, run_batches
from tickflow.operators.decode import recovered_trades
from tickflow.operators.trends import market_overview
from tickflow.plans import analytics, quality, streams as plans
from tickflow.schemas import WIRE_SCHEMA
from tickflow.sources import streams
from tickflow.streaming import corrections, jobs

NOON = dt.datetime(2026, 3, 4, 12, tzinfo=dt.timezone.utc)
NOON_MS = int(NOON.timestamp() * 1000)
NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def record(offset, value, seconds=0):
    return (None, bytearray(value, "utf-8"), "trades", 0, offset, NOON + dt.timedelta(seconds=seconds), 0)


def usable(trade):
    _, p, s, t, _ = trade
    return None not in (p, s, t) and not math.isnan(p)


def plain_bars(trades):
    groups = {}
    for _, p, s, t, v in filter(usable, trades):
        groups.setdefault((s, t - t % 60_000), []).append((t, p, v))
    bars = {}
    for key, rows in groups.items():
        prices, volumes = [p for _, p, _ in rows], [v for *_, v in rows if v is not None]
        first, last = min(row[:2] for row in rows), max(row[:2] for row in rows)
        bars[key] = (first[1], max(prices), min(prices), last[1], math.fsum(volumes) if volumes else None, len(rows))
    return bars


def same(one, other):
    return all(bf.same_float(a, b) for a, b in zip(one, other, strict=True))


def bars_by_key(rows):
    return {(row.s, row.ms): (row.open, row.high, row.low, row.close, row.volume, row.trades) for row in rows}


def test_late_trades_correct_published_bars(spark, scratch):
    def trade(offset, minute, price, arrived):
        value = json.dumps({"s": "A", "p": price, "v": 1, "t": NOON_MS + 60_000 * minute + offset})
        return record(offset, value, 60 * arrived)

    parts = [
        [trade(1, 0, 5.0, 0), trade(2, 30, 7.0, 30)],  # minute 0 is over, minute 30 is not
        [trade(3, 0, 9.0, 31), trade(4, 1, 3.0, 31)],  # both late: one correction, one first publication
        [trade(5, 0, 1.0, 32), trade(6, 60, 2.0, 60)],  # another correction; minute 30 is over now
    ]
    bars = f"{scratch}/bars"

    def start():
        trades = jobs.trades_from_topic(streams.wire_stream(spark, f"{scratch}/topic", 1), ["timestamp"])
        return corrections.revised_bars_query(trades, bars, f"{scratch}/checkpoint", trigger=ONCE)

    run_batches(spark, f"{scratch}/topic", WIRE_SCHEMA, parts, start)
    written = spark.read.parquet(bars)
    published = written.where("revision > 0").selectExpr(f"(unix_millis(minute_start) - {NOON_MS}) div 60000", "revision", "high", "low", "trades")
    assert sorted(map(tuple, published.collect())) == [
        (0, 1, 5.0, 5.0, 1), (0, 2, 9.0, 5.0, 2), (0, 3, 9.0, 1.0, 3), (1, 1, 3.0, 3.0, 1), (30, 1, 7.0, 7.0, 1),
    ]
    final = corrections.latest_bars(written).selectExpr(f"(unix_millis(minute_start) - {NOON_MS}) div 60000", "revision")
    assert sorted(map(tuple, final.collect())) == [(0, 3), (1, 1), (30, 1), (60, 1)]


def test_state_grows_with_symbols_and_days_instead_of_bars(spark, scratch):
    minutes = random.Random(3).sample(range(300), 200)
    values = [json.dumps({"s": "A", "p": 1.5, "v": 1, "t": NOON_MS + 60_000 * minute}) for minute in minutes]
    parts = [[record(at, values[at], 60 * minutes[at]) for at in range(first, first + 100)] for first in (0, 100)]
    queries = []

    def start():
        trades = jobs.trades_from_topic(streams.wire_stream(spark, f"{scratch}/topic", 1), ["timestamp"])
        queries.append(corrections.revised_bars_query(trades, f"{scratch}/bars", f"{scratch}/checkpoint", trigger=ONCE))
        return queries[-1]

    run_batches(spark, f"{scratch}/topic", WIRE_SCHEMA, parts, start)
    final = corrections.latest_bars(spark.read.parquet(f"{scratch}/bars")).collect()
    assert sorted((int(row.minute_start.timestamp() * 1000) - NOON_MS) // 60_000 for row in final) == sorted(minutes)
    assert {(row.trades, row.revision) for row in final} == {(1, 1)}
    kept = [state["numRowsTotal"] for query in queries for progress in query.recentProgress for state in progress["stateOperators"]]
    assert 0 < max(kept) < 20


def test_corrected_bars_of_the_landed_topic(spark, odd):
    found = plans.late_trade_corrections(spark, odd)
    assert found.columns == ["s", "minute_start", "open", "high", "low", "close", "volume", "trades", "revision"]
    rows = found.selectExpr("*", "unix_millis(minute_start) as ms").drop("minute_start").collect()
    want = plain_bars(bf.decode(row["value"]) for row in bf.read_rows(odd, "trade_wire"))
    got = bars_by_key(rows)
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(same(got[key], want[key]) for key in want)
    assert min(row.revision for row in rows) == 1


def lenient(value):
    text = bf.payload_text(value)
    if text is None:
        return bf.NULL_TRADE
    try:
        trade, _ = json.JSONDecoder().raw_decode(text[max(text.find("{"), 0) :])
    except ValueError:
        return bf.NULL_TRADE
    if not isinstance(trade, dict):
        return bf.NULL_TRADE
    for name in "ptv":
        if isinstance(trade.get(name), str) and NUMBER.fullmatch(trade[name]):
            trade[name] = json.loads(trade[name])
    return bf.trade_fields(trade)


def plain_recovery(values):
    pairs = {key: (bf.decode(value), lenient(value)) for key, value in values}
    return {key: after for key, (before, after) in pairs.items() if any(a is None and b is not None for a, b in zip(before, after))}


def equal_trades(one, other):
    return one[0] == other[0] and one[2:4] == other[2:4] and same((one[1], one[4]), (other[1], other[4]))


def test_recovery_of_made_up_records(spark):
    long_tags = json.dumps(["x" * 50] * 40)
    values = [
        '{"s":"A","p":"1.5","t":"7","v":"-2e1"}', '{"s":"A","p":" 1","t":"7\\n","v":"1,5"}', '{"s":"A","p":1,"t":"7.5","v":"NaN","c":[]}', "", "plain",
        f'{{"c":{long_tags},"s":"B","p":2,"t":"9","v":null}} tail', f'{{"c":{long_tags},"s":"B"', '{"c":["1"],"s":"A","p":1,"t":2,"v":3}', 'head {"p":"01","v":"0"}', '{"P":"1"}',
    ]
    found = {row.offset: tuple(row)[3:] for row in recovered_trades(spark.createDataFrame([record(at, value) for at, value in enumerate(values)], WIRE_SCHEMA)).collect()}
    want = plain_recovery(enumerate(value.encode() for value in values))
    assert found.keys() == want.keys() == {0, 5, 8}
    assert all(equal_trades(found[at], want[at]) for at in want)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_recovery_of_the_landed_topic(spark, folder, request):
    data = request.getfixturevalue(folder)
    rows = bf.read_rows(data, "trade_wire")
    want = plain_recovery([((row["topic"], row["partition"], row["offset"]), row["value"]) for row in rows])
    found = quality.recover_lost_trades(spark, data).collect()
    got = {tuple(row)[:3]: tuple(row)[3:] for row in found}
    assert got.keys() == want.keys() and want
    assert all(equal_trades(got[key], want[key]) for key in want)


def plain_overview(trades, now_us, listings):
    day, groups = 86_400_000_000, {}
    for _, p, s, t, v in filter(usable, trades):
        if t * 1000 <= now_us:
            groups.setdefault(s, ([], []))[t * 1000 > now_us - day].append((t, p, v))
    names = {row["symbol"]: (row["display_symbol"], row["currency"]) for row in listings}
    found = {}
    for s, (old, new) in groups.items():
        if new:
            last = max(row[:2] for row in new)[1]
            before = max(row[:2] for row in old)[1] if old else 0
            volumes = [v for *_, v in new if v is not None]
            prices = [p for _, p, _ in new]
            change = last / before - 1 if before else None
            found[s] = (*names.get(s, (None, None)), last, change, max(prices), min(prices), math.fsum(volumes) if volumes else None, len(new))
    return found


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_overview_of_the_landed_topic(spark, folder, request):
    data = request.getfixturevalue(folder)
    rows = bf.read_rows(data, "trade_wire")
    values = {row["value"] for row in rows if row["value"] is not None}
    now = max(row["timestamp"] for row in rows).replace(tzinfo=dt.timezone.utc)
    now_us = (now - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    want = plain_overview(map(bf.decode, values), now_us, bf.read_rows(data, "listings"))
    found = analytics.market_overview_24h(spark, data).collect()
    got = {row.s: tuple(row)[1:] for row in found}
    assert len(found) == len(got) and got.keys() == want.keys() and want
    assert all(got[s][:2] == want[s][:2] and same(got[s][2:], want[s][2:]) for s in want)


def test_overview_at_the_edges_of_the_day(spark):
    day, rng = 86_400_000, random.Random(3)
    trades = [(None, 0.0, "zero", NOON_MS - day, 1.0), (None, 2.0, "zero", NOON_MS, None), (None, 5.0, "old", NOON_MS - day, 1.0), (None, 5.0, "new", NOON_MS + 1, 1.0)]
    trades += [(None, float(rng.randrange(5)), rng.choice("ab"), NOON_MS - rng.choice([0, 1, day - 1, day, day + 1]), 1.0) for _ in range(60)]
    frame = spark.createDataFrame(trades, "c array<string>, p double, s string, t long, v double")
    listings = spark.createDataFrame([("a", "A", "USD")], "symbol string, display_symbol string, currency string")
    now = spark.createDataFrame([(NOON,)], "now timestamp").scalar()
    got = {row.s: tuple(row)[1:] for row in market_overview(frame, now, listings).collect()}
    want = plain_overview(trades, NOON_MS * 1000, [{"symbol": "a", "display_symbol": "A", "currency": "USD"}])
    assert got.keys() == want.keys() == {"a", "b", "zero"}
    assert all(got[s][:2] == want[s][:2] and same(got[s][2:], want[s][2:]) for s in want)
