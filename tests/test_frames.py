import json

import pytest

from tests import bruteforce as bf
from tickflow.operators import frames as ops
from tickflow.schemas import FRAME_SCHEMA

# Made-up socket frames: each with the route the feed client gives it.
ROUTE_CASES = [
    ('{"type":"trade","data":[{"s":"A","p":1},{"s":"B","p":2}]}', "trade", "trade"),
    ('{"type":"trade","data":[{}]}', "trade", "trade"),
    ('{"type":"trade","data":[{"s":null,"v":2}]}', "trade", "trade"),
    ('{"type":"ping"}', "heartbeat", None),
    ('{"type":"trade","note":"shipping","data":[{"s":"A"}]}', "heartbeat", None),
    ('{"type":"PING"}', "other", "PING"),
    ('{"type":"error","msg":"x"}', "other", "error"),
    ('{"type":"trade"}', "other", "trade"),
    ('{"data":[{"s":"A"}]}', "other", None),
    ('{"type":"trade","data":null}', "malformed", "trade"),
    ('{"type":"trade","data":[]}', "malformed", "trade"),
    ('{"type":"trade","data":{"s":"A"}}', "malformed", "trade"),
    ('{"type":"trade","data":[7]}', "malformed", "trade"),
    ('{"type":"trade","data":[null]}', "malformed", "trade"),
    ("[1,2]", "malformed", None),
    ('{"type":"tra', "malformed", None),
    ("", "malformed", None),
    ('﻿{"type":"trade","data":[{}]}', "malformed", None),
    ('  {"type":"Trade","data":[{}]} ', "other", "Trade"),
    ('{"type":5,"data":[{}]}', "other", None),
    ('{"type":"trade","data":[{}]} junk', "malformed", None),
    ('{"type":"trade","data":[{}]}{}', "malformed", None),
    ('{"type":"trade","data":[{}]},{}', "malformed", None),
    ('{"type":"trade","data":[{}]}]', "malformed", None),
    # of a repeated key the last value counts, at any depth
    ('{"type":"trade","data":[{"s":"A","p":1,"p":2}]}', "trade", "trade"),
    ('{"type":"error","type":"trade","data":[],"data":[{"s":"A"}]}', "trade", "trade"),
    ('{"type":"trade","type":"error","data":[{"s":"A"}]}', "other", "error"),
]


def frames_df(spark, texts, repeat=False):
    rows = [(i, None, t) for i, t in enumerate(texts)]
    if repeat:
        rows = rows + rows
    return spark.createDataFrame(rows, FRAME_SCHEMA)


def test_route_cases(spark):
    texts = [t for t, _, _ in ROUTE_CASES]
    got = {r.frame_id: (r.route, r.msg_type) for r in ops.frame_routing(frames_df(spark, texts, repeat=True)).collect()}
    assert len(got) == len(texts)
    for i, (text, route, msg_type) in enumerate(ROUTE_CASES):
        assert got[i] == (route, msg_type), text
        assert bf.route(text) == (route, msg_type), text


def test_route_by_type(spark):
    texts = ['{"type":"ping"}', '{"type":"trade","note":"shipping","data":[{"s":"A"}]}', "ping pong"]
    got = {r.frame_id: (r.route, r.msg_type) for r in ops.frame_routing(frames_df(spark, texts), by_type=True).collect()}
    assert got == {0: ("heartbeat", "ping"), 1: ("trade", "trade"), 2: ("malformed", None)}


@pytest.mark.parametrize("by_type", [False, True])
def test_routing_matches_rule_whole_table(spark, sf001, by_type):
    rows = bf.read_rows(sf001, "feed_frames")
    expected = {r["frame_id"]: bf.route(r["frame"], by_type) for r in rows}
    df = spark.read.parquet(f"{sf001}/feed_frames.parquet")
    got = {r.frame_id: (r.route, r.msg_type) for r in ops.frame_routing(df, by_type).collect()}
    assert got == expected


def _trades_by_rule(rows):
    out = {}
    for r in rows:
        if bf.route(r["frame"])[0] != "trade":
            continue
        for pos, e in enumerate(json.loads(r["frame"])["data"]):
            if isinstance(e, dict):
                out[(r["frame_id"], pos)] = bf.trade_fields(e)
    return out


def test_all_trades_match_rule(spark, odd):
    rows = bf.read_rows(odd, "feed_frames")
    expected = _trades_by_rule(rows)
    got = ops.frame_trades_all(spark.read.parquet(f"{odd}/feed_frames.parquet")).collect()
    got = {(r.frame_id, r.pos): (r.c, r.p, r.s, r.t, r.v) for r in got}
    assert set(got) == set(expected)
    for k, want in expected.items():
        g = got[k]
        assert g[0] == want[0] and g[2] == want[2] and g[3] == want[3]
        assert bf.same_float(g[1], want[1]) and bf.same_float(g[4], want[4])


def test_repeated_keys_keep_the_frame_and_its_last_value(spark):
    frames = frames_df(spark, ['{"type":"trade","data":[{"s":"A","p":1,"p":2},{"s":"B","v":3}]}'])
    trades = {r.pos: (r.s, r.p, r.v) for r in ops.frame_trades_all(frames).collect()}
    assert trades == {0: ("A", 2.0, None), 1: ("B", None, 3.0)}
    (first,) = ops.first_trades(frames).collect()
    assert json.loads(first.value) == {"s": "A", "p": 2}


def test_first_trades_are_json_equal(spark, odd):
    rows = bf.read_rows(odd, "feed_frames")
    expected = {r["frame_id"]: json.loads(r["frame"])["data"][0] for r in rows if bf.route(r["frame"])[0] == "trade"}
    got = {r.frame_id: json.loads(r.value) for r in ops.first_trades(spark.read.parquet(f"{odd}/feed_frames.parquet")).collect()}
    assert got == expected


def test_trade_log_defaults(spark):
    texts = [
        '{"type":"trade","data":[{}]}',
        '{"type":"trade","data":[{"s":null,"v":2}]}',
        '{"type":"trade","data":[{"s":"A","p":"x","t":5,"v":1.5}]}',
    ]
    got = {r.frame_id: r for r in ops.trade_log_lines(frames_df(spark, texts)).collect()}
    assert (got[0].symbol, got[0].price, got[0].volume, got[0].timestamp) == ("N/A", 0.0, 0.0, 0)
    assert (got[1].symbol, got[1].price, got[1].volume, got[1].timestamp) == (None, 0.0, 2.0, 0)
    assert (got[2].symbol, got[2].price, got[2].volume, got[2].timestamp) == ("A", None, 1.5, 5)
    assert got[0].line.startswith("Received trade data for N/A: Price=0.0")


def test_malformed_and_hourly(spark, sf001):
    rows = bf.read_rows(sf001, "feed_frames")
    df = spark.read.parquet(f"{sf001}/feed_frames.parquet")
    bad = {r.frame_id: r.frame for r in ops.malformed_frames(df).collect()}
    assert bad == {r["frame_id"]: r["frame"] for r in rows if bf.route(r["frame"])[0] == "malformed"}
    hourly = ops.frame_type_hourly(df).collect()
    assert sum(r.frames for r in hourly) == len({r["frame_id"] for r in rows})
    trade_total = sum(
        len(json.loads(f)["data"]) for f in {r["frame_id"]: r["frame"] for r in rows}.values() if bf.route(f)[0] == "trade"
    )
    assert sum(r.trades for r in hourly) == trade_total


def test_dropped_trades(spark, odd):
    df = spark.read.parquet(f"{odd}/feed_frames.parquet")
    got = {r.s: (r.trades, r.published, r.dropped) for r in ops.dropped_trades_by_symbol(ops.frame_trades_all(df)).collect()}
    expected = {}
    for (fid, pos), t in _trades_by_rule(bf.read_rows(odd, "feed_frames")).items():
        e = expected.setdefault(t[2], [0, 0])
        e[0] += 1
        e[1] += pos == 0
    assert got == {s: (a, b, a - b) for s, (a, b) in expected.items()}


def test_fields_read_the_same_from_frames_and_topic(spark):
    from tickflow.operators.decode import decode_trades

    trades = ['{"t":1000.0,"c":[1.0,"1.0",2],"s":true,"p":NaN}', '{"t":1000,"c":[1.50],"s":7.10,"p":1}', '{"s":{"a":1},"v":"NaN","p":"Infinity"}']
    texts = ['{"type":"trade","data":[5, %s, "{}"]}' % t.replace("NaN}", "2}") for t in trades]
    frames = frames_df(spark, [t.replace("[5, ", "[{}, 5, ") for t in texts])
    got = {r.frame_id: (r.c, r.p, r.s, r.t, r.v) for r in ops.frame_trades_all(frames).where("pos = 2").collect()}
    want = spark.createDataFrame([(i, bytearray(t.replace("NaN}", "2}"), "utf-8")) for i, t in enumerate(trades)], "i int, value binary")
    assert got == {r.i: (r.c, r.p, r.s, r.t, r.v) for r in decode_trades(want, ["i"]).collect()}
    assert got[0] == (["1.0", "1.0", "2"], 2.0, None, None, None) and got[2] == (None,) * 5
