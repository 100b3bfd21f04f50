import math

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as bf
from tickflow.functions import decode as D
from tickflow.operators import decode as dec
from tickflow.schemas import WIRE_SCHEMA


def wire_df(spark, values):
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, WIRE_SCHEMA)


def decoded(spark, values, **kw):
    out = dec.decode_trades(wire_df(spark, values), **kw).orderBy("offset").collect()
    return [(r.c, r.p, r.s, r.t, r.v) for r in out]


CASES = [
    (b'{"c":["1"],"p":10.5,"s":"A","t":1000,"v":2}', (["1"], 10.5, "A", 1000, 2.0)),
    (b'hdr:{"p":1,"s":"A"} tail', (None, 1.0, "A", None, None)),
    (b'{"c":[1,12],"s":7,"extra":0}', (["1", "12"], None, "7", None, None)),
    (b'{"p":"oops","s":"A","t":3}', (None, None, "A", 3, None)),
    (b'{"P":1,"s":"A"}', (None, None, "A", None, None)),
    (b'{"p":1,"s":"A","pad":"zz', bf.NULL_TRADE),
    (b"no json here", bf.NULL_TRADE),
    (None, bf.NULL_TRADE),
    (b"", bf.NULL_TRADE),
    # a price written as the string "NaN" is a number written as a string
    (b'{"p":"NaN","v":"Infinity","s":"A"}', (None, None, "A", None, None)),
    # an object given as the symbol is the wrong type
    (b'{"s":{"x":1},"p":2}', (None, 2.0, None, None, None)),
    (b'{"p":NaN,"s":"A"}', (None, float("nan"), "A", None, None)),
    # only the top-level key decides the type
    (b'{"p":NaN,"s":"A","x":{"p":"1"}}', (None, float("nan"), "A", None, None)),
    (b'{"s":true,"t":4}', (None, None, None, 4, None)),
    (b'{"s":"true","t":4}', (None, None, "true", 4, None)),
    (b'{"s":"{x","t":1000}', (None, None, "{x", 1000, None)),
    (b'\x00\x00\x07{"s":"B","t":5}', (None, None, "B", 5, None)),
    (b'\xff\xfe{"s":"\xc3\xa9","t":5}', (None, None, "é", 5, None)),
    (b'{"s":"A","t":1.5}', (None, None, "A", None, None)),
    (b'{"s":"A","t":99999999999999999999}', (None, None, "A", None, None)),
    (b'{"c":[null,"x"],"s":"A"}', ([None, "x"], None, "A", None, None)),
    (b'{"c":"abc","s":"A"}', (None, None, "A", None, None)),
    (b'[{"s":"A"}]', (None, None, "A", None, None)),
    # tags that are booleans, objects or arrays are nulls, texts that look like them stay
    (b'{"c":[true,{"a":1},[2],null,3,"x"],"p":1}', ([None, None, None, None, "3", "x"], 1.0, None, None, None)),
    (b'{"c":["true","{a","[",false]}', (["true", "{a", "[", None], None, None, None, None)),
    (b'{"p":1,"s":"A","p":2,"c":[true],"c":["x"]}', (["x"], 2.0, "A", None, None)),
]


def same_trade(a, b):
    return a[0] == b[0] and a[2] == b[2] and a[3] == b[3] and bf.same_float(a[1], b[1]) and bf.same_float(a[4], b[4])


@pytest.mark.parametrize("value,expected", CASES)
def test_decode_cases(spark, value, expected):
    (got,) = decoded(spark, [value])
    assert same_trade(got, expected), got


def test_bracket_array_payload_matches_rule():
    # "[{...}]" has a "{" inside: the cut starts there and parses the object.
    assert bf.decode(b'[{"s":"A"}]') == (None, None, "A", None, None)


def test_length_limit(spark):
    body = '{"s":"A","pad":"' + "x" * 982 + '"}'
    assert len(body) == 1000
    longer = body.replace('"pad":"', '"pad":"y')
    got = decoded(spark, [body.encode(), longer.encode()])
    assert got[0][2] == "A"
    assert got[1] == bf.NULL_TRADE
    (uncapped,) = decoded(spark, [longer.encode()], max_chars=None)
    assert uncapped[2] == "A"


def _compare_with_rule(spark, data_dir):
    rows = bf.read_rows(data_dir, "trade_wire")
    expected = {(r["topic"], r["partition"], r["offset"]): bf.decode(r["value"]) for r in rows}
    got = dec.decode_trades(spark.read.parquet(f"{data_dir}/trade_wire.parquet")).collect()
    assert len(got) == len(rows)
    bad = []
    for r in got:
        want = expected[(r.topic, r.partition, r.offset)]
        if not same_trade((r.c, r.p, r.s, r.t, r.v), want):
            bad.append((r, want))
    assert not bad, bad[:5]


def test_decoder_matches_rule_whole_table(spark, sf001):
    _compare_with_rule(spark, sf001)


def test_decoder_matches_rule_odd_rows(spark, odd):
    _compare_with_rule(spark, odd)


def test_parse_audit_raw_text(spark, odd):
    rows = {(r["topic"], r["partition"], r["offset"]): r["value"] for r in bf.read_rows(odd, "trade_wire")}
    out = dec.parse_audit(spark.read.parquet(f"{odd}/trade_wire.parquet")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert r.raw == bf.payload_text(rows[(r.topic, r.partition, r.offset)])
        assert r.parsed is not None


def test_undecodable_reasons(spark, odd):
    rows = bf.read_rows(odd, "trade_wire")
    expected = {
        (r["topic"], r["partition"], r["offset"]): bf.undecodable_reason(r["value"])
        for r in rows
        if bf.decode(r["value"]) == bf.NULL_TRADE
    }
    got = {
        (r.topic, r.partition, r.offset): r.reason
        for r in dec.undecodable_records(spark.read.parquet(f"{odd}/trade_wire.parquet")).collect()
    }
    assert got == expected
    assert {"null", "empty", "no_object", "too_long", "invalid"} & set(got.values())


STRICT_CASES = [
    (b'{"c":["1"],"p":10.5,"s":"A","t":1000,"v":2}', (["1"], 10.5, "A", 1000, 2.0)),
    (b'{"p":"oops","s":"A","t":3}', bf.NULL_TRADE),
    (b'{"p":NaN,"s":"A"}', (None, float("nan"), "A", None, None)),
    # only the top-level key decides the type
    (b'{"p":NaN,"s":"A","x":{"p":"1"}}', (None, float("nan"), "A", None, None)),
    (b'{"s":true,"t":4}', (None, None, None, 4, None)),
    (b'{"s":"true","t":4}', (None, None, "true", 4, None)),
    (b'{"s":"{x","t":1000}', (None, None, "{x", 1000, None)),
    (b'{"c":"x","s":"A"}', bf.NULL_TRADE),
    (b'{"c":[1,"2",null],"s":"A"}', (["1", "2", None], None, "A", None, None)),
    (b'{"c":[{"a":1}],"s":"A"}', bf.NULL_TRADE),
    (b'{"t":1.5,"s":"A"}', bf.NULL_TRADE),
    (b'{"s":[1],"p":1}', bf.NULL_TRADE),
    (b'{"s":7,"p":null,"v":null}', (None, None, "7", None, None)),
    (b'{"v":"3","s":"A"}', bf.NULL_TRADE),
    (b'{"s":"A","p":1,"v":{"a":1,"a":2}}', bf.NULL_TRADE),
    (b'{"s":"A","p":"1","p":2}', (None, 2.0, "A", None, None)),
]


@pytest.mark.parametrize("value,expected", STRICT_CASES)
def test_strict_decode(spark, value, expected):
    (r,) = dec.strict_decode(wire_df(spark, [value])).collect()
    assert same_trade((r.c, r.p, r.s, r.t, r.v), expected), r


def test_json_slice_positions(spark):
    df = spark.createDataFrame([("ab{cd",), ("xyz",), (None,)], "raw string")
    out = df.select(D.json_start(F.col("raw")).alias("i"), D.json_slice(F.col("raw"), 3).alias("cut")).collect()
    assert [(r.i, r.cut) for r in out] == [(3, "{cd"), (0, "xyz"), (None, None)]


def test_decode_keeps_row_count(spark, sf0001):
    wire = spark.read.parquet(f"{sf0001}/trade_wire.parquet")
    assert dec.decode_trades(wire).count() == wire.count()
    assert not math.isnan(0.0)


def test_strict_decode_voids_a_fractional_time(spark):
    values = [b'{"s":"A","t":1000.0}', b'{"s":"A","t":1000}', b'{"s":"A","t":null}', b'{"s":"A"}', b'{"s":"A","t":"5"}']
    got = [r.s for r in dec.strict_decode(wire_df(spark, values)).orderBy("offset").collect()]
    assert got == [None, "A", "A", "A", None]


def test_extreme_times_do_not_abort(spark):
    from tickflow.operators import bars, summary

    values = [b'{"c":["x"],"p":1,"v":1,"s":"A","t":%d}' % t for t in (-(2**63), 2**63 - 1, 0)]
    trades = dec.decode_trades(wire_df(spark, values))
    assert summary.daily_symbol_summary(trades).count() >= 2
    for query in (bars.ohlcv_bars_1m, bars.ohlcv_bars_daily, bars.vwap_daily, bars.rolling_volume):
        assert query(trades).count() > 0
