"""Properties that must hold for any input, checked on generated rows."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import bruteforce as bf
from tests.oracle_compare import compare
from tickflow.operators import frames as frame_ops
from tickflow.operators import summary as summ
from tickflow.operators.decode import decode_trades
from tickflow.schemas import FRAME_SCHEMA, TRADE_SCHEMA, WIRE_SCHEMA

SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

TRADE_OBJ = st.fixed_dictionaries(
    {},
    optional={
        "c": st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(["1", "12", "x"])), max_size=3)),
        "p": st.one_of(st.none(), st.floats(-10, 10, allow_nan=False), st.text(max_size=3)),
        "s": st.one_of(st.none(), st.sampled_from(["A", "b", " A"])),
        "t": st.one_of(st.none(), st.integers(0, 2**40)),
        "v": st.one_of(st.none(), st.integers(0, 9)),
    },
)
FRAME = st.one_of(
    st.builds(lambda d, ty: json.dumps({"type": ty, "data": d}), st.lists(TRADE_OBJ, max_size=3), st.sampled_from(["trade", "Trade", "ping", "error"])),
    st.builds(json.dumps, st.one_of(st.integers(), st.lists(st.integers(), max_size=2), st.dictionaries(st.sampled_from(["type", "data", "note"]), st.sampled_from(["trade", "shipping", "x"])))),
    st.text(max_size=20),
)


@SETTINGS
@given(st.lists(FRAME, min_size=1, max_size=25))
def test_every_frame_gets_one_route(spark, frames):
    df = spark.createDataFrame([(i, None, f) for i, f in enumerate(frames)], FRAME_SCHEMA)
    got = {r.frame_id: (r.route, r.msg_type) for r in frame_ops.frame_routing(df).collect()}
    assert set(got) == set(range(len(frames)))
    for i, f in enumerate(frames):
        assert got[i] == bf.route(f), f


PAYLOAD = st.one_of(
    st.none(),
    st.binary(max_size=30),
    st.builds(lambda prefix, obj, tail: prefix + json.dumps(obj).encode() + tail, st.binary(max_size=4), TRADE_OBJ, st.binary(max_size=4)),
)


@SETTINGS
@given(st.lists(PAYLOAD, min_size=1, max_size=25))
def test_decoding_keeps_rows_and_follows_rule(spark, values):
    df = spark.createDataFrame([(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)], WIRE_SCHEMA)
    got = {r.offset: (r.c, r.p, r.s, r.t, r.v) for r in decode_trades(df).collect()}
    assert len(got) == len(values)
    for i, v in enumerate(values):
        want, have = bf.decode(v), got[i]
        assert have[0] == want[0] and have[2:4] == want[2:4], (v, have, want)
        assert bf.same_float(have[1], want[1]) and bf.same_float(have[4], want[4]), (v, have, want)


TRADE_ROW = st.tuples(
    st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(["1", "2"])), max_size=3)),
    st.one_of(st.none(), st.sampled_from([0.5, 1.25, 2.0])),
    st.one_of(st.none(), st.sampled_from(["A", "B"])),
    st.one_of(st.none(), st.integers(0, 100)),
    st.one_of(st.none(), st.sampled_from([0.25, 1.0])),
)


@SETTINGS
@given(st.lists(TRADE_ROW, max_size=30), st.integers(0, 30))
def test_summary_does_not_depend_on_batches(spark, trades, cut):
    cols = ["s", "avg_price", "total_volume", "latest_timestamp", "clients"]
    first, second = trades[:cut], trades[cut:]
    state = summ.merge_states(
        summ.summary_state(spark.createDataFrame(first, TRADE_SCHEMA)),
        summ.summary_state(spark.createDataFrame(second, TRADE_SCHEMA)),
    )
    merged = [tuple(r[c] for c in cols) for r in summ.finish_summary(state).collect()]
    whole = [tuple(r[c] for c in cols) for r in summ.symbol_summary(spark.createDataFrame(trades, TRADE_SCHEMA)).collect()]
    assert not compare(merged, whole)
    expected = bf.summarize(trades)
    assert {r[0] for r in whole} == set(expected)
