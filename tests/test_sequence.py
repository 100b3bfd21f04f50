from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickflow.operators import sequence as seq

ROW = st.tuples(st.sampled_from(["A", "B", "C"]), st.integers(0, 50), st.one_of(st.none(), st.integers(-5, 5)))


def naive_running_max(rows, inclusive):
    out = []
    for k, o, _v in rows:
        earlier = [w for (k2, o2, w) in rows if k2 == k and (o2 < o or (inclusive and o2 == o))]
        vals = [w for w in earlier if w is not None]
        out.append(max(vals) if vals else None)
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1])), st.integers(1, 30), st.booleans())
def test_running_max_equals_naive(spark, rows, width, inclusive):
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = seq.running_max(df, ["k"], ["o"], F.col("v"), F.floor(F.col("o") / width).cast("long"), "m", inclusive)
    got = {(r.k, r.o): r.m for r in got.collect()}
    for (k, o, v), want in zip(rows, naive_running_max(rows, inclusive)):
        assert got[(k, o)] == want, (k, o, v)


def test_running_max_of_several_values_equals_single_passes(spark):
    rows = [(key, at, at * 7 % 11 if at % 3 else None) for key in "AB" for at in range(40)]
    df = seq.dealt_by_bucket(spark.createDataFrame(rows, "k string, o long, v long"), ["k"], F.floor(F.col("o") / 6))
    both = seq.running_max(df, ["k"], ["o"], [F.col("v"), -F.col("v")], None, ["most", "least"]).collect()
    falling = [(k, o, None if v is None else -v) for k, o, v in rows]
    want = {row[:2]: pair for row, *pair in zip(rows, naive_running_max(rows, False), naive_running_max(falling, False))}
    assert {(r.k, r.o): [r.most, r.least] for r in both} == want


def test_returns_independent_of_bucket_width(spark, odd):
    history = spark.read.parquet(f"{odd}/trade_history.parquet")
    fine = seq.trade_returns(history, bucket_ms=1).collect()
    coarse = seq.trade_returns(history, bucket_ms=10**15).collect()

    def key(r):
        return (r.s, r.t, r.p, r.prev_p)

    assert sorted(map(key, fine), key=repr) == sorted(map(key, coarse), key=repr)


def test_bursts_independent_of_bucket_width(spark, odd):
    history = spark.read.parquet(f"{odd}/trade_history.parquet")
    a = sorted(tuple(r) for r in seq.trade_bursts(history, bucket_ms=7).collect())
    b = sorted(tuple(r) for r in seq.trade_bursts(history, bucket_ms=10**15).collect())
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:4] == y[:4]


def test_late_trades_match_rule(spark, odd):
    from tests import bruteforce as bf
    from tickflow.operators.decode import decode_trades

    rows = bf.read_rows(odd, "trade_wire")
    recs = []
    for r in rows:
        _c, _p, s, t, _v = bf.decode(r["value"])
        if s is not None and t is not None:
            recs.append((r["topic"], r["partition"], r["offset"], s, t))
    expected = {}
    for topic, part, off, s, t in recs:
        prior = [t2 for (tp2, p2, o2, s2, t2) in recs if tp2 == topic and p2 == part and s2 == s and o2 < off]
        if prior and max(prior) > t:
            expected[(topic, part, off)] = (max(prior), max(prior) - t)
    got = seq.late_trades(decode_trades(spark.read.parquet(f"{odd}/trade_wire.parquet")), bucket_size=50).collect()
    assert {(r.topic, r.partition, r.offset): (r.prior_max_t, r.late_ms) for r in got} == expected


def test_a_wrong_time_unit_changes_no_other_return(spark):
    rows = [("A", float(n), n * 1000) for n in range(1, 200)]
    wrong = [("A", 5.0, 1_772_000_000_000_000), ("A", 6.0, 2**63 - 1), ("A", 7.0, -(2**63))]
    schema = "s string, p double, t long"

    def returns(extra):
        found = seq.trade_returns(spark.createDataFrame(rows + extra, schema)).where("t between 2000 and 200000")
        return sorted(map(tuple, found.collect()))

    assert returns([]) == returns(wrong)
    for query in (seq.trade_bursts, seq.quiet_gaps):
        assert query(spark.createDataFrame([(*row, 1.0) for row in rows + wrong], schema + ", v double")).count() > 0
