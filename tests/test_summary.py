import math
from collections import Counter

from pyspark.sql import functions as F

from tests import bruteforce as bf
from tickflow.operators import summary as summ
from tickflow.operators.decode import decode_trades
from tickflow.schemas import TRADE_SCHEMA

# Two micro-batches of made-up trades covering the tag-weighting rules.
BATCH0 = [
    (["1", "12"], 10.0, "A", 1000, 5.0),
    (None, 999.0, "A", 9000, 100.0),
    ([], 7.0, "B", 2000, 3.0),
    ([None], 2.0, "C", 3000, None),
]
BATCH1 = [
    (["1"], 40.0, "A", 500, 1.0),
    (["9"], None, None, 4000, 4.0),
]


def rows_by_symbol(df):
    return {r.s: r for r in df.collect()}


def test_tag_weighted_summary(spark):
    trades = spark.createDataFrame(BATCH0 + BATCH1, TRADE_SCHEMA)
    got = rows_by_symbol(summ.symbol_summary(trades))
    assert set(got) == {"A", "C", None}
    a = got["A"]
    assert (a.avg_price, a.total_volume, a.latest_timestamp, a.clients) == (20.0, 11.0, 1000, ["1", "1", "12"])
    c = got["C"]
    assert (c.avg_price, c.total_volume, c.latest_timestamp, c.clients) == (2.0, None, 3000, [])
    n = got[None]
    assert (n.avg_price, n.total_volume, n.latest_timestamp, n.clients) == (None, 4.0, 4000, ["9"])


def test_summary_by_trade(spark):
    trades = spark.createDataFrame(BATCH0 + BATCH1 + [(None, None, None, None, None)], TRADE_SCHEMA)
    got = rows_by_symbol(summ.symbol_summary_by_trade(trades))
    a = got["A"]
    assert math.isclose(a.avg_price, 1049 / 3)
    assert (a.total_volume, a.latest_timestamp, a.clients) == (106.0, 9000, ["1", "1", "12"])
    assert got["B"].clients == []
    assert got[None].latest_timestamp == 4000


def test_nan_price_makes_mean_nan(spark):
    trades = spark.createDataFrame([(["x"], float("nan"), "N", 1, 1.0), (["y"], 1.0, "N", 2, 1.0)], TRADE_SCHEMA)
    (row,) = summ.symbol_summary(trades).collect()
    assert math.isnan(row.avg_price)


def _check_summary(got_rows, expected):
    assert set(got_rows) == set(expected)
    for s, (avg, tv, tmax, clients) in expected.items():
        r = got_rows[s]
        assert bf.same_float(r.avg_price, avg), (s, r.avg_price, avg)
        assert bf.same_float(r.total_volume, tv), (s, r.total_volume, tv)
        assert r.latest_timestamp == tmax
        assert r.clients == clients


def _decoded_rows(data_dir):
    return [bf.decode(r["value"]) for r in bf.read_rows(data_dir, "trade_wire")]


def test_symbol_summary_matches_rule(spark, sf001):
    trades = decode_trades(spark.read.parquet(f"{sf001}/trade_wire.parquet"))
    _check_summary(rows_by_symbol(summ.symbol_summary(trades)), bf.summarize(_decoded_rows(sf001)))


def test_symbol_summary_odd_rows(spark, odd):
    trades = decode_trades(spark.read.parquet(f"{odd}/trade_wire.parquet"))
    _check_summary(rows_by_symbol(summ.symbol_summary(trades)), bf.summarize(_decoded_rows(odd)))


def test_history_summary_matches_rule(spark, odd):
    rows = bf.read_rows(odd, "trade_history")
    expected = bf.summarize([(r["c"], r["p"], r["s"], r["t"], r["v"]) for r in rows])
    got = rows_by_symbol(summ.symbol_summary(spark.read.parquet(f"{odd}/trade_history.parquet")))
    _check_summary(got, expected)


def test_summary_by_trade_matches_rule(spark, odd):
    decoded = [t for t in _decoded_rows(odd) if t != bf.NULL_TRADE]
    trades = decode_trades(spark.read.parquet(f"{odd}/trade_wire.parquet"))
    _check_summary(rows_by_symbol(summ.symbol_summary_by_trade(trades)), bf.summarize(decoded, "trade"))


def test_daily_summary_splits_by_day(spark):
    day = 86_400_000
    trades = spark.createDataFrame(
        [(["a"], 1.0, "S", day - 1, 1.0), (["b"], 3.0, "S", day, 2.0), (["c"], 5.0, "S", None, 1.0)], TRADE_SCHEMA
    )
    got = {(r.s, str(r.day)): r for r in summ.daily_symbol_summary(trades).collect()}
    assert set(got) == {("S", "1970-01-01"), ("S", "1970-01-02"), ("S", "None")}
    assert got[("S", "1970-01-02")].clients == ["b"]


def test_tag_sets_and_counts(spark, odd):
    decoded = _decoded_rows(odd)
    trades = decode_trades(spark.read.parquet(f"{odd}/trade_wire.parquet"))
    sets = {r.s: (r.clients, r.n_clients) for r in summ.symbol_tag_sets(trades).collect()}
    expected_sets = {}
    for c, _p, s, _t, _v in decoded:
        if c:
            expected_sets.setdefault(s, set()).update(x for x in c if x is not None)
    assert sets == {s: (sorted(v), len(v)) for s, v in expected_sets.items()}

    occ, recs = Counter(), Counter()
    for c, _p, s, _t, _v in decoded:
        tags = [x for x in (c or []) if x is not None]
        occ.update((s, x) for x in tags)
        recs.update((s, x) for x in set(tags))
    got = {(r.s, r.client): (r.occurrences, r.records) for r in summ.tag_counts(trades).collect()}
    assert got == {k: (occ[k], recs[k]) for k in occ}


def test_tag_explode_positions(spark):
    trades = spark.createDataFrame([(["x", None, "x"], 1.0, "S", 1, 2.0), ([], 1.0, "T", 1, 1.0)], TRADE_SCHEMA)
    trades = trades.withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)).withColumn("offset", F.lit(1))
    out = [(r.pos, r.client) for r in summ.tag_explode(trades).orderBy("pos").collect()]
    assert out == [(0, "x"), (1, None), (2, "x")]


def test_last_trade_ties(spark):
    trades = spark.createDataFrame(
        [(None, 1.0, "S", 5, 1.0), (None, 2.0, "S", 5, None), (None, 2.0, "S", 5, 0.5), (None, None, "S", 5, 9.0)],
        TRADE_SCHEMA,
    )
    (r,) = summ.last_trade_per_symbol(trades).collect()
    assert (r.t, r.p, r.v) == (5, 2.0, 0.5)
