"""Whole-table checks of further queries against row-by-row statements of their rules."""

import datetime as dt
from collections import defaultdict

from tests import bruteforce as bf
from tests.test_quality import utc_ms, wire_rows
from tickflow.operators import quality, watchlist
from tickflow.operators.decode import decode_trades
from tickflow.operators.summary import daily_symbol_summary

DAY_MS = 86_400_000


def test_daily_summary_matches_rule(spark, odd):
    rows = wire_rows(odd)
    by_day = defaultdict(list)
    for r in rows:
        t = r["trade"][3]
        day = None if t is None else dt.date(1970, 1, 1) + dt.timedelta(days=t // DAY_MS)
        by_day[day].append(r["trade"])
    expected = {}
    for day, trades in by_day.items():
        for s, vals in bf.summarize(trades).items():
            expected[(s, day)] = vals
    got = daily_symbol_summary(decode_trades(spark.read.parquet(f"{odd}/trade_wire.parquet"))).collect()
    got = {(r.s, r.day): r for r in got}
    assert set(got) == set(expected)
    for k, (avg, tv, tmax, clients) in expected.items():
        r = got[k]
        assert bf.same_float(r.avg_price, avg) and bf.same_float(r.total_volume, tv)
        assert r.latest_timestamp == tmax and r.clients == clients


def test_ingest_lag_matches_rule(spark, odd):
    lags = defaultdict(list)
    for r in wire_rows(odd):
        t = r["trade"][3]
        if t is not None:
            ms = utc_ms(r["timestamp"])
            lags[ms // 3_600_000].append(ms - t)
    trades = decode_trades(spark.read.parquet(f"{odd}/trade_wire.parquet"), keep=["timestamp"])
    got = {utc_ms(r.hour) // 3_600_000: r for r in quality.ingest_lag_hourly(trades).collect()}
    assert set(got) == set(lags)
    for h, vals in lags.items():
        r = got[h]
        assert r.records == len(vals) and r.max_lag_ms == max(vals)
        assert r.late_records == sum(v > 60_000 for v in vals)
        assert bf.same_float(r.avg_lag_ms, sum(vals) / len(vals))


def test_watchlist_filter_and_coverage_match_rule(spark, odd):
    settings = [r for r in bf.read_rows(odd, "watch_settings") if r["symbols"]]
    current = max(settings, key=lambda r: (utc_ms(r["updated_at"]), r["setting_id"]))
    entries = set(current["symbols"].split(","))
    rows = wire_rows(odd)
    kept = {(r["topic"], r["partition"], r["offset"]) for r in rows if r["trade"][2] in entries}
    trades = decode_trades(spark.read.parquet(f"{odd}/trade_wire.parquet"))
    wl = watchlist.current_watchlist(spark.read.parquet(f"{odd}/watch_settings.parquet"))
    got = {(r.topic, r.partition, r.offset) for r in watchlist.watchlist_filter(trades, wl).collect()}
    assert got == kept
    counts = {e: sum(1 for r in rows if r["trade"][2] == e) for e in entries}
    assert {r.symbol: r.records for r in watchlist.watchlist_coverage(trades, wl).collect()} == counts
