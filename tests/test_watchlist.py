import datetime as dt
import json

from tests import bruteforce as bf
from tickflow.operators import watchlist as ops
from tickflow.schemas import TRADE_SCHEMA

SETTINGS = "setting_id long, symbols string, updated_at timestamp"
T0 = dt.datetime(2026, 3, 1)


def settings_df(spark, rows):
    return spark.createDataFrame(rows, SETTINGS)


def test_entries_keep_everything(spark):
    df = settings_df(spark, [(1, "A, B,,A", T0), (2, "", T0), (3, None, T0), (4, 'x"y,', T0)])
    got = sorted((r.setting_id, r.pos, r.symbol, r.request) for r in ops.subscribe_requests(df).collect())
    assert [(s, p, sym) for s, p, sym, _ in got] == [
        (1, 0, "A"),
        (1, 1, " B"),
        (1, 2, ""),
        (1, 3, "A"),
        (2, 0, ""),
        (4, 0, 'x"y'),
        (4, 1, ""),
    ]
    for _s, _p, sym, req in got:
        assert json.loads(req) == {"type": "subscribe", "symbol": sym}


def test_current_watchlist_and_filter(spark):
    later = T0 + dt.timedelta(hours=1)
    settings = settings_df(spark, [(1, "A", T0), (2, "B,,B", later), (3, "C", later), (4, "", later + dt.timedelta(1))])
    current = sorted(r.symbol for r in ops.current_watchlist(settings).collect())
    assert current == ["C"]
    settings = settings_df(spark, [(1, "A", T0), (5, "B,,B", later), (3, "C", later)])
    assert sorted(r.symbol for r in ops.current_watchlist(settings).collect()) == ["", "B"]
    trades = spark.createDataFrame(
        [(None, 1.0, "B", 1, 1.0), (None, 1.0, "b", 1, 1.0), (None, 1.0, None, 1, 1.0), (None, 1.0, "", 1, 1.0)],
        TRADE_SCHEMA,
    )
    kept = sorted(r.s for r in ops.watchlist_filter(trades, ops.current_watchlist(settings)).collect())
    assert kept == ["", "B"]
    cov = {r.symbol: r.records for r in ops.watchlist_coverage(trades, ops.current_watchlist(settings)).collect()}
    assert cov == {"": 1, "B": 1}


def test_symbol_check(spark, sf001):
    settings = spark.read.parquet(f"{sf001}/watch_settings.parquet")
    listings = spark.read.parquet(f"{sf001}/listings.parquet")
    listed = {r["symbol"] for r in bf.read_rows(sf001, "listings")}
    got = ops.watchlist_symbol_check(ops.watchlist_entries(settings), listings).collect()
    n_entries = sum(len(r["symbols"].split(",")) for r in bf.read_rows(sf001, "watch_settings") if r["symbols"] is not None)
    assert len(got) == n_entries
    for r in got:
        assert r.listed == (r.symbol in listed)
        norm = r.symbol.strip().upper()
        assert r.suggestion == (norm if (not r.listed and norm in listed) else None)
