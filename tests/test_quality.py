import datetime as dt
import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests import bruteforce as bf
from tickflow.operators import history, quality, reference, sketches, trends
from tickflow.operators.decode import decode_trades

DAY_MS = 86_400_000


def wire_rows(data_dir):
    rows = bf.read_rows(data_dir, "trade_wire")
    for r in rows:
        r["trade"] = bf.decode(r["value"])
    return rows


def utc_ms(ts: dt.datetime) -> int:
    return int(ts.timestamp() * 1000) if ts.tzinfo else int(ts.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_duplicates_and_dedup(spark, odd):
    rows = wire_rows(odd)
    wire = spark.read.parquet(f"{odd}/trade_wire.parquet")
    copies = Counter(r["value"] for r in rows if r["value"] is not None)
    got = {bytes(r.value): r.copies for r in quality.duplicate_records(wire).collect()}
    assert got == {v: n for v, n in copies.items() if n > 1}
    first = {}
    for r in sorted(
        (r for r in rows if r["value"] is not None), key=lambda r: (utc_ms(r["timestamp"]), r["partition"], r["offset"])
    ):
        first.setdefault(r["value"], (r["topic"], r["partition"], r["offset"]))
    kept = {(r.topic, r.partition, r.offset) for r in quality.trade_dedup(wire).collect()}
    assert kept == set(first.values())


def test_timestamp_units(spark, sf001):
    lo, hi = quality.PLAUSIBLE_FROM_MS, quality.PLAUSIBLE_UNTIL_MS
    expected = {}
    for r in wire_rows(sf001):
        t = r["trade"][3]
        if t is None or lo <= t < hi:
            continue
        unit = "seconds" if lo <= t * 1000 < hi else "microseconds" if lo * 1000 <= t < hi * 1000 else "unknown"
        expected[(r["topic"], r["partition"], r["offset"])] = unit
    got = quality.timestamp_unit_check(decode_trades(spark.read.parquet(f"{sf001}/trade_wire.parquet"))).collect()
    assert {(r.topic, r.partition, r.offset): r.guessed_unit for r in got} == expected
    assert expected


def test_quality_report(spark, odd):
    rows = wire_rows(odd)
    listed = {r["symbol"] for r in bf.read_rows(odd, "listings")}
    want = defaultdict(Counter)
    seen = set()
    for r in sorted(rows, key=lambda r: (utc_ms(r["timestamp"]), r["partition"], r["offset"])):
        day = dt.date(1970, 1, 1) + dt.timedelta(days=utc_ms(r["timestamp"]) // DAY_MS)
        c = want[day]
        c["records"] += 1
        c_, p, s, t, v = r["trade"]
        if r["trade"] == bf.NULL_TRADE:
            c["undecodable"] += 1
        else:
            c["null_symbol"] += s is None
            c["unlisted_symbol"] += s is not None and s not in listed
            c["bad_price"] += p is None or p != p or p <= 0
            c["null_volume"] += v is None
            c["zero_volume"] += v == 0
            c["null_time"] += t is None
        if r["value"] is not None:
            c["repeated_value"] += r["value"] in seen
            seen.add(r["value"])
    report = quality.trade_quality_report(
        spark.read.parquet(f"{odd}/trade_wire.parquet"), spark.read.parquet(f"{odd}/listings.parquet")
    ).collect()
    got = {r.day: {k: v for k, v in r.asDict().items() if k != "day"} for r in report}
    assert set(got) == set(want)
    for day, counts in want.items():
        for k, v in got[day].items():
            assert v == counts[k], (day, k)


def test_enrichment_and_unknown_symbols(spark, odd):
    rows = [r for r in wire_rows(odd) if r["trade"] != bf.NULL_TRADE]
    listings = {r["symbol"]: r for r in bf.read_rows(odd, "listings")}
    trades = decode_trades(spark.read.parquet(f"{odd}/trade_wire.parquet"))
    lst = spark.read.parquet(f"{odd}/listings.parquet")
    got = {(r.topic, r.partition, r.offset): (r.venue, r.listed) for r in reference.trades_enriched(trades, lst).collect()}
    assert len(got) == len(rows)
    for r in rows:
        ref = listings.get(r["trade"][2])
        assert got[(r["topic"], r["partition"], r["offset"])] == ((ref or {}).get("venue"), ref is not None)
    unknown = {}
    for r in rows:
        s, t = r["trade"][2], r["trade"][3]
        if s not in listings:
            u = unknown.setdefault(s, [0, None, None])
            u[0] += 1
            if t is not None:
                u[1] = t if u[1] is None else min(u[1], t)
                u[2] = t if u[2] is None else max(u[2], t)
    got = {r.s: [r.records, r.first_t, r.last_t] for r in reference.unknown_symbol_trades(trades, lst).collect()}
    assert got == unknown


def test_history_merge_is_idempotent(spark, odd):
    hist = spark.read.parquet(f"{odd}/trade_history.parquet")
    trades = decode_trades(spark.read.parquet(f"{odd}/trade_wire.parquet"))
    new = history.new_trades(hist, trades)
    assert new.count() > 0 and new.distinct().count() == new.count()
    merged = hist.unionByName(new)
    assert history.new_trades(merged, trades).count() == 0


def _ranks_ok(values, estimate, q, tolerance=0.01):
    values = sorted(values)
    n = len(values)
    exact_rank = max(1, -(-int(q * n * 1_000_000) // 1_000_000))
    positions = [i + 1 for i, x in enumerate(values) if x == estimate]
    return any(abs(p - exact_rank) <= tolerance * n + 1 for p in positions)


def test_sketch_error_bounds(spark, sf001):
    rows = wire_rows(sf001)
    trades = decode_trades(spark.read.parquet(f"{sf001}/trade_wire.parquet"), keep=["topic", "partition", "offset", "timestamp"])
    tags = defaultdict(set)
    for r in rows:
        c, s = r["trade"][0], r["trade"][2]
        tags[s].update(x for x in (c or []) if x is not None)
    got = {r.s: r.n_tags for r in sketches.approx_distinct_tags(trades).collect()}
    assert set(got) == {s for s, v in tags.items() if v}
    for s, n in got.items():
        assert abs(n - len(tags[s])) <= 0.05 * len(tags[s])

    lags = defaultdict(list)
    for r in rows:
        t = r["trade"][3]
        if t is not None:
            ms = utc_ms(r["timestamp"])
            lags[ms // 3_600_000].append(ms - t)
    for r in sketches.ingest_lag_quantiles(trades).collect():
        vals = lags[utc_ms(r.hour) // 3_600_000]
        assert r.records == len(vals)
        assert _ranks_ok(vals, r.p50_ms, 0.5) and _ranks_ok(vals, r.p99_ms, 0.99)

    decoded = [r["trade"] for r in rows if r["trade"] != bf.NULL_TRADE]
    n = len(decoded)
    counts = Counter(t[2] for t in decoded if t[2] is not None)
    heavy = {r.s: r.est_records for r in sketches.heavy_hitter_symbols(trades).collect()}
    assert {s for s, c in counts.items() if c > 0.011 * n} <= set(heavy)
    assert all(counts[s] >= 0.009 * n and abs(e - counts[s]) <= 0.001 * n for s, e in heavy.items())


def test_price_quantiles_and_active_symbols_bounds(spark, odd):
    rows = bf.read_rows(odd, "trade_history")
    groups = defaultdict(list)
    for r in rows:
        p, s, t = r["p"], r["s"], r["t"]
        if s is not None and p is not None and t is not None and p == p:
            groups[(s, dt.date(1970, 1, 1) + dt.timedelta(days=t // DAY_MS))].append(p)
    got = sketches.price_quantiles_daily(spark.read.parquet(f"{odd}/trade_history.parquet")).collect()
    assert {(r.s, r.day) for r in got} == set(groups)
    for r in got:
        vals = groups[(r.s, r.day)]
        assert r.trades == len(vals)
        assert _ranks_ok(vals, r.p50, 0.5) and _ranks_ok(vals, r.p95, 0.95)

    hours = defaultdict(set)
    for r in wire_rows(odd):
        if r["trade"][2] is not None:
            hours[utc_ms(r["timestamp"]) // 3_600_000].add(r["trade"][2])
    trades = decode_trades(spark.read.parquet(f"{odd}/trade_wire.parquet"), keep=["timestamp"])
    est = {utc_ms(r.hour) // 3_600_000: r.symbols for r in sketches.active_symbols_hourly(trades).collect()}
    assert set(est) == set(hours)
    assert all(abs(est[h] - len(v)) <= 0.05 * len(v) for h, v in hours.items())


def test_cleaned_history_keeps_each_trade_once(spark):
    nan = float("nan")
    rows = [(None, nan, "A", 1, 1.0)] * 3 + [([], nan, "A", 1, 1.0), (["x", "y"], 1.0, "A", 1, None), (["y", "x"], 1.0, "A", 1, None), (None, None, None, None, None)]
    hist = spark.createDataFrame(rows, "c array<string>, p double, s string, t long, v double")
    clean = history.cleaned_history(hist)
    assert clean.count() == 4
    assert history.cleaned_history(clean).count() == 4


def test_payload_fields_match_rule(spark, odd):
    names = {str: "string", bool: "boolean", type(None): "null", list: "array", dict: "object"}
    want = {}
    for row in bf.read_rows(odd, "trade_wire"):
        text = bf.payload_text(row["value"]) or ""
        try:
            found, _ = json.JSONDecoder().raw_decode(text[text.index("{") :])
        except ValueError:
            continue
        for key, value in found.items():
            entry = want.setdefault((key, names.get(type(value), "number")), [])
            entry.append(row["timestamp"].replace(tzinfo=None))
    got = {(r.field, r.type): (r.records, r.first_timestamp, r.last_timestamp) for r in quality.payload_fields(spark.read.parquet(f"{odd}/trade_wire.parquet")).collect()}
    assert {key: n for key, (n, *_) in got.items()} == {key: len(times) for key, times in want.items()}


def test_payload_fields_count_objects_with_repeated_keys(spark):
    """A made-up record that repeats a key, also within a nested object."""
    wire = spark.createDataFrame([(b'{"s":"A","x":{"k":1,"k":2},"p":"1","p":2}', None)], "value binary, timestamp timestamp")
    got = {(r.field, r.type): r.records for r in quality.payload_fields(wire).collect()}
    assert got == {("s", "string"): 1, ("x", "object"): 1, ("p", "number"): 1}


def test_live_volume_beside_its_usual_level(spark):
    """Made-up trades: two past dates at 14:00 and one at 15:00."""
    day, hour = 86_400_000, 3_600_000
    past = [(None, 1.0, "A", n * day + 14 * hour + at, v) for n, at, v in ((1, 0, 10.0), (1, 5, 20.0), (1, 5, 20.0), (2, 9, 10.0), (3, hour, 7.0))]
    history_rows = spark.createDataFrame(past + [(None, 1.0, "A", None, 1.0)], "c array<string>, p double, s string, t long, v double")
    live = spark.createDataFrame([("A", 40.0, 10 * 86400 + 14 * 3600 + 59), ("A", 20.0, 10 * 86400 + 14 * 3600), ("B", 1.0, 0)], "s string, v double, at long")
    live = live.withColumn("timestamp", F.timestamp_seconds("at"))
    got = {r.s: (r.volume, r.usual_volume, r.days, r.ratio) for r in trends.live_volume_vs_history(live, history_rows).collect()}
    assert got == {"A": (60.0, 20.0, 2, 3.0), "B": (1.0, None, 0, None)}
