"""Sliding volume windows against a plain count over made-up trades."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.test_swings import START, made_up_trades, plain, shuffled_rows
from tickflow.operators.bars import rolling_volume
from tickflow.schemas import TRADE_SCHEMA


def plain_windows(rows, minutes):
    found = defaultdict(list)
    for _, p, s, t, v in rows:
        if s is not None and t is not None and p is not None and p == p:
            for earlier in range(minutes):
                found[s, (t // 60_000 - earlier) * 60_000].append(v)
    return [
        (s, start, start + minutes * 60_000, sum(v for v in volumes if v is not None) if any(v is not None for v in volumes) else None, len(volumes))
        for (s, start), volumes in found.items()
    ]


@pytest.mark.parametrize("minutes", [1, 5, 70])
def test_windows_equal_a_plain_count(spark, minutes):
    rows = [row for row in made_up_trades(random.Random(6)) if row[2] != "far"]
    rows += [(None, 1.0, "before 1970", t, v) for t, v in ((-1, None), (-60_000, 2.0), (-60_001, 0.5), (0, 1.0), (7_200_000, None))] * 2
    found = rolling_volume(spark.createDataFrame(rows, TRADE_SCHEMA), minutes)
    found = found.select("s", F.unix_millis("window_start"), F.unix_millis("window_end"), "volume", "trades")
    assert plain(found.collect()) == plain(plain_windows(rows, minutes))


def test_times_out_of_range_have_windows_without_start(spark):
    rows = [(None, 1.0, "low", -(2**63), 2.0), (None, 1.0, "low", -(2**63), None), (None, 1.0, "high", 2**63 - 1, 3.0), (None, 1.0, None, START, 1.0)]
    found = rolling_volume(spark.createDataFrame(rows, TRADE_SCHEMA)).collect()
    assert plain(found) == plain([("low", None, None, 10.0, 10)] + [("high", None, None, 3.0, 1)] * 5)


def test_windows_are_not_shuffled(spark):
    rows = [(None, 1.0, "A", START + 600_000 * at, 1.0) for at in range(5000)]
    found = rolling_volume(spark.createDataFrame(rows, TRADE_SCHEMA))
    moved = shuffled_rows(found)
    assert found.count() == 5 * len(rows)
    assert sum(moved) < 2.5 * len(rows)
