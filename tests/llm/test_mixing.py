"""Source mixing: Poisson repetition counts and the resulting shares."""

import math

import pytest
from pyspark.sql import functions as F

from tickflow.llm.mixing import mix_sources, poisson_table

SCHEMA = "doc_id long, text string, source string, copy int, rate double"


@pytest.mark.parametrize("mean", [1e-6, 0.3, 1.0, 17.5, 900.0, 250_000.0])
def test_distribution_function(spark, mean):
    table = spark.range(1).select(poisson_table(F.lit(mean)).alias("t")).first()["t"]
    for at in range(0, len(table["below"]), max(1, len(table["below"]) // 50)):
        top = table["first"] + at
        low = max(0, top - 20 * math.ceil(math.sqrt(mean)) - 60)
        exact = math.fsum(math.exp(n * math.log(mean) - mean - math.lgamma(n + 1)) for n in range(low, top + 1))
        assert table["below"][at] == pytest.approx(exact, abs=1e-7)
    assert table["below"][-1] == pytest.approx(1, abs=1e-7)


def test_shares_follow_the_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 < 6, "big").when(F.col("id") % 10 < 9, "mid").alias("source"), F.lit(1).alias("n_chars")
    )
    mixed = mix_sources(docs, weights={"big": 1, "mid": 2}, total=24_000)
    assert mixed.columns == [*docs.columns, "copy"]
    counts = dict(mixed.groupBy("source").count().collect())
    assert set(counts) == {"big", "mid"}
    assert counts["big"] == pytest.approx(8000, rel=0.05) and counts["mid"] == pytest.approx(16_000, rel=0.05)
    again = mix_sources(docs.repartition(7), weights={"big": 1, "mid": 2}, total=24_000)
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0


def test_copies_are_counted_and_scattered(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"))
    rows = mix_sources(docs, total=8000).collect()
    copies = {}
    for row in rows:
        copies.setdefault(row["doc_id"], []).append(row["copy"])
    assert all(sorted(found) == list(range(len(found))) for found in copies.values())
    mean = len(rows) / 2000
    variance = sum((len(copies.get(n, [])) - mean) ** 2 for n in range(2000)) / 2000
    assert mean == pytest.approx(4, rel=0.05) and variance == pytest.approx(4, rel=0.15)
    order = [row["doc_id"] for row in rows]
    assert abs(sum(a < b for a, b in zip(order, order[1:])) / len(order) - 0.5) < 0.05


def test_odd_rows(spark):
    rows = [(1, None, None, 7, None), (None, "x", "a", None, 1.0), (2, "y", "a", 3, 2.0), (2, "y", "a", 3, 2.0)]
    docs = spark.createDataFrame(rows, SCHEMA).drop("copy")
    counts = {tuple(row)[:-1]: 0 for row in mix_sources(docs, total=4000).collect()}
    assert set(counts) == {(1, None, None, None), (None, "x", "a", 1.0), (2, "y", "a", 2.0)}
    assert mix_sources(docs.where("false")).count() == 0
    assert mix_sources(docs, weights={"b": 1}).count() == 0
