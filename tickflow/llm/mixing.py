"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPREAD = 12
#: The largest tables of Poisson probabilities, in numbers of 8 bytes, that are sent to every task.
BROADCAST_ENTRIES = 1 << 20


def log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, exact to 1e-9 from ten on; zero for n = 0."""
    series = n * F.log(n) - n + F.log(2 * math.pi * n) / 2 + 1 / (12 * n) - 1 / (360 * n * n * n)
    return F.when(n > 0, series).otherwise(0.0)


def poisson_table(mean: Column) -> Column:
    """A struct of ``first`` and ``below``: the Poisson probabilities of at most first, first + 1, ... events.

    Covers all counts within 12 standard deviations of the mean; what lies
    outside has a probability under 1e-15.
    """
    width = SPREAD * F.sqrt(mean) + 2 * SPREAD
    low = F.floor(mean - width)
    first = F.when(low >= 10, low).otherwise(0)
    start = F.struct(
        (first * F.log(mean) - mean - log_factorial(first.cast("double"))).alias("log_p"),
        F.lit(0.0).alias("sum"),
        F.array().cast("array<double>").alias("below"),
    )

    def add(state: Column, n: Column) -> Column:
        total = state["sum"] + F.exp(state["log_p"])
        return F.struct(
            (state["log_p"] + F.log(mean) - F.log(n + 1.0)).alias("log_p"),
            total.alias("sum"),
            F.concat(state["below"], F.array(total)).alias("below"),
        )

    below = F.aggregate(F.sequence(first, F.ceil(mean + width)), start, add, lambda state: state["below"])
    return F.struct(first.cast("long").alias("first"), below.alias("below"))


def source_rates(
    docs: DataFrame, source_col: str, weights: dict[str, float] | None, flatten: float, total: int | None
) -> DataFrame:
    """``source`` and ``rate``: how often a document of the source must appear on average."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.pow("n", F.lit(flatten)))
    else:
        pairs = [
            F.struct(F.lit(source).alias("source"), F.lit(float(weight)).alias("weight"))
            for source, weight in weights.items()
        ]
        listed = F.filter(F.array(*pairs), lambda pair: pair["source"].eqNullSafe(F.col("source").cast("string")))
        wanted = sizes.withColumn("weight", F.coalesce(F.get(listed, F.lit(0))["weight"], F.lit(0.0)))
    sums = wanted.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    per_weight = (sums["n"] if total is None else total) / sums["weight"] if sums["weight"] else 0.0
    return wanted.select("source", (F.col("weight") * per_weight / F.col("n")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    weights: dict[str, float] | None = None,
    flatten: float = 0.7,
    total: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Repeats or leaves out documents so that sources appear in proportion to ``weights``, in random order.

    A document of a source that should appear ``rate`` times as often as it
    does is written n times, n Poisson distributed with mean ``rate``: the
    inverse distribution function at a number hashed from ``seed`` and the
    id. So the choice does not depend on partitions and a lost task repeats
    it. The mix has about ``total`` documents, by default as many as ``docs``.

    Without ``weights``, a source's weight is its number of documents to the
    power ``flatten``, which raises small sources. Sources missing from
    ``weights`` are left out; a null source is a source of its own. Rows with
    equal ids are repeated equally often. All columns pass unchanged, and
    ``copy`` counts a document's copies from 0. An empty table gives no rows.
    """
    rates = source_rates(docs, source_col, weights, flatten, total).where("rate > 0").select(
        F.struct("source", "rate", poisson_table(F.col("rate")).alias("table")).alias("mix_rate"),
        F.col("source").alias("mix_source"),
    )
    rates = rates.checkpoint()
    if (rates.agg(F.sum(F.size("mix_rate.table.below"))).first()[0] or 0) <= BROADCAST_ENTRIES:
        rates = F.broadcast(rates)
    joined = docs.join(rates, docs[source_col].eqNullSafe(rates["mix_source"]))
    draw = (F.shiftrightunsigned(F.xxhash64(docs[id_col], F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    table = F.col("mix_rate")["table"]
    count = table["first"] + F.size(F.filter(table["below"], lambda below: below < draw))
    copies = joined.withColumn("mix_count", count.cast("int")).where("mix_count > 0").select(
        *[docs[name] for name in docs.columns], F.explode(F.sequence(F.lit(0), F.col("mix_count") - 1)).alias("copy")
    )
    place = F.xxhash64(F.lit(seed + 1), docs[id_col], F.col("copy"))
    return copies.repartition(place).sortWithinPartitions(F.xxhash64(F.lit(seed + 2), docs[id_col], F.col("copy")))
