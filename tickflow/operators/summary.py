"""Per-symbol trade summaries.

The stream job's summary explodes each trade's condition tags (``c``) and
groups by symbol, so a trade counts once per tag and untagged trades vanish.
``weighting="tag"`` keeps that behaviour; ``weighting="trade"`` counts every
trade once.

Scale: the tag list of a busy symbol grows with its trades, and collecting
raw rows for one symbol would put a third of the data into one task.  The
summary therefore aggregates at the (group, tag) grain first, where map-side
partial aggregation reduces each task's rows to one per distinct tag, and
only then collects one ``(tag, count)`` pair per distinct tag per group.  The
final list is rebuilt with ``array_repeat``; no raw rows are ever collected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.decode import all_null
from tickflow.functions.timeutil import utc_day
from tickflow.schemas import TRADE_FIELDS


def _expand_counts(pairs: Column) -> Column:
    """Sorted ``array<struct<client, n>>`` to the flat list with repeats."""
    return F.flatten(F.transform(F.array_sort(pairs), lambda x: F.array_repeat(x["client"], x["n"].cast("int"))))


def summary_state(trades: DataFrame, by: Sequence[str] = ("s",), weighting: str = "tag") -> DataFrame:
    """Mergeable partial summary: one row per group and tag value.

    Columns: ``by``, client, _psum, _pn (non-null prices), _vsum, _tmax and
    _n (tag occurrences).  States of disjoint inputs merge with
    :func:`merge_states`, and :func:`finish_summary` turns a state into
    summary rows, so a summary can be kept up to date incrementally.

    ``weighting="tag"``: each trade with a non-empty ``c`` counts once per
    element (null elements included); trades with null or empty ``c`` do not
    count.  ``weighting="trade"``: every trade counts once.
    """
    by = list(by)
    exploded = trades.select(*by, "p", "t", "v", F.posexplode_outer("c").alias("pos", "client"))
    if weighting == "tag":
        # One row per element of a non-empty c; null/empty c gives pos null.
        counted = exploded.filter(F.col("pos").isNotNull())
        weight = F.lit(True)
    elif weighting == "trade":
        counted = exploded
        weight = F.col("pos").isNull() | (F.col("pos") == 0)
    else:
        raise ValueError(f"unknown weighting {weighting!r}")

    def w(c: str) -> Column:
        return F.when(weight, F.col(c))

    return counted.groupBy(*by, "client").agg(
        F.sum(w("p")).alias("_psum"),
        F.count(w("p")).alias("_pn"),
        F.sum(w("v")).alias("_vsum"),
        F.max(w("t")).alias("_tmax"),
        F.count("client").alias("_n"),
    )


def merge_states(state: DataFrame, other: DataFrame, by: Sequence[str] = ("s",)) -> DataFrame:
    """Combine two summary states as if their inputs had been summarized together."""
    both = state.unionByName(other)
    return both.groupBy(*by, "client").agg(
        F.sum("_psum").alias("_psum"),
        F.sum("_pn").alias("_pn"),
        F.sum("_vsum").alias("_vsum"),
        F.max("_tmax").alias("_tmax"),
        F.sum("_n").alias("_n"),
    )


def finish_summary(state: DataFrame, by: Sequence[str] = ("s",), clients: str = "list") -> DataFrame:
    """Summary rows from a state: avg_price, total_volume, latest_timestamp[, clients].

    ``clients``: ``"list"`` keeps every non-null tag with repeats, sorted;
    ``"set"`` keeps distinct tags; ``"counts"`` gives ``tag_counts``, each
    distinct tag with its occurrences; ``"none"`` leaves the column out.
    """
    aggs = [
        F.try_divide(F.sum("_psum"), F.sum("_pn")).alias("avg_price"),
        F.sum("_vsum").alias("total_volume"),
        F.max("_tmax").alias("latest_timestamp"),
    ]
    pair = F.when(F.col("client").isNotNull(), F.struct(F.col("client").alias("client"), F.col("_n").alias("n")))
    if clients == "list":
        aggs.append(_expand_counts(F.collect_list(pair)).alias("clients"))
    elif clients == "set":
        aggs.append(F.array_sort(F.collect_list(F.when(F.col("client").isNotNull(), F.col("client")))).alias("clients"))
    elif clients == "counts":
        counted = F.struct("client", F.col("_n").alias("occurrences"))
        aggs.append(F.array_sort(F.collect_list(F.when(F.col("client").isNotNull(), counted))).alias("tag_counts"))
    elif clients != "none":
        raise ValueError(f"unknown clients mode {clients!r}")
    return state.groupBy(*by).agg(*aggs)


def summarize(
    trades: DataFrame,
    by: Sequence[str] = ("s",),
    weighting: str = "tag",
    clients: str = "list",
) -> DataFrame:
    """Mean price, total volume, latest time and tags per group.

    See :func:`summary_state` for ``weighting`` and :func:`finish_summary`
    for ``clients``.  Output: ``by`` columns, avg_price, total_volume,
    latest_timestamp[, clients].
    """
    return finish_summary(summary_state(trades, by, weighting), by, clients)


def symbol_summary(trades: DataFrame, weighting: str = "tag", clients: str = "list") -> DataFrame:
    """One row per symbol ``s`` (null is a group): the stream job's summary."""
    return summarize(trades, ["s"], weighting, clients)


def symbol_summary_by_trade(trades: DataFrame) -> DataFrame:
    """Per-symbol summary counting each decoded trade once, whatever its tags.

    All-null rows (records that failed to decode) are left out.
    """
    kept = trades.filter(~all_null(F.struct(*TRADE_FIELDS)))
    return summarize(kept, ["s"], weighting="trade")


def daily_symbol_summary(trades: DataFrame) -> DataFrame:
    """Tag-weighted summary per symbol and UTC day of ``t`` (null t: null day)."""
    dated = trades.withColumn("day", utc_day(F.col("t")))
    return summarize(dated, ["s", "day"], weighting="tag")


def symbol_tag_sets(trades: DataFrame) -> DataFrame:
    """Distinct tags per symbol, for symbols with at least one non-empty ``c``."""
    tags = trades.select("s", F.explode("c").alias("client")).distinct()
    return tags.groupBy("s").agg(F.array_sort(F.collect_list("client")).alias("clients")).select(
        "s", "clients", F.size("clients").alias("n_clients")
    )


def tag_explode(trades: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """One row per element of ``c`` with its 0-based ``pos``; none for null or empty ``c``."""
    return trades.select(*keep, F.posexplode("c").alias("pos", "client"), "p", "s", "t", "v")


def tag_counts(trades: DataFrame) -> DataFrame:
    """Per symbol and tag: element occurrences and records holding the tag.

    Each record is reduced to its distinct tags with their in-record counts
    before the shuffle, so no record identity has to travel.
    """
    per_record = trades.select(
        "s",
        F.explode(
            F.transform(
                F.array_distinct(F.filter("c", lambda x: x.isNotNull())),
                lambda d: F.struct(
                    d.alias("client"),
                    F.size(F.filter("c", lambda y: y == d)).alias("occ"),
                ),
            )
        ).alias("tag"),
    )
    return per_record.groupBy("s", F.col("tag.client").alias("client")).agg(
        F.sum(F.col("tag.occ").cast("long")).alias("occurrences"),
        F.count(F.lit(1)).alias("records"),
    )


def last_trade_per_symbol(trades: DataFrame) -> DataFrame:
    """Each symbol's latest trade: largest t, then largest p, then largest v.

    Nulls rank below any number.  A ``max`` over ``struct(t, p, v)``
    aggregates partially in every task.
    """
    rows = trades.filter(F.col("s").isNotNull() & F.col("t").isNotNull())
    last = rows.groupBy("s").agg(F.max(F.struct("t", "p", "v")).alias("_last"))
    return last.select("s", "_last.t", "_last.p", "_last.v")
