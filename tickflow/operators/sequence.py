"""Order-dependent transforms: previous trade, bursts, gaps, late records.

Most of these need, for each row, something about the rows before it in the
same group: the previous price, the largest earlier time, the start of the
current burst.  A plain window partitioned by symbol would send all trades of
one symbol to one task, and a busy symbol can carry a third of the data.

All of them are built on :func:`running_max`, which splits each group into
ordered buckets (an hour of trade time, or a block of topic offsets).  The
window runs per (group, bucket), so no task holds more than one bucket of one
group; a per-bucket maximum, carried forward over the buckets of the group,
supplies what the rows before the bucket contribute.
The result is exact, and the only per-group window runs over bucket
summaries, one row per non-empty bucket.

"Previous row" is a running maximum too: with rows ordered by ``(t, p)``, the
previous row of a row is the maximum of ``struct(t, p)`` over the rows before
it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.timeutil import MS_PER_HOUR, ms_to_timestamp

# Default bucket widths: trade time in ms, topic offsets in records.
TIME_BUCKET_MS = MS_PER_HOUR
OFFSET_BUCKET = 100_000

_BUCKET = "_bucket"


def usable_trades(history: DataFrame) -> DataFrame:
    """Warehouse rows fit for price analytics: s, p and t present and p not NaN."""
    return history.filter(F.col("s").isNotNull() & F.col("p").isNotNull() & F.col("t").isNotNull() & ~F.isnan("p"))


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column | Sequence[Column],
    bucket: Column | None,
    out: str | Sequence[str],
    inclusive: bool = False,
    keep_bucket: bool = False,
) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over the earlier rows of the same keys.

    Rows are ordered by ``order`` within ``keys``; ``inclusive`` also counts
    the row itself.  ``bucket`` must never decrease along that order (for
    example ``t`` divided by a width).  Keys must not be null.  Nulls in
    ``value`` are skipped, as in ``max``.  With several values, and as many
    names in ``out``, one pass finds the maximum of each.

    ``keep_bucket=True`` leaves the bucket column (``_bucket``) in the
    output, and ``bucket=None`` reuses such a column: a second pass over the
    same keys and buckets then finds its rows already partitioned and sorts
    without another shuffle.
    """
    keys = list(keys)
    values = {out: value} if isinstance(out, str) else dict(zip(out, value, strict=True))
    not_null = F.col(_BUCKET).isNotNull()
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    staged = df if bucket is None else df.withColumn(_BUCKET, bucket)
    staged = staged.withColumns({f"_val_{name}": val for name, val in values.items()}).filter(not_null)
    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    with_inner = staged.withColumns({f"_inner_{name}": F.max(f"_val_{name}").over(within) for name in values})

    # The per-bucket maxima come from the window's output, which is already
    # partitioned by (keys, bucket): the input is read and shuffled once.
    per_bucket = with_inner.groupBy(*keys, _BUCKET).agg(*[F.max(f"_val_{name}").alias(f"_bmax_{name}") for name in values])
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, _BUCKET, *[F.max(f"_bmax_{name}").over(before).alias(f"_carry_{name}") for name in values])

    joined = with_inner.join(carry, [*keys, _BUCKET], "left")
    result = joined.withColumns({name: F.greatest(f"_inner_{name}", f"_carry_{name}") for name in values})
    result = result.drop(*[f"_{part}_{name}" for part in ("val", "inner", "carry") for name in values])
    return result if keep_bucket else result.drop(_BUCKET)


def dealt_by_bucket(df: DataFrame, keys: Sequence[str], bucket: Column) -> DataFrame:
    """``df`` with its bucket column, shuffled by ``keys`` and bucket for :func:`running_max` with ``bucket=None``.

    The values are then made after the shuffle, which moves only the columns
    of ``df``. If the values and the order need all of these columns, both
    parts of every pass read this same shuffle.
    """
    return df.withColumn(_BUCKET, bucket).repartition(*keys, _BUCKET)


def time_bucket(t: Column, width_ms: int = TIME_BUCKET_MS) -> Column:
    """Bucket number of an epoch-millisecond time.

    The width is the same for all symbols, so a trade whose time is in a
    wrong unit only gets a bucket of its own.
    """
    return F.floor(t / F.lit(width_ms)).cast("long")


def trade_returns(history: DataFrame, bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Every usable trade with the previous trade's price in its symbol and the return.

    Order within a symbol is (t, p); rows equal in both are interchangeable.
    ``ret = p / prev_p - 1``, null when prev_p is null or 0.
    """
    rows = usable_trades(history).select("s", "t", "p")
    bucket = time_bucket(F.col("t"), bucket_ms)
    prev = running_max(rows, ["s"], ["t", "p"], F.struct(F.col("t"), F.col("p")), bucket, "_prev")
    prev_p = F.col("_prev.p")
    ret = F.when(prev_p.isNotNull() & (prev_p != 0), F.col("p") / prev_p - 1)
    return prev.select("s", "t", "p", prev_p.alias("prev_p"), ret.alias("ret"))


def price_spikes(returns: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Trades whose return from the previous trade exceeds ``threshold`` in size."""
    return returns.filter(F.col("ret").isNotNull() & (F.abs(F.col("ret")) > threshold))


def quiet_gaps(history: DataFrame, min_gap_ms: int = 300_000, bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Stretches longer than ``min_gap_ms`` between consecutive distinct trade times."""
    times = usable_trades(history).select("s", "t").distinct()
    prev = running_max(times, ["s"], ["t"], F.col("t"), time_bucket(F.col("t"), bucket_ms), "gap_start")
    gaps = prev.select("s", "gap_start", F.col("t").alias("gap_end"), F.try_subtract("t", "gap_start").alias("gap_ms"))
    return gaps.filter(F.col("gap_ms") > min_gap_ms)


def trade_bursts(history: DataFrame, silence_ms: int = 60_000, bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Runs of a symbol's trades with no silence longer than ``silence_ms``.

    A row starts a burst when the previous trade is more than ``silence_ms``
    earlier (exactly ``silence_ms`` stays in the burst).  Each row's burst is
    the latest start at or before it, found with a second running maximum.
    """
    rows = usable_trades(history).select("s", "t", "v")
    bucket = time_bucket(F.col("t"), bucket_ms)
    with_prev = running_max(rows, ["s"], ["t"], F.col("t"), bucket, "_prev_t", keep_bucket=True)
    starts = F.when(~F.coalesce(F.try_subtract("t", "_prev_t") <= silence_ms, F.lit(False)), F.col("t"))
    with_start = running_max(with_prev, ["s"], ["t"], starts, None, "_burst", inclusive=True)
    bursts = with_start.groupBy("s", "_burst").agg(
        F.max("t").alias("_last"),
        F.count(F.lit(1)).alias("trades"),
        F.sum("v").alias("volume"),
    )
    return bursts.select(
        "s",
        ms_to_timestamp(F.col("_burst")).alias("burst_start"),
        ms_to_timestamp(F.try_add(F.col("_last"), F.lit(silence_ms))).alias("burst_end"),
        "trades",
        "volume",
    )


def late_trades(trades: DataFrame, bucket_size: int = OFFSET_BUCKET) -> DataFrame:
    """Records with an earlier record (smaller offset, same partition and symbol) of larger t."""
    rows = trades.filter(F.col("s").isNotNull() & F.col("t").isNotNull()).select(
        "topic", "partition", "offset", "s", "t"
    )
    prior = running_max(
        rows,
        ["topic", "partition", "s"],
        ["offset"],
        F.col("t"),
        F.floor(F.col("offset") / F.lit(bucket_size)).cast("long"),
        "prior_max_t",
    )
    late = prior.filter(F.col("prior_max_t") > F.col("t"))
    return late.select(
        "topic", "partition", "offset", "s", "t", "prior_max_t", F.try_subtract("prior_max_t", "t").alias("late_ms")
    )


def offset_gaps(wire: DataFrame, bucket_size: int = OFFSET_BUCKET) -> DataFrame:
    """Missing offset ranges between consecutive present offsets of each partition."""
    offsets = wire.select("topic", "partition", "offset").distinct()
    prev = running_max(
        offsets,
        ["topic", "partition"],
        ["offset"],
        F.col("offset"),
        F.floor(F.col("offset") / F.lit(bucket_size)).cast("long"),
        "_prev",
    )
    gaps = prev.filter(F.col("offset") - F.col("_prev") > 1)
    return gaps.select(
        "topic",
        "partition",
        (F.col("_prev") + 1).alias("gap_from"),
        (F.col("offset") - 1).alias("gap_to"),
        (F.col("offset") - F.col("_prev") - 1).alias("missing"),
    )


def daily_close_returns(daily_bars: DataFrame) -> DataFrame:
    """Each daily bar's close with the previous bar day's close and the return.

    Runs over daily bars, one row per symbol and day, so the per-symbol
    window holds at most one row per day.
    """
    w = Window.partitionBy("s").orderBy("day")
    prev = F.lag("close").over(w)
    out = daily_bars.select("s", "day", "close", prev.alias("prev_close"))
    ret = F.when(F.col("prev_close").isNotNull() & (F.col("prev_close") != 0), F.col("close") / F.col("prev_close") - 1)
    return out.withColumn("ret", ret)
