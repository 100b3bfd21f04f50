"""Price swings: trades around spikes, dips that recovered, and the largest fall.

Like the transforms in :mod:`tickflow.operators.sequence`, they split each
symbol's time into buckets, so that no task holds a whole symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.timeutil import MS_PER_DAY, MS_PER_MINUTE
from tickflow.operators.sequence import TIME_BUCKET_MS, dealt_by_bucket, running_max, time_bucket, usable_trades


def trades_near_spikes(history: DataFrame, spikes: DataFrame, near_ms: int = MS_PER_MINUTE) -> DataFrame:
    """One row per spike and trade of the same symbol at most ``near_ms`` before or after it.

    An interval join: time is cut into cells of that length, a spike goes to
    its own cell and the two beside it, and the join is on symbol and cell.
    """
    cell = F.expr(f"t div {near_ms}")
    trades = usable_trades(history).select("s", cell.alias("_cell"), "t", "p", "v")
    found = spikes.select(
        "s", F.explode(F.array(cell - 1, cell, cell + 1)).alias("_cell"), F.col("t").alias("spike_t"), F.col("p").alias("spike_p")
    )
    near = F.abs(F.try_subtract("t", "spike_t")) <= near_ms
    return trades.join(found, ["s", "_cell"]).where(near).select("s", "spike_t", "spike_p", "t", "p", "v")


def max_drawdown(history: DataFrame, bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Each symbol's largest relative fall from a price to a later one: ``drawdown``, ``peak_t``, ``trough_t``.

    Only finite prices above 0 count, and trades at the same time form no
    pair. For each trade the highest price before it is a running maximum; the
    times are null when no later price is lower. Trades at the same time are
    taken from the lowest price up, so that none falls from another.
    """
    sound = F.col("s").isNotNull() & F.col("t").isNotNull() & (F.col("p") > 0) & (F.col("p") < F.lit(float("inf")))
    trades = dealt_by_bucket(history.where(sound).select("s", "t", "p"), ["s"], time_bucket(F.col("t"), bucket_ms))
    peaks = running_max(trades, ["s"], ["t", "p"], F.struct("p", "t"), None, "peak")
    fall = F.when(F.col("p") < F.col("peak.p"), F.struct(
        (1 - F.col("p") / F.col("peak.p")).alias("drawdown"), F.col("peak.t").alias("peak_t"), F.col("t").alias("trough_t")
    ))
    largest = peaks.groupBy("s").agg(F.max(fall).alias("fall"))
    return largest.select("s", F.coalesce("fall.drawdown", F.lit(0.0)).alias("drawdown"), "fall.peak_t", "fall.trough_t")


def steady_runs(bars: DataFrame, bucket: Column) -> DataFrame:
    """Each bar with ``rise`` (1, 0 or -1 against the bar before) and ``run_start``, the bar before its run of equal ``rise``.

    The first bar of a symbol belongs to no run and is left out.
    """
    place = F.struct("minute_start", "close")
    steps = running_max(dealt_by_bucket(bars, ["s"], bucket), ["s"], ["minute_start"], place, None, "before", keep_bucket=True)
    rise = F.when(F.col("close") == F.col("before.close"), 0).when(F.col("close") > F.col("before.close"), 1).otherwise(-1)
    steps = steps.withColumn("rise", F.when(F.col("before").isNotNull(), rise))
    # The bar before a run is the latest one with another rise; one pass finds it for each of the three.
    starts = {-1: "_fall_start", 0: "_level_start", 1: "_rise_start"}
    others = [F.when(~F.col("rise").eqNullSafe(F.lit(way)), place) for way in starts]
    runs = running_max(steps, ["s"], ["minute_start"], others, None, list(starts.values())).where("rise is not null")
    run_start = F.coalesce(*[F.when(F.col("rise") == way, F.col(start)) for way, start in starts.items()])
    return runs.select("s", "minute_start", "close", "rise", run_start.alias("run_start"))


def dip_recoveries(bars: DataFrame, least_fall: float = 0.05, bucket_days: int = 1) -> DataFrame:
    """Steady falls of at least ``least_fall`` (up to 1) whose closes then rise steadily back to where they began.

    ``bars`` has one row per symbol ``s`` and ``minute_start`` with its
    ``close``. A dip is a run of falling closes and the run of rising ones that
    starts at its bottom, up to the first close that reaches the dip's start.

    Only bars that are far enough below the start of their fall, or above the
    bottom of their rise, can end either part of a dip. They meet at the bottom:
    a fallen bar stands for itself, a risen one for the bottom it rose from.
    """
    day = F.floor(F.unix_millis("minute_start") / (bucket_days * MS_PER_DAY))
    runs = steady_runs(bars.select("s", "minute_start", "close"), day)
    bar, run_start = F.struct("minute_start", "close"), F.col("run_start")
    fallen = (F.col("rise") == -1) & (F.col("close") <= (1 - least_fall) * F.col("run_start.close"))
    risen = (F.col("rise") == 1) & (F.col("run_start.close") <= (1 - least_fall) * F.col("close"))
    sides = runs.where(fallen | risen).select(
        "s", F.when(fallen, bar).otherwise(run_start).alias("bottom"), F.when(fallen, run_start).alias("start"), F.when(risen, bar).alias("bar")
    )
    dips = sides.withColumn("start", F.max("start").over(Window.partitionBy("s", "bottom"))).where("bar.close >= start.close")
    back = dips.groupBy("s", "start", "bottom").agg(F.min("bar").alias("back"))
    ends = {"dip_start": "start", "bottom_at": "bottom", "recovered_at": "back"}
    closes = {"start_close": "start", "bottom_close": "bottom", "recovered_close": "back"}
    return back.select(
        "s", *[F.col(f"{end}.minute_start").alias(name) for name, end in ends.items()],
        *[F.col(f"{end}.close").alias(name) for name, end in closes.items()],
    )
