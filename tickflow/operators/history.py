"""Row comparisons that keep the warehouse trade table free of copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.functions.decode import all_null
from tickflow.functions.timeutil import utc_day
from tickflow.schemas import TRADE_FIELDS
from tickflow.session import checkpoint_root


def new_trades(history: DataFrame, decoded: DataFrame) -> DataFrame:
    """Decoded trades the table does not hold yet, each distinct row once.

    Rows are equal when c (as an ordered list), p, s, t and v are equal,
    nulls equal to nulls and NaN to NaN; all-null rows are never added.

    Only warehouse rows sharing (s, t) with a new trade can be equal to one.
    A semi join picks those first; ``subtract`` (a null-safe anti join after
    a distinct) then compares whole rows.  The decoded trades are written to
    the checkpoint folder, since both steps read them.
    """
    checkpoint_root(decoded.sparkSession)
    fresh = decoded.select(*TRADE_FIELDS).filter(~all_null(F.struct(*TRADE_FIELDS))).distinct().checkpoint()
    stored = history.select(*TRADE_FIELDS)
    keys = fresh.select(F.col("s").alias("_s"), F.col("t").alias("_t")).distinct()
    near = stored.join(keys, stored["s"].eqNullSafe(keys["_s"]) & stored["t"].eqNullSafe(keys["_t"]), "left_semi")
    return fresh.subtract(near)


def cleaned_history(history: DataFrame) -> DataFrame:
    """The warehouse rows without all-null rows, equal rows kept once.

    Equality is that of :func:`new_trades`; a null ``c`` differs from an empty one.
    """
    rows = history.select(*TRADE_FIELDS)
    return rows.filter(~all_null(F.struct(*TRADE_FIELDS))).distinct()


def with_trade_date(history: DataFrame) -> DataFrame:
    """Warehouse rows with ``trade_date``, the UTC date of t (null when t is null)."""
    return history.select(*TRADE_FIELDS, utc_day(F.col("t")).alias("trade_date"))
