"""Decoding trade-topic records into typed trades.

All transforms here are narrow (no shuffle): each record is decoded on its
own, so they run inside the scan's stage and work unchanged on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions import decode as D
from tickflow.schemas import TRADE_FIELDS, WIRE_ID
from tickflow.session import keeping_repeated_keys


def with_trade(df: DataFrame, json_text: Column, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns, then ``c, p, s, t, v`` parsed from ``json_text``.

    The JSON is parsed once per row:

    * the text and the parsed struct are each computed in their own
      projection; Spark keeps a projection whose costly result is used more
      than once, instead of repeating the parse for every field;
    * the fields come out of a one-row ``inline`` generator.  Spark pushes a
      filter below projections by substituting their expressions, so a later
      ``s IS NOT NULL`` would otherwise be evaluated below the parse with a
      parse of its own.  Filters on generated columns stay above the
      generator, after the single parse.
    """
    keep = list(keep)
    staged = keeping_repeated_keys(df).select(*keep, json_text.alias("_json_text"))
    parsed = staged.select(*keep, "_json_text", D.parse_json_trade(F.col("_json_text")).alias("_parsed"))
    fields = F.struct(*D.trade_fields(F.col("_parsed"), F.col("_json_text")))
    return parsed.select(*keep, F.inline(F.array(fields)))


def decode_trades(
    wire: DataFrame,
    keep: Sequence[str] = tuple(WIRE_ID),
    max_chars: int | None = D.MAX_PAYLOAD_CHARS,
) -> DataFrame:
    """One row per record: the ``keep`` columns, then ``c, p, s, t, v``.

    No record is dropped; records that fail to decode give all-null fields.
    """
    return with_trade(wire, D.json_slice(D.payload_text(F.col("value")), max_chars), keep)


def decoded_rows(wire: DataFrame, keep: Sequence[str] = tuple(WIRE_ID)) -> DataFrame:
    """Decoded trades without the all-null rows of records that failed to parse."""
    trades = decode_trades(wire, keep)
    return trades.filter(~D.all_null(F.struct(*TRADE_FIELDS)))


def parse_audit(wire: DataFrame) -> DataFrame:
    """Each record's whole text beside its parsed trade, to inspect decoding."""
    texts = wire.select(*WIRE_ID, D.payload_text(F.col("value")).alias("raw"))
    trades = with_trade(texts, D.json_slice(F.col("raw")), [*WIRE_ID, "raw"])
    return trades.select(*WIRE_ID, "raw", F.struct(*TRADE_FIELDS).alias("parsed"))


def undecodable_records(wire: DataFrame) -> DataFrame:
    """Records that decode to an all-null trade, with the first reason that holds."""
    texts = wire.select(*WIRE_ID, "timestamp", "value", D.payload_text(F.col("value")).alias("raw"))
    trades = with_trade(texts, D.json_slice(F.col("raw")), [*WIRE_ID, "timestamp", "value", "raw"])
    return trades.filter(D.all_null(F.struct(*TRADE_FIELDS))).select(
        *WIRE_ID,
        "timestamp",
        "raw",
        D.undecodable_reason(F.col("value"), F.col("raw")).alias("reason"),
    )


def strict_decode(wire: DataFrame, max_chars: int | None = D.MAX_PAYLOAD_CHARS) -> DataFrame:
    """Decode records, voiding the whole trade when any field has the wrong type.

    The keys are also read as variants, so the check sees each value's JSON
    type rather than Spark's conversion of it.  Each parse runs once per row.
    """
    cut = keeping_repeated_keys(wire).select(*WIRE_ID, D.json_slice(D.payload_text(F.col("value")), max_chars).alias("_cut"))
    variants = cut.select(*WIRE_ID, "_cut", D.parse_json_variants(F.col("_cut")).alias("_vars"))
    kinds = variants.select(
        *WIRE_ID,
        "_cut",
        *[D.variant_kind(F.col("_vars")[f]).alias(f"_kind_{f}") for f in TRADE_FIELDS],
        D.array_elements_ok(F.col("_vars")["c"]).alias("_c_ok"),
    )
    trades = with_trade(kinds, F.col("_cut"), [*WIRE_ID, *[f"_kind_{f}" for f in TRADE_FIELDS], "_c_ok"])
    bad = D.strict_type_violation({f: F.col(f"_kind_{f}") for f in TRADE_FIELDS}, F.col("_c_ok"), F.col("t"))
    checked = trades.withColumn("_bad", bad)
    return checked.select(*WIRE_ID, *[F.when(~F.col("_bad"), F.col(f)).alias(f) for f in TRADE_FIELDS])


def recovered_trades(wire: DataFrame, max_chars: int = D.MAX_PAYLOAD_CHARS) -> DataFrame:
    """The trades and fields that decoding loses though the record has them, one row per such record.

    Objects longer than ``max_chars`` are read whole, and a price, time or
    volume written as text counts if the text is one JSON number and nothing else.
    Fields that normal decoding fills keep their values. Only records with a
    missing field are read again.
    """
    texts = wire.select(*WIRE_ID, D.json_slice(D.payload_text(F.col("value")), max_chars=None).alias("_text"))
    usual = with_trade(texts, F.col("_text").substr(1, max_chars), [*WIRE_ID, "_text"])
    missing = F.array(*[F.col(f).isNull() for f in TRADE_FIELDS])
    lost = usual.withColumn("_missing", missing).filter(F.array_contains("_missing", True)).drop(*TRADE_FIELDS)
    whole = with_trade(lost, F.col("_text"), [*WIRE_ID, "_missing", "_text"]).withColumn("_whole", F.struct(*TRADE_FIELDS)).drop(*TRADE_FIELDS)
    spelled = whole.withColumn("_spelled", D.spelled_numbers(F.col("_text")))
    numbers = with_trade(spelled, F.col("_spelled"), [*WIRE_ID, "_missing", "_whole"])
    found = numbers.select(*WIRE_ID, "_missing", *[F.coalesce(F.col("_whole")[f], F.col(f)).alias(f) for f in TRADE_FIELDS])
    gained = [F.col("_missing")[at] & F.col(f).isNotNull() for at, f in enumerate(TRADE_FIELDS)]
    return found.filter(F.array_contains(F.array(*gained), True)).select(*WIRE_ID, *TRADE_FIELDS)
