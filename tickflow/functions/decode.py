"""Column expressions that turn trade-topic bytes into typed trades.

A trade-topic record carries one JSON trade in its ``value`` bytes, sometimes
behind a binary or text header and sometimes damaged.  Decoding follows the
stream job's rules:

1. the bytes are read as UTF-8, invalid sequences becoming U+FFFD;
2. the JSON object starts at the first ``{`` (or at the text start if none);
3. at most ``max_chars`` characters from there are parsed (1000 by default,
   so longer objects are cut and fail);
4. the text is parsed as one object with the fixed five-field schema.
   Unknown keys are ignored, missing keys are null, and a field of the wrong
   type is null while the others stand.  Text after the object is ignored.

All of it is built from Spark's JSON and string expressions, so it runs in
the JVM and serves batch and streaming plans alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.schemas import TRADE_FIELDS, TRADE_SCHEMA, TRADE_VARIANT_SCHEMA

# Longest JSON text, counted from the first "{", that the decoder parses.
MAX_PAYLOAD_CHARS = 1000
JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def payload_text(value: Column) -> Column:
    """Record bytes as UTF-8 text; invalid bytes become U+FFFD, null stays null."""
    return F.make_valid_utf8(value.cast("string"))


def json_start(text: Column) -> Column:
    """1-based position of the first ``{`` in ``text``; 0 when there is none."""
    return F.locate("{", text)


def json_slice(text: Column, max_chars: int | None = MAX_PAYLOAD_CHARS) -> Column:
    """The text from its first ``{`` (from the start if none), up to ``max_chars``.

    ``max_chars=None`` keeps the whole remainder.
    """
    start = F.greatest(json_start(text), F.lit(1))
    if max_chars is None:
        return text.substr(start, F.length(text))
    return text.substr(start, F.lit(max_chars))


def trade_fields(parsed: Column, json_text: Column) -> list[Column]:
    """The five trade fields, cleaned, from a parsed struct and the text it came from.

    ``parsed`` is ``from_json(json_text, TRADE_SCHEMA)``; pass both as
    columns computed once in an earlier projection (see
    :func:`tickflow.operators.decode.with_trade`), so the JSON is parsed once
    per row however many fields are read.

    Spark's reader accepts shapes that the decoding rules reject: a price or
    volume written as the string ``"NaN"`` or ``"Infinity"``, and a boolean,
    object or array given as the symbol or as a tag (read back as its JSON
    text).  Only a value that looks like one, which is rare, has its JSON type
    looked up.
    """

    def kind(name: str) -> Column:
        return variant_kind(parse_json_variants(json_text)[name])

    def number(name: str) -> Column:
        val = parsed[name]
        special = F.isnan(val) | (F.abs(val) == F.lit(float("inf")))
        return F.when(special, F.when(kind(name) != "STRING", val)).otherwise(val)

    def unlike_text(val: Column) -> Column:
        return val.startswith("{") | val.startswith("[") | val.isin("true", "false")

    sym = parsed["s"]
    symbol = F.when(unlike_text(sym), F.when(kind("s") == "STRING", sym)).otherwise(sym)
    elements = F.try_variant_get(parse_json_variants(json_text)["c"], "$", "array<variant>")
    tags = F.transform(
        F.arrays_zip(parsed["c"].alias("text"), elements.alias("element")),
        lambda tag: F.when(~unlike_text(tag["text"]) | (variant_kind(tag["element"]) == "STRING"), tag["text"]),
    )
    return [
        F.when(F.exists(parsed["c"], unlike_text), tags).otherwise(parsed["c"]).alias("c"),
        number("p").alias("p"),
        symbol.alias("s"),
        parsed["t"].alias("t"),
        number("v").alias("v"),
    ]


def parse_json_trade(json_text: Column) -> Column:
    """``from_json`` with the fixed five-field trade schema."""
    return F.from_json(json_text, TRADE_SCHEMA)


def spelled_numbers(json_text: Column) -> Column:
    """A JSON object of the price, time and volume in ``json_text`` whose text is one JSON number, quoted or not."""
    texts = F.from_json(json_text, "p string, t string, v string")
    members = [F.when(texts[name].rlike(JSON_NUMBER), F.concat(F.lit(f'"{name}":'), texts[name])) for name in ("p", "t", "v")]
    return F.concat(F.lit("{"), F.concat_ws(",", *members), F.lit("}"))


def all_null(trade: Column) -> Column:
    """True when all five fields of a trade struct are null."""
    cond = None
    for f in TRADE_FIELDS:
        term = trade[f].isNull()
        cond = term if cond is None else cond & term
    return cond


def undecodable_reason(value: Column, text: Column, max_chars: int = MAX_PAYLOAD_CHARS) -> Column:
    """Why a record decodes to an all-null trade, the first reason that holds.

    ``null`` (no value), ``empty`` (zero bytes), ``no_object`` (no ``{``),
    ``too_long`` (the text from its first ``{`` exceeds ``max_chars``) and
    ``invalid`` for anything else.
    """
    start = json_start(text)
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(start == 0, F.lit("no_object"))
        .when(F.length(text) - start + 1 > max_chars, F.lit("too_long"))
        .otherwise(F.lit("invalid"))
    )


def _is_number_type(type_name: Column) -> Column:
    return type_name.isin("DOUBLE", "FLOAT", "BIGINT", "INT", "SMALLINT", "TINYINT") | type_name.startswith("DECIMAL")


def parse_json_variants(json_text: Column) -> Column:
    """The five trade keys, each read as an untyped variant (its JSON type kept)."""
    return F.from_json(json_text, TRADE_VARIANT_SCHEMA)


def variant_kind(value: Column) -> Column:
    """JSON type name of a variant: ``STRING``, ``BIGINT``, ``ARRAY<...>``, ``VOID`` for null."""
    return F.schema_of_variant(value)


def array_elements_ok(value: Column) -> Column:
    """True when every element of a variant array is a string, a number or null."""
    return F.forall(
        F.try_variant_get(value, "$", "array<variant>"),
        lambda e: e.isNull() | variant_kind(e).isin("VOID", "STRING") | _is_number_type(variant_kind(e)),
    )


def strict_type_violation(kinds: dict[str, Column], c_elements_ok: Column, typed_t: Column) -> Column:
    """True when one of the five keys holds a JSON value of the wrong type.

    ``kinds`` maps each key to its :func:`variant_kind` (null when absent);
    ``c_elements_ok`` is :func:`array_elements_ok` of ``c``; ``typed_t`` is
    ``t`` as the typed parse reads it, null unless spelled as an integer.
    Wrong types: ``c`` not an array (or its elements not strings, numbers or
    null); ``p`` or ``v`` not a number; ``t`` not an integer; ``s`` an array
    or object.  JSON null is never wrong.
    """

    def present(name: str) -> Column:
        return kinds[name].isNotNull() & (kinds[name] != "VOID")

    bad_c = present("c") & (~kinds["c"].startswith("ARRAY") | ~F.coalesce(c_elements_ok, F.lit(True)))
    bad_p = present("p") & ~_is_number_type(kinds["p"])
    bad_v = present("v") & ~_is_number_type(kinds["v"])
    bad_t = present("t") & typed_t.isNull()
    bad_s = present("s") & (kinds["s"].startswith("ARRAY") | kinds["s"].startswith("OBJECT"))
    return F.coalesce(bad_c | bad_p | bad_v | bad_t | bad_s, F.lit(False))
