"""Column expressions for routing raw socket frames.

A frame is the text of one socket message, normally
``{"type": "trade", "data": [trade, ...]}``.  The feed client's decision for
each frame, in order:

1. ``heartbeat``: the text contains the lower-case substring ``ping``
   (anywhere, so a trade frame whose note mentions "shipping" is dropped too);
2. ``malformed``: the text is not one standard JSON object;
3. ``other``: ``type`` is not exactly the string ``trade``, or there is no
   ``data`` key;
4. ``malformed``: ``data`` is not an array whose first element is an object;
5. ``trade``.

``by_type=True`` replaces the first test with ``type == "ping"`` on the
parsed object.  Frames are parsed with ``try_parse_json`` into a variant, so
nothing raises on bad input and only the needed paths are extracted.

The parser ignores whatever follows the first JSON value of a text.  A frame
is therefore parsed as the first of two array elements, the second a marker:
text after the object then breaks the array or moves the marker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEARTBEAT = "heartbeat"
MALFORMED = "malformed"
OTHER = "other"
TRADE = "trade"
ROUTES = (HEARTBEAT, MALFORMED, OTHER, TRADE)

_END_MARK = "#end#"


def contains_ping(frame: Column) -> Column:
    """The feed client's heartbeat test: ``ping`` anywhere in the text."""
    return frame.contains("ping")


def parse_frame(frame: Column) -> Column:
    """The frame within a two-element array; null when it is not valid standard JSON."""
    return F.try_parse_json(F.concat(F.lit("["), frame, F.lit(f',"{_END_MARK}"]')))


def whole_value(parsed: Column) -> Column:
    """The one JSON value that makes up the frame, from :func:`parse_frame`; else null."""
    marked = F.try_variant_get(parsed, "$[1]", "string") == _END_MARK
    alone = F.try_variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(marked & alone, F.try_variant_get(parsed, "$[0]", "variant"))


def message_type(parsed: Column) -> Column:
    """The top-level ``type`` when it is a JSON string, else null."""
    type_value = F.try_variant_get(parsed, "$.type", "variant")
    return F.when(F.schema_of_variant(type_value) == "STRING", F.try_variant_get(parsed, "$.type", "string"))


def has_key(parsed: Column, key: str) -> Column:
    """True when the object has ``key``, whatever its value (JSON null included)."""
    return F.try_variant_get(parsed, f"$.{key}", "variant").isNotNull()


def first_trade(parsed: Column) -> Column:
    """``data[0]`` as a variant, or null when there is no first element."""
    return F.try_variant_get(parsed, "$.data[0]", "variant")


def is_object_variant(value: Column) -> Column:
    """True when a variant holds a JSON object."""
    return F.coalesce(F.schema_of_variant(value).startswith("OBJECT"), F.lit(False))


def route(frame: Column, parsed: Column, msg_type: Column, by_type: bool = False) -> Column:
    """The route of a frame: heartbeat, malformed, other or trade."""
    is_object = is_object_variant(parsed)
    if by_type:
        first = F.when(is_object & F.coalesce(msg_type == "ping", F.lit(False)), F.lit(HEARTBEAT))
    else:
        first = F.when(contains_ping(frame), F.lit(HEARTBEAT))
    is_trade_type = F.coalesce(msg_type == TRADE, F.lit(False))
    return (
        first.when(~is_object, F.lit(MALFORMED))
        .when(~is_trade_type | ~has_key(parsed, "data"), F.lit(OTHER))
        .when(~is_object_variant(first_trade(parsed)), F.lit(MALFORMED))
        .otherwise(F.lit(TRADE))
    )


def trade_texts(frame: Column) -> Column:
    """Each element of ``data`` as compact JSON text, its numbers spelled as they were sent."""
    return F.from_json(frame, "data array<string>")["data"]


def first_trade_text(frame: Column) -> Column:
    """The first element of ``data`` as compact JSON text; null when there is none."""
    return F.get(trade_texts(frame), F.lit(0))
