"""Plain-Python statements of the decoding and routing rules, row by row.

Used only by the tests, as an independent check of the Spark plans: each
function follows the written rule directly, with Python's own JSON parser.
"""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
NULL_TRADE = (None, None, None, None, None)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def number_text(x) -> str:
    return str(x) if isinstance(x, int) else repr(x)


def trade_fields(obj: dict) -> tuple:
    """The five typed fields of a parsed trade object; wrong types give None."""
    c = obj.get("c")
    if isinstance(c, list):
        c = [e if isinstance(e, str) else (number_text(e) if is_number(e) else None) for e in c]
    else:
        c = None
    p = float(obj["p"]) if is_number(obj.get("p")) else None
    v = float(obj["v"]) if is_number(obj.get("v")) else None
    s = obj.get("s")
    s = s if isinstance(s, str) else (number_text(s) if is_number(s) else None)
    t = obj.get("t")
    t = t if isinstance(t, int) and not isinstance(t, bool) and LONG_MIN <= t <= LONG_MAX else None
    return (c, p, s, t, v)


def payload_text(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", errors="replace")


def decode(value: bytes | None, max_chars: int | None = 1000) -> tuple:
    """The trade a topic record decodes to."""
    text = payload_text(value)
    if text is None:
        return NULL_TRADE
    start = max(text.find("{"), 0)
    cut = text[start:] if max_chars is None else text[start : start + max_chars]
    try:
        obj, _ = json.JSONDecoder().raw_decode(cut)
    except ValueError:
        return NULL_TRADE
    if not isinstance(obj, dict):
        return NULL_TRADE
    return trade_fields(obj)


def undecodable_reason(value: bytes | None) -> str:
    if value is None:
        return "null"
    if len(value) == 0:
        return "empty"
    text = payload_text(value)
    i = text.find("{")
    if i < 0:
        return "no_object"
    if len(text) - i > 1000:
        return "too_long"
    return "invalid"


def _reject_constant(name):
    raise ValueError(f"non-standard constant {name}")


def parse_standard(text: str):
    """Standard JSON only (no NaN or Infinity); raises ValueError otherwise."""
    if text.startswith("﻿"):
        raise ValueError("byte-order mark")
    return json.loads(text, parse_constant=_reject_constant)


def route(frame: str, by_type: bool = False) -> tuple[str, str | None]:
    """(route, msg_type) of a socket frame."""
    if not by_type and "ping" in frame:
        return "heartbeat", None
    try:
        obj = parse_standard(frame)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    msg_type = obj.get("type") if isinstance(obj.get("type"), str) else None
    if by_type and msg_type == "ping":
        return "heartbeat", msg_type
    if msg_type != "trade" or "data" not in obj:
        return "other", msg_type
    data = obj["data"]
    if not isinstance(data, list) or not data or not isinstance(data[0], dict):
        return "malformed", msg_type
    return "trade", msg_type


def same_float(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


def summarize(trades: list[tuple], weighting: str = "tag") -> dict:
    """Per-symbol summary of (c, p, s, t, v) tuples, keyed by s."""
    groups: dict = {}
    for c, p, s, t, v in trades:
        if weighting == "tag":
            if not c:
                continue
            weight = len(c)
        else:
            weight = 1
        g = groups.setdefault(s, {"p": [], "v": [], "t": [], "clients": []})
        g["p"] += [p] * weight if p is not None else []
        g["v"] += [v] * weight if v is not None else []
        g["t"] += [t] if t is not None else []
        g["clients"] += [x for x in (c or []) if x is not None]
    out = {}
    for s, g in groups.items():
        avg = math.fsum(g["p"]) / len(g["p"]) if g["p"] else None
        if g["p"] and any(math.isnan(x) for x in g["p"]):
            avg = float("nan")
        tv = math.fsum(g["v"]) if g["v"] else None
        if g["v"] and any(math.isnan(x) for x in g["v"]):
            tv = float("nan")
        out[s] = (avg, tv, max(g["t"]) if g["t"] else None, sorted(g["clients"]))
    return out
