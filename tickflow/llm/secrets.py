"""Secret scans: spans of credentials in whole texts, and their removal."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickflow.llm.automaton import BLOCK_BYTES, SEPARATOR, compile_patterns, match_starts


@dataclass(frozen=True)
class SecretRule:
    """A match counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


GENERAL_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}", 32),
)
#: Published formats of access tokens and key files.
TOKEN_RULES = (
    SecretRule("git", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("payment", r"[rs]k_live_[A-Za-z0-9]+", 24),
    SecretRule("maps", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("web", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
RULES = GENERAL_RULES + TOKEN_RULES


@cache
def compiled(rules: tuple[SecretRule, ...]) -> tuple:
    return compile_patterns([rule.pattern for rule in rules]), [re.compile(rule.pattern.encode()) for rule in rules]


def found_spans(texts: list[bytes], rules: tuple[SecretRule, ...]) -> Iterator[tuple[int, int, int, int]]:
    """(text, start, end, rule) in bytes, by text, start and rule.

    The automaton finds where matches begin; each rule then takes its leftmost
    matches that do not overlap, as long as they go. Short ones are dropped
    after that, so they still hide what they overlap.
    """
    automaton, exact = compiled(rules)
    joined = bytes([SEPARATOR]).join(texts)
    starts, masks = match_starts(automaton, np.frombuffer(joined, np.uint8))
    ends = np.cumsum([len(text) + 1 for text in texts])
    owners = np.searchsorted(ends, starts, side="right")
    spans = []
    for number, rule in enumerate(rules):
        mine, past = (masks >> number) & 1 == 1, 0
        for start, owner in zip(starts[mine].tolist(), owners[mine].tolist()):
            if start >= past:
                match = exact[number].match(joined, start, int(ends[owner]) - 1)
                past = match.end()
                if len(match[rule.group]) >= rule.least:
                    base = int(ends[owner]) - 1 - len(texts[owner])
                    spans.append((owner, start - base, past - base, number))
    return iter(sorted(spans, key=lambda span: (span[0], span[1], span[3])))


def code_points(text: bytes, offsets: np.ndarray) -> np.ndarray:
    """How many code points of a UTF-8 text lie before each of the byte ``offsets``."""
    inner_bytes = np.flatnonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)
    return offsets - np.searchsorted(inner_bytes, offsets)


def batch_spans(texts: pa.Array, rules: tuple[SecretRule, ...]) -> list[list[tuple[int, int, int]]]:
    """For each text (null: empty) its (start, end, rule) in code points, a bounded number of bytes at a time."""
    found: list[list[tuple[int, int, int]]] = []
    held: list[bytes] = []

    def scan() -> None:
        spans: list[list[tuple[int, int, int]]] = [[] for _ in held]
        for owner, *span in found_spans(held, rules):
            spans[owner].append(tuple(span))
        for text, mine in zip(held, spans):
            places = code_points(text, np.array([span[:2] for span in mine])).tolist() if mine else []
            found.append([(start, end, number) for (start, end), (*_, number) in zip(places, mine)])
        held.clear()

    size = 0
    for text in texts.cast(pa.binary()):
        held.append(text.as_py() or b"")
        size += len(held[-1])
        if size >= BLOCK_BYTES:
            scan()
            size = 0
    if held:
        scan()
    return found


def secret_spans(text_col: str = "text", rules: tuple[SecretRule, ...] = RULES) -> Column:
    """The secrets of each whole text: an array of ``kind``, ``start``, ``end``.

    Positions are code points, the end exclusive. Spans come by start, then in
    the order of the rules; those of different rules may overlap. A null or
    empty text has none. Texts are scanned alone, so repeated rows agree.
    """
    @F.arrow_udf("array<struct<kind:string,start:long,end:long>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = [
            [{"kind": rules[number].kind, "start": start, "end": end} for start, end, number in row]
            for row in batch_spans(texts, rules)
        ]
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return spans(F.col(text_col))


def redact(text: str, spans: list[tuple[int, int, int]], mark: str) -> str:
    """``text`` with each stretch covered by spans replaced by one ``mark``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def without_secrets(text_col: str = "text", rules: tuple[SecretRule, ...] = RULES, mark: str = "[secret]") -> Column:
    """Each whole text with its secrets replaced by ``mark``; a null text stays null, one without secrets as it is."""
    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        rows = zip(texts, batch_spans(texts, rules))
        return pa.array([redact(text.as_py(), spans, mark) if spans else text.as_py() for text, spans in rows], pa.string())

    return cleaned(F.col(text_col))
