"""Chat formatting by quotation linking: conversations rebuilt from messages that quote each other."""

from __future__ import annotations

import re
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUOTE_MARKS = re.compile(r"(?:[ \t]*>)+[ \t]?")
ATTRIBUTION = re.compile(r"[^\n]{0,200}\b(?:wrote|schrieb|a écrit|escribió)\s?:\s*", re.IGNORECASE)
PASSAGE = pa.struct([("level", pa.int32()), ("hash", pa.int64())])
PARSED = pa.struct([("own_text", pa.string()), ("passages", pa.list_(PASSAGE))])


def passage_hash(text: str) -> int:
    """The same for texts that differ in case, white space or line breaks only."""
    return int.from_bytes(xxhash.xxh64_digest(" ".join(text.lower().split())), "big", signed=True)


def parse_message(text: str) -> dict:
    """A message's own text and all its passages, each a stretch of lines of one quote level."""
    lines = []
    for line in text.split("\n"):
        marks = QUOTE_MARKS.match(line)
        lines.append((marks[0].count(">"), line[marks.end() :]) if marks else (0, line))
    own, passages = [], []
    stretches = [(level, "\n".join(line for _, line in group)) for level, group in groupby(lines, key=lambda line: line[0])]
    for at, (level, passage) in enumerate(stretches):
        if at + 1 < len(stretches) and stretches[at + 1][0] > level:
            head, _, last = passage.rpartition("\n")
            passage = head if ATTRIBUTION.fullmatch(last) else passage
        if passage.strip():
            passages.append({"level": level, "hash": passage_hash(passage)})
            own += [passage.strip("\n")] if level == 0 else []
    return {"own_text": "\n".join(own), "passages": passages}


def parsed_message(text_col: str) -> Column:
    """A struct of ``own_text`` and ``passages`` (``level``, ``hash``); a null text has neither."""
    @F.arrow_udf("struct<own_text:string,passages:array<struct<level:int,hash:long>>>")
    def parse(texts: pa.Array) -> pa.Array:
        return pa.array([parse_message(text.as_py() or "") for text in texts], PARSED)

    return parse(F.col(text_col))


def latest_originals(passages: DataFrame, stretch: int) -> DataFrame:
    """Adds ``source``: the last message before this one that has the passage as its own text.

    ``passages`` has ``id``, ``level`` and ``hash``. A passage that a large part
    of all messages share is split into stretches of ids: each looks for
    the source in itself, then takes the last one of the stretches before it.
    """
    own = F.when(F.col("level") == 0, F.col("id"))
    cut = passages.withColumn("stretch", F.floor(F.col("id") / stretch))
    inside = Window.partitionBy("hash", "stretch").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("hash").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    last = cut.groupBy("hash", "stretch").agg(F.max(own).alias("last"))
    last = last.select("hash", "stretch", F.max("last").over(earlier).alias("before"))
    return cut.withColumn("within", F.max(own).over(inside)).where("level > 0").join(last, ["hash", "stretch"]).select(
        "id", "level", F.coalesce("within", "before").alias("source")
    )


def first_messages(parents: DataFrame) -> DataFrame:
    """``id`` and ``root``, the message at which the chain of parents begins.

    Each round doubles how far the messages that have not found it yet see,
    so a conversation of n replies in a row takes log n rounds, written to
    the checkpoint folder.
    """
    links = parents.select("id", F.col("parent_id").alias("root"), F.lit(True).alias("open"))
    while not links.where("open").isEmpty():
        above = links.select(F.col("id").alias("root"), F.col("root").alias("higher"))
        further = links.where("open").join(above, "root", "left").select(
            "id", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("open")
        )
        links = links.where("not open").unionByName(further).checkpoint()
    return links.select("id", "root")


def link_quotations(
    messages: DataFrame, id_col: str = "message_id", role_col: str = "role", text_col: str = "text", stretch: int = 10_000
) -> DataFrame:
    """Conversations from messages that quote what they answer.

    Per message: ``conversation_id``, the id column, ``parent_id``, the role
    column and ``text`` without quotations and the lines that announce them.
    Ids are integers that grow with time, so ordering a conversation by them
    puts every reply after what it answers.

    The parent is the last earlier message that wrote a passage quoted here;
    the lowest quote level that finds one counts. A message that quotes
    nothing known begins a conversation, named by the id of its first message.
    Null and empty texts neither quote nor are quoted. Rows that repeat an id
    stay, with the same parent; rows with a null id stay alone, their
    conversation null. An empty table gives no rows.
    """
    parsed = messages.select(
        F.col(id_col).alias("id"), F.col(role_col).alias("role"), parsed_message(text_col).alias("parsed")
    ).checkpoint()
    passages = parsed.where("id is not null").select("id", F.explode("parsed.passages").alias("passage"))
    passages = passages.select("id", "passage.level", "passage.hash").distinct()
    sources = latest_originals(passages, stretch).where("source is not null")
    nearest = F.struct((-F.col("level")).alias("level"), F.col("source"))
    parents = sources.groupBy("id").agg(F.max(nearest)["source"].alias("parent_id")).checkpoint()
    found = parsed.join(parents, "id", "left").join(first_messages(parents), "id", "left")
    return found.select(
        F.coalesce("root", "id").alias("conversation_id"),
        F.col("id").alias(id_col),
        "parent_id",
        F.col("role").alias(role_col),
        F.col("parsed.own_text").alias("text"),
    )
