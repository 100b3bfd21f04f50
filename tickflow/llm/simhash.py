"""Near-duplicates by SimHash: fingerprints of word shingles within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.llm.trie import WORD, near_components
from tickflow.session import new_work_dir

SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    """A bit is one if more than half of the shingles' XXH64 hashes have it.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    of fewer words is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(WORD, np.int64)
    for at in range(0, count, SHINGLES_AT_ONCE):
        part = words[at : min(at + SHINGLES_AT_ONCE, count) + shingle_words - 1]
        shingles = zip(*(part[step:] for step in range(shingle_words))) if len(words) >= shingle_words else [words]
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(shingle), seed) for shingle in shingles])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, WORD).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def simhash(text_col: str = "text", shingle_words: int = 5, seed: int = 42) -> Column:
    """The fingerprint of each whole text as a signed 64-bit number; a null text counts as empty."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = (text_fingerprint(text.as_py() or b"", shingle_words, seed) for text in texts.cast(pa.binary()))
        return pa.array(list(found), pa.int64())

    return fingerprint(F.col(text_col))


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``high``, ``low``: enough links within ``max_bits`` to connect all that are.

    Of max_bits + 1 blocks of a fingerprint, two near ones share at least one.
    So each fingerprint goes to one trie per block, turned to begin with that
    block, and the tries are joined below their shared first bits. A worker
    holds the fingerprints that share a block, eight bytes each, and returns at most
    one link for each.
    """
    width, blocks = WORD // (max_bits + 1), max_bits + 1

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(batch[0].to_numpy(), batch[1].to_numpy()) for batch in batches]
        if not parts:
            return
        turns = np.concatenate([turn for turn, _ in parts])
        values = np.concatenate([value for _, value in parts]).view(np.uint64)
        for block in range(blocks):
            shift = np.uint64(block * width)
            back = np.uint64((WORD - block * width) % WORD)
            keys = np.unique(values[turns == block])
            keys = np.sort((keys << shift) | (keys >> back)) if block else keys
            roots = near_components(keys, max_bits, width)
            moved = np.flatnonzero(roots != np.arange(len(keys)))
            keys = (keys >> shift) | (keys << back) if block else keys
            if len(moved):
                yield pa.RecordBatch.from_pydict({
                    "high": pa.array(keys[moved].view(np.int64)), "low": pa.array(keys[roots[moved]].view(np.int64)),
                })

    turned = fingerprints.select(F.posexplode(F.array(*[
        F.shiftrightunsigned(F.shiftleft("fingerprint", block * width), WORD - width) for block in range(blocks)
    ])).alias("turn", "head"), "fingerprint")
    return turned.repartition("turn", "head").select("turn", "fingerprint").mapInArrow(link, "high long, low long")


def fingerprint_classes(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """``fingerprint`` and ``root``, the same for all that links of at most ``max_bits`` bits connect; each once."""
    distinct = fingerprints.select("fingerprint").distinct()
    nodes = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return distinct.join(nodes, "fingerprint", "left").select("fingerprint", F.coalesce("root", "fingerprint").alias("root"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, max_bits: int = 3, seed: int = 42
) -> DataFrame:
    """The id column, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest id that links reach, the
    document's own if there is none. A null text counts as empty, and all
    texts without words are copies of each other. Rows are kept as they are:
    repeated rows come out repeated, and null ids stay null and never name a
    component unless it has no other. An empty table gives no rows.
    """
    printed = docs.select(F.col(id_col).alias("id"), simhash(text_col, shingle_words, seed).alias("fingerprint")).checkpoint()
    copies = printed.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    linked = copies.join(fingerprint_classes(printed, max_bits), "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = linked.select("fingerprint", "root").join(smallest, "root").select("fingerprint", "component_id")
    return printed.join(classes, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def keep_one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, max_bits: int = 3
) -> DataFrame:
    """The documents without near-duplicates of another: of each component the row with the smallest id stays.

    Of rows that share this id, the one with the smallest hash of the text
    stays, and one of those that share the text, too. A null id comes after all
    others. All columns pass unchanged, and a null text counts as empty.
    """
    spark = docs.sparkSession
    text_hash = F.xxhash64(docs[text_col])
    printed = docs.select(
        F.struct(docs[id_col].isNull().alias("unnamed"), docs[id_col].alias("id"), text_hash.alias("text_hash")).alias("row"),
        simhash(text_col, shingle_words).alias("fingerprint"),
    ).checkpoint()
    first_copies = printed.groupBy("fingerprint").agg(F.min("row").alias("row"))
    first = first_copies.join(fingerprint_classes(printed, max_bits), "fingerprint").groupBy("root").agg(F.min("row").alias("row"))
    # Joined by row, since one class may hold a large part of all rows.
    staying = first.select("row.id", "row.text_hash", F.lit(True).alias("first"))
    rows = printed.groupBy(F.col("row.id").alias("marked_id"), F.col("row.text_hash").alias("marked_hash")).count()
    same_row = rows["marked_id"].eqNullSafe(staying["id"]) & (rows["marked_hash"] == staying["text_hash"])
    marked = rows.join(staying, same_row, "left").select("marked_id", "marked_hash", "count", F.col("first").isNotNull().alias("stays"))
    # Written, so that Spark knows how few rows these are.
    folder = new_work_dir(spark, "duplicates")
    marked.where("not stays or count > 1").write.parquet(folder)
    doubles = spark.read.parquet(folder)

    def among(marks: DataFrame) -> Column:
        return docs[id_col].eqNullSafe(marks["marked_id"]) & (text_hash == marks["marked_hash"])

    repeated = doubles.where("stays")
    single = docs.join(doubles, among(doubles), "left_anti")
    return single.unionByName(docs.join(repeated, among(repeated), "left_semi").dropDuplicates([id_col, text_col]))
