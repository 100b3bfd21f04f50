"""Alignment of two tokenizers over a corpus: shared token borders, overlapping tokens, and how common each overlap is."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.token_spans import PAIR_BASE, shared_aligner
from tickflow.session import new_work_dir

SIZES = ("n_a", "n_b", "n_groups", "n_links")
#: The commonest pairs go to every task; a vocabulary's few common words make up nearly all of a text.
COMMON_PAIRS = 200_000
ALIGNED = ", ".join([*(f"{name} long" for name in SIZES), "groups_sha256 string", "pairs array<long>", "times array<int>"])


def aligned_texts(docs: DataFrame, id_col: str, text_col: str, byte_level_path: str, piece_path: str) -> DataFrame:
    """Each text's sizes, the digest of its groups, and its distinct pairs of overlapping token ids with their numbers."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared_aligner(byte_level_path, piece_path)
        for batch in batches:
            sizes, digests, pairs, times = [], [], [], []
            for text in batch["text"]:
                found = aligner.text_alignment(text.as_py())
                if found is None:
                    sizes.append([0] * len(SIZES))
                    digests.append("")
                    pairs.append(np.empty(0, np.int64))
                    times.append(np.empty(0, np.int64))
                    continue
                keys, counts = np.unique(np.frombuffer(found.links, "<i8"), return_counts=True)
                totals = np.frombuffer(found.sizes, "<i8").reshape(-1, 3).sum(axis=0).tolist()
                sizes.append([*totals, int(counts.sum())])
                digests.append(hashlib.sha256(found.groups.encode()).hexdigest())
                pairs.append(keys)
                times.append(counts)
            columns = [pa.array(column, pa.int64()) for column in zip(*sizes)] or [pa.array([], pa.int64())] * len(SIZES)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *columns, pa.array(digests, pa.string()), pa.array(pairs, pa.list_(pa.int64())),
                 pa.array(times, pa.list_(pa.int32()))],
                ["id", *SIZES, "groups_sha256", "pairs", "times"],
            )

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(align, f"id {texts.schema['id'].dataType.simpleString()}, {ALIGNED}")


def pair_counts(links: DataFrame) -> DataFrame:
    """How often each pair of ``links`` (``pair``, ``times``) occurs, and whether no other pair with its b token occurs more often."""
    counts = links.groupBy("pair").agg(F.sum("times").alias("count")).withColumn("b", F.expr(f"pair div {PAIR_BASE}"))
    most = counts.groupBy("b").agg(F.max("count").alias("most"))
    return counts.join(most, "b").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_tokenizers(
    docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """How a byte-level tokenizer (a) and a sentencepiece model (b) cut each text, preceded by a space.

    Per row of ``docs``: the id column; ``n_a``, ``n_b``, the numbers of
    tokens; ``n_groups``, the stretches between ends that both share;
    ``n_links``, the pairs of tokens that overlap; ``n_best``, those whose pair
    of ids is the commonest of its b id in all texts, ties included;
    ``count_sum``, the links' counts in all texts added up; and
    ``groups_sha256``, the digest of the groups' token ids.

    A text that is null, empty or not spelled byte by byte by both tokenizers
    has zeros and an empty digest. Repeated rows and null ids are texts like
    any other; no other column of ``docs`` matters. An empty table gives no
    rows. Each text is tokenized once: its distinct pairs are written to the
    shared work folder, and their counts are joined to them from there, those
    of the commonest ``COMMON_PAIRS`` without a shuffle.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "token-alignment")
    aligned = aligned_texts(docs, id_col, text_col, byte_level_path, piece_path)
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    links = texts.select("row", F.inline(F.arrays_zip("pairs", "times"))).withColumnRenamed("pairs", "pair")
    pair_counts(links).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    common = counts.orderBy(F.desc("count"), "pair").limit(COMMON_PAIRS)
    looked_up = links.join(F.broadcast(common), "pair", "left")
    rare = looked_up.where("count is null").select("row", "pair", "times").join(counts, "pair")
    counted = looked_up.where("count is not null").unionByName(rare).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    return texts.join(counted, "row", "left").select(
        F.col("id").alias(id_col), *SIZES,
        F.coalesce("n_best", F.lit(0).cast("long")).alias("n_best"),
        F.coalesce("count_sum", F.lit(0).cast("long")).alias("count_sum"),
        "groups_sha256",
    )
