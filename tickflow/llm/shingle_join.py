"""Similarity join of texts by the Jaccard similarity of their word shingles.

Two sets that are similar enough share one of the first few shingles of each,
in whatever order all shingles are put. With rare ones first, this gives groups
of texts that are much alike. Within a group, sets are compared by how they
differ from what most of it has in common, so a large group of near copies
needs no comparison of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.llm.components import connected_components
from tickflow.session import new_work_dir

#: Ranges of the shingles' hashes: texts are compared by the first fifth of all, those left by another half.
#: Each should hold more of a text's shingles than may differ; if not, its whole set is compared, too.
FIFTH = (0, 2**64 // 5)
HALF = (-(2**63), 0)
#: Turns a shingle's hash into another, for the whole sets of short texts.
WHOLE_SET_FACTOR = np.int64(0x1E3779B97F4A7C15)
PRINTED = "id {id}, n_shingles long, digest binary, spare long, counted array<long>, whole array<long>"


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """The sorted distinct XXH64 hashes of a text's shingles, ASCII letters in lower case, words split at ASCII white space.

    Fewer words are one shingle; a text without words has none.
    """
    words = text.lower().split()
    shingles = zip(*(words[at:] for at in range(shingle_words))) if len(words) >= shingle_words else [words] if words else []
    return np.unique(np.frombuffer(b"".join([xxhash.xxh64_digest(b" ".join(shingle)) for shingle in shingles]), ">i8").astype(np.int64))


def printed_sets(texts: DataFrame, shingle_words: int, percent: int, hashes: tuple[int, int]) -> DataFrame:
    """Each text's set in short: its size, digest, how many shingles a similar set may lack (``spare``), and those counted.

    Counted are the shingles whose hash is in the range ``hashes``. A text with
    no more of them than a similar set may lack could share none of them with
    it, so its ``whole`` set goes with it, hashed anew.
    """

    def print_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, spares, counted, whole = [], [], [], [], []
            for text in batch["text"].cast(pa.binary()):
                found = shingle_set(text.as_py() or b"", shingle_words)
                spare = len(found) - (percent * len(found) + 99) // 100
                few = found[slice(*np.searchsorted(found, np.array(hashes)))]
                sizes.append(len(found))
                digests.append(xxhash.xxh128_digest(found.tobytes()))
                spares.append(spare)
                counted.append(few)
                whole.append(found * WHOLE_SET_FACTOR if len(few) <= spare else found[:0])
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(spares, pa.int64()),
                 pa.array(counted, pa.list_(pa.int64())), pa.array(whole, pa.list_(pa.int64()))],
                ["id", "n_shingles", "digest", "spare", "counted", "whole"],
            )

    return texts.mapInArrow(print_sets, PRINTED.format(id=texts.schema["id"].dataType.simpleString()))


def set_parts(printed: DataFrame) -> DataFrame:
    """The counted shingles and the whole set of each ``node`` as sets of their own, told apart by the last bit of ``part``."""
    parts = F.array(*[F.struct((2 * F.col("node") + at).alias("part"), F.col(name).alias("tokens")) for at, name in enumerate(("counted", "whole"))])
    return printed.select("spare", F.inline(parts))


def counted_alone(parts: DataFrame) -> DataFrame:
    """``part``, ``spare``, ``size`` and ``alone``, how many ``tokens`` no other part has, of all ``parts``.

    No similar set has these, so one with more of them than it may lack has no similar set.
    """
    tokens = parts.select("part", F.explode("tokens").alias("token"))
    single = tokens.groupBy("token").agg(F.min("part").alias("part"), F.max("part").alias("last")).where("part = last")
    counts = single.groupBy("part").agg(F.count("*").alias("alone"))
    sizes = parts.select("part", "spare", F.size("tokens").alias("size"))
    return sizes.join(counts, "part", "left").withColumn("alone", F.coalesce("alone", F.lit(0)))


def grouped_sets(parts: DataFrame) -> DataFrame:
    """``node`` and ``group`` of every set with a part that shares one of its first shingles; similar sets are in the same group.

    With rare shingles first, a similar set has one of the first ``spare`` + 1,
    and passages that many texts share hardly ever bring two of them together.
    """
    tokens = parts.select("part", F.explode("tokens").alias("token"))
    repeated = tokens.withColumn("texts", F.count("*").over(Window.partitionBy("token"))).where("texts > 1")
    shared = repeated.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("texts", "token"))).alias("shared"))
    room = (F.col("spare") + 1 - F.col("size") + F.size("shared")).cast("int")
    left = shared.join(parts.select("part", "spare", F.size("tokens").alias("size")), "part").withColumn("room", room).where("room > 0")
    firsts = left.select(F.expr("part div 2").alias("node"), F.explode(F.slice("shared", F.lit(1), F.col("room"))).alias("first"))
    firsts = firsts.select("node", "first.token")
    low = F.min("node").over(Window.partitionBy("token"))
    return connected_components(firsts.select(F.col("node").alias("high"), low.alias("low"))).withColumnRenamed("root", "group")


def differences(grouped: DataFrame, percent: int) -> DataFrame:
    """How each set differs from the core of its group, the shingles that over half of the group have.

    ``changes`` has the shingles in one of set and core alone. Two sets differ
    in all changes that they don't share, so they are similar if and only if the
    sum of their ``weight`` is at most 2 * (100 + ``percent``) for each change
    that they share.
    """
    members = grouped.groupBy("group").agg(F.count("*").alias("members"))
    counts = grouped.select("group", F.explode("tokens").alias("token")).groupBy("group", "token").agg(F.count("*").alias("texts"))
    cores = counts.join(members, "group").where("2 * texts > members").groupBy("group").agg(F.collect_list("token").alias("core"))
    both = grouped.join(cores, "group", "left").withColumn("core", F.coalesce("core", F.array().cast("array<long>")))
    changed = both.withColumn("changes", F.concat(F.array_except("tokens", "core"), F.array_except("core", "tokens")))
    weight = (100 + percent) * F.size("changes") - (100 - percent) * F.col("size")
    return changed.select("group", "node", weight.alias("weight"), "changes")


def placed_changes(changed: DataFrame, percent: int) -> DataFrame:
    """The changes by which sets can be similar to others, each with ``lack``, the weight that shared changes can't make up for.

    Changes that few sets of the group share come first. When two sets are
    similar, the first change that they share and those after it make up for
    the weight of both, so the ``lack`` of each and the other's weight add up
    to zero or less.
    """
    changes = changed.select("group", "node", "weight", "root", F.size("changes").alias("size"), F.explode("changes").alias("change"))
    same = Window.partitionBy("group", "change")
    place = F.row_number().over(Window.partitionBy("node").orderBy("texts", "change"))
    placed = changes.withColumn("texts", F.count("*").over(same)).withColumn("rest", F.col("size") + 1 - place).where("texts > 1")
    placed = placed.withColumn("lack", F.col("weight") - 2 * (100 + percent) * F.col("rest"))
    least = placed.withColumns({"least_weight": F.min("weight").over(same), "least_lack": F.min("lack").over(same)})
    return least.where("weight + least_lack <= 0 and lack + least_weight <= 0").select("group", "change", "node", "weight", "lack", "root")


def similar_pairs(index: DataFrame, others: DataFrame, changed: DataFrame, percent: int) -> DataFrame:
    """The similar pairs of different roots, as ``high`` and ``low``, among those of ``index`` and ``others`` that share a change."""
    there = others.select("group", "change", *[F.col(name).alias(f"other_{name}") for name in ("node", "weight", "lack", "root")])
    pairs = index.join(there, ["group", "change"]).where("root != other_root and weight + other_lack <= 0 and lack + other_weight <= 0")
    pairs = pairs.select(F.greatest("node", "other_node").alias("high"), F.least("node", "other_node").alias("low")).distinct()
    for end in ("high", "low"):
        pairs = pairs.join(changed.select(F.col("node").alias(end), F.col("weight").alias(f"{end}_weight"), F.col("changes").alias(f"{end}_changes")), end)
    shared = F.size(F.array_intersect("high_changes", "low_changes"))
    return pairs.where(F.col("high_weight") + F.col("low_weight") <= 2 * (100 + percent) * shared).select("high", "low")


def linked_sets(changed: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root``, the smallest node that links reach, of every set that has a link.

    Two sets whose weights add up to zero or less are similar whatever they
    share, and then both are similar to the one of least weight in their group.
    Others must share changes: each is compared with the set of least weight
    that has the same change, and what is left between different components
    pair by pair.
    """
    hubs = changed.groupBy("group").agg(F.min(F.struct("weight", "node")).alias("hub"), F.max("weight").alias("most"))
    hubs = hubs.select("group", F.col("hub.weight").alias("least"), F.col("hub.node").alias("hub"), "most")
    near_hub = F.col("weight") + F.col("least") <= 0
    changed = changed.join(hubs, "group").withColumn("root", F.when(near_hub, F.col("hub")).otherwise(F.col("node")))
    links = changed.where("root != node").select(F.col("node").alias("high"), F.col("root").alias("low"))
    index = placed_changes(changed.where("most + least > 0"), percent).checkpoint()

    drawn = index.groupBy("group", "change").agg(F.min(F.struct("weight", "node", "lack", "root")).alias("drawn"))
    links = links.unionByName(similar_pairs(index, drawn.select("group", "change", "drawn.*"), changed, percent)).checkpoint()
    roots = connected_components(links).checkpoint()
    index = index.drop("root").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    return connected_components(links.unionByName(similar_pairs(index, index, changed, percent)))


def asked_texts(texts: DataFrame, asked: DataFrame, shingle_words: int) -> DataFrame:
    """``node`` and ``text`` of those ``asked`` for by ``id`` and ``digest``, each once.

    Texts take less room than their sets, so it is texts that are moved.
    """

    def print_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch["text"].cast(pa.binary())
            digests = [xxhash.xxh128_digest(shingle_set(text.as_py() or b"", shingle_words).tobytes()) for text in found]
            yield pa.RecordBatch.from_arrays([pa.array(digests, pa.binary()), found], ["digest", "text"])

    ids = asked.select(F.col("id").alias("asked_id")).distinct()
    wanted = texts.join(ids, F.col("id").eqNullSafe(F.col("asked_id")), "left_semi").select("text")
    found = wanted.mapInArrow(print_texts, "digest binary, text binary").dropDuplicates(["digest"])
    return found.join(asked.select("digest", "node"), "digest").select("node", "text")


def whole_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """``group``, ``node``, ``size`` and ``tokens``, the whole set, of each text."""

    def find_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_set(text.as_py(), shingle_words) for text in batch["text"]]
            columns = [batch["group"], batch["node"], pa.array(map(len, found), pa.int64()), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["group", "node", "size", "tokens"])

    return texts.mapInArrow(find_sets, "group long, node long, size long, tokens array<long>")


def similar_texts(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """The id column, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of distinct word shingles have a
    Jaccard similarity of at least ``percent`` hundredths. ``component_id`` is
    the smallest id that links reach, the document's own if there is none.
    ``n_shingles`` is the size of the set: a text of fewer words is one
    shingle, and one without words, or null, has none and no links.

    Rows are kept as they are: repeated rows come out repeated, and null ids
    stay null and never name a component unless it has no other. Other columns
    do not matter, and an empty table gives no rows. Shingles are told apart
    by 64-bit hashes, equal sets by 128-bit ones.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "shingle-join")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    printing = printed_sets(texts, shingle_words, percent, FIFTH).withColumn("node", F.monotonically_increasing_id())
    printing.write.option("compression", "zstd").parquet(f"{folder}/printed")
    printed = spark.read.parquet(f"{folder}/printed")
    classes = printed.where("n_shingles > 0").groupBy("digest").agg(F.min("node").alias("node"))
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")

    # Of equal sets, only the first is compared. Leaving out the others, often few, leaves the sets where they lie.
    firsts = classes.select("digest", F.col("node").alias("first"))
    printed.select("digest", "node").join(firsts, "digest").where("node > first").select("node").write.parquet(f"{folder}/copies")
    distinct = printed.join(spark.read.parquet(f"{folder}/copies"), "node", "left_anti")
    some = counted_alone(set_parts(distinct)).where("alone <= spare and alone < size")
    asked = printed.join(some.select(F.expr("part div 2").alias("node")).distinct(), "node").select("node", "id", "digest")
    asked.write.parquet(f"{folder}/asked")
    asked_texts(texts, spark.read.parquet(f"{folder}/asked"), shingle_words).write.option("compression", "zstd").parquet(f"{folder}/texts")
    left = spark.read.parquet(f"{folder}/texts")

    # Half of the shingles, none of them counted before, rule out most of the others and group the rest.
    halves = printed_sets(left.select(F.col("node").alias("id"), "text"), shingle_words, percent, HALF)
    set_parts(halves.withColumnRenamed("id", "node")).where("size(tokens) > 0").write.parquet(f"{folder}/parts")
    grouped_sets(spark.read.parquet(f"{folder}/parts")).write.parquet(f"{folder}/groups")
    whole_sets(left.join(spark.read.parquet(f"{folder}/groups"), "node"), shingle_words).write.parquet(f"{folder}/sets")
    differences(spark.read.parquet(f"{folder}/sets"), percent).write.parquet(f"{folder}/changes")
    roots = linked_sets(spark.read.parquet(f"{folder}/changes"), percent)

    rooted = classes.join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("root"))
    named = printed.select("id", "n_shingles", "digest").join(rooted, "digest", "left")
    smallest = named.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return named.join(smallest, "root", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
