"""The operators applied to the tables of a data folder, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.language import fit_language_model, identify_language
from tickflow.llm.licences import find_licences, known_licences
from tickflow.llm.mixing import mix_sources
from tickflow.llm.neighbours import build_index, search_index
from tickflow.llm.packing import pack_sequences
from tickflow.llm.secrets import GENERAL_RULES, secret_spans
from tickflow.llm.shingle_join import similar_texts
from tickflow.llm.simhash import near_duplicates
from tickflow.llm.token_alignment import align_tokenizers
from tickflow.llm.urls import UrlRule, fit_url_model, judge_urls, vocabulary_words
from tickflow.llm.weighted_sampling import fingerprints_with_edits
from tickflow.llm.whitening import whiten
from tickflow.session import checkpoint_root

BATCH_ROWS = 1000
TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder. Python workers get few rows at a time, since a text may be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    checkpoint_root(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from training: every third by the CRC-32 of its id."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    vectors = table(spark, data_dir, "embeddings")
    index = build_index(vectors).checkpoint()
    return search_index(index, vectors.where("vec_id % 20 = 0"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = pack_sequences(table(spark, data_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out third."""
    docs = table(spark, data_dir, "documents")
    model = fit_language_model(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), identify_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash over three-word shingles and the class of near-duplicates it belongs to."""
    found = near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted-sampling fingerprints of every document and of a half-replaced copy of it."""
    return fingerprints_with_edits(table(spark, data_dir, "documents"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts and a digest for the general kinds, and all spans."""
    found = table(spark, data_dir, "documents").select("doc_id", secret_spans("text").alias("found"))
    kinds = [rule.kind for rule in GENERAL_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    general = F.filter("found", lambda span: span["kind"].isin(kinds))
    digest = F.sha2(listed(general), 256).alias("base_sha256")
    return found.select("doc_id", *map(counted, kinds), digest, listed(F.col("found")).alias("spans"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed so that small sources weigh more, in random order."""
    return mix_sources(table(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that documents state, as a whole or in a line of their own."""
    return find_licences(table(spark, data_dir, "documents"), known_licences(spark))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to crawl each page's url: by the longest fitting rule, else by the words of its host and path."""
    pages = table(spark, data_dir, "pages")
    return judge_urls(pages, fit_url_model(pages, vocabulary=vocabulary_words(tokenizer_path())), URL_RULES)


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers cut every document, and how common their overlaps are in all documents."""
    docs = table(spark, data_dir, "documents")
    return align_tokenizers(docs, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every usable embedding."""
    return whiten(table(spark, data_dir, "embeddings"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of every document among those linked by at least 85 % common four-word shingles."""
    return similar_texts(table(spark, data_dir, "documents"), shingle_words=4, percent=85)
