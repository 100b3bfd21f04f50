"""Prepares a training corpus from a table of documents, stage by stage.

Documents in a recognisable language stay, one of each group of near-duplicates
stays, secrets are blanked out, sources are mixed to balanced weights, and the
result is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.language import UNDETERMINED, fit_language_model, identify_language
from tickflow.llm.mixing import mix_sources
from tickflow.llm.packing import pack_sequences
from tickflow.llm.queries import held_out, table, tokenizer_path
from tickflow.llm.secrets import without_secrets
from tickflow.llm.simhash import keep_one_of_each
from tickflow.session import new_work_dir

LEAST_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters, those between languages, whose best guess is under one half, and those in no known one."""
    model = fit_language_model(docs.where(~held_out()))
    if not model.languages:
        return docs
    found = identify_language(docs, model)
    return docs.where((found["lang"] != UNDETERMINED) & (found["score"] >= LEAST_SCORE) & found["fits"])


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return keep_one_of_each(docs, shingle_words=3, max_bits=3)


def secrets_removed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark and counts their characters anew."""
    cleaned = docs.withColumn("text", without_secrets("text"))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long"))


def balanced_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeats documents of small sources and leaves out some of large ones."""
    return mix_sources(docs).drop("copy")


def training_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return pack_sequences(docs, tokenizer_path())


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("secrets_removed", secrets_removed),
    ("balanced_sources", balanced_sources),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written to the shared work folder and read again."""
    docs = table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
