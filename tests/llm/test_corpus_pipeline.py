"""The corpus pipeline: each stage's decisions, and odd tables."""

import random

import corpus_pipeline
from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, docs, scratch):
    results = []
    for name, stage in STAGES:
        stage(spark, docs, "").write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        results.append(docs)
    return results


def test_decisions_take_effect(spark, scratch):
    """The password is made up for the test."""
    rows = [(n, f"the cat number {n * n} and the dog of {n} went to see number {n + 7}", "en", f"s{n % 3}", 1) for n in range(40)]
    rows += [(50 + n, rows[0][1], "en", "s1", 1) for n in range(5)]
    rows += [(70, "12345 !!", "en", "s1", 1), (71, None, None, None, None), (72, "my password: hunter2hunter2 is here to see", "en", "s2", 1)]
    known, distinct, cleaned, mixed, packed = run_stages(spark, spark.createDataFrame(rows, SCHEMA), scratch)
    assert {row["doc_id"] for row in known.collect()} == {row[0] for row in rows} - {70, 71}
    assert {row["doc_id"] for row in distinct.collect()} & {0, *range(50, 55)} == {0}
    secret = {row["doc_id"]: (row["text"], row["n_chars"]) for row in cleaned.collect()}[72]
    assert secret == ("my [secret] is here to see", 26)
    assert all(stage.columns == known.columns for stage in (distinct, cleaned, mixed))
    assert {row["doc_id"] for row in packed.collect()} == {row["doc_id"] for row in mixed.collect()}


def test_only_known_languages_stay(spark, sf001):
    """The texts in other languages and the letter junk are made up for the test."""
    random.seed(5)
    junk = [" ".join("".join(random.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)) for _ in range(20)]
    others = ["Съешь же ещё этих мягких французских булок да выпей чаю", "Příliš žluťoučký kůň úpěl ďábelské ódy", "今日は天気がいいので散歩に行きます"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = spark.createDataFrame([(-1 - n, text, None, "s", len(text)) for n, text in enumerate(junk + others)], SCHEMA)
    kept = corpus_pipeline.known_language(spark, docs.unionByName(odd), "")
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() == docs.where(r"text rlike '\\p{L}'").count()


def test_an_empty_table(spark, scratch):
    assert run_stages(spark, spark.createDataFrame([], SCHEMA), scratch)[-1].count() == 0


def test_run(spark, sf0001):
    assert corpus_pipeline.run(spark, sf0001).count() > 0
