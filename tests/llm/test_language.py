"""Language identification: accuracy on documents kept from training, and odd texts."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tickflow.llm import language
from tickflow.llm.language import blocks, fit_language_model, identify_language
from tickflow.llm.queries import document_languages


def test_held_out_accuracy(spark, sf001):
    found = document_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    row = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int")), F.min("score"), F.max("score")).first()
    assert row[0] > 0.98 and 0 <= row[1] <= row[2] <= 1


def test_short_texts_fit_their_language(spark, sf001):
    """The sentences are made up for the test."""
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    fitting = [
        "The meeting will start at nine tomorrow morning.", "Please send me the report before Friday.", "I like tea.", "Hello",
        "Nous avons mangé dans un petit restaurant près de la gare.", "Il fait beau aujourd'hui.", "Guten Morgen, wie geht es dir?", "No tengo tiempo para eso.",
    ]
    strange = [
        "Завтра мы поедем на море с друзьями и вернёмся вечером.", "Yarın arkadaşlarla denize gideceğiz ve akşam döneceğiz.",
        "Zítra pojedeme k moři s přáteli a vrátíme se večer.", "xkq zvw qqjx vbnm wpoq zxcv kjhq wqzx pqow",
    ]
    rows = spark.createDataFrame(list(enumerate(fitting + strange)), "at int, text string")
    found = rows.select("at", identify_language(rows, fit_language_model(docs)).alias("found")).orderBy("at").collect()
    assert [row["found"]["fits"] for row in found] == [True] * len(fitting) + [False] * len(strange)


def test_rare_languages_are_learned(spark):
    """One labelled row among many is in the training sample, however small that is."""
    rows = [(n, "the cat and the dog", "en") for n in range(3000)] + [(9000, "der Hund und die Katze", "de")]
    model = fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most_of_each=100)
    assert model.languages == ("de", "en") and 0.007 < np.exp(model.priors[0]) < 0.015


def test_scores_equal_plain_bayes(spark):
    labelled = [("ab ba", "x"), ("abc", "x"), ("bcd cab", "y"), ("ddd", "y"), ("b", "z")]
    docs = spark.createDataFrame([(n, *row) for n, row in enumerate(labelled)], "doc_id long, text string, lang string")

    def grams(text):
        line = f" {text}"
        return [line[at : at + order] for order in (1, 2, 3) for at in range(len(line) - order + 1) if at + order > 1]

    def log_odds(text, lang):
        counts = Counter(gram for known, name in labelled if name == lang for gram in grams(known))
        total = sum(counts.values()) + language.SMOOTHING * (1 << language.BUCKET_BITS)
        prior = sum(name == lang for _, name in labelled) / len(labelled)
        return math.log(prior) + sum(math.log((counts[gram] + language.SMOOTHING) / total) for gram in grams(text))

    asked = spark.createDataFrame([(text,) for text in ("ab", "bcd", "b", "d a", "cab ddd abc")], "text string")
    for row in asked.select("text", identify_language(asked, fit_language_model(docs)).alias("found")).collect():
        odds = {lang: math.exp(log_odds(row["text"], lang)) for lang in "xyz"}
        best = max(odds, key=odds.get)
        assert row["found"]["lang"] == best and math.isclose(row["found"]["score"], odds[best] / sum(odds.values()), rel_tol=1e-4)


def test_blocks_do_not_change_the_counts(monkeypatch):
    text = "Ab, cde  fgh... Ñandú 12 x" * 7
    whole = np.sort(np.concatenate(list(blocks(text))))
    for size in (1, 2, 3, 10):
        monkeypatch.setattr(language, "BLOCK_CHARS", size)
        assert (np.sort(np.concatenate(list(blocks(text)))) == whole).all()


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score string, source int"
    rows = [(n, "the cat and the dog" if n % 2 else "der Hund und die Katze", "en" if n % 2 else "de", "x", None) for n in range(20)]
    docs = spark.createDataFrame([*rows, (90, None, "en", None, 1), (91, "no label", None, None, 1), (None, "the dog", "en", None, 1)], schema)
    model = fit_language_model(docs)
    assert model.languages == ("de", "en")
    asked = spark.createDataFrame(
        [(1, "the dog and", None, None, 1), (2, "die Katze und", None, None, 1), (3, "12 + 3 !", None, None, 1), (4, None, None, None, 1), (5, "", None, None, 1), (6, "the and " * 300_000, None, None, 1)],
        schema,
    )
    found = {row["doc_id"]: row["found"] for row in asked.select("doc_id", identify_language(asked, model).alias("found")).collect()}
    assert [found[n]["lang"] for n in range(1, 7)] == ["en", "de", "und", "und", "und", "en"]
    empty = fit_language_model(docs.where("false"))
    assert empty.languages == ()
    assert asked.select(identify_language(asked, empty)["lang"]).distinct().collect() == [("und",)]
