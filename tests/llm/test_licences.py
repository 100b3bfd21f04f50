"""Licence lookup: canonical forms, whole texts and single lines."""

from pyspark.sql import functions as F

from tickflow.llm.licences import LICENCE_FOLDER, canonical_units, find_licences, known_licences

SCHEMA = "doc_id long, text string, licence string, line int"


def test_variants_of_a_licence_match(spark):
    mit = (LICENCE_FOLDER / "MIT.txt").read_text("utf-8")
    variant = mit.upper().replace("<YEAR> <COPYRIGHT HOLDERS>", "2019 Jane Doe").replace("SUBLICENSE", "sub-license").replace('"', "''").replace("\n\n", "\n \n")
    rows = [
        (1, mit, "x", 1), (2, variant, None, None), (2, variant, None, None), (3, mit + "but not for you", "x", 1), (4, None, "x", 1), (5, "", "x", 1), (6, "...", "x", 1),
        (7, "Some text.\nreleased under the MIT Licence\nMore text.", "x", 1), (8, "It is not released under the MIT License.", "x", 1), (9, "word " * 100_000, "x", 1),
    ]
    found = find_licences(spark.createDataFrame(rows, SCHEMA), known_licences(spark))
    assert sorted(map(tuple, found.collect())) == [(1, 0, "MIT"), (2, 0, "MIT"), (2, 0, "MIT"), (7, 2, "MIT")]
    assert find_licences(spark.createDataFrame([], SCHEMA), known_licences(spark)).count() == 0


def test_full_texts_of_long_licences_match(spark):
    names = ["Apache-2.0", "CC0-1.0", "GPL-1.0-only", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-1.1", "MPL-2.0"]
    texts = [(LICENCE_FOLDER / f"{name}.txt").read_text("utf-8") for name in names]
    rows = [(at, text.replace("\n", "\r\n"), None, None) for at, text in enumerate(texts)]
    rows.append((10, texts[3].split("How to Apply")[0].rstrip(), None, None))
    found = find_licences(spark.createDataFrame(rows, SCHEMA), known_licences(spark)).where("line = 0")
    assert sorted(map(tuple, found.collect())) == [*((at, 0, name) for at, name in enumerate(names)), (10, 0, "GPL-2.0-only")]


def test_usual_forms_of_licence_files_match(spark):
    mit = (LICENCE_FOLDER / "MIT.txt").read_text("utf-8").removeprefix("MIT License")
    apache = (LICENCE_FOLDER / "Apache-2.0.txt").read_text("utf-8")
    texts = [mit, *(f"{title}\n{mit}" for title in ("The MIT License (MIT)", "The MIT License", "Licence", "# MIT License"))]
    texts.append(apache.replace("[yyyy] [name of copyright owner]", "2021 Example Authors"))
    assert texts[-1] != apache
    texts.append("Project licence\nReleased under the MIT License.")
    rows = [(at, text, None, None) for at, text in enumerate(texts)]
    found = find_licences(spark.createDataFrame(rows, SCHEMA), known_licences(spark))
    whole = sorted((row["doc_id"], row["licence"]) for row in found.where("line = 0").collect())
    assert whole == [*((at, "MIT") for at in range(5)), (5, "Apache-2.0")]


def test_known_texts_differ(spark):
    known = known_licences(spark)
    whole = canonical_units(known.withColumnRenamed("licence", "key")).where("line = 0")
    assert whole.select("unit").distinct().count() == known.count() >= 14


def test_notices_are_found_where_they_stand(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    notices = {text: name for name, text in [("MIT", "Released under the MIT License."), ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.")]}
    expected = sorted((row["doc_id"], at + 1, notices[line]) for row in docs.where("text is not null").collect() for at, line in enumerate(row["text"].split("\n")) if line in notices)
    found = find_licences(docs, known_licences(spark)).where(F.col("licence").isin(*notices.values()) & (F.col("line") > 0))
    assert sorted(map(tuple, found.collect())) == expected != []
