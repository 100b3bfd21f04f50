"""Licence scans: whole texts looked up by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LICENCE_FOLDER = Path(__file__).parent / "licence_texts"

#: What follows this line, advice on applying the licence, is often left out.
LAST_LINE = "END OF TERMS AND CONDITIONS"

#: Spellings that licence matching treats as the same word.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "per cent": "percent",
    "sub license": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

COPYRIGHT_LINES = (
    r"(?m)^[^\p{L}\n]*(?:copyright|\(c\)|©)[^\n]*(?:\d{4}|\(c\)|©|<year>|\[year\]|\[yyyy\]|\{yyyy\})[^\n]*$|all rights reserved\.?"
)

#: A first line that only names a licence, in canonical form.
TITLE = r"^(?:\S+ ){0,7}license(?: \S+)?$"

#: One-line notices by which texts state a licence, with its SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, Version 2.0."),
)


def one_spelling(text: Column, spellings: dict[str, str]) -> Column:
    for spelling, standard in spellings.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {standard} "))
    return text


def canonical_units(texts: DataFrame) -> DataFrame:
    """``key``, ``line`` and ``unit``: the canonical form of each text (line 0), then of its lines if it has several.

    ``texts`` has ``key`` and ``text``. A canonical form is lower-case words
    with single blanks, without copyright lines and punctuation, in one
    spelling. A first line that only names a licence does not count in that of
    the whole text if at least two lines follow. Each step has its own projection, so that
    it runs once a text.
    """
    plain = F.regexp_replace(F.lower("text"), COPYRIGHT_LINES, " ")
    plain = F.replace(F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " "), F.lit("\n"), F.lit(" \n "))
    words = texts.select("key", one_spelling(F.concat(F.lit(" "), plain, F.lit(" ")), EQUIVALENT_SPELLINGS).alias("words"))
    lines = words.select("key", F.transform(F.split("words", "\n"), lambda line: F.trim(line)).alias("lines"))
    phrases = {spelling: standard for spelling, standard in EQUIVALENT_SPELLINGS.items() if " " in spelling}
    filled = lines.select("key", "lines", F.filter("lines", lambda line: line != "").alias("filled"))
    titled = (F.size("filled") > 2) & F.get("filled", F.lit(0)).rlike(TITLE)
    body = F.slice("filled", F.when(titled, 2).otherwise(1), F.greatest(F.size("filled"), F.lit(1)))
    whole = F.concat(F.lit(" "), F.array_join(body, " "), F.lit(" "))
    units = filled.select("key", "lines", F.array(F.trim(one_spelling(whole, phrases))).alias("whole"))
    every = F.when(F.size("lines") > 1, F.concat("whole", "lines")).otherwise(F.col("whole"))
    return units.select("key", F.posexplode(every).alias("line", "unit")).where("unit <> ''")


def known_licences(spark: SparkSession) -> DataFrame:
    """``licence`` and ``text``: the notices above and the full texts that come with the package.

    Full texts with an appendix are there with and without it.
    """
    full = [(path.stem, path.read_text("utf-8")) for path in sorted(LICENCE_FOLDER.glob("*.txt"))]
    bare = [(name, text[: text.index(LAST_LINE) + len(LAST_LINE)]) for name, text in full if LAST_LINE in text]
    return spark.createDataFrame([*NOTICES, *full, *bare], "licence string, text string")


def find_licences(docs: DataFrame, licences: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences that documents state: the id column, ``line`` and ``licence``.

    Compared are a document's entire text (``line`` 0) and each of its lines
    (from 1), which is how notices are placed in other text. Two texts are the
    same if their canonical forms have equal SHA-256 digests. ``licences``
    has the columns ``licence`` and ``text``.

    Null and empty texts state nothing; a licence text without any word is ignored,
    and one known by several names gives a row for each. Repeated
    documents give repeated rows. An empty table gives no rows.
    """
    def digests(rows: DataFrame, key: str, text: str) -> DataFrame:
        units = canonical_units(rows.select(F.col(key).alias("key"), F.col(text).alias("text")))
        return units.select("key", "line", F.sha2("unit", 256).alias("digest"))

    known = digests(licences, "licence", "text").where("line = 0").select("digest", F.col("key").alias("licence")).distinct()
    return digests(docs, id_col, text_col).join(known, "digest").select(F.col("key").alias(id_col), "line", "licence")
