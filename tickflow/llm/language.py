"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
BUCKET_BITS = 16
ORDERS = (1, 2, 3)
BLOCK_CHARS = 1 << 16
SMOOTHING = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row of log-probabilities per n-gram bucket and a column per language."""

    languages: tuple[str, ...]
    priors: np.ndarray
    weights: np.ndarray

    @cached_property
    def fit_bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """For each language the lowest mean log-probability of an n-gram in a long text that fits it, and the spread of one.

        The former is midway between the mean over all labelled texts of the
        language and that of n-grams drawn at random.
        """
        shares = np.exp(self.weights, dtype=np.float64)
        usual = (shares * self.weights).sum(axis=0)
        spread = np.sqrt((shares * self.weights**2).sum(axis=0) - usual**2)
        return (usual - BUCKET_BITS * np.log(2)) / 2, spread

    def fits(self, language: int, log_probability: float, grams: int) -> bool:
        """Whether a text of so many n-grams may be of a language.

        The mean of a short text varies more, so it may lie two standard
        errors lower. Each letter ends one n-gram of every order, so that many vary together.
        """
        least, spread = (bound[language] for bound in self.fit_bounds)
        return log_probability >= grams * least - 2 * spread * np.sqrt(len(ORDERS) * grams)


@cache
def letter_codes() -> np.ndarray:
    """For each code point its lower-case letter's code point, or 0 if it is no letter."""
    codes = np.zeros(sys.maxunicode + 1, np.uint32)
    for point in range(sys.maxunicode + 1):
        if (char := chr(point)).isalpha():
            codes[point] = ord(char.lower()[0])
    return codes


def blocks(text: str) -> Iterator[np.ndarray]:
    """The n-gram buckets of a text, a bounded number of characters at a time.

    Letters are lower-cased and each run of other characters counts as one
    blank. Blocks overlap, so that no n-gram is lost or counted twice.
    """
    codes, before = letter_codes(), np.zeros(1, np.uint32)
    for at in range(0, len(text), BLOCK_CHARS):
        points = codes[np.frombuffer(text[at : at + BLOCK_CHARS].encode("utf-32-le", "surrogatepass"), np.uint32)]
        line = np.concatenate([before, points])
        keep = np.ones(len(line), bool)
        keep[len(before) :] = (points != 0) | (line[len(before) - 1 : -1] != 0)
        line = line[keep].astype(np.uint64)
        fresh = len(before)
        before = line[-(max(ORDERS) - 1) :].astype(np.uint32)
        for order in ORDERS:
            first = max(0, fresh - order + 1)
            if (count := len(line) - first - order + 1) <= 0:
                continue
            mixed = np.full(count, order, np.uint64)
            for step in range(order):
                mixed = (mixed ^ line[first + step : first + step + count]) * np.uint64(0x9E3779B97F4A7C15)
                mixed ^= mixed >> np.uint64(29)
            yield (mixed & np.uint64((1 << BUCKET_BITS) - 1)).astype(np.int64)


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def fit_language_model(
    labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most_of_each: int = 5_000
) -> LanguageModel:
    """Learns from the rows that have both a text and a language.

    ``most_of_each`` bounds the training sample: of a language with more rows,
    about so many are drawn by a hash of the id. The counts per language and bucket are summed
    by Spark; only the finished model, languages x 65,536 numbers, comes to
    the driver. Without any labelled row the model knows no language.
    """
    usable = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    named = usable.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"), F.xxhash64(id_col).alias("draw"))
    sizes = named.groupBy("lang").count().where(F.col("count") > most_of_each).collect()
    share = F.lit(1.0)
    for row in sizes:
        share = F.when(F.col("lang") == row["lang"], most_of_each / row["count"]).otherwise(share)
    sample = named.where(F.pmod("draw", F.lit(1_000_003)) < share * 1_000_003).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        documents: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch[0], batch[1]):
                lang = lang.as_py()
                total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, np.int64))
                documents[lang] = documents.get(lang, 0) + 1
                for found in blocks(text.as_py()):
                    total += np.bincount(found, minlength=len(total))
        for lang, total in counts.items():
            full = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * (len(full) + 1), pa.string()),
                "bucket": pa.array(np.append(full, -1), pa.int64()),
                "n": pa.array(np.append(total[full], documents[lang]), pa.int64()),
            })

    parts = sample.mapInArrow(count, "lang string, bucket long, n long")
    counts = parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names = counts["lang"].to_pylist()
    languages = tuple(sorted(set(names)))
    column = {lang: at for at, lang in enumerate(languages)}
    table = np.zeros(((1 << BUCKET_BITS) + 1, len(languages)))
    table[counts["bucket"].to_numpy(), [column[lang] for lang in names]] = counts["n"].to_numpy()
    grams, documents = table[:-1] + SMOOTHING, table[-1]
    return LanguageModel(
        languages, np.log(documents / max(1, documents.sum())), np.log(grams / grams.sum(axis=0)).astype(np.float32)
    )


def score_text(model: LanguageModel, text: str | None) -> tuple[str, float, bool]:
    """The most probable language, its posterior probability, and whether the text fits that language at all."""
    if not model.languages or not has_letter(text):
        return UNDETERMINED, 0.0, False
    total, grams = model.priors.copy(), 0
    for found in blocks(text):
        total += model.weights[found].sum(axis=0, dtype=np.float64)
        grams += len(found)
    odds = np.exp(total - total.max())
    best = int(odds.argmax())
    fits = model.fits(best, total[best] - model.priors[best], grams)
    return model.languages[best], float(odds[best] / odds.sum()), bool(fits)


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> Column:
    """A struct column ``lang``, ``score``, ``fits`` for each whole text of ``docs``.

    The score compares the known languages with each other, so a text in none
    of them can have a high one; ``fits`` tells whether its n-grams are usual
    in ``lang``. ``und`` with score 0 if the text is null or has no letter, or the model
    knows no language; on a tie the first language by name. Only the text is
    looked at, so repeated rows agree and other columns do not matter.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,fits:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        found = [score_text(shared.value, text.as_py()) for text in texts]
        return pa.StructArray.from_arrays(
            [pa.array([row[at] for row in found], kind) for at, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
            ["lang", "score", "fits"],
        )

    return predict(F.col(text_col))
