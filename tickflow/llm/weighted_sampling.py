"""Document fingerprints by consistent weighted sampling.

Each sample draws, for every weighted term of a document, variates that depend
on the term alone, and keeps the term whose value by them is the smallest. Two
documents agree in a sample with a probability equal to the generalised
Jaccard similarity of their term weights.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 128
CODE_BITS = 16
DIGITS = CODE_BITS // 4
TERMS_AT_ONCE = 1 << 8
MIX = np.uint64(0x9E3779B97F4A7C15)
HALF = np.uint64(32)


@cache
def sample_factors(seed: int) -> np.ndarray:
    """Two odd factors for each sample; their products with a term's hash are that term's own random numbers."""
    random = np.random.Generator(np.random.PCG64(seed))
    return random.integers(0, 1 << 64, (2, SAMPLES), np.uint64) | np.uint64(1)


def unit(hashes: np.ndarray) -> np.ndarray:
    """Hashes as numbers between 0 and 1, both excluded."""
    return ((hashes >> np.uint64(11)) + 0.5) * 2.0**-53


def weighted_terms(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of words and of pairs of neighbouring words, and how often each occurs."""
    words = np.array([xxhash.xxh64_intdigest(word) for word in (text or "").lower().split()], np.uint64)
    pairs = (words[:-1] * MIX) ^ words[1:]
    return np.unique(np.concatenate([words, pairs]), return_counts=True)


def text_signature(text: str | None, seed: int) -> str:
    """Four hexadecimal digits for each sample; empty for a text without words.

    A term of weight one has an exponential variate ``e``. With ``u`` and
    ``v`` uniform and ``r = -log(u * v)``, its value at weight ``w`` is
    ``e * exp(-r * level)``, where ``level = floor(log(w / v) / r)``. That is
    consistent weighted sampling with its variates drawn in another order:
    ``r`` and ``c = e / u`` are gamma variates and ``-log(v) / r`` is uniform.
    The value lies between ``e * v / w`` and ``e``, so few repeated terms can
    be the smallest, and only those need the other variates.
    """
    terms, counts = weighted_terms(text)
    if not len(terms):
        return ""
    first, second = sample_factors(seed)
    lowest = np.full(SAMPLES, np.iinfo(np.uint64).max)
    for at in range(0, len(terms), TERMS_AT_ONCE):
        lowest = np.minimum(lowest, (terms[at : at + TERMS_AT_ONCE, None] * first).min(axis=0))
    least, codes = -np.log1p(-unit(lowest)), lowest * MIX
    repeated, weights = terms[counts > 1, None], counts[counts > 1, None]
    for at in range(0, len(repeated), TERMS_AT_ONCE):
        part, weight = repeated[at : at + TERMS_AT_ONCE], weights[at : at + TERMS_AT_ONCE]
        ones, twos = part * first, part * second
        row, sample = np.nonzero(unit(ones) * unit(twos) <= least * weight)
        ones, twos = ones[row, sample], twos[row, sample]
        threes = (ones ^ (twos >> HALF)) * MIX
        threes = (threes ^ (threes >> HALF)) * MIX
        e, log_v = -np.log1p(-unit(ones)), np.log(unit(twos))
        r = np.log1p(-np.log(unit(threes)) / e) - log_v
        level = np.floor((np.log(weight[row, 0]) - log_v) / r)
        values = e * np.exp(-r * level)
        np.minimum.at(least, sample, values)
        won = values == least[sample]
        codes[sample[won]] = (ones[won] + level[won].astype(np.uint64) * first[sample[won]]) * MIX
    return (codes >> np.uint64(64 - CODE_BITS)).astype(">u2").tobytes().hex()


def weighted_fingerprint(text_col: str = "text", seed: int = 7) -> Column:
    """The fingerprint of each whole text; equal texts have equal ones.

    A null text, and a text without words, has the empty fingerprint.
    """
    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([text_signature(text.as_py(), seed) for text in texts], pa.string())

    return fingerprint(F.col(text_col))


def likeness(left: str, right: str) -> float:
    """The share of samples in which two fingerprints agree, from 0 to 1.

    Two empty fingerprints are alike; an empty one is unlike any other.
    """
    if not left or not right:
        return float(left == right)
    same = np.frombuffer(left.encode(), f"S{DIGITS}") == np.frombuffer(right.encode(), f"S{DIGITS}")
    return float(same.mean())


def dealt_in_stretches(rows: DataFrame, key: str, stretches: int) -> DataFrame:
    """Deals rows to ``stretches`` ranges of ``key`` of about equal size, as columns ``stretch`` and ``guest``.

    ``key`` is an integer column without nulls. The first rows of each stretch
    also go, as guests, to the stretch before it, and those of the first to
    the last. So each row meets its successor, and rows are shuffled once.
    Only the stretches' bounds and first keys come to the driver.
    """
    shares = [step / stretches for step in range(1, stretches)]
    cuts = rows.agg(F.percentile_approx(key, shares, 100 * stretches)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))

    @F.arrow_udf("int")
    def stretch(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(bounds, keys.to_numpy(zero_copy_only=False), side="right"), pa.int32())

    firsts = rows.select(key, stretch(F.col(key)).alias("stretch")).groupBy("stretch").agg(F.min(key)).collect()
    heads = sorted((first, place) for place, first in firsts)
    before = {first: heads[at - 1][1] for at, (first, _) in enumerate(heads)}

    @F.arrow_udf("array<int>")
    def places(keys: pa.Array) -> pa.Array:
        values = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(bounds, values, side="right").tolist()
        return pa.array(
            [[place, before[value]] if value in before else [place] for place, value in zip(own, values.tolist())],
            pa.list_(pa.int32()),
        )

    return rows.select("*", F.posexplode(places(F.col(key))).alias("guest", "stretch"))


def fingerprints_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7) -> DataFrame:
    """Fingerprints every whole text, and an edited copy of it to show what a change does.

    The edited text has the last half of its code points, rounded down,
    replaced by the first as many of the next document by ascending id (after
    the last: the first). Per document: the id column, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, and the
    likeness of its fingerprint to the edited text's, ``near_edited``, and to
    the next document's, ``near_next``.

    A null text counts as empty. Ids are integers; a null id sorts first.
    Documents with equal ids follow each other in the order of their texts,
    and a table of one document is its own next. An empty table gives no rows.
    """
    stretches = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(-(2**63))).alias("place"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    order = ["stretch", "guest", "place", "text"]
    dealt = dealt_in_stretches(rows, "place", stretches).repartition("stretch").sortWithinPartitions(*order)
    id_type = rows.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            found = []
            for number, guest, stretch, text in zip(*(column.to_pylist() for column in batch.columns)):
                printed = text_signature(text, seed)
                if before is not None and before[2] == stretch and not before[1]:
                    found.append(with_next(before, text, printed))
                before = (number, guest, stretch, text, printed)
            if found:
                columns = zip(*found)
                kinds = [batch.schema.field("id").type, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    def with_next(row: tuple, next_text: str, next_print: str) -> tuple:
        number, _, _, text, printed = row
        half = len(text) // 2
        edited = text[: len(text) - half] + next_text[:half]
        edited_print = text_signature(edited, seed)
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        return number, len(text), digest, printed, edited_print, likeness(printed, edited_print), likeness(printed, next_print)

    names = [id_col, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    return dealt.select("id", "guest", "stretch", "text").mapInArrow(
        compare,
        f"`{id_col}` {id_type}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string,"
        " near_edited double, near_next double",
    )
