"""Weighted-sampling fingerprints: their likeness estimates generalised Jaccard similarity."""

import hashlib
import random
from collections import Counter

from tickflow.llm.weighted_sampling import fingerprints_with_edits, text_signature, weighted_terms

SCHEMA = "doc_id long, text string, place string, n_chars int"


def jaccard(left, right):
    a, b = (Counter(dict(zip(*map(list, weighted_terms(text))))) for text in (left, right))
    return sum((a & b).values()) / sum((a | b).values())


def agreement(left, right):
    a, b = text_signature(left, 7), text_signature(right, 7)
    return sum(a[at : at + 4] == b[at : at + 4] for at in range(0, len(a), 4)) * 4 / len(a)


def test_collision_rate_is_weighted_jaccard():
    random.seed(3)
    errors = []
    for _ in range(60):
        base = random.choices([f"w{n}" for n in range(60)], k=random.randrange(20, 300))
        other = base[: random.randrange(len(base))] + random.choices(base, k=random.randrange(1, 80))
        left, right = " ".join(base), " ".join(other)
        errors.append(agreement(left, right) - jaccard(left, right))
    assert abs(sum(errors) / len(errors)) < 0.02
    assert max(map(abs, errors)) < 0.2


def test_long_unrelated_texts_stay_unlike():
    left, right = (" ".join(f"{side}{n} common{n % 50}" for n in range(60_000)) for side in "ab")
    words = [text.split() for text in (left, right)]
    a, b = (Counter(part) + Counter(zip(part, part[1:])) for part in words)
    exact = sum((a & b).values()) / sum((a | b).values())
    assert len(weighted_terms(left)[0]) == len(a)
    assert abs(agreement(left, right) - exact) < 0.12


def test_edits_use_the_next_document(spark):
    texts = {7: "first text, with some wörds 🙂", -3: "x", 40: None, 12: "", 99: "the last one of them " * 3000, 50: "odd"}
    rows = [(number, text, "p", None) for number, text in texts.items()]
    found = {row["doc_id"]: row for row in fingerprints_with_edits(spark.createDataFrame(rows, SCHEMA)).collect()}
    order = sorted(texts)
    assert sorted(found) == order
    for at, number in enumerate(order):
        text, following = texts[number] or "", texts[order[(at + 1) % len(order)]] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = found[number]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row["fingerprint"] == text_signature(text, 7) and row["edited_fingerprint"] == text_signature(edited, 7)
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1


def test_many_documents_keep_their_order(spark):
    rows = [((n * 7919) % 10_007, f"text {n} " * (n % 9), "p", None) for n in range(2000)]
    by_id = dict((row[0], row[1]) for row in rows)
    order = sorted(by_id)
    after = dict(zip(order, order[1:] + order[:1]))
    found = fingerprints_with_edits(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(rows)
    for row in found:
        text = by_id[row["doc_id"]]
        half = len(text) // 2
        edited = text[: len(text) - half] + by_id[after[row["doc_id"]]][:half]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()


def test_odd_tables(spark):
    assert fingerprints_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0
    [alone] = fingerprints_with_edits(spark.createDataFrame([(1, "ab ab", None, None)], SCHEMA)).collect()
    assert alone["near_next"] == 1.0
    rows = [(None, "no id", None, None), (3, "same", None, None), (3, "same", None, None), (None, "no id", None, None)]
    assert fingerprints_with_edits(spark.createDataFrame(rows, SCHEMA)).count() == 4
