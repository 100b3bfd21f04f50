import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tickflow.llm.shingle_join import asked_texts, differences, placed_changes, shingle_set, similar_texts

SCHEMA = "doc_id long, text string"


def plain_classes(rows, shingle_words, percent):
    """Sizes and components by comparing all pairs of sets of word tuples."""
    sets = []
    for _, text in rows:
        words = "".join(char.lower() if char.isascii() else char for char in text or "").encode().split()
        windows = {tuple(words[at : at + shingle_words]) for at in range(len(words) - shingle_words + 1)}
        sets.append(windows or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))

    def find(at):
        while root[at] != at:
            at = root[at]
        return at

    for one in range(len(rows)):
        for other in range(one):
            common = len(sets[one] & sets[other])
            if sets[one] and sets[other] and 100 * common >= percent * (len(sets[one]) + len(sets[other]) - common):
                root[find(one)] = find(other)
    members = {}
    for at, (key, _) in enumerate(rows):
        members.setdefault(find(at), []).append(key)
    least = {at: min((key for key in keys if key is not None), default=None) for at, keys in members.items()}
    return [(key, len(sets[at]), least[find(at)]) for at, (key, _) in enumerate(rows)]


def made_up_texts(rng, count):
    """Texts of few words: groups of near copies by single edits, and a passage that many of them share."""
    words = [f"w{number}" for number in range(60)]
    passage = rng.choices(words, k=30)
    texts = []
    while len(texts) < count:
        text = rng.choices(words, k=rng.choice([1, 2, 3, 4, 5, 8, 20, 60, 150]))
        if rng.random() < 0.3:
            text = text + passage
        for _ in range(rng.choice([1, 1, 2, 12])):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                text[rng.randrange(len(text))] = rng.choice(words)
    return texts[:count]


@pytest.mark.parametrize("shingle_words, percent", [(4, 85), (2, 60), (5, 80), (1, 100)])
def test_classes_equal_those_of_all_pairs(spark, shingle_words, percent):
    rng = random.Random(percent)
    texts = [None, "", " \n", "One", "one ", "one two", "É é", "é é", *made_up_texts(rng, 400)]
    rows = [(1000 - number, text) for number, text in enumerate(texts)] + [(None, texts[-1]), (None, "alone at last"), (5, "one two"), (5, "one two")]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], f"{SCHEMA}, digest string, node int")
    got = similar_texts(docs, shingle_words=shingle_words, percent=percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(plain_classes(rows, shingle_words, percent), key=repr)


def test_empty_table_and_texts_without_words(spark):
    assert similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None), (2, ""), (3, "\t")]
    assert sorted(map(tuple, similar_texts(spark.createDataFrame(rows, SCHEMA)).collect())) == [(1, 0, 1), (2, 0, 2), (3, 0, 3)]


def test_asked_texts_come_once_and_as_texts(spark):
    texts = spark.createDataFrame([(5, "one two"), (5, "one two"), (5, "three"), (None, "four"), (6, "one two")], "id long, text string")
    asked = [(id, xxhash.xxh128_digest(shingle_set(text, 4).tobytes()), node) for id, text, node in [(5, b"one two", 1), (None, b"four", 2)]]
    got = asked_texts(texts, spark.createDataFrame(asked, "id long, digest binary, node long"), 4)
    assert sorted((node, bytes(text)) for node, text in got.collect()) == [(1, b"one two"), (2, b"four")]


def near_copies(rng, count):
    """Made-up texts that differ from one text in one to eight words each, so that few pairs are similar enough."""
    words = [f"w{number}" for number in range(2000)]
    first = rng.choices(words, k=150)
    texts = []
    for _ in range(count):
        text = list(first)
        for at in rng.sample(range(len(text)), rng.randint(1, 8)):
            text[at] = rng.choice(words)
        texts.append(" ".join(text))
    return texts


def test_large_group_of_near_copies(spark):
    rows = list(enumerate(near_copies(random.Random(3), 250)))
    got = similar_texts(spark.createDataFrame(rows, SCHEMA), shingle_words=4, percent=85)
    assert sorted(map(tuple, got.collect())) == plain_classes(rows, 4, 85)


def test_few_pairs_of_a_large_group_are_compared(spark):
    sets = [shingle_set(text.encode(), 4).tolist() for text in near_copies(random.Random(3), 250)]
    grouped = spark.createDataFrame([(node, 0, len(tokens), tokens) for node, tokens in enumerate(sets)], "node long, group long, size long, tokens array<long>")
    placed = placed_changes(differences(grouped, 85).withColumn("root", F.col("node")), 85)
    same = placed.groupBy("group", "change").count().agg(F.sum(F.expr("count * (count - 1) div 2"))).first()[0]
    assert same < 10 * len(sets) < len(sets) * (len(sets) - 1) // 2
