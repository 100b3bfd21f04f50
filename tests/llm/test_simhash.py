"""SimHash classes against all pairs; the trie join against all pairs."""

import re

import numpy as np
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tickflow.llm.components import connected_components
from tickflow.llm.simhash import keep_one_of_each, near_duplicates
from tickflow.llm.trie import near_components

SCHEMA = "doc_id long, text string, fingerprint string, root int"


def print_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def all_pairs(prints, budget):
    roots = list(range(len(prints)))

    def find(node):
        while roots[node] != node:
            node = roots[node]
        return node

    for right, other in enumerate(prints):
        for left in range(right):
            if (prints[left] ^ other).bit_count() <= budget:
                low, high = sorted((find(left), find(right)))
                roots[high] = low
    return [find(node) for node in range(len(prints))]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.lists(st.integers(0, 63), max_size=6)), min_size=1, max_size=40), st.integers(1, 4))
def test_trie_join_equals_all_pairs(changes, budget):
    centres = [0, 0xDEADBEEF12345678, 0xFFFFFFFFFFFFFFFF]
    keys = sorted({centres[centre] ^ sum(1 << bit for bit in set(bits)) for centre, bits in changes})
    assert near_components(np.array(keys, np.uint64), budget).tolist() == all_pairs(keys, budget)


def test_components_of_a_long_chain(spark):
    links = [(n, n + 1) for n in range(0, 200)] + [(900, 901), (7, 7), (901, 900)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "high long, low long")).collect()))
    assert found == {**{n: 0 for n in range(201)}, 900: 900, 901: 900}


def test_classes_equal_all_pairs(spark):
    words = [f"w{n}" for n in range(400)]
    texts = [" ".join(words), " ".join([*words[:200], "changed", *words[201:]]), " ".join(words[:399]), " ".join(reversed(words)), None, "", " \n", "One", "one", "ÉA b C", "Éa B c", "word " * 50_000]
    texts += [" ".join(words[:at] + ["x"] + words[at:]) for at in range(0, 400, 20)]
    rows = [(3 * n + 5, text, "x", 1) for n, text in enumerate(texts)]
    found = {row["doc_id"]: row for row in near_duplicates(spark.createDataFrame(rows, SCHEMA), shingle_words=3).collect()}
    prints = [print_of(text) for text in texts]
    assert [found[row[0]]["fingerprint"] % (1 << 64) for row in rows] == prints
    assert [found[row[0]]["component_id"] for row in rows] == [rows[root][0] for root in all_pairs(prints, 3)]


def test_one_of_each_stays(spark):
    rows = [
        (4, "a b c d", "x", 1), (2, "a b c d", "y", 2), (9, "something else entirely here", None, None), (None, "a b c d", "z", 3), (2, "a b c d", "y", 2),
        (4, "a text of its own under an id that is taken", "x", 1), (None, "no id but a text that nobody else has", "x", 1), (7, None, "x", 1), (8, "", "x", 1),
    ]
    kept = keep_one_of_each(spark.createDataFrame(rows, SCHEMA), shingle_words=3)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], *rows[5:8]], key=str)
    assert keep_one_of_each(spark.createDataFrame([], SCHEMA)).count() == 0
