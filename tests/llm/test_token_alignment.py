import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickflow.llm import token_alignment
from tickflow.llm.token_alignment import align_tokenizers
from tickflow.llm.token_spans import byte_level_tokens, piece_tokens

ODD_TEXTS = [
    None, "", " ", "  ", "a ", " a", "a  b", "a\n b", "a\n  b", "a \n b\n\n  c \n", "héé 字🙂 ab  cd\n 힣🜁 x", "▁a b", "x\x1c y!\x1c z",
    "<s> a <|endoftext|> </s>", "it's 'll  's", "\t a\t  b", "\x00 a", "a\r\n b", "a b 　 c", "word " * 5000, "x" * 5000, "a  b", "a  b",
]


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain_alignment(text, a, b, a_bytes, b_bytes):
    """The ids, groups and overlapping pairs of a text, token by token; None if the tokens don't spell it."""
    a_ids, b_ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    data = (" " + text).encode()
    if not text or any(b"".join(names[i] for i in ids) != data for ids, names in ((a_ids, a_bytes), (b_ids, b_bytes))):
        return None

    def spans(ids, names):
        end = 0
        return [(end, end := end + len(names[i])) for i in ids]

    a_spans, b_spans = spans(a_ids, a_bytes), spans(b_ids, b_bytes)
    cuts = sorted({end for _, end in a_spans} & {end for _, end in b_spans})
    groups = [
        "|".join(",".join(str(i) for i, (_, end) in zip(ids, where) if low < end <= high) for ids, where in ((a_ids, a_spans), (b_ids, b_spans)))
        for low, high in zip([0, *cuts], cuts)
    ]
    links, first = [], 0
    for i, (start, end) in zip(a_ids, a_spans):
        while b_spans[first][1] <= start:
            first += 1
        at = first
        while at < len(b_ids) and b_spans[at][0] < end:
            links.append((i, b_ids[at]))
            at += 1
    return a_ids, b_ids, groups, links


@pytest.mark.parametrize("common_pairs", [50, 200_000])
def test_alignment_equals_one_token_at_a_time(spark, paths, monkeypatch, common_pairs):
    monkeypatch.setattr(token_alignment, "COMMON_PAIRS", common_pairs)
    rng = random.Random(1)
    parts = ["a", "b", " ", "\n", "é", "字", "🙂", "'s", "1", ".", "  ", "\t", " ", "ing", "The"]
    texts = ODD_TEXTS + ["".join(rng.choices(parts, k=rng.randint(1, 15))) for _ in range(300)]
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    names = byte_level_tokens(a), piece_tokens(b)
    found = [plain_alignment(text or "", a, b, *names) for text in texts]
    counts = Counter(link for one in found if one for link in one[3])
    best = Counter()
    for (_, piece), count in counts.items():
        best[piece] = max(best[piece], count)
    want = []
    for number, one in enumerate(found):
        if one is None:
            want.append((number, 0, 0, 0, 0, 0, 0, ""))
            continue
        a_ids, b_ids, groups, links = one
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        common = sum(counts[link] == best[link[1]] for link in links)
        want.append((number, len(a_ids), len(b_ids), len(groups), len(links), common, sum(counts[link] for link in links), digest))
    # Other columns may have names that the operator uses itself.
    docs = spark.createDataFrame([(n, text, 1, "x") for n, text in enumerate(texts)], "doc_id long, text string, row int, pairs string")
    got = align_tokenizers(docs, *paths)
    assert got.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(tuple, got.collect())) == want


def test_repeated_rows_null_ids_and_empty_tables(spark, paths):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, None)], "doc_id long, text string")
    rows = align_tokenizers(docs, *paths).collect()
    assert sorted((row.doc_id is None, row.n_links, row.count_sum) for row in rows) == [(False, 0, 0), (True, 2, 4), (True, 2, 4)]
    assert align_tokenizers(docs.limit(0), *paths).count() == 0
