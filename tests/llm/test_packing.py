"""Packed sequences: every id once, in order, with little padding."""

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickflow.llm.packing import pack_sequences, piece_lengths
from tickflow.llm.tokens import ChunkTokenizer

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, start string, ids int"


@given(st.integers(1, 50_000), st.sampled_from([64, 4096]))
def test_pieces_fill_their_class(tokens, capacity):
    lengths = list(piece_lengths(tokens, capacity, 0.02))
    assert sum(lengths) == tokens and min(lengths) > 0
    for length in lengths:
        per_sequence = capacity // length
        assert capacity - per_sequence * length <= max(0.02 * capacity, per_sequence)


def test_chunks_give_the_tokenizers_ids():
    tokenizer, chunks = Tokenizer.from_file(PATH), ChunkTokenizer(PATH)
    texts = ["", " ", "Hello  world's\nend", "á é\x1cx　y ΑΣ ΑΣ. İ", "<|endoftext|> x<|startoftext|>", "1234 don't!!", "漢字かな 🙂 " * 50, "Straße, ŒUVRE. Ñandú Ǆ ŉ İstanbul ſ K ª x. ., .", "zażółć GĘŚLĄ jaźń " * 3]
    texts += ["in,&&& it's'' a'''s 'd'. x'll' foo_ _. $5. <|x|>. a<|endoftext|> b'.", "é... É!? don't... 's 's. a's."]
    letters = [chr(point) for point in range(0x250)]
    texts += [f"{a}{b}x {b}" for a, b in zip(letters, letters[7:])] + ["".join(letters)]
    for text in texts:
        assert np.frombuffer(chunks.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_every_id_is_packed_once(spark):
    rows = [(n, "some words of text " * (n % 37), "x", 1) for n in range(300)]
    rows += [(300, None, None, None), (301, "", "x", 1), (302, "long text here " * 6000, "x", 1), (5, "again", "x", 1), (None, "no id", "x", 1)]
    pieces = pack_sequences(spark.createDataFrame(rows, SCHEMA).repartition(3), PATH, capacity=512).collect()
    tokenizer = Tokenizer.from_file(PATH)
    sequences, documents = defaultdict(list), defaultdict(list)
    for piece in pieces:
        assert len(piece["ids"]) == 4 * piece["length"]
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
        documents[piece["doc_id"], piece["doc_tokens"]].append((piece["start"], np.frombuffer(piece["ids"], "<u4").tolist()))
    for number, text, *_ in rows:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert sum((ids for _, ids in sorted(documents[number, len(expected)])), []) == expected
    padding = total = 0
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 512
        padding += 0 if end & (end - 1) == 0 else 512 - end
        total += end
    assert padding < 0.05 * total


def test_no_documents_no_pieces(spark):
    assert pack_sequences(spark.createDataFrame([], SCHEMA), PATH).count() == 0


@pytest.mark.parametrize("text", [None, ""])
def test_an_empty_text_is_its_end(spark, text):
    [piece] = pack_sequences(spark.createDataFrame([(1, text, "", 0)], SCHEMA), PATH).collect()
    assert (piece["length"], bytes(piece["ids"]), piece["offset"]) == (1, b"\2\0\0\0", 0)
