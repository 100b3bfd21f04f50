"""Exact token ids of whole texts, with the words already met kept in memory.

Byte-pair encoding never merges across a space, so a text's ids are the ids
of its space-separated chunks in order. Natural text repeats its chunks, so
most of them come from a dictionary instead of the tokenizer.
"""

from __future__ import annotations

import json
import os
import string
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

MOST_CHUNKS = 500_000
MOST_WORDS = 1_000_000
WORD_END = "\0"
#: Byte-level vocabularies write these bytes as their own character, the others as characters from 256 on.
PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))


class WordEncoder:
    """The vocabulary of a word-level byte-pair encoding, for many words of letters at once.

    Merges are ordered by token id, so the vocabulary doubles as a table of
    ranks. The end of a word is a byte of its own, merged before all others.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        others = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
        byte_of = {chr(byte): byte for byte in PRINTABLE_BYTES} | {chr(256 + at): byte for at, byte in enumerate(others)}
        suffix, ranks = model["end_of_word_suffix"], {}
        self.ends = np.zeros(max(model["vocab"].values()) + 1, bool)
        for token, number in model["vocab"].items():
            letters = token.removesuffix(suffix)
            if letters and all(char in byte_of for char in letters) and not letters.startswith("<|"):
                self.ends[number] = letters != token
                ranks.setdefault(bytes(map(byte_of.get, letters)) + WORD_END.encode() * (letters != token), number)
        self.encoding = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})

    def encode(self, words: list[str]) -> list[bytes]:
        """The ids of each word, which must be lower-case letters only."""
        ids = np.array(self.encoding.encode_ordinary("".join([word + WORD_END for word in words])), "<u4")
        raw, ends = ids.tobytes(), (4 * (np.flatnonzero(self.ends[ids]) + 1)).tolist()
        return [raw[start:end] for start, end in zip([0, *ends], ends)]


def is_plain(word: str) -> bool:
    """Whether a lower-case word is letters of Latin script, which have one lower-case form and are composed."""
    return word.isalpha() and word.islower() and max(word) < "\u0250"


class ChunkTokenizer:
    """Token ids as little-endian unsigned 32-bit bytes.

    The tokenizer must drop white space, ignore case and encode each run of
    letters by itself, as word-level byte-pair encodings do.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer, self.word_encoder = Tokenizer.from_file(path), WordEncoder(path)
        self.chunks: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {"": b""}

    def whole(self, chunk: str) -> bytes:
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()

    def parts(self, chunk: str) -> tuple[str, str | None]:
        """A chunk as a plain lower-case word and the punctuation after it, or whole with None."""
        word = chunk.rstrip(string.punctuation)
        lower = word.lower()
        return (lower, chunk[len(word) :]) if lower in self.words or is_plain(lower) else (chunk, None)

    def learn(self, chunks: list[str]) -> dict[str, bytes]:
        """The ids of chunks not met before, which are kept."""
        if len(self.chunks) > MOST_CHUNKS:
            self.chunks.clear()
        if len(self.words) > MOST_WORDS:
            self.words.clear()
        if len(self.marks) > MOST_CHUNKS:
            self.marks = {"": b""}
        split = [self.parts(chunk) for chunk in chunks]
        plain = list({word for word, mark in split if mark is not None and word not in self.words})
        self.words.update(zip(plain, self.word_encoder.encode(plain)))
        for mark in {mark for _, mark in split if mark is not None}.difference(self.marks):
            self.marks[mark] = self.whole(mark)
        learnt = {
            chunk: self.whole(chunk) if mark is None else self.words[word] + self.marks[mark]
            for chunk, (word, mark) in zip(chunks, split)
        }
        self.chunks.update(learnt)
        return learnt

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text``; none for a null or empty text."""
        chunks = (text or "").replace("\n", " ").split(" ")
        found = list(map(self.chunks.get, chunks))
        if missing := found.count(None):
            at = -1
            places = [at := found.index(None, at + 1) for _ in range(missing)]
            new = self.learn(list({chunks[place] for place in places}))
            for place in places:
                found[place] = new[chunks[place]]
        return b"".join(found)


@cache
def shared_tokenizer(path: str) -> ChunkTokenizer:
    """One tokenizer per process, so that tasks find the words of those before them."""
    return ChunkTokenizer(path)
