"""Two tokenizers' tokens over the same text, aligned by the bytes that they cover.

Neither tokenizer merges across the start of white space, so a text's alignment
is that of its chunks in order, each of them a word with the white space before
it. Chunks met before come from a dictionary.
"""

from __future__ import annotations

import os
import re
from functools import cache
from typing import NamedTuple

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from tickflow.llm.tokens import PRINTABLE_BYTES

MOST_CHUNKS = 1_000_000
CHUNK_START = re.compile(r"(?<=\S)(?=[ \n])")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
PIECE_SPACE = "▁"
PAIR_BASE = 1 << 32
#: Encoded before other chunks, since the sentencepiece model puts a space before the text.
FIRST_CHUNK = " ."


class Alignment(NamedTuple):
    """How a text's tokens match.

    ``links`` holds a key ``b * PAIR_BASE + a`` for every pair of overlapping
    tokens, as bytes of signed 64-bit numbers. ``groups`` lists the token ids
    between common ends, and ``sizes`` the numbers of a tokens, b tokens and
    groups as bytes of signed 64-bit numbers, for each of the text's chunks.
    """

    links: bytes
    groups: str
    sizes: bytes


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of each entry of a byte-level vocabulary, by id."""
    others = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    byte_of = {chr(byte): byte for byte in PRINTABLE_BYTES} | {chr(256 + at): byte for at, byte in enumerate(others)}
    names = (tokenizer.id_to_token(number) or "" for number in range(tokenizer.get_vocab_size()))
    return [bytes(byte_of[char] for char in name) if all(char in byte_of for char in name) else b"" for name in names]


def piece_tokens(processor: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece stands for, by id."""
    names = [processor.id_to_piece(number) for number in range(processor.get_piece_size())]
    found = [BYTE_PIECE.fullmatch(name) for name in names]
    return [bytes.fromhex(byte[1]) if byte else name.replace(PIECE_SPACE, " ").encode() for name, byte in zip(names, found)]


def token_ends(begins: np.ndarray, ends: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Where each token ends, in bytes, from its coarse span and the length of its decoded bytes.

    A coarse end is exact unless the next token begins before it or the span
    is empty. Then tokens share a character, and the bytes since the last
    exact end tell.
    """
    exact = np.append(begins[1:] >= ends[:-1], True) & (ends > begins)
    before = np.maximum.accumulate(np.where(exact, np.arange(len(ends)), -1))
    total = np.cumsum(lengths)
    known = np.where(before >= 0, ends[before] - total[before], 0)
    return known + total


class SpanAligner:
    """Aligns a byte-level tokenizer (a) with a sentencepiece model (b), which puts a space before the text."""

    def __init__(self, byte_level_path: str, piece_path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_file(byte_level_path)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_path)
        self.a_bytes, self.b_bytes = byte_level_tokens(self.a), piece_tokens(self.b)
        self.a_lengths = np.array(list(map(len, self.a_bytes)))
        self.b_lengths = np.array(list(map(len, self.b_bytes)))
        self.known: dict[str, Alignment | None] = {}
        self.broken: set[str] = set()

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
        """Ids and byte ends of a's and of b's tokens over a text that begins with a space; None if they don't spell it."""
        data = text.encode()
        found = self.a.encode(text, add_special_tokens=False)
        a_ids = np.array(found.ids, np.int64)
        pieces = [(piece.id, piece.begin, piece.end) for piece in self.b.encode(text[1:], return_type="proto").pieces]
        b_ids, b_begins, b_ends = np.array(pieces, np.int64).reshape(-1, 3).T
        if b"".join([self.a_bytes[number] for number in found.ids]) != data:
            return None
        if b"".join([self.b_bytes[number] for number in b_ids.tolist()]) != data:
            return None
        offsets = np.array(found.offsets, np.int64).reshape(-1, 2)
        if len(data) > len(text):
            points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            widths = 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)
            offsets = np.concatenate([[0], np.cumsum(widths)])[offsets]
        # The model's spans leave out the space that it adds.
        return (
            a_ids, token_ends(offsets[:, 0], offsets[:, 1], self.a_lengths[a_ids]),
            b_ids, token_ends(b_begins + 1, b_ends + 1, self.b_lengths[b_ids]),
        )

    def align(self, chunks: list[str]) -> list[Alignment | None]:
        """The alignment of each chunk, all encoded as one text; None for chunks that the tokens don't spell."""
        if not chunks:
            return []
        chunks = [FIRST_CHUNK, *chunks]
        found = self.spans("".join(chunks))
        if found is None:
            half = len(chunks) // 2
            return self.align(chunks[1 : half + 1]) + self.align(chunks[half + 1 :]) if len(chunks) > 2 else [None]
        a_ids, a_ends, b_ids, b_ends = found
        a_begins, b_begins = np.append(0, a_ends[:-1]), np.append(0, b_ends[:-1])
        first = np.searchsorted(b_ends, a_begins, "right")
        counts = np.searchsorted(b_begins, a_ends, "left") - first
        a_of = np.repeat(np.arange(len(a_ids)), counts)
        b_of = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts - first, counts)
        links = b_ids[b_of] * PAIR_BASE + a_ids[a_of]
        cuts = np.intersect1d(a_ends, b_ends)
        a_cuts, b_cuts = np.searchsorted(a_ends, cuts, "right").tolist(), np.searchsorted(b_ends, cuts, "right").tolist()
        a_names, b_names = list(map(str, a_ids.tolist())), list(map(str, b_ids.tolist()))
        groups = [
            f"{','.join(a_names[a_from:a_to])}|{','.join(b_names[b_from:b_to])}"
            for a_from, a_to, b_from, b_to in zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts)
        ]
        borders = np.cumsum([len(chunk.encode()) for chunk in chunks])
        places = np.stack([np.searchsorted(ends, borders, "right") for ends in (a_ends, b_ends, cuts)], axis=1)
        sizes = np.diff(places, axis=0, prepend=0).astype("<i8").tobytes()
        raw, link_cuts = links.astype("<i8").tobytes(), (8 * np.append(0, np.cumsum(counts))[places[:, 0]]).tolist()
        group_cuts = places[:, 2].tolist()
        return [
            Alignment(raw[link_from:link_to], ";".join(groups[group_from:group_to]), sizes[24 * at : 24 * at + 24])
            for at, link_from, link_to, group_from, group_to in zip(
                range(1, len(chunks)), link_cuts, link_cuts[1:], group_cuts, group_cuts[1:]
            )
        ]

    def text_alignment(self, text: str | None) -> Alignment | None:
        """The alignment of a whole text with a space before it; None if it is null, empty or not spelled by both."""
        if not text:
            return None
        chunks = CHUNK_START.split(" " + text)
        if len(self.known) > MOST_CHUNKS:
            self.known.clear()
            self.broken.clear()
        # White space at the text's end would merge with that of another chunk.
        ending = [chunks.pop()] if text[-1].isspace() else []
        for new in (list(set(chunks).difference(self.known)), ending):
            found = dict(zip(new, self.align(new)))
            self.known.update(found)
            self.broken.update(chunk for chunk, part in found.items() if part is None)
        chunks += ending
        if self.broken and not self.broken.isdisjoint(chunks):
            return None
        links, groups, sizes = zip(*map(self.known.__getitem__, chunks))
        return Alignment(b"".join(links), ";".join(groups), b"".join(sizes))


@cache
def shared_aligner(byte_level_path: str, piece_path: str) -> SpanAligner:
    """One aligner per process, so that tasks find the chunks of those before them."""
    return SpanAligner(byte_level_path, piece_path)
