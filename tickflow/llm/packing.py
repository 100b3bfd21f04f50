"""Packing documents into token sequences of one length by harmonic classes.

Class k holds the pieces of which exactly k fill a sequence: lengths just
under capacity / k. A sequence of class k takes k pieces, whatever their
order, so every worker fills its own sequences without knowing the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickflow.llm.tokens import shared_tokenizer

ID_BYTES = 4
SEQUENCES_PER_PARTITION = 1 << 40


def piece_lengths(tokens: int, capacity: int, waste: float) -> Iterator[int]:
    """Cuts a document so that each piece lies within ``waste`` of the top of its class."""
    while tokens >= capacity:
        yield capacity
        tokens -= capacity
    while tokens:
        per_sequence = capacity // tokens
        if capacity - per_sequence * tokens <= waste * capacity:
            yield tokens
            return
        top = capacity // (per_sequence + 1)
        yield top
        tokens -= top


class HarmonicBins:
    """The unfinished sequences of one worker: fewer than k pieces for each class k.

    ``rows`` receives (document, start, ids, document tokens, sequence, offset).
    """

    def __init__(self, capacity: int, waste: float, first_sequence: int) -> None:
        self.capacity, self.waste, self.sequence = capacity, waste, first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, document: object, ids: bytes) -> None:
        tokens, start = len(ids) // ID_BYTES, 0
        for length in piece_lengths(tokens, self.capacity, self.waste):
            piece = (document, start, ids[start * ID_BYTES : (start + length) * ID_BYTES], tokens)
            per_sequence = self.capacity // length
            waiting = self.waiting.setdefault(per_sequence, [])
            waiting.append(piece)
            if len(waiting) == per_sequence:
                self.emit(self.waiting.pop(per_sequence))
            start += length

    def emit(self, pieces: list[tuple]) -> None:
        """Lays pieces one after the other into the next sequence."""
        offset = 0
        for document, start, ids, tokens in pieces:
            self.rows.append((document, start, ids, tokens, self.sequence, offset))
            offset += len(ids) // ID_BYTES
        self.sequence += 1

    def finish(self) -> None:
        """Cuts what is left into full sequences, and the rest into powers of two, which need no padding."""
        left = [piece for _, pieces in sorted(self.waiting.items()) for piece in pieces]
        self.waiting = {}
        total = sum(len(piece[2]) for piece in left) // ID_BYTES
        pieces, room = [], 0
        for document, start, ids, tokens in left:
            while ids:
                room = room or (self.capacity if total >= self.capacity else 1 << (total.bit_length() - 1))
                part, ids = ids[: room * ID_BYTES], ids[room * ID_BYTES :]
                length = len(part) // ID_BYTES
                pieces.append((document, start, part, tokens))
                start, room, total = start + length, room - length, total - length
                if not room:
                    self.emit(pieces)
                    pieces = []


def pack_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    end_id: int = 2,
    waste: float = 0.02,
) -> DataFrame:
    """Tokenizes every whole text, ends it with ``end_id`` and packs it into sequences.

    One row per piece: the id column, ``start`` (the document's ids before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Sequences hold at most
    ``capacity`` ids, a power of two; pieces lie there without gaps.

    A null or empty text is packed as its end id alone. Rows with equal or
    null ids are packed one by one. An empty table gives no rows; other
    columns are ignored. No shuffle: a partition packs its own documents, and
    a task that runs again packs them the same way.
    """
    source = docs.select(id_col, text_col)
    id_type = source.schema[0].dataType.simpleString()
    end = end_id.to_bytes(ID_BYTES, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        bins = HarmonicBins(capacity, waste, TaskContext.get().partitionId() * SEQUENCES_PER_PARTITION)
        kind = pa.int64()

        def packed() -> pa.RecordBatch:
            ids, starts, parts, tokens, sequences, offsets = zip(*bins.rows)
            bins.rows = []
            columns = {
                id_col: pa.array(ids, kind), "start": pa.array(starts, pa.int64()),
                "length": pa.array([len(part) // ID_BYTES for part in parts], pa.int64()),
                "ids": pa.array(parts, pa.binary()), "doc_tokens": pa.array(tokens, pa.int64()),
                "sequence_id": pa.array(sequences, pa.int64()), "offset": pa.array(offsets, pa.int64()),
            }
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            kind = batch.schema[0].type
            for document, text in zip(batch[0].to_pylist(), batch[1]):
                bins.add(document, tokenizer.encode(text.as_py()) + end)
                if len(bins.rows) >= 10_000:
                    yield packed()
        bins.finish()
        if bins.rows:
            yield packed()

    return source.mapInArrow(
        pack,
        f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
