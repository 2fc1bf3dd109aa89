"""Packs token sequences of documents into fixed-length training sequences.

Bounded-space online best fit: each task keeps a fixed number of open
sequences, puts every piece into the one it fills best, and closes the fullest
when too many are open. Pieces are emitted as they are placed, so a task holds
a few integers per open sequence, however large its share of the corpus is.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_io import slices, utf8
from orderlens.llm.tokens import text_encoder

# A task leaves its last sequences part-filled, so it should have far more text than fits in those.
LEAST_SEQUENCES = 1000
BYTES_PER_TOKEN = 4

SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class OpenSequences:
    """Open sequences keyed by free space; bit ``f`` of ``bits`` says that one
    with ``f`` free places exists."""

    def __init__(self, capacity: int, max_open: int, first_id: int = 0):
        self.capacity = capacity
        self.max_open = max_open
        self.next_id = first_id
        self.bits = 0
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.n_open = 0

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        sequence = bins.pop()
        if not bins:
            self.bits ^= 1 << free
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``length`` tokens."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.by_free[left].append(sequence)
            self.bits |= 1 << left
            self.n_open += 1
            if self.n_open > self.max_open:
                self._take((self.bits & -self.bits).bit_length() - 1)
        return sequence, self.capacity - free


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int = 0,
    capacity: int = 2048,
    max_open: int = 1024,
) -> DataFrame:
    """One row per piece: where it starts in its document, its length and
    checksum, and the sequence and offset it was placed at.

    Each document is its token ids and ``end_id``; only documents longer than
    ``capacity`` are cut. ``docs`` needs doc_id and text; other columns are
    ignored. A null or empty text is its end token alone. Repeated rows are
    packed as often as they occur. Small partitions are read together, since
    each task leaves a sequence or so part-filled.
    """
    end = end_id.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        open_sequences = OpenSequences(capacity, max_open, TaskContext.get().partitionId() << 40)
        for batch in slices(batches):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                ids = encoder.packed_ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), *open_sequences.place(len(part) // 4)))
            kinds = [pa.int64(), pa.int32()] + [pa.int64()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)],
                names=[field.split()[0] for field in SCHEMA.split(", ")],
            )

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(1, size // (LEAST_SEQUENCES * BYTES_PER_TOKEN * capacity))
    return docs.select("doc_id", "text").coalesce(tasks).mapInArrow(pack, SCHEMA)
