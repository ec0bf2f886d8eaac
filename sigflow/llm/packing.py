"""Best-fit packing of tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sigflow.llm.tokens import END_OF_TEXT, encoder, read_ranks

_ROWS, _BYTES = 4096, 8 << 20


class OpenBins:
    """A bounded number of partly filled sequences, found by their free space.

    Bit f of `free` is set while a sequence with f free places is open, so the
    tightest one that holds a piece is the lowest bit from the piece's length
    up.  When too many are open, the fullest closes.
    """

    def __init__(self, capacity: int, most: int, first_id: int):
        self.capacity, self.most, self.next_id = capacity, most, first_id
        self.free, self.open, self.by_free = 0, 0, defaultdict(list)

    def _take(self, free: int) -> int:
        bins = self.by_free[free]
        number = bins.pop()
        if not bins:
            self.free ^= 1 << free
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of this length, and the piece's offset in it."""
        fitting = self.free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self._take(free)
        else:
            free, number = self.capacity, self.next_id
            self.next_id += 1
        left = free - length
        if left:
            self.by_free[left].append(number)
            self.free |= 1 << left
            self.open += 1
            if self.open > self.most:
                self._take((self.free & -self.free).bit_length() - 1)
        return number, self.capacity - free


def pack_documents(docs: DataFrame, capacity: int = 2048, open_bins: int = 4096,
                   tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's tokens, cut where needed, and their places in sequences of at most `capacity` tokens.

    A document is its text's ids and one end-of-text id (0); a null or empty
    text is that id alone.  Only documents longer than a sequence are cut, into
    full pieces after a first one that may be shorter.  Returns a row for each
    piece: `doc_id, piece, start, length, ids` (four bytes an id, least byte
    first), `sequence_id, offset`.  Repeated rows are packed as often as they
    come, a null doc_id stays null, and other columns are left out.

    Each input partition fills its own sequences in one pass, so no text is
    shuffled, and a lost task packs its partition again in the same way.  It
    ends with at most a few sequences that are not full.
    """
    ranks = read_ranks(tokenizer_dir)
    schema = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, rows, size = encoder(ranks).encode, [], 0
        bins = OpenBins(capacity, open_bins, TaskContext.get().partitionId() << 40)
        for given in batches:
            for doc_id, text in zip(given.column(0).to_pylist(), given.column(1)):
                ids = encode(text.as_py()) + END_OF_TEXT
                total, start, piece = len(ids) // 4, 0, 0
                while start < total:
                    length = (total - start) % capacity or capacity
                    number, offset = bins.place(length)
                    rows.append((doc_id, piece, start, length, ids[4 * start:4 * (start + length)], number, offset))
                    start, piece, size = start + length, piece + 1, size + 4 * length
                    if len(rows) >= _ROWS or size >= _BYTES:
                        yield batch(rows)
                        rows, size = [], 0
        if rows:
            yield batch(rows)

    return docs.select("doc_id", "text").mapInArrow(pack, schema)
