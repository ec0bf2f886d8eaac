"""Packing of instruction examples into sequences with several limits at once, by the dot-product heuristic."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigflow.llm.tokens import encoder, read_ranks

END_OF_EXAMPLE = (1).to_bytes(4, "little")
_ROWS, _BYTES = 4096, 8 << 20


class Pool:
    """Examples that wait for a place, in a fixed number of slots, each with its tokens and those that bear loss."""

    def __init__(self, slots: int, capacity: int, most_examples: int, most_loss: int):
        self.limits = np.array([capacity, most_examples, most_loss])
        self.examples: list[tuple | None] = [None] * slots
        self.empty, self.bytes = list(range(slots)), 0
        self.total, self.silent, self.done = np.zeros((3, slots), np.int64)

    def put(self, doc_id: int | None, ids: bytes, silent: int) -> None:
        """Take an example in whose first `silent` tokens bear no loss."""
        slot = self.empty.pop()
        self.examples[slot], self.bytes = (doc_id, ids), self.bytes + len(ids)
        self.total[slot], self.silent[slot], self.done[slot] = len(ids) // 4, silent, 0

    def _longest_piece(self, slot: int, free: np.ndarray) -> int:
        """How many of the example's next tokens the free tokens and loss tokens allow."""
        before_loss = max(0, self.silent[slot] - self.done[slot])
        return int(min(self.total[slot] - self.done[slot], free[0], before_loss + free[2]))

    def fill(self) -> list[tuple[int, int, int]]:
        """One sequence, as `(slot, start, length)` of its pieces.

        Of the examples that fit whole, the one goes in next whose needs, as
        shares of the limits, have the largest dot product with what is free.
        When none fits, or only one more may come, the example with most tokens
        left is cut to fill the rest.  A sequence that still isn't full ends at a
        power of two, and what is beyond returns to the pool.
        """
        free, pieces = self.limits.copy(), []
        while free[0] and free[1]:
            left = self.total - self.done
            loss = np.minimum(left, self.total - self.silent)
            fits = (left > 0) & (left <= free[0]) & (loss <= free[2])
            if free[1] == 1:
                fits &= left == free[0]
            if fits.any():
                needs = left * (free[0] / self.limits[0] ** 2) + loss * (free[2] / self.limits[2] ** 2) + free[1] / self.limits[1] ** 2
                slot = int(np.argmax(np.where(fits, needs, -1.0)))
                length = int(left[slot])
            else:
                slot = int(np.argmax(left))
                if self._longest_piece(slot, free) == 0:
                    slot = int(np.argmax(np.where(left > 0, self.silent - self.done, 0)))  # one with tokens that bear no loss
                length = self._longest_piece(slot, free)
                if length == 0:
                    break
            start = int(self.done[slot])
            pieces.append((slot, start, length))
            self.done[slot] += length
            free -= (length, 1, max(0, start + length - max(start, int(self.silent[slot]))))
        used = int(self.limits[0] - free[0])
        beyond = used - (1 << used.bit_length() - 1) if free[0] and used else 0
        while beyond:
            slot, start, length = pieces.pop()
            back = min(beyond, length)
            self.done[slot] -= back
            beyond -= back
            if back < length:
                pieces.append((slot, start, length - back))
        return pieces

    def take(self, slot: int, start: int, length: int) -> tuple:
        """`doc_id, ids, tokens` of a piece."""
        doc_id, ids = self.examples[slot]
        return doc_id, ids[4 * start:4 * (start + length)], int(self.total[slot])

    def clear(self, slots: set[int]) -> None:
        """Free those slots whose examples are placed whole."""
        for slot in slots:
            if self.examples[slot] and self.done[slot] == self.total[slot]:
                self.bytes -= len(self.examples[slot][1])
                self.examples[slot] = None
                self.total[slot] = self.silent[slot] = self.done[slot] = 0
                self.empty.append(slot)


def pack_examples(examples: DataFrame, capacity: int = 2048, most_examples: int = 64, most_loss: int | None = None,
                  slots: int = 1024, tokenizer_dir: str | None = None) -> DataFrame:
    """Every example's tokens, cut where needed, and their places in sequences of at most `capacity` tokens.

    An example is the ids of its `prompt`, if there is such a column, of its
    `text`, and one end id (1).  The prompt's tokens bear no loss.  A sequence
    holds pieces of `most_examples` examples at most, and at most `most_loss`
    tokens that bear loss (by default as many as it has places).  Each is full or
    has a power of two as its length, so none needs padding if a batch is padded
    to such lengths.  Nulls count as empty texts, so every row has a token at least.

    Returns a row for each piece: `doc_id, start, length, loss_tokens, ids` (four
    bytes an id, least byte first), `doc_tokens` of the whole example,
    `sequence_id, offset`.  Repeated rows are packed as often as they come, a null
    doc_id stays null, and other columns are left out.

    Each input partition fills its own sequences, with up to `slots` examples in
    mind at a time (fewer if they are long), and a lost task packs its partition
    again in the same way.
    """
    ranks = read_ranks(tokenizer_dir)
    schema = "doc_id long, start long, length long, loss_tokens long, ids binary, doc_tokens long, sequence_id long, offset long"
    names = [field.split()[0] for field in schema.split(", ")]
    types = [pa.binary() if name == "ids" else pa.int64() for name in names]

    def sequences(batches: Iterator[pa.RecordBatch], pool: Pool) -> Iterator[list[tuple[int, int, int]]]:
        encode = encoder(ranks).encode
        for given in batches:
            for doc_id, prompt, text in zip(*given.columns):
                asked = encode(prompt.as_py())
                pool.put(doc_id.as_py(), asked + encode(text.as_py()) + END_OF_EXAMPLE, len(asked) // 4)
                while not pool.empty or pool.bytes > _BYTES:
                    yield pool.fill()
        while pieces := pool.fill():
            yield pieces

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pool = Pool(slots, capacity, most_examples, most_loss or capacity)
        rows, size, number = [], 0, TaskContext.get().partitionId() << 40
        batch = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for pieces in sequences(batches, pool):
            offset = 0
            for slot, start, length in pieces:
                doc_id, ids, tokens = pool.take(slot, start, length)
                loss = max(0, start + length - max(start, int(pool.silent[slot])))
                rows.append((doc_id, start, length, loss, ids, tokens, number, offset))
                offset, size = offset + length, size + len(ids)
            pool.clear({slot for slot, _, _ in pieces})
            number += 1
            if len(rows) >= _ROWS or size >= _BYTES:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    prompt = F.col("prompt") if "prompt" in examples.columns else F.lit(None).cast("string")
    return examples.select("doc_id", prompt.alias("prompt"), "text").mapInArrow(pack, schema)
