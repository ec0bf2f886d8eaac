"""Work tables and word hashing that several operators share."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigflow.session import checkpoint_root

# A lookup table of at most this many bytes may be copied to every executor.
BROADCAST_BYTES = 64 << 20

# Odd multiplier of the rolling word hash, and the two constants that mix its bits.
_STEP = 0x9E3779B97F4A7C17
_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
# Texts are hashed in runs of this size; the arrays for one take some sixty times as much memory.
_CHUNK_BYTES = 1 << 18


def work_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; without one, a temporary folder in local mode only."""
    if not checkpoint_root(spark):
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sigflow-work-"))
    return checkpoint_root(spark).rstrip("/")


def saved(df: DataFrame, name: str) -> DataFrame:
    """`df`, written once to the shared work folder and read back.

    Later steps read the rows instead of computing them again, a lost executor
    takes nothing with it, and Spark knows the table's true size when it picks
    a join.  The folder holds scratch tables; clear it when no job runs.
    """
    path = f"{work_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, row_bytes: int) -> DataFrame:
    """A saved table, marked for broadcast if its rows, of `row_bytes` each at most, fit the bound.

    Beyond the bound it is returned as it is: Spark then shuffles both sides and
    splits the partitions of hot keys.
    """
    return F.broadcast(table) if table.count() * row_bytes <= BROADCAST_BYTES else table


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with their bits spread, so that sums and remainders of them are as good as random."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


@functools.lru_cache(maxsize=2)
def _powers(step: int, size: int) -> np.ndarray:
    out = np.full(size, step, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_BYTES = np.arange(256, dtype=np.uint8)
_IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_CODES = mixed((_BYTES.astype(np.uint64) + np.uint64(1)) * np.uint64(_STEP))


def hashed_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of the texts, in order, and the index of the text it stands in.

    Words are runs of anything but space, tab and line breaks, compared with A-Z
    lower-cased.  The bytes of all texts are hashed in a few array operations: a
    word's hash is the difference of two running sums, scaled to its start.
    """
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = _LOWER[np.frombuffer(b" ".join(raw) + b" ", np.uint8)]
    inside = np.zeros(len(data) + 1, np.int8)
    inside[1:] = ~_IS_SPACE[data]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    room = max(2 * _CHUNK_BYTES, 1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers(_STEP, room)[:len(data)], out=sums[1:])
    back = _powers(pow(_STEP, -1, 1 << 64), room)
    hashes = mixed((sums[ends] - sums[starts]) * back[starts])
    text_ends = np.cumsum([len(r) + 1 for r in raw])
    return hashes, np.searchsorted(text_ends, starts, side="right")


def in_chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str | None]]]:
    """The texts in runs of about a quarter of a megabyte, each with the index of its first; a longer text is a run of its own."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= _CHUNK_BYTES:
            yield first, texts[first:i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]
