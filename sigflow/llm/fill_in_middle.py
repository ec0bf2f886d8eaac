"""Documents turned into fill-in-the-middle examples, and back.

A text is cut into prefix, middle and suffix, and the parts change places.  For
all texts of a batch at once, an array holds at the start of each part by how
much the shift of its bytes differs from that of the part before; its running
sum is the shift of every byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = (np.frombuffer(mark, np.uint8) for mark in (b"<P>", b"<S>", b"<M>"))
PLAIN, PSM, SPM = FORMS = ("plain", "psm", "spm")
_RUN_BYTES, _WINDOW = 4 << 20, 1 << 20


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins, with the end of the last; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Rows from and to, in runs of a few megabytes; a longer text is a run of its own."""
    ends, first = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)), 0
    while first < len(texts):
        end = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + _RUN_BYTES, side="right")))
        yield first, end
        first = end


def _moves(starts: np.ndarray, shifts: np.ndarray, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """Where each of `size` bytes goes, window by window; the part that begins at `starts[i]` moves by `shifts[i]`."""
    changes = np.diff(shifts, prepend=0)
    for at in range(0, size, _WINDOW):
        end = min(at + _WINDOW, size)
        first, last = np.searchsorted(starts, (at, end))
        difference = np.zeros(end - at, np.int64)
        difference[0] = shifts[first - 1] if first else 0
        np.add.at(difference, starts[first:last] - at, changes[first:last])
        yield slice(at, end), np.arange(at, end) + np.cumsum(difference)


def _marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a text has one of the three marks, and the number of that text."""
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")) & np.isin(data[1:-1], (PREFIX[1], SUFFIX[1], MIDDLE[1])))
    owner = np.searchsorted(bounds, at, side="right") - 1
    inside = at + 3 <= bounds[owner + 1]
    return at[inside], owner[inside]


def _layout(start: np.ndarray, prefix: np.ndarray, middle: np.ndarray, suffix: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For outputs that begin at `start`, the places of their prefix, middle and suffix, and of the marks before these."""
    marked, spm = form > 0, form == 2
    places = np.stack([start + np.where(spm, suffix + 6, 3 * marked),
                       start + prefix + np.where(marked, suffix + 9, 0),
                       start + np.where(spm, 3, prefix + np.where(marked, 6, middle))], axis=1)
    return places, places[marked] - 3


def arrange(texts: pa.Array, draws: np.ndarray, rate: int, spm_rate: int) -> tuple[pa.Array, ...]:
    """Lines, form, code points of prefix and middle, and the output of each text; `draws` has four numbers a text."""
    data, bounds = _bytes(texts)
    start, end = bounds[:-1], bounds[1:]
    breaks = np.flatnonzero(data == ord("\n"))
    first = np.searchsorted(breaks, start)
    whole = np.searchsorted(breaks, end) - first
    open_end = np.where(end > start, data[end - 1] != ord("\n"), False) if len(data) else np.zeros(len(start), bool)
    lines = whole + open_end
    line_end = np.append(breaks + 1, 0)

    def cut(after: np.ndarray) -> np.ndarray:
        """Where the line ends after which a text is cut."""
        return np.where(after == 0, start, np.where(after > whole, end, line_end[np.minimum(first + after, len(line_end)) - 1]))

    chosen = draws[:, :2] % (lines + 1)[:, None]
    one, two = cut(chosen.min(axis=1)), cut(chosen.max(axis=1))
    form = np.where(draws[:, 3] % 100 < spm_rate, 2, 1)
    form[(start == end) | (draws[:, 2] % 100 >= rate)] = 0
    form[_marks(data, bounds)[1]] = 0

    out_bounds = np.concatenate([[0], np.cumsum(end - start + 9 * (form > 0))])
    places, marks = _layout(out_bounds[:-1], one - start, two - one, end - two, form)
    out = np.empty(out_bounds[-1], np.uint8)
    for mark, at in zip((PREFIX, MIDDLE, SUFFIX), marks.T):
        out[at[:, None] + np.arange(3)] = mark
    parts = np.stack([start, one, two], axis=1)
    for here, there in _moves(parts.ravel(), (places - parts).ravel(), len(data)):
        out[there] = data[here]
    inner = np.flatnonzero(data & 0xC0 == 0x80)  # bytes that continue a character
    chars = lambda a, b: pa.array(b - a - np.searchsorted(inner, b) + np.searchsorted(inner, a), pa.int64(), mask=form == 0)
    return pa.array(lines, pa.int64()), pa.array(FORMS).take(pa.array(form)), chars(start, one), chars(one, two), _texts(out, out_bounds)


def rebuild(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that `arrange` made these outputs of."""
    data, bounds = _bytes(outputs)
    form = np.array([FORMS.index(f) for f in forms.to_pylist()], np.int64)
    marks, owner = _marks(data, bounds)
    # A text that has marks of its own was left plain; the others have three, the last before the middle.
    marks = marks[form[owner] > 0].reshape(-1, 3)
    start, end = bounds[:-1], bounds[1:]
    first, last = end - start, np.zeros(len(form), np.int64)
    first[form > 0] = marks[:, 1] - marks[:, 0] - 3
    last[form > 0] = marks[:, 2] - marks[:, 1] - 3
    prefix, suffix = np.where(form == 2, last, first), np.where(form == 2, first, last)
    middle = end - start - prefix - suffix - 9 * (form > 0)
    places, _ = _layout(start, prefix, middle, suffix, form)
    text_bounds = np.concatenate([[0], np.cumsum(prefix + middle + suffix)])
    parts = text_bounds[:-1, None] + np.stack([np.zeros_like(prefix), prefix, prefix + middle], axis=1)
    text = np.empty(text_bounds[-1], np.uint8)
    for here, there in _moves(parts.ravel(), (places - parts).ravel(), len(text)):
        text[here] = data[there]
    return _texts(text, text_bounds)


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """`doc_id, n, form, prefix_chars, middle_chars, output`: each text cut after two of its `n` lines, its parts in another order.

    `psm` is `<P>`prefix`<S>`suffix`<M>`middle, `spm` is `<S>`suffix`<P>`prefix`<M>`middle;
    of each 100 texts about `rate` take one of them, and `spm_rate` of these the
    second.  Which, and where the cuts lie, follows from `seed` and doc_id alone, so
    that a document is always cut alike.  A text stays `plain` and has no lengths
    of parts if it is empty or holds one of the three marks; a null is an empty
    text.  Rows without a doc_id draw alike.  Other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw_{k}") for k in range(4)]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end in _runs(batch.column(1)):
                run = batch.slice(first, end - first)
                numbers = np.stack([column.to_numpy() for column in run.columns[2:]], axis=1)
                yield pa.RecordBatch.from_arrays([run.column(0), *arrange(run.column(1), numbers, rate, spm_rate)], names)

    return docs.select(F.col("doc_id").cast("long"), "text", *draws).mapInArrow(
        convert, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column | str, form: Column | str) -> Column:
    """The text that an output of `fill_in_middle` was made of."""
    @F.arrow_udf("string")
    def rebuilt(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        runs = [rebuild(outputs.slice(first, end - first), forms.slice(first, end - first)) for first, end in _runs(outputs)]
        return pa.concat_arrays(runs or [pa.array([], pa.string())])

    return rebuilt(output, form)
