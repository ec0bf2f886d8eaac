"""Array column expressions built from Spark's higher-order functions (no Python per element)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def length_or_zero(a: Column | str) -> Column:
    """Number of elements; 0 for a null array whatever the session's null-size setting."""
    a = _col(a)
    return F.when(a.isNull(), F.lit(0)).otherwise(F.size(a))


def index_range(n: Column | str, step: int = 1) -> Column:
    """0, step, 2*step ... below n; empty when n <= 0 (unlike `sequence(0, -1)`)."""
    n = _col(n)
    return F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(step))).otherwise(F.array().cast("array<int>"))


def double_all(a: Column | str) -> Column:
    return F.transform(_col(a), lambda x: x * 2)


def double_evens(a: Column | str) -> Column:
    return F.transform(F.filter(_col(a), lambda x: x % 2 == 0), lambda x: x * 2)


def keep_first_negative(a: Column | str) -> Column:
    """Everything up to and including the first negative element, then only elements above zero."""
    a = _col(a)
    first = F.array_position(F.transform(a, lambda x: F.coalesce(x < 0, F.lit(False))), True)
    return F.when(first == 0, a).otherwise(F.filter(a, lambda x, i: (i < first) | (x > 0)))


def non_null_sum(a: Column | str) -> Column:
    """64-bit sum of the non-null elements; null when there are none."""
    a = _col(a)
    present = F.filter(a, lambda x: x.isNotNull())
    return F.when(F.size(present) > 0,
                  F.aggregate(present, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint")))


def sort_nulls_last(a: Column | str, ascending: bool = True) -> Column:
    """Sorted elements with nulls last in either direction; length kept."""
    a = _col(a)
    return F.array_sort(a) if ascending else F.sort_array(a, asc=False)


def join_elements(a: Column | str, sep: str, prefix: str = "", suffix: str = "") -> Column:
    """Non-null elements as text joined by `sep`, inside `prefix` and `suffix`."""
    joined = F.array_join(F.transform(_col(a), lambda x: x.cast("string")), sep)
    return F.concat(F.lit(prefix), joined, F.lit(suffix)) if (prefix or suffix) else joined


def zero_grid(rows: Column | str, cols: Column | str) -> Column:
    """A rows x cols array of arrays filled with 0."""
    return F.transform(index_range(rows), lambda _: F.transform(index_range(cols), lambda _c: F.lit(0)))


def set_cell(grid: Column, r: int, c: int, value: int) -> Column:
    """The grid with cell (r, c) set to `value` when that cell exists."""
    return F.transform(grid, lambda row, i: F.transform(
        row, lambda x, j: F.when((i == r) & (j == c), F.lit(value)).otherwise(x)))


def triangle(rows: Column | str) -> Column:
    """A ragged array: row r holds r + 1 zeros."""
    return F.transform(index_range(rows), lambda r: F.array_repeat(F.lit(0), r + 1))
