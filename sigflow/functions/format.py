"""Rendering records as text lines and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def format_delimited(*cols: Column | str, sep: str = ",", null_as: str = "") -> Column:
    """Join fields with a separator and no quoting.

    Each field is coalesced first: `concat_ws` alone would skip a null and shift
    the later fields left.
    """
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(null_as)) for c in cols])


def format_row(*cols: Column | str) -> Column:
    """Render fields as `[a,b,c]`, the way a JVM row prints; nulls print as `null`."""
    inner = F.concat_ws(",", *[F.coalesce(_col(c).cast("string"), F.lit("null")) for c in cols])
    return F.concat(F.lit("["), inner, F.lit("]"))


def format_label(*parts: Column | str) -> Column:
    """Concatenate parts: a Python `str` is literal text, a Column is a value; null if any value is null."""
    return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])
