"""Small DataFrame helpers shared by the parsers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, keep: list[str], name: str, expr: Column) -> DataFrame:
    """The kept columns plus `expr` as column `name`, evaluated once per row.

    Exploding a one-element array yields exactly one row per input row, and it
    keeps the optimizer from copying an expensive expression (a split, a JSON
    parse) into every later filter and projection that uses it.
    """
    return df.select(*keep, F.explode(F.array(expr)).alias(name))
