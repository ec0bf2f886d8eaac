"""Per-sheet array and map reports.  Every one is a row-local projection or generator: no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sigflow.functions import arrays as A
from sigflow.functions import maps as M


def array_positions(sheets: DataFrame) -> DataFrame:
    """Each element of `nums` with its index from the start and from the end."""
    return (sheets.select("sheet_id", "nums", F.posexplode("nums").alias("pos", "value"))
            .select("sheet_id", F.col("pos").cast("int").alias("pos"),
                    (F.size("nums") - 1 - F.col("pos")).cast("int").alias("rev_pos"), "value"))


def array_filter_map(sheets: DataFrame) -> DataFrame:
    return sheets.select("sheet_id", A.double_all("nums").alias("doubled"),
                         A.double_evens("nums").alias("evens_doubled"))


def array_keep_first_negative(sheets: DataFrame) -> DataFrame:
    return sheets.select("sheet_id", A.keep_first_negative("nums").alias("kept"))


def array_stats(sheets: DataFrame) -> DataFrame:
    return sheets.select("sheet_id", A.non_null_sum("nums").alias("total"),
                         F.array_max("nums").alias("max_value"), F.array_min("nums").alias("min_value"),
                         F.array_max("words").alias("max_word"))


def array_sorted(sheets: DataFrame) -> DataFrame:
    return sheets.select("sheet_id", A.sort_nulls_last("nums").alias("ascending"),
                         A.sort_nulls_last("nums", ascending=False).alias("descending"))


def array_to_string(sheets: DataFrame) -> DataFrame:
    return sheets.select("sheet_id", A.join_elements("nums", " and ").alias("joined"),
                         A.join_elements("nums", ",", "{", "}").alias("braced"))


def nested_grid(sheets: DataFrame, r: int = 1, c: int = 2, value: int = 42) -> DataFrame:
    """Cells of a zero grid with one cell set, and of a ragged triangle, as (kind, r, c, value) rows."""
    grid = A.set_cell(A.zero_grid("grid_rows", "grid_cols"), r, c, value)
    kinds = F.array(F.struct(F.lit("grid").alias("kind"), grid.alias("cells")),
                    F.struct(F.lit("triangle").alias("kind"), A.triangle("grid_rows").alias("cells")))
    return (sheets.select("sheet_id", F.explode(kinds).alias("_k"))
            .select("sheet_id", "_k.kind", F.posexplode("_k.cells").alias("r", "_row"))
            .select("sheet_id", "kind", "r", F.posexplode("_row").alias("c", "value"))
            .select("sheet_id", "kind", F.col("r").cast("int"), F.col("c").cast("int"), "value"))


def map_lookup(sheets: DataFrame) -> DataFrame:
    """Each name of `removals` probed in `scores`: membership, value, value or 0."""
    name = F.col("name")
    return (sheets.select("sheet_id", "scores", F.posexplode("removals").alias("pos", "name"))
            .select("sheet_id", F.col("pos").cast("int").alias("pos"), "name",
                    M.has_key("scores", name).alias("present"), M.lookup("scores", name).alias("score"),
                    M.lookup_or("scores", name, 0).alias("score_or_zero")))


def map_lookup_strict(sheets: DataFrame, names: str | Column | None = None) -> DataFrame:
    """Each of `names` (by default those of `scores`) looked up in the scores with the sheet's updates applied.

    A null map is an empty one.  The query fails and names the first name that is not there.
    """
    asked = F.map_keys("scores") if names is None else names
    return (sheets.select("sheet_id", M.remove_then_upsert("scores", F.array().cast("array<string>"), "updates").alias("points"), F.explode(asked).alias("name"))
            .select("sheet_id", "name", M.lookup_strict("points", F.col("name")).alias("score")))


def map_update(sheets: DataFrame) -> DataFrame:
    return sheets.select("sheet_id", M.remove_then_upsert("scores", "removals", "updates").alias("result"))


def map_sorted_entries(sheets: DataFrame) -> DataFrame:
    return (sheets.select("sheet_id", F.posexplode(M.sorted_entries("scores")).alias("pos", "_e"))
            .select("sheet_id", F.col("pos").cast("int").alias("pos"),
                    F.col("_e.key").alias("name"), F.col("_e.value").alias("score")))


def map_invert(sheets: DataFrame) -> DataFrame:
    return (sheets.select("sheet_id", F.explode(M.invert("scores")).alias("_e"))
            .select("sheet_id", "_e.score", "_e.name"))
