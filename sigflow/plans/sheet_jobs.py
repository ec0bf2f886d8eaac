"""Jobs over number sheets: array and map reshaping, one row-local plan each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sigflow.operators import sheets
from sigflow.sources.tables import read_table


ARRAY_POSITIONS_SQL = """
SELECT sheet_id, CAST(i - 1 AS INTEGER) AS pos, CAST(len(nums) - i AS INTEGER) AS rev_pos, nums[i] AS value
FROM number_sheets, range(1, len(nums) + 1) t(i) WHERE nums IS NOT NULL
"""

ARRAY_FILTER_MAP_SQL = """
SELECT sheet_id, list_transform(nums, lambda x: x * 2) AS doubled,
       list_transform(list_filter(nums, lambda x: x % 2 = 0), lambda x: x * 2) AS evens_doubled
FROM number_sheets
"""

ARRAY_KEEP_FIRST_NEGATIVE_SQL = """
SELECT sheet_id,
       CASE WHEN p IS NULL THEN nums ELSE list_filter(nums, lambda x, i: i <= p OR x > 0) END AS kept
FROM (SELECT sheet_id, nums, list_position(list_transform(nums, lambda x: coalesce(x < 0, false)), true) AS p
      FROM number_sheets)
"""

MAP_LOOKUP_SQL = """
SELECT sheet_id, CAST(i - 1 AS INTEGER) AS pos, removals[i] AS name,
       coalesce(map_contains(scores, removals[i]), false) AS present, scores[removals[i]] AS score,
       CASE WHEN coalesce(map_contains(scores, removals[i]), false) THEN scores[removals[i]] ELSE 0 END
         AS score_or_zero
FROM number_sheets, range(1, len(removals) + 1) t(i) WHERE removals IS NOT NULL
"""

MAP_LOOKUP_STRICT_SQL = """
WITH asked AS (SELECT sheet_id, scores, updates, unnest(map_keys(scores)) AS name FROM number_sheets)
SELECT sheet_id, name, CASE WHEN coalesce(map_contains(updates, name), false) THEN updates[name] ELSE scores[name] END AS score FROM asked
"""

ARRAY_STATS_SQL = """
SELECT sheet_id, CAST(list_sum(nums) AS BIGINT) AS total, list_max(nums) AS max_value, list_min(nums) AS min_value,
       list_max(words) AS max_word
FROM number_sheets
"""

ARRAY_SORTED_SQL = """
SELECT sheet_id, list_sort(nums, 'ASC', 'NULLS LAST') AS ascending, list_sort(nums, 'DESC', 'NULLS LAST') AS descending
FROM number_sheets
"""

ARRAY_TO_STRING_SQL = """
SELECT sheet_id,
       CASE WHEN nums IS NOT NULL THEN coalesce(list_aggr(list_transform(list_filter(nums, lambda x: x IS NOT NULL),
                                                 lambda x: CAST(x AS VARCHAR)), 'string_agg', ' and '), '') END AS joined,
       CASE WHEN nums IS NOT NULL THEN '{' || coalesce(list_aggr(list_transform(list_filter(nums, lambda x: x IS NOT NULL),
                                                 lambda x: CAST(x AS VARCHAR)), 'string_agg', ','), '') || '}' END AS braced
FROM number_sheets
"""

NESTED_GRID_SQL = """
SELECT sheet_id, 'grid' AS kind, CAST(r AS INTEGER) AS r, CAST(c AS INTEGER) AS c,
       CASE WHEN r = 1 AND c = 2 THEN 42 ELSE 0 END AS value
FROM number_sheets, range(grid_rows) tr(r), range(grid_cols) tc(c)
UNION ALL
SELECT sheet_id, 'triangle', CAST(r AS INTEGER), CAST(c AS INTEGER), 0
FROM number_sheets, range(grid_rows) tr(r), range(r + 1) tc(c)
"""

MAP_UPDATE_SQL = """
SELECT sheet_id, map_from_entries(list_concat(
         list_filter(map_entries(coalesce(scores, CAST(MAP {} AS MAP(VARCHAR, INTEGER)))),
                     lambda e: NOT coalesce(list_contains(removals, e.key), false)
                               AND NOT coalesce(map_contains(updates, e.key), false)),
         map_entries(coalesce(updates, CAST(MAP {} AS MAP(VARCHAR, INTEGER)))))) AS result
FROM number_sheets
"""

MAP_SORTED_ENTRIES_SQL = """
SELECT sheet_id, CAST(i - 1 AS INTEGER) AS pos, e[i].key AS name, e[i].value AS score
FROM (SELECT sheet_id, list_sort(map_entries(scores)) AS e FROM number_sheets WHERE scores IS NOT NULL),
     range(1, len(e) + 1) t(i)
"""

MAP_INVERT_SQL = """
SELECT sheet_id, e.value AS score, max(e.key) AS name
FROM (SELECT sheet_id, unnest(map_entries(scores)) AS e FROM number_sheets)
WHERE e.value IS NOT NULL GROUP BY ALL
"""


def _sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "number_sheets")


def array_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every element of each number array with its index from the start and from the end."""
    return sheets.array_positions(_sheets(spark, tables_dir))


def array_filter_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each number array doubled, and its even elements doubled."""
    return sheets.array_filter_map(_sheets(spark, tables_dir))


def array_keep_first_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each number array kept through its first negative, then only elements above zero."""
    return sheets.array_keep_first_negative(_sheets(spark, tables_dir))


def array_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum, greatest and least number and greatest word of each sheet."""
    return sheets.array_stats(_sheets(spark, tables_dir))


def array_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each number array sorted up and down, nulls last."""
    return sheets.array_sorted(_sheets(spark, tables_dir))


def array_to_string(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each number array as text joined by " and ", and in braces."""
    return sheets.array_to_string(_sheets(spark, tables_dir))


def nested_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of a zero grid with cell (1, 2) set to 42, and of a ragged triangle, per sheet."""
    return sheets.nested_grid(_sheets(spark, tables_dir))


def map_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed names probed in each score map: membership, value, value or zero."""
    return sheets.map_lookup(_sheets(spark, tables_dir))


def map_lookup_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every scored name's points after the sheet's updates; a missing name is an error."""
    return sheets.map_lookup_strict(_sheets(spark, tables_dir))


def map_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each score map without the listed names, then with the updates applied."""
    return sheets.map_update(_sheets(spark, tables_dir))


def map_sorted_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of each score map in key order."""
    return sheets.map_sorted_entries(_sheets(spark, tables_dir))


def map_invert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each score map inverted: per score, the greatest name holding it."""
    return sheets.map_invert(_sheets(spark, tables_dir))
