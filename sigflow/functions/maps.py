"""Map column expressions: lookups, upserts, ordered entries and inversion, all per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def has_key(m: Column | str, key: Column) -> Column:
    """Exact, case-sensitive membership; false for a null map or key."""
    return F.coalesce(F.map_contains_key(_col(m), key), F.lit(False))


def lookup(m: Column | str, key: Column) -> Column:
    """The value under key, or null when absent."""
    return F.try_element_at(_col(m), key)


def lookup_strict(m: Column | str, key: Column) -> Column:
    """The value under key (even a null value); the query fails when the key is absent."""
    missing = F.raise_error(F.concat(F.lit("key not found: "), F.coalesce(key.cast("string"), F.lit("null"))))
    return F.when(has_key(m, key), lookup(m, key)).otherwise(missing)


def lookup_or(m: Column | str, key: Column, default) -> Column:
    """The value under key (even a null value), or `default` when the key is absent."""
    return F.when(has_key(m, key), lookup(m, key)).otherwise(F.lit(default))


def remove_then_upsert(m: Column | str, removals: Column | str, updates: Column | str) -> Column:
    """Drop the listed keys, then add or replace every entry of `updates` (new values win).

    Keys about to be upserted are filtered out first, so `map_concat` never
    sees a duplicate key and needs no session-wide dedup policy.
    """
    empty = F.create_map().cast("map<string,int>")
    base = F.coalesce(_col(m), empty)
    upd = F.coalesce(_col(updates), empty)
    drop = F.coalesce(_col(removals), F.array().cast("array<string>"))
    kept = F.map_filter(base, lambda k, v: ~F.coalesce(F.array_contains(drop, k), F.lit(False))
                        & ~F.map_contains_key(upd, k))
    return F.map_concat(kept, upd)


def sorted_entries(m: Column | str) -> Column:
    """Entries as an array of (key, value) structs in key order (code points)."""
    return F.array_sort(F.map_entries(_col(m)))


def invert(m: Column | str) -> Column:
    """Entries (score, name) of value -> key; equal values keep the greatest key; null values skipped.

    Sorting the swapped entries puts each value's greatest key last in its run,
    so one pass keeps exactly that entry.
    """
    swapped = F.array_sort(F.transform(
        F.filter(F.map_entries(_col(m)), lambda e: e["value"].isNotNull()),
        lambda e: F.struct(e["value"].alias("score"), e["key"].alias("name"))))
    return F.filter(swapped, lambda e, i: (i == F.size(swapped) - 1)
                    | (F.get(swapped, i + 1)["score"] != e["score"]))
