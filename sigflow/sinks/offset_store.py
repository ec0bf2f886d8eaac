"""A consumer offset store kept as snapshots: `<store>/version=<n>/`.

A commit never rewrites the folder it read from: it adds the next version, and
readers take the highest one with a success marker.  What a failed commit leaves
behind has no marker; it is passed over, and the next commit takes a new number.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

STORE_COLUMNS = ["group_id", "topic", "partition", "next_offset", "committed_at"]


def _versions(spark: SparkSession, store_dir: str, complete: bool) -> list[int]:
    """Version numbers in the store, from a listing of its folders; no file is read."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(store_dir, "version=*", "_SUCCESS" if complete else ""))
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    return [int(re.search(r"/version=(\d+)(/|$)", status.getPath().toString())[1]) for status in found]


def latest_version(spark: SparkSession, store_dir: str) -> int | None:
    """Highest complete version, or None for a store not yet written."""
    return max(_versions(spark, store_dir, complete=True), default=None)


def read_latest(spark: SparkSession, store_dir: str) -> DataFrame:
    """The rows of the highest complete version; older ones are not touched."""
    version = latest_version(spark, store_dir)
    if version is None:
        raise FileNotFoundError(f"no complete version of an offset store in {store_dir}")
    return spark.read.parquet(os.path.join(store_dir, f"version={version}")).select(*STORE_COLUMNS)


def write_snapshot(store: DataFrame, store_dir: str) -> int:
    """Write `store` as a new version and return its number."""
    version = max(_versions(store.sparkSession, store_dir, complete=False), default=-1) + 1
    store.select(*STORE_COLUMNS).write.mode("errorifexists").parquet(os.path.join(store_dir, f"version={version}"))
    return version
