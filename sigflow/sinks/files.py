"""File and catalog writers with the write policy each export needs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write one string column as UTF-8 text lines; by default fail if the folder exists."""
    cols = [column, *(partition_by or [])]
    writer = df.select(*cols).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists", max_records_per_file: int | None = None) -> None:
    """Write Parquet; by default fail if the folder exists.

    With partition columns and `mode="overwrite"` (the caller's choice), only
    the partitions present in `df` are replaced, so a rerun over the same
    input leaves the same rows.  `max_records_per_file` splits each task's
    output per partition into files of bounded size.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One JSON object per line; null fields are left out of the object."""
    df.write.mode(mode).option("ignoreNullFields", "true").json(path)


def save_table(df: DataFrame, name: str, mode: str = "errorifexists") -> None:
    """Save as a named catalog table; `mode="overwrite"` replaces an earlier one."""
    df.write.mode(mode).saveAsTable(name)


def write_quarantine(df: DataFrame, path: str) -> None:
    """Append rejected records (with their reason) to a Parquet folder."""
    df.write.mode("append").parquet(path)
