"""Named Parquet tables in a folder, and the schemas of the platform's raw inputs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A message as read from a log: the columns the Kafka source produces (headers aside).
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("file_time", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

WATCH_LIST_SCHEMA = T.StructType([
    T.StructField("product_no", T.StringType()),
    T.StructField("watch_label", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])

OFFSET_STORE_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

STUDENT_SCHEMA = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "signal_log": ENVELOPE_SCHEMA,
    "message_log": ENVELOPE_SCHEMA,
    "text_files": TEXT_LINES_SCHEMA,
    "subscriber_watch": WATCH_LIST_SCHEMA,
    "offset_store": OFFSET_STORE_SCHEMA,
    "student_table": STUDENT_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read `<base_dir>/<name>.parquet`; filters and column choices later push down into the scan."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, source_dir: str, name: str | None = None,
                 schema: T.StructType = ENVELOPE_SCHEMA, max_files_per_trigger: int | None = None,
                 ) -> DataFrame:
    """Stream the Parquet files of a folder; with `name`, only `<name>.parquet` files in it.

    Files added to the folder later are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(schema)
    if name is not None:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)
