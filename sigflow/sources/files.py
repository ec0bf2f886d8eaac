"""Text, JSON-lines and directory readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str, with_file_name: bool = False) -> DataFrame:
    """One row per line (`value`), ended by '\\n' alone, so carriage returns stay; large files split across tasks."""
    df = spark.read.text(path, lineSep="\n")
    return df.withColumn("file_name", F.col("_metadata.file_path")) if with_file_name else df


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines; give a schema in production, inference reads the data twice."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def stream_directory_lines(spark: SparkSession, directory: str, charset: str = "UTF-8",
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the lines of files dropped into a directory, each file read once.

    Files are split into lines on '\\n'; the bytes of each line are then decoded
    in `charset`, which must encode '\\n' as one byte (ASCII-compatible).  Charsets
    outside Spark's standard set (GBK, for one) also need
    `spark.sql.legacy.javaCharsets=true`.  Output columns: `file_name`,
    `file_time` (modification time) and `value`.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(directory)
    value = F.col("value") if charset.upper().replace("-", "") == "UTF8" else \
        F.decode(F.col("value").cast("binary"), charset)
    return lines.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_modification_time").alias("file_time"),
                        value.alias("value"))


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket; for demos only, as the source cannot replay after a failure."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
