"""Reading database tables over JDBC, in parallel when a numeric column allows it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """A whole table (or a query in parentheses with an alias).

    With a partition column and bounds, Spark issues `num_partitions` range
    queries in parallel instead of one query through one connection.  The
    frame is not cached: a streaming job joined to it sees changes each batch.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
