"""Running SQL over named relations, batch or streaming."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The people filter as a SQL statement over a view of parsed people.
PEOPLE_FILTER_STATEMENT = """
SELECT name, phone, age FROM people WHERE phone LIKE '%183111%' AND age BETWEEN 20 AND 30
"""


def sql_over_views(spark: SparkSession, views: dict[str, DataFrame], statement: str) -> DataFrame:
    """Register each frame as a temporary view under its name and run the statement over them.

    Views may be streaming frames: a stateless statement over a streaming
    view gives a streaming result, and Catalyst plans it like any other
    query (a `LIKE '%x%'` becomes a substring test, filters push down).
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)
