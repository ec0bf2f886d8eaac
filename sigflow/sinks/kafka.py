"""Publishing rows as Kafka messages.

The Kafka connector is a separate package (`spark-sql-kafka-0-10`); these
functions shape the frame and set the options, and fail with Spark's own
error when the connector is not on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def producer_options(bootstrap_servers: str, acks: str = "1", **client: str) -> dict[str, str]:
    """Kafka producer settings as data source options (client settings take the `kafka.` prefix)."""
    options = {"kafka.bootstrap.servers": bootstrap_servers, "kafka.acks": str(acks)}
    options.update({k if k.startswith("kafka.") else f"kafka.{k}": str(v) for k, v in client.items()})
    return options


def to_messages(df: DataFrame, topic: str | Column, value: str | Column = "value",
                key: str | Column | None = None) -> DataFrame:
    """Shape rows as (topic, key, value) with binary key and value, as the Kafka sink expects."""
    def as_binary(c):
        c = F.col(c) if isinstance(c, str) else c
        return c.cast("binary")
    topic_col = F.lit(topic) if isinstance(topic, str) else topic
    key_col = F.lit(None).cast("binary") if key is None else as_binary(key)
    return df.select(topic_col.alias("topic"), key_col.alias("key"), as_binary(value).alias("value"))


def write_messages(messages: DataFrame, bootstrap_servers: str, acks: str = "1", **client: str) -> None:
    """Publish a batch of (topic, key, value) rows."""
    messages.write.format("kafka").options(**producer_options(bootstrap_servers, acks, **client)).save()


def stream_messages(messages: DataFrame, bootstrap_servers: str, checkpoint_dir: str, acks: str = "1",
                    trigger: dict | None = None, **client: str) -> StreamingQuery:
    """Publish a stream of (topic, key, value) rows; the checkpoint records what was sent."""
    writer = (messages.writeStream.format("kafka")
              .options(**producer_options(bootstrap_servers, acks, **client))
              .option("checkpointLocation", checkpoint_dir))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
