"""Reading Kafka topics as envelope frames (key, value, topic, partition, offset, timestamp).

Needs the `spark-sql-kafka-0-10` package on the classpath.  Every job in this
library takes the envelope frame, so a Parquet copy of a log serves tests and
backfills with the same code.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

ENVELOPE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def consumer_options(bootstrap_servers: str, topics: list[str] | str, group_id: str | None = None,
                     starting_offsets: str | dict = "latest", fail_on_data_loss: bool = True,
                     max_offsets_per_trigger: int | None = None, **client: str) -> dict[str, str]:
    """Source options for a topic list, from `earliest`, `latest` or explicit per-partition offsets.

    Explicit offsets are {topic: {partition: offset}}; -2 means earliest and
    -1 latest.  A stored offset that the broker no longer retains fails the
    query unless `fail_on_data_loss` is False, in which case reading starts at
    the earliest retained offset.
    """
    topic_list = topics if isinstance(topics, str) else ",".join(topics)
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic_list,
            "failOnDataLoss": str(fail_on_data_loss).lower()}
    opts["startingOffsets"] = starting_offsets if isinstance(starting_offsets, str) else json.dumps(
        {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting_offsets.items()})
    if group_id:
        opts["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    opts.update({k if k.startswith("kafka.") else f"kafka.{k}": str(v) for k, v in client.items()})
    return opts


def offsets_from_store(rows) -> dict[str, dict[int, int]]:
    """{topic: {partition: next_offset}} from offset-store rows (for `starting_offsets`)."""
    out: dict[str, dict[int, int]] = {}
    for r in rows:
        out.setdefault(r["topic"], {})[int(r["partition"])] = int(r["next_offset"])
    return out


def read_topics(spark: SparkSession, options: dict[str, str], streaming: bool = True) -> DataFrame:
    """The envelope frame of the subscribed topics, as a stream or a bounded batch."""
    reader = spark.readStream if streaming else spark.read
    return reader.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)
