"""Streaming forms of the jobs, over any envelope stream (Kafka or a folder of log files).

Each function starts one query and returns it.  Position and state live in
the query's checkpoint folder, so a restart on the same folder resumes with
no row lost or repeated.  File sinks commit through their `_spark_metadata`
log and are exactly-once for readers that honour it; `foreachBatch` writers
here are idempotent per batch id: they replace only the `batch=<id>` folder
the same query wrote for that batch, or append rows a reader collapses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sigflow.functions.text import is_blank
from sigflow.functions.time import floor_to
from sigflow.operators import offsets as offset_ops
from sigflow.operators import payments, people, watchlist, words
from sigflow.operators.messages import topic_values
from sigflow.operators.signals import parse_signals, signal_quarantine
from sigflow.sinks import offset_store
from sigflow.sinks.kafka import to_messages


def _start(df: DataFrame, fmt: str, path: str | None, checkpoint_dir: str, mode: str = "append",
           trigger: dict | None = None, partition_by: list[str] | None = None,
           query_name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint_dir)
    if path is not None:
        writer = writer.option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_quarantine(bad: DataFrame, path: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Append rejected records with their reason to a Parquet folder."""
    return _start(bad, "parquet", path, checkpoint_dir, trigger=trigger)


def start_watchlist_match(signal_stream: DataFrame, watch: DataFrame | Callable[[], DataFrame], output_dir: str, checkpoint_dir: str,
                          quarantine_dir: str | None = None, trigger: dict | None = None,
                          one_read: bool = False) -> list[StreamingQuery]:
    """Append `imsi,msisdn,tac,eci,apn` lines of watched subscribers to a text folder.

    A Parquet frame keeps the files it found when it was made.  For a list that
    changes while the stream runs, pass a function that reads it: it is called
    for every micro-batch, whose lines go to a `batch=<id>` folder.  Bad records go to
    `quarantine_dir` when given: by default as a second query with its own
    checkpoint (file sinks, exactly-once), or with `one_read` from the same
    micro-batch, so the source is consumed once.  In that mode each batch
    writes `batch=<id>` folders under both outputs and replaces them if the
    batch is replayed.
    """
    if callable(watch) or one_read and quarantine_dir is not None:
        def process(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            listed = watch() if callable(watch) else watch
            lines = watchlist.watchlist_lines(watchlist.match_watchlist(parse_signals(batch, keep=[]), listed))
            _write_batch(lines, output_dir, batch_id, "text")
            if quarantine_dir is not None:
                _write_batch(signal_quarantine(batch), quarantine_dir, batch_id, "parquet")
            batch.unpersist()
        writer = signal_stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
        if trigger:
            writer = writer.trigger(**trigger)
        return [writer.start()]
    lines = watchlist.watchlist_lines(watchlist.match_watchlist(parse_signals(signal_stream, keep=[]), watch))
    queries = [_start(lines, "text", output_dir, checkpoint_dir, trigger=trigger)]
    if quarantine_dir is not None:
        queries.append(start_quarantine(signal_quarantine(signal_stream), quarantine_dir,
                                        checkpoint_dir.rstrip("/") + "-quarantine", trigger))
    return queries


def _write_batch(df: DataFrame, path: str, batch_id: int, fmt: str) -> None:
    """Write one micro-batch's rows under `batch=<id>`, replacing that folder only."""
    (df.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").format(fmt).save(path))


def start_people_filter(message_stream: DataFrame, output_dir: str, checkpoint_dir: str,
                        quarantine_dir: str | None = None, trigger: dict | None = None,
                        phone_fragment: str = "183111", min_age: int = 20, max_age: int = 30,
                        one_read: bool = False) -> list[StreamingQuery]:
    """Append `[name,phone,age]` lines of matching people to a text folder; bad lines to quarantine.

    `one_read` writes both outputs from one read of each micro-batch, under
    `batch=<id>` folders replaced on replay (see `start_watchlist_match`).
    """
    feed = message_stream.where(F.col("topic") == people.PEOPLE_TOPIC)

    def kept_lines(messages: DataFrame) -> DataFrame:
        kept = people.filter_people(people.parse_people(messages, keep=[]), phone_fragment, min_age, max_age)
        return people.people_lines(kept, keep=[])

    if one_read and quarantine_dir is not None:
        def process(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            _write_batch(kept_lines(batch), output_dir, batch_id, "text")
            _write_batch(people.people_quarantine(batch), quarantine_dir, batch_id, "parquet")
            batch.unpersist()
        writer = feed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
        if trigger:
            writer = writer.trigger(**trigger)
        return [writer.start()]
    queries = [_start(kept_lines(feed), "text", output_dir, checkpoint_dir, trigger=trigger)]
    if quarantine_dir is not None:
        queries.append(start_quarantine(people.people_quarantine(feed), quarantine_dir,
                                        checkpoint_dir.rstrip("/") + "-quarantine", trigger))
    return queries


def start_topic_archive(message_stream: DataFrame, output_dir: str, checkpoint_dir: str,
                        topics: list[str] | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append every message value of the chosen topics as UTF-8 lines, one folder per topic.

    A micro-batch runs only when new messages arrived, and empty tasks write no files.
    """
    stream = message_stream if topics is None else message_stream.where(F.col("topic").isin(topics))
    return _start(topic_values(stream), "text", output_dir, checkpoint_dir, trigger=trigger,
                  partition_by=["topic"])


def start_payment_running_totals(message_stream: DataFrame, totals_dir: str, checkpoint_dir: str,
                                 trigger: dict | None = None, output_mode: str = "complete") -> StreamingQuery:
    """Keep all-time totals per user, restored from the checkpoint after a restart.

    Each batch appends its totals under `batch=<id>`; `latest_totals` reads the
    newest total of every user.  `complete` (the default) writes every user's
    total after each batch, idle users included; `update`, for many users,
    writes only the users the batch changed.  A replayed batch appends the
    same rows again, which the reader cannot tell apart, so nothing is deleted.
    """
    if output_mode not in ("complete", "update"):
        raise ValueError(f"output_mode must be 'complete' or 'update', not {output_mode!r}")
    good = payments.good_payments(message_stream.where(F.col("topic") == payments.PAYMENT_TOPIC))
    totals = payments.totals_by_user(good)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch", F.lit(batch_id)).write.mode("append").partitionBy("batch").parquet(totals_dir)

    writer = (totals.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint_dir)
              .foreachBatch(append_batch))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def latest_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The newest total per user from the folders the running-totals stream appends."""
    schema = f"user string, total {payments.TOTAL_TYPE}, batch long"
    return (spark.read.schema(schema).parquet(totals_dir).groupBy("user")
            .agg(F.max_by("total", "batch").alias("total")))


def _start_partials(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], output_dir: str, checkpoint_dir: str,
                    trigger: dict | None) -> StreamingQuery:
    """Write each micro-batch's own sums under `batch=<id>`; a reader adds them up.

    No window is ever closed, so a row counts however late it arrives, and the
    stream keeps no state.  A replayed batch replaces its own folder.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        lambda batch, batch_id: _write_batch(partial(batch), output_dir, batch_id, "parquet"))
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_payment_batch_totals(message_stream: DataFrame, output_dir: str, checkpoint_dir: str,
                               quarantine_dir: str | None = None, trigger: dict | None = None) -> list[StreamingQuery]:
    """Payment sums per one-minute window of arrival and user, for `read_payment_batch_totals`."""
    feed = message_stream.where(F.col("topic") == payments.PAYMENT_TOPIC)
    queries = [_start_partials(feed, lambda batch: payments.batch_sums(payments.good_payments(batch)), output_dir, checkpoint_dir, trigger)]
    if quarantine_dir is not None:
        queries.append(start_quarantine(payments.payment_quarantine(feed), quarantine_dir,
                                        checkpoint_dir.rstrip("/") + "-quarantine", trigger))
    return queries


def read_payment_batch_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per window and user, the total of all payments that the stream has seen."""
    sums = spark.read.schema(f"window_start timestamp, user string, amount {payments.AMOUNT_TYPE}").parquet(output_dir)
    return payments.batch_totals(sums.withColumnRenamed("window_start", "timestamp"))


def start_stream_word_count(line_stream: DataFrame, output_dir: str, checkpoint_dir: str, time_col: str = "file_time",
                            seconds: int = 30, trigger: dict | None = None) -> StreamingQuery:
    """Word counts per tumbling window of file time, for `read_stream_word_count`."""
    window = floor_to(time_col, seconds * 1_000_000).alias("window_start")
    return _start_partials(line_stream, lambda batch: words.tokens(batch, [time_col]).groupBy(window, "word").count(),
                           output_dir, checkpoint_dir, trigger)


def read_stream_word_count(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per window and word, its count in all lines that the stream has seen."""
    return (spark.read.schema("window_start timestamp, word string, count long").parquet(output_dir)
            .groupBy("window_start", "word").agg(F.sum("count").alias("count")))


def start_signal_window_counts(signal_stream: DataFrame, output_dir: str, checkpoint_dir: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Messages per one-minute window of arrival and key, for `read_signal_window_counts`."""
    window = floor_to("timestamp", 60_000_000).alias("window_start")
    return _start_partials(signal_stream, lambda batch: batch.groupBy(window, "key").agg(F.count(F.lit(1)).alias("messages")),
                           output_dir, checkpoint_dir, trigger)


def read_signal_window_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Messages and distinct keys per window, over all that the stream has seen."""
    per_key = (spark.read.schema("window_start timestamp, key binary, messages long").parquet(output_dir)
               .groupBy("window_start", "key").agg(F.sum("messages").alias("messages")))
    return per_key.groupBy("window_start").agg(F.sum("messages").alias("messages"), F.count("key").alias("subscribers"))


def start_watchlist_hits_hourly(signal_stream: DataFrame, watch: DataFrame | Callable[[], DataFrame], output_dir: str,
                                checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Hits per watched msisdn and hour of arrival, for `read_hourly_hits`.

    Pass a function that reads the watch list if it changes while the stream runs.
    """
    return _start_partials(signal_stream, lambda batch: watchlist.hits_hourly(
        parse_signals(batch, keep=["timestamp"]), watch() if callable(watch) else watch), output_dir, checkpoint_dir, trigger)


def read_hourly_hits(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per watched number and hour, the hits among all messages that the stream has seen."""
    return (spark.read.schema("msisdn string, hour_start timestamp, hits long").parquet(output_dir)
            .groupBy("msisdn", "hour_start").agg(F.sum("hits").alias("hits")))


def start_people_topic_files(spark: SparkSession, message_stream: DataFrame, offset_store_dir: str,
                             output_dir: str, checkpoint_dir: str, group_id: str = "people_filter",
                             trigger: dict | None = None) -> StreamingQuery:
    """Resume at the group's stored offsets, write kept people lines per topic, then commit offsets.

    Each micro-batch: drop rows before the stored position, write lines into
    `topic=<t>/batch=<id>` folders, and only after that write succeeds add a
    snapshot of the offset store (`sigflow.sinks.offset_store`) with the
    batch's next offsets.  A failing batch
    raises before the commit, so the store never runs ahead of the output,
    and a replayed batch replaces its own folders instead of adding lines.
    """
    feed = message_stream.where(F.col("topic") == people.PEOPLE_TOPIC)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        store = offset_store.read_latest(spark, offset_store_dir)
        resumed = offset_ops.resume_from_offsets(batch, store, group_id)
        parsed = people.parse_people(resumed, keep=["topic", "partition", "offset"])
        lines = people.people_lines(people.filter_people(parsed), keep=["topic"])
        # One sub-folder per batch id, replaced on replay: a retried batch does not write twice.
        (lines.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("topic", "batch").text(output_dir))
        offset_store.write_snapshot(offset_ops.commit_offsets(store, resumed, group_id, F.current_timestamp()),
                                    offset_store_dir)
        batch.unpersist()

    writer = feed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_files_to_topic(line_stream: DataFrame, sink: Callable[[DataFrame], StreamingQuery],
                         topic: str = "cepUserPhone") -> StreamingQuery:
    """Publish every non-blank line as a message with no key; `sink` starts the Kafka (or test) writer."""
    # Spark strings are UTF-8 already: the cast hands over their bytes without re-encoding.
    messages = to_messages(line_stream.where(~is_blank("value")), topic, F.col("value").cast("binary"))
    return sink(messages)


def start_batch_sql(stream: DataFrame, view_name: str, statement: str,
                    write: Callable[[DataFrame, int], None], checkpoint_dir: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Run a SQL statement on every micro-batch, the batch registered as a view, and hand the result to `write`.

    For statements a stream cannot run directly (sorts, limits, several
    aggregations over one batch).  The view lives in the batch's own session,
    so concurrent queries do not see each other's batches.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView(view_name)
        write(batch.sparkSession.sql(statement), batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(process)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
