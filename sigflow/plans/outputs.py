"""Running the batch jobs into their destinations: files, catalog tables, databases and topics.

Each function builds the job's frame and writes it with the policy that
destination needs; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigflow.operators import offsets, students
from sigflow.plans import employee_jobs, message_jobs, payment_jobs, people_jobs, signal_jobs, student_jobs, text_jobs
from sigflow.sinks import files, jdbc, kafka, offset_store
from sigflow.sources.tables import read_table


# Records per Parquet file in the day-partitioned signal store (about 0.5 GB of parsed rows).
STORE_RECORDS_PER_FILE = 5_000_000


def export_employee_names(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Employee names as text lines; fails if `path` exists."""
    files.write_lines(employee_jobs.employee_name_export(spark, tables_dir), path)


def export_employees_parquet(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Employee records as Parquet, 'job number' renamed to id; fails if `path` exists."""
    files.write_parquet(employee_jobs.employee_records(spark, tables_dir), path)


def export_employees_json(spark: SparkSession, tables_dir: str, path: str) -> None:
    """Employee records as JSON lines, null fields left out; fails if `path` exists."""
    files.write_json_lines(employee_jobs.employee_records(spark, tables_dir), path)


def save_department_table(spark: SparkSession, tables_dir: str, table_name: str = "departments") -> DataFrame:
    """Save the department file as a catalog table, replacing any earlier one, and return the table."""
    files.save_table(employee_jobs.department_table(spark, tables_dir), table_name, mode="overwrite")
    return spark.table(table_name)


def store_parsed_signals(spark: SparkSession, tables_dir: str, path: str, mode: str = "errorifexists") -> None:
    """Parsed records as Parquet partitioned by arrival day.

    Rows are gathered by day first, so a task writes few files; adaptive execution splits busy days.
    A rerun with `mode="overwrite"` replaces only the days present, leaving the same rows.
    """
    records = signal_jobs.parsed_signal_store(spark, tables_dir).hint("rebalance", F.col("day"))
    files.write_parquet(records, path, partition_by=["day"], mode=mode,
                        max_records_per_file=STORE_RECORDS_PER_FILE)


def store_deduplicated_signals(spark: SparkSession, tables_dir: str, path: str | None = None,
                               mode: str = "errorifexists", table_name: str | None = None) -> None:
    """The de-duplicated signalling log as a Parquet folder (`path`) or a catalog table (`table_name`)."""
    dedup = message_jobs.signal_dedup(spark, tables_dir)
    if table_name is not None:
        files.save_table(dedup, table_name, mode=mode)
    elif path is not None:
        files.write_parquet(dedup, path, mode=mode)
    else:
        raise ValueError("give a path or a table name")


def write_quarantines(spark: SparkSession, tables_dir: str, root: str) -> None:
    """Append bad signalling, people and payment records to their quarantine folders under `root`."""
    files.write_quarantine(signal_jobs.signal_quarantine_report(spark, tables_dir), f"{root}/signal")
    files.write_quarantine(people_jobs.people_quarantine(spark, tables_dir), f"{root}/people")
    files.write_quarantine(payment_jobs.payment_quarantine(spark, tables_dir), f"{root}/payment")


def write_ranked_labels(spark: SparkSession, tables_dir: str, path: str) -> None:
    """`word : n` labels in rank order: files are range-partitioned by rank and sorted within."""
    ranked = text_jobs.ranked_word_count(spark, tables_dir)
    files.write_lines(ranked.orderBy("rank"), path, column="label")


def load_students(spark: SparkSession, tables_dir: str, url: str, table: str,
                  properties: dict[str, str] | None = None, show_rows: int = 20) -> DataFrame:
    """Show the database table, append the good student lines to it, and return the bad lines.

    The returned frame of rejected lines is lazy; the caller reports it.
    """
    spark.read.jdbc(url, table, properties=dict(properties or {})).show(show_rows)
    lines = read_table(spark, tables_dir, "student_lines")
    jdbc.append_rows(students.parse_student_lines(lines), url, table, properties)
    return students.bad_student_lines(lines)


def write_synced_students(spark: SparkSession, tables_dir: str, path: str, rejects_path: str) -> None:
    """Write the updated student table to a new folder, and the messages that can't be used to another.

    The current table is only read, so a failed run leaves it as it was.
    """
    files.write_json_lines(student_jobs.student_sync_rejects(spark, tables_dir), rejects_path)
    files.write_parquet(student_jobs.student_sync(spark, tables_dir), path)


def publish_students(spark: SparkSession, tables_dir: str, bootstrap_servers: str, topic: str = "student_info",
                     acks: str = "1") -> None:
    messages = kafka.to_messages(student_jobs.student_json_encode(spark, tables_dir), topic, "value", "key")
    kafka.write_messages(messages, bootstrap_servers, acks)


def publish_file_lines(spark: SparkSession, tables_dir: str, bootstrap_servers: str,
                       topic: str = message_jobs.DEFAULT_OUTPUT_TOPIC, acks: str = "1") -> None:
    kafka.write_messages(message_jobs.files_to_topic(spark, tables_dir, topic), bootstrap_servers, acks)


def write_then_commit(batch: DataFrame, output: DataFrame, output_path: str, store_dir: str,
                      group_id: str, committed_at=None) -> None:
    """Append a batch's output lines, and only then commit the batch's next offsets.

    The commit adds a new snapshot of the store (see `offset_store`); if the
    write raises, no snapshot is added and the store is unchanged.
    """
    when = F.current_timestamp() if committed_at is None else committed_at
    current = offset_store.read_latest(batch.sparkSession, store_dir)
    # Fixed before the output is written: rows that arrive meanwhile are not committed unwritten.
    committed = offsets.commit_offsets(current, batch, group_id, when)
    committed = batch.sparkSession.createDataFrame(committed.collect(), committed.schema)  # a row for each partition
    files.write_lines(output, output_path, mode="append")
    offset_store.write_snapshot(committed, store_dir)
