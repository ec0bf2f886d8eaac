"""Directory streams in a charset, parallel JDBC reads, and SQL over batch and streaming views."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from sigflow.operators import people
from sigflow.operators.relational import PEOPLE_FILTER_STATEMENT, sql_over_views
from sigflow.plans import people_jobs
from sigflow.sources.files import read_json_lines, read_lines, stream_directory_lines
from sigflow.sources.jdbc import read_jdbc
from sigflow.sources.tables import read_table, stream_table
from sigflow.streaming import jobs
from tests.compare import assert_same_rows


def test_directory_lines_stream_decodes_charset(spark):
    root = tempfile.mkdtemp(prefix="sigflow-dir-")
    src = os.path.join(root, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "wb") as fh:
        fh.write("café au lait\n\nline two\n".encode("latin-1"))
    with open(os.path.join(src, "b.txt"), "wb") as fh:
        fh.write("naïve\n".encode("latin-1"))
    q = (stream_directory_lines(spark, src, charset="ISO-8859-1", max_files_per_trigger=1)
         .writeStream.format("memory").queryName("dir_lines_test")
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination(120)
    rows = spark.sql("SELECT * FROM dir_lines_test").collect()
    assert sorted(r.value for r in rows) == ["", "café au lait", "line two", "naïve"]
    assert {os.path.basename(r.file_name) for r in rows} == {"a.txt", "b.txt"}
    assert all(r.file_time is not None for r in rows)


def test_directory_lines_stream_utf8(spark):
    root = tempfile.mkdtemp(prefix="sigflow-dir-")
    src = os.path.join(root, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("流 drutaka\n  \nÆsir ﬁ\n")
    q = (stream_directory_lines(spark, src).writeStream.format("memory").queryName("dir_utf8_test")
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination(120)
    assert sorted(r.value for r in spark.sql("SELECT value FROM dir_utf8_test").collect()) == [
        "  ", "Æsir ﬁ", "流 drutaka"]


def test_batch_file_readers(spark):
    root = tempfile.mkdtemp(prefix="sigflow-files-")
    with open(os.path.join(root, "x.txt"), "w", encoding="utf-8") as fh:
        fh.write("hadoop\nspark hadoop\n")
    assert [r.value for r in read_lines(spark, os.path.join(root, "x.txt")).collect()] == ["hadoop", "spark hadoop"]
    with open(os.path.join(root, "e.json"), "w", encoding="utf-8") as fh:
        fh.write('{"name":"a","age":3}\n{"name":"b"}\n')
    got = read_json_lines(spark, os.path.join(root, "e.json"), "name string, age long").collect()
    assert [(r.name, r.age) for r in got] == [("a", 3), ("b", None)]


def test_parallel_jdbc_read(spark, sf001):
    root = tempfile.mkdtemp(prefix="sigflow-jdbc-")
    url = f"jdbc:derby:{root}/db;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    table = read_table(spark, sf001, "student_table")
    table.write.jdbc(url, "students", mode="overwrite", properties=props)
    whole = read_jdbc(spark, url, "students", props)
    ranged = read_jdbc(spark, url, "students", props, partition_column="id", lower_bound=0, upper_bound=60,
                       num_partitions=4)
    assert ranged.rdd.getNumPartitions() == 4
    assert_same_rows(ranged.collect(), table.collect(), "ranged read")
    assert_same_rows(whole.collect(), table.collect(), "whole read")


def test_sql_over_batch_and_streaming_views(spark, sf001):
    log = read_table(spark, sf001, "message_log").where(F.col("topic") == people.PEOPLE_TOPIC)
    got = sql_over_views(spark, {"people": people.parse_people(log, keep=[])}, PEOPLE_FILTER_STATEMENT)
    assert_same_rows(got.collect(), people_jobs.people_filter(spark, sf001).select("name", "phone", "age").collect(),
                     "sql filter")


def test_sql_on_each_micro_batch(spark, sf001):
    root = tempfile.mkdtemp(prefix="sigflow-batchsql-")
    src = os.path.join(root, "in")
    os.makedirs(src)
    pq.write_table(pq.read_table(os.path.join(sf001, "message_log.parquet")), os.path.join(src, "m.parquet"))
    out = os.path.join(root, "out")
    stream = people.parse_people(stream_table(spark, src).where(F.col("topic") == people.PEOPLE_TOPIC), keep=[])

    def write(result, batch_id):
        result.write.mode("append").parquet(out)
    q = jobs.start_batch_sql(stream, "people", PEOPLE_FILTER_STATEMENT, write, os.path.join(root, "ckpt"),
                             trigger={"availableNow": True})
    q.awaitTermination(120)
    assert_same_rows(spark.read.parquet(out).collect(),
                     people_jobs.people_filter(spark, sf001).select("name", "phone", "age").collect(), "batch sql")
