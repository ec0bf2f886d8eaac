"""sigflow: batch and streaming jobs for a mobile-operator data platform, built on PySpark.

The package parses signalling and message logs into typed records, matches
subscribers against a watch list, keeps consumer offsets, counts words and
lines of text files, reports on employee and student tables, and reshapes
array and map columns.  Every job is a DataFrame transform, so the same code
serves batch reads and Structured Streaming.

Layout:
    functions/  Column -> Column expressions (decoding, splitting, JSON, formats)
    operators/  DataFrame -> DataFrame transforms (parsing, joins, reports)
    sources/    readers for Parquet tables, files, JDBC, Kafka and sockets
    sinks/      writers for text, Parquet, JSON, catalog tables, JDBC, Kafka
    streaming/  restartable streaming jobs with checkpoints
    plans/      named jobs over a folder of tables, one function per report
"""

__version__ = "0.1.0"
