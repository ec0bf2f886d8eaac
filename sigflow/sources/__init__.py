"""Readers: Parquet tables, text and JSON files, JDBC tables, Kafka topics and sockets."""
