"""Writers: text, Parquet, JSON lines, catalog tables, JDBC and Kafka."""
