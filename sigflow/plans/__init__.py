"""Named jobs over a folder of the platform's Parquet tables.

Each job is a function `(spark, tables_dir) -> DataFrame`.  The jobs build
lazy plans; nothing runs until the caller writes or collects the result.
Where a job's output has a plain SQL statement of the same meaning, the
statement sits beside it as a module constant named after what it computes
(written for DuckDB, over views named like the tables).
"""
