"""Column expressions: each takes and returns `pyspark.sql.Column`, stays in the JVM and codegen."""
