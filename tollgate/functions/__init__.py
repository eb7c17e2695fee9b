"""Column expressions. Every function here returns a ``pyspark.sql.Column`` built only from
built-in Spark SQL functions, so it stays inside whole-stage code generation."""
