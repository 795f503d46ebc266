"""Column expressions implemented with Spark's built-in functions only.

Like `pyspark.sql.functions`, these helpers take columns or column names and return a column. None
of them raises on invalid input or depends on the session time zone, with or without ANSI mode.
"""
