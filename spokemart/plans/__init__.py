"""The bike-share jobs, one package per subject area.

In each package, `queries` holds the entry points that take `(spark, data_dir)`, and `sql` holds the
equivalent DuckDB queries for the tests. The other modules implement the DataFrame transformations.
"""
