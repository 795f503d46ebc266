"""Storage layer for job output: Parquet folders modified only through atomic commits."""
