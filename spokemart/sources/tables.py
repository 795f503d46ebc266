"""Readers for the input tables, each a `<name>.parquet` file or folder in the data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokemart.schemas import INPUT_TABLES, to_ddl

# With the default maxFileAge, a stream ignores late-arriving files modified over a week earlier.
ANY_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(to_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a stream that picks up newly added files."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[name]))
    reader = reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=ANY_FILE_AGE)
    # Use a glob pattern so the path can match either a single file or a folder.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
