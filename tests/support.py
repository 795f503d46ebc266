"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import json
import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from spokemart.schemas import INPUT_TABLES, Schema

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def get_sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def list_parquet_files(folder: Path) -> set[Path]:
    return set(folder.rglob("part-*.parquet"))


def read_parquet_rows(files: Iterable[Path]) -> list[dict]:
    return [row for file in files for row in pq.ParquetFile(file).read().to_pylist()]


def create_arrow_table(schema: Schema, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Create an Arrow table from dicts or tuples, filling missing columns with nulls."""
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema, row)) for row in rows
    ]
    assert all(row.keys() <= schema.keys() for row in records)
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()]
    )
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: Schema | str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame with the given schema or the schema of the named input table."""
    return spark.createDataFrame(
        create_arrow_table(INPUT_TABLES.get(str(schema), schema), rows)
    )


def write_tables(folder: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str | bytes | dict]) -> str:
    """Write files to paths relative to `folder`, serializing dicts as JSON."""
    for name, content in files.items():
        payload = json.dumps(content) if isinstance(content, dict) else content
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            payload if isinstance(payload, bytes) else payload.encode()
        )
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [
        map(_normalize_value, table[name].to_pylist())
        for name in columns or table.column_names
    ]
    return sorted(zip(*values), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, comparing doubles with a small tolerance."""
    actual, expected = sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    mismatches = [
        pair for pair in zip(actual, expected) if not all(map(_is_close, *pair))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; (actual, expected) begins with {mismatches[:2]}"
    assert len(actual) == len(expected)
    assert {len(row) for row in actual} == {len(row) for row in expected}


def assert_matches_sql(
    result: DataFrame | pa.Table,
    data_dir: str,
    sql: str,
    json_columns: Iterable[str] = (),
) -> None:
    """Assert that schema and rows match the SQL result, ignoring formatting in `json_columns`."""
    tables = [
        result.toArrow() if isinstance(result, DataFrame) else result,
        run_sql(data_dir, sql),
    ]
    actual, expected = (
        [(f.name, _type_name(f.type)) for f in table.schema] for table in tables
    )
    assert actual == expected
    for name in json_columns:
        tables = [_with_canonical_json(table, name) for table in tables]
    assert_same_rows(*map(rows_of, tables))


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def get_final_plan(result: DataFrame) -> str:
    """Run the query and return the final physical plan after adaptive query execution."""
    result.collect()
    return get_physical_plan(result).split("== Initial Plan ==")[0]


def count_query_shuffle_rows(result: DataFrame) -> int:
    """Count the rows the query shuffles. Each shuffle's count has three significant digits."""
    result.collect()
    plan = result._sc._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    counts = re.findall(
        r"ShuffleQueryStage \((\d+)\), Statistics\(.*?rowCount=([\d.E+]+)", plan
    )
    return round(sum(map(float, dict(counts).values())))


def count_job_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the shuffle records written by all its jobs."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_job_input_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and count the records read from files by all its jobs."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run `action` and return Spark's metrics for each stage of the jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [store.lastStageAttempt(stage_id) for stage_id in sorted(stage_ids)]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (value is None, repr(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        f"{value + 0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7) or repr(
            left
        ) == repr(right)
    return left == right


def _type_name(dtype: pa.DataType) -> str:
    if pa.types.is_list(dtype):
        return f"list of {dtype.value_type}"
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def _with_canonical_json(table: pa.Table, name: str) -> pa.Table:
    def canonicalize(text: str | None) -> str | None:
        try:
            return text and json.dumps(json.loads(text), sort_keys=True)
        except json.JSONDecodeError:
            # Stored text that is not valid JSON must be preserved exactly.
            return text

    column = pa.array(
        [canonicalize(text) for text in table[name].to_pylist()], pa.string()
    )
    return table.set_column(table.column_names.index(name), name, column)
