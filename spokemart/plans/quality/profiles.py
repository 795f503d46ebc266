"""Schema profiling for JSON whose keys are not known in advance.

Records are reduced to their JSON shapes and counted before the shuffle, so a large feed shuffles
only a few rows and only distinct shapes are parsed.
"""

from __future__ import annotations

import json
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokemart.functions.columns import alias_columns, sum_columns
from spokemart.functions.json_shapes import shape_members, json_shape
from spokemart.functions.json_text import is_json
from spokemart.operators.joins import lookup_join
from spokemart.plans.ingest.files import DAMAGED_STATUSES, parse_envelopes
from spokemart.storage.scratch import materialize

# Field profiles use Python type names because feed parsers are written in Python.
_PYTHON_TYPES = {
    "null": "NoneType",
    "boolean": "bool",
    "object": "dict",
    "float": "float",
    "integer": "int",
    "array": "list",
    "string": "str",
}


@dataclass(frozen=True)
class FileProfile:
    """Field statistics for the readable files, plus the damaged files that were skipped."""

    fields: DataFrame
    damaged_files: DataFrame


def profile_files(directory_files: DataFrame, station_files: DataFrame) -> FileProfile:
    """Profile the frequency and types of each top-level field per snapshot and dataset.

    An explicit null counts as present; a missing key does not.
    """
    group_keys = ["snapshot_date", "dataset"]
    records = _records(directory_files, "networks").union(
        _records(station_files, "stations")
    )
    # Rebalance first so that a single task does not compute every shape of a large file.
    shape_counts = materialize(
        records.hint("rebalance")
        .groupBy(*group_keys, "file_name", json_shape("record").alias("shape"))
        .count()
    )
    shapes = shape_counts.where(F.isnotnull("shape"))
    fields = (
        shapes.select(*group_keys, "count", F.inline(shape_members("shape")))
        .replace(_PYTHON_TYPES, subset="json_type")
        .groupBy(*group_keys, "field")
        .agg(
            F.sum("count").alias("records"),
            _concat_distinct_types("json_type", ", ").alias("types"),
        )
    )
    totals = shapes.groupBy(*group_keys).agg(F.sum("count").alias("total"))
    pct = F.col("records") / F.col("total") * 100
    profile = lookup_join(fields, totals, group_keys).select(
        *group_keys, "field", "records", "total", pct.alias("pct"), "types"
    )
    return FileProfile(
        profile,
        shape_counts.where(F.isnotnull("file_name")).select(*group_keys, "file_name"),
    )


def profile_paths(stations: DataFrame) -> DataFrame:
    """Count occurrences, stations and networks per JSON path and type in `extra`, at any depth."""
    objects = stations.where(F.col("extra").rlike(r"^\s*+\{"))
    shape_counts = materialize(
        objects.groupBy("network_id", json_shape("extra").alias("shape")).count()
    )
    valid_shape = F.when(is_json("shape"), F.col("shape")).otherwise("{}")
    shape_paths = (
        shape_counts.select("shape")
        .distinct()
        .withColumn("paths", _extract_paths(valid_shape))
    )
    return (
        lookup_join(shape_counts, shape_paths, ["shape"])
        # A non-outer generator would add an inferred filter that evaluates the UDF a second time.
        .select("network_id", "count", F.inline_outer("paths"))
        .where(F.isnotnull("path"))
        .groupBy("path", "json_type", "network_id")
        .agg(
            F.sum(F.col("count") * F.col("times")).alias("occurrences"),
            F.sum("count").alias("stations"),
        )
        .groupBy("path", "json_type")
        .agg(*sum_columns("occurrences", "stations"), F.count("*").alias("networks"))
    )


def detect_schema_drift(station_records: DataFrame) -> DataFrame:
    """Find `extra` keys added, removed or changed in type since each network's previous load."""
    load_keys = ["network_id", "load_date"]
    record_shapes = station_records.select(
        *load_keys, json_shape("extra").alias("shape")
    )
    shapes = materialize(record_shapes.distinct())
    members = (
        shapes.select("shape").distinct().withColumn("members", shape_members("shape"))
    )
    field_types = lookup_join(shapes, members, ["shape"]).select(
        *load_keys, F.inline_outer("members")
    )

    window = Window.partitionBy("network_id").orderBy("load_date")
    adjacent_dates = {"before": F.lag("load_date"), "after": F.lead("load_date")}
    loads = shapes.select(*load_keys).distinct()
    loads = loads.withColumns(
        {name: expr.over(window) for name, expr in adjacent_dates.items()}
    )

    # Each load is the new side of one comparison and the old side of the next.
    sides = F.array(
        _comparison_side("before", "load_date", True),
        _comparison_side("load_date", "after", False),
    )
    json_type = F.col("json_type")
    is_new = F.col("is_new")
    drift = (
        F.when(F.isnull("old_types"), "added")
        .when(F.isnull("new_types"), "removed")
        .otherwise("retyped")
    )
    return (
        lookup_join(field_types.where(json_type != "null").distinct(), loads, load_keys)
        .select("network_id", "field", json_type, F.inline(sides))
        .dropna(subset=["previous_date", "load_date"])
        .groupBy(*load_keys, "field", "previous_date")
        .agg(
            _concat_distinct_types(F.when(~is_new, json_type), ",").alias("old_types"),
            _concat_distinct_types(F.when(is_new, json_type), ",").alias("new_types"),
        )
        .where(~F.equal_null("old_types", "new_types"))
        .select(
            *load_keys,
            "field",
            "previous_date",
            drift.alias("drift"),
            "old_types",
            "new_types",
        )
    )


def _records(files: DataFrame, dataset: str) -> DataFrame:
    """Return one row per raw `record`, plus one row with the `file_name` of each damaged file."""
    return parse_envelopes(files, dataset).select(
        "snapshot_date",
        F.lit(dataset).alias("dataset"),
        F.when(F.col("status").isin(*DAMAGED_STATUSES), F.col("file_name")).alias(
            "file_name"
        ),
        F.explode_outer("records").alias("record"),
    )


def _comparison_side(
    previous_date_col: str, load_date_col: str, is_new: bool
) -> Column:
    dates = {
        "previous_date": F.col(previous_date_col),
        "load_date": F.col(load_date_col),
    }
    return F.struct(*alias_columns(dates), F.lit(is_new).alias("is_new"))


def _concat_distinct_types(json_type: Column | str, separator: str) -> Column:
    """Concatenate a group's sorted distinct types (at most seven), or return null if empty."""
    types = F.sort_array(F.collect_set(json_type))
    return F.when(F.size(types) > 0, F.array_join(types, separator))


def _extract_paths(shapes: Column) -> Column:
    """Extract each shape's JSON paths with a UDF, as no built-in handles arbitrary nesting."""

    def count_paths(shape: str) -> list[dict]:
        counts = Counter()
        stack = [(f"$.{key}", value) for key, value in json.loads(shape).items()]
        while stack:
            path, value = stack.pop()
            if isinstance(value, dict):
                json_type = "object"
                stack += [(f"{path}.{key}", member) for key, member in value.items()]
            elif isinstance(value, list):
                json_type = "array"
                stack += [(f"{path}[]", element) for element in value]
            elif isinstance(value, str):
                json_type = {"": "string", "0": "integer"}.get(value, "float")
            else:
                json_type = "null" if value is None else "boolean"
            counts[path, json_type] += 1
        return [
            {"path": path, "json_type": json_type, "times": n}
            for (path, json_type), n in counts.items()
        ]

    @F.pandas_udf("array<struct<path: string, json_type: string, times: bigint>>")
    def count_paths_udf(batch: pd.Series) -> pd.Series:
        return batch.map(count_paths)

    return count_paths_udf(shapes)
