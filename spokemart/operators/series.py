"""Time series lookback and lookahead operations that avoid sending a whole series to one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spokemart.functions.times import DAY_S, SECOND_US, period_number
from spokemart.operators import array_tasks


def assign_time_slices(
    df: DataFrame,
    time_col: str,
    back_s: int = 0,
    ahead_s: int = 0,
    length_s: int = DAY_S,
) -> DataFrame:
    """Assign rows to time slices that can be processed independently.

    Each row appears in its own `slice` with `own` true. It is replicated, with `own` false, to
    every other slice that needs it for a lookback of `back_s` or a lookahead of `ahead_s` seconds.
    """
    first = period_number(time_col, length_s, -ahead_s)
    last = period_number(time_col, length_s, back_s)
    replicated = df.withColumn("slice", F.explode(F.sequence(first, last)))
    return replicated.withColumn(
        "own", F.col("slice") == period_number(time_col, length_s)
    )


def slice_window(keys: Sequence[str], time_col: str) -> WindowSpec:
    """Return a window partitioned by series and slice, and ordered by time."""
    return Window.partitionBy(*keys, "slice").orderBy(time_col)


def trailing_median(
    slices: DataFrame, keys: Sequence[str], time_col: str, value_col: str, span_s: int
) -> DataFrame:
    """Add the exact `median` and count (`history`) of values in the span before each row.

    `slices` must come from `assign_time_slices` with `back_s=span_s`, with distinct timestamps
    within a series. A Spark window would collect and sort the frame again for every row, which is
    quadratic in a dense series, so a rolling median runs over each sorted slice instead.
    """
    helper_cols = {
        "_starts": F.row_number().over(slice_window(keys, time_col)) == 1,
        "_time_us": F.unix_micros(time_col),
        "_value": F.col(value_col).cast("double"),
    }
    ordered = slices.withColumns(helper_cols).sortWithinPartitions(
        *keys, "slice", time_col
    )
    schema = (
        StructType(list(ordered.schema)).add("history", "long").add("median", "double")
    )
    medians = ordered.mapInArrow(
        partial(array_tasks.trailing_medians, span_s * SECOND_US), schema
    )
    return medians.filter("own").drop(*helper_cols)


def merge_runs(
    runs: DataFrame, keys: Sequence[str], merge_condition: Column, *extra_aggs: Column
) -> DataFrame:
    """Merge each key's consecutive runs, which have `first_at`, `last_at` and `readings`.

    A run is merged with its predecessor, exposed as the struct `previous`, where `merge_condition`
    holds. `extra_aggs` are additional aggregates. A single reading is also a run, so a long series
    can be merged within slices first, leaving only a few runs to merge across slices.
    """
    window = Window.partitionBy(*keys).orderBy("first_at")
    run_struct = F.struct(*[name for name in runs.columns if name not in keys])
    run_id = F.count_if(~merge_condition.eqNullSafe(True)).over(window)
    return (
        runs.withColumn("previous", F.lag(run_struct).over(window))
        .withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("readings").alias("readings"),
            *extra_aggs,
        )
        .drop("run")
    )
