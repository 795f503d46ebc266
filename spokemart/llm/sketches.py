"""Mergeable quantile sketches, stored as rows with a `count` per logarithmic `bucket`.

As in DDSketch (Masson, Rim and Lee), quantiles have at most 1% relative error, plus 1e-5 absolute
error near zero. Sketches merge by summing counts, so unlike sampling-based sketches they are
deterministic regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values up to 2^31 need fewer than 1,500 buckets.
_UNIT, _LOG_WIDTH = 1e-3, 0.0199


def sketch(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Build a sketch per key. `value` must be finite and non-negative; nulls are ignored."""
    bucket = F.rint(F.log1p(value / _UNIT) / _LOG_WIDTH).cast("int").alias("bucket")
    return (
        df.select(*keys, bucket)
        .dropna(subset="bucket")
        .groupBy(*keys, "bucket")
        .count()
    )


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key. Inputs may be at the same or a finer granularity."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the `count` of values per key, with a column for each named quantile."""
    key_window = Window.partitionBy(*keys)
    cdf = merge(sketches, keys).withColumns(
        {
            "reached": F.sum("count").over(key_window.orderBy("bucket"))
            / F.sum("count").over(key_window),
            "value": F.expm1(F.col("bucket") * _LOG_WIDTH) * _UNIT,
        }
    )
    estimates = [
        F.min(F.when(F.col("reached") >= probability, F.col("value"))).alias(name)
        for name, probability in probabilities.items()
    ]
    return cdf.groupBy(*keys).agg(F.sum("count").alias("count"), *estimates)
