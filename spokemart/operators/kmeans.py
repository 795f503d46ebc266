"""Deterministic per-group k-means for many groups. Spark ML fits only one model at a time."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokemart.functions.geo import AXES
from spokemart.operators.array_tasks import cluster_group
from spokemart.operators.joins import lookup_join
from spokemart.operators.ranking import number_rows
from spokemart.storage.scratch import materialize

TASK_POINTS = 20_000


def kmeans_per_group(
    points: DataFrame,
    key: str,
    order_col: str,
    num_clusters_fn: Callable[[Column], Column],
    iterations: int,
    max_task_points: int = TASK_POINTS,
) -> DataFrame:
    """Cluster each group on x, y and z, adding a zero-based `cluster` and its `cluster_size`.

    `num_clusters_fn` maps a group's size to its number of clusters. The initial centres are evenly
    spaced among the group's points sorted by `order_col`. Ties go to the lowest cluster id, and an
    empty cluster keeps its centre.

    A group of up to `max_task_points` runs all its iterations in one task, after a single shuffle.
    Larger groups stay distributed and run one aggregation per iteration.
    """
    sizes = points.groupBy(key).agg(
        F.count("*").alias("size"),
        num_clusters_fn(F.count("*")).cast("int").alias("clusters"),
    )
    with_sizes = lookup_join(points, sizes, [key])
    is_multi_cluster = F.col("clusters") > 1
    fits_in_task = F.col("size") <= max_task_points

    single_cluster = with_sizes.filter(~is_multi_cluster).withColumns(
        {"cluster": F.lit(0), "cluster_size": F.col("size")}
    )
    small_groups = with_sizes.filter(is_multi_cluster & fits_in_task).groupBy(key)
    result = single_cluster.union(
        small_groups.applyInArrow(
            lambda group: cluster_group(order_col, iterations, group),
            single_cluster.schema,
        )
    )
    is_large = is_multi_cluster & ~fits_in_task
    if not sizes.filter(is_large).isEmpty():
        large_result = _distributed_kmeans(
            with_sizes.filter(is_large), key, order_col, iterations
        )
        result = result.union(large_result.select(*result.columns))
    return result.drop("size", "clusters")


def _distributed_kmeans(
    points: DataFrame, key: str, order_col: str, iterations: int
) -> DataFrame:
    points = materialize(number_rows(points, [key], [order_col]))
    centres = materialize(_initialize_centres(points, key))
    means = [F.avg(axis).alias(f"mean_{axis}") for axis in AXES]
    updated_coords = [F.coalesce(f"mean_{axis}", axis).alias(axis) for axis in AXES]
    for _ in range(iterations - 1):
        cluster_means = (
            _assign_clusters(points, centres, key).groupBy(key, "cluster").agg(*means)
        )
        with_means = centres.join(cluster_means, [key, "cluster"], "left")
        centres = materialize(with_means.select(key, "cluster", *updated_coords))
    assigned = _assign_clusters(points, centres, key)
    sizes = assigned.groupBy(key, "cluster").agg(F.count("*").alias("cluster_size"))
    return lookup_join(assigned, sizes, [key, "cluster"])


def _initialize_centres(points: DataFrame, key: str) -> DataFrame:
    """Use the point at position floor(i * size / clusters) as the initial centre of cluster i."""
    candidate_cluster = F.expr("int((position * clusters + size - 1) DIV size)")
    candidates = points.withColumn("cluster", candidate_cluster)
    return candidates.filter("cluster * size DIV clusters = position").select(
        key, "cluster", *AXES
    )


def _assign_clusters(points: DataFrame, centres: DataFrame, key: str) -> DataFrame:
    def build_sort_key(centre: Column) -> Column:
        squared_distance = sum((F.col(axis) - centre[axis]) ** 2 for axis in AXES)
        return F.struct(squared_distance, centre["cluster"].alias("cluster"))

    centre_lists = centres.groupBy(key).agg(
        F.collect_list(F.struct("cluster", *AXES)).alias("centres")
    )
    nearest = F.array_min(F.transform("centres", build_sort_key))["cluster"]
    return (
        lookup_join(points, centre_lists, [key])
        .withColumn("cluster", nearest)
        .drop("centres")
    )
