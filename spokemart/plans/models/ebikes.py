"""Estimate whether a station offers e-bikes when its operator does not report the flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokemart.functions.columns import sum_columns
from spokemart.operators.joins import lookup_join
from spokemart.plans.mart.build import flatten_extra
from spokemart.schemas import STATION_KEY
from spokemart.storage.scratch import materialize

# Categorical features, ordered from most to least predictive. Each has at most six values.
_FEATURES = ("has_count", "advertised", "seen_in_network", "stock")
_LABEL_COUNTS = ("positive", "labelled")
# Weight of the prior (the estimate with one fewer feature), as a pseudocount of labelled stations.
_PRIOR_WEIGHT = 20


def infer_ebike_flag(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each known station's reported `has_ebikes`, if any, and its estimated `probability`.

    The estimate is the positive rate among stations with the same features in *other* networks,
    backing off to fewer features when labels are sparse. Subtracting each network's own counts from
    the totals gives leave-one-network-out estimates in a single pass.
    """
    features = materialize(_build_features(networks, stations))
    group_cols = ["network_id", "has_count", "advertised", "stock"]
    seen_in_network = F.bool_or("has_count").over(Window.partitionBy("network_id"))
    network_counts = (
        features.groupBy(*group_cols)
        .agg(
            F.count_if("has_ebikes").alias("positive"),
            F.count("has_ebikes").alias("labelled"),
        )
        .withColumn("seen_in_network", seen_in_network)
    )
    global_counts = network_counts.groupBy(*_FEATURES).agg(*sum_columns(*_LABEL_COUNTS))
    counts = lookup_join(
        network_counts.withColumn("own", _label_counts_by_feature_prefix("network_id")),
        global_counts.select(
            *_FEATURES, _label_counts_by_feature_prefix().alias("total")
        ),
        _FEATURES,
    )

    probability = F.lit(0.5)
    for depth in range(len(_FEATURES)):
        total, held_out = F.col("total")[depth], F.col("own")[depth]
        positive, labelled = (total[name] - held_out[name] for name in _LABEL_COUNTS)
        probability = (positive + _PRIOR_WEIGHT * probability) / (
            labelled + _PRIOR_WEIGHT
        )
    scored = counts.select(*group_cols, probability.alias("probability"))
    return lookup_join(features, scored, group_cols).select(
        *STATION_KEY, "has_ebikes", "probability"
    )


def _build_features(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the label and station-level features for each known station."""
    # Zero e-bikes out of twenty bikes is stronger evidence than zero out of one.
    stock = F.width_bucket(F.log2(F.col("bikes") + 1.0), F.lit(1), F.lit(4), 3)
    station_features = flatten_extra(stations, "has_ebikes", "ebikes").select(
        *STATION_KEY,
        "has_ebikes",
        (F.col("ebikes") > 0).alias("has_count"),
        stock.alias("stock"),
    )
    network_features = networks.select("id", "ebikes").toDF("network_id", "advertised")
    return lookup_join(station_features, network_features, ["network_id"])


def _label_counts_by_feature_prefix(*partition_cols: str) -> Column:
    """Return an array of windowed label counts, one entry for each prefix of `_FEATURES`."""
    levels = []
    for depth in range(1, len(_FEATURES) + 1):
        window = Window.partitionBy(*partition_cols, *_FEATURES[:depth])
        levels.append(
            F.struct(*[F.sum(name).over(window).alias(name) for name in _LABEL_COUNTS])
        )
    return F.array(*levels)
