"""Detect depots and workshops listed as stations, including those below the 1,000-bike cutoff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokemart.functions.columns import zero_if_null
from spokemart.functions.numbers import DEPOT_BIKES
from spokemart.operators.joins import lookup_join
from spokemart.plans.mart.build import flatten_extra
from spokemart.plans.usage.readings import readings
from spokemart.schemas import STATION_KEY

# Keywords for operator facilities, in English and other languages common in feeds.
DEPOT_NAME_PATTERN = (
    "depot|maintenance|repair|shed|storage|store yard|warehouse|workshop"
    "|almacén|atelier|depósito|dépôt|magazzino|officina|taller|werkstatt"
    "|депо|мастерская|склад"
)

# Only `huge_stock` reaches this on its own, which avoids false positives such as "Old Depot Road".
DEPOT_SCORE_THRESHOLD = 3

_QUANTILE_ACCURACY = 1_000


def detect_depots(stations: DataFrame, polls: DataFrame) -> DataFrame:
    """Return each stored station's matched signals (`signs`), score (`points`) and `is_depot` flag.

    There are no training labels, so the score is a weighted sum of independent signals, which are
    listed for review. `stock` is the median polled count, because a single reading can spike. It
    falls back to the stored count when there are too few readings.
    """
    bikes = F.col("bikes")
    median_stock = F.percentile_approx(
        F.when(bikes > 0, bikes), 0.5, _QUANTILE_ACCURACY
    )
    network_medians = stations.groupBy("network_id").agg(
        median_stock.alias("network_stock")
    )
    signals = _depot_signals()
    matched = F.concat_ws(
        ",", *[F.when(condition, name) for name, (_, condition) in signals.items()]
    )
    score = sum(
        F.when(condition, weight).otherwise(0) for weight, condition in signals.values()
    )
    return (
        lookup_join(flatten_extra(stations, "slots"), network_medians, ["network_id"])
        .join(_summarize_activity(polls), list(STATION_KEY), "left")
        .withColumn(
            "stock", F.when(F.col("readings") >= 3, F.col("median")).otherwise(bikes)
        )
        .select(
            *STATION_KEY,
            "name",
            bikes,
            "stock",
            matched.alias("signs"),
            score.alias("points"),
        )
        .withColumn("is_depot", F.col("points") >= DEPOT_SCORE_THRESHOLD)
    )


def _depot_signals() -> dict[str, tuple[int, Column]]:
    """Map each depot signal to its weight and condition."""
    stock, slots = F.col("stock"), F.col("slots")
    within_capacity = (F.col("bikes") <= slots).eqNullSafe(True)
    has_min_readings = F.col("readings") >= 24
    has_stable_stock = F.col("high") <= 1.1 * F.col("low")
    return {
        "huge_stock": (3, stock >= DEPOT_BIKES),
        "name": (2, F.col("name").rlike(rf"(?iU)\b({DEPOT_NAME_PATTERN})\b")),
        "dwarfs_network": (2, (stock >= 100) & (stock / 10 >= F.col("network_stock"))),
        "beyond_capacity": (1, (stock >= 50) & (slots > 0) & (stock / 3 >= slots)),
        "no_free_docks": (1, (zero_if_null("free") <= 0) & ~within_capacity),
        "stock_stands_still": (1, has_min_readings & (stock >= 50) & has_stable_stock),
        "never_renting": (1, has_min_readings & ~F.col("ever_renting")),
    }


def _summarize_activity(polls: DataFrame) -> DataFrame:
    """Compute each polled station's bike count percentiles and whether it was ever renting."""
    percentiles = F.percentile_approx("free_bikes", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    by_station = readings(polls).groupBy(*STATION_KEY)
    return by_station.agg(
        F.count("free_bikes").alias("readings"),
        *[
            percentiles[index].alias(name)
            for index, name in enumerate(("low", "median", "high"))
        ],
        F.bool_or("renting").alias("ever_renting"),
    )
