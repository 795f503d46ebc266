"""Cluster stations by daily occupancy profile, such as residential, workplace or evening use."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.functions.geo import has_valid_coordinates
from spokemart.functions.times import HOUR_S, period_number
from spokemart.operators.joins import lookup_join
from spokemart.plans.usage.readings import get_fill_readings
from spokemart.schemas import STATION_KEY
from spokemart.storage.scratch import materialize

PERIOD_HOURS = 3
PERIODS_PER_DAY = 24 // PERIOD_HOURS


def build_daily_profiles(polls: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each station's mean-centred occupancy for each three-hour period of the local day.

    Local solar time is estimated from longitude so that profiles align across time zones. Centring
    isolates the daily pattern from the station's overall occupancy. Stations must have readings in
    every period to be included.
    """
    utc_offset = F.floor(F.col("longitude") / 15 + 0.5).alias("hours_east")
    station_offsets = stations.filter(has_valid_coordinates()).select(
        *STATION_KEY, utc_offset
    )
    local_hour = F.pmod(period_number("reported_at", HOUR_S) + F.col("hours_east"), 24)
    occupancy = F.col("free_bikes") / F.col("docks")
    by_period = [
        F.avg(F.when(F.col("period") == period, occupancy))
        for period in range(PERIODS_PER_DAY)
    ]

    means = F.col("means")
    daily_mean = (
        sum(means[period] for period in range(PERIODS_PER_DAY)) / PERIODS_PER_DAY
    )
    return (
        lookup_join(get_fill_readings(polls), station_offsets, STATION_KEY)
        .withColumn("period", F.floor(local_hour / PERIOD_HOURS))
        .groupBy(*STATION_KEY)
        .agg(F.count("*").alias("readings"), F.array(*by_period).alias("means"))
        .filter(daily_mean.isNotNull())
        .select(
            *STATION_KEY,
            "readings",
            (F.array_max(means) - F.array_min(means)).alias("swing"),
            F.transform(means, lambda mean: mean - daily_mean).alias("profile"),
        )
    )


def cluster_by_usage(
    polls: DataFrame, stations: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Assign a k-means `cluster` to each station that has a daily profile."""
    profiles = materialize(build_daily_profiles(polls, stations))
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0)).drop("profile")
    vectors = profiles.withColumn("profile", array_to_vector(F.col("profile")))
    # The default solver fails when there are fewer distinct profiles than clusters.
    kmeans = KMeans(
        featuresCol="profile", predictionCol="cluster", solver="row", seed=1
    )
    return kmeans.setK(num_clusters).fit(vectors).transform(vectors).drop("profile")
