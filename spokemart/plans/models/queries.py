"""Entry points for the models. Results include the ground truth where it is available."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokemart.plans.models import depots, ebikes, forecast, patterns
from spokemart.sources.tables import read_table, read_tables


def forecast_bikes(
    spark: SparkSession, data_dir: str, start: datetime = forecast.FORECAST_FROM
) -> DataFrame:
    """Return each station's three-hour-ahead bike forecast and the actual count.

    The model trains on hours before `start` and forecasts from `start` onwards. Each hourly value
    is the station's last plausible count in that hour.
    """
    return forecast.forecast_bikes(read_table(spark, data_dir, "station_polls"), start)


def stockout_risk(
    spark: SparkSession, data_dir: str, start: datetime = forecast.FORECAST_FROM
) -> DataFrame:
    """Return each station's three-hour-ahead stockout probability and the actual outcome.

    As in `forecast_bikes`, the model trains on hours before `start` and scores the rest.
    """
    return forecast.predict_stockout_risk(
        read_table(spark, data_dir, "station_polls"), start
    )


def infer_ebike_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each station offers e-bikes, using other networks' flags.

    Some countries never report the flag, so the e-bike card shows them as having none.
    """
    return ebikes.infer_ebike_flag(
        *read_tables(spark, data_dir, "networks", "stations")
    )


def usage_pattern_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four daily occupancy clusters, e.g. residential, workplace or evening."""
    return patterns.cluster_by_usage(
        *read_tables(spark, data_dir, "station_polls", "stations")
    )


def detect_depots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stations that are likely depots, based on their name, counts and activity.

    The dashboard cards only recognise depots with 1,000 or more bikes. This also finds small ones.
    """
    return depots.detect_depots(
        *read_tables(spark, data_dir, "stations", "station_polls")
    )
