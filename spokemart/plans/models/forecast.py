"""Forecast each station's bike count a few hours ahead.

Each station has its own daily seasonality, so the main feature is its mean count at that hour of
the day. A single regression, shared by all stations, combines this with the latest known count.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokemart.functions.columns import zero_if_null
from spokemart.functions.numbers import is_plausible_bike_count
from spokemart.functions.times import HOUR_S, period_number
from spokemart.operators.joins import lookup_join
from spokemart.plans.usage.readings import readings
from spokemart.schemas import STATION_KEY
from spokemart.storage.scratch import materialize

# Start of the forecast period. Models are trained on earlier data.
FORECAST_FROM = datetime(2026, 3, 11, tzinfo=timezone.utc)
HORIZON_HOURS = 3

# Smoothing weight of a count in its own hour of the day. The two adjacent hours get weight 1.
_OWN_WEIGHT = 2


def forecast_bikes(
    polls: DataFrame, start: datetime = FORECAST_FROM, horizon: int = HORIZON_HOURS
) -> DataFrame:
    """Return `actual` and `predicted` bike counts per station and hour from `start` onwards."""
    hourly_features = build_hourly_features(polls, start, horizon)
    score = _fit_and_score(
        LinearRegression(solver="normal", regParam=1e-3),
        hourly_features,
        label=F.col("actual"),
        features=[
            F.col(name) for name in ("earlier", "usual", "usual_earlier", "level")
        ],
        untrained=F.col("earlier"),
    )
    return _select_forecasts(
        hourly_features,
        F.col("actual"),
        F.greatest(score, F.lit(0.0)).alias("predicted"),
    )


def predict_stockout_risk(
    polls: DataFrame, start: datetime = FORECAST_FROM, horizon: int = HORIZON_HOURS
) -> DataFrame:
    """Return `was_empty` and the predicted `risk` per station and hour from `start` onwards."""
    hourly_features = build_hourly_features(polls, start, horizon)
    was_empty = F.col("actual") == 0
    log_odds = _fit_and_score(
        LogisticRegression(regParam=1e-4, tol=1e-4),
        hourly_features,
        label=was_empty,
        features=[
            F.log1p("earlier"),
            F.log1p("usual"),
            F.log1p("level"),
            F.col("usually_empty"),
        ],
        untrained=-2 * F.log1p("earlier"),
    )
    risk = 1 / (1 + F.exp(-log_odds))
    return _select_forecasts(
        hourly_features, was_empty.alias("was_empty"), risk.alias("risk")
    )


def build_hourly_features(polls: DataFrame, start: datetime, horizon: int) -> DataFrame:
    """Build features for each station and hour that has both an `actual` and an `earlier` count.

    `earlier` is the count lagged by `horizon` hours. Training ends `horizon` hours before `start`
    to avoid leaking future data into the first forecast. Stations with no training history fall
    back to their lagged count.
    """
    first_hour = int(start.timestamp()) // HOUR_S
    hour, actual, earlier, level = map(F.col, ("hour", "actual", "earlier", "level"))
    hourly = materialize(
        readings(polls)
        .filter(is_plausible_bike_count("free_bikes"))
        .groupBy(*STATION_KEY, period_number("reported_at", HOUR_S).alias("hour"))
        .agg(F.max_by("free_bikes", "reported_at").alias("actual"))
        .withColumns(
            {"training": hour <= first_hour - horizon, "forecast": hour >= first_hour}
        )
    )
    lagged = hourly.select(
        *STATION_KEY, (hour + horizon).alias("hour"), actual.alias("earlier")
    )
    with_lag = hourly.join(lagged, ["hour", *STATION_KEY])

    target_stats, lagged_stats = (
        F.col("rhythm")[F.pmod(hour - lag, 24)] for lag in (0, horizon)
    )
    features = {
        "usual": _smoothed_hourly_mean(target_stats, "bikes", own=actual, prior=level),
        "usual_earlier": _smoothed_hourly_mean(
            lagged_stats, "bikes", own=earlier, prior=level
        ),
        "usually_empty": _smoothed_hourly_mean(
            target_stats, "empty", own=(actual == 0).cast("int"), prior=F.lit(0)
        ),
    }
    return materialize(
        lookup_join(
            with_lag,
            _compute_daily_seasonality(hourly.filter("training")),
            STATION_KEY,
            "left",
        )
        .withColumn("level", F.coalesce(level, earlier))
        .withColumns(features)
        .drop("rhythm")
    )


def _compute_daily_seasonality(hourly: DataFrame) -> DataFrame:
    """Compute each station's mean count (`level`) and weighted sums by hour of day (`rhythm`).

    Smoothing each count over three hours reduces noise in short histories.
    """
    shift, actual = F.col("shift"), F.col("actual")
    weight = F.when(shift == 0, _OWN_WEIGHT).otherwise(1)
    hour_entries = F.collect_list(
        F.struct("slot", F.struct("weight", "bikes", "empty"))
    )
    level = F.sum("bikes") / F.sum("weight")
    return (
        hourly.withColumn("shift", F.explode(F.lit([-1, 0, 1])))
        .groupBy(*STATION_KEY, F.pmod(F.col("hour") + shift, 24).alias("slot"))
        .agg(
            F.sum(weight).alias("weight"),
            F.sum(weight * actual).alias("bikes"),
            F.sum(F.when(actual == 0, weight)).alias("empty"),
        )
        .groupBy(*STATION_KEY)
        .agg(level.alias("level"), F.map_from_entries(hour_entries).alias("rhythm"))
    )


def _smoothed_hourly_mean(
    hour_stats: Column, sum_field: str, own: Column, prior: Column
) -> Column:
    """Return the weighted mean for an hour of the day, smoothed by `prior` with weight 1.

    A training row's `own` value is excluded to prevent target leakage, which would make the model
    rely too heavily on this feature.
    """
    own_weight = F.when(F.col("training"), _OWN_WEIGHT).otherwise(0)
    leave_one_out_sum = zero_if_null(hour_stats[sum_field]) - own_weight * own
    return (leave_one_out_sum + prior) / (
        zero_if_null(hour_stats["weight"]) - own_weight + 1
    )


def _fit_and_score(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    label: Column,
    features: list[Column],
    untrained: Column,
) -> Column:
    """Fit the model and return its linear score, or `untrained` if there is no training data.

    Coefficients are rounded so that results do not depend on task completion order.
    """
    training = df.filter("training")
    if training.isEmpty():
        return untrained
    examples = training.select(
        label.cast("double"), array_to_vector(F.array(*features))
    )
    model = estimator.fit(examples.toDF("label", "features"))
    intercept, *weights = (
        round(float(w), 6) for w in (model.intercept, *model.coefficients)
    )
    return intercept + sum(
        weight * feature for weight, feature in zip(weights, features)
    )


def _select_forecasts(df: DataFrame, label: Column, prediction: Column) -> DataFrame:
    hour_start = F.timestamp_seconds(F.col("hour") * HOUR_S).alias("hour_start")
    return df.filter("forecast").select(
        *STATION_KEY, hour_start, "earlier", label, prediction
    )
