"""Validate sketch estimates against exact results and models against held-out labels."""

import re
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokemart.plans.models import depots, ebikes, forecast, patterns
from spokemart.plans.models import queries as models
from spokemart.plans.models import sql as models_sql
from spokemart.plans.usage import queries as usage
from spokemart.plans.usage import sketches
from spokemart.plans.usage import sql as usage_sql
from spokemart.sources.tables import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    rows_of,
    run_sql,
)

KEY = ["network_id", "station_id"]


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_distinct_station_estimates_are_within_tolerance(spark, data_dir):
    estimated = {
        row[:3]: row[3:]
        for row in rows_of(usage.approx_active_stations(spark, data_dir))
    }
    sql_result = run_sql(data_dir, usage_sql.EXACT_ACTIVE_STATIONS)
    exact = {row[:3]: row[3:] for row in rows_of(sql_result)}
    assert estimated.keys() == exact.keys()
    for group, counts in exact.items():
        assert estimated[group] == pytest.approx(counts, rel=0.05, abs=2)


def test_sketches_merge_over_date_ranges_and_ignore_duplicates(spark, tmp_path):
    networks = create_df(spark, "networks", [("a",)])
    ids_df = spark.range(120_000).selectExpr(
        "'a' AS network_id",
        "date_add('2026-03-01', int(id DIV 40000)) AS load_date",
        "string(id - id DIV 40000 * 20000) AS id",
    )
    records = create_df(spark, "station_records", []).unionByName(
        ids_df, allowMissingColumns=True
    )
    table = sketches.sketch_table(spark, str(tmp_path))
    estimates = []
    for input_df in (records.coalesce(1), records.union(records).repartition(7)):
        sketches.write_station_sketches(table, input_df, networks)
        estimates.append(
            rows_of(sketches.active_stations(table.read()).drop("records"))
        )
    assert estimates[0] == estimates[1]
    merged = sketches.estimate_distinct_stations(
        table.read(), date(2026, 3, 2), date(2026, 3, 3)
    )
    assert merged.first().stations == pytest.approx(60_000, rel=0.05)


def test_fill_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in rows_of(run_sql(data_dir, usage_sql.SORTED_FILLS))
    }
    estimated = rows_of(usage.approx_fill_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimated} == {
        k: len(fills) for k, fills in exact.items()
    }
    for country, day, size, *quantiles in estimated:
        fills = exact[country, day]
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            ranks = range(bisect_left(fills, value) + 1, bisect_right(fills, value) + 1)
            assert (
                min(abs(rank - probability * size) for rank in ranks) <= 0.01 * size + 1
            )


def test_forecasts_outperform_naive_baseline(spark, sample_dir):
    result = models.forecast_bikes(spark, sample_dir)
    assert_matches_sql(result.drop("predicted"), sample_dir, models_sql.FORECAST_HOURS)
    pdf = result.toPandas()
    assert pdf.predicted.between(0, 2000).all()
    error = (pdf.predicted - pdf.actual).abs()
    naive_error = (pdf.earlier - pdf.actual).abs()
    assert error.mean() <= 0.8 * naive_error.mean()


def test_forecasts_are_deterministic_and_do_not_leak_future_data(spark, tiny_dir):
    polls = read_table(spark, tiny_dir, "station_polls")
    is_future = "reported_at >= timestamp'2026-03-10 22:00:00Z' AND free_bikes BETWEEN 0 AND 900"
    modified_polls = polls.withColumn(
        "free_bikes", F.expr(f"free_bikes + IF({is_future}, 40, 0)")
    )
    is_first_hour = "hour_start = timestamp'2026-03-11 00:00:00Z'"
    expected, actual = (
        rows_of(
            forecast.forecast_bikes(input_df).where(is_first_hour), *KEY, "predicted"
        )
        for input_df in (polls, modified_polls.repartition(5))
    )
    assert expected and expected == actual


@pytest.mark.parametrize("history_days", [0, 2])
def test_forecasts_handle_unseen_stations_and_single_class_history(spark, history_days):
    start = datetime(2026, 3, 11)
    hours = [("old", hour) for hour in range(-24 * history_days, 6)] + [
        ("new", 0),
        ("new", 3),
    ]
    times = [(station, start + timedelta(hours=hour)) for station, hour in hours]
    polls = create_df(
        spark, "station_polls", [(i, "n", s, t, t, 4) for i, (s, t) in enumerate(times)]
    )
    is_unseen = "station_id = 'new'"
    assert forecast.forecast_bikes(polls).where(
        is_unseen
    ).first().predicted == pytest.approx(4)
    assert (
        0 <= forecast.predict_stockout_risk(polls).where(is_unseen).first().risk < 0.1
    )


def test_stockout_risk_meets_auc_and_brier_score_thresholds(spark, sample_dir):
    result = models.stockout_risk(spark, sample_dir)
    query = f"SELECT * EXCLUDE (actual), actual = 0 AS was_empty FROM ({models_sql.FORECAST_HOURS})"
    assert_matches_sql(result.drop("risk"), sample_dir, query)
    pdf = result.toPandas()
    assert pdf.risk.between(0, 1).all()
    assert area_under_curve(pdf.was_empty, pdf.risk) >= 0.9
    assert ((pdf.risk - pdf.was_empty) ** 2).mean() < pdf.was_empty.var(ddof=0)


def test_every_known_station_gets_an_ebike_probability(spark, data_dir):
    result = models.infer_ebike_flag(spark, data_dir)
    assert_matches_sql(result.drop("probability"), data_dir, models_sql.EBIKE_LABELS)
    assert result.toPandas().probability.between(0, 1).all()


def test_ebike_model_meets_auc_threshold_without_network_label_leakage(
    spark, sample_dir
):
    networks, stations = read_tables(spark, sample_dir, "networks", "stations")
    before = (
        ebikes.infer_ebike_flag(networks, stations)
        .toPandas()
        .set_index(KEY)
        .sort_index()
    )
    labelled = before.dropna()
    assert (
        area_under_curve(labelled.has_ebikes.astype(bool), labelled.probability) >= 0.7
    )

    network_id = labelled.groupby("network_id").has_ebikes.sum().astype(int).idxmax()
    flipped_extra = F.regexp_replace(
        "extra", '"has_ebikes": true', '"has_ebikes": false'
    )
    new_extra = F.when(F.col("network_id") == network_id, flipped_extra).otherwise(
        F.col("extra")
    )
    after = ebikes.infer_ebike_flag(
        networks, stations.withColumn("extra", new_extra)
    ).toPandas()
    after = after.set_index(KEY).sort_index()
    assert after.probability[network_id].equals(before.probability[network_id])
    assert not after.probability.equals(before.probability)


def test_usage_clusters_explain_half_the_variance(spark, sample_dir):
    result = models.usage_pattern_clusters(spark, sample_dir)
    expected = run_sql(sample_dir, models_sql.DAILY_PROFILES)
    assert_same_rows(
        rows_of(result.drop("cluster")), rows_of(expected.drop_columns("fills"))
    )
    pdf = result.toPandas().merge(expected.to_pandas(), on=KEY)
    fills = np.stack(pdf.fills)
    profiles = pd.DataFrame(fills - fills.mean(axis=1, keepdims=True))
    inertia = (
        ((profiles - profiles.groupby(pdf.cluster).transform("mean")) ** 2).sum().sum()
    )
    assert set(pdf.cluster) == {0, 1, 2, 3}
    assert inertia <= ((profiles - profiles.mean()) ** 2).sum().sum() / 2


@pytest.mark.parametrize("rhythms", [[0], [0, 0], [0, 3, 3, 6]])
def test_one_cluster_per_profile_when_fewer_than_k_profiles(spark, rhythms):
    stations = [("n", str(i), None, 1.0, 1.0) for i in range(len(rhythms))]
    polls = [
        (24 * i + hour, "n", str(i), timestamp, timestamp, 9 * (hour == peak_hour), 1)
        for i, peak_hour in enumerate(rhythms)
        for hour in range(24)
        for timestamp in [datetime(2026, 3, 2, hour)]
    ]
    tables = create_df(spark, "station_polls", polls), create_df(
        spark, "stations", stations
    )
    clusters = dict(
        rows_of(patterns.cluster_by_usage(*tables), "station_id", "cluster")
    ).values()
    assert (
        len(set(clusters))
        == len(set(rhythms))
        == len(set(zip(rhythms, clusters, strict=True)))
    )


def test_detects_depots_with_names_held_out(spark, sample_dir):
    stations, polls = read_tables(spark, sample_dir, "stations", "station_polls")
    names = rows_of(stations, *KEY, "name")
    expected = {row[:2] for row in names if re.search("depot|SHED|yard", row[2] or "")}
    masked_df = stations.withColumn("name", F.lit(""))
    detected = set(
        rows_of(depots.detect_depots(masked_df, polls).where("is_depot"), *KEY)
    )
    by_threshold = set(rows_of(stations.where("bikes >= 1000"), *KEY))
    assert by_threshold < detected <= expected
    assert len(detected) >= 0.9 * len(expected)

    # The names overlap with the detector's keywords, so this only shows that including them
    # does not degrade detection.
    with_names = set(
        rows_of(depots.detect_depots(stations, polls).where("is_depot"), *KEY)
    )
    assert detected <= with_names <= expected


def test_single_weak_signal_does_not_flag_a_depot(spark):
    cases = [("Old Depot Road", 5, 9), ("Central", 150, 50), ("Spiking", 4, 9)]
    cases += [("Werkstatt 2", None, 0), ("Hidden", 300, 0), (None, None, None)]
    cases += [(f"Plain {n}", 8, 8) for n in range(9)]
    rows = [
        ("n", str(name), name, None, None, None, bikes, free)
        for name, bikes, free in cases
    ]
    times = [datetime(2026, 3, 2, hour) for hour in range(5)]
    polls = [
        (i, "n", "Spiking", t, t, 5000 if i == 2 else 4) for i, t in enumerate(times)
    ]
    tables = create_df(spark, "stations", rows), create_df(
        spark, "station_polls", polls
    )
    result = depots.detect_depots(*tables)
    assert result.count() == len(rows)
    assert rows_of(result.where("is_depot"), "name", "signs") == [
        ("Hidden", "dwarfs_network,no_free_docks"),
        ("Werkstatt 2", "name,no_free_docks"),
    ]
