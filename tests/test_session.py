"""Test session cloning and concurrent actions."""

import threading

import pytest
from pyspark.sql import SparkSession

from spokemart.session import session_with_settings, run_concurrently

OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"


def test_cloned_session_inherits_config_without_modifying_original(spark):
    # Calling getOrCreate() on a running session adds even application-level settings to its config.
    SparkSession.builder.config("spark.task.cpus", "1").getOrCreate()
    original_value = spark.conf.get(OPEN_COST_SETTING)
    for region in ("north", "south"):
        spark.conf.set("fs.example.region", region)
        clone = session_with_settings(spark, {OPEN_COST_SETTING: "1k"})
        assert (
            clone.conf.get("fs.example.region"),
            clone.conf.get(OPEN_COST_SETTING),
        ) == (region, "1k")
    assert (
        spark.conf.get(OPEN_COST_SETTING)
        == SparkSession.active().conf.get(OPEN_COST_SETTING)
        == original_value
    )


def test_actions_run_concurrently_and_inherit_local_properties(spark):
    start_barrier = threading.Barrier(2, timeout=30)

    def action():
        start_barrier.wait()
        return spark.sparkContext.getLocalProperty("caller")

    spark.sparkContext.setLocalProperty("caller", "test")
    assert run_concurrently(spark, action, action) == ["test", "test"]
    assert run_concurrently(spark) == []


def test_one_failing_action_does_not_stop_the_others(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
