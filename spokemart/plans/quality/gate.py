"""Reconcile a staged mart with its sources.

The checks are intentionally asymmetric. The source side counts values that are *present* and the
mart side counts values that *parsed*, so a feed that starts sending `"renting": "yes"` blocks
publication instead of silently producing nulls.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spokemart.functions.columns import alias_columns, zero_if_null
from spokemart.functions.json_text import member_text
from spokemart.functions.text import flag
from spokemart.functions.times import instant
from spokemart.operators.joins import lookup_join
from spokemart.schemas import STATION_KEY

log = logging.getLogger(__name__)

# Maps each station check to its `count_present_by_network` column and the mart column it counts.
_STATION_CHECKS = {
    "stations": ("stations", "station_id"),
    "free_bikes": ("with_bikes", "free_bikes"),
    "renting": ("with_renting", "renting"),
    "timestamp": ("with_timestamp", "timestamp"),
}

# Fields that fail the gate when present but unparseable, mapped to their parsers.
GATED_FIELDS = {"renting": flag, "timestamp": instant}


class GateFailed(RuntimeError):
    """Raised when a candidate fails the gate. `checks` holds the sorted names of failed checks."""

    def __init__(self, failed: list[Row]) -> None:
        self.checks = [check.check_name for check in failed]
        details = (
            f"{c.check_name} (expected {c.expected}, found {c.actual})" for c in failed
        )
        super().__init__(
            f"The mart does not match its sources in {', '.join(details)}."
        )


def count_present_by_network(stations: DataFrame) -> DataFrame:
    """Count stations and non-null checked values per network, including unparseable values."""
    return stations.groupBy("network_id").agg(
        F.count("*").alias("stations"),
        F.count("bikes").alias("with_bikes"),
        F.count(member_text("extra", "renting")).alias("with_renting"),
        F.count("timestamp").alias("with_timestamp"),
    )


def compute_source_metrics(networks: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each check's `expected` mart count and the count excluded as `orphans`."""
    directory = networks.select(
        F.col("id").alias("network_id"), F.lit(True).alias("listed")
    )
    network_counts = count_present_by_network(stations).join(
        directory, "network_id", "full"
    )
    is_listed = F.isnotnull("listed")
    counts = {"networks": {"expected": F.count_if(is_listed), "orphans": F.lit(0)}}
    for check, (count_col, _) in _STATION_CHECKS.items():
        counts[check] = {
            "expected": zero_if_null(F.sum(F.when(is_listed, F.col(count_col)))),
            "orphans": zero_if_null(F.sum(F.when(~is_listed, F.col(count_col)))),
        }
    return _aggregate_checks(network_counts, counts)


def compute_mart_metrics(candidate: DataFrame) -> DataFrame:
    """Return each check's `actual` count in the candidate mart."""
    counts = {"networks": F.count_distinct("network_id"), "rows": F.count("*")}
    counts |= {check: F.count(column) for check, (_, column) in _STATION_CHECKS.items()}
    return _aggregate_checks(
        candidate, {check: {"actual": count} for check, count in counts.items()}
    )


def reconcile(
    networks: DataFrame,
    stations: DataFrame,
    mart_files: DataFrame,
    candidate: DataFrame,
) -> DataFrame:
    """Run the six reconciliation checks, scanning each input once.

    Each row has `check_name`, `expected`, `actual`, `passed` and `orphans`.
    """
    file_metrics = _aggregate_checks(
        mart_files, {"rows": {"expected": F.count("*"), "orphans": F.lit(0)}}
    )
    passed = F.col("expected") == F.col("actual")
    return (
        compute_source_metrics(networks, stations)
        .union(file_metrics)
        .join(compute_mart_metrics(candidate), "check_name")
        .select("check_name", "expected", "actual", passed.alias("passed"), "orphans")
    )


def enforce_checks(checks: DataFrame) -> None:
    """Log each check result. If any failed, raise a single `GateFailed` listing them all."""
    results = sorted(checks.collect())
    for check in results:
        log.info("Check %s", check.asDict())
    failed = [check for check in results if not check.passed]
    if failed:
        raise GateFailed(failed)


def select_gated_values(stations: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select the station key, `passthrough_cols` and the raw text of the gated fields."""
    renting = member_text("extra", "renting").alias("renting")
    return stations.select(*STATION_KEY, *passthrough_cols, renting, "timestamp")


def offenders(networks: DataFrame, values: DataFrame) -> DataFrame:
    """Return the values from `select_gated_values` that fail the gate, as `field` and `raw_value`.

    Orphan stations are excluded because they never fail the gate.
    """
    id_cols = [name for name in values.columns if name not in GATED_FIELDS]
    unparseable = {
        name: F.when(parse(name).isNull(), F.col(name))
        for name, parse in GATED_FIELDS.items()
    }
    unpivoted = values.withColumns(unparseable).unpivot(
        id_cols, list(GATED_FIELDS), "field", "raw_value"
    )
    network_ids = networks.select(F.col("id").alias("network_id"))
    return lookup_join(
        unpivoted.filter(F.isnotnull("raw_value")),
        network_ids,
        ["network_id"],
        "left_semi",
    )


def _aggregate_checks(
    df: DataFrame, counts: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Compute the aggregates for all checks in one pass and return one row per check."""
    checks = [
        F.struct(F.lit(check).alias("check_name"), *alias_columns(aggregates))
        for check, aggregates in counts.items()
    ]
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
