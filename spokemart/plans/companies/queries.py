"""Entry points for the operator queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokemart.plans.companies import groups, names
from spokemart.sources.tables import read_table


def operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group networks into connected components linked by shared operators.

    Returns one row per network. A network with no shared operator forms its own group.
    """
    return groups.build_operator_groups(read_table(spark, data_dir, "networks"))


def resolve_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each operator spelling to its canonical name and total network and country counts.

    Each operator is counted once, whereas the international companies card counts each spelling.
    """
    return names.resolve_names(read_table(spark, data_dir, "networks"))
