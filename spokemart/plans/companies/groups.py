"""Group networks that are linked, directly or transitively, by shared operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.operators.graphs import label_components
from spokemart.operators.joins import lookup_join
from spokemart.plans.mart.build import transform_networks
from spokemart.storage.scratch import materialize


def build_operator_groups(networks: DataFrame) -> DataFrame:
    """Return each network with its group's lowest network id, network count and country count.

    A company's networks are linked to one representative rather than pairwise, so even the largest
    operator adds only one edge per network.
    """
    network_attrs = transform_networks(networks).select(
        "network_id", "country", "company"
    )
    nodes = materialize(network_attrs.withColumn("id", F.monotonically_increasing_id()))
    company_links = nodes.select(
        F.col("id").alias("src"), F.explode("company").alias("name")
    )
    company_links = company_links.filter(F.col("name") != "")
    representatives = company_links.groupBy("name").agg(F.min("src").alias("dst"))

    components = label_components(
        nodes, lookup_join(company_links, representatives, ["name"])
    )
    group_stats = components.groupBy("component").agg(
        F.min("network_id").alias("group_id"),
        F.count("*").alias("group_networks"),
        F.count_distinct("country").alias("group_countries"),
    )
    members = components.select("network_id", "component")
    return lookup_join(members, group_stats, ["component"]).drop("component")
