"""Entity resolution for stations whose hashed key changed after a rename or relocation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.functions.geo import POSITION, to_cartesian, has_valid_coordinates
from spokemart.operators.graphs import label_components
from spokemart.operators.joins import lookup_join
from spokemart.operators.proximity import CELL_LIMIT, find_within_radius
from spokemart.plans.ingest.records import get_accepted_stations
from spokemart.schemas import STATION_KEY
from spokemart.storage.scratch import materialize

_SITE_KEY = [*POSITION, "closing", "scope"]


def build_identity_chains(
    records: DataFrame,
    max_gap_days: int = 3,
    max_move_m: float = 100,
    cell_limit: int = CELL_LIMIT,
) -> DataFrame:
    """Return each hashed key with the `origin_id` and length of its identity chain.

    A key succeeds a same-network key last seen up to `max_gap_days` before it appeared if it has
    the same coordinates (renamed), or has the same name and is within `max_move_m` (relocated).
    """
    keys = materialize(_summarize_hashed_keys(records))
    candidates = materialize(_find_successor_candidates(keys, max_gap_days))
    nodes = keys.select(
        "id",
        *STATION_KEY,
        F.col("first_seen.load_date").alias("first_load"),
        F.col("last_seen.load_date").alias("last_load"),
    )
    labelled_nodes = label_components(
        nodes, _build_successor_edges(candidates, max_move_m, cell_limit)
    )
    chains = labelled_nodes.groupBy("component").agg(
        F.min(F.struct("first_load", "station_id"))["station_id"].alias("origin_id"),
        F.count("*").alias("chain_keys"),
    )
    return lookup_join(labelled_nodes, chains, ["component"]).drop("id", "component")


def _summarize_hashed_keys(records: DataFrame) -> DataFrame:
    """Return each hashed key's first and last deduplicated record and an even graph node `id`."""
    observation = F.struct("load_date", F.trim("name").alias("name"), *POSITION)
    return (
        get_accepted_stations(records.filter(F.isnull("id")))
        .groupBy(*STATION_KEY)
        .agg(
            F.min_by(observation, F.struct("load_date", "record_id")).alias(
                "first_seen"
            ),
            F.min_by(
                observation, F.struct(-F.unix_date("load_date"), "record_id")
            ).alias("last_seen"),
        )
        .withColumn("id", 2 * F.monotonically_increasing_id())
    )


def _find_successor_candidates(keys: DataFrame, max_gap_days: int) -> DataFrame:
    """Return the keys' closing and opening events whose `scope` contains both event types.

    `scope` is the blocking key: network, opening date, and either the coordinates or the name. A
    closing event is repeated for each day on which a successor could open.
    """
    gap_days = F.explode(F.sequence(F.lit(1), F.lit(max_gap_days)))
    closings = keys.select(
        "id", "network_id", "last_seen.*", gap_days.alias("gap_days")
    )
    openings = keys.select(
        "id", "network_id", "first_seen.*", F.lit(0).alias("gap_days")
    )
    position_key = F.concat_ws(
        " ", F.lit("spot"), *[F.col(coordinate) + 0.0 for coordinate in POSITION]
    )
    name_key = F.concat(F.lit("name "), F.nullif("name", F.lit("")))
    scope = F.struct(
        "network_id", F.date_add("load_date", "gap_days").alias("day"), "clue"
    )
    events = (
        closings.unionByName(openings)
        .filter(has_valid_coordinates())
        .withColumn("clue", F.explode(F.array_compact(F.array(position_key, name_key))))
        .withColumns(
            {"key": F.col("id"), "closing": F.col("gap_days") > 0, "scope": scope}
        )
        .select("key", *_SITE_KEY)
    )
    scopes = events.groupBy("scope").agg(
        (F.min("closing") != F.max("closing")).alias("has_both")
    )
    return lookup_join(events, scopes.filter("has_both"), ["scope"], "left_semi")


def _build_successor_edges(
    candidates: DataFrame, max_move_m: float, cell_limit: int
) -> DataFrame:
    """Build edges that connect predecessors to successors without enumerating every pair.

    Keys with the same position, event type and scope form one site with an odd id. Sites link to
    each other and each key links only to its site, so a thousand keys renamed at one location
    need two thousand edges rather than a million.
    """
    site_id = (2 * F.monotonically_increasing_id() + 1).alias("id")
    sites = materialize(
        candidates.select(*_SITE_KEY).distinct().select("*", site_id, *to_cartesian())
    )
    closing_sites = sites.filter(F.col("closing"))
    opening_sites = sites.filter(~F.col("closing"))
    site_edges = find_within_radius(
        closing_sites, opening_sites, max_move_m, cell_limit=cell_limit
    ).edges()
    linked_site_ids = site_edges.select(
        F.explode(F.array("src", "dst")).alias("id")
    ).distinct()
    key_to_site = lookup_join(
        candidates, sites.join(linked_site_ids, "id", "left_semi"), _SITE_KEY
    )
    return site_edges.union(key_to_site.select("key", "id"))
