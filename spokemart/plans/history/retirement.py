"""Archive stations that no longer appear in their feeds, removing them from the upsert-only base table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokemart.operators.joins import lookup_join
from spokemart.operators.ranking import top_n_per_key
from spokemart.plans.ingest.records import get_accepted_stations
from spokemart.schemas import STATION_KEY
from spokemart.storage.scratch import materialize
from spokemart.storage.tables import Table

# A feed may omit a station from one or two loads by mistake.
MISSED_LOADS_THRESHOLD = 3


def retire_stations(
    stations: Table,
    archive: Table,
    records: DataFrame,
    missed_loads: int = MISSED_LOADS_THRESHOLD,
) -> None:
    """Archive the stations missing from all of their network's latest `missed_loads` loads.

    Both tables have a `last_load` column, and `records` must already be applied to `stations`. The
    archive is committed first, so a failure between commits leaves rows in both tables rather than
    losing them, and the next run completes the move. Stations that reappear are unarchived.
    """
    loads = get_accepted_stations(records).select("network_id", "load_date").distinct()
    latest_loads = top_n_per_key(
        loads, ["network_id"], [F.desc("load_date")], missed_loads
    )
    cutoffs = materialize(latest_loads.filter(F.col("place") == missed_loads))
    is_inactive = F.isnull("last_load") | (F.col("last_load") < F.col("load_date"))

    current = stations.read()
    retired = lookup_join(current, cutoffs, ["network_id"], "left_semi", is_inactive)
    archive.update(
        lambda stored: lookup_join(stored, current, STATION_KEY, "left_anti").union(
            retired
        )
    )
    stations.update(
        lambda stored: lookup_join(
            stored, cutoffs, ["network_id"], "left_anti", is_inactive
        )
    )
