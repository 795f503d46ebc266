"""Key derivation for networks and stations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokemart.functions.columns import ColumnOrName, as_column, remembered
from spokemart.functions.numbers import format_double


@remembered
def station_key(
    network_id: ColumnOrName,
    own_id: ColumnOrName,
    name: ColumnOrName,
    latitude: ColumnOrName,
    longitude: ColumnOrName,
) -> Column:
    """Return the source station id, or else the MD5 of `network_id|name|latitude|longitude`.

    Coordinates are doubles, so `1` and `1.0` give the same key. Null parts are formatted as `None`.
    Stored tables use this key, so any change to the format would duplicate their stations.
    """
    parts = (network_id, name, format_double(latitude), format_double(longitude))
    formatted_parts = [F.coalesce(part, F.lit("None")) for part in parts]
    return F.coalesce(own_id, F.md5(F.concat_ws("|", *formatted_parts)))


def network_id_from_file_name(file_name: ColumnOrName) -> Column:
    """Strip `.json` and one leading `stations_` from a file name; null for other extensions."""
    stem = F.regexp_extract(file_name, r"(?s)^(?:stations_)?(.*)\.json\z", 1)
    return F.when(as_column(file_name).endswith(".json"), stem)
