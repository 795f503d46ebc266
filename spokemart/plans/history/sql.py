"""DuckDB reference SQL for the history queries."""

from spokemart.plans import sql_terms as t

_LOAD_DATE_WINDOW = (
    "OVER (PARTITION BY network_id, station_id ORDER BY load_date NULLS FIRST)"
)


def _changed_columns_sql(column_names: str) -> str:
    columns = sorted(column_names.split())
    cases = (f"CASE WHEN a.{n} IS DISTINCT FROM b.{n} THEN '{n}' END" for n in columns)
    return f"concat_ws(',', {', '.join(cases)})"


_CHANGED_NETWORK_COLUMNS = _changed_columns_sql(
    "name location href company system gbfs_href source license ebikes scooters instances"
)

DIRECTORY_DIFF = t.statement(
    t.DEDUPED_NETWORKS,
    "newest AS (FROM kept_networks WHERE load_date = (SELECT max(load_date) FROM network_records))",
    f"""SELECT id,
        CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'missing' ELSE 'changed' END
            AS difference,
        CASE WHEN difference = 'changed' THEN {_CHANGED_NETWORK_COLUMNS} ELSE '' END AS changed_columns,
        a.name AS old_name, b.name AS new_name
    FROM networks a FULL JOIN newest b USING (id)
    WHERE difference <> 'changed' OR changed_columns <> ''""",
)

# Pair each deduplicated record `b` with the row `a` that it overwrites.
_OVERWRITES = f"""overwrites AS (
    SELECT load_date, network_id, station_id, record_id, lag(r) {_LOAD_DATE_WINDOW} AS a, r AS b
    FROM station_rows r QUALIFY load_date IS NOT NULL)"""

STATION_CHANGE_FEED = t.statement(
    t.MERGED_STATIONS,
    _OVERWRITES,
    f"""SELECT load_date, network_id, station_id,
        CASE WHEN a.station_id IS NULL THEN 'insert' ELSE 'update' END AS action,
        CASE WHEN action = 'insert' THEN ''
            ELSE {_changed_columns_sql("name latitude longitude timestamp bikes free extra")} END
            AS changed_columns,
        a.bikes AS old_bikes, b.bikes AS new_bikes
    FROM overwrites WHERE action = 'insert' OR changed_columns <> ''""",
)

STALE_OVERWRITES = t.statement(
    t.MERGED_STATIONS,
    _OVERWRITES,
    f"""SELECT load_date, network_id, station_id, record_id,
        {t.parse_timestamp("a.timestamp")} AS old_time, {t.parse_timestamp("b.timestamp")} AS new_time
    FROM overwrites WHERE new_time < old_time""",
)

NETWORK_GROWTH = t.statement(
    t.DEDUPED_STATIONS,
    """deliveries AS (
        SELECT network_id, load_date, list(station_id) AS now,
            lag(load_date) OVER loads AS previous_date, lag(list(station_id)) OVER loads AS earlier
        FROM kept_stations GROUP BY network_id, load_date
        WINDOW loads AS (PARTITION BY network_id ORDER BY load_date))""",
    f"""SELECT network_id, load_date, len(now) AS stations, previous_date,
        CASE WHEN earlier IS NOT NULL
            THEN len(now) - len(list_intersect(now, earlier)) END AS opened,
        len(earlier) - len(list_intersect(now, earlier)) AS closed,
        {t.percentage("opened - closed", "len(earlier)")} AS growth_pct
    FROM deliveries""",
)

STATION_VERSIONS = t.statement(
    t.DEDUPED_STATIONS,
    f"""tracked AS (
        SELECT network_id, station_id, load_date, {t.trimmed("name")} AS name, latitude, longitude,
            {t.int_at("extra", "slots")} AS slots, row_number() {_LOAD_DATE_WINDOW} AS number,
            count(*) OVER (PARTITION BY network_id, station_id) AS total
        FROM kept_stations)""",
    f"""starts AS (
        SELECT * FROM tracked
        QUALIFY lag((name, latitude, longitude, slots)) {_LOAD_DATE_WINDOW}
            IS DISTINCT FROM (name, latitude, longitude, slots))""",
    f"""SELECT network_id, station_id, (row_number() {_LOAD_DATE_WINDOW})::INTEGER AS version,
        load_date AS valid_from, lead(load_date) {_LOAD_DATE_WINDOW} AS valid_to,
        name, latitude, longitude, slots,
        coalesce(lead(number) {_LOAD_DATE_WINDOW}, total + 1) - number AS loads
    FROM starts""",
)

RETIRE_VANISHED_STATIONS = t.statement(
    t.MERGED_STATIONS,
    "deliveries AS (SELECT DISTINCT network_id, load_date FROM kept_stations)",
    """SELECT network_id, station_id, name, bikes, last_load FROM merged_stations s
    WHERE 3 <= (SELECT count(*) FROM deliveries d
        WHERE d.network_id = s.network_id AND (last_load IS NULL OR load_date > last_load))""",
)

STATION_IDENTITY_CHAINS = t.statement(
    t.DEDUPED_STATIONS,
    """sightings AS (
        SELECT *, min(load_date) OVER station AS first_load,
            max(load_date) OVER station AS last_load
        FROM kept_stations WHERE id IS NULL
        WINDOW station AS (PARTITION BY network_id, station_id))""",
    f"""links AS (
        SELECT a.network_id, unnest([a.station_id, b.station_id]) AS station_id,
            unnest([b.station_id, a.station_id]) AS other_id
        FROM sightings a JOIN sightings b USING (network_id)
        WHERE a.load_date = a.last_load AND b.load_date = b.first_load
            AND b.first_load - a.last_load BETWEEN 1 AND 3
            AND {t.is_located("a.latitude", "a.longitude")}
            AND {t.is_located("b.latitude", "b.longitude")}
            AND (a.latitude = b.latitude AND a.longitude = b.longitude
                OR nullif({t.trimmed("a.name")}, '') = {t.trimmed("b.name")}
                    AND {t.DISTANCE_A_TO_B_M} <= 100))""",
    """station_keys AS (
        SELECT DISTINCT network_id, station_id, first_load, last_load FROM sightings)""",
    """reach AS (
        SELECT network_id, station_id, first_load AS since, station_id AS relative FROM station_keys
        UNION
        SELECT network_id, other_id, since, relative
        FROM reach JOIN links USING (network_id, station_id))""",
    """SELECT network_id, station_id, first_load, last_load,
        first(relative ORDER BY since, relative) AS origin_id, count(*) AS chain_keys
    FROM station_keys JOIN reach USING (network_id, station_id) GROUP BY ALL""",
)
