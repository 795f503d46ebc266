"""DuckDB SQL equivalents of the ingestion queries."""

from spokemart.plans import sql_terms as t

SCAN_NETWORKS = t.statement(
    t.FILE_NETWORKS,
    """SELECT snapshot_date, file_name, pos,
        CASE
            WHEN is_object IS NOT TRUE THEN 'not_object'
            WHEN id IS NULL THEN 'no_id'
            WHEN row_number() OVER (PARTITION BY snapshot_date, id ORDER BY file_name, pos) = 1
                THEN 'kept'
            ELSE 'duplicate'
        END AS fate,
        id, name, system, ebikes, scooters
    FROM file_networks
    UNION ALL BY NAME
    SELECT snapshot_date, file_name, -1 AS pos, 'bad_file' AS fate FROM bad_pages""",
)

SCAN_STATIONS = t.statement(
    t.FILE_STATIONS,
    """SELECT snapshot_date, file_name, pos, network_id, id, name, latitude, longitude, timestamp,
        CASE WHEN accepted THEN bikes END AS bikes, CASE WHEN accepted THEN free END AS free,
        accepted, extra
    FROM file_stations""",
)

TRIAGE_STATION_FILES = t.statement(
    t.elements_cte("elements", "station_files", "stations"),
    """counted AS (
        SELECT snapshot_date, file_name, count(*) AS total,
            count(*) FILTER (WHERE json_type(element) = 'OBJECT') AS objects
        FROM elements WHERE file_name LIKE '%.json' GROUP BY ALL)""",
    f"""SELECT snapshot_date, file_name,
        CASE WHEN file_name LIKE '%.json' THEN {t.NETWORK_ID_FROM_FILE_NAME} END AS network_id,
        CASE
            WHEN file_name NOT LIKE '%.json' THEN 'ignored'
            WHEN NOT json_valid(body) THEN 'corrupt'
            WHEN {t.json_type_at("body", None)} <> 'OBJECT'
                OR {t.json_type_at("body", "stations")} NOT IN ('NULL', 'ARRAY') THEN 'wrong_shape'
            WHEN total IS NULL THEN 'empty'
            ELSE 'ok'
        END AS status,
        coalesce(objects, 0) AS records, coalesce(total - objects, 0) AS bad_elements
    FROM station_files LEFT JOIN counted USING (snapshot_date, file_name)""",
)

LOAD_NETWORKS = t.statement(
    t.LOADABLE_NETWORKS,
    f"""SELECT {t.NETWORK_COLUMNS} FROM loadable_networks
    QUALIFY row_number() OVER (PARTITION BY id {t.FILE_PRECEDENCE}) = 1""",
)

LOAD_STATIONS = t.statement(
    t.LOADABLE_STATIONS,
    f"""SELECT {t.STATION_COLUMNS} FROM loadable_stations
    QUALIFY row_number() OVER (PARTITION BY network_id, station_id {t.FILE_PRECEDENCE}) = 1""",
)

STATION_KEYS = t.statement(
    t.RECORDS,
    """SELECT record_id, network_id, station_id, id IS NULL AS hashed, latitude, longitude
    FROM records""",
)

DEDUP_NETWORKS = t.statement(
    t.DEDUPED_NETWORKS,
    f"""variants AS (
        SELECT load_date, {t.NETWORK_COLUMNS}, count(*) AS size
        FROM network_records GROUP BY ALL)""",
    """counted AS (
        SELECT load_date, id, sum(size)::BIGINT AS copies, count(*) > 1 AS conflicting
        FROM variants GROUP BY ALL)""",
    """SELECT load_date, id, record_id, k.* EXCLUDE (load_date, id, record_id), copies, conflicting
    FROM kept_networks k JOIN counted USING (load_date, id)""",
)

DEDUP_STATIONS = t.statement(
    t.DEDUPED_STATIONS,
    """SELECT load_date, network_id, station_id, k.record_id, k.name, k.latitude, k.longitude,
        k.timestamp, k.bikes, k.free, count(*) AS copies,
        bool_or(c.bikes IS DISTINCT FROM k.bikes OR c.free IS DISTINCT FROM k.free) AS conflicting
    FROM kept_stations k JOIN records c USING (load_date, network_id, station_id)
    WHERE c.accepted GROUP BY ALL""",
)

UPSERT_NETWORKS = t.statement(t.MERGED_NETWORKS, "SELECT * FROM merged_networks")

UPSERT_STATIONS = t.statement(t.MERGED_STATIONS, "SELECT * FROM merged_stations")

NORMALIZE_TIMESTAMPS = f"""
    SELECT record_id, {t.parse_timestamp("timestamp")} AS instant,
        CASE
            WHEN timestamp IS NULL THEN 'missing'
            WHEN instant IS NULL THEN 'unreadable'
            WHEN TRY_CAST(timestamp AS DOUBLE) >= 1e11 THEN 'epoch_ms'
            WHEN TRY_CAST(timestamp AS DOUBLE) < 1e11 THEN 'epoch_s'
            WHEN timestamp LIKE '%/%' THEN 'day_first'
            ELSE 'iso'
        END AS form,
        coalesce({t.trimmed("timestamp")} LIKE '%+00:00Z', false) AS repaired
    FROM station_records"""

FLATTEN_STATION_EXTRA = f"SELECT record_id, {t.TYPED_EXTRA} FROM station_records"
