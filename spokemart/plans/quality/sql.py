"""DuckDB SQL equivalents of the quality queries."""

from spokemart.plans import sql_terms as t

_RENTING = t.text_at("extra", "renting")

# Requires the `mart` CTE.
CHECKS = f"""known AS (SELECT * FROM stations WHERE network_id IN (SELECT id FROM networks)),
    checks (check_name, expected, actual) AS (VALUES
        ('networks', (SELECT count(*) FROM networks),
            (SELECT count(DISTINCT network_id) FROM mart)),
        ('stations', (SELECT count(*) FROM known), (SELECT count(station_id) FROM mart)),
        ('free_bikes', (SELECT count(bikes) FROM known), (SELECT count(free_bikes) FROM mart)),
        ('rows', (SELECT count(*) FROM mart), (SELECT count(*) FROM mart)),
        ('renting', (SELECT count({_RENTING}) FROM known), (SELECT count(renting) FROM mart)),
        ('timestamp', (SELECT count(timestamp) FROM known), (SELECT count(timestamp) FROM mart)))"""

QUALITY_GATE = t.statement(
    t.MART, CHECKS, "SELECT *, expected = actual AS passed FROM checks"
)

SOURCE_METRICS = t.statement(
    "known AS (SELECT * FROM stations WHERE network_id IN (SELECT id FROM networks))",
    "unknown AS (SELECT * FROM stations WHERE network_id NOT IN (SELECT id FROM networks))",
    f"""SELECT * FROM (VALUES
        ('networks', (SELECT count(*) FROM networks), 0),
        ('stations', (SELECT count(*) FROM known), (SELECT count(*) FROM unknown)),
        ('free_bikes', (SELECT count(bikes) FROM known), (SELECT count(bikes) FROM unknown)),
        ('renting', (SELECT count({_RENTING}) FROM known), (SELECT count({_RENTING}) FROM unknown)),
        ('timestamp', (SELECT count(timestamp) FROM known), (SELECT count(timestamp) FROM unknown))
    ) metrics (check_name, expected, orphans)""",
)

_LOAD_DATES = """days AS (
    SELECT load_date AS day FROM network_records UNION SELECT load_date FROM station_records)"""

ROW_FUNNEL = t.statement(
    t.DEDUPED_STATIONS,
    t.DEDUPED_NETWORKS,
    _LOAD_DATES,
    """joined AS (
        SELECT coalesce(n.load_date, s.load_date) AS load_date, n.id, s.station_id
        FROM kept_networks n FULL JOIN kept_stations s
            ON s.load_date = n.load_date AND s.network_id = n.id)""",
    """SELECT day AS load_date,
        (SELECT count(*) FROM records r WHERE r.load_date = day) AS raw_records,
        (SELECT count(*) FROM records r WHERE r.load_date = day AND NOT accepted) AS rejected,
        (SELECT count(*) FROM records r WHERE r.load_date = day AND accepted
            AND record_id NOT IN (SELECT record_id FROM kept_stations)) AS duplicates,
        (SELECT count(*) FROM kept_networks n WHERE n.load_date = day) AS networks,
        (SELECT count(*) FROM joined j WHERE j.load_date = day AND id IS NULL) AS orphans,
        (SELECT count(*) FROM joined j WHERE j.load_date = day AND station_id IS NULL) AS markers,
        (SELECT count(id) FROM joined j WHERE j.load_date = day) AS mart_rows
    FROM days""",
)

ORPHAN_NETWORKS = f"""
    SELECT network_id, count(*) AS stations, count(bikes) AS with_bikes,
        count({_RENTING}) AS with_renting, count(timestamp) AS with_timestamp,
        (SELECT min(load_date) FROM network_records WHERE id = network_id) AS first_listed
    FROM stations WHERE network_id NOT IN (SELECT id FROM networks) GROUP BY network_id"""

# Quality gate counts, aggregated over the stations in the enclosing query.
GATE_COUNTS = f"""
    count({_RENTING}) AS renting_present, count({t.parse_flag(_RENTING)}) AS renting_parsed,
    count(timestamp) AS timestamp_present, count({t.parse_timestamp("timestamp")}) AS timestamp_parsed"""

GATE_BY_LOAD = t.statement(
    t.MERGED_NETWORKS,
    t.MERGED_STATIONS,
    _LOAD_DATES,
    """listed AS (
        SELECT DISTINCT day, id AS network_id
        FROM days JOIN network_rows ON coalesce(load_date, day) <= day)""",
    """held AS (
        SELECT * FROM days JOIN station_rows ON coalesce(load_date, day) <= day
        QUALIFY row_number() OVER (
            PARTITION BY day, network_id, station_id ORDER BY load_date DESC NULLS LAST) = 1)""",
    f"""SELECT day AS load_date,
        count(DISTINCT network_id) AS networks,
        (SELECT count(*) FROM held h WHERE h.day = days.day) - count(station_id) AS orphans,
        count(station_id) AS stations, {GATE_COUNTS},
        renting_present = renting_parsed AND timestamp_present = timestamp_parsed AS passed
    FROM days LEFT JOIN listed USING (day) LEFT JOIN held USING (day, network_id) GROUP BY day""",
)

GATE_OFFENDERS = t.statement(
    t.MERGED_NETWORKS,
    t.MERGED_STATIONS,
    "known AS (SELECT * FROM merged_stations WHERE network_id IN (SELECT id FROM merged_networks))",
    f"""SELECT network_id, station_id, 'renting' AS field, {_RENTING} AS raw_value,
        last_load AS load_date
    FROM known WHERE raw_value IS NOT NULL AND {t.parse_flag("raw_value")} IS NULL
    UNION ALL
    SELECT network_id, station_id, 'timestamp', timestamp, last_load
    FROM known WHERE timestamp IS NOT NULL AND {t.parse_timestamp("timestamp")} IS NULL""",
)


def _type_name(type_expr: str, **type_names: str) -> str:
    cases = {**type_names, "UBIGINT": type_names["BIGINT"]}
    branches = " ".join(
        f"WHEN '{sql_type}' THEN '{name}'" for sql_type, name in cases.items()
    )
    return f"CASE {type_expr} {branches} END"


_JSON_TYPE = _type_name(
    "member.type",
    NULL="null",
    BOOLEAN="boolean",
    BIGINT="integer",
    DOUBLE="float",
    VARCHAR="string",
    ARRAY="array",
    OBJECT="object",
)

_PYTHON_TYPE = _type_name(
    "member.type",
    NULL="NoneType",
    BOOLEAN="bool",
    BIGINT="int",
    DOUBLE="float",
    VARCHAR="str",
    ARRAY="list",
    OBJECT="dict",
)

PROFILE_FIELDS = t.statement(
    t.elements_cte("network_elements", "network_files", "networks"),
    t.elements_cte("station_elements", "station_files", "stations"),
    """objects AS (
        SELECT *, count(*) OVER (PARTITION BY snapshot_date, dataset) AS total
        FROM (SELECT 'networks' AS dataset, * FROM network_elements
            UNION ALL SELECT 'stations', * FROM station_elements)
        WHERE file_name LIKE '%.json' AND json_type(element) = 'OBJECT')""",
    f"""SELECT snapshot_date, dataset, member.key AS field, count(*) AS records, total,
        count(*) / total * 100 AS pct,
        array_to_string(list_sort(list(DISTINCT {_PYTHON_TYPE})), ', ') AS types
    FROM objects, json_each(element) AS member GROUP BY snapshot_date, dataset, field, total""",
)

PROFILE_EXTRA_PATHS = t.statement(
    f"""walk AS (
        SELECT network_id, station_id, '$' AS place, 'object' AS kind, extra::JSON AS content
        FROM stations WHERE {t.json_type_at("extra", None)} = 'OBJECT'
        UNION ALL
        SELECT network_id, station_id,
            place || CASE kind WHEN 'array' THEN '[]' ELSE '.' || member.key END,
            {_JSON_TYPE}, member.value
        FROM walk, json_each(content) AS member WHERE kind IN ('object', 'array'))""",
    """SELECT place AS path, kind AS json_type, count(*) AS occurrences,
        count(DISTINCT (network_id, station_id)) AS stations, count(DISTINCT network_id) AS networks
    FROM walk WHERE place <> '$' GROUP BY ALL""",
)

FEED_SCHEMA_DRIFT = t.statement(
    f"objects AS (SELECT * FROM station_records WHERE {t.json_type_at('extra', None)} = 'OBJECT')",
    f"""fields AS (
        SELECT network_id, load_date, member.key AS field,
            array_to_string(list_sort(list(DISTINCT {_JSON_TYPE})), ',') AS types
        FROM objects, json_each(extra) AS member WHERE member.type <> 'NULL' GROUP BY ALL)""",
    """loads AS (
        SELECT *, lag(load_date) OVER (PARTITION BY network_id ORDER BY load_date) AS previous_date
        FROM (SELECT DISTINCT network_id, load_date FROM station_records)
        QUALIFY previous_date IS NOT NULL)""",
    """earlier AS (
        SELECT l.*, field, types AS old_types
        FROM loads l JOIN fields f
            ON f.network_id = l.network_id AND f.load_date = previous_date)""",
    """later AS (
        SELECT l.*, field, types AS new_types
        FROM loads l JOIN fields USING (network_id, load_date))""",
    """SELECT network_id, load_date, field, previous_date,
        CASE WHEN old_types IS NULL THEN 'added' WHEN new_types IS NULL THEN 'removed'
            ELSE 'retyped' END AS drift,
        old_types, new_types
    FROM earlier FULL JOIN later USING (network_id, load_date, previous_date, field)
    WHERE old_types IS DISTINCT FROM new_types""",
)

_PARSED_EXTRA_FIELDS = {
    "renting": t.parse_flag(_RENTING),
    "returning": t.parse_flag(t.text_at("extra", "returning")),
    "last_updated": t.parse_timestamp(t.text_at("extra", "last_updated")),
    "slots": t.int_at("extra", "slots"),
    "ebikes": t.int_at("extra", "ebikes"),
    "has_ebikes": t.boolean_at("extra", "has_ebikes"),
    "payment": f"nullif({t.json_type_at('extra', 'payment')} = 'ARRAY', false)",
    "payment-terminal": t.boolean_at("extra", "payment-terminal"),
}

EXTRA_PARSE_LOSSES = "\nUNION ALL ".join(
    f"""SELECT network_id, '{key}' AS field, count(*) AS present, count(*) - count({parsed}) AS lost
    FROM stations WHERE {t.json_type_at("extra", key)} <> 'NULL' GROUP BY network_id HAVING lost > 0"""
    for key, parsed in _PARSED_EXTRA_FIELDS.items()
)

_COVERAGE_FIELDS = "free_bikes empty_slots timestamp renting last_updated slots ebikes has_ebikes payment"

FIELD_COVERAGE_BY_COUNTRY = t.statement(
    t.MART,
    """real AS (
        SELECT * REPLACE (nullif(len(payment), 0) AS payment)
        FROM mart WHERE station_id IS NOT NULL)""",
    "\nUNION ALL ".join(
        f"""SELECT country, '{field}' AS field, count(*) AS stations, count({field}) AS reported,
            count(DISTINCT network_id) FILTER (WHERE {field} IS NOT NULL) AS networks_reporting,
            {t.percentage("reported", "stations")} AS pct
        FROM real GROUP BY country"""
        for field in _COVERAGE_FIELDS.split()
    ),
)

COUNTER_ANOMALIES = t.statement(
    f"""counters AS (
        SELECT *, {t.int_at("extra", "slots")} AS slots, {t.int_at("extra", "ebikes")} AS ebikes
        FROM stations)""",
    """SELECT network_id, station_id, rule, bikes, free, slots, ebikes
    FROM counters, LATERAL (VALUES
        ('depot', bikes >= 1000), ('negative_bikes', bikes < 0), ('negative_docks', free < 0),
        ('over_capacity', bikes::BIGINT + free > slots), ('ebikes_over_bikes', ebikes > bikes)
    ) AS rules(rule, broken)
    WHERE broken""",
)

_DISTANCE_TO_POINT = t.haversine_m("lat0", "lon0", "latitude", "longitude")
_DISTANCE_TO_SWAPPED = t.haversine_m("lat0", "lon0", "longitude", "latitude")

MISPLACED_STATIONS = t.statement(
    f"""centred AS (
        SELECT s.*, {t.double_at("location", "latitude")} AS lat0,
            {t.double_at("location", "longitude")} AS lon0,
            coalesce({t.is_located("lat0", "lon0")}, false) AS has_centre,
            has_centre AND {t.is_located()} AND {_DISTANCE_TO_POINT} <= 1e5 AS near,
            has_centre AND {t.is_located("longitude", "latitude")} AND {_DISTANCE_TO_SWAPPED} <= 1e5
                AS near_swapped
        FROM stations s JOIN networks ON id = network_id)""",
    f"""SELECT network_id, station_id,
        CASE
            WHEN latitude + longitude IS NULL THEN 'missing'
            WHEN latitude = 0 AND longitude = 0 THEN 'zero'
            WHEN near_swapped AND NOT near THEN 'swapped'
            WHEN NOT {t.is_located()} THEN 'out_of_range'
            WHEN has_centre AND NOT near THEN 'far'
        END AS problem,
        latitude, longitude, CASE WHEN problem = 'far' THEN {_DISTANCE_TO_POINT} END AS distance_m
    FROM centred WHERE problem IS NOT NULL""",
)

FEED_FRESHNESS = t.statement(
    t.DEDUPED_STATIONS,
    f"""aged AS (
        SELECT *, (epoch_us(load_date::TIMESTAMP) - epoch_us({t.parse_timestamp("timestamp")})) / 1e6 AS age
        FROM kept_stations)""",
    """SELECT load_date, network_id, count(*) AS stations, count(*) - count(age) AS untimed,
        count(*) FILTER (WHERE age > 86400) AS stale, median(age) AS median_age_s,
        max(age) AS max_age_s
    FROM aged GROUP BY ALL""",
)

FROZEN_FEEDS = t.statement(
    t.DEDUPED_STATIONS,
    f"""deliveries AS (
        SELECT network_id, load_date, count(*) AS stations,
            list(struct_pack({t.STATION_COLUMNS}) ORDER BY station_id) AS content
        FROM kept_stations GROUP BY network_id, load_date)""",
    """SELECT b.network_id, b.load_date, b.stations, min(a.load_date) AS fresh_on,
        count(*)::INTEGER AS repeats
    FROM deliveries a JOIN deliveries b ON a.network_id = b.network_id AND a.load_date < b.load_date
    WHERE NOT EXISTS (
        SELECT 1 FROM deliveries c
        WHERE c.network_id = b.network_id AND c.load_date BETWEEN a.load_date AND b.load_date
            AND c.content IS DISTINCT FROM b.content)
    GROUP BY ALL""",
)

NETWORK_OUTAGES = t.statement(
    t.POLLS,
    """gaps AS (
        SELECT network_id, received_at AS silent_from, max(received_at) OVER () AS newest,
            lead(received_at) OVER (PARTITION BY network_id ORDER BY received_at) AS silent_until
        FROM polls)""",
    """SELECT network_id, silent_from, silent_until,
        (epoch_us(coalesce(silent_until, newest)) - epoch_us(silent_from)) / 3.6e9 AS hours
    FROM gaps WHERE hours > 3""",
)

LIVE_FEED_COVERAGE = t.statement(
    t.POLLS,
    """seen AS (
        SELECT network_id, station_id, true AS is_stored FROM stations
        UNION ALL BY NAME SELECT network_id, station_id, received_at FROM polls)""",
    """counted AS (
        SELECT network_id, count(is_stored) AS stored, count(DISTINCT station_id) AS either,
            count(DISTINCT station_id) FILTER (WHERE is_stored IS NULL) AS heard,
            max(received_at) AS last_received_at
        FROM seen GROUP BY ALL)""",
    f"""SELECT network_id, stored, stored + heard - either AS polled, either - stored AS unknown,
        last_received_at, {t.percentage("polled", "stored")} AS polled_pct
    FROM counted""",
)
