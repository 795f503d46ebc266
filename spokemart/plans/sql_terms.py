"""Shared expressions and CTEs for the `sql` modules, in DuckDB's dialect.

Those modules are reference implementations that the tests compare with the Spark jobs. They favour
simple SQL over scalability and share no code with the jobs. They expect one view per input table.
Their timestamps are timezone-naive UTC.
"""

from __future__ import annotations


def statement(*parts: str) -> str:
    """Build a query from CTEs followed by a final SELECT."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def trimmed(text: str) -> str:
    return f"trim({text}, ' ')"


def json_or_null(text: str) -> str:
    return f"(CASE WHEN json_valid({text}) THEN {text} END)"


def json_type_at(text: str, key: str | None) -> str:
    return f"json_type({json_or_null(text)}, {_path(key)})"


def text_at(text: str, key: str | None) -> str:
    return f"json_extract_string({json_or_null(text)}, {_path(key)})"


def json_at(text: str, key: str) -> str:
    return f"nullif(json_extract({json_or_null(text)}, {_path(key)})::VARCHAR, 'null')"


def int_at(text: str, key: str) -> str:
    return _typed_at(text, key, "'BIGINT', 'UBIGINT'", "INTEGER")


def double_at(text: str, key: str) -> str:
    return _typed_at(text, key, "'BIGINT', 'UBIGINT', 'DOUBLE'", "DOUBLE")


def boolean_at(text: str, key: str) -> str:
    return _typed_at(text, key, "'BOOLEAN'", "BOOLEAN")


def list_at(text: str, key: str | None) -> str:
    items = f"json_extract_string({text_at(text, key)}, '$[*]')"
    return f"""(CASE WHEN {json_type_at(text, key)} = 'ARRAY'
        THEN list_transform({items}, lambda item: {trimmed("item")}) ELSE []::VARCHAR[] END)"""


def parse_flag(text: str) -> str:
    return f"""(CASE lower({trimmed(text)})
        WHEN '1' THEN true WHEN 'true' THEN true WHEN '0' THEN false WHEN 'false' THEN false END)"""


def parse_timestamp(text: str) -> str:
    iso_pattern = r"\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?"
    offset_minutes = r"""CASE WHEN regexp_matches(t, '[+-]\d\d:\d\d$')
        THEN (t[-6] || '1')::INT * (t[-5:-4]::INT * 60 + t[-2:]::INT) ELSE 0 END"""
    parse_expr = rf"""CASE
        WHEN regexp_full_match(t, '{iso_pattern}')
            THEN TRY_CAST(regexp_replace(t, '(Z|[+-]\d\d:\d\d)$', '')[:26] AS TIMESTAMP)
                - to_minutes({offset_minutes})
        WHEN regexp_full_match(t, '\d\d/\d\d/\d{{4}} \d\d:\d\d:\d\d')
            THEN try_strptime(t, '%d/%m/%Y %H:%M:%S')
        WHEN regexp_full_match(t, '-?\d{{1,11}}(\.\d+)?')
            THEN make_timestamp(trunc(t::DECIMAL(30, 12) * 1000000)::BIGINT)
        WHEN regexp_full_match(t, '\d{{12,15}}(\.\d+)?')
            THEN make_timestamp(trunc(t::DECIMAL(30, 12) * 1000)::BIGINT)
    END"""
    cleaned = rf"regexp_replace({trimmed(text)}, '\+00:00Z$', 'Z')"
    timestamps = f"list_transform([{cleaned}], lambda t: {parse_expr})"
    return (
        f"list_filter({timestamps}, lambda moment: year(moment) BETWEEN 1 AND 9999)[1]"
    )


def parse_number(text: str) -> str:
    return rf"""(CASE WHEN regexp_full_match({text}, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
        AND isfinite(TRY_CAST({text} AS DOUBLE)) THEN TRY_CAST({text} AS DOUBLE) END)"""


def rounded(number: str, decimals: int) -> str:
    return f"(round_even(({number})::DOUBLE * {10**decimals}, 0) / {10**decimals} + 0)"


def percentage(part: str, total: str) -> str:
    return f"(({part})::DOUBLE * 100 / nullif({total}, 0))"


def is_located(latitude: str = "latitude", longitude: str = "longitude") -> str:
    return f"""(abs({latitude}) <= 90 AND abs({longitude}) <= 180
        AND NOT ({latitude} = 0 AND {longitude} = 0))"""


def haversine_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> str:
    return f"""(2 * 6371000 * asin(sqrt(least(1, greatest(0,
        sin(radians({latitude_a} - {latitude_b}) / 2) ** 2
        + cos(radians({latitude_a})) * cos(radians({latitude_b}))
            * sin(radians({longitude_a} - {longitude_b}) / 2) ** 2)))))"""


DISTANCE_A_TO_B_M = haversine_m(
    "a.latitude", "a.longitude", "b.latitude", "b.longitude"
)


def within_distance(limit_m: int) -> str:
    """Match rows `a` and `b` within `limit_m` metres. The latitude band is only an optimisation."""
    band = limit_m / 100_000
    return f"""b.latitude BETWEEN a.latitude - {band} AND a.latitude + {band}
        AND {DISTANCE_A_TO_B_M} <= {limit_m}"""


def conformed_stations_cte(name: str, source: str) -> str:
    """Build CTEs that cast raw station records and add `accepted` and `station_id`."""
    return f"""{name}_typed AS (
        SELECT * EXCLUDE (latitude, longitude, bikes, free),
            {parse_number("latitude")} AS latitude,
            {parse_number("longitude")} AS longitude,
            coalesce(raw.bikes, free_bikes) AS bikes_text,
            coalesce(raw.free, empty_slots) AS free_text,
            TRY_CAST(round({parse_number("bikes_text")}) AS INTEGER) AS bikes,
            TRY_CAST(round({parse_number("free_text")}) AS INTEGER) AS free
        FROM {source} raw),
    {name} AS (
        SELECT *,
            (bikes IS NULL) = (bikes_text IS NULL) AND (free IS NULL) = (free_text IS NULL)
                AS accepted,
            coalesce(id, md5(network_id || '|' || coalesce(name, 'None')
                || '|' || coalesce(latitude::VARCHAR, 'None')
                || '|' || coalesce(longitude::VARCHAR, 'None'))) AS station_id
        FROM {name}_typed)"""


def _path(key: str | None) -> str:
    return "'$'" if key is None else f"""'$."{key}"'"""


def _typed_at(text: str, key: str, json_types: str, sql_type: str) -> str:
    value = f"TRY_CAST({text_at(text, key)} AS {sql_type})"
    return f"(CASE WHEN {json_type_at(text, key)} IN ({json_types}) THEN {value} END)"


COUNTRY = trimmed(text_at("location", "country"))
NOT_DEPOT = "coalesce(free_bikes, 0) < 1000"
NETWORK_COLUMNS = """id, name, location, href, company, system, gbfs_href, source, license, ebikes,
    scooters, instances"""
STATION_COLUMNS = (
    "network_id, station_id, name, latitude, longitude, timestamp, bikes, free, extra"
)

TYPED_EXTRA = f"""
    {parse_flag(text_at("extra", "renting"))} AS renting,
    {parse_flag(text_at("extra", "returning"))} AS "returning",
    {parse_timestamp(text_at("extra", "last_updated"))} AS last_updated,
    {int_at("extra", "slots")} AS slots,
    {int_at("extra", "ebikes")} AS ebikes,
    {boolean_at("extra", "has_ebikes")} AS has_ebikes,
    {list_at("extra", "payment")} AS payment,
    {boolean_at("extra", "payment-terminal")} AS payment_terminal,
    {trimmed(text_at("extra", "address"))} AS address,
    {trimmed(text_at("extra", "post_code"))} AS post_code"""


def mart_cte(name: str, networks: str, stations: str) -> str:
    return f"""{name} AS (
        SELECT n.id AS network_id,
            {trimmed("n.name")} AS network_name,
            {double_at("location", "latitude")} AS network_latitude,
            {double_at("location", "longitude")} AS network_longitude,
            {trimmed(text_at("location", "city"))} AS city,
            {COUNTRY} AS country,
            {list_at("n.company", None)} AS company,
            {trimmed("n.system")} AS system,
            s.station_id,
            {trimmed("s.name")} AS station_name,
            s.latitude AS station_latitude,
            s.longitude AS station_longitude,
            {parse_timestamp("s.timestamp")} AS timestamp,
            s.bikes AS free_bikes,
            s.free AS empty_slots,
            {TYPED_EXTRA},
            concat_ws('/', network_name, station_name) AS network_station,
            len({list_at("n.company", None)})::INTEGER AS companies_count
        FROM {networks} n LEFT JOIN {stations} s ON s.network_id = n.id)"""


MART = mart_cte("mart", "networks", "stations")
COUNTRIES = (
    f"countries AS (SELECT id AS network_id, {COUNTRY} AS country FROM networks)"
)
RECORDS = conformed_stations_cte("records", "station_records")

DEDUPED_STATIONS = f"""{RECORDS}, kept_stations AS (
    SELECT * FROM records WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY load_date, network_id, station_id ORDER BY record_id) = 1)"""

DEDUPED_NETWORKS = """kept_networks AS (
    SELECT * FROM network_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_date, id ORDER BY record_id) = 1)"""

# All versions of each station, then the latest one. Existing rows have a null load date.
MERGED_STATIONS = f"""{DEDUPED_STATIONS},
    station_rows AS (
        SELECT {STATION_COLUMNS}, NULL::DATE AS load_date, NULL::BIGINT AS record_id FROM stations
        UNION ALL SELECT {STATION_COLUMNS}, load_date, record_id FROM kept_stations),
    merged_stations AS (
        SELECT {STATION_COLUMNS}, load_date AS last_load FROM station_rows
        QUALIFY row_number() OVER (
            PARTITION BY network_id, station_id ORDER BY load_date DESC NULLS LAST) = 1)"""

MERGED_NETWORKS = f"""{DEDUPED_NETWORKS},
    network_rows AS (
        SELECT {NETWORK_COLUMNS}, NULL::DATE AS load_date FROM networks
        UNION ALL SELECT {NETWORK_COLUMNS}, load_date FROM kept_networks),
    merged_networks AS (
        SELECT {NETWORK_COLUMNS}, load_date AS last_load FROM network_rows
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_date DESC NULLS LAST) = 1)"""

POLLS = """polls AS (
    SELECT DISTINCT * REPLACE (
        make_timestamp(epoch_us(reported_at)) AS reported_at,
        make_timestamp(epoch_us(received_at)) AS received_at)
    FROM station_polls)"""

READINGS = f"""{POLLS}, readings AS (
    SELECT * FROM polls WHERE reported_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY network_id, station_id, reported_at ORDER BY poll_id) = 1)"""

REPORTED_AT_WINDOW = "OVER (PARTITION BY network_id, station_id ORDER BY reported_at)"


def elements_cte(name: str, files: str, array_key: str) -> str:
    """Build a CTE that explodes each file's `array_key` array with `pos`, skipping other files."""
    return f"""{name} AS (
        SELECT snapshot_date, file_name, unnest(items) AS element,
            (generate_subscripts(items, 1) - 1)::INTEGER AS pos
        FROM (SELECT *, json_extract({json_or_null("body")}, '$.{array_key}[*]') AS items
            FROM {files} WHERE {json_type_at("body", array_key)} = 'ARRAY'))"""


NETWORK_ID_FROM_FILE_NAME = "regexp_replace(file_name[:-6], '^stations_', '')"

_RAW_FIELDS = (
    "id name latitude longitude timestamp bikes free free_bikes empty_slots".split()
)

FILE_STATIONS = f"""{elements_cte("station_elements", "station_files", "stations")},
    raw_file_stations AS (
        SELECT snapshot_date, file_name, pos, {NETWORK_ID_FROM_FILE_NAME} AS network_id,
            {", ".join(f"{text_at('element', name)} AS {name}" for name in _RAW_FIELDS)},
            {json_at("element", "extra")} AS extra
        FROM station_elements WHERE file_name LIKE '%.json' AND json_type(element) = 'OBJECT'),
    {conformed_stations_cte("file_stations", "raw_file_stations")}"""

_DIRECTORY_TEXT_FIELDS = "id name href system gbfs_href source".split()
_DIRECTORY_JSON_FIELDS = "location company license instances".split()

FILE_NETWORKS = f"""{elements_cte("network_elements", "network_files", "networks")},
    bad_pages AS (
        SELECT * FROM network_files WHERE {json_type_at("body", "networks")} IS DISTINCT FROM 'ARRAY'),
    file_networks AS (
        SELECT snapshot_date, file_name, pos, json_type(element) = 'OBJECT' AS is_object,
            {", ".join(f"{text_at('element', name)} AS {name}" for name in _DIRECTORY_TEXT_FIELDS)},
            {", ".join(f"{json_at('element', name)} AS {name}" for name in _DIRECTORY_JSON_FIELDS)},
            {boolean_at("element", "ebikes")} AS ebikes,
            {boolean_at("element", "scooters")} AS scooters
        FROM network_elements)"""

# Existing rows, with a null snapshot date, plus the file records eligible for upsert.
LOADABLE_NETWORKS = f"""{FILE_NETWORKS}, loadable_networks AS (
    SELECT * FROM networks UNION ALL BY NAME
    SELECT * FROM file_networks
    WHERE id IS NOT NULL AND snapshot_date NOT IN (SELECT snapshot_date FROM bad_pages))"""

LOADABLE_STATIONS = f"""{FILE_STATIONS}, loadable_stations AS (
    SELECT * FROM stations UNION ALL BY NAME SELECT * FROM file_stations WHERE accepted)"""

FILE_PRECEDENCE = "ORDER BY snapshot_date DESC NULLS LAST, file_name, pos"
