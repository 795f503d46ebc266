"""DuckDB reference SQL for the mart queries."""

from spokemart.plans import sql_terms as t
from spokemart.plans.dashboard.sql import ALL_CARDS
from spokemart.plans.quality.sql import CHECKS

_UPDATED_MART = (
    t.MERGED_NETWORKS,
    t.MERGED_STATIONS,
    t.mart_cte("updated", "merged_networks", "merged_stations"),
)

BUILD_MART = t.statement(t.MART, "SELECT * FROM mart")

STAGE_CANDIDATE = t.statement(
    t.MART,
    """SELECT network_id, count(*) AS mart_rows, count(station_id) AS stations,
        count(free_bikes) AS with_bikes, count(renting) AS with_renting,
        count(timestamp) AS with_timestamp
    FROM mart GROUP BY ALL""",
)

PUBLISH_MART = t.statement(
    t.MART,
    CHECKS,
    """SELECT 'live' AS role, count(*) AS mart_rows, count(DISTINCT network_id) AS networks,
        count(station_id) AS stations, count(*) - count(station_id) AS markers,
        sum(free_bikes)::BIGINT AS free_bikes
    FROM mart WHERE (SELECT bool_and(expected = actual) FROM checks)
    UNION ALL SELECT 'previous', 0, 0, 0, 0, NULL""",
)

ROLLBACK_MART = t.statement(
    t.MART,
    *_UPDATED_MART,
    """SELECT stage, network_id, network_name, count(station_id) AS stations,
        sum(free_bikes)::BIGINT AS free_bikes
    FROM (SELECT 'published' AS stage, * FROM updated UNION ALL SELECT 'rolled_back', * FROM mart)
    GROUP BY ALL""",
)

SERVE_LIVE_MART = t.statement(
    *_UPDATED_MART,
    f"""SELECT unnest(['staged', 'rolled_back']) AS stage, * FROM (WITH {t.MART} {ALL_CARDS})
    UNION ALL SELECT 'published', * FROM (WITH mart AS (FROM updated) {ALL_CARDS})""",
)

EXPORT_MART = t.statement(*_UPDATED_MART, "SELECT * FROM updated")

_RENTING = t.text_at("extra", "renting")
_BASELINE_DATE = "DATE '0001-01-01'"

PUBLISH_PASSING_NETWORKS = t.statement(
    t.MERGED_NETWORKS,
    t.MERGED_STATIONS,
    f"""states AS (
        SELECT {_BASELINE_DATE} AS day UNION SELECT load_date FROM network_records
        UNION SELECT load_date FROM station_records)""",
    """listed AS (
        SELECT * FROM states JOIN network_rows ON coalesce(load_date, day) <= day
        QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY load_date DESC NULLS LAST) = 1)""",
    f"""held AS (
        SELECT *, {_RENTING} IS NOT NULL AND {t.parse_flag(_RENTING)} IS NULL
            OR timestamp IS NOT NULL AND {t.parse_timestamp("timestamp")} IS NULL AS offends
        FROM states JOIN station_rows ON coalesce(load_date, day) <= day
        QUALIFY row_number() OVER (
            PARTITION BY day, network_id, station_id ORDER BY load_date DESC NULLS LAST) = 1)""",
    f"""judged AS (
        SELECT n.id AS network_id, n.day, {t.trimmed("n.name")} AS network_name,
            count(*) FILTER (WHERE offends) AS offenders, count(station_id) AS stations,
            sum(bikes)::BIGINT AS free_bikes
        FROM listed n LEFT JOIN held s ON s.day = n.day AND s.network_id = n.id GROUP BY ALL)""",
    """good AS (
        FROM judged WHERE offenders = 0 QUALIFY day = max(day) OVER (PARTITION BY network_id))""",
    f"""SELECT network_id,
        CASE WHEN now.offenders = 0 THEN 'current' WHEN good.day IS NULL THEN 'unpublished'
            ELSE 'held' END AS status,
        nullif(good.day, {_BASELINE_DATE}) AS as_of, now.offenders, good.network_name,
        coalesce(good.stations, 0) AS stations, good.free_bikes
    FROM judged now LEFT JOIN good USING (network_id)
    WHERE now.day = (SELECT max(day) FROM states)""",
)

INCREMENTAL_MART_UPDATE = t.statement(
    t.MART,
    *_UPDATED_MART,
    """changed AS (
        SELECT true AS is_new, * FROM (SELECT * FROM updated EXCEPT SELECT * FROM mart)
        UNION ALL SELECT false, * FROM (SELECT * FROM mart EXCEPT SELECT * FROM updated))""",
    """SELECT network_id, station_id,
        CASE WHEN count(*) OVER station = 2 THEN 'update'
            WHEN is_new THEN 'insert' ELSE 'delete' END
            AS action,
        network_station, country, free_bikes
    FROM changed WINDOW station AS (PARTITION BY network_id, station_id)
    QUALIFY is_new = max(is_new) OVER station""",
)

MART_COUNTRY_FOLDERS = t.statement(
    t.MART,
    t.MERGED_NETWORKS,
    t.mart_cte("updated", "merged_networks", "stations"),
    """changed AS (
        SELECT country FROM (SELECT * FROM updated EXCEPT SELECT * FROM mart)
        UNION SELECT country FROM (SELECT * FROM mart EXCEPT SELECT * FROM updated))""",
    """SELECT country, count(DISTINCT network_id) AS networks, count(station_id) AS stations,
        count(*) AS mart_rows,
        EXISTS (FROM changed c WHERE c.country IS NOT DISTINCT FROM u.country) AS rewritten
    FROM updated u GROUP BY country""",
)
