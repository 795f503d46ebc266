"""DuckDB SQL equivalents of the daily run's outputs."""

from spokemart.plans import sql_terms as t
from spokemart.plans.quality.sql import GATE_COUNTS

# CTEs for the state of the base tables after each day, and that day's run status.
_RUNS = (
    t.LOADABLE_NETWORKS,
    t.LOADABLE_STATIONS,
    """days AS (
        SELECT snapshot_date AS day FROM network_files
        UNION SELECT snapshot_date FROM station_files)""",
    f"""daily_networks AS (
        SELECT * FROM days JOIN loadable_networks ON coalesce(snapshot_date, day) <= day
        QUALIFY row_number() OVER (PARTITION BY day, id {t.FILE_PRECEDENCE}) = 1)""",
    f"""daily_stations AS (
        SELECT day, {t.STATION_COLUMNS}
        FROM days JOIN loadable_stations ON coalesce(snapshot_date, day) <= day
        QUALIFY row_number() OVER (
            PARTITION BY day, network_id, station_id {t.FILE_PRECEDENCE}) = 1)""",
    f"""gates AS (
        SELECT s.day, {GATE_COUNTS}
        FROM daily_stations s SEMI JOIN daily_networks n ON n.day = s.day AND n.id = s.network_id
        GROUP BY s.day)""",
    """loads AS (
        SELECT day,
            day IN (SELECT snapshot_date FROM network_files)
                AND day NOT IN (SELECT snapshot_date FROM bad_pages)
                AND day IN (SELECT snapshot_date FROM station_files WHERE file_name LIKE '%.json')
                AS loaded
        FROM days)""",
    """runs AS (
        SELECT day,
            concat_ws(',',
                CASE WHEN loaded AND renting_present <> renting_parsed THEN 'renting' END,
                CASE WHEN loaded AND timestamp_present <> timestamp_parsed THEN 'timestamp' END
            ) AS failed_checks,
            CASE WHEN NOT loaded THEN 'failed' WHEN failed_checks <> '' THEN 'blocked'
                ELSE 'published' END AS status
        FROM loads LEFT JOIN gates USING (day))""",
)

_LIVE_DAY = "day = (SELECT max(day) FROM runs WHERE status = 'published')"

REFRESH_SNAPSHOT = t.statement(
    *_RUNS,
    t.mart_cte(
        "live",
        f"(FROM daily_networks WHERE {_LIVE_DAY})",
        f"(FROM daily_stations WHERE {_LIVE_DAY})",
    ),
    "SELECT * FROM live",
)

REFRESH_RESTART = t.statement(
    *_RUNS,
    """dated AS (
        SELECT *, max(day) FILTER (WHERE status = 'published') OVER (ORDER BY day) AS live_date
        FROM runs)""",
    """SELECT day AS snapshot_date, status, failed_checks,
        (SELECT count(*) FROM daily_networks n WHERE n.day = dated.day) AS base_networks,
        (SELECT count(*) FROM daily_stations s WHERE s.day = dated.day) AS base_stations,
        live_date,
        (SELECT count(*) FROM daily_networks n
            LEFT JOIN daily_stations s ON s.day = n.day AND s.network_id = n.id
            WHERE n.day = live_date) AS live_rows
    FROM dated""",
)
