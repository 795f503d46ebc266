"""DuckDB SQL for the expected output of each streaming job once all input is processed."""

from spokemart.plans import sql_terms as t

STREAM_STATION_FILES = t.statement(
    t.FILE_STATIONS,
    f"""SELECT network_id, station_id, snapshot_date, name, latitude, longitude,
        {t.parse_timestamp("timestamp")} AS timestamp, bikes, free
    FROM file_stations WHERE accepted
    QUALIFY row_number() OVER (PARTITION BY network_id, station_id {t.FILE_PRECEDENCE}) = 1""",
)

STREAM_DEDUP_POLLS = t.statement(t.READINGS, "SELECT * FROM readings")

STREAM_LATEST_STATUS = t.statement(
    t.POLLS,
    """SELECT network_id, station_id, poll_id, reported_at,
        free_bikes, empty_slots, ebikes, renting,
        max(received_at) OVER (PARTITION BY network_id, station_id) AS last_received_at
    FROM polls WHERE reported_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY network_id, station_id ORDER BY reported_at DESC, poll_id) = 1""",
)

STREAM_COUNTRY_AVAILABILITY = t.statement(
    t.READINGS,
    t.COUNTRIES,
    """hourly AS (
        SELECT *, date_trunc('hour', reported_at) AS hour_start FROM readings
        QUALIFY reported_at = max(reported_at) OVER (
            PARTITION BY network_id, station_id, hour_start))""",
    f"""SELECT hour_start, country, count(*) AS stations,
        count(*) FILTER (WHERE free_bikes = 0) AS empty_stations,
        sum(free_bikes)::BIGINT AS free_bikes, sum(empty_slots)::BIGINT AS empty_slots
    FROM hourly JOIN countries USING (network_id) WHERE {t.NOT_DEPOT} GROUP BY ALL""",
)

STREAM_FEED_HEALTH = t.statement(
    t.POLLS,
    """delays AS (
        SELECT *, (epoch_us(received_at) - epoch_us(reported_at)) / 1e6 AS delay FROM polls)""",
    """SELECT network_id, date_trunc('hour', received_at) - to_hours(back) AS window_start,
        count(*) AS messages, count(*) - count(reported_at) AS untimed,
        count(*) - count(free_bikes) AS without_bikes,
        count(*) FILTER (WHERE delay > 3600) AS late, max(delay) AS max_delay_s
    FROM delays, range(3) AS hours(back) GROUP BY ALL""",
)

STREAM_EMPTY_SPELLS = t.statement(
    t.READINGS,
    """refills AS (
        SELECT *, min(reported_at) FILTER (WHERE free_bikes > 0) OVER (
            PARTITION BY network_id, station_id ORDER BY reported_at DESC) AS ended_at
        FROM readings)""",
    """SELECT network_id, station_id, min(reported_at) AS started_at, ended_at, count(*) AS readings
    FROM refills WHERE free_bikes = 0 GROUP BY ALL""",
)

STREAM_REPORTING_SESSIONS = t.statement(
    t.READINGS,
    f"""gaps AS (
        SELECT *, reported_at > lag(reported_at) {t.REPORTED_AT_WINDOW} + INTERVAL 3 HOUR AS after_gap
        FROM readings)""",
    f"""numbered AS (
        SELECT *, count(*) FILTER (WHERE after_gap) {t.REPORTED_AT_WINDOW} AS number FROM gaps)""",
    """SELECT network_id, station_id, min(reported_at) AS first_at, max(reported_at) AS last_at,
        count(*) AS reports
    FROM numbered GROUP BY network_id, station_id, number""",
)

STREAM_SNAPSHOT_CROSSCHECK = t.statement(
    t.RECORDS,
    t.POLLS,
    f"""timed AS MATERIALIZED (
        SELECT *, {t.parse_timestamp("timestamp")} AS moment FROM records WHERE accepted)""",
    """SELECT record_id, poll_id, network_id, station_id,
        (epoch_us(reported_at) - epoch_us(moment)) / 1e6 AS gap_s,
        bikes AS snapshot_bikes, polls.free_bikes AS live_bikes
    FROM timed JOIN polls USING (network_id, station_id) WHERE abs(gap_s) <= 1800""",
)
