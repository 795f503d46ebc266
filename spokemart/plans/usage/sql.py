"""DuckDB reference SQL for the exact results of the usage queries."""

from spokemart.plans import sql_terms as t

POLLS_AS_OF_LOAD = t.statement(
    t.READINGS,
    t.DEDUPED_STATIONS,
    f"""SELECT poll_id, r.network_id, r.station_id, r.free_bikes, load_date,
        {t.trimmed("name")} AS station_name, {t.int_at("extra", "slots")} AS slots,
        CASE WHEN slots > 0 THEN {t.percentage("r.free_bikes", "slots")} END AS fill_pct
    FROM readings r ASOF LEFT JOIN kept_stations k
        ON r.network_id = k.network_id AND r.station_id = k.station_id
            AND reported_at::DATE >= load_date""",
)

DAILY_STATION_TURNOVER = t.statement(
    t.READINGS,
    f"""steps AS (
        SELECT *, CASE WHEN lag(reported_at) {t.REPORTED_AT_WINDOW} >= reported_at - INTERVAL 3 HOUR
            THEN free_bikes - lag(free_bikes) {t.REPORTED_AT_WINDOW} END AS step
        FROM readings WHERE free_bikes BETWEEN 0 AND 999)""",
    """SELECT network_id, station_id, reported_at::DATE AS day, count(*) AS readings,
        coalesce(-sum(step) FILTER (WHERE step < 0), 0)::BIGINT AS taken,
        coalesce(sum(step) FILTER (WHERE step > 0), 0)::BIGINT AS returned,
        min(free_bikes) AS min_bikes, max(free_bikes) AS max_bikes
    FROM steps GROUP BY ALL""",
)

NETWORK_SERVICE_LEVELS = t.statement(
    t.READINGS,
    f"""periods AS (
        SELECT *,
            least(lead(reported_at) {t.REPORTED_AT_WINDOW}, reported_at + INTERVAL 2 HOUR) AS ends
        FROM readings WHERE free_bikes BETWEEN 0 AND 999)""",
    """pieces AS (
        SELECT *, reported_at::DATE + later AS day,
            (epoch_us(least(ends, (day + 1)::TIMESTAMP))
                - epoch_us(greatest(reported_at, day::TIMESTAMP))) / 1e6 AS held
        FROM periods, (VALUES (0), (1)) AS days(later))""",
    """SELECT network_id, day, sum(held) AS covered_s,
        coalesce(sum(held) FILTER (WHERE free_bikes = 0), 0) AS empty_s,
        coalesce(sum(held) FILTER (WHERE empty_slots = 0), 0) AS full_s,
        weighted_avg(free_bikes, held) AS mean_bikes
    FROM pieces WHERE held > 0 GROUP BY ALL""",
)

HOURLY_STATUS_FILL = t.statement(
    t.READINGS,
    """offers AS (
        SELECT *, date_trunc('hour', reported_at) + to_hours(later) AS hour_start
        FROM readings, range(7) AS hours(later) WHERE free_bikes IS NOT NULL)""",
    """SELECT network_id, station_id, hour_start, reported_at, free_bikes, empty_slots,
        hour_start >= reported_at + INTERVAL 1 HOUR AS carried
    FROM offers WHERE hour_start >= reported_at AND hour_start < reported_at + INTERVAL 6 HOUR
    QUALIFY reported_at = max(reported_at) OVER (
        PARTITION BY network_id, station_id, hour_start)""",
)

COUNTER_SPIKES = t.statement(
    t.READINGS,
    """SELECT poll_id, network_id, station_id, reported_at, free_bikes,
        count(*) OVER recent AS history, median(free_bikes::DOUBLE) OVER recent AS median_bikes
    FROM readings WHERE free_bikes IS NOT NULL
    WINDOW recent AS (PARTITION BY network_id, station_id ORDER BY reported_at
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
    QUALIFY history >= 6 AND abs(free_bikes - median_bikes) > 50""",
)

APPROX_HEAVY_NETWORKS = """
    SELECT day, network_id, count(*) AS messages,
        (sum(count(*)) OVER (PARTITION BY day))::BIGINT AS day_messages
    FROM (SELECT make_timestamp(epoch_us(received_at))::DATE AS day, network_id FROM station_polls)
    GROUP BY day, network_id QUALIFY messages * 50 >= day_messages"""

# The exact counts that `approx_active_stations` estimates.
EXACT_ACTIVE_STATIONS = t.statement(
    t.RECORDS,
    t.COUNTRIES,
    """listed AS (
        SELECT country, load_date, (network_id, station_id) AS station
        FROM records JOIN countries USING (network_id))""",
    """SELECT country, load_date, count(*) AS records, count(DISTINCT station) AS stations,
        (SELECT count(DISTINCT station) FROM listed e
            WHERE e.country IS NOT DISTINCT FROM l.country AND e.load_date <= l.load_date
        ) AS stations_to_date
    FROM listed l GROUP BY country, load_date""",
)

# The sorted fill percentages whose quantiles `approx_fill_quantiles` estimates.
SORTED_FILLS = t.statement(
    t.READINGS,
    t.COUNTRIES,
    f"""SELECT country, reported_at::DATE AS day,
        list_sort(list({t.percentage("free_bikes", "free_bikes::BIGINT + empty_slots")})) AS fills
    FROM readings JOIN countries USING (network_id)
    WHERE free_bikes BETWEEN 0 AND 999 AND empty_slots >= 0
        AND greatest(free_bikes, empty_slots) > 0
    GROUP BY ALL""",
)
