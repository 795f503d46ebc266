"""DuckDB reference SQL for the rows the models must score and their ground truth values."""

from spokemart.plans import sql_terms as t

FORECAST_HOURS = t.statement(
    t.READINGS,
    """hourly AS (
        SELECT network_id, station_id, date_trunc('hour', reported_at) AS hour_start,
            arg_max(free_bikes, reported_at) AS bikes
        FROM readings WHERE free_bikes BETWEEN 0 AND 999 GROUP BY ALL)""",
    """SELECT network_id, station_id, b.hour_start, a.bikes AS earlier, b.bikes AS actual
    FROM hourly a JOIN hourly b USING (network_id, station_id)
    WHERE b.hour_start = a.hour_start + INTERVAL 3 HOUR
        AND b.hour_start >= TIMESTAMP '2026-03-11'""",
)

EBIKE_LABELS = t.statement(
    t.MART,
    "SELECT network_id, station_id, has_ebikes FROM mart WHERE station_id IS NOT NULL",
)

DAILY_PROFILES = t.statement(
    t.READINGS,
    f"""periods AS (
        SELECT network_id, station_id,
            hour(reported_at + to_hours(floor(longitude / 15 + 0.5)::BIGINT)) // 3 AS period,
            count(*) AS size, avg(free_bikes / (free_bikes::BIGINT + empty_slots)) AS fill
        FROM readings JOIN stations USING (network_id, station_id)
        WHERE {t.is_located()} AND free_bikes BETWEEN 0 AND 999 AND empty_slots >= 0
            AND greatest(free_bikes, empty_slots) > 0
        GROUP BY ALL)""",
    """SELECT network_id, station_id, sum(size)::BIGINT AS readings, max(fill) - min(fill) AS swing,
        list(fill ORDER BY period) AS fills
    FROM periods GROUP BY ALL HAVING count(*) = 8""",
)
