"""DuckDB reference SQL for the geographic queries."""

from spokemart.plans import sql_terms as t

_LOCATED_STATIONS = f"""placed AS (
    SELECT *, (network_id, station_id) AS key FROM stations WHERE {t.is_located()})"""

MAP_GRID_PYRAMID = t.statement(
    _LOCATED_STATIONS,
    """shares AS (
        SELECT decimals, round_even(latitude * 10 ** decimals, 0)::INTEGER AS lat_cell,
            round_even(longitude * 10 ** decimals, 0)::INTEGER AS lon_cell,
            network_id, count(*) AS size, sum(bikes) AS stock
        FROM placed, (VALUES (0), (1), (2)) AS levels(decimals)
        WHERE network_id IN (SELECT id FROM networks) AND coalesce(bikes, 0) < 1000
        GROUP BY ALL)""",
    """SELECT decimals, lat_cell, lon_cell, sum(size)::BIGINT AS stations, count(*) AS networks,
        sum(stock)::BIGINT AS bikes, first(network_id ORDER BY size DESC, network_id) AS top_network
    FROM shares GROUP BY ALL""",
)

NEAREST_STOCKED_STATIONS = t.statement(
    _LOCATED_STATIONS,
    f"""ranked AS (
        SELECT a.key, b.station_id AS other_station_id, b.bikes AS other_bikes,
            {t.DISTANCE_A_TO_B_M} AS distance_m,
            row_number() OVER (
                PARTITION BY a.key ORDER BY round(distance_m, 3), b.station_id) AS rank
        FROM placed a JOIN placed b ON a.network_id = b.network_id AND {t.within_distance(2000)}
        WHERE a.bikes = 0 AND b.bikes BETWEEN 1 AND 999 QUALIFY rank <= 3)""",
    """SELECT network_id, station_id, coalesce(rank, 0)::INTEGER AS place,
        other_station_id, other_bikes, distance_m
    FROM placed LEFT JOIN ranked USING (key) WHERE bikes = 0""",
)

OVERLAPPING_NETWORKS = t.statement(
    _LOCATED_STATIONS,
    f"""SELECT a.network_id AS network_a, b.network_id AS network_b, count(*) AS pairs,
        count(DISTINCT a.station_id) AS stations_a, count(DISTINCT b.station_id) AS stations_b,
        min({t.DISTANCE_A_TO_B_M}) AS min_distance_m
    FROM placed a JOIN placed b ON {t.within_distance(50)}
    WHERE a.network_id < b.network_id GROUP BY ALL""",
)

STATION_DENSITY_CLUSTERS = t.statement(
    _LOCATED_STATIONS,
    "numbered AS (SELECT *, row_number() OVER (ORDER BY network_id, station_id) AS n FROM placed)",
    f"near AS (SELECT a.n, b.n AS other FROM numbered a JOIN numbered b ON {t.within_distance(400)})",
    "cores AS (SELECT n FROM near GROUP BY n HAVING count(*) >= 4)",
    "core_links AS (FROM near WHERE n IN (FROM cores) AND other IN (FROM cores))",
    """reach AS (
        SELECT n, n AS source FROM cores
        UNION SELECT other, source FROM reach JOIN core_links USING (n) WHERE source < other)""",
    """labels AS (
        SELECT other AS n, min(source) AS label, count(*) OVER (PARTITION BY min(source)) AS size
        FROM (SELECT n, min(source) AS source FROM reach GROUP BY n) JOIN near USING (n)
        GROUP BY other)""",
    """SELECT s.network_id, s.station_id,
        CASE WHEN s.n IN (FROM cores) THEN 'core' WHEN label IS NOT NULL THEN 'border'
            ELSE 'noise' END AS role,
        lowest.network_id AS cluster_network_id, lowest.station_id AS cluster_station_id,
        size AS cluster_size
    FROM numbered s LEFT JOIN labels USING (n) LEFT JOIN numbered lowest ON lowest.n = label""",
)

RIDE_REACH_FROM_HUB = t.statement(
    _LOCATED_STATIONS,
    """public AS (
        SELECT *, first(station_id) OVER (
            PARTITION BY network_id ORDER BY bikes::BIGINT + free DESC NULLS LAST, station_id
        ) AS hub_station_id
        FROM placed WHERE coalesce(bikes, 0) < 1000)""",
    f"""rides AS MATERIALIZED (
        SELECT a.key, b.key AS onward
        FROM public a JOIN public b ON a.network_id = b.network_id AND {t.within_distance(1000)})""",
    """reach (key, hops) USING KEY (key) AS (
        SELECT key, 0 FROM public WHERE station_id = hub_station_id
        UNION ALL
        SELECT DISTINCT onward, hops + 1 FROM reach JOIN rides USING (key)
        ANTI JOIN recurring.reach seen ON seen.key = onward)""",
    "SELECT network_id, station_id, hub_station_id, hops FROM public LEFT JOIN reach USING (key)",
)

GEOCODE_STATIONS = t.statement(
    f"""directory AS (
        SELECT id, {t.trimmed(t.text_at("location", "city"))} AS city, {t.COUNTRY} AS country,
            {t.double_at("location", "latitude")} AS latitude,
            {t.double_at("location", "longitude")} AS longitude
        FROM networks)""",
    f"places AS (FROM directory WHERE city <> '' AND country <> '' AND {t.is_located()})",
    f"""matched AS (
        SELECT a.network_id, a.station_id, b.id AS place_network_id, b.city, b.country,
            CASE WHEN b.id IS NOT NULL THEN {t.DISTANCE_A_TO_B_M} END AS distance_m
        FROM (FROM stations WHERE {t.is_located()}) a LEFT JOIN places b ON true
        QUALIFY row_number() OVER (
            PARTITION BY a.network_id, a.station_id ORDER BY round(distance_m * 1000), b.id
        ) = 1)""",
    """SELECT m.*, CASE WHEN own.id IS NOT NULL AND place_network_id IS NOT NULL
            THEN own.city IS DISTINCT FROM m.city OR own.country IS DISTINCT FROM m.country
        END AS differs
    FROM matched m LEFT JOIN directory own ON own.id = m.network_id""",
)
