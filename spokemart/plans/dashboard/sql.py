"""DuckDB reference SQL for the dashboard queries."""

from spokemart.plans import sql_terms as t


def _percent_sql(condition: str, count_expr: str, decimals: int) -> str:
    numerator = f"count({count_expr}) FILTER (WHERE {condition})"
    return t.rounded(t.percentage(numerator, f"count({count_expr})"), decimals)


def _non_depot_sum(column: str) -> str:
    return f"(sum({column}) FILTER (WHERE {t.NOT_DEPOT}))::BIGINT"


_PCT_WITHOUT_STATIONS = _percent_sql("station_id IS NULL", "DISTINCT network_id", 1)
_PCT_UNNAMED = _percent_sql(
    "station_name IS NULL OR station_name = ''", "station_id", 2
)
_PCT_WITHOUT_BIKE_DATA = _percent_sql("free_bikes IS NULL", "station_id", 2)

_LARGE_STATIONS = f"""(
    SELECT *, free_bikes::BIGINT + empty_slots AS total_slots,
        {t.rounded(t.percentage("free_bikes", "total_slots"), 1)} AS free_pct
    FROM mart WHERE free_bikes > 0 AND total_slots >= 20)"""

# Card name -> (label, value, SELECT over `mart`). The combined dashboard uses the label and value.
_CARDS = {
    "total_networks": (
        "''",
        "networks",
        "SELECT count(DISTINCT network_id) AS networks FROM mart",
    ),
    "total_stations": (
        "''",
        "stations",
        "SELECT count(station_id) AS stations FROM mart",
    ),
    "pct_networks_without_stations": (
        "''",
        "pct",
        f"SELECT {_PCT_WITHOUT_STATIONS} AS pct FROM mart",
    ),
    "pct_unnamed_stations": ("''", "pct", f"SELECT {_PCT_UNNAMED} AS pct FROM mart"),
    "pct_stations_without_bike_data": (
        "''",
        "pct",
        f"SELECT {_PCT_WITHOUT_BIKE_DATA} AS pct FROM mart",
    ),
    "bikes_and_docks": (
        "metric",
        "value",
        f"""SELECT unnest(['Свободные велосипеды', 'Свободные доки']) AS metric,
            unnest([{_non_depot_sum("free_bikes")}, {_non_depot_sum("empty_slots")}]) AS value
        FROM mart""",
    ),
    "station_grid": (
        "country",
        "stations",
        f"""SELECT {t.rounded("station_latitude", 1)} AS latitude,
            {t.rounded("station_longitude", 1)} AS longitude,
            country, count(*) AS stations, sum(free_bikes)::BIGINT AS bikes
        FROM mart
        WHERE {t.NOT_DEPOT} AND abs(station_latitude) + abs(coalesce(station_longitude, 0)) > 0
        GROUP BY ALL""",
    ),
    "ebikes_by_country": (
        "country",
        "stations_with_ebikes",
        """SELECT country, count(*) FILTER (WHERE has_ebikes) AS stations_with_ebikes,
            sum(ebikes)::BIGINT AS ebikes
        FROM mart GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10""",
    ),
    "payment_by_city": (
        "city",
        "with_card",
        """SELECT city, count(*) FILTER (WHERE list_contains(payment, 'creditcard')) AS with_card,
            count(*) FILTER (WHERE list_contains(payment, 'phone')) AS with_phone
        FROM mart GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10""",
    ),
    "top_networks": (
        "network_id",
        "stations",
        """SELECT network_id, concat(network_name, ' — ', city) AS network,
            count(station_id) AS stations
        FROM mart GROUP BY ALL ORDER BY 3 DESC, 1 LIMIT 10""",
    ),
    "top_countries": (
        "country",
        "stations",
        """SELECT country, count(station_id) AS stations
        FROM mart GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10""",
    ),
    "busiest_stations": (
        "network_station",
        "free_pct",
        f"""SELECT network_station, city, free_bikes, total_slots, free_pct
        FROM {_LARGE_STATIONS} ORDER BY 5, 4 DESC, network_id, station_id LIMIT 10""",
    ),
    "international_companies": (
        "company",
        "countries",
        """SELECT name AS company, count(DISTINCT network_id) AS networks,
            count(DISTINCT country) AS countries
        FROM mart, unnest(mart.company) AS listed(name)
        GROUP BY name ORDER BY 3 DESC, 2 DESC, 1 NULLS LAST LIMIT 10""",
    ),
}


def _build_card_query(name: str) -> str:
    return t.statement(t.MART, _CARDS[name][2])


TOTAL_NETWORKS = _build_card_query("total_networks")
TOTAL_STATIONS = _build_card_query("total_stations")
PCT_NETWORKS_WITHOUT_STATIONS = _build_card_query("pct_networks_without_stations")
PCT_UNNAMED_STATIONS = _build_card_query("pct_unnamed_stations")
PCT_STATIONS_WITHOUT_BIKE_DATA = _build_card_query("pct_stations_without_bike_data")
BIKES_AND_DOCKS = _build_card_query("bikes_and_docks")
STATION_GRID = _build_card_query("station_grid")
EBIKES_BY_COUNTRY = _build_card_query("ebikes_by_country")
PAYMENT_BY_CITY = _build_card_query("payment_by_city")
TOP_NETWORKS = _build_card_query("top_networks")
TOP_COUNTRIES = _build_card_query("top_countries")
BUSIEST_STATIONS = _build_card_query("busiest_stations")
INTERNATIONAL_COMPANIES = _build_card_query("international_companies")

ALL_CARDS = "\nUNION ALL ".join(
    f"SELECT '{name}' AS card, {label} AS label, {value}::DOUBLE AS value FROM ({select})"
    for name, (label, value, select) in _CARDS.items()
)

DASHBOARD_REFRESH = t.statement(
    f"shown AS (SELECT * FROM networks WHERE {t.COUNTRY} IN ('XA', 'XC', 'XE'))",
    t.mart_cte("mart", "shown", "stations"),
    ALL_CARDS,
)

COUNTRY_SCORECARD = t.statement(
    t.MART,
    f"""SELECT country, count(DISTINCT network_id) AS networks, count(station_id) AS stations,
        {_PCT_WITHOUT_STATIONS} AS pct_without_stations, {_PCT_UNNAMED} AS pct_unnamed,
        {_PCT_WITHOUT_BIKE_DATA} AS pct_without_bikes,
        {_non_depot_sum("free_bikes")} AS free_bikes, {_non_depot_sum("empty_slots")} AS free_docks
    FROM mart GROUP BY country""",
)

AVAILABILITY_ROLLUP = t.statement(
    t.MART,
    f"""SELECT
        ['network', 'city', 'country', 'world'][1 + bit_count(grouping(country, city, network_id))]
            AS grain,
        country, city, network_id,
        count(DISTINCT network_id) AS networks, count(station_id) AS stations,
        {_non_depot_sum("free_bikes")} AS free_bikes, {_non_depot_sum("empty_slots")} AS empty_slots,
        {_non_depot_sum("ebikes")} AS ebikes
    FROM mart GROUP BY ROLLUP (country, city, network_id)""",
)

BUSIEST_STATIONS_PER_NETWORK = t.statement(
    t.MART,
    f"""SELECT network_id,
        row_number() OVER (
            PARTITION BY network_id ORDER BY free_pct, total_slots DESC, station_id
        )::INTEGER AS place,
        station_id, station_name, free_bikes, total_slots, free_pct
    FROM {_LARGE_STATIONS} QUALIFY place <= 10""",
)
