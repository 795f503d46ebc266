"""DuckDB reference SQL for the operator groups query."""

from spokemart.plans import sql_terms as t

OPERATOR_GROUPS = t.statement(
    t.COUNTRIES,
    f"listings AS (SELECT id, unnest({t.list_at('company', None)}) AS name FROM networks)",
    """links AS MATERIALIZED (
        SELECT DISTINCT a.id, b.id AS other
        FROM listings a JOIN listings b USING (name) WHERE name <> '')""",
    """reach AS (
        SELECT id, id AS source FROM networks
        UNION SELECT other, source FROM reach JOIN links USING (id) WHERE source < other)""",
    "labels AS (SELECT id AS network_id, min(source) AS group_id FROM reach GROUP BY id)",
    """SELECT network_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_networks,
        count(DISTINCT country) OVER (PARTITION BY group_id) AS group_countries
    FROM labels JOIN countries USING (network_id)""",
)
