"""Tests for geospatial jobs, including skewed neighbour searches, zones and map sampling."""

import json
import math
import random
import statistics
from collections import Counter, defaultdict

import pytest

from spokemart.functions.geo import EARTH_RADIUS_M, to_cartesian
from spokemart.operators.proximity import find_nearest_candidates, find_within_radius
from spokemart.plans.geo import (
    clusters,
    coverage,
    maps,
    neighbours,
    places,
    reach,
    rebalancing,
    sql,
)
from spokemart.schemas import STATION_KEY
from spokemart.sources.tables import read_table, read_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    rows_of,
    count_query_shuffle_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a skewed dataset with dense station clusters on the antimeridian and near a pole."""
    rng, stations = random.Random(6), []
    for latitude, longitude, spread, size in [
        (10, 180, 0.012, 260),
        (10, 180, 0.0005, 120),
        (10.004, 179.999, 0.000001, 60),
        (10.002, 180, 0, 40),
        (10.02, 180, 0.02, 40),
        (89.99, 0, 0.009, 60),
    ]:
        for _ in range(size):
            point = {
                "latitude": latitude + rng.uniform(-spread, spread),
                "longitude": (longitude + rng.uniform(-spread, spread) + 180) % 360
                - 180,
            }
            bikes = rng.choice([0, 0, 3, 8, None, 1000])
            counters = {"bikes": bikes, "free": rng.randrange(9)}
            key = {"network_id": rng.choice("aaabc"), "station_id": str(rng.random())}
            stations.append(key | point | counters)
    return write_tables(tmp_path_factory.mktemp("crowded"), stations=stations)


@pytest.mark.parametrize(
    ("job", "limits", "statement"),
    [
        (neighbours.nearest_stocked, {}, sql.NEAREST_STOCKED_STATIONS),
        (neighbours.overlapping_networks, {}, sql.OVERLAPPING_NETWORKS),
        (clusters.density_clusters, {}, sql.STATION_DENSITY_CLUSTERS),
        (
            reach.hops_from_hub,
            {"block_sites": 50, "chunk_edges": 1},
            sql.RIDE_REACH_FROM_HUB,
        ),
    ],
    ids=["nearest", "overlaps", "clusters", "reach"],
)
def test_spatial_searches_are_exact_in_dense_cells(
    spark, crowded_dir, job, limits, statement
):
    result = job(read_table(spark, crowded_dir, "stations"), cell_limit=24, **limits)
    assert_matches_sql(result, crowded_dir, statement)


def test_dense_points_avoid_all_pairs_comparison(spark):
    num_points = 4_000
    dense_df = spark.range(num_points).selectExpr(
        "id", "50 + rand(1) / 1e4 AS latitude", "8 + rand(2) / 1e4 AS longitude"
    )
    points = dense_df.select("id", *to_cartesian())
    result = find_within_radius(points, points, 400)
    num_links, covered_pairs = result.links.selectExpr(
        "count(*)", "sum(other_weight)"
    ).first()
    assert covered_pairs == num_points**2
    assert num_links < num_points**2 / 50
    assert find_nearest_candidates(points, points, 400, 3).count() < num_points**2 / 20


def _haversine_metres(a, b):
    delta_lat, delta_lon = (math.radians(end - start) for start, end in zip(a, b))
    cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    haversine = (
        math.sin(delta_lat / 2) ** 2 + cos_lat_product * math.sin(delta_lon / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(haversine))


def test_rebalancing_matches_stations_by_distance_only(spark):
    def make_station(network_id, station_id, latitude, longitude, bikes, free):
        return network_id, station_id, None, latitude, longitude, None, bikes, free

    stations = [
        *(
            make_station("crowd", f"{n:02}", 1 + n / 100_000, 1.0, 2, 0)
            for n in range(30)
        ),
        make_station("crowd", "empty", 1.0003, 1.0, 0, 100),
        make_station("22 m", "full", 1.2499, 1.0, 10, 0),
        make_station("22 m", "empty", 1.2501, 1.0, 0, 10),
        make_station("22 m", "depot", 1.2501, 1.0, 5000, 0),
        make_station("39 km", "full", 1.001, 1.001, 10, 0),
        make_station("39 km", "empty", 1.249, 1.249, 0, 10),
        make_station("row", "full", 2.0, 1.0, 11, 0),
        *(make_station("row", f"{n} away", 2 + n / 1000, 1.0, 0, 6) for n in (1, 2, 3)),
    ]
    moves = rebalancing.plan_moves(create_df(spark, "stations", stations)).drop(
        "distance_m"
    )
    assert rows_of(moves) == [
        ("22 m", "full", "empty", 5),
        *(("crowd", f"{n:02}", "empty", 1) for n in range(30)),
        ("row", "full", "1 away", 3),
        ("row", "full", "2 away", 2),
    ]


def test_rebalancing_exhausts_feasible_moves_without_overshooting(spark):
    rng = random.Random(9)
    scattered = [
        ((5 + rng.uniform(0, 0.04), 179.98 + rng.uniform(0, 0.02)), rng.randint(0, 12))
        for _ in range(80)
    ]
    colocated = [((6.0, 6.0), 12)] * 150 + [((6.001, 6.0), 0)] * 150
    stations = [
        ("n", str(n), None, *point, None, bikes, 12 - bikes)
        for n, (point, bikes) in enumerate(scattered + colocated)
    ]
    points = [row[3:5] for row in stations]
    surplus = [row[6] - 6 for row in stations]
    for _, source, target, bikes, metres in rebalancing.plan_moves(
        create_df(spark, "stations", stations)
    ).collect():
        source, target = int(source), int(target)
        assert 0 < bikes <= min(surplus[source], -surplus[target])
        assert (
            1000
            >= metres
            == pytest.approx(_haversine_metres(points[source], points[target]))
        )
        surplus[source] -= bikes
        surplus[target] += bikes
    unbalanced = [(point, bikes) for point, bikes in zip(points, surplus) if bikes]
    assert not [
        (a, b)
        for a, x in unbalanced
        for b, y in unbalanced
        if x > 0 > y and _haversine_metres(a, b) <= 1000
    ]


def test_geocode_finds_nearest_place_at_any_distance(spark):
    def make_network(name, city, latitude, longitude):
        location = {
            "city": city,
            "country": "XA",
            "latitude": latitude,
            "longitude": longitude,
        }
        return name, None, json.dumps(location)

    invalid = [
        make_network("blank", " ", 10, -179.9),
        make_network("quoted", "Q", "10", -179.9),
    ]
    networks = [
        make_network("b", "Twin", 10, 179.9),
        make_network("a", " East ", 10, 179.9),
        *invalid,
    ]
    points = [
        ("a", 10, -179.9),
        ("b", 13, 179.9),
        ("blank", -10, -0.1),
        ("orphan", 90, 0),
        ("x", 0, 0),
    ]
    stations = create_df(
        spark, "stations", [(name, "1", None, *point) for name, *point in points]
    )
    expected = [
        (
            name,
            "1",
            "a",
            "East",
            "XA",
            pytest.approx(_haversine_metres(point, (10, 179.9))),
            mismatch,
        )
        for (name, *point), mismatch in zip(points, [False, True, True, None])
    ]
    assert (
        rows_of(places.geocode(create_df(spark, "networks", networks), stations))
        == expected
    )
    unmatched_df = places.geocode(create_df(spark, "networks", invalid), stations)
    assert rows_of(unmatched_df) == [(row[0], "1", *[None] * 5) for row in expected]


def test_walkable_areas_of_known_shapes(spark):
    step = math.degrees(500 / EARTH_RADIUS_M)
    disc_area = math.pi / 4
    union_area = 2 * disc_area - (2 * math.pi / 3 - math.sqrt(3) / 2) / 4
    shapes = {
        "one spot": ([(48.1, 11.5)] * 3, disc_area),
        "apart": ([(48.1, 11.5), (48.2, 11.5)], 2 * disc_area),
        "date line": ([(0, 180 - step / 2), (0, step / 2 - 180)], union_area),
        "pole": ([(90, 0)], disc_area),
        "around a pole": ([(step / 2 - 90, 30), (step / 2 - 90, -150)], union_area),
        "avenue": ([(0, 5 + n * step / 10) for n in range(201)], 10 + disc_area),
    }
    rows = [
        (name, str(n), None, *p)
        for name, (points, _) in shapes.items()
        for n, p in enumerate(points)
    ]
    rows += [
        ("apart", "depot", None, 49.0, 11.5, None, 1000),
        ("unlocated", "1", None, 0.0, 0.0),
    ]
    expected = [
        (name, len(points), pytest.approx(area, rel=0.01))
        for name, (points, area) in shapes.items()
    ]
    assert rows_of(
        coverage.compute_walkable_area(create_df(spark, "stations", rows))
    ) == sorted(expected)


def test_walkable_area_has_bounded_shuffle_and_is_order_independent(spark, configure):
    rng = random.Random(0)
    rows = [
        ("town", str(n), None, rng.uniform(48, 48.2), rng.uniform(10.9, 11.1))
        for n in range(1_000)
    ]
    areas = coverage.compute_walkable_area(create_df(spark, "stations", rows))
    assert len(rows) <= count_query_shuffle_rows(areas) < 5 * len(rows)
    expected = rows_of(areas)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    assert (
        rows_of(
            coverage.compute_walkable_area(create_df(spark, "stations", rows[::-1]))
        )
        == expected
    )


def _reference_zones(stations):
    networks = defaultdict(list)
    for network, station, latitude, longitude in sorted(
        stations, key=lambda row: row[:2]
    ):
        if None in (latitude, longitude) or abs(latitude) > 90 or abs(longitude) > 180:
            continue
        if (latitude, longitude) != (0, 0):
            lat_rad = math.radians(latitude)
            lon_rad = math.radians(longitude)
            cos_lat = math.cos(lat_rad)
            point = (
                cos_lat * math.cos(lon_rad),
                cos_lat * math.sin(lon_rad),
                math.sin(lat_rad),
            )
            networks[network].append((station, point))

    for network, members in networks.items():
        points = [point for _, point in members]
        k = min(math.ceil(len(points) / 25), 8)
        centroids = [points[i * len(points) // k] for i in range(k)]
        for _ in range(10):
            zones = [
                min(range(k), key=lambda z: math.dist(p, centroids[z])) for p in points
            ]
            for zone in set(zones):
                zone_points = [
                    point for point, label in zip(points, zones) if label == zone
                ]
                centroids[zone] = tuple(map(statistics.fmean, zip(*zone_points)))
        yield from (
            (network, m[0], zone, zones.count(zone)) for m, zone in zip(members, zones)
        )


@pytest.mark.parametrize(
    ("tables", "task_points"),
    [("sample_dir", 20_000), ("odd_dir", 20_000), ("crowded_dir", 150)],
)
def test_service_zones_match_reference_kmeans(spark, request, tables, task_points):
    stations = read_table(spark, request.getfixturevalue(tables), "stations")
    expected = _reference_zones(
        rows_of(stations, *STATION_KEY, "latitude", "longitude")
    )
    assert_same_rows(
        rows_of(clusters.assign_service_zones(stations, task_points=task_points)),
        expected,
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_map_sample_is_capped_weighted_representative_and_deterministic(
    spark, request, tables
):
    base_tables = read_tables(
        spark, request.getfixturevalue(tables), "networks", "stations"
    )
    eligible = maps.get_mappable_stations(*base_tables)
    sample = maps.sample_by_country(eligible)
    assert rows_of(sample) == rows_of(
        maps.sample_by_country(eligible.repartition(5, "latitude"))
    )

    population = eligible.collect()
    sample_rows = sample.collect()
    for country, size in Counter(row.country for row in population).items():
        stratum = [row for row in population if row.country == country]
        stratum_sample = [row for row in sample_rows if row.country == country]
        assert len({(row.network_id, row.station_id) for row in stratum_sample}) == min(
            size, 100
        )
        assert sum(row.weight for row in stratum_sample) == pytest.approx(size)
        median_latitude = statistics.median(row.latitude for row in stratum)
        for key_func in (
            lambda row: row.network_id,
            lambda row: row.latitude < median_latitude,
        ):
            sample_counts = Counter(map(key_func, stratum_sample))
            for value, count in Counter(map(key_func, stratum)).items():
                assert (
                    abs(sample_counts[value] / len(stratum_sample) - count / size)
                    <= 0.25
                )
