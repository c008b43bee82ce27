"""Check grid-based spatial joins and connected components against brute-force results."""

import math
import random

import pytest

from airloom.operators.components import connected_components
from airloom.operators.spatial import nearest_join, radius_join
from tests.builders import make_df
from tests.compare import assert_same_rows

POINT_SCHEMA = "zone int, point bigint, st_x double, st_y double"
SITE_SCHEMA = "zone int, site bigint, st_x double, st_y double"


def generate_positions(seed: int, count: int) -> list[tuple]:
    """Sample positions in two zones from a dense cluster, a city-scale Gaussian, a grid with ties, and outliers."""
    rng = random.Random(seed)
    samplers = [
        lambda: (440_000 + rng.random(), 4_470_000 + rng.random()),
        lambda: (rng.gauss(440_000, 900), rng.gauss(4_470_000, 900)),
        lambda: (100.0 * rng.randint(-4, 4), 100.0 * rng.randint(-4, 4)),
        lambda: (rng.uniform(-3e6, 4e6), rng.uniform(-8e6, 8e6)),
    ]
    return [
        (rng.randint(0, 1), position_id, *rng.choice(samplers)())
        for position_id in range(count)
    ]


def compute_pairwise_distances(
    points: list[tuple], sites: list[tuple]
) -> dict[tuple, list[tuple]]:
    return {
        (zone, point): [
            (math.sqrt((site_x - x) ** 2 + (site_y - y) ** 2), site)
            for site_zone, site, site_x, site_y in sites
            if site_zone == zone
        ]
        for zone, point, x, y in points
    }


@pytest.mark.parametrize("sites_per_salt", [1000, 5])
def test_radius_join_finds_each_pair_once(spark, sites_per_salt):
    points = generate_positions(1, 150)
    sites = generate_positions(2, 300)
    expected = [
        (*key, site, dist)
        for key, candidates in compute_pairwise_distances(points, sites).items()
        for dist, site in candidates
        if dist <= 400
    ]
    assert {0, 400} <= {row[-1] for row in expected}
    pairs_df = radius_join(
        make_df(spark, POINT_SCHEMA, points),
        make_df(spark, SITE_SCHEMA, sites),
        400,
        ["zone"],
        sites_per_salt,
    )
    assert_same_rows(pairs_df.drop("st_x", "st_y"), expected)


@pytest.mark.parametrize("limits", [(1000, 1000), (1000, 0), (60, 1000), (3, 50)])
def test_nearest_join_is_exact_at_any_depth_with_or_without_broadcasts(spark, limits):
    points, sites = generate_positions(3, 300), generate_positions(4, 400)
    points += [(0, 1000, 50.0, 50.0), (7, 1001, 0.0, 0.0)]
    expected = [
        (*key, *reversed(min(candidates)))
        for key, candidates in compute_pairwise_distances(points, sites).items()
        if candidates
    ]
    nearest_df = nearest_join(
        make_df(spark, POINT_SCHEMA, points),
        make_df(spark, SITE_SCHEMA, sites),
        "point",
        "site",
        ["zone"],
        *limits,
    )
    assert_same_rows(nearest_df, expected)


def test_nearest_join_returns_empty_without_sites(spark):
    assert nearest_join(
        make_df(spark, POINT_SCHEMA, generate_positions(5, 5)),
        make_df(spark, SITE_SCHEMA, []),
        "point",
        "site",
    ).isEmpty()


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(6)
    path = rng.sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )
