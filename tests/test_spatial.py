"""Tests for the spatial operators against brute-force pairwise results."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from siterank.operators.clusters import (
    connected_components,
    proximity_clusters,
    downsample_by_grid,
)
from siterank.operators.nearest import nearest_join
from siterank.operators.radius import (
    radius_anti_join,
    expanding_radius_join,
    radius_join,
)
from siterank.operators.spacing import select_spaced_top_n
from tests.support import collect_as_dict, make_df, great_circle_km


def generate_coordinates(count, seed):
    """Generate a mix of duplicate, clustered, polar, antimeridian and uniformly random coordinates."""
    rng = random.Random(seed)
    samplers = [
        lambda: (40.25, -3.5),
        lambda: (40.25, -3.5),
        lambda: (rng.gauss(41, 1e-4), rng.gauss(-3, 1e-4)),
        lambda: (rng.gauss(40, 1), rng.gauss(-3, 1)),
        lambda: (rng.uniform(88, 90), rng.uniform(-180, 180)),
        lambda: (rng.gauss(0, 1), (rng.gauss(0, 1) + 360) % 360 - 180),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


POINTS = generate_coordinates(300, seed=1)
SITES = generate_coordinates(700, seed=2)
DISTANCES = [[great_circle_km(point, site) for site in SITES] for point in POINTS]


def places(spark, id_col, coordinates):
    """Build a DataFrame of locations with IDs from 0, plus three rows with null or NaN coordinates."""
    invalid_coordinates = [(None, None), (40.25, None), (math.nan, -3.5)]
    rows = [
        (index, index % 3, *lat_lon)
        for index, lat_lon in enumerate(coordinates + invalid_coordinates)
    ]
    return make_df(spark, f"{id_col} bigint, side int, lat double, lon double", rows)


@pytest.fixture
def points(spark):
    return places(spark, "point", POINTS)


@pytest.fixture
def sites(spark):
    return places(spark, "site", SITES)


def collect_pairs(joined_df, *columns):
    return sorted(map(tuple, joined_df.select("point", "site", *columns).collect()))


@pytest.mark.parametrize("km", [0.0, 60.0, 25_000.0])
def test_radius_join(at_any_scale, points, sites, km):
    joined_df = radius_join(points, sites, km, point_id="point", within=["side"])
    assert collect_pairs(joined_df) == [
        (point, site)
        for point, distances in enumerate(DISTANCES)
        for site, distance in enumerate(distances)
        if distance <= km and point % 3 == site % 3
    ]


def test_radius_anti_join(at_any_scale, points, sites):
    unmatched_rows = radius_anti_join(
        points, sites.drop("side"), 20.0, point_id="point"
    ).collect()
    expected = [
        point for point, distances in enumerate(DISTANCES) if min(distances) > 20
    ]
    assert sorted(row["point"] for row in unmatched_rows) == expected


def test_radius_join_boundary_is_inclusive(spark):
    point_df = places(spark, "point", [(40.0, -3.7)])
    site_df = places(spark, "site", [(40.3, -3.2)])

    def collect_matches(km):
        return radius_join(
            point_df, site_df.drop("side"), km, point_id="point"
        ).collect()

    exact_km = collect_matches(100.0)[0]["distancia_km"]
    assert len(collect_matches(exact_km)) == 1
    assert not collect_matches(math.nextafter(exact_km, 0))


def test_expanding_radius_join(at_any_scale, points, sites):
    radii, expected = [5, 20, 60, 400], []
    for point, distances in enumerate(DISTANCES):
        radius = next((km for km in radii if min(distances) <= km), -1)
        expected += [
            (point, site, radius)
            for site, distance in enumerate(distances)
            if distance <= radius
        ]
    joined_df = expanding_radius_join(
        points, sites.drop("side"), radii, point_id="point"
    )
    assert collect_pairs(joined_df, "radio_km") == expected
    assert {radius for *_, radius in expected} == set(radii)


def brute_force_nearest(k, predicate=lambda point, site: True):
    matches = []
    for point, distances in enumerate(DISTANCES):
        candidates = sorted(
            (distance, site)
            for site, distance in enumerate(distances)
            if predicate(point, site)
        )
        matches += [
            (point, site, rank)
            for rank, (_, site) in enumerate(candidates[:k], start=1)
        ]
    return sorted(matches)


@pytest.mark.parametrize("k", [1, 2, 11])
def test_nearest_join(at_any_scale, points, sites, k):
    joined_df = nearest_join(
        points, sites.drop("side"), k, point_id="point", facility_id="site"
    )
    assert collect_pairs(joined_df, "puesto") == brute_force_nearest(k)


def test_nearest_join_within_groups_and_max_distance(points, sites):
    joined_df = nearest_join(
        points,
        sites,
        3,
        point_id="point",
        facility_id="site",
        within=["side"],
        max_km=80,
    )
    assert collect_pairs(joined_df, "puesto") == brute_force_nearest(
        3, lambda point, site: point % 3 == site % 3 and DISTANCES[point][site] <= 80
    )


@pytest.mark.parametrize("available", [0, 1])
def test_nearest_join_with_fewer_than_k_facilities(spark, points, available):
    sites_df = places(spark, "site", SITES[:available]).drop("side")
    joined_df = nearest_join(points, sites_df, 2, point_id="point", facility_id="site")
    assert joined_df.count() == len(POINTS) * available


def test_nearest_join_breaks_distance_ties_by_lowest_id(spark):
    point_df = places(spark, "point", [(10.0, 0.0)])
    equidistant_sites_df = places(spark, "site", [(10.0, 1.0), (10.0, -1.0)]).drop(
        "side"
    )
    joined_df = nearest_join(
        point_df, equidistant_sites_df, 1, point_id="point", facility_id="site"
    )
    assert collect_pairs(joined_df) == [(0, 0)]


def test_downsampling_keeps_representative_near_every_site(sites):
    sampled_sites = [
        SITES[row["site"]]
        for row in downsample_by_grid(sites, 30.0, place_id="site").collect()
    ]
    assert len(sampled_sites) < len(SITES) * 0.6
    assert all(
        min(great_circle_km(site, sample) for sample in sampled_sites) <= 30
        for site in SITES
    )


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain_nodes = random.Random(3).sample(range(-100, 100), 200)
    star_edges = [(500, leaf) for leaf in range(300, 400)]
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        [*zip(chain_nodes, chain_nodes[1:]), *star_edges, (700, 700)],
    )
    expected = dict.fromkeys(range(-99, 100), -100) | dict.fromkeys(
        [*range(301, 400), 500], 300
    )
    assert (
        collect_as_dict(connected_components(edges_df), "node", "component") == expected
    )


def test_proximity_clusters(at_any_scale, points):
    expected = {}
    for root in range(len(POINTS)):
        stack = [] if root in expected else [root]
        while stack:
            current = stack.pop()
            for candidate, lat_lon in enumerate(POINTS):
                if (
                    candidate not in expected
                    and great_circle_km(POINTS[current], lat_lon) <= 45
                ):
                    expected[candidate] = root
                    stack.append(candidate)
    clustered_df = proximity_clusters(points, 45.0, "cluster", place_id="point")
    assert collect_as_dict(clustered_df, "point", "cluster") == expected


@pytest.mark.parametrize(("n", "shortlist"), [(40, 7), (500, 100)])
def test_spaced_top_n_is_independent_of_shortlist_size(points, n, shortlist):
    expected = {}
    for point, lat_lon in enumerate(POINTS):
        nearest_km = min(
            (great_circle_km(lat_lon, POINTS[selected_id]) for selected_id in expected),
            default=None,
        )
        if len(expected) < n and (nearest_km is None or nearest_km > 100):
            expected[point] = (
                len(expected) + 1,
                nearest_km and pytest.approx(nearest_km),
            )
    selected_df = select_spaced_top_n(
        points, [F.col("point")], n, 100.0, place_id="point", shortlist=shortlist
    )
    assert collect_as_dict(selected_df, "point", "pick", "nearest_pick_km") == expected
