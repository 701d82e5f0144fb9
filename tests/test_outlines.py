"""Tests for measuring, cleaning, reprojecting, rebuilding and simplifying outlines."""

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from tests import brute_force
from tests.build import (
    box,
    geom,
    geom_to_tuples,
    parse_ring,
    rows,
    table,
    make_zones_df,
)
from tests.jts import Jts
from tremorgrid.functions.cleaning import clean_outline
from tremorgrid.operators import simplify
from tremorgrid.operators.centroids import compute_centroids
from tremorgrid.operators.crossings import count_crossings, find_touching_outlines
from tremorgrid.plans import zones as zone_jobs

BOW_TIE = parse_ring("0 0, 4 4, 4 0, 0 4, 0 0")


def collect_outlines(df):
    arrow_table = df.select("zone_id", "geom").toArrow().sort_by("zone_id")
    return [geom_to_tuples(outline) for outline in arrow_table["geom"].to_pylist()]


def test_centroids_weight_parts_and_holes_regardless_of_winding_order(spark):
    cases = [
        ([[box(10, 0, 16, 6)[::-1], box(11, 1, 13, 3)[::-1]]], (32, 13.125, 3.125)),
        ([[box(20, 0, 22, 2)], [box(24, 0, 28, 4)[:-1]]], (20, 25, 1.8)),
        ([[box(178, 50, 180, 52)], [box(-180, 50, -178, 52)]], (8, 0, 51)),
        ([[parse_ring("0 0, 2 2, 4 4, 0 0")]], (0, None, None)),
        ([], (0, None, None)),
    ]
    actual = rows(
        compute_centroids(
            make_zones_df(spark, [outline for outline, _ in cases]), "zone_id"
        )
    )
    assert [row[1:] for row in actual] == [
        pytest.approx(expected) for _, expected in cases
    ]


def test_cleaning_matches_brute_force_and_is_idempotent(spark):
    def to_edges(outline):
        return [[sorted(pairwise(ring)) for ring in polygon] for polygon in outline]

    outlines = [
        [[parse_ring("0 0, 4 0, 4 2, 6 2, 7 3, 6 2, 4 2, 4 4, 4 4, 0 4")]],
        [[parse_ring("0 0, 2 0, 4 0, 0 0"), box(0, 0, 1, 1)]],
        [],
        *brute_force.random_outlines(random.Random(2), 400, lattice=2),
    ]
    cleaned_df = make_zones_df(spark, outlines).withColumn("geom", clean_outline())
    actual = collect_outlines(cleaned_df)

    assert list(map(to_edges, actual)) == [
        to_edges(brute_force.cleaned(o)) for o in outlines
    ]
    assert collect_outlines(cleaned_df.withColumn("geom", clean_outline())) == actual


def test_reprojection_converts_mercator_and_quarantines_unsupported_srids(
    spark, warehouse
):
    mercator = (
        math.radians(-90) * 6378137,
        math.log(math.tan(math.radians(65))) * 6378137,
    )
    zones = [
        {"zone_id": zone_id, "srid": srid, "geom": geom([[mercator]])}
        for zone_id, srid in enumerate((3857, 4326, 4269, None, 990001))
    ]
    reprojected_df = zone_jobs.reproject(warehouse, table(spark, "zones", zones * 2))

    vertices = [outline[0][0][0] for outline in collect_outlines(reprojected_df)]
    assert vertices == [pytest.approx((-90, 40)), mercator, mercator, mercator]
    assert rows(zone_jobs.get_unsupported_zones_table(warehouse).read(), "zone_id") == [
        (4,)
    ]


def test_crossing_counts_match_brute_force(spark):
    outlines = [
        [[BOW_TIE]],
        [[box(0, 0, 4, 4), box(3, 1, 5, 2)]],
        [[box(0, 0, 2, 2)], [box(1, 1, 3, 3)], [box(2, 0, 4, 1)]],
        *brute_force.random_outlines(random.Random(3), 80),
    ]
    actual = rows(count_crossings(make_zones_df(spark, outlines), "zone_id"))

    assert actual[:3] == [(0, 1, 0, 0), (1, 0, 2, 0), (2, 0, 0, 2)]
    totals = enumerate(map(brute_force.crossing_count, outlines))
    assert {zone_id: sum(counts) for zone_id, *counts in actual} == {
        zone_id: n for zone_id, n in totals if n
    }


def test_outlines_touch_at_edge_corner_hole_boundary_or_crossing(spark):
    outlines = [
        [[box(0, 0, 8, 8), box(1, 1, 3, 3)]],
        [[box(8, 2, 9, 3)]],
        [[box(8, 8, 9, 9)]],
        [[box(1, 1, 3, 3)]],
        [[box(-1, 5, 1, 6)]],
        [[box(5, 5, 6, 6)]],
        [[box(10, 0, 11, 1)]],
    ]
    touching_df = find_touching_outlines(make_zones_df(spark, outlines), "zone_id")
    assert rows(touching_df) == [(0, 1), (0, 2), (0, 3), (0, 4)]


def test_rebuild_returns_valid_polygons_covering_same_area(spark, warehouse):
    outlines = [
        [[BOW_TIE]],
        [[box(0, 0, 2, 2)], [box(1, 1, 3, 3)]],
        [[parse_ring("0 0, 2 0, 1 2, 3 2, 2 0, 4 0, 4 4, 0 4, 0 0")]],
        [[box(0, 0, 4, 4)], [box(0, 0, 4, 4)], [box(1, 1, 2, 2)]],
        [[box(0, 0, 4, 4), box(0, 0, 4, 4)]],
        *brute_force.random_outlines(random.Random(4), 150),
    ]
    rebuilt = collect_outlines(
        zone_jobs.rebuild(warehouse, make_zones_df(spark, outlines))
    )

    areas = [sum(map(brute_force.polygon_area, outline)) for outline in rebuilt[:5]]
    assert areas == [8, 7, 14, 16, 0]
    jts, rng = Jts(spark), random.Random(5)
    for before, after in zip(map(brute_force.cleaned, outlines), rebuilt, strict=True):
        assert jts.multipolygon(after).isValid(), before
        for point in ((rng.uniform(0, 8), rng.uniform(0, 8)) for _ in range(25)):
            assert brute_force.contains(after, point) == brute_force.contains(
                before, point
            ), before


def test_area_shares_handle_holes_overlaps_and_touching_boundaries(spark):
    counties = [
        {"county_fips": "west", "geom": geom([box(0, 0, 4, 4), box(1, 1, 2, 2)])},
        {"county_fips": "east", "geom": geom([box(4, 0, 8, 4)[::-1]])},
        {"county_fips": "over", "geom": geom([parse_ring("6 0, 8 0, 8 2, 6 0")])},
        {"county_fips": "none", "geom": None},
    ]
    outlines = [
        [[box(3, 3, 7, 5)]],
        [[box(1, 1, 2, 2)]],
        [[box(6, 0, 8, 2)], [box(7, 0, 8, 1)]],
        [[parse_ring("2 2, 6 4, 6 2, 2 4")]],
        [[box(1e7, 1e7, 2e7, 2e7)]],
        [[parse_ring("0 0, 1 1")]],
    ]
    shares_df = zone_jobs.compute_county_shares(
        make_zones_df(spark, outlines), table(spark, "counties", counties)
    )

    assert {row[:2]: row[2] for row in rows(shares_df)} == pytest.approx(
        {
            (0, "west"): 1 / 8,
            (0, "east"): 3 / 8,
            (2, "east"): 1,
            (2, "over"): 1 / 2,
            (3, "west"): 1 / 2,
            (3, "east"): 1 / 2,
        }
    )


def simplified_vertex_indices(spark, rings, tolerance):
    indices_by_zone = defaultdict(list)
    zones_df = make_zones_df(spark, [[[ring]] for ring in rings])
    for zone_id, vertex_index in rows(
        simplify.simplify_outlines(zones_df, "zone_id", tolerance),
        "zone_id",
        "vertex_no",
    ):
        indices_by_zone[zone_id].append(vertex_index)
    return [indices_by_zone[zone_id] for zone_id in range(len(rings))]


def test_simplification_minimizes_vertex_count(spark):
    outlines = brute_force.random_outlines(
        random.Random(6), 200, lattice=5, max_vertices=14
    )
    rings = [outline[0][0] for outline in outlines]

    for ring, path in zip(
        rings, simplified_vertex_indices(spark, rings, 1.33), strict=True
    ):
        assert (path[0], path[-1]) == (0, len(ring) - 1)
        assert all(
            brute_force.is_valid_shortcut(ring, *segment, 1.33)
            for segment in pairwise(path)
        )
        assert len(path) == brute_force.min_vertex_count(ring, 1.33)


def test_long_ring_is_simplified_in_contiguous_chunks(spark, monkeypatch):
    monkeypatch.setattr(simplify, "MAX_STRETCH", 600)
    circle = [(math.cos(n / 250), math.sin(n / 250)) for n in range(1500)]

    (path,) = simplified_vertex_indices(spark, [circle], 0.01)

    assert all(a != b for a, b in combinations(path, 2)) and path[-1] == 1499
    assert all(
        brute_force.is_valid_shortcut(circle, *segment, 0.01)
        for segment in pairwise(path)
    )
    assert len(path) < 30


def test_simplification_minimizes_vertex_count_for_rings_split_across_tasks(
    spark, monkeypatch
):
    rng = random.Random(7)
    rings = [
        outline[0][0]
        for outline in brute_force.random_outlines(rng, 60, 5, max_vertices=14)
    ]
    for size in (40, 300, 900):
        radii = [30 + rng.uniform(-1, 1) for _ in range(size)]
        angles = [math.tau * n / size for n in range(size)]
        rings.append(
            [(r * math.cos(t), r * math.sin(t)) for r, t in zip(radii, angles)]
        )
    unchunked_paths = simplified_vertex_indices(spark, rings, 1.33)

    monkeypatch.setattr(simplify, "MAX_STRETCH", 7)
    chunked_paths = simplified_vertex_indices(spark, rings, 1.33)

    assert list(map(len, chunked_paths)) == list(map(len, unchunked_paths))
    for ring, path in zip(rings, chunked_paths, strict=True):
        assert (path[0], path[-1]) == (0, len(ring) - 1)
        assert all(
            brute_force.is_valid_shortcut(ring, *segment, 1.33)
            for segment in pairwise(path)
        )
