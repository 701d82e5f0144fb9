import random
import re
from collections import Counter
from itertools import product

import pytest

from tests import brute_force
from tests.build import box, make_county, parse_ring, rows, table, make_zones_df
from tremorgrid.functions import raster
from tremorgrid.operators import containment
from tremorgrid.operators.containment import OutlineIndex
from tremorgrid.reports.queries import audit_county_assignment, top_risk_counties

SHAPES = [
    make_county("square", [box(0, 0, 4, 4)]),
    make_county("beside", [box(4, 0, 8, 4)[::-1]]),
    make_county("overlap", [box(3, 3, 5, 5)]),
    make_county(
        "lake", [box(10, 0, 16, 6), box(11, 1, 14, 4)], [box(12.5, 2.5, 13.5, 3.5)]
    ),
    make_county("islands", [box(20, 0, 22, 2)], [box(24, 0, 28, 4)]),
    make_county(
        "concave", [parse_ring("30 0, 36 0, 36 6, 34 6, 34 2, 32 2, 32 6, 30 6, 30 0")]
    ),
    make_county("dateline", [box(178, 50, 180, 52)], [box(-180, 50, -178, 52)]),
    make_county("diamond", [parse_ring("40 2, 42 0, 44 2, 42 4")]),
    make_county("vast", [box(1e6, 1e6, 9e6, 9e6)]),
    make_county("empty"),
    {**make_county("null"), "geom": None},
]

EXPECTED_ZONES_BY_POINT = {
    (1, 1): ["square"],
    (6, 1): ["beside"],
    (3.5, 3.5): ["overlap", "square"],
    (15, 5): ["lake"],
    (13, 3): ["lake"],
    (21, 1): ["islands"],
    (26, 2): ["islands"],
    (31, 2): ["concave"],
    (41, 2): ["diamond"],
    (179, 51): ["dateline"],
    (-179, 51): ["dateline"],
    (2e6, 2e6): ["vast"],
}
BORDER_POINTS = [(4, 2), (0, 0), (41, 1), (11, 2), (33, 2), (180, 51)]
OUTSIDE_POINTS = [
    (12, 2),
    (23, 1),
    (33, 4),
    (40.5, 0.5),
    (0, 51),
    (181, 51),
    (1e300, -1e300),
]


def make_points_df(spark, points):
    return table(
        spark, "lon double, lat double", ({"lon": x, "lat": y} for x, y in points)
    )


def test_interior_border_and_outside_points(spark):
    index = OutlineIndex.build(table(spark, "counties", SHAPES), "county_fips")
    points_df = make_points_df(
        spark, [*EXPECTED_ZONES_BY_POINT, *BORDER_POINTS, *OUTSIDE_POINTS, (None, 1)]
    )
    actual = rows(index.candidates(points_df), "lon", "lat", "county_fips", "inside")

    expected = sorted(
        (*point, name)
        for point, names in EXPECTED_ZONES_BY_POINT.items()
        for name in names
    )
    assert [row[:3] for row in actual if row[3]] == expected
    assert {row[:2] for row in actual if row[3] is None} == set(BORDER_POINTS)


def test_counted_candidates_keep_every_point(spark):
    index = OutlineIndex.build(table(spark, "counties", SHAPES), "county_fips")
    points = [*EXPECTED_ZONES_BY_POINT, *BORDER_POINTS, *OUTSIDE_POINTS]
    candidates_df = index.counted_candidates(make_points_df(spark, points))
    actual = rows(candidates_df, "lon", "lat", "county_fips", "inside", "candidates")

    expected = sorted(
        (*point, name)
        for point, names in EXPECTED_ZONES_BY_POINT.items()
        for name in names
    )
    assert [row[:3] for row in actual if row[3]] == expected
    assert {row[:2] for row in actual if row[3] is None} == set(BORDER_POINTS)
    candidate_counts = Counter(row[:2] for row in actual if row[2])
    assert {row[:2]: row[4] for row in actual} == {
        point: candidate_counts[point] for point in points
    }


def test_assignment_audit_scans_quakes_once(spark, data_dir, capsys):
    audit_county_assignment(spark, data_dir).explain("formatted")
    assert capsys.readouterr().out.count("quakes.parquet]") == 1


@pytest.mark.parametrize("broadcast", [True, False])
def test_containment_matches_ray_casting_on_self_intersecting_outlines(
    spark, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(containment, "MAX_BROADCAST_OUTLINES", 0)
        monkeypatch.setattr(containment, "MAX_BROADCAST_VERTICES", 0)
        monkeypatch.setattr(raster, "VERTICES_PER_SLICE", 500)
    rng = random.Random(1)
    outlines = brute_force.random_outlines(rng, 40) + [
        [[random_walk_ring(rng)]] for _ in range(15)
    ]
    points = [(x / 2, y / 2) for x, y in product(range(-1, 18), repeat=2)]

    joined_df = OutlineIndex.build(
        make_zones_df(spark, outlines), "zone_id"
    ).containing(make_points_df(spark, points))

    assert rows(joined_df, "zone_id", "lon", "lat") == [
        (zone_id, *point)
        for zone_id, outline in enumerate(outlines)
        for point in points
        if brute_force.contains(outline, point)
    ]
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == broadcast
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def random_walk_ring(rng):
    """Return a random ring with many short edges, so it is rasterized at high resolution."""
    walk = [(4.0, 4.0)]
    for _ in range(120):
        walk.append(tuple(min(max(v + rng.randint(-2, 2) / 2, 0), 8) for v in walk[-1]))
    return walk


def test_empty_index_matches_no_points(spark):
    index = OutlineIndex.build(
        table(spark, "counties", [make_county("empty")]), "county_fips"
    )
    assert index.containing(make_points_df(spark, [(1, 1)])).count() == 0


def test_scoring_pushes_down_filters_and_prunes_columns(spark, data_dir, capsys):
    top_risk_counties(spark, data_dir).explain("formatted")
    scan_pattern = r"quakes.parquet]\nPushedFilters: (.*)\nReadSchema: (.*)"
    ((pushed_filters, read_schema),) = re.findall(scan_pattern, capsys.readouterr().out)
    assert (
        "GreaterThanOrEqual(mag,2.5)" in pushed_filters
        and "GreaterThanOrEqual(time_utc" in pushed_filters
    )
    assert read_schema == "struct<time_utc:timestamp,mag:double,lon:double,lat:double>"
