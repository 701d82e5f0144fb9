"""Tests for dense event bursts near the distance threshold, join skew and geometry edge cases."""

import math

import numpy as np
import pytest

from tests.build import (
    NOW,
    box,
    make_county,
    make_quake,
    parse_ring,
    rows,
    table,
    make_zones_df,
)
from tremorgrid.functions.sphere import EARTH_RADIUS_KM, chord_km, position
from tremorgrid.functions.times import HOUR
from tremorgrid.operators import containment
from tremorgrid.operators.borders import find_possibly_invalid_outlines
from tremorgrid.operators.counting import build_county_index
from tremorgrid.operators.simplify import simplify_outlines
from tremorgrid.reports import duplicates, families
from tremorgrid.session import apply_required_settings


def make_two_bursts(spark, size, time_offset):
    """Return two bursts of events, their magnitudes, and a matrix of cross-burst pairs within 10 km."""
    rng = np.random.default_rng(size)
    coords = rng.uniform(0, 0.01, (2, size, 2)) + [0.012, 0.012]
    coords[1, :, 0] += math.degrees(10.3 / EARTH_RADIUS_KM)
    mags = rng.uniform(1, 5, (2, size))
    events = [
        make_quake(f"{burst}-{i:05d}", *coords[burst, i], mag=mags[burst, i])
        | {"source_name": f"{burst}", "time_utc": NOW + burst * time_offset}
        for burst in (0, 1)
        for i in range(size)
    ]
    quakes_df = table(spark, "quakes", events)
    first, second = np.split(
        np.array(quakes_df.orderBy("quake_id").select(position()).collect()), 2
    )
    return (
        quakes_df,
        mags,
        np.linalg.norm(first[:, None] - second, axis=2) <= chord_km(10),
    )


def spy_row_counts(monkeypatch, module, func_name):
    """Patch a function to record the number of rows each call returns."""
    original, counts = getattr(module, func_name), []

    def spy(*args):
        counts.append((result := original(*args)).count())
        return result

    monkeypatch.setattr(module, func_name, spy)
    return counts


def test_deduplicates_bursts_from_two_networks_with_few_edges(spark, monkeypatch):
    quakes_df, _, is_near = make_two_bursts(spark, 1000, 0 * HOUR)
    counts = [
        spy_row_counts(monkeypatch, duplicates, name)
        for name in ("_links", "_links_into_crowds")
    ]

    actual = rows(duplicates.find_duplicate_groups(quakes_df), "quake_id", "group_size")

    duplicate_ids = [
        f"{burst}-{i:05d}"
        for burst in (0, 1)
        for i in np.flatnonzero(is_near.any(1 - burst))
    ]
    assert actual == [(quake_id, len(duplicate_ids)) for quake_id in duplicate_ids]
    assert is_near.sum() > 200_000 and np.sum(counts) < 20_000


def test_finds_parents_in_earlier_burst_with_few_candidate_pairs(spark, monkeypatch):
    quakes_df, mags, is_near = make_two_bursts(spark, 2000, HOUR)
    counts = spy_row_counts(monkeypatch, families, "_pairs")

    actual = rows(families.find_parent_ids(quakes_df).where("parent_id IS NOT NULL"))

    is_eligible_parent = is_near & (mags[0][:, None] >= mags[1])
    children = np.flatnonzero(is_eligible_parent.any(axis=0))
    assert actual == [
        (f"1-{i:05d}", f"0-{is_eligible_parent[:, i].argmax():05d}") for i in children
    ]
    assert is_near.sum() > 800_000 and sum(counts) < 150_000


def test_skewed_zone_uses_skew_join_in_externally_created_session(spark, monkeypatch):
    monkeypatch.setattr(containment, "MAX_BROADCAST_VERTICES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    zones_df = make_zones_df(
        apply_required_settings(session), [[[box(0, 0, 1, 1)]], [[box(2, 2, 3, 3)]]]
    )
    points_df = session.range(0, 50_000, 1, 8).selectExpr(
        "rand(1) AS lon", "rand(2) AS lat"
    )

    index = containment.OutlineIndex.build(zones_df, "zone_id")
    counts_df = index.containing(points_df).groupBy("zone_id").count()

    assert counts_df.collect() == [(0, 50_000)]
    assert "skew=true" in counts_df._jdf.queryExecution().executedPlan().toString()


def test_county_split_at_antimeridian_has_no_tile_between_parts(spark):
    split_county = make_county(
        "02016", [box(179, 51, 180, 52)], [box(-180, 51, -179, 52)]
    )
    quakes_df = table(
        spark,
        "quakes",
        [make_quake(f"{lon}", lon, 51.5) for lon in (-179.5, -100.0, 179.5)],
    )
    candidates_df = build_county_index(
        table(spark, "counties", [split_county])
    ).candidates(quakes_df)
    assert rows(candidates_df, "lon", "inside") == [(-179.5, True), (179.5, True)]


@pytest.mark.parametrize("vertices", [4101, 20_001])
def test_densified_square_simplifies_to_its_corners(spark, vertices):
    offsets = np.linspace(0, 4, vertices)
    ring = zip(
        *(np.interp(offsets, range(5), axis) for axis in zip(*box(0, 0, 1, 1))),
        strict=True,
    )
    assert (
        5
        <= simplify_outlines(
            make_zones_df(spark, [[[ring]]]), "zone_id", 0.0005
        ).count()
        <= 6
    )


def test_flags_only_outlines_with_intersecting_or_misnested_rings(spark):
    shell = box(0, 0, 9, 9)
    hole = box(2, 2, 7, 7)
    island = box(4, 4, 5, 5)
    valid = [[[shell]], [[shell, hole], [island]], []]
    bow_tie = parse_ring("0 0, 2 2, 2 0, 0 2, 0 0")
    invalid = [[[shell], [hole]], [[hole, shell]], [[shell]] * 2, [[bow_tie]]]
    flagged_df = find_possibly_invalid_outlines(
        make_zones_df(spark, valid + invalid), "zone_id"
    )
    assert rows(flagged_df, "zone_id") == [(3,), (4,), (5,), (6,)]


def test_burst_does_not_force_isolated_events_through_every_search_pass(
    spark, monkeypatch
):
    burst = [
        make_quake(f"b{i:04d}", time_utc=NOW + i * HOUR / 1000) for i in range(1000)
    ]
    isolated = [
        make_quake(f"l{i:04d}", 10.0 + i % 50, 10.0 + i // 50) for i in range(2000)
    ]
    original, input_counts = families._pairs, []

    def spy(unmatched_df, *args):
        input_counts.append(unmatched_df.count())
        return original(unmatched_df, *args)

    monkeypatch.setattr(families, "_pairs", spy)
    parents_df = families.find_parent_ids(table(spark, "quakes", burst + isolated))

    expected = [(f"b{i:04d}", f"b{i - 1:04d}") for i in range(1, 1000)]
    assert rows(parents_df.where("parent_id IS NOT NULL")) == expected
    assert len(input_counts) > 2 and sum(input_counts) < 3100
