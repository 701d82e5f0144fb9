"""Test the score reliability reports against hand-calculated values."""

import pytest

from tests.build import (
    NOW,
    box,
    make_county,
    make_quake,
    rows,
    table,
    update,
    make_zones_df,
)
from tremorgrid.functions.times import DAY, HOUR
from tremorgrid.plans.history import build_event_versions
from tremorgrid.plans.queries import zone_scores_from_counties
from tremorgrid.reports import reliability
from tremorgrid.reports.sites import find_unmatched_sites
from tremorgrid.sources.inputs import get_input_path


@pytest.fixture
def counties(spark):
    county_rows = [
        make_county("west", [box(0.5, 0.5, 4, 4)]),
        make_county("east", [box(4, 0.5, 8, 4)]),
    ]
    return table(spark, "counties", county_rows)


def test_declustered_score_excludes_duplicates_and_aftershocks(spark, counties):
    events = [
        make_quake("before the look-back", 3.0, 3.0, time_utc=NOW - 16 * DAY, mag=6.0),
        make_quake("its aftershock", 3.0, 3.0, time_utc=NOW - 13 * DAY),
        make_quake("main", time_utc=NOW - DAY, mag=5.0),
        make_quake(
            "main again",
            time_utc=NOW - DAY,
            source_name="other",
            ingested_at=NOW + HOUR,
        ),
        make_quake("aftershock"),
        make_quake("weak", 2.0, 2.0, mag=2.4),
    ]
    scores_df = reliability.compute_declustered_scores(
        table(spark, "quakes", events), counties, NOW
    )
    assert rows(scores_df) == [("east", 0, 0, 0, 0, 0), ("west", 4, 3, 1, 40, 20)]


def test_magnitude_bias_compares_each_network_with_mean_of_others(spark):
    readings = [
        (1.0, "a", 3.0),
        (1.0, "b", 2.0),
        (1.0, "c", 2.5),
        (2.0, "a", 4.0),
        (2.0, "b", 4.25),
    ]
    events = [
        make_quake(f"{lon}{net}", lon, mag=mag, source_name=net)
        for lon, net, mag in readings
    ]
    assert rows(reliability.compute_magnitude_bias(table(spark, "quakes", events))) == [
        ("a", 2, 0.25, 0.5, 1),
        ("b", 2, -0.25, 0.5, 1),
        ("c", 1, 0.0, 0.0, 0),
    ]


def test_completeness_magnitude_is_just_above_modal_magnitude(spark, counties):
    mags_by_lon = {1.0: [2.26, 2.34, 2.0, 3.0], 5.0: [2.4, 2.4, 3.1, 3.1, None]}
    events = [
        make_quake(f"{lon} {mag}", lon, mag=mag)
        for lon in mags_by_lon
        for mag in mags_by_lon[lon]
    ]
    quakes_df = table(spark, "quakes", events)
    assert rows(
        reliability.estimate_completeness_magnitude(quakes_df, counties, min_quakes=4)
    ) == [
        ("east", 4, pytest.approx(2.6), True),
        ("west", 4, pytest.approx(2.5), False),
    ]
    assert (
        rows(
            reliability.estimate_completeness_magnitude(
                quakes_df, counties, min_quakes=5
            )
        )
        == []
    )


def test_late_revision_is_grouped_by_actual_event_age(spark):
    revisions = {
        "old": (128, 2.0),
        "new": (2, 3.5),
        "newer": (2, 2.5),
        "future": (-3, None),
    }
    event_times = {
        quake_id: NOW - age * DAY - HOUR for quake_id, (age, _) in revisions.items()
    }
    events = [
        make_quake(quake_id, time_utc=event_times[quake_id]) for quake_id in revisions
    ]
    updates = [
        update(1, quake_id, time_utc=event_times[quake_id], mag=mag)
        for quake_id, (_, mag) in revisions.items()
    ]
    updates_df = table(spark, "quake_updates", updates)
    versions_df = build_event_versions(table(spark, "quakes", events), updates_df)
    assert rows(reliability.summarize_revision_delays(versions_df)) == [
        (0, 1, 1, 0.25),
        (2, 2, 0, 0.75),
        (128, 1, 1, 1.0),
    ]


def test_unmatched_sites_report_likely_reason(spark, counties):
    coordinates = [
        (1.0, 1.0),
        (None, 1.0),
        (4.0, 2.0),
        (0.0, 0.0),
        (2.0, 6.0),
        (50.0, 50.0),
    ]
    sites = [
        {"site_id": i, "lon": lon, "lat": lat}
        for i, (lon, lat) in enumerate(coordinates)
    ]
    unmatched_df = find_unmatched_sites(table(spark, "sites", sites * 2), counties)
    assert rows(unmatched_df, "site_id", "reason", "swapped_county") == [
        (1, "no_coordinates", None),
        (2, "on_border", None),
        (3, "zero_coordinates", None),
        (4, "swapped", "east"),
        (5, "outside", None),
    ]


def test_zone_score_is_weighted_by_county_area_share(spark, counties, tmp_path):
    events = [make_quake(f"{i}", time_utc=NOW - DAY) for i in range(11)] + [
        make_quake("east", 5.0)
    ]
    inputs = {
        "counties": counties,
        "quakes": table(spark, "quakes", events),
        "zones": make_zones_df(spark, [[[box(1, 2, 5, 3)]]]),
    }
    for name, df in inputs.items():
        df.write.parquet(get_input_path(tmp_path, name))
    scores_df = zone_scores_from_counties(spark, str(tmp_path))
    assert rows(scores_df) == [(0, 2, pytest.approx(0.75 * 80 + 0.25 * 20), 20, 80)]
