"""Test report edge cases that the generated tables may not cover."""

from datetime import timedelta

from tests.build import (
    NOW,
    box,
    make_county,
    make_quake,
    parse_ring,
    rows,
    table,
    update,
)
from tremorgrid.functions.times import DAY, HOUR
from tremorgrid.reports import catalogue, geography, scores, trends

TICK = timedelta(microseconds=1)
OVERLAPPING_COUNTIES = [
    make_county("01001", [box(0, 0, 4, 4)]),
    make_county("01002", [box(0, 0, 2, 2)]),
    make_county("02001", [box(0, 0, 2, 2)]),
    make_county("03001"),
]


def test_recent_events_returns_latest_and_breaks_ties_by_code_point(spark):
    events = [
        make_quake(quake_id, time_utc=NOW - HOUR)
        for quake_id in ("🌋", "\uff21", "a", "Z")
    ]
    events += [
        make_quake("now"),
        make_quake("future", time_utc=NOW + TICK),
        make_quake("unmeasured", mag=None),
    ]
    events += [make_quake(f"old {i}", time_utc=NOW - i * DAY) for i in range(1, 40)]

    recent_df = catalogue.get_recent_events(
        table(spark, "quakes", events), NOW, count=4
    )

    assert rows(recent_df, "rank_no", "quake_id") == [
        (1, "now"),
        (2, "Z"),
        (3, "a"),
        (4, "\uff21"),
    ]


def test_event_in_overlapping_counties_counts_once_per_state(spark):
    rollup_df = scores.roll_up_by_state(
        table(spark, "quakes", [make_quake("a")]),
        table(spark, "counties", OVERLAPPING_COUNTIES),
        NOW,
    )
    assert rows(
        rollup_df, "state_fips", "active_counties", "distinct_quakes", "top_county_fips"
    ) == [
        ("01", 2, 1, "01001"),
        ("02", 1, 1, "02001"),
        ("03", 0, 0, "03001"),
        ("ALL", 3, 1, "01001"),
    ]


def test_point_in_time_scores_use_midnight_cutoff_and_336_hour_lookback(spark):
    events = [make_quake("ageing", 3.0, time_utc=NOW - 12 * DAY)]
    updates = [
        update(1, "new", NOW + DAY, lon=3.0),
        update(2, "new", NOW + DAY + TICK, mag=None),
    ]

    scores_df = trends.compute_point_in_time_scores(
        table(spark, "quakes", events),
        table(spark, "quake_updates", updates),
        table(spark, "counties", OVERLAPPING_COUNTIES),
        NOW.date(),
        (NOW + 3 * DAY).date(),
    )

    assert rows(scores_df, "day(run_date)", "quakes_14d") == [(1, 1), (30, 1), (31, 2)]


def test_label_uses_interior_point_when_centroid_is_outside(spark):
    concave_county = make_county(
        "01001", [parse_ring("0 0, 6 0, 6 6, 5 6, 5 2, 2 2, 2 6, 0 6, 0 0")]
    )
    labels_df = geography.compute_label_points(
        table(spark, "counties", [concave_county, make_county("03001")])
    )
    assert rows(
        labels_df, "county_fips", "centroid_inside", "label_lon", "label_lat"
    ) == [
        ("01001", False, 1, 4),
        ("03001", False, None, None),
    ]


def test_localities_strip_one_distance_prefix_and_lowercase_only_ascii(spark):
    places = [
        " 12 km NNE of ÉLAN ",
        "Élan",
        "1 km N of 2 km S of X",
        "3 km NNNE of Y",
        "  ",
        None,
    ]
    quakes_df = table(
        spark, "quakes", (make_quake(str(i), place=p) for i, p in enumerate(places))
    )
    assert rows(catalogue.find_frequent_localities(quakes_df)) == [
        ("2 km s of x", 1),
        ("3 km nnne of y", 1),
        ("Élan", 2),
    ]
