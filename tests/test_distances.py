"""Check distance searches against brute force, using clusters dense enough to be split."""

import random
from collections import Counter
from datetime import timedelta
from functools import partial
from itertools import combinations

import pytest

from tests import brute_force
from tests.brute_force import haversine_km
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
from tremorgrid.functions.times import HOUR, WEEK
from tremorgrid.operators import proximity
from tremorgrid.reports import duplicates, families, geography, sites
from tremorgrid.streaming import notices
from tremorgrid.streaming.runner import replay_archive

# (lon, lat, spread in degrees): across the antimeridian, at the pole, a town, and a single point.
CLUSTERS = [(180, 10, 0.3), (0, 89.95, 0.04), (-120, 38, 0.2), (-120.05, 38, 0)]
INVALID_COORDINATES = [{"lon": 240.0, "lat": 38.0}, {"lon": 0.0, "lat": 90.01}]


def random_locations(seed, count):
    rng = random.Random(seed)
    locations = []
    for lon, lat, spread in rng.choices(CLUSTERS, k=count):
        lon += rng.uniform(-180, 180) if lat > 89 else rng.uniform(-spread, spread)
        lat += rng.uniform(-spread, spread)
        locations.append({"lon": (lon + 180) % 360 - 180, "lat": lat})
    return locations


QUAKES = [
    make_quake(f"q{i:03d}", **location)
    for i, location in enumerate(random_locations(1, 250))
]
SITES = [
    {
        "site_id": i,
        "portfolio_id": i % 37 or None,
        "insured_usd": i % 11 or None,
        **location,
    }
    for i, location in enumerate(random_locations(2, 250))
]


@pytest.fixture(params=["direct", "split"])
def both_searches(request, monkeypatch):
    if request.param == "split":
        monkeypatch.setattr(proximity, "AFFORDABLE_PAIRS", 150)
        monkeypatch.setattr(proximity, "MAX_PAIRS_PER_CELL", 150)


@pytest.fixture
def quake_table(spark):
    return table(
        spark,
        "quakes",
        [*QUAKES, *(make_quake("off", **location) for location in INVALID_COORDINATES)],
    )


@pytest.fixture
def site_table(spark):
    invalid_sites = [
        {"site_id": -1, "lon": -120.0},
        *({"site_id": -2, **p} for p in INVALID_COORDINATES),
    ]
    return table(spark, "sites", [*SITES, *SITES[:20], *invalid_sites])


@pytest.mark.usefixtures("both_searches")
def test_nearest_quakes(site_table, quake_table):
    expected = []
    for site in SITES:
        distances = ((haversine_km(site, q), q["quake_id"]) for q in QUAKES)
        nearby_quakes = sorted(
            (round(km * 1000), quake_id, km) for km, quake_id in distances if km <= 50
        )
        for rank, (_, quake_id, km) in enumerate(nearby_quakes[:3], start=1):
            expected.append(
                (site["site_id"], rank, quake_id, pytest.approx(km, abs=1e-9), 3.0)
            )
    assert rows(sites.find_nearest_quakes(site_table, quake_table)) == expected


@pytest.mark.usefixtures("both_searches")
def test_exposure_to_quakes(site_table, quake_table):
    expected = []
    for event in QUAKES:
        nearby_sites = [site for site in SITES if haversine_km(site, event) <= 10]
        portfolios = {site["portfolio_id"] for site in nearby_sites} - {None}
        insured_usd = sum(site["insured_usd"] or 0 for site in nearby_sites)
        nearest_km = min(
            (haversine_km(site, event) for site in nearby_sites), default=None
        )
        expected_km = pytest.approx(nearest_km, abs=1e-9)
        expected.append(
            (
                event["quake_id"],
                3.0,
                len(nearby_sites),
                len(portfolios),
                insured_usd,
                expected_km,
            )
        )
    assert rows(sites.compute_quake_exposure(quake_table, site_table)) == expected


@pytest.mark.usefixtures("both_searches")
def test_each_site_is_alerted_once_for_first_matching_quake(
    spark, warehouse, site_table
):
    reports = [
        update(
            i,
            f"q{i}",
            NOW + i // 3 * HOUR,
            mag=[4.0, 3.9, None, 6.0][i % 4],
            **location,
        )
        for i, location in enumerate(random_locations(3, 80))
    ]
    updates_df = table(spark, "quake_updates", reports * 2)

    replay_archive(
        updates_df,
        "received_at",
        warehouse,
        partial(notices.alert_sites, sites=site_table),
    )

    alertable_reports = [report for report in reports if (report["mag"] or 0) >= 4]
    matches_by_site = {
        s["site_id"]: [r for r in alertable_reports if haversine_km(s, r) <= 25]
        for s in SITES
    }
    assert rows(
        notices.get_site_alerts_table(warehouse).read(),
        "site_id",
        "quake_id",
        "alerted_at",
    ) == [
        (site_id, matches[0]["quake_id"], matches[0]["received_at"])
        for site_id, matches in matches_by_site.items()
        if matches
    ]


@pytest.mark.usefixtures("both_searches")
def test_nearest_county_of_unassigned_events(spark):
    outlines = {
        "01001": [[box(0, 0, 2, 2), box(0.5, 0.5, 1.5, 1.5)]],
        "01002": [[box(2, 0, 3, 2)]],
        "01003": [[parse_ring("4 0, 5 1, 4 2, 4.5 1, 4 0")]],
    }
    rng = random.Random(4)
    points = [(2, 1), (0, 0), (-1, 1), (-1.001, 1), (2, 2.5), (2, 2.5), (500, 100)]
    points += [(rng.uniform(-2, 7), rng.uniform(-2, 4)) for _ in range(300)]
    quakes_df = table(
        spark, "quakes", (make_quake(f"q{i:03d}", *p) for i, p in enumerate(points))
    )
    counties_df = table(
        spark, "counties", (make_county(fips, *o) for fips, o in outlines.items())
    )

    expected = []
    for i, point in enumerate(points):
        if not any(
            brute_force.contains(outline, point) for outline in outlines.values()
        ):
            distance, fips = min(
                (brute_force.segment_distance(point, *edge), fips)
                for fips, (polygon,) in outlines.items()
                for ring in polygon
                for edge in brute_force.ring_edges(ring)
            )
            nearest = (fips, pytest.approx(distance)) if distance <= 1 else (None, None)
            expected.append((f"q{i:03d}", *nearest))
    assert rows(geography.find_nearest_counties(quakes_df, counties_df)) == expected


def test_duplicate_groups(spark):
    rng = random.Random(5)
    events = [
        make_quake(
            f"q{i:03d}",
            time_utc=NOW + timedelta(seconds=rng.choice([0, rng.randrange(240) / 2])),
            ingested_at=NOW + rng.randrange(3) * HOUR,
            source_name=rng.choice([*"aaaaaabbc", None]),
            **location,
        )
        for i, location in enumerate(random_locations(6, 700))
    ]
    groups = {event["quake_id"]: [event] for event in events}
    for a, b in combinations((event for event in events if event["source_name"]), 2):
        group_a, group_b = groups[a["quake_id"]], groups[b["quake_id"]]
        if group_a is not group_b and a["source_name"] != b["source_name"]:
            seconds = abs(a["time_utc"] - b["time_utc"]).total_seconds()
            if seconds <= 2 and haversine_km(a, b) <= 10:
                group_a += group_b
                groups |= {member["quake_id"]: group_a for member in group_b}

    assert rows(duplicates.find_duplicate_groups(table(spark, "quakes", events))) == [
        (
            quake_id,
            min((member["ingested_at"], member["quake_id"]) for member in group)[1],
            len(group),
            len({member["source_name"] for member in group}),
        )
        for quake_id, group in groups.items()
        if len(group) > 1
    ]


@pytest.mark.parametrize(
    "bucket_limit", [1000, 2], ids=["one window", "widening windows"]
)
def test_aftershock_families(spark, monkeypatch, bucket_limit):
    monkeypatch.setattr(families, "MAX_EVENTS_PER_BUCKET", bucket_limit)
    rng = random.Random(7)
    events = [
        make_quake(
            f"q{i:03d}",
            time_utc=NOW + rng.randrange(90) * 6 * HOUR,
            mag=i % 4,
            **location,
        )
        for i, location in enumerate(random_locations(8, 400))
    ]
    lineage = {}
    for child in sorted(events, key=lambda event: event["time_utc"]):
        candidates = [
            (age, event["quake_id"])
            for event in events
            if timedelta(0) < (age := child["time_utc"] - event["time_utc"]) <= WEEK
            and event["mag"] >= child["mag"]
            and haversine_km(event, child) <= 10
        ]
        parent = min(candidates)[1] if candidates else None
        _, root, generation = lineage.get(parent, (None, child["quake_id"], -1))
        lineage[child["quake_id"]] = (parent, root, generation + 1)
    family_sizes = Counter(root for _, root, _ in lineage.values())

    assert rows(
        families.assign_aftershock_families(table(spark, "quakes", events))
    ) == [
        (quake_id, *ancestry, family_sizes[ancestry[1]])
        for quake_id, ancestry in sorted(lineage.items())
    ]
