"""Test the warehouse layers, their maintenance and publishing, via the CLI where available."""

import json

import pytest

from tests.build import (
    NOW,
    box,
    make_county,
    make_feature,
    make_geojson_file,
    make_poll,
    make_quake,
    rows,
    table,
    update,
)
from tremorgrid import cli
from tremorgrid.functions.times import DAY, HOUR
from tremorgrid.operators import sequences
from tremorgrid.operators.quality import ConstraintError
from tremorgrid.plans import etl, history
from tremorgrid.reports import geography
from tremorgrid.sources.warehouse import AUDIT_COLUMNS, with_point_geometry

COUNTIES = [
    make_county("01001", [box(0, 0, 4, 4)[::-1], box(2, 2, 3, 3)]),
    make_county("01002", [box(4, 0, 8, 4)]),
    {**make_county("02001"), "county_name": None},
]


@pytest.fixture
def stock(spark, warehouse):
    def seed_warehouse(*events):
        warehouse.counties.replace(table(spark, "counties", COUNTIES))
        warehouse.quakes.replace(with_point_geometry(table(spark, "quakes", events)))

    return seed_warehouse


def test_etl_command_builds_scores_from_files_idempotently(
    spark, warehouse, tmp_path, capsys
):
    def run_cli(*args):
        return cli.main(["--warehouse", warehouse.root, "--as-of", "2024-01-30", *args])

    counties_path = tmp_path / "counties.geojson"
    landing_dir = str(tmp_path / "landing")
    attributes = [{"STATEFP": 1, "COUNTYFP": i, "NAME": f"No. {i}"} for i in (1, 2)]
    counties_path.write_bytes(
        make_geojson_file(zip(attributes, ([[box(0, 0, 4, 4)]], None), strict=True))
    )
    events = [
        make_feature("a"),
        make_feature("small", 2.4),
        make_feature("at sea", coordinates=[9, 9, 0]),
    ]
    table(spark, "feed_polls", [make_poll(1, events)]).write.parquet(landing_dir)

    for _ in range(2):
        assert run_cli("etl", str(counties_path), landing_dir) == 0
        assert rows(
            warehouse.county_scores.read().drop("county_name", "state_fips")
        ) == [
            ("01001", 2, 2, 1, 20, "1 earthquake (M>=2.5) detected in last 14 days"),
            (
                "01002",
                None,
                None,
                0,
                0,
                "No earthquakes (M>=2.5) detected in last 14 days",
            ),
        ]
    assert run_cli("sql", "SELECT concat(count(*), ' events') FROM bronze_quakes") == 0
    assert "3 events" in capsys.readouterr().out
    assert run_cli("load-counties", str(tmp_path / "absent")) == 1


def test_stream_command_applies_as_of_and_min_magnitude_options(
    spark, warehouse, stock, tmp_path
):
    stock(make_quake("a", mag=1.0))
    table(spark, "quake_updates", [update(1, "b")]).write.parquet(
        str(tmp_path / "updates")
    )
    options = [
        "--warehouse",
        warehouse.root,
        "--as-of",
        "2024-01-30",
        "--min-magnitude",
        "1",
    ]

    assert cli.main([*options, "stream", "scores", str(tmp_path / "updates")]) == 0

    scores = rows(
        warehouse.stored_tables()["gold_live_county_scores"].read(), "drivers"
    )
    assert scores[0] == ("2 earthquakes (M>=1.0) detected in last 14 days",)


def test_migration_adds_only_missing_audit_column(spark, warehouse, tmp_path):
    legacy_df = table(spark, "quakes", [make_quake("a")]).drop("updated_at")
    legacy_df.write.parquet(str(tmp_path / "old"))
    etl.register_existing_table(warehouse, "quakes", str(tmp_path / "old"))

    etl.migrate(warehouse, NOW + HOUR)
    etl.add_audit_columns(warehouse, NOW + DAY)

    assert rows(warehouse.quakes.read(), *AUDIT_COLUMNS) == [(NOW, NOW + HOUR)]
    assert rows(etl.summarize_tables(warehouse).where("row_count > 0")) == [
        ("bronze", "quakes", 1, NOW, NOW + HOUR)
    ]


def test_register_existing_table_rejects_duplicate_keys(spark, warehouse, tmp_path):
    table(spark, "quakes", [make_quake("a")] * 2).write.parquet(str(tmp_path / "old"))
    with pytest.raises(ConstraintError, match="unique"):
        etl.register_existing_table(warehouse, "quakes", str(tmp_path / "old"))
    assert not warehouse.quakes.exists()


def test_backfill_overwrites_only_requested_dates(warehouse, stock):
    day1, day2, day3 = ((NOW + i * DAY).date() for i in range(3))
    stock(make_quake("a"))
    history.store_daily_scores(warehouse, day1, day3)
    stock(make_quake("a"), make_quake("b"))

    scores_df = history.store_daily_scores(warehouse, day3, day3)

    assert rows(
        scores_df.where("county_fips = '01001'"), "score_date", "quakes_14d"
    ) == [
        (day1, 0),
        (day2, 1),
        (day3, 2),
    ]


def test_event_versions_handle_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(sequences, "MAX_UNCUT_ROWS", 10)
    mags = [3.0] * 100 + [None] * 100 + [3.0] * 100
    updates = [update(i, "a", NOW + i * HOUR, mag=mag) for i, mag in enumerate(mags)]

    versions_df = history.build_event_versions(
        table(spark, "quakes", [make_quake("a", updated_at=NOW - DAY)]),
        table(spark, "quake_updates", updates * 2),
    )

    assert rows(versions_df, "version_no", "mag", "valid_from", "valid_to") == [
        (1, 3.0, NOW - DAY, NOW + 100 * HOUR),
        (2, None, NOW + 100 * HOUR, NOW + 200 * HOUR),
        (3, 3.0, NOW + 200 * HOUR, None),
    ]


def test_new_boundary_release_reassigns_events_between_counties(spark):
    new_counties = [
        make_county("01001", [box(0, 0, 6, 4)]),
        make_county("01003", [box(6, 0, 8, 4)]),
    ]
    events = [make_quake(str(lon), lon) for lon in (1.0, 4.0, 5.0, 7.0)]
    impact_df = geography.compare_boundary_releases(
        table(spark, "quakes", events),
        table(spark, "counties", COUNTIES),
        table(spark, "counties", new_counties),
    )
    assert rows(impact_df) == [
        ("01001", "kept", 1, 3, 2, 0),
        ("01002", "removed", 2, 0, 0, 2),
        ("01003", "added", 0, 1, 1, 0),
        ("02001", "removed", 0, 0, 0, 0),
    ]
