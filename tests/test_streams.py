"""Test streaming jobs by interrupting each one mid-batch and restarting it."""

from functools import partial

import pytest

from tests.build import NOW, box, make_county, make_quake, rows, table, update
from tremorgrid.functions.times import DAY, HOUR
from tremorgrid.sources.tables import Table
from tremorgrid.sources.warehouse import with_point_geometry
from tremorgrid.streaming import counties, notices
from tremorgrid.streaming.runner import Stream

LATER = NOW + HOUR


@pytest.fixture
def run(spark, warehouse, tmp_path, monkeypatch):
    """Run a job over two batches, failing after the second batch's first upsert and restarting."""
    county_rows = [
        make_county("west", [box(0, 0, 4, 4)]),
        make_county("east", [box(4, 0, 8, 4)]),
    ]
    warehouse.counties.replace(table(spark, "counties", county_rows))
    warehouse.quakes.replace(
        with_point_geometry(table(spark, "quakes", [make_quake("stored")]))
    )
    context = Stream(warehouse, str(tmp_path / "landing"))
    original_upsert = Table.upsert

    def upsert_then_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise InterruptedError("stopped by the test")

    def run_job(job, first_batch, second_batch, table_name="quake_updates"):
        table(spark, table_name, first_batch).write.mode("append").parquet(
            context.landing
        )
        job(context).awaitTermination()
        table(spark, table_name, second_batch).write.mode("append").parquet(
            context.landing
        )
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(Table, "upsert", upsert_then_fail)
            job(context).awaitTermination()
        job(context).awaitTermination()

    return run_job


def test_scores_decrease_when_events_are_relocated_or_downgraded(run, warehouse):
    first_batch = [update(1, "a"), update(2, "b")]
    second_batch = [
        update(3, "a", LATER, lon=5.0),
        update(4, "stored", LATER, mag=None),
        first_batch[0],
    ]

    run(partial(counties.track_scores, as_of=NOW), first_batch, second_batch)

    scores_df = counties.get_live_scores_table(warehouse).read()
    assert rows(scores_df, "county_fips", "quakes_14d") == [("east", 1), ("west", 1)]


def test_windows_count_each_event_once_and_track_max_magnitude(run, warehouse):
    second_batch = [
        update(2, "a", LATER, mag=5.0),
        update(3, "late", LATER, time_utc=NOW - 13 * DAY),
    ]

    run(counties.track_window_counts, [update(1, "a")], second_batch)

    actual = rows(
        counties.get_window_counts_table(warehouse).read(),
        "window_start",
        "quake_count",
        "max_mag",
    )
    assert actual == [
        (
            NOW - days_ago * DAY,
            2 if days_ago == 13 else 1,
            5.0 if days_ago <= 13 else 3.0,
        )
        for days_ago in range(26, -1, -1)
    ]


def test_late_event_merges_two_bursts(run, warehouse):
    first_batch = [
        update(i, f"q{i}", time_utc=NOW + days * DAY)
        for i, days in enumerate((0, 2, 3.5))
    ]
    second_batch = [
        update(7, "bridge", LATER, time_utc=NOW + DAY),
        update(8, "q0", LATER, mag=9.0),
    ]

    run(counties.track_bursts, first_batch, second_batch)

    assert rows(counties.read_swarms(warehouse)) == [
        ("west", NOW, NOW + 2 * DAY, 3, 3.0)
    ]
    assert counties.get_bursts_table(warehouse).read().count() == 2


def test_threshold_notices_alternate_direction_without_duplicates(run, warehouse):
    first_batch = [update(1, "stored", mag=None), update(2, "new", mag=2.4)]
    second_batch = [
        update(3, "stored", LATER, mag=2.5),
        update(4, "new", LATER, mag=1.0),
        first_batch[0],
    ]

    run(notices.notify_threshold_crossings, first_batch * 2, second_batch)

    assert rows(notices.get_threshold_notices_table(warehouse).read()) == [
        (1, "stored", NOW, 3.0, None, "down"),
        (3, "stored", LATER, None, 2.5, "up"),
    ]


def test_event_with_multiple_dates_counts_once_per_window_without_count_distinct(
    run, warehouse, monkeypatch
):
    reports = [
        ("a", 5, 3.0),
        ("b", 5, 3.5),
        ("a", 19, 4.0),
        ("a", 0, 5.0),
        ("a", 32, 2.5),
    ]
    updates = [
        update(i, quake_id, time_utc=NOW + day * DAY, mag=mag)
        for i, (quake_id, day, mag) in enumerate(reports)
    ]
    original_upsert, plans = Table.upsert, []

    def spy_upsert(self, df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        original_upsert(self, df)

    monkeypatch.setattr(Table, "upsert", spy_upsert)
    run(counties.track_window_counts, updates[:3], updates[3:])

    actual = rows(
        counties.get_window_counts_table(warehouse).read(),
        "window_start",
        "quake_count",
        "max_mag",
    )
    windows = {
        start: [r for r in reports if 0 <= r[1] - start < 14]
        for start in range(-13, 33)
    }
    assert actual == [
        (
            NOW + start * DAY,
            len({r[0] for r in window_reports}),
            max(r[2] for r in window_reports),
        )
        for start, window_reports in windows.items()
    ]
    assert plans and not any("count(distinct" in plan for plan in plans)
