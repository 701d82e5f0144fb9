"""Query entry points that run the streaming jobs against a data directory.

Each query replays the directory's polls or updates through its job, stopping and resuming the job
between deliveries, and returns the job's output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremorgrid.operators.events import PAYLOAD_COLUMNS
from tremorgrid.sources.inputs import NEXT_RUN_TIME, read_input
from tremorgrid.sources.warehouse import AUDIT_COLUMNS, Warehouse
from tremorgrid.streaming import counties, notices
from tremorgrid.streaming.runner import Stream, replay_archive


def stream_county_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county scores after replaying the week of updates."""
    job = partial(counties.track_scores, as_of=NEXT_RUN_TIME)
    return counties.get_live_scores_table(
        _replay_updates(spark, data_dir, job, "quakes", "counties")
    ).read()


def stream_sliding_county_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported event counts per county in 14-day windows that slide daily."""
    warehouse = _replay_updates(
        spark, data_dir, counties.track_window_counts, "counties"
    )
    return counties.get_window_counts_table(warehouse).read()


def stream_county_swarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bursts of three or more events within a county."""
    return counties.read_swarms(
        _replay_updates(spark, data_dir, counties.track_bursts, "counties")
    )


def stream_site_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each site within 25 km of a report of magnitude 4 or more."""
    job = partial(notices.alert_sites, sites=read_input(spark, data_dir, "sites"))
    return notices.get_site_alerts_table(_replay_updates(spark, data_dir, job)).read()


def stream_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the magnitude revisions that crossed the scoring threshold in either direction."""
    warehouse = _replay_updates(
        spark, data_dir, notices.notify_threshold_crossings, "quakes"
    )
    return notices.get_threshold_notices_table(warehouse).read()


def _replay_updates(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[Stream], StreamingQuery],
    *tables: str
) -> Warehouse:
    warehouse = Warehouse.from_inputs(spark, data_dir, *tables)
    replay_archive(
        read_input(spark, data_dir, "quake_updates"), "received_at", warehouse, job
    )
    return warehouse
