"""Predefined report queries. Each takes a Spark session and a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE
from tremorgrid.operators.quality import Checks, enforce_checks
from tremorgrid.plans.boundaries import counties_from_files
from tremorgrid.plans.history import build_event_versions
from tremorgrid.reports import (
    catalogue,
    feed_health,
    geography,
    reliability,
    scores,
    sites,
    trends,
)
from tremorgrid.reports.duplicates import find_duplicate_groups
from tremorgrid.reports.families import assign_aftershock_families
from tremorgrid.scratch import materialize
from tremorgrid.session import repartition_if_small
from tremorgrid.sources.inputs import (
    HISTORY_PERIODS,
    HISTORY_START,
    NEXT_RUN_TIME,
    SNAPSHOT_TIME,
    get_input_path,
    read_input,
    read_inputs,
)


def top_risk_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 counties by recent event count, with scores and explanations."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return scores.get_top_counties(
        scores.county_scores(quakes, counties, SNAPSHOT_TIME)
    )


def county_driver_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three strongest events contributing to each county's score."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return scores.get_strongest_quakes(quakes, counties, SNAPSHOT_TIME)


def state_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up county scores to state and national level."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return scores.roll_up_by_state(quakes, counties, SNAPSHOT_TIME)


def sweep_score_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each county under three lookback windows and four magnitude thresholds."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return scores.run_parameter_sweep(quakes, counties, SNAPSHOT_TIME)


def county_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build per-county activity features over lookback windows from a day to a quarter."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return scores.build_county_features(quakes, counties, SNAPSHOT_TIME)


def approx_county_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute magnitude percentiles over each county's full history."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return scores.compute_magnitude_quantiles(quakes, counties)


def high_risk_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which a county scored 60 or more."""
    first_score_time = HISTORY_START + DEFAULT_SCORE_RULE.lookback
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return trends.find_high_score_streaks(
        quakes, counties, first_score_time.date(), SNAPSHOT_TIME.date()
    )


def backtest_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well each score band predicts activity in the next 14 days."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return trends.run_band_backtest(quakes, counties, HISTORY_START, HISTORY_PERIODS)


def county_rate_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each county's latest 14-day event count with its historical baseline."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return trends.compute_rate_anomalies(
        quakes, counties, HISTORY_START, HISTORY_PERIODS
    )


def score_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which scores change after a week of updates and events ageing out, and why."""
    tables = read_inputs(spark, data_dir, "quakes", "quake_updates", "counties")
    return trends.find_score_changes(*tables, SNAPSHOT_TIME, NEXT_RUN_TIME)


def scores_as_known_each_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time scores a daily run would have published in the week of updates."""
    tables = read_inputs(spark, data_dir, "quakes", "quake_updates", "counties")
    return trends.compute_point_in_time_scores(
        *tables, SNAPSHOT_TIME.date(), NEXT_RUN_TIME.date()
    )


def audit_county_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that fall in no county or in multiple counties."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return geography.find_assignment_exceptions(quakes, counties)


def nearest_county_for_unassigned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest county for each unassigned event (at sea, in a lake or on a border)."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return geography.find_nearest_counties(quakes, counties)


def boundary_release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the next boundary release would reassign events between counties."""
    new_counties = counties_from_files(
        repartition_if_small(read_input(spark, data_dir, "county_files"))
    )
    enforce_checks(new_counties, Checks(unique="county_fips"), "the county release")
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return geography.compare_boundary_releases(quakes, counties, new_counties)


def county_label_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a map label point inside each county."""
    return geography.compute_label_points(read_input(spark, data_dir, "counties"))


def neighbour_county_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recent activity in each county's neighbouring counties."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return geography.compute_neighbour_activity(quakes, counties, SNAPSHOT_TIME)


def contiguous_risk_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent counties with a positive score into contiguous regions."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return geography.find_affected_regions(quakes, counties, SNAPSHOT_TIME)


def score_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each insured site with its county's score and explanation."""
    return _load_scored_sites(spark, data_dir).drop("portfolio_id", "insured_usd")


def portfolio_exposure_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each portfolio's insured value by county score."""
    return sites.aggregate_exposure_by_score(_load_scored_sites(spark, data_dir))


def audit_site_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscored insured sites, with the likely error in their coordinates."""
    return sites.find_unmatched_sites(
        *read_inputs(spark, data_dir, "sites", "counties")
    )


def strong_quake_site_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute insured site exposure within 10 km of each event of magnitude 4.5 or more."""
    quakes, insured_sites = read_inputs(spark, data_dir, "quakes", "sites")
    return sites.compute_quake_exposure(quakes.where("mag >= 4.5"), insured_sites)


def nearest_quakes_to_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's three nearest events within 50 km that match the scoring rule."""
    quakes, insured_sites = read_inputs(spark, data_dir, "quakes", "sites")
    return sites.find_nearest_quakes(
        insured_sites, quakes.where(DEFAULT_SCORE_RULE.is_counted(SNAPSHOT_TIME))
    )


def search_recent_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20,000 events from the last 30 days."""
    return catalogue.get_recent_events(
        read_input(spark, data_dir, "quakes"), SNAPSHOT_TIME
    )


def quake_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per grid cell at three zoom levels."""
    return catalogue.build_density_grid(
        read_input(spark, data_dir, "quakes"), SNAPSHOT_TIME
    )


def dense_seismic_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected areas of dense activity, regardless of county borders."""
    return catalogue.find_dense_areas(read_input(spark, data_dir, "quakes"))


def approx_hot_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the localities that account for at least 0.5% of events with a locality."""
    return catalogue.find_frequent_localities(read_input(spark, data_dir, "quakes"))


def merge_duplicate_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate events reported by several networks under different ids."""
    return find_duplicate_groups(read_input(spark, data_dir, "quakes"))


def aftershock_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each event that meets the scoring magnitude threshold back to its main shock."""
    return assign_aftershock_families(
        read_input(spark, data_dir, "quakes").where(DEFAULT_SCORE_RULE.is_strong())
    )


def declustered_county_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each county with and without duplicate reports and aftershocks."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    return reliability.compute_declustered_scores(quakes, counties, SNAPSHOT_TIME)


def network_magnitude_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each network's magnitude bias relative to other networks for the same earthquakes."""
    return reliability.compute_magnitude_bias(read_input(spark, data_dir, "quakes"))


def county_catalogue_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the magnitude of completeness for counties where small events go unrecorded."""
    return reliability.estimate_completeness_magnitude(
        *read_inputs(spark, data_dir, "quakes", "counties")
    )


def revision_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay between earthquakes and their revisions, to tune the ingest overlap."""
    versions = build_event_versions(
        *read_inputs(spark, data_dir, "quakes", "quake_updates")
    )
    return reliability.summarize_revision_delays(materialize(versions))


def approx_distinct_quakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct events in the updates."""
    return feed_health.estimate_distinct_events(
        read_input(spark, data_dir, "quake_updates")
    )


def _load_scored_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = read_inputs(spark, data_dir, "sites", "quakes", "counties")
    return sites.compute_site_scores(*tables, SNAPSHOT_TIME)
