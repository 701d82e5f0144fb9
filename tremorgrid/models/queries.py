"""Query entry points for the models. Each takes a SparkSession and a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE
from tremorgrid.models import activity, aftershocks, events, source_regions
from tremorgrid.sources.inputs import (
    HISTORY_PERIODS,
    HISTORY_START,
    SNAPSHOT_TIME,
    read_input,
    read_inputs,
)
from tremorgrid.sources.warehouse import Warehouse

# Event-level models are trained on events before this cutoff and evaluated on the rest.
HOLD_OUT_FROM = datetime(2024, 1, 1, tzinfo=UTC)


def forecast_county_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and the observed outcome for the last 14-day period of history."""
    warehouse = Warehouse.from_inputs(spark, data_dir, "quakes", "counties")
    return activity.forecast_activity(warehouse, HISTORY_START, HISTORY_PERIODS)


def calibrate_count_to_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each 14-day event count to the calibrated probability of an event in the next period."""
    input_dfs = read_inputs(spark, data_dir, "quakes", "counties")
    return activity.calibrate_counts(*input_dfs, HISTORY_START, HISTORY_PERIODS)


def fit_magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gutenberg-Richter magnitude-frequency law for each active county."""
    input_dfs = read_inputs(spark, data_dir, "quakes", "counties")
    return activity.fit_gutenberg_richter(*input_dfs, HISTORY_START, SNAPSHOT_TIME)


def fit_aftershock_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each county's number of qualifying events in the 14 days after the snapshot."""
    warehouse = Warehouse.from_inputs(spark, data_dir, "quakes", "counties")
    return aftershocks.forecast_counts(warehouse, HISTORY_START, SNAPSHOT_TIME)


def estimate_missing_magnitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate magnitudes for events with a null magnitude and for the holdout set."""
    warehouse = Warehouse.from_inputs(spark, data_dir, "quakes")
    return events.estimate_magnitudes(warehouse, HOLD_OUT_FROM)


def classify_quarry_blasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each holdout event is a quarry blast."""
    return events.classify_blasts(
        Warehouse.from_inputs(spark, data_dir, "quakes"), HOLD_OUT_FROM
    )


def cluster_epicentres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the events that meet the scoring magnitude threshold into 20 source regions."""
    quakes = read_input(spark, data_dir, "quakes").where(DEFAULT_SCORE_RULE.is_strong())
    clustered_df = source_regions.fit_regions(Warehouse.scratch(spark), quakes)
    return clustered_df.select("quake_id", "cluster_no", "centre_lon", "centre_lat")
