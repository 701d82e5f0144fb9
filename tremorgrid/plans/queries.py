"""Query entry points that run the batch jobs against a data directory.

Each takes a SparkSession and the directory, runs its job in a scratch warehouse seeded from the
directory's tables, and returns the job's output. The directory itself is never modified.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorgrid.functions import outlines
from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE
from tremorgrid.functions.times import DAY, WEEK, timestamp_lit
from tremorgrid.operators.centroids import compute_centroids
from tremorgrid.operators.counting import with_recent_counts, with_scores
from tremorgrid.operators.crossings import count_crossings
from tremorgrid.operators.edges import explode_rings
from tremorgrid.operators.events import PAYLOAD_COLUMNS, updates_to_reports
from tremorgrid.operators.simplify import simplify_outlines
from tremorgrid.plans import boundaries, etl, history, zones
from tremorgrid.scratch import scratch_path
from tremorgrid.session import repartition_if_small
from tremorgrid.sources.boundaries import with_county_attributes
from tremorgrid.sources.database import Database
from tremorgrid.sources.geojson import parse_geojson_features
from tremorgrid.sources.inputs import (
    HISTORY_START,
    NEXT_RUN_TIME,
    SNAPSHOT_TIME,
    get_input_path,
    read_with_schema_validation,
    read_input,
    read_inputs,
)
from tremorgrid.sources.warehouse import AUDIT_COLUMNS, Warehouse, read_time_range


def quake_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each event with its validity period."""
    warehouse = Warehouse.from_inputs(spark, data_dir, "quakes")
    return history.store_event_versions(
        warehouse, read_input(spark, data_dir, "quake_updates")
    )


def backfill_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill county scores for every date that has a full lookback window."""
    warehouse = Warehouse.from_inputs(spark, data_dir, "quakes", "counties")
    start_time = HISTORY_START + DEFAULT_SCORE_RULE.lookback
    return history.store_daily_scores(
        warehouse, start_time.date(), SNAPSHOT_TIME.date()
    )


def audit_boundary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each archived dataset can be loaded as a county table."""
    return boundaries.audit_datasets(read_input(spark, data_dir, "boundary_files"))


def reproject_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every zone vertex, reprojected to longitude and latitude."""
    reprojected_df = zones.reproject(
        Warehouse.scratch(spark), read_input(spark, data_dir, "zones")
    )
    return (
        explode_rings(reprojected_df, "zone_id")
        .selectExpr("* EXCEPT (ring)", "posexplode(ring) AS (vertex_no, vertex)")
        .selectExpr("* EXCEPT (vertex)", "vertex.x AS lon", "vertex.y AS lat")
    )


def repair_zone_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each zone's rings and return its geometry metrics, with before and after vertex counts."""
    repaired_df = zones.repair_rings(
        Warehouse.scratch(spark), read_input(spark, data_dir, "zones")
    )
    return repaired_df.select(
        "zone_id",
        "vertices_before",
        outlines.vertex_count().alias("vertices_after"),
        outlines.polygon_count().alias("polygon_count"),
        outlines.hole_count().alias("hole_count"),
        outlines.perimeter().alias("perimeter"),
    )


def find_crossing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zones whose rings self-intersect or cross each other."""
    return count_crossings(
        zones.deduplicate_zones(read_input(spark, data_dir, "zones")), "zone_id"
    )


def rebuild_invalid_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each zone as valid polygons in its source CRS, and return its area and WKT."""
    rebuilt_df = zones.rebuild(
        Warehouse.scratch(spark), read_input(spark, data_dir, "zones")
    )
    return rebuilt_df.withColumn(
        "areas", outlines.polygon_areas("coalesce(geom, array())")
    ).select(
        "zone_id",
        "srid",
        *_geometry_count_columns(),
        F.expr("aggregate(areas, 0d, (total, area) -> total + area) AS area"),
        outlines.as_wkt().alias("wkt"),
    )


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area and centroid of each zone, in degrees."""
    return compute_centroids(
        zones.convert_zones_to_wgs84(read_input(spark, data_dir, "zones")), "zone_id"
    )


def simplify_zone_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's vertices after simplifying with a 0.0005 degree (about 50 m) tolerance."""
    reprojected_df = zones.convert_zones_to_wgs84(read_input(spark, data_dir, "zones"))
    return simplify_outlines(reprojected_df, "zone_id", tolerance=0.0005)


def zone_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the risk score of each zone."""
    return zones.compute_zone_scores(
        *read_inputs(spark, data_dir, "quakes", "zones"), SNAPSHOT_TIME
    )


def zone_county_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each zone's area that lies in each county."""
    return zones.compute_county_shares(
        *read_inputs(spark, data_dir, "zones", "counties")
    )


def zone_scores_from_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area-weighted county score for each zone that overlaps a county."""
    quakes, counties = read_inputs(spark, data_dir, "quakes", "counties")
    counts = with_recent_counts(counties, quakes, SNAPSHOT_TIME, DEFAULT_SCORE_RULE)
    shares = zones.compute_county_shares(read_input(spark, data_dir, "zones"), counties)
    return zones.compute_area_weighted_scores(
        shares, with_scores(counts, DEFAULT_SCORE_RULE)
    )


def _read_delivered_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_schema_validation(
        spark, get_input_path(data_dir, "quake_updates"), "quake_updates"
    )


def _geometry_count_columns() -> list[Column]:
    return [
        outlines.polygon_count().alias("polygon_count"),
        outlines.hole_count().alias("hole_count"),
        outlines.vertex_count().alias("vertex_count"),
    ]
