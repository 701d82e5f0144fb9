"""How county boundaries affect scores: unassigned or double-counted events, and adjacency."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.outlines import contains, interior_point, polygon_areas
from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.functions.sphere import is_valid_lon_lat
from tremorgrid.operators.centroids import compute_centroids
from tremorgrid.operators.containment import OutlineIndex
from tremorgrid.operators.counting import build_county_index, with_recent_counts
from tremorgrid.operators.crossings import find_touching_outlines
from tremorgrid.operators.edges import EDGE_COLUMNS, explode_edges
from tremorgrid.operators.graphs import with_component
from tremorgrid.operators.proximity import Search, make_nearest_pruner, distance_join
from tremorgrid.operators.skew import salted_join
from tremorgrid.scratch import materialize
from tremorgrid.session import repartition_if_small

# Counties whose distances differ by at most this many degrees are treated as tied.
_TIE_TOLERANCE_DEGREES = 1e-9


def find_assignment_exceptions(quakes: DataFrame, counties: DataFrame) -> DataFrame:
    """Return the events that fall in no county or in multiple counties, with the reason.

    Events are scanned once. Those inside their only candidate county are not shuffled.
    """
    reason = (
        F.when(F.expr("county_count > 1"), "overlap")
        .when(~is_valid_lon_lat(), "out_of_range")
        .otherwise(F.expr("if(on_border, 'on_border', 'outside')"))
    )
    return (
        build_county_index(counties)
        .counted_candidates(quakes.select("quake_id", "lon", "lat"))
        .where("candidates != 1 OR inside IS NOT TRUE")
        .groupBy("quake_id", "lon", "lat")
        .agg(
            F.expr("int(count_if(inside)) AS county_count"),
            F.expr("any(inside IS NULL) AS on_border"),
        )
        .where("county_count != 1")
        .withColumn("reason", reason)
        .drop("on_border")
    )


def find_nearest_counties(
    quakes: DataFrame, counties: DataFrame, max_degrees: float = 1.0
) -> DataFrame:
    """Return each unassigned event's nearest county within `max_degrees`, or nulls if none."""
    unassigned = materialize(
        find_assignment_exceptions(quakes, counties).where("county_count = 0")
    )
    probes = unassigned.selectExpr("quake_id", "lon AS probe_x", "lat AS probe_y")
    coord_columns = ["probe_x", "probe_y"]
    pairs = distance_join(
        probes.select(coord_columns).distinct(),
        explode_edges(counties, "county_fips").select("county_fips", *EDGE_COLUMNS),
        Search.to_edges(max_degrees + _TIE_TOLERANCE_DEGREES),
        make_nearest_pruner(1, _TIE_TOLERANCE_DEGREES, "county_fips"),
    )
    nearest = (
        pairs.groupBy(*coord_columns, "county_fips")
        .agg(F.expr("min(distance) AS distance"))
        .selectExpr("*", "min(distance) OVER (PARTITION BY probe_x, probe_y) AS least")
        .where(
            f"least <= {max_degrees}d AND distance - least <= {_TIE_TOLERANCE_DEGREES}d"
        )
        .groupBy(coord_columns)
        .agg(
            F.expr("min(county_fips) AS county_fips"),
            F.expr("min(distance) AS distance_deg"),
        )
    )
    return salted_join(probes, nearest, coord_columns, "left").drop(*coord_columns)


def compare_boundary_releases(
    quakes: DataFrame, old_counties: DataFrame, new_counties: DataFrame
) -> DataFrame:
    """Count the events each county would gain and lose if new boundaries replaced the old."""
    versions = old_counties.selectExpr(
        "struct(county_fips, false AS is_new) AS version", "geom"
    ).union(
        new_counties.selectExpr(
            "struct(county_fips, true AS is_new) AS version", "geom"
        )
    )
    presence_aggs = (
        F.expr("any(NOT version.is_new) AS in_old"),
        F.expr("any(version.is_new) AS in_new"),
    )
    count_changes = (
        OutlineIndex.build(versions, "version")
        .containing(quakes.select("quake_id", "lon", "lat"))
        .groupBy("version.county_fips", "quake_id")
        .agg(*presence_aggs)
        .groupBy("county_fips")
        .agg(
            F.expr("count_if(in_old) AS quakes_before"),
            F.expr("count_if(in_new) AS quakes_after"),
            F.expr("count_if(NOT in_old) AS gained"),
            F.expr("count_if(NOT in_new) AS lost"),
        )
    )
    presence_sql = "CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'kept' END"
    return (
        versions.groupBy("version.county_fips")
        .agg(*presence_aggs)
        .selectExpr("county_fips", f"{presence_sql} AS presence")
        .join(count_changes, "county_fips", "left")
        .fillna(0)
    )


def compute_label_points(counties: DataFrame) -> DataFrame:
    """Compute a map label point inside each county, using the centroid if it lies inside."""
    largest_polygon = F.expr(
        "get(geom, int(array_position(areas, array_max(areas))) - 1)"
    )
    centroid = F.expr("named_struct('x', centroid_lon, 'y', centroid_lat)")
    outlines = repartition_if_small(counties, "county_fips")
    return (
        outlines.join(
            compute_centroids(outlines, "county_fips").hint("shuffle_hash"),
            "county_fips",
        )
        .withColumn("centroid_inside", contains("geom", "centroid_lon", "centroid_lat"))
        .withColumn("areas", F.when(F.expr("NOT centroid_inside"), polygon_areas()))
        .withColumn("largest", largest_polygon)
        .withColumn(
            "label",
            F.when(F.expr("largest IS NULL"), centroid).otherwise(
                interior_point("largest")
            ),
        )
        .selectExpr(
            "county_fips",
            "centroid_lon",
            "centroid_lat",
            "centroid_inside",
            "label.x AS label_lon",
            "label.y AS label_lat",
        )
    )


def compute_neighbour_activity(
    quakes: DataFrame,
    counties: DataFrame,
    as_of: datetime,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Count recent events in each county and in the counties whose borders touch or cross it."""
    counts = with_recent_counts(counties, quakes, as_of, rule).select(
        "county_fips", "quakes_14d"
    )
    neighbour_stats = (
        find_touching_outlines(counties, "county_fips")
        .selectExpr("stack(2, one, other, other, one) AS (county_fips, neighbour)")
        .join(counts.toDF("neighbour", "quakes"), "neighbour")
        .groupBy("county_fips")
        .agg(
            F.expr("int(count(*)) AS neighbour_count"),
            F.expr("int(count_if(quakes > 0)) AS active_neighbours"),
            F.expr("sum(quakes) AS neighbour_quakes"),
            F.expr(
                """min_by(neighbour, struct(-quakes, neighbour)) FILTER (WHERE quakes > 0)
                AS busiest_neighbour"""
            ),
        )
    )
    return counts.join(neighbour_stats, "county_fips", "left").fillna(0)


def find_affected_regions(
    quakes: DataFrame,
    counties: DataFrame,
    as_of: datetime,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Group adjacent counties with a positive recent event count into contiguous regions."""
    counts = with_recent_counts(counties, quakes, as_of, rule).select(
        "county_fips", "quakes_14d"
    )
    active_counties = materialize(counts.where("quakes_14d > 0"))
    links = find_touching_outlines(
        counties.join(active_counties, "county_fips", "semi"), "county_fips"
    )
    members = with_component(active_counties, "county_fips", links)
    regions = members.groupBy("component").agg(
        F.expr("min(county_fips) AS region_id"),
        F.expr("count(*) AS region_counties"),
        F.expr("sum(quakes_14d) AS region_quakes"),
    )
    return members.join(regions, "component").drop("component")
