"""Jobs for rating zones: a large table of uncleaned geometries in mixed coordinate systems."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.cleaning import clean_outline
from tremorgrid.functions.crs import (
    LON_LAT_METADATA,
    WGS84,
    is_supported_srid,
    to_lon_lat,
)
from tremorgrid.functions.outlines import vertex_count
from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.operators.borders import (
    extract_border_edges,
    rebuild_outlines,
    extract_valid_border_edges,
)
from tremorgrid.operators.containment import OutlineIndex
from tremorgrid.operators.crossings import count_crossings
from tremorgrid.operators.overlay import (
    compute_enclosed_areas,
    compute_intersection_areas,
)
from tremorgrid.scratch import materialize, scratch_scope
from tremorgrid.session import repartition_if_small
from tremorgrid.sources.tables import Table
from tremorgrid.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Area shares this small are indistinguishable from rounding error.
_NEGLIGIBLE_SHARE = 1e-6


def deduplicate_zones(zones: DataFrame) -> DataFrame:
    return repartition_if_small(zones, "zone_id").dropDuplicates(["zone_id"])


def convert_zones_to_wgs84(zones: DataFrame) -> DataFrame:
    """Deduplicate zones and reproject them to EPSG:4326, dropping unsupported SRIDs."""
    return deduplicate_zones(zones.where(is_supported_srid())).select(
        "zone_id",
        "zone_name",
        F.lit(WGS84).alias("srid"),
        to_lon_lat().alias("geom", metadata=LON_LAT_METADATA),
    )


def reproject(warehouse: Warehouse, zones: DataFrame) -> DataFrame:
    """Write and return the zones in EPSG:4326, quarantining those with an unsupported SRID."""
    get_unsupported_zones_table(warehouse).replace(
        deduplicate_zones(zones.where(~is_supported_srid()))
    )
    table = warehouse.table("ref", "zones")
    table.replace(convert_zones_to_wgs84(zones))
    return table.read()


def get_unsupported_zones_table(warehouse: Warehouse) -> Table:
    return warehouse.table("ref", "unsupported_zones")


def repair_rings(warehouse: Warehouse, zones: DataFrame) -> DataFrame:
    """Write and return the zones with cleaned rings, in their source coordinate systems."""
    table = warehouse.table("ref", "repaired_zones")
    table.replace(
        deduplicate_zones(zones).withColumns(
            {"vertices_before": vertex_count(), "geom": clean_outline()}
        )
    )
    return table.read()


@scratch_scope()
def rebuild(warehouse: Warehouse, zones: DataFrame) -> DataFrame:
    """Write and return the zones as valid polygons, in their source coordinate systems.

    Rounding an intersection point can introduce new edge crossings. Affected zones are listed
    in `ref/still_crossing_zones`.
    """
    repaired = materialize(deduplicate_zones(zones).withColumn("geom", clean_outline()))
    table = warehouse.table("ref", "valid_zones")
    table.replace(rebuild_outlines(repaired, "zone_id"))
    crossings_table = get_still_crossing_zones_table(warehouse)
    crossings_table.replace(count_crossings(table.read(), "zone_id"))
    if not crossings_table.read().isEmpty():
        logger.warning(
            "Some rebuilt zones still have crossing rings; see %s", crossings_table.path
        )
    return table.read()


def get_still_crossing_zones_table(warehouse: Warehouse) -> Table:
    return warehouse.table("ref", "still_crossing_zones")


def compute_zone_scores(
    quakes: DataFrame,
    zones: DataFrame,
    as_of: datetime,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Compute each zone's all-time event count, count of events matching `rule`, and risk score."""
    outlines = materialize(convert_zones_to_wgs84(zones).select("zone_id", "geom"))
    points = quakes.select("lon", "lat", rule.is_counted(as_of).alias("is_counted"))
    counts = (
        OutlineIndex.build(outlines, "zone_id")
        .containing(points)
        .groupBy("zone_id")
        .agg(F.expr("count(*) AS total"), F.expr("count_if(is_counted) AS counted"))
    )
    return (
        outlines.join(counts, "zone_id", "left")
        .selectExpr(
            "zone_id",
            "coalesce(total, 0) AS quakes_total",
            "coalesce(counted, 0) AS quakes_14d",
        )
        .withColumn("risk_score", rule.score("quakes_14d"))
    )


def compute_county_shares(zones: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute the share of each zone's area in each county, used to map county scores to zones."""
    outlines = convert_zones_to_wgs84(zones).select(
        "zone_id", clean_outline().alias("geom")
    )
    zone_borders = materialize(extract_border_edges(materialize(outlines), "zone_id"))
    county_borders = materialize(
        extract_valid_border_edges(repartition_if_small(counties), "county_fips")
    )
    return (
        compute_intersection_areas(
            zone_borders, "zone_id", county_borders, "county_fips"
        )
        .join(
            compute_enclosed_areas(zone_borders, "zone_id").where("area > 0"), "zone_id"
        )
        .selectExpr(
            "zone_id", "county_fips", "least(shared_area / area, 1d) AS area_share"
        )
        .where(F.col("area_share") > _NEGLIGIBLE_SHARE)
    )


def compute_area_weighted_scores(
    shares: DataFrame, county_scores: DataFrame
) -> DataFrame:
    """Average the county scores per zone, weighted by the shares from `compute_county_shares`."""
    return (
        shares.join(county_scores, "county_fips")
        .groupBy("zone_id")
        .agg(
            F.expr("int(count(*)) AS county_count"),
            F.expr("sum(area_share * risk_score) / sum(area_share) AS weighted_score"),
            F.expr("min(risk_score) AS min_score"),
            F.expr("max(risk_score) AS max_score"),
        )
    )
