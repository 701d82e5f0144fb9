"""Coordinate reference systems (CRS) and reprojection to longitude and latitude."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorgrid.functions.outlines import map_vertices_sql

WGS84 = 4326
NAD83 = 4269
WEB_MERCATOR = 3857
MERCATOR_RADIUS_M = 6378137

# Supported SRIDs, keyed by the CRS name in a shapefile's .prj file.
SRID_BY_PRJ_NAME = {
    "GCS_WGS_1984": WGS84,
    "GCS_North_American_1983": NAD83,
    "WGS_1984_Web_Mercator_Auxiliary_Sphere": WEB_MERCATOR,
}

# Column metadata attached to every stored point and outline.
LON_LAT_METADATA = {"crs": f"EPSG:{WGS84}"}


def is_supported_srid(srid: str = "srid") -> Column:
    """Check whether `to_lon_lat` supports this SRID. A null SRID is treated as WGS84."""
    return F.expr(f"coalesce({srid}, {WGS84}) IN ({WGS84}, {NAD83}, {WEB_MERCATOR})")


def to_lon_lat(outline: str = "geom", srid: str = "srid") -> Column:
    """Reproject the outline to EPSG:4326, or return null if its SRID is not supported.

    NAD83 is treated as WGS84, since the two differ by only a metre or two.
    """
    from_mercator = f"""named_struct(
        'x', degrees(v.x / {MERCATOR_RADIUS_M}),
        'y', degrees(2 * atan(exp(v.y / {MERCATOR_RADIUS_M})) - pi() / 2))"""
    return F.expr(
        f"""CASE
        WHEN coalesce({srid}, {WGS84}) IN ({WGS84}, {NAD83}) THEN {outline}
        WHEN {srid} = {WEB_MERCATOR} THEN {map_vertices_sql(outline, from_mercator)} END"""
    )
