"""Area and centroid calculations for a DataFrame of outlines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.operators.edges import explode_ring_edges, explode_rings


def compute_centroids(outlines: DataFrame, *key_cols: str) -> DataFrame:
    """Return `key_cols` with area_deg2, centroid_lon and centroid_lat for each outline.

    `key_cols` must uniquely identify a row. The area is that of the shells minus the holes,
    regardless of winding order. The centroid is their area-weighted centre, and is null unless the
    area is positive. Coordinates are taken relative to each ring's first vertex to preserve
    precision for small rings far from the origin.
    """
    ring_key_cols = (*key_cols, "polygon_no", "ring_no")
    rings = explode_rings(outlines, *key_cols, keep_empty=True).selectExpr(
        "*", "ring[0].x AS x0", "ring[0].y AS y0"
    )
    cross_product = "((x1 - x0) * (y2 - y0) - (x2 - x0) * (y1 - y0))"
    ring_centroids = (
        explode_ring_edges(rings, *ring_key_cols, "x0", "y0")
        .groupBy(*ring_key_cols)
        .agg(
            F.expr(f"if(ring_no = 0, 1, -1) * abs(sum({cross_product})) / 2 AS weight"),
            *(
                F.expr(
                    f"""min({axis}0) + try_divide(
                    sum({cross_product} * (({axis}1 - {axis}0) + ({axis}2 - {axis}0))), 3 * sum({cross_product})) AS {axis}"""
                )
                for axis in "xy"
            ),
        )
    )
    return ring_centroids.groupBy(*key_cols).agg(
        F.expr("coalesce(sum(weight), 0d) AS area_deg2"),
        F.expr(
            "if(sum(weight) > 0, sum(weight * x) / sum(weight), NULL) AS centroid_lon"
        ),
        F.expr(
            "if(sum(weight) > 0, sum(weight * y) / sum(weight), NULL) AS centroid_lat"
        ),
    )


def county_centroids(counties: DataFrame) -> DataFrame:
    key_cols = ("county_fips", "county_name", "state_fips")
    return compute_centroids(counties, *key_cols).select(
        *key_cols, "centroid_lat", "centroid_lon"
    )
