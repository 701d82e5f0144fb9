"""Intersection areas of geometries, computed from directed boundaries without polygon clipping.

On a horizontal line, two geometries overlap by a length of -1/2 times the sum of s * t * |x - y|
over all their crossings x and y, where s and t are 1 for an upward edge and -1 for a downward one.
Integrating over the height turns the intersection area into a sum over pairs of edges at the same
height, which takes one join and one aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.operators.edges import bbox_join_condition_sql, explode_to_cells

_BANDS_PER_CELL = 32


def compute_enclosed_areas(boundary_edges: DataFrame, key: str) -> DataFrame:
    """Compute the `area` enclosed by each directed boundary, using the shoelace formula."""
    return boundary_edges.groupBy(key).agg(
        F.expr("sum((x1 + x2) * (y2 - y1)) / 2 AS area")
    )


def compute_intersection_areas(
    small: DataFrame, small_key: str, large: DataFrame, large_key: str
) -> DataFrame:
    """Compute `shared_area` for each small and large geometry whose bounding boxes intersect.

    The result is exact up to floating-point error, so disjoint geometries give approximately 0.
    """
    large_bboxes = _compute_bounding_boxes(large, large_key)
    bbox_stats = large_bboxes.selectExpr(
        "approx_percentile(greatest(x2 - x1, y2 - y1), 0.5)",
        "min(x1)",
        "min(y1)",
        "max(x2)",
        "max(y2)",
    )
    cell_size, *extent = (
        f"{1.0 if value is None else value!r}d" for value in bbox_stats.first()
    )
    small_cells = explode_to_cells(
        _clip_boxes(_compute_bounding_boxes(small, small_key), *extent), cell_size
    )
    candidates = (
        small_cells.alias("a")
        .join(
            explode_to_cells(large_bboxes, cell_size).alias("b"),
            F.expr(bbox_join_condition_sql("a", "b", cell_size)),
        )
        .select(small_key, large_key)
    )

    band_height = f"({cell_size} / {_BANDS_PER_CELL})"
    small_edges = _explode_to_bands(
        small.join(candidates, small_key), band_height
    ).alias("a")
    edge_pairs = small_edges.join(
        _explode_to_bands(large, band_height).alias("b"), [large_key, "cell_y"]
    ).selectExpr(
        small_key,
        large_key,
        "sign(a.y2 - a.y1) * sign(b.y2 - b.y1) AS sense",
        f"greatest(least(a.y1, a.y2), least(b.y1, b.y2), cell_y * {band_height}) AS low",
        f"least(greatest(a.y1, a.y2), greatest(b.y1, b.y2), (cell_y + 1) * {band_height}) AS high",
        "a.x1 - b.x1 + (low - a.y1) * a.run - (low - b.y1) * b.run AS low_gap",
        "a.x1 - b.x1 + (high - a.y1) * a.run - (high - b.y1) * b.run AS high_gap",
    )
    mean_gap = """if(low_gap * high_gap >= 0, abs(low_gap + high_gap),
        (low_gap * low_gap + high_gap * high_gap) / abs(low_gap - high_gap)) / 2"""
    return (
        edge_pairs.where("low < high")
        .groupBy(small_key, large_key)
        .agg(F.expr(f"-sum(sense * (high - low) * {mean_gap}) / 2 AS shared_area"))
    )


def _compute_bounding_boxes(boundary_edges: DataFrame, key: str) -> DataFrame:
    """Return each boundary's bounding box, represented as its diagonal edge.

    Every vertex both starts and ends an edge, so aggregating one endpoint per bound is enough.
    """
    bbox_exprs = ("min(x1) AS x1", "min(y1) AS y1", "max(x2) AS x2", "max(y2) AS y2")
    return boundary_edges.groupBy(key).agg(*map(F.expr, bbox_exprs))


def _clip_boxes(
    bboxes: DataFrame, west: str, south: str, east: str, north: str
) -> DataFrame:
    """Clip boxes to an extent, so an oversized outline does not explode into many empty cells."""
    return bboxes.selectExpr(
        "* EXCEPT (x1, y1, x2, y2)",
        f"greatest(x1, {west}) AS x1",
        f"greatest(y1, {south}) AS y1",
        f"least(x2, {east}) AS x2",
        f"least(y2, {north}) AS y2",
    ).where("x1 <= x2 AND y1 <= y2")


def _explode_to_bands(edges: DataFrame, band_height: str) -> DataFrame:
    non_horizontal_edges = edges.where("y1 != y2").selectExpr(
        "*", "(x2 - x1) / (y2 - y1) AS run"
    )
    return explode_to_cells(non_horizontal_edges, band_height, "y")
