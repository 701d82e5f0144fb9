"""Explode outlines into ring and edge rows, and assign edges to grid cells."""

from pyspark.sql import DataFrame

EDGE_COLUMNS = ("x1", "y1", "x2", "y2")

# When the cell size is the root mean square of the edge lengths, `explode_to_cells` averages fewer
# than eight rows per edge, however skewed the lengths are.
SQUARED_LENGTH = "(x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)"

HAS_LENGTH = "x1 != x2 OR y1 != y2"


def explode_rings(
    outlines: DataFrame, *keep_cols: str, keep_empty: bool = False
) -> DataFrame:
    """Return one row per ring of `geom`, with `keep_cols`, polygon_no, ring_no and ring.

    With `keep_empty`, a null or empty outline produces one row of nulls instead of being dropped.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    polygons = outlines.selectExpr(
        *keep_cols, f"{explode_fn}(geom) AS (polygon_no, polygon)"
    )
    return polygons.selectExpr(
        *keep_cols, "polygon_no", f"{explode_fn}(polygon) AS (ring_no, ring)"
    )


def explode_edges(outlines: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per edge of `geom`.

    The output has `keep_cols`, polygon_no, ring_no, edge_no and `EDGE_COLUMNS`. Every ring gets a
    closing edge from its last vertex to its first, of length zero if it was already closed.
    """
    return explode_ring_edges(
        explode_rings(outlines, *keep_cols), *keep_cols, "polygon_no", "ring_no"
    )


def explode_ring_edges(rings: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per edge of `ring`, with `keep_cols`, edge_no and `EDGE_COLUMNS`."""
    return (
        rings.selectExpr(*keep_cols, "ring", "posexplode_outer(ring) AS (edge_no, a)")
        .selectExpr(*keep_cols, "edge_no", "a", "ring[(edge_no + 1) % size(ring)] AS b")
        .selectExpr(
            *keep_cols, "edge_no", "a.x AS x1", "a.y AS y1", "b.x AS x2", "b.y AS y2"
        )
    )


def orient_edges_upward(edges: DataFrame) -> DataFrame:
    """Put each edge's lower endpoint first, or its western endpoint if it is horizontal."""
    return reverse_edges_where(edges, "y1 > y2 OR (y1 = y2 AND x1 > x2)")


def reverse_edges_where(edges: DataFrame, condition: str) -> DataFrame:
    other_cols = [name for name in edges.columns if name not in EDGE_COLUMNS]
    swaps = zip(EDGE_COLUMNS, ("x2", "y2", "x1", "y1"), strict=True)
    return edges.selectExpr(
        *other_cols, *(f"if({condition}, {b}, {a}) AS {a}" for a, b in swaps)
    )


def explode_to_cells(edges: DataFrame, cell_size: str, axes: str = "xy") -> DataFrame:
    """Return one row per edge and grid cell (cell_x, cell_y) that its bounding box intersects.

    With the single axis "y", the cells are horizontal bands.
    """
    for axis in axes:
        first_cell = f"floor(least({axis}1, {axis}2) / {cell_size})"
        last_cell = f"floor(greatest({axis}1, {axis}2) / {cell_size})"
        edges = edges.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS cell_{axis}"
        )
    return edges


def bbox_join_condition_sql(left: str, right: str, cell_size: str) -> str:
    """Return a join condition that matches edges whose bounding boxes intersect.

    `left` and `right` are aliases of `explode_to_cells` outputs. Two boxes may share several
    cells, but they match only in the south-western one, so the result needs no deduplication.
    """
    conditions = []
    for axis in "xy":
        low = f"greatest(least({left}.{axis}1, {left}.{axis}2), least({right}.{axis}1, {right}.{axis}2))"
        high = f"least(greatest({left}.{axis}1, {left}.{axis}2), greatest({right}.{axis}1, {right}.{axis}2))"
        conditions += [
            f"{left}.cell_{axis} = {right}.cell_{axis}",
            f"{low} <= {high}",
            f"floor({low} / {cell_size}) = {left}.cell_{axis}",
        ]
    return " AND ".join(conditions)
