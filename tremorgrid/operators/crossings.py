"""Edge intersection detection, within one outline or between different outlines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.outlines import side_sql
from tremorgrid.operators.edges import (
    EDGE_COLUMNS,
    HAS_LENGTH,
    SQUARED_LENGTH,
    bbox_join_condition_sql,
    explode_edges,
    explode_to_cells,
    orient_edges_upward,
)
from tremorgrid.session import repartition_if_small

EDGE_ID_COLUMNS = ("polygon_no", "ring_no", "edge_no")


def endpoint_side_sql(edge: str, endpoint: int, line: str) -> str:
    """Return SQL for the side of edge `line` on which `endpoint` (1 or 2) of `edge` lies.

    `edge` and `line` are table aliases or struct columns.
    """
    return side_sql(
        f"{edge}.x{endpoint}",
        f"{edge}.y{endpoint}",
        *(f"{line}.{name}" for name in EDGE_COLUMNS),
    )


def straddles_sql(edge: str, line: str) -> str:
    """Return SQL that is negative if `edge` straddles `line`, and zero if an endpoint is on it."""
    return f"sign({endpoint_side_sql(edge, 1, line)}) * sign({endpoint_side_sql(edge, 2, line)})"


# Edges a and b share at least one point. Assumes that their bounding boxes intersect.
EDGES_TOUCH = f"{straddles_sql('a', 'b')} <= 0 AND {straddles_sql('b', 'a')} <= 0"
# Edges a and b share exactly one point, which is not an endpoint of either.
EDGES_CROSS = f"{straddles_sql('a', 'b')} < 0 AND {straddles_sql('b', 'a')} < 0"


def get_edges_with_cell_size(outlines: DataFrame, key: str) -> DataFrame:
    """Return the edges of non-zero length, oriented upward, with a per-outline `cell_size`."""
    edges = explode_edges(repartition_if_small(outlines, key), key).where(HAS_LENGTH)
    rms_length = f"sqrt(avg({SQUARED_LENGTH}) OVER (PARTITION BY {key}))"
    # Snap to a power of two so both sides of a join agree despite floating-point error in the sum.
    return orient_edges_upward(edges).selectExpr(
        "*", f"pow(2, ceil(log2({rms_length}) + 0.7d)) AS cell_size"
    )


def find_edge_pairs(edges: DataFrame, key: str, condition: str = "true") -> DataFrame:
    """Return the edge pairs within each outline that satisfy `condition`, as structs a and b.

    `edges` is the output of `get_edges_with_cell_size`. Edges are only compared within a grid
    cell, so the cost is linear rather than quadratic in the number of edges.
    """
    cells = explode_to_cells(edges, "cell_size")
    a_id, b_id = (
        f"({', '.join(f'{side}.{name}' for name in EDGE_ID_COLUMNS)})" for side in "ab"
    )
    bbox_condition = bbox_join_condition_sql("a", "b", "a.cell_size")
    pairs = cells.alias("a").join(
        cells.hint("shuffle_hash").alias("b"),
        F.expr(
            f"a.{key} = b.{key} AND {bbox_condition} AND {a_id} < {b_id} AND {condition}"
        ),
    )
    struct_exprs = (
        f"struct({', '.join(f'{side}.{name}' for name in (*EDGE_ID_COLUMNS, *EDGE_COLUMNS))}) AS {side}"
        for side in "ab"
    )
    return pairs.selectExpr(f"a.{key}", *struct_exprs)


def count_crossings(outlines: DataFrame, key: str) -> DataFrame:
    """Count the crossing edge pairs per outline, omitting outlines that have none.

    self_crossings are within a ring, ring_crossings between rings of a polygon and
    polygon_crossings between polygons. Edges that only touch or are collinear do not count.
    """
    same_polygon = "a.polygon_no = b.polygon_no"
    return (
        find_edge_pairs(get_edges_with_cell_size(outlines, key), key, EDGES_CROSS)
        .groupBy(key)
        .agg(
            F.expr(
                f"count_if({same_polygon} AND a.ring_no = b.ring_no) AS self_crossings"
            ),
            F.expr(
                f"count_if({same_polygon} AND a.ring_no != b.ring_no) AS ring_crossings"
            ),
            F.expr(f"count_if(NOT {same_polygon}) AS polygon_crossings"),
        )
    )


def find_touching_outlines(outlines: DataFrame, key: str) -> DataFrame:
    """Return each pair of outlines whose rings share a point, with `one` < `other`."""
    (rms_length,) = (
        explode_edges(outlines).selectExpr(f"sqrt(avg({SQUARED_LENGTH}))").first()
    )
    cell_size = f"{rms_length or 1.0!r}d"
    edges = (
        explode_edges(repartition_if_small(outlines, key), key)
        .where(HAS_LENGTH)
        .select(key, *EDGE_COLUMNS)
    )
    cells = explode_to_cells(orient_edges_upward(edges), cell_size)
    bbox_condition = bbox_join_condition_sql("a", "b", cell_size)
    pairs = cells.alias("a").join(
        cells.hint("shuffle_hash").alias("b"),
        F.expr(f"a.{key} < b.{key} AND {bbox_condition} AND {EDGES_TOUCH}"),
    )
    return pairs.selectExpr(f"a.{key} AS one", f"b.{key} AS other").distinct()
