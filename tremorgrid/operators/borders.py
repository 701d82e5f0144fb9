"""Border extraction and polygon repair for outlines that may be invalid.

The interior of an outline is the union of its polygons, each filled by the even-odd rule. Its
border is a set of directed edges with the interior on their left. To find it, edges are split into
segments at every intersection. Each side of a segment is then entirely inside or entirely outside,
so casting one ray from its midpoint determines whether exactly one side is interior.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.assembly import assemble_outline
from tremorgrid.functions.outlines import contains, orient_outline, side_sql
from tremorgrid.functions.planning import pushdown_barrier
from tremorgrid.operators.crossings import (
    EDGE_ID_COLUMNS,
    EDGES_TOUCH,
    endpoint_side_sql,
    find_edge_pairs,
    get_edges_with_cell_size,
)
from tremorgrid.operators.edges import (
    EDGE_COLUMNS,
    HAS_LENGTH,
    explode_edges,
    explode_to_cells,
    orient_edges_upward,
    reverse_edges_where,
)
from tremorgrid.scratch import materialize

# Round intersections to this many significant bits, so edges through the same point agree on it.
_POINT_BITS = 42

# The four endpoints of an edge pair a and b, as (edge, endpoint number, other edge).
_ENDPOINT_CASES = (("a", 1, "b"), ("a", 2, "b"), ("b", 1, "a"), ("b", 2, "a"))


def extract_valid_border_edges(outlines: DataFrame, key: str) -> DataFrame:
    """Return the border edges of outlines known to be valid, as `key` and `EDGE_COLUMNS`."""
    return explode_edges(outlines.withColumn("geom", orient_outline()), key).select(
        key, *EDGE_COLUMNS
    )


def extract_border_edges(outlines: DataFrame, key: str) -> DataFrame:
    """Return the border edges of cleaned outlines, valid or not, as `key` and `EDGE_COLUMNS`."""
    simple_df, complex_df = _split_by_complexity(outlines, key)
    return extract_valid_border_edges(simple_df, key).union(
        _extract_complex_border_edges(complex_df, key)
    )


def rebuild_outlines(outlines: DataFrame, key: str) -> DataFrame:
    """Rebuild cleaned outlines as valid polygons that cover the same area.

    A bow-tie is split into its two lobes, overlapping polygons are merged, and a hole that extends
    outside its shell becomes a notch and a separate polygon.
    """
    simple_df, complex_df = _split_by_complexity(outlines, key)
    borders = (
        _extract_complex_border_edges(complex_df, key)
        .groupBy(key)
        .agg(F.expr("flatten(collect_list(array(x1, y1, x2, y2))) AS edges"))
    )
    rebuilt_df = complex_df.join(borders, key, "left").withColumn(
        "geom", assemble_outline("edges")
    )
    return simple_df.unionByName(rebuilt_df.drop("edges"))


def find_possibly_invalid_outlines(outlines: DataFrame, key: str) -> DataFrame:
    """Return the cleaned outlines that may be invalid due to intersecting or misnested rings."""
    intersection_counts = outlines.join(_count_edge_intersections(outlines, key), key)
    # A shell must lie outside the other polygons, and a hole inside the rest of its own polygon.
    other_rings_sql = """if(ring_no = 0,
        filter(geom, (other, no) -> no != polygon_no),
        array(filter(polygon, (other, no) -> no != ring_no))) AS rest"""
    misnested_rings = (
        outlines.where("size(flatten(geom)) > 1")
        .selectExpr(key, "geom", "posexplode(geom) AS (polygon_no, polygon)")
        .selectExpr("*", "posexplode(polygon) AS (ring_no, ring)")
        .selectExpr(key, "ring_no", "ring[0] AS corner", other_rings_sql)
        .where(contains("rest", "corner.x", "corner.y") != (F.col("ring_no") > 0))
    )
    flagged_keys = (
        intersection_counts.where("count > size(flatten(geom))")
        .select(key)
        .union(misnested_rings.select(key))
    )
    return outlines.join(flagged_keys, key, "semi")


def _count_edge_intersections(outlines: DataFrame, key: str) -> DataFrame:
    """Count the intersections between non-consecutive edges of each outline.

    The count includes the point where each ring's last edge meets its first.
    """
    intersections = find_edge_pairs(
        get_edges_with_cell_size(outlines, key),
        key,
        f"b.edge_no != a.edge_no + 1 AND {EDGES_TOUCH}",
    )
    return intersections.groupBy(key).count()


def _split_by_complexity(outlines: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split outlines into simple (at most one ring, no self-intersection) and complex ones."""
    self_intersecting = materialize(
        _count_edge_intersections(outlines, key).where("count > 1")
    )
    joined_df = outlines.join(self_intersecting, key, "left")
    is_complex = F.expr(
        "count IS NOT NULL OR coalesce(array_size(flatten(geom)), 0) > 1"
    )
    return joined_df.where(~is_complex).drop("count"), joined_df.where(is_complex).drop(
        "count"
    )


def _extract_complex_border_edges(outlines: DataFrame, key: str) -> DataFrame:
    segments = materialize(
        _split_edges(materialize(get_edges_with_cell_size(outlines, key)), key)
    )
    midpoints = segments.selectExpr(
        "*", "(x1 + x2) / 2 AS x", "(y1 + y2) / 2 AS y"
    ).alias("p")
    segments_by_cell = explode_to_cells(segments, "cell_size", "y").alias("o")
    is_same_segment = " AND ".join(f"p.{name} = o.{name}" for name in EDGE_COLUMNS)
    midpoint_side = side_sql("p.x", "p.y", *(f"o.{name}" for name in EDGE_COLUMNS))
    ray_hits = midpoints.join(
        segments_by_cell,
        F.expr(
            f"""p.{key} = o.{key} AND floor(p.y / p.cell_size) = o.cell_y
            AND (({is_same_segment}) OR (o.y1 <= p.y AND p.y < o.y2 AND {midpoint_side} > 0))"""
        ),
    ).selectExpr(
        *(f"p.{name}" for name in (key, *EDGE_ID_COLUMNS, *EDGE_COLUMNS)),
        "o.polygon_no AS hit_polygon",
        f"{is_same_segment} AS coincides",
    )
    # The ray starts on the `near` side: just east of an upward segment, north of a horizontal one.
    interior_flags = (
        ray_hits.repartition(key)
        .groupBy(key, *EDGE_COLUMNS, *EDGE_ID_COLUMNS, "hit_polygon")
        .agg(
            F.expr("count_if(NOT coincides) % 2 = 1 AS near"),
            F.expr("count(*) % 2 = 1 AS far"),
        )
        .groupBy(key, *EDGE_COLUMNS)
        .agg(F.expr("any(near) AS near"), F.expr("any(far) AS far"))
    )
    return reverse_edges_where(
        interior_flags.where("near != far"), "near = (y1 < y2)"
    ).select(key, *EDGE_COLUMNS)


def _split_edges(edges: DataFrame, key: str) -> DataFrame:
    """Split each edge at the points from `_find_split_points` and orient the segments upward."""
    sorted_points_sql = """array_sort(transform(cuts,
        c -> struct((c.x - x1) * (x2 - x1) + (c.y - y1) * (y2 - y1) AS along, c AS point))).point"""
    vertices_sql = f"""concat(array(struct(x1 AS x, y1 AS y)), coalesce({sorted_points_sql}, array()),
        array(struct(x2 AS x, y2 AS y)))"""
    passthrough_cols = (key, "cell_size", *EDGE_ID_COLUMNS)
    segments = (
        edges.join(_find_split_points(edges, key), [key, *EDGE_ID_COLUMNS], "left")
        .selectExpr(*passthrough_cols, f"{vertices_sql} AS stops")
        .selectExpr("*", "explode(sequence(1, size(stops) - 1)) AS no")
        .selectExpr(*passthrough_cols, "stops[no - 1] AS a", "stops[no] AS b")
        .selectExpr(
            *passthrough_cols, "a.x AS x1", "a.y AS y1", "b.x AS x2", "b.y AS y2"
        )
    )
    return orient_edges_upward(segments.where(HAS_LENGTH))


def _find_split_points(edges: DataFrame, key: str) -> DataFrame:
    """Collect into `cuts` the points on each edge where another edge crosses or ends."""
    endpoint_sides = F.expr(
        f"array({', '.join(endpoint_side_sql(*endpoint) for endpoint in _ENDPOINT_CASES)})"
    )
    is_proper_crossing = f"""sides[0] * sides[1] < 0 AND sides[2] * sides[3] < 0
        AND NOT ({" OR ".join(map(_is_on_line_sql, range(len(_ENDPOINT_CASES))))})"""
    split_exprs = [
        _split_point_sql(
            is_proper_crossing,
            target_edge,
            _intersection_coordinate_sql("x"),
            _intersection_coordinate_sql("y"),
        )
        for target_edge in "ab"
    ]
    for endpoint_index, (edge, endpoint, target_edge) in enumerate(_ENDPOINT_CASES):
        x = f"{edge}.x{endpoint}"
        y = f"{edge}.y{endpoint}"
        dot_product = f"({x} - {target_edge}.x1) * ({x} - {target_edge}.x2) + ({y} - {target_edge}.y1) * ({y} - {target_edge}.y2)"
        split_exprs.append(
            _split_point_sql(
                f"{dot_product} < 0 AND {_is_on_line_sql(endpoint_index)}",
                target_edge,
                x,
                y,
            )
        )
    return (
        find_edge_pairs(edges, key)
        .withColumn("sides", pushdown_barrier(endpoint_sides))
        .selectExpr(key, f"explode(array({', '.join(split_exprs)})) AS cut")
        .where("cut IS NOT NULL")
        .groupBy(key, *(f"cut.{name}" for name in EDGE_ID_COLUMNS))
        .agg(F.expr("collect_set(struct(cut.x, cut.y)) AS cuts"))
    )


def _is_on_line_sql(endpoint_index: int) -> str:
    """Return SQL that tests if an endpoint is on the other edge's line, within rounding error."""
    _, _, target_edge = _ENDPOINT_CASES[endpoint_index]
    tolerance = f"(abs(a.x1) + abs(a.y1) + 1) * {2.0**-_POINT_BITS!r}d"
    return f"abs(sides[{endpoint_index}]) <= {tolerance} * (abs({target_edge}.x2 - {target_edge}.x1) + {target_edge}.y2 - {target_edge}.y1)"


def _intersection_coordinate_sql(axis: str) -> str:
    unrounded = (
        f"(a.{axis}1 + (a.{axis}2 - a.{axis}1) * sides[0] / (sides[0] - sides[1]))"
    )
    resolution = f"pow(2, ceil(log2(abs({unrounded}) + 1.3d)) - {_POINT_BITS})"
    return f"rint({unrounded} / {resolution}) * {resolution}"


def _split_point_sql(condition: str, target_edge: str, x: str, y: str) -> str:
    id_fields = ", ".join(f"{target_edge}.{name} AS {name}" for name in EDGE_ID_COLUMNS)
    return f"if({condition}, struct({id_fields}, {x} AS x, {y} AS y), NULL)"
