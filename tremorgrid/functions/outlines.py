"""Planar geometry expressions that operate on a single outline (multipolygon).

An outline is an array of polygons, a polygon is an array of rings with the shell first, and a ring
is an array of (x, y) vertices. Rings may use either winding order and are implicitly closed.

Functions ending in `_sql` return SQL text, for use inside the lambda of a larger expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_TYPE = "struct<x:double,y:double>"
OUTLINE_TYPE = f"array<array<array<{POINT_TYPE}>>>"

POINT_FROM_LON_LAT = "named_struct('x', lon, 'y', lat)"


def polygon_count(outline: str = "geom") -> Column:
    return F.expr(f"coalesce(array_size({outline}), 0)")


def hole_count(outline: str = "geom") -> Column:
    return F.expr(
        f"coalesce(array_size(flatten({outline})) - array_size({outline}), 0)"
    )


def vertex_count(outline: str = "geom") -> Column:
    return F.expr(f"coalesce(array_size(flatten(flatten({outline}))), 0)")


def bounds(vertices: str) -> list[Column]:
    """Return the bounding box of a vertex array as the columns min_x, min_y, max_x and max_y."""
    return [
        F.expr(f"array_{agg}(({vertices}).{axis})").alias(f"{agg}_{axis}")
        for agg in ("min", "max")
        for axis in "xy"
    ]


def perimeter(outline: str = "geom") -> Column:
    """Return the total length of all rings."""
    length = f"""aggregate({ring_edges_sql("ring")}, total,
        (so_far, e) -> so_far + hypot(e.b.x - e.a.x, e.b.y - e.a.y))"""
    return F.expr(
        f"coalesce(aggregate(flatten({outline}), 0d, (total, ring) -> {length}), 0d)"
    )


def signed_area(outline: str = "geom") -> Column:
    """Return the sum of the signed ring areas, where counter-clockwise rings are positive."""
    total = f"aggregate(flatten({outline}), 0d, (total, ring) -> total + {ring_area_sql('ring')})"
    return F.expr(f"coalesce({total}, 0d)")


def polygon_areas(outline: str = "geom") -> Column:
    """Return an array with the area of each polygon, excluding its holes."""
    area_term = f"if(ring_no = 0, 1, -1) * abs({ring_area_sql('ring')})"
    return F.expr(
        f"""transform({outline}, polygon -> aggregate(
        transform(polygon, (ring, ring_no) -> {area_term}), 0d, (total, area) -> total + area))"""
    )


def contains(outline: str, x: str, y: str) -> Column:
    """Check whether a valid outline strictly contains a point, excluding boundaries and holes.

    This scans every edge. To join many points to many outlines, use `OutlineIndex`.
    """
    crossing = ray_crossing_sql(x, y, "e.a.x", "e.a.y", "e.b.x", "e.b.y")
    crossing_count = f"""aggregate(flatten({outline}), 0,
        (total, ring) -> aggregate({ring_edges_sql("ring")}, total, (n, e) -> n + {crossing}))"""
    return F.expr(f"{crossing_count} % 2 <=> 1")


def interior_point(polygon: str) -> Column:
    """Return a point strictly inside a valid polygon.

    A horizontal scanline through the widest vertical gap between vertices touches no vertex, so
    its crossings pair up into interior intervals. The result is the midpoint of the longest one.
    """
    sorted_ys = f"array_sort(flatten({polygon}).y)"
    edges = f"flatten(transform({polygon}, ring -> {ring_edges_sql('ring')}))"
    crossings = f"""array_sort(transform(filter({edges}, e -> (e.a.y > level) != (e.b.y > level)),
        e -> e.a.x + (level - e.a.y) / (e.b.y - e.a.y) * (e.b.x - e.a.x)))"""
    midpoint = (
        f"named_struct('x', {_widest_gap_midpoint_sql(crossings, every=2)}, 'y', level)"
    )
    return F.expr(
        _let_sql("level", _widest_gap_midpoint_sql(sorted_ys, every=1), midpoint)
    )


def orient_outline(outline: str = "geom") -> Column:
    """Normalise the winding order to counter-clockwise shells and clockwise holes."""
    needs_reversal = f"if(ring_no = 0, 1, -1) * {ring_area_sql('ring')} < 0"
    return F.expr(
        f"""transform({outline},
        polygon -> transform(polygon, (ring, ring_no) -> if({needs_reversal}, reverse(ring), ring)))"""
    )


def as_wkt(outline: str = "geom") -> Column:
    """Format the outline as a Well-Known Text (WKT) multipolygon."""

    def format_list(items: str, var_name: str, item_sql: str) -> str:
        return f"concat('(', array_join(transform({items}, {var_name} -> {item_sql}), ', '), ')')"

    ring = format_list("ring", "v", "concat(string(v.x), ' ', string(v.y))")
    polygons = format_list(outline, "polygon", format_list("polygon", "ring", ring))
    return F.expr(
        f"concat('MULTIPOLYGON ', if(array_size({outline}) = 0, 'EMPTY', {polygons}))"
    )


def map_vertices_sql(outline: str, expression: str) -> str:
    """Replace each vertex `v` with `expression`, preserving the outline's nesting."""
    return f"""transform({outline},
        polygon -> transform(polygon, ring -> transform(ring, v -> {expression})))"""


def ring_edges_sql(ring: str) -> str:
    """Return the ring's edges as (a, b) structs, including the last-to-first closing edge."""
    next_vertices = f"concat(slice({ring}, 2, size({ring})), slice({ring}, 1, 1))"
    edges_type = f"array<struct<a:{POINT_TYPE},b:{POINT_TYPE}>>"
    return f"CAST(arrays_zip({ring}, {next_vertices}) AS {edges_type})"


def ring_area_sql(ring: str) -> str:
    """Return the signed area by the shoelace formula, positive for a counter-clockwise ring."""
    cross_product = orientation_sql(f"{ring}[0]", "e.a", "e.b")
    return f"aggregate({ring_edges_sql(ring)}, 0d, (twice, e) -> twice + {cross_product}) / 2"


def orientation_sql(a: str, b: str, c: str) -> str:
    """Return a cross product: positive if `c` is left of the line `a` to `b`, zero if on it."""
    return side_sql(f"{c}.x", f"{c}.y", f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y")


def side_sql(x: str, y: str, x1: str, y1: str, x2: str, y2: str) -> str:
    """Return a cross product: positive if (x, y) is left of the directed edge, 0 if collinear."""
    return f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def ray_crossing_sql(x: str, y: str, x1: str, y1: str, x2: str, y2: str) -> str:
    """Return 1 if an eastward ray from (x, y) crosses the edge, 0 if not, null if it starts on it."""
    upward = upward_ray_crossing_sql(x, y, x1, y1, x2, y2)
    downward = upward_ray_crossing_sql(x, y, x2, y2, x1, y1)
    return f"if({y1} <= {y2}, {upward}, {downward})"


def upward_ray_crossing_sql(x: str, y: str, x1: str, y1: str, x2: str, y2: str) -> str:
    """Compute `ray_crossing_sql` for an edge with y1 <= y2.

    Always measuring from the lower endpoint gives polygons sharing an edge bit-identical results.
    """
    side = side_sql(x, y, x1, y1, x2, y2)
    return f"""CASE
        WHEN {y} < {y1} OR {y} > {y2} OR ({x} > {x1} AND {x} > {x2}) THEN 0
        WHEN ({x} < {x1} AND {x} < {x2}) OR {side} > 0 THEN if({y} < {y2}, 1, 0)
        WHEN {side} < 0 THEN 0 END"""


def _widest_gap_midpoint_sql(sorted_values: str, every: int) -> str:
    """Return the midpoint of the widest gap between adjacent values, checking every n-th gap."""
    gaps = f"""transform(sequence(0, greatest(size(stops) - 2, 0), {every}), i -> named_struct(
        'width', get(stops, i + 1) - get(stops, i),
        'middle', (get(stops, i) + get(stops, i + 1)) / 2))"""
    return _let_sql("stops", sorted_values, f"array_max({gaps}).middle")


def _let_sql(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"
