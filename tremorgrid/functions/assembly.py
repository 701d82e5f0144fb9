"""Polygon assembly from unordered edges and rings, one outline at a time in Python workers."""

import cmath
from collections import Counter, defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorgrid.functions.arrow_outlines import Polygon, to_outline_array
from tremorgrid.functions.outlines import OUTLINE_TYPE


def assemble_outline(edge_coords: str) -> Column:
    """Build the outline whose interior lies to the left of the given directed edges.

    `edge_coords` is a flat array holding x1, y1, x2, y2 for each edge.
    """
    return F.arrow_udf(_assemble_outlines, OUTLINE_TYPE)(
        F.expr(f"coalesce({edge_coords}, array())")
    )


def ring_area(ring: np.ndarray) -> float:
    """Return the signed area of an (n, 2) vertex array, positive if counter-clockwise."""
    x, y = (ring - ring[0]).T
    return float((x[:-1] * y[1:] - x[1:] * y[:-1]).sum()) / 2


def nest_rings(
    shells: Sequence[np.ndarray], holes: Sequence[np.ndarray]
) -> list[Polygon]:
    """Assign each hole to its smallest enclosing shell. Unmatched holes become shells."""
    polygons = [[shell] for shell in shells]
    sorted_by_area = (
        sorted(polygons, key=lambda polygon: abs(ring_area(polygon[0])))
        if holes
        else []
    )
    for hole in holes:
        for polygon in sorted_by_area:
            if _shell_contains_hole(polygon[0], hole):
                polygon.append(hole)
                break
        else:
            polygons.append([hole])
    return polygons


def _shell_contains_hole(shell: np.ndarray, hole: np.ndarray) -> bool:
    """Test containment using the hole's first vertex or edge midpoint not on the shell."""
    (x1, y1), (x2, y2) = shell.T, np.roll(shell, -1, axis=0).T
    for x, y in np.concatenate([hole, (hole[:-1] + hole[1:]) / 2]):
        side = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if not np.any((side == 0) & ((x - x1) * (x - x2) + (y - y1) * (y - y2) <= 0)):
            crossings = ((y1 > y) != (y2 > y)) & ((side > 0) == (y2 > y1))
            return bool(crossings.sum() % 2)
    return True


def _assemble_outlines(edge_coords: pa.Array) -> pa.Array:
    edge_arrays = (
        coords.values.to_numpy().view(complex).reshape(-1, 2) for coords in edge_coords
    )
    return to_outline_array(
        [_trace_polygons(_snap_endpoints(edges)) for edges in edge_arrays]
    )


def _snap_endpoints(edges: np.ndarray) -> np.ndarray:
    """Snap dangling endpoints together where two edges rounded an intersection differently."""
    starts, ends = (Counter(points.tolist()) for points in edges.T)
    dangling_starts = list((starts - ends).elements())
    for dangling_end in (ends - starts).elements():
        nearest = dangling_starts.pop(
            np.abs(np.array(dangling_starts) - dangling_end).argmin()
        )
        edges = np.where(edges == dangling_end, nearest, edges)
    return edges[edges[:, 0] != edges[:, 1]]


def _trace_polygons(edges: np.ndarray) -> list[Polygon]:
    """Trace directed edges, with complex numbers as endpoints, into polygons with simple rings.

    At a vertex with several outgoing edges, taking the sharpest left turn stays on the same face.
    A ring is closed as soon as the path revisits a vertex.
    """
    successors = defaultdict(list)
    for start, end in edges[np.lexsort(edges.T[::-1])].tolist():
        successors[start].append(end)
    shells, holes = [], []
    for current in list(successors):
        path, heading = {current: None}, 1
        while successors[current]:
            turn_angles = [
                cmath.phase((end - current) / heading) for end in successors[current]
            ]
            next_vertex = successors[current].pop(turn_angles.index(max(turn_angles)))
            current, heading = next_vertex, next_vertex - current
            if current in path:
                cycle = [current]
                while (vertex := path.popitem()[0]) != current:
                    cycle.append(vertex)
                ring = np.array([current, *reversed(cycle)]).view(float).reshape(-1, 2)
                if area := ring_area(ring):
                    (shells if area > 0 else holes).append(ring)
            path[current] = None
    return nest_rings(shells, holes)
