"""Ring cleaning.

Cleaning iterates to a fixed point, which Spark's array functions can only do in interpreted mode,
one vertex at a time. Vectorising over all vertices of an Arrow batch is many times faster.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tremorgrid.functions.arrow_outlines import (
    flatten_outlines,
    to_list_array,
    run_boundaries,
    to_struct_array,
)
from tremorgrid.functions.outlines import OUTLINE_TYPE


def clean_outline(outline: Column | str = "geom") -> Column:
    """Close all rings and remove consecutive duplicate vertices, spikes and degenerate rings.

    A polygon with a degenerate shell is dropped entirely. Intersecting rings are not repaired.
    """
    return F.arrow_udf(_clean_outlines, OUTLINE_TYPE)(outline)


def _clean_outlines(outlines: pa.Array) -> pa.Array:
    x, y, ring_ids, polygon_ids, outline_ids = flatten_outlines(outlines)
    num_rings = len(polygon_ids)
    num_polygons = len(outline_ids)
    keep_idx = _drop_duplicates_and_spikes(x + 1j * y, ring_ids)
    has_area = np.zeros(num_rings, dtype=bool)
    has_area[
        ring_ids[keep_idx][
            _is_off_first_edge_line(x[keep_idx], y[keep_idx], ring_ids[keep_idx])
        ]
    ] = True
    polygon_mask = has_area[np.searchsorted(polygon_ids, np.arange(num_polygons))]
    ring_mask = has_area & polygon_mask[polygon_ids]

    keep_idx = keep_idx[ring_mask[ring_ids[keep_idx]]]
    first, last = run_boundaries(ring_ids[keep_idx])
    closed_idx = np.insert(keep_idx, last + 1, keep_idx[first])
    ring_sizes = np.bincount(ring_ids[closed_idx], minlength=num_rings)[ring_mask]
    polygon_sizes = np.bincount(polygon_ids[ring_mask], minlength=num_polygons)[
        polygon_mask
    ]
    outline_sizes = np.bincount(outline_ids[polygon_mask], minlength=len(outlines))
    polygons = to_list_array(
        to_list_array(to_struct_array(x=x[closed_idx], y=y[closed_idx]), ring_sizes),
        polygon_sizes,
    )
    return to_list_array(polygons, outline_sizes, outlines.is_null())


def _drop_duplicates_and_spikes(points: np.ndarray, ring_ids: np.ndarray) -> np.ndarray:
    """Return the indices of the vertices to keep. Each pass rechecks only rings that changed."""
    keep_mask = np.ones(len(points), dtype=bool)
    pending = np.arange(len(points))
    while len(pending):
        vertices = points[pending]
        pending_rings = ring_ids[pending]
        first, last = run_boundaries(pending_rings)
        prev_vertices = np.roll(vertices, 1)
        next_vertices = np.roll(vertices, -1)
        prev_vertices[first], next_vertices[last] = vertices[last], vertices[first]
        drop_mask = (vertices == next_vertices) | (prev_vertices == next_vertices)
        keep_mask[pending[drop_mask]] = False
        pending = pending[~drop_mask & np.isin(pending_rings, pending_rings[drop_mask])]
    return np.flatnonzero(keep_mask)


def _is_off_first_edge_line(
    x: np.ndarray, y: np.ndarray, ring_ids: np.ndarray
) -> np.ndarray:
    """Return a mask of the vertices not collinear with the first two vertices of their ring."""
    start = np.searchsorted(ring_ids, ring_ids)
    return (x[start + 1] - x[start]) * (y - y[start]) != (y[start + 1] - y[start]) * (
        x - x[start]
    )
