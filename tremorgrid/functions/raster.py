"""A per-outline grid index for exact, constant-time point-in-polygon tests.

A point is inside a polygon when an eastward ray from it crosses an odd number of edges. Most grid
cells intersect no edge and are entirely inside or outside. Boundary cells store their own edges
and summarise the rest: the edges entirely east of a cell form chains, and a ray crosses a chain an
odd number of times exactly when the chain's endpoints lie on opposite sides of it. `parity` holds
the parity of those crossings for a ray along the top of the cell. A lower ray differs only where a
chain ends within the cell's row. At that point the chain connects to one of the cell's own edges,
which stores the y coordinate as `exit_y`.

Grids are built once per outline with NumPy. Point lookups run in the JVM.
"""

import math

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
from tremorgrid.functions.outlines import upward_ray_crossing_sql

_CELLS_PER_VERTEX = 3
VERTICES_PER_SLICE = 100_000

_EDGE_TYPE = "struct<x1:double,y1:double,x2:double,y2:double,exit_y:double>"
# Each cell is an index into `contents`, which holds one part per polygon in the cell, or -1 for an
# exterior cell. All interior cells share index 0, a part with odd parity and no edges.
_RASTER_TYPE = f"""struct<west:double,south:double,step:double,width:int,cells:array<int>,
    contents:array<array<struct<parity:int,edges:array<{_EDGE_TYPE}>>>>>"""


def rasterize_outline(outline: str = "geom") -> Column:
    """Build the grid for a non-null, non-empty outline. Its size scales with the vertex count."""
    return F.arrow_udf(_rasterize_in_slices, _RASTER_TYPE)(outline)


def lookup_cell_parts(raster: str, x: str, y: str) -> Column:
    """Return the parts in the point's cell, or null for an exterior cell.

    The point must be within the outline's bounding box.
    """
    column = f"floor(({x} - {raster}.west) / {raster}.step)"
    row = f"floor(({y} - {raster}.south) / {raster}.step)"
    cell = f"int({row} * {raster}.width + {column})"
    return F.expr(f"get({raster}.contents, get({raster}.cells, {cell}))")


def parts_contain_point(parts: str, x: str, y: str) -> Column:
    """Return true if the point is inside, false if outside and null if on the boundary.

    `parts` is the result of `lookup_cell_parts` for the point. A point is inside if any polygon
    contains it by the even-odd rule and it lies on none of that polygon's rings.
    """
    crossing = upward_ray_crossing_sql(x, y, "e.x1", "e.y1", "e.x2", "e.y2")
    has_odd_crossings = f"""exists({parts}, part -> aggregate(
        part.edges, part.parity, (n, e) -> n + if(e.exit_y > {y}, 1, 0) + {crossing}) % 2 = 1)"""
    return F.expr(
        f"{parts} IS NOT NULL AND (size({parts}[0].edges) = 0 OR {has_odd_crossings})"
    )


def _rasterize_in_slices(outlines: pa.Array) -> pa.Array:
    """Process a batch in slices, since the intermediate arrays are many times the input size."""
    num_slices = 1 + len(outlines.flatten(recursive=True)) // VERTICES_PER_SLICE
    slice_size = math.ceil(len(outlines) / num_slices)
    starts = range(0, len(outlines), slice_size)
    return pa.concat_arrays(
        [_rasterize(outlines.slice(start, slice_size)) for start in starts]
    )


def _rasterize(outlines: pa.Array) -> pa.Array:
    x, y, ring_ids, polygon_ids, outline_ids = flatten_outlines(outlines)
    polygon = polygon_ids[ring_ids]
    outline = outline_ids[polygon]
    low, high = _upward_edges(y, ring_ids)

    west, south, step = _compute_grid(x, y, low, high, outline)
    column = np.floor((x - west[outline]) / step[outline]).astype(np.int64)
    row = np.floor((y - south[outline]) / step[outline]).astype(np.int64)
    width, height = (
        np.maximum.reduceat(v, run_boundaries(outline)[0]) + 1 for v in (column, row)
    )
    grid_sizes = width * height
    cell_offsets = np.cumsum(grid_sizes) - grid_sizes

    edge, cell_column, cell_row = _edge_bbox_cells(column, row, low, high)
    cell = cell_offsets[outline[edge]] + cell_row * width[outline[edge]] + cell_column
    cell_order = np.argsort(cell, kind="stable")
    edge, cell_column, cell_row, cell = (
        v[cell_order] for v in (edge, cell_column, cell_row, cell)
    )
    low, high = low[edge], high[edge]
    crosses_top = (cell_column == np.minimum(column[low], column[high])) & (
        cell_row < row[high]
    )
    exit_masks = [
        (column[end] > cell_column) & (row[end] == cell_row) for end in (low, high)
    ]
    exit_y = np.select(exit_masks, [y[low], y[high]], -np.inf)
    edges = to_struct_array(x1=x[low], y1=y[low], x2=x[high], y2=y[high], exit_y=exit_y)

    # Group the edges into parts, one per (cell, polygon) pair.
    first, last = run_boundaries(cell * len(outline_ids) + polygon[edge])
    top_crossings = np.add.reduceat(crosses_top, first, dtype=np.int32)
    parity, is_inside = _sweep_rows(
        cell[first], polygon[edge[first]], top_crossings, grid_sizes.sum()
    )
    cells, contents = _build_cell_contents(
        cell[first], outline[edge[first]], parity, edges, last - first + 1, is_inside
    )
    return to_struct_array(
        west=west,
        south=south,
        step=step,
        width=width.astype(np.int32),
        cells=to_list_array(pa.array(cells), grid_sizes),
        contents=contents,
    )


def _upward_edges(y: np.ndarray, ring_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the lower and upper endpoints of each vertex's outgoing edge."""
    vertex_idx = np.arange(len(y))
    next_idx = vertex_idx + 1
    first, last = run_boundaries(ring_ids)
    next_idx[last] = first
    is_upward = y <= y[next_idx]
    return np.where(is_upward, vertex_idx, next_idx), np.where(
        is_upward, next_idx, vertex_idx
    )


def _compute_grid(
    x: np.ndarray, y: np.ndarray, low: np.ndarray, high: np.ndarray, outline: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each outline's grid origin (south-west corner) and cell size.

    The cell size is at least half the RMS edge length, so long edges do not span too many cells.
    """
    starts = run_boundaries(outline)[0]
    vertex_counts = np.bincount(outline)
    west = np.minimum.reduceat(x, starts)
    south = np.minimum.reduceat(y, starts)
    width = np.maximum.reduceat(x, starts) - west
    height = np.maximum.reduceat(y, starts) - south
    target_cells = _CELLS_PER_VERTEX * vertex_counts
    squared_lengths = (x[high] - x[low]) ** 2 + (y[high] - y[low]) ** 2
    rms_length = np.sqrt(np.add.reduceat(squared_lengths, starts) / vertex_counts)
    step = np.max(
        [
            np.sqrt(width * height / target_cells),
            (width + height) / target_cells,
            rms_length / 2,
        ],
        axis=0,
    )
    return west, south, np.where(step > 0, step, 1.0)


def _edge_bbox_cells(
    column: np.ndarray, row: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (edge, column, row) arrays covering every cell in each edge's bounding box."""
    widths = np.abs(column[high] - column[low]) + 1
    counts = widths * (row[high] - row[low] + 1)
    edge = np.repeat(np.arange(len(counts)), counts)
    row_offset, column_offset = np.divmod(
        np.arange(len(edge)) - (np.cumsum(counts) - counts)[edge], widths[edge]
    )
    return (
        edge,
        np.minimum(column[low], column[high])[edge] + column_offset,
        row[low][edge] + row_offset,
    )


def _sweep_rows(
    cell: np.ndarray, polygon: np.ndarray, top_crossings: np.ndarray, cell_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each part's parity and a mask of the cells entirely inside any polygon.

    A polygon crosses the top of a row an even number of times, so the crossings west and east of
    a point have the same parity. One cumulative sum therefore covers all rows and polygons.
    """
    order = np.argsort(polygon, kind="stable")
    parity = np.empty(len(order), dtype=np.int32)
    parity[order] = np.cumsum(top_crossings[order]) % 2
    span_starts = np.flatnonzero(parity[order])
    entry_counts = np.bincount(cell[order[span_starts]] + 1, minlength=cell_count)
    exit_counts = np.bincount(cell[order[span_starts + 1]], minlength=cell_count)
    return parity, np.cumsum(entry_counts - exit_counts) > 0


def _build_cell_contents(
    cell: np.ndarray,
    outline: np.ndarray,
    parity: np.ndarray,
    edges: pa.Array,
    edge_counts: np.ndarray,
    is_inside: np.ndarray,
) -> tuple[np.ndarray, pa.Array]:
    """Group the parts by cell and outline, prepending each outline's shared interior part."""
    first, last = run_boundaries(cell)
    first_cell, last_cell = run_boundaries(outline[first])
    cells = np.full(len(is_inside), -1, dtype=np.int32)
    cells[cell[first]] = 1 + np.arange(len(first)) - first_cell[outline[first]]
    cells[is_inside] = 0
    parts = to_struct_array(
        parity=np.insert(parity, first[first_cell], 1),
        edges=to_list_array(edges, np.insert(edge_counts, first[first_cell], 0)),
    )
    parts_by_cell = to_list_array(parts, np.insert(last - first + 1, first_cell, 1))
    return cells, to_list_array(parts_by_cell, last_cell - first_cell + 2)
