"""Conversions between Arrow outline arrays and the flat NumPy arrays used in Python workers."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Polygon = list[np.ndarray]


class FlatOutlines(NamedTuple):
    """A batch's vertex coordinates, with the parent index of each vertex, ring and polygon."""

    x: np.ndarray
    y: np.ndarray
    ring_of: np.ndarray
    polygon_of: np.ndarray
    outline_of: np.ndarray


def flatten_outlines(outlines: pa.Array) -> FlatOutlines:
    polygons = outlines.flatten()
    rings = polygons.flatten()
    x, y = (axis.to_numpy(zero_copy_only=False) for axis in rings.flatten().flatten())
    sizes = (
        level.value_lengths().fill_null(0).to_numpy()
        for level in (rings, polygons, outlines)
    )
    return FlatOutlines(
        x, y, *(np.repeat(np.arange(len(size)), size) for size in sizes)
    )


def to_outline_array(outlines: Sequence[Sequence[Polygon] | None]) -> pa.Array:
    """Convert outlines whose rings are (n, 2) arrays to an Arrow array of the outline type."""
    polygons = [polygon for outline in outlines for polygon in outline or ()]
    rings = [ring for polygon in polygons for ring in polygon]
    x, y = np.concatenate([np.empty((0, 2)), *rings]).T
    return to_list_array(
        to_list_array(
            to_list_array(to_struct_array(x=x, y=y), list(map(len, rings))),
            list(map(len, polygons)),
        ),
        [len(outline or ()) for outline in outlines],
        pa.array([outline is None for outline in outlines], pa.bool_()),
    )


def to_list_array(
    values: pa.Array, sizes: Sequence[int], null_mask: pa.Array | None = None
) -> pa.Array:
    """Split `values` into consecutive lists of the given sizes."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values, mask=null_mask)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def run_boundaries(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of equal, non-negative values."""
    return np.flatnonzero(np.diff(values, prepend=-1)), np.flatnonzero(
        np.diff(values, append=-1)
    )
