"""Outline simplification to the minimum number of vertices within a distance tolerance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.operators.edges import explode_rings
from tremorgrid.session import get_default_parallelism

# The shortcut search is quadratic, so rings with more edges than this are split across tasks.
MAX_STRETCH = 4096

_MIN_VERTICES = 4
_BLOCK_CELLS = 1 << 18
_INITIAL_LOOKAHEAD = 64


def simplify_outlines(outlines: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Return the retained vertices as `key`, polygon_no, ring_no, vertex_no, lon and lat.

    Each ring keeps its endpoints and at least four vertices, and every dropped vertex is within
    `tolerance` of the segment that replaces it. The minimal vertex set is a shortest path over
    the valid shortcuts (Imai and Iri, 1988), which are found as in Chan and Chin (1996).
    """
    ring_keys = (key, "polygon_no", "ring_no")
    simplify_udf = F.arrow_udf(
        lambda lines: _simplify_lines(lines, tolerance), "array<int>"
    )
    rings = explode_rings(outlines, key)
    is_long = F.size("ring") > MAX_STRETCH + 1
    return (
        rings.where(~is_long)
        .select("*", F.explode(simplify_udf("ring")).alias("no"))
        .unionByName(_simplify_long_rings(rings.where(is_long), ring_keys, tolerance))
        .selectExpr(
            *ring_keys, "no AS vertex_no", "ring[no].x AS lon", "ring[no].y AS lat"
        )
    )


def _simplify_long_rings(
    rings: DataFrame, ring_keys: tuple[str, ...], tolerance: float
) -> DataFrame:
    """Return one row per retained vertex index `no`, splitting each ring across tasks.

    Each chunk of vertices becomes its own row and traces its rays along the whole ring. Only the
    shortest-path search runs once per ring.
    """

    def encode_rays(lines: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        encoded_rays = [
            _encode_segment_rays(
                _to_complex_points(line.values), start.as_py(), stop.as_py(), tolerance
            )
            for line, start, stop in zip(lines, starts, stops, strict=True)
        ]
        return pa.array(encoded_rays, pa.list_(pa.list_(pa.int64())))

    def find_shortest_paths(
        sizes: pa.Array, forward: pa.Array, backward: pa.Array
    ) -> pa.Array:
        paths = [
            _find_shortest_path_from_rays(
                size.as_py(), *(np.sort(rays.values.to_numpy()) for rays in ray_pair)
            )
            for size, *ray_pair in zip(sizes, forward, backward, strict=True)
        ]
        return pa.array(paths, pa.list_(pa.int32()))

    path_col = F.arrow_udf(find_shortest_paths, "array<int>")(
        F.size("ring"), "forward", "backward"
    )
    return (
        rings.selectExpr(
            "*", f"explode(sequence(0, size(ring) - 1, {MAX_STRETCH})) AS start"
        )
        .selectExpr("*", f"least(start + {MAX_STRETCH}, size(ring)) AS stop")
        .repartition(get_default_parallelism(rings.sparkSession), *ring_keys, "start")
        .withColumn(
            "rays",
            F.arrow_udf(encode_rays, "array<array<bigint>>")("ring", "start", "stop"),
        )
        .selectExpr(*ring_keys, "rays", "if(start = 0, ring, NULL) AS ring")
        .groupBy(*ring_keys)
        .agg(
            F.expr("first(ring, true) AS ring"),
            F.expr("flatten(collect_set(rays[0])) AS forward"),
            F.expr("flatten(collect_set(rays[1])) AS backward"),
        )
        .select(*ring_keys, "ring", F.explode(path_col).alias("no"))
    )


def _to_complex_points(vertices: pa.Array) -> np.ndarray:
    x, y = (axis.to_numpy() for axis in vertices.flatten())
    return x + 1j * y


def _simplify_lines(lines: pa.Array, tolerance: float) -> pa.Array:
    """Return each line's retained vertex indices, batching equal-size lines for vectorization."""
    points = _to_complex_points(lines.flatten())
    sizes = lines.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    paths = [range(size) for size in sizes]
    for size in np.unique(sizes[sizes > _MIN_VERTICES]).tolist():
        line_indices = np.flatnonzero(sizes == size)
        batch_size = max(1, _BLOCK_CELLS // size**2)
        for batch in np.split(
            line_indices, range(batch_size, len(line_indices), batch_size)
        ):
            shortcuts = _compute_shortcut_mask(
                points[starts[batch, None] + np.arange(size)], tolerance
            )
            for line_idx, adjacency in zip(batch, shortcuts, strict=True):
                paths[line_idx] = _find_shortest_path(adjacency, _MIN_VERTICES)
    return pa.array([list(path) for path in paths], pa.list_(pa.int32()))


def _encode_segment_rays(
    line: np.ndarray, start: int, stop: int, tolerance: float
) -> list[np.ndarray]:
    """Return the run-length encoded forward and backward ray masks for vertices [start, stop)."""
    backward = _run_length_encode_rays(
        line[::-1], len(line) - stop, len(line) - start, tolerance
    )
    return [_run_length_encode_rays(line, start, stop, tolerance), backward]


def _run_length_encode_rays(
    line: np.ndarray, start: int, stop: int, tolerance: float
) -> np.ndarray:
    """Run-length encode rows [start, stop) of `_compute_ray_mask`.

    Returns the flat indices i * (size + 1) + j at which the value changes. The lookahead grows
    until no vertex in the block has a feasible direction left, or it reaches the end of the line.
    """
    transitions = []
    offset = start
    lookahead = _INITIAL_LOOKAHEAD
    while offset < stop:
        rows = min(max(1, _BLOCK_CELLS // lookahead), lookahead // 4, stop - offset)
        mask, is_feasible = _compute_ray_mask_rows(
            line[None, offset : offset + lookahead], rows, tolerance
        )
        if is_feasible[..., -1].any() and offset + lookahead < len(line):
            lookahead *= 2
            continue
        i, j = np.nonzero(np.diff(mask[0], axis=1, prepend=False, append=False))
        transitions.append((offset + i) * (len(line) + 1) + offset + j)
        offset = offset + rows
        lookahead = int(is_feasible.sum(axis=2).max()) + _INITIAL_LOOKAHEAD
    return np.concatenate(transitions)


def _find_shortest_path_from_rays(
    size: int, forward: np.ndarray, backward: np.ndarray
) -> list[int]:
    """Find the shortest path of at least `_MIN_VERTICES` vertices over shortcuts in both ray masks.

    `costs[n, j]` is the edge count of the shortest path to vertex j with at least n edges.
    """
    costs = np.full((_MIN_VERTICES, size), size)
    costs[0, 0] = 0
    predecessors = np.zeros_like(costs)
    for target in range(1, size):
        row_offset = (size - 1 - target) * (size + 1)
        runs = (
            backward[
                slice(*np.searchsorted(backward, [row_offset, row_offset + size + 1]))
            ]
            - row_offset
        )
        sources = (
            size
            - 1
            - np.concatenate([np.arange(*run) for run in runs.reshape(-1, 2)])[::-1]
        )
        sources = sources[
            np.searchsorted(forward, sources * (size + 1) + target, "right") & 1 == 1
        ]
        for min_edges in range(_MIN_VERTICES):
            prev_costs = costs[max(min_edges - 1, 0)]
            predecessors[min_edges, target] = best_source = sources[
                prev_costs[sources].argmin()
            ]
            costs[min_edges, target] = prev_costs[best_source] + 1
    path = [size - 1]
    while path[-1]:
        path.append(int(predecessors[max(_MIN_VERTICES - len(path), 0), path[-1]]))
    return path[::-1]


def _compute_shortcut_mask(lines: np.ndarray, tolerance: float) -> np.ndarray:
    """Return a [line, i, j] mask of valid shortcuts.

    An entry is true if i < j and all vertices in between are within `tolerance` of the segment
    from vertex i to j.
    """
    backward = _compute_ray_mask(lines[:, ::-1], tolerance)[:, ::-1, ::-1]
    return _compute_ray_mask(lines, tolerance) & backward.transpose(0, 2, 1)


def _compute_ray_mask(lines: np.ndarray, tolerance: float) -> np.ndarray:
    """Return a [line, i, j] mask of valid rays.

    An entry is true if i < j and all vertices in between are within `tolerance` of the ray from
    vertex i through j. Each vertex defines a wedge of feasible directions, and the wedges are
    intersected along the line.
    """
    num_lines, size = lines.shape
    mask = np.zeros((num_lines, size, size), dtype=bool)
    rows = max(1, _BLOCK_CELLS // lines.size)
    for offset in range(0, size - 1, rows):
        mask[:, offset : offset + rows, offset:], _ = _compute_ray_mask_rows(
            lines[:, offset:], rows, tolerance
        )
    return mask


def _compute_ray_mask_rows(
    lines: np.ndarray, rows: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first `rows` rows of `_compute_ray_mask`, and whether the wedge at j is non-empty."""
    offsets = lines[:, None, :] - lines[:, :rows, None]
    distances = np.abs(offsets)
    is_later = np.triu(np.ones(offsets.shape[1:], dtype=bool), 1)
    is_constraint = is_later & (distances > tolerance)
    heading = np.take_along_axis(
        offsets, is_constraint.argmax(axis=2)[..., None], axis=2
    )
    angles = np.angle(offsets * heading.conj())
    half_widths = np.arcsin(tolerance * (1 - 1e-9) / np.maximum(distances, tolerance))
    half_widths[~is_constraint] = np.inf
    low = np.maximum.accumulate(angles - half_widths, axis=2)
    high = np.minimum.accumulate(angles + half_widths, axis=2)
    has_direction = (distances > 0) | np.isinf(low)
    return is_later & has_direction & (low <= angles) & (angles <= high), low <= high


def _find_shortest_path(adjacency: np.ndarray, min_vertices: int) -> list[int]:
    """Use BFS to find the shortest first-to-last path with at least `min_vertices` vertices."""
    target = len(adjacency) - 1
    layers = [np.arange(target + 1) == 0]
    visited = np.zeros(target + 1, dtype=bool)
    while not visited[target]:
        layers.append(adjacency[layers[-1]].any(axis=0) & ~visited)
        if len(layers) >= min_vertices:
            visited |= layers[-1]
    path = [target]
    for layer in reversed(layers[:-1]):
        path.append(int((layer & adjacency[:, path[-1]]).argmax()))
    return path[::-1]
