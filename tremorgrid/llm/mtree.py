"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search in one shard.

An inner product is not a metric. But if each vector is augmented with one component that brings
its norm up to the shard's largest, `max_norm`, then a higher product means a smaller Euclidean
distance (Bachrach et al., 2014). Distances are used only to prune; results are ranked by product.
"""

from typing import NamedTuple

import numpy as np

LEAF_ENTRIES = 256

_SPLITS_PER_PAGE = 4
# Rounding errors in distances are far below this fraction of the max norm, so none can prune a result.
_TOLERANCE = 1e-6


class TreeNode(NamedTuple):
    """A node's entries. Each entry of an internal node routes to a child; a leaf has no `children`."""

    ids: np.ndarray
    vectors: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray
    children: np.ndarray


class TopKScores:
    """The running top `k` scores per query. Ties go to the smaller id; -inf marks an empty slot."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)
        self.products_computed = 0

    def improving(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        kth_score = self.scores[query_indices, -1:]
        kth_id = self.ids[query_indices, -1:]
        return (scores > kth_score) | (scores == kth_score) & (ids < kth_id)

    def add(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.scores.shape[1]
        updated_queries = np.unique(query_indices)
        query_indices = np.r_[np.repeat(updated_queries, k), query_indices]
        ids = np.r_[self.ids[updated_queries].ravel(), ids]
        scores = np.r_[self.scores[updated_queries].ravel(), scores]
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], updated_queries)[:, None]
            + np.arange(k)
        ]
        self.ids[updated_queries], self.scores[updated_queries] = (
            ids[top_indices],
            scores[top_indices],
        )


def bulk_load(ids: np.ndarray, vectors: np.ndarray) -> tuple[list[TreeNode], float]:
    """Build a tree over one or more vectors, and return its nodes, root first, and the max norm."""
    squared_norms = np.square(vectors).sum(axis=1)
    points = np.c_[vectors, np.sqrt(squared_norms.max() - squared_norms)]
    nodes: list[TreeNode] = []

    def distances_to(members: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[members] - point, axis=1)

    # A node's index is its position in this queue, which grows during iteration.
    queue = [(np.arange(len(ids)), None)]
    for members, parent in queue:
        entries, radii, partitions = members, np.zeros(len(members)), []
        if len(members) > LEAF_ENTRIES:
            partitions = _bisect_members(points, members, _SPLITS_PER_PAGE)
            entries = np.array(
                [
                    p[distances_to(p, points[p].mean(axis=0)).argmin()]
                    for p in partitions
                ]
            )
            subtrees = list(zip(partitions, entries, strict=True))
            radii = np.array(
                [
                    distances_to(partition, points[pivot]).max()
                    for partition, pivot in subtrees
                ]
            )
            queue += subtrees
        parent_distances = (
            np.zeros(len(entries))
            if parent is None
            else distances_to(entries, points[parent])
        )
        children = np.arange(len(queue) - len(partitions), len(queue))
        nodes.append(
            TreeNode(ids[entries], vectors[entries], radii, parent_distances, children)
        )
    return nodes, float(np.sqrt(squared_norms.max()))


def best_first_search(
    nodes: list[TreeNode],
    max_norm: float,
    queries: np.ndarray,
    k: int,
    exclude_ids: np.ndarray | None = None,
) -> TopKScores:
    """Return each query's exact top `k`, skipping entries that match its id in `exclude_ids`.

    Each query has its own priority queue: a row of distance lower bounds, infinite for nodes that
    are not queued. In each iteration every query pops the node with its lowest bound, and queries
    that popped the same node share one matrix product.
    """
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    scale = np.divide(max_norm, norms, out=np.zeros_like(norms), where=norms > 0)
    squared_norm_sums = np.square(max_norm) + np.square(scale * norms)

    def scores_to_distances(
        query_indices: np.ndarray | slice, scores: np.ndarray
    ) -> np.ndarray:
        cross_terms = np.full(scores.shape, -np.inf)
        np.multiply(
            2 * scale[query_indices], scores, out=cross_terms, where=scores > -np.inf
        )
        return np.sqrt(np.maximum(squared_norm_sums[query_indices] - cross_terms, 0))

    top_k = TopKScores(len(queries), k)
    queues = np.full((len(queries), len(nodes)), np.inf)
    queues[:, 0] = 0
    pivot_distances = np.zeros_like(queues)
    while True:
        search_radius = (
            scores_to_distances(slice(None), top_k.scores[:, -1:])
            + _TOLERANCE * max_norm
        )
        queues[queues > search_radius] = np.inf
        next_nodes = np.where(queues.min(axis=1) < np.inf, queues.argmin(axis=1), -1)
        if (next_nodes < 0).all():
            return top_k
        candidates = []
        for node_index in np.unique(next_nodes[next_nodes >= 0]):
            node, query_indices = nodes[node_index], np.flatnonzero(
                next_nodes == node_index
            )
            queues[query_indices, node_index] = np.inf
            # Prune entries by the triangle inequality, using only stored distances.
            lower_bounds = (
                np.abs(
                    pivot_distances[query_indices, node_index, None]
                    - node.parent_distances
                )
                - node.radii
            )
            entries = np.flatnonzero(
                (lower_bounds <= search_radius[query_indices]).any(axis=0)
            )
            ids, scores = (
                node.ids[entries],
                queries[query_indices] @ node.vectors[entries].T,
            )
            top_k.products_computed += scores.size
            if len(node.children):
                child_slots = np.ix_(query_indices, node.children[entries])
                pivot_distances[child_slots] = scores_to_distances(
                    query_indices, scores
                )
                queues[child_slots] = pivot_distances[child_slots] - node.radii[entries]
            else:
                is_candidate = top_k.improving(query_indices, ids, scores)
                if exclude_ids is not None:
                    is_candidate &= ids != exclude_ids[query_indices, None]
                rows, columns = np.nonzero(is_candidate)
                candidates.append(
                    (query_indices[rows], ids[columns], scores[rows, columns])
                )
        if candidates:
            top_k.add(*map(np.concatenate, zip(*candidates, strict=True)))


def _bisect_members(
    points: np.ndarray, members: np.ndarray, max_depth: int
) -> list[np.ndarray]:
    """Recursively split members at the median along the axis between two distant points.

    Equal halves keep the tree shallow even with duplicate vectors.
    """
    if not max_depth or len(members) <= LEAF_ENTRIES:
        return [members]
    member_points = points[members]
    pivot_a = member_points[
        np.square(member_points - member_points[0]).sum(axis=1).argmax()
    ]
    pivot_b = member_points[np.square(member_points - pivot_a).sum(axis=1).argmax()]
    halves = np.array_split(members[np.argsort(member_points @ (pivot_a - pivot_b))], 2)
    return [
        partition
        for half in halves
        for partition in _bisect_members(points, half, max_depth - 1)
    ]
