"""Connected components and tree roots, computed in a logarithmic number of iterations.

Each iteration runs a few joins that shrink the remaining graph. Once its row count is small
enough, a single task finishes the work, which avoids many iterations over very little data.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.scratch import materialize, materialize_with_count

MAX_EDGES_IN_ONE_TASK = 100_000

_SINGLE_TASK_HOPS = 12
_BATCHES_PER_REDUCTION = 50


def with_component(
    nodes: DataFrame, key: str, links: DataFrame, in_jvm: bool = False
) -> DataFrame:
    """Add each node's connected `component`, given the links (one, other).

    An isolated node is its own component.
    """
    components = connected_components(links, in_jvm).toDF(key, "linked_to")
    return materialize(
        nodes.join(components, key, "left").selectExpr(
            *nodes.columns, f"coalesce(linked_to, {key}) AS component"
        )
    )


def connected_components(links: DataFrame, in_jvm: bool = False) -> DataFrame:
    """Label each `node` in the links (one, other) with a representative of its `component`.

    Each iteration contracts every node into its lowest-hash neighbour, which removes a constant
    fraction of the nodes regardless of graph topology (Boegeholz, Brand and Todor, 2020).
    With `in_jvm`, iteration continues until no links remain, so no Python worker is needed.
    """
    edges, edge_count = materialize_with_count(links.select("one", "other"))
    mappings = []
    while edge_count > (0 if in_jvm else MAX_EDGES_IN_ONE_TASK):
        fits_one_task = edge_count <= MAX_EDGES_IN_ONE_TASK
        find_representatives = (
            _find_min_hash_within_hops if fits_one_task else _find_min_hash_neighbours
        )
        mapping = materialize(find_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        if fits_one_task:
            edges = edges.coalesce(1)
            mapping = mapping.coalesce(1)
        for endpoint in ("one", "other"):
            edges = edges.join(mapping.toDF(endpoint, f"new_{endpoint}"), endpoint)
        edges, edge_count = materialize_with_count(
            edges.where("new_one != new_other")
            .selectExpr(
                "least(new_one, new_other) AS one",
                "greatest(new_one, new_other) AS other",
            )
            .distinct()
        )
    components = edges.toDF("node", "component")
    if edge_count:
        components = edges.coalesce(1).mapInPandas(_label_components, components.schema)
    elif mappings:
        components = mappings.pop()
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("component", "final"), "component", "left"
        )
        components = components.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def reduce_to_spanning_links(links: DataFrame) -> DataFrame:
    """Reduce the links while preserving connectivity, keeping about one per node in each task."""

    def label_in_chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        while chunk := list(islice(batches, _BATCHES_PER_REDUCTION)):
            yield from _label_components(iter(chunk))

    local_components = links.mapInPandas(
        label_in_chunks, links.toDF("node", "component").schema
    )
    return local_components.where("node != component").toDF("one", "other").distinct()


def find_tree_roots(nodes: DataFrame) -> DataFrame:
    """Add each node's `root` and `depth` to a forest of (node, parent) rows.

    A root has a null parent. This uses pointer jumping: each iteration points every node at its
    ancestor's ancestor, which doubles the distance covered.
    """
    state, unresolved_count = materialize_with_count(
        nodes.selectExpr(
            "node",
            "parent",
            "coalesce(parent, node) AS root",
            "int(parent IS NOT NULL) AS depth",
            "parent IS NOT NULL AS climbing",
        ),
        "climbing",
    )
    resolved = state.where("NOT climbing")
    while unresolved_count > MAX_EDGES_IN_ONE_TASK:
        advanced = _jump_pointers(state.where("climbing"), state)
        state, unresolved_count = materialize_with_count(
            advanced.unionByName(resolved), "climbing"
        )
        resolved = state.where("NOT climbing")
    advanced = (
        state.where("climbing")
        .repartition(1)
        .mapInPandas(_resolve_local_ancestors, state.schema)
    )
    return _jump_pointers(advanced, resolved).unionByName(resolved).drop("climbing")


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = (
        f"if(xxhash64({seed}, one) <= xxhash64({seed}, other), one, other)"
    )
    return (
        edges.selectExpr(
            f"{min_hash_endpoint} AS lower", "explode(array(one, other)) AS node"
        )
        .groupBy("node")
        .agg(F.expr(f"min_by(lower, xxhash64({seed}, lower)) AS component"))
    )


def _find_min_hash_within_hops(edges: DataFrame, seed: int) -> DataFrame:
    """Run several label propagation steps in one query. The edges must fit in a single array."""
    adjacency = (
        edges.coalesce(1)
        .selectExpr("monotonically_increasing_id() AS edge", "one", "other")
        .selectExpr("edge", "explode(array(one, other)) AS node")
        .selectExpr(
            "*", f"dense_rank() OVER (ORDER BY xxhash64({seed}, node), node) - 1 AS own"
        )
        .selectExpr("*", "int(sum(own) OVER (PARTITION BY edge) - own) AS near")
        .groupBy("own")
        .agg(F.expr("first(node) AS node"), F.expr("collect_set(near) AS near"))
        .selectExpr("sort_array(collect_list(struct(own, node, near))) AS nodes")
    )
    return adjacency.selectExpr(f"""inline(aggregate(
        sequence(1, {_SINGLE_TASK_HOPS}),
        nodes.own,
        (lowest, hop) -> transform(nodes, n ->
            least(lowest[lowest[n.own]], array_min(transform(n.near, near -> lowest[near])))),
        lowest -> transform(nodes, n ->
            named_struct('node', n.node, 'component', nodes[lowest[n.own]].node))))""")


def _jump_pointers(unresolved: DataFrame, ancestors: DataFrame) -> DataFrame:
    pairs = unresolved.alias("own").join(
        ancestors.alias("up"), F.expr("own.root = up.node")
    )
    return pairs.selectExpr(
        "own.node",
        "own.parent",
        "up.root",
        "own.depth + up.depth AS depth",
        "up.climbing",
    )


def _label_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for edges in _concat_batches(batches):
        endpoint_codes, nodes = pd.factorize(
            pd.concat([edges["one"], edges["other"]]), sort=True
        )
        labels = np.arange(len(nodes))
        src, dst = np.split(endpoint_codes, 2)
        while (src != dst).any():
            np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
            while (labels != labels[labels]).any():
                labels = labels[labels]
            src, dst = labels[src], labels[dst]
        yield pd.DataFrame({"node": nodes, "component": nodes[labels]})


def _resolve_local_ancestors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Advance each node's `root` pointer to its first ancestor outside this partition."""
    for nodes in _concat_batches(batches):
        root = nodes["root"].to_numpy(copy=True)
        depth = nodes["depth"].to_numpy(copy=True)
        pointers = pd.Index(nodes["node"]).get_indexer(root)
        while len(active := np.flatnonzero(pointers >= 0)):
            ancestor = pointers[active]
            depth[active] += depth[ancestor]
            root[active], pointers[active] = root[ancestor], pointers[ancestor]
        yield nodes.assign(root=root, depth=depth)


def _concat_batches(batches: Iterator[pd.DataFrame]) -> list[pd.DataFrame]:
    frames = list(batches)
    return [pd.concat(frames, ignore_index=True)] if frames else []
