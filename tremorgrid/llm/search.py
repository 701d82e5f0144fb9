"""Exact top-k inner product search over a forest of M-trees.

Vectors are hash-partitioned by id into evenly sized shards, so duplicate vectors cannot cause
skew. Each shard's tree is stored as a table with one row (page) per node. Every query block
searches every tree, and the per-shard results are merged into a global top k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.llm.mtree import TreeNode, best_first_search, bulk_load
from tremorgrid.scratch import materialize, materialize_with_count

_NODE_SCHEMA = (
    "shard bigint, page bigint, reach double, ids array<bigint>, vectors array<double>, "
    "radii array<double>, parent_distances array<double>, children array<bigint>"
)


@dataclass(frozen=True)
class VectorIndex:
    """A sharded M-tree index. `pages` has one row per node and can be persisted like any table."""

    pages: DataFrame
    shards: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = True,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return up to `k` matches with the highest inner product per query (vec_id, embedding).

        Returns query_id, rank (1-based), vec_id and score. Ties go to the smaller vec_id. Scores
        are doubles, so they are exact for integer vectors while sums stay below 2^53. Invalid rows
        are dropped as in `build_index`. Queries are deduplicated by id, keeping the minimum
        embedding.
        """
        unique_queries, query_count = materialize_with_count(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.expr("min(embedding) AS embedding"))
        )
        num_blocks = max(math.ceil(query_count / block_rows), 1)

        def search_shard(node_table: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(node_table, query_block, k, exclude_self)

        replicated_nodes = self.pages.selectExpr(
            "*", f"explode(sequence(0L, {num_blocks - 1}L)) AS block"
        )
        replicated_queries = unique_queries.selectExpr(
            "*",
            f"pmod(xxhash64(vec_id), {num_blocks}) AS block",
            f"explode(sequence(0L, {self.shards - 1}L)) AS shard",
        )
        rank_expr = (
            "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        )
        return (
            replicated_nodes.groupBy("shard", "block")
            .cogroup(replicated_queries.groupBy("shard", "block"))
            .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
            .selectExpr("query_id", f"{rank_expr} AS rank", "vec_id", "score")
            .where(f"rank <= {k}")
        )


def build_index(vectors: DataFrame, shard_rows: int = 16_384) -> VectorIndex:
    """Index (vec_id, embedding) rows in trees of about `shard_rows` vectors each.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors are zero-padded. Duplicate rows are indexed as separate entries. Other columns are
    ignored.
    """
    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    nodes = (
        _filter_valid_vectors(vectors)
        .selectExpr("*", f"pmod(xxhash64(vec_id), {num_shards}) AS shard")
        .groupBy("shard")
        .applyInArrow(_build_shard, _NODE_SCHEMA)
    )
    return VectorIndex(materialize(nodes), num_shards)


def quantize_vectors(vectors: DataFrame, steps: int) -> DataFrame:
    """Drop invalid rows and quantise each component x to the integer floor(steps * x)."""
    quantize_expr = f"transform(embedding, x -> floor({steps} * x))"
    return _filter_valid_vectors(vectors).selectExpr(
        "vec_id", f"{quantize_expr} AS embedding"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS embedding"
    ).where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )


def _build_shard(shard: pa.Table) -> pa.Table:
    nodes, reach = bulk_load(
        shard["vec_id"].to_numpy(), _to_padded_matrix(shard["embedding"])
    )
    return pa.table(
        {
            "shard": pa.repeat(shard["shard"][0], len(nodes)),
            "page": np.arange(len(nodes)),
            "reach": np.full(len(nodes), reach),
            **{
                name: [getattr(node, name).ravel() for node in nodes]
                for name in TreeNode._fields
            },
        }
    )


def _search_shard(
    node_table: pa.Table, query_block: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not len(node_table) or not len(query_block):
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )
    node_table = node_table.sort_by("page")
    node_rows = zip(
        *(node_table[name].to_numpy() for name in TreeNode._fields), strict=True
    )
    nodes = [
        TreeNode(ids, flat.reshape(len(ids), -1), *rest)
        for ids, flat, *rest in node_rows
    ]
    query_ids = query_block["vec_id"].to_numpy()
    dim = nodes[0].vectors.shape[1]
    queries = _to_padded_matrix(query_block["embedding"], dim)[:, :dim]
    excluded_ids = query_ids if exclude_self else None
    top_k = best_first_search(
        nodes, node_table["reach"][0].as_py(), queries, k, excluded_ids
    )
    hits = np.nonzero(top_k.scores > -np.inf)
    return pa.table(
        {
            "query_id": query_ids[hits[0]],
            "vec_id": top_k.ids[hits],
            "score": top_k.scores[hits],
        }
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, min_dim: int = 1) -> np.ndarray:
    """Stack the vectors into a zero-padded matrix with one row per vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(lengths.max(), min_dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
