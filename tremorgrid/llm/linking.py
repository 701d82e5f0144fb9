"""Exact connected components from candidate buckets, without enumerating all pairs in a bucket.

Members are rows of (bucket, node, load), and two nodes can be linked only if they share a bucket.
`load` is a member's cost as a fraction of one task's work. Buckets that exceed one task's work are
split into blocks.

The first pass finds edges within each block. A split bucket is hash-partitioned twice, with
different salts, so a large cluster of similar nodes is connected at linear cost. The second pass
compares the nodes outside a bucket's largest component with the whole bucket. This skips only
pairs that are already connected, so the components match those of an all-pairs comparison.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.llm.frames import materialize_lookup_table
from tremorgrid.operators.graphs import with_component
from tremorgrid.scratch import materialize, materialize_with_count

# The second pass replicates a member once per block it is compared with, so its blocks are larger.
_SECOND_PASS_LOAD = 4

# Takes rows of (bucket, cell, node, component) and returns edges (one, other) between components.
# It compares only rows with the same bucket and cell, and those groups are small.
LinkFinder = Callable[[DataFrame], DataFrame]


def find_linked_components(members: DataFrame, find_edges: LinkFinder) -> DataFrame:
    """Label each `node` with its `component`, identified by one representative member.

    `find_edges` must return enough edges to connect all linked nodes within a cell.
    """
    sized_members = with_block_count(members)
    first_pass_edges = find_edges(assign_first_pass_cells(sized_members))
    components = with_component(
        members.select("node").distinct(), "node", first_pass_edges
    )

    split_members = sized_members.where("blocks > 1").join(components, "node")
    unresolved = materialize(
        split_members.select("bucket", "node", "load", "component")
    )
    second_pass_cells = assign_second_pass_cells(
        unresolved, bucket_layout(unresolved, _SECOND_PASS_LOAD)
    )
    cells, row_count = materialize_with_count(
        second_pass_cells.select("bucket", "cell", "node", "component")
    )
    if not row_count:
        return components
    merged = with_component(
        components.toDF("node", "earlier"), "earlier", find_edges(cells)
    )
    return merged.select("node", "component")


def with_block_count(members: DataFrame) -> DataFrame:
    """Add the number of `blocks` into which the first pass splits each member's bucket."""
    block_counts = materialize_lookup_table(
        members.groupBy("bucket").agg(F.expr("ceil(sum(load)) AS blocks"))
    )
    return members.join(block_counts, "bucket")


def assign_first_pass_cells(sized_members: DataFrame) -> DataFrame:
    """Assign the members returned by `with_block_count` to their first-pass cells."""
    return sized_members.selectExpr(
        "*", "explode(sequence(1, least(blocks, 2))) AS deal"
    ).selectExpr(
        "bucket",
        "array(deal, pmod(xxhash64(deal, node), blocks)) AS cell",
        "node",
        "node AS component",
    )


def bucket_layout(members: DataFrame, block_load: float) -> DataFrame:
    """Return each bucket's `largest` component and the block counts `inside` and `outside` it."""
    return materialize_lookup_table(
        members.groupBy("bucket", "component")
        .agg(F.expr(f"sum(load) / {block_load} AS load"))
        .groupBy("bucket")
        .agg(
            F.expr("max(struct(load, component)).component AS largest"),
            F.expr("ceil(max(load)) AS inside"),
            F.expr(
                "if(count(*) > 1, greatest(ceil(sum(load) - max(load)), 1), 0) AS outside"
            ),
        )
    )


def assign_second_pass_cells(members: DataFrame, layout: DataFrame) -> DataFrame:
    """Replicate members to one cell per pair of blocks that the second pass compares.

    Each block outside the largest component is paired with itself and with every other block in
    its bucket. Adds the `cell`, the member's own `block`, and whether the cell pairs that block
    with itself (`meets_itself`). A bucket missing from `layout` is treated as a single block.
    """
    block = """if(component = largest,
        outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside))"""
    paired_blocks = "sequence(0, outside - 1 + if(component = largest, 0, inside))"
    cell = "shiftleft(least(block, met), 32) + greatest(block, met)"
    return (
        members.join(layout, "bucket", "left")
        .fillna({"inside": 0, "outside": 1})
        .where("outside > 0")
        .selectExpr("*", f"{block} AS block", f"explode({paired_blocks}) AS met")
        .selectExpr(
            *members.columns, "block", f"{cell} AS cell", "block = met AS meets_itself"
        )
    )
