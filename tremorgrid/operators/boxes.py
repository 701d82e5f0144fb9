"""Range search over dense groups of events that avoids an all-pairs join.

Each group's bounding box is recursively bisected along every axis, but only where it partially
overlaps a probe's search range. A box that is fully within range is returned as a single match.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.operators.buckets import AXES
from tremorgrid.scratch import materialize, materialize_with_count

MAX_PAIRED_MEMBERS = 16

BOUNDING_BOX_AGGS = [
    f"{agg}({axis}) AS {agg}_{axis}" for axis in AXES for agg in ("min", "max")
]


def find_boxes_in_range(
    probes: DataFrame,
    members: DataFrame,
    agg_exprs: Sequence[str],
    partly: str,
    wholly: str,
) -> tuple[DataFrame, DataFrame]:
    """Subdivide boxes until each match is fully in range (`whole`) or too small to split.

    The string column `box` identifies the group that a member belongs to or that a probe searches.
    `partly` and `wholly` are the SQL predicates for overlap and full containment. They can use the
    probe's columns and the box's aggregates from `BOUNDING_BOX_AGGS` and `agg_exprs`.
    Returns the probes with each matching `box`, and the members with every `box` containing them.
    """
    has_extent = " OR ".join(f"min_{axis} < max_{axis}" for axis in AXES)
    child_suffix_sql = ", ".join(
        f"if({axis} - min_{axis} > max_{axis} - {axis}, '+', '-')" for axis in AXES
    )
    match_dfs, member_dfs = [], [members]
    current_members = members.withColumn("outer_box", F.col("box"))
    while True:
        boxes = materialize(
            current_members.groupBy("outer_box", "box").agg(
                *map(F.expr, ("count(*) AS box_size", *BOUNDING_BOX_AGGS, *agg_exprs))
            )
        )
        candidates, undecided_count = materialize_with_count(
            probes.withColumnRenamed("box", "outer_box")
            .join(boxes, "outer_box")
            .where(partly)
            .selectExpr(
                *probes.columns,
                f"{wholly} AS whole",
                f"NOT whole AND box_size > {MAX_PAIRED_MEMBERS} AND ({has_extent}) AS undecided",
            ),
            "undecided",
        )
        match_dfs.append(candidates.where("NOT undecided").drop("undecided"))
        if not undecided_count:
            return reduce(DataFrame.union, match_dfs), reduce(
                DataFrame.unionByName, member_dfs
            )
        probes = candidates.where("undecided").select(probes.columns)
        boxes_to_split = boxes.join(probes.select("box").distinct(), "box").drop(
            "outer_box"
        )
        current_members = materialize(
            current_members.join(boxes_to_split, "box")
            .withColumns(
                {
                    "outer_box": F.col("box"),
                    "box": F.expr(f"concat(box, {child_suffix_sql})"),
                }
            )
            .select(current_members.columns)
        )
        member_dfs.append(current_members.drop("outer_box"))
