"""Detect duplicate events: one earthquake reported by several networks under different ids.

Enumerating all matching pairs would be quadratic for an earthquake with very many reports.
Instead, events are assigned to grid cells small enough that all members are within tolerance of
each other, and are compared with the cells' bounding boxes. If an event is within tolerance of an
entire box and differs in source from one of its members, that cell is connected, and a single link
to its representative event (`hub`) replaces all links into it. A hot cell that is only partially
in range is subdivided into smaller boxes, to which the same logic applies.
"""

import math
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.sphere import chord_km, is_valid_lon_lat, position
from tremorgrid.functions.times import to_micros
from tremorgrid.operators.boxes import (
    BOUNDING_BOX_AGGS,
    MAX_PAIRED_MEMBERS,
    find_boxes_in_range,
)
from tremorgrid.operators.buckets import AXES, SpaceTimeGrid
from tremorgrid.operators.graphs import reduce_to_spanning_links, with_component
from tremorgrid.operators.skew import salted_join
from tremorgrid.scratch import materialize, materialize_with_count

_SINGLE_SOURCE_AGG = (
    "if(min(source_name) = max(source_name), min(source_name), NULL) AS only_source"
)
_PROBE_COLUMNS = ["one", *(f"one_{name}" for name in ("source_name", *AXES))]
_IS_HOT_CELL = f"NOT whole AND cell_size > {MAX_PAIRED_MEMBERS}"


@dataclass(frozen=True)
class _MatchTolerance:
    max_gap: int
    reach: float

    def holds_sql(self, offset: str) -> str:
        """Build a SQL tolerance check from `offset`, a template in which `{v}` is the axis name."""
        time_delta, *spatial_deltas = (offset.format(v=axis) for axis in AXES)
        distance = (
            f"sqrt({' + '.join(f'{delta} * {delta}' for delta in spatial_deltas)})"
        )
        return f"({time_delta} <= {self.max_gap} AND {distance} <= {self.reach!r}d)"

    @property
    def to_member(self) -> str:
        """SQL predicate: probe event `one` is within tolerance of an event from another source."""
        return (
            f"source_name != one_source_name AND {self.holds_sql('abs({v} - one_{v})')}"
        )

    @property
    def to_part_of_box(self) -> str:
        box_in_range = self.holds_sql(
            "greatest(min_{v} - one_{v}, one_{v} - max_{v}, 0)"
        )
        return f"one_source_name IS DISTINCT FROM only_source AND {box_in_range}"

    @property
    def to_whole_box(self) -> str:
        return self.holds_sql("greatest(one_{v} - min_{v}, max_{v} - one_{v})")


def find_duplicate_groups(
    quakes: DataFrame, max_gap: timedelta = timedelta(seconds=2), max_km: float = 10.0
) -> DataFrame:
    """Return the events also reported by another network, each with its group's `preferred_id`.

    Events from different sources are linked if they are within `max_gap` and `max_km` of each
    other, and each connected component forms a group. The earliest ingested member is preferred.
    """
    tolerance = _MatchTolerance(to_micros(max_gap), chord_km(max_km))
    cell_grid = SpaceTimeGrid(
        tolerance.max_gap + 1, tolerance.reach / math.sqrt(3) * (1 - 1e-6)
    )
    events = (
        quakes.where(is_valid_lon_lat() & F.expr("source_name IS NOT NULL"))
        .withColumn("t", F.unix_micros("time_utc"))
        .select("quake_id", "source_name", "ingested_at", "t", *position())
        .withColumn("cell", cell_grid.holding())
    )
    candidates, hot_candidate_count = materialize_with_count(
        _find_candidate_cells(events, tolerance), _IS_HOT_CELL
    )
    cell_hubs = candidates.groupBy("cell").agg(
        F.expr("min(hub) FILTER (WHERE whole) AS connected_to")
    )
    members = materialize(salted_join(events, cell_hubs, ["cell"]))

    links = _links(candidates, members, tolerance)
    if hot_candidate_count:
        links = links.union(_links_into_crowds(candidates, members, tolerance))
    labelled = with_component(members, "quake_id", links)
    groups = labelled.groupBy("component").agg(
        F.expr("min_by(quake_id, struct(ingested_at, quake_id)) AS preferred_id"),
        F.expr("count(*) AS group_size"),
        F.expr("count(DISTINCT source_name) AS source_count"),
    )
    return salted_join(labelled, groups.where("group_size > 1"), ["component"]).select(
        "quake_id", "preferred_id", "group_size", "source_count"
    )


def _find_candidate_cells(events: DataFrame, tolerance: _MatchTolerance) -> DataFrame:
    """Pair each event, as `one`, with every cell that may contain a match.

    `whole` is true if the cell's entire bounding box is within tolerance of the event.
    """
    boxes = events.groupBy("cell").agg(
        *map(
            F.expr,
            (
                "min(quake_id) AS hub",
                "count(*) AS cell_size",
                _SINGLE_SOURCE_AGG,
                *BOUNDING_BOX_AGGS,
            ),
        )
    )
    bucket_grid = SpaceTimeGrid(8 * (tolerance.max_gap + 1), 8 * tolerance.reach)
    time_offsets = range(-tolerance.max_gap, tolerance.max_gap + 1)
    probes = events.select("quake_id", "source_name", *AXES, bucket_grid.key()).toDF(
        *_PROBE_COLUMNS, "bucket"
    )
    return (
        salted_join(
            probes,
            bucket_grid.around(boxes, time_offsets, tolerance.reach, "min_", "max_"),
            ["bucket"],
        )
        .where(tolerance.to_part_of_box)
        .selectExpr(
            *_PROBE_COLUMNS,
            "cell",
            "cell_size",
            "hub",
            f"{tolerance.to_whole_box} AS whole",
        )
    )


def _links(
    candidates: DataFrame, members: DataFrame, tolerance: _MatchTolerance
) -> DataFrame:
    """Build enough links to connect each group, leaving hot cells to `_links_into_crowds`."""
    connected = members.where("connected_to IS NOT NULL")
    unconnected = members.where("connected_to IS NULL")
    partial_matches = candidates.where("NOT whole").withColumnRenamed(
        "cell", "near_cell"
    )
    join_condition = F.expr(f"near_cell = cell AND {tolerance.to_member}")
    links = [
        connected.select("quake_id", "connected_to"),
        candidates.where("whole").select("one", "hub"),
        partial_matches.join(connected, join_condition, "semi").select("one", "hub"),
        partial_matches.where(f"NOT ({_IS_HOT_CELL})")
        .join(unconnected, join_condition)
        .select("one", "quake_id"),
    ]
    return reduce(DataFrame.union, links).toDF("one", "other").where("one != other")


def _links_into_crowds(
    candidates: DataFrame, members: DataFrame, tolerance: _MatchTolerance
) -> DataFrame:
    """Build spanning links into the hot cells that no event matches in full."""
    box_key_sql = "string(cell) AS box"
    box_matches, box_members = find_boxes_in_range(
        candidates.where(_IS_HOT_CELL).selectExpr(*_PROBE_COLUMNS, box_key_sql),
        members.where("connected_to IS NULL").selectExpr(
            "quake_id", "source_name", *AXES, box_key_sql
        ),
        [_SINGLE_SOURCE_AGG],
        tolerance.to_part_of_box,
        tolerance.to_whole_box,
    )
    full_matches = box_matches.where("whole")
    partial_matches = box_matches.where("NOT whole")
    connected = box_members.join(full_matches.select("box").distinct(), "box")
    hubs = materialize(connected.groupBy("box").agg(F.expr("min(quake_id) AS hub")))
    links = [
        connected.join(hubs, "box").select("quake_id", "hub"),
        full_matches.join(hubs, "box").select("one", "hub"),
        partial_matches.join(box_members, "box")
        .where(tolerance.to_member)
        .select("one", "quake_id"),
    ]
    return reduce_to_spanning_links(reduce(DataFrame.union, links).toDF("one", "other"))
