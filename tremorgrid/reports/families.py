"""Group events into aftershock families.

In dense regions, nearly every event's parent occurs shortly before it. The search therefore starts
with a time window short enough to hold few events, and widens it only for unmatched events. Each
event's initial window is chosen from its local density, so few events need more than one pass.
"""

from collections.abc import Iterator
from datetime import timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.sphere import chord_km, chord_sql, is_valid_lon_lat, position
from tremorgrid.functions.times import WEEK, to_micros
from tremorgrid.operators.boxes import find_boxes_in_range
from tremorgrid.operators.buckets import AXES, SpaceTimeGrid
from tremorgrid.operators.graphs import find_tree_roots
from tremorgrid.operators.skew import salted_join
from tremorgrid.scratch import materialize, materialize_with_metrics

# A bucket with more events than this is considered hot and needs a shorter initial window.
MAX_EVENTS_PER_BUCKET = 400

_WINDOW_GROWTH = 16
# Events with equal values in these columns share a parent and are equivalent parent candidates.
_EVENT_KEY_COLUMNS = ["mag", "t", "lon", "lat"]
# SQL templates for the distance from an event to a bounding box along axis `v`.
_MIN_BOX_DISTANCE_TEMPLATE = "greatest(min_{v} - {v}, {v} - max_{v}, 0)"
_MAX_BOX_DISTANCE_TEMPLATE = "greatest({v} - min_{v}, max_{v} - {v})"


class _SearchLevel(NamedTuple):
    """One search level: its grid, hot buckets (`crowds`) and events starting here (`starters`)."""

    buckets: SpaceTimeGrid
    crowds: DataFrame | None
    starters: DataFrame


def assign_aftershock_families(
    quakes: DataFrame, max_age: timedelta = WEEK, max_km: float = 10.0
) -> DataFrame:
    """Trace each event back to its main shock, the root of its chain of parents."""
    parent_ids = find_parent_ids(quakes, max_age, max_km)
    with_roots = materialize(find_tree_roots(parent_ids.toDF("node", "parent")))
    return salted_join(
        with_roots, with_roots.groupBy("root").count(), ["root"]
    ).selectExpr(
        "node AS quake_id",
        "parent AS parent_id",
        "root AS root_id",
        "depth AS generation",
        "count AS family_size",
    )


def find_parent_ids(
    quakes: DataFrame, max_age: timedelta = WEEK, max_km: float = 10.0
) -> DataFrame:
    """Return `quake_id` and a nullable `parent_id` for events with valid coordinates and magnitude.

    An event's parent is the latest earlier event of equal or greater magnitude that is within
    `max_km` and at most `max_age` older. Ties are broken by the smallest id.
    """
    valid_events = quakes.where(is_valid_lon_lat() & F.expr("mag IS NOT NULL"))
    keyed_events = valid_events.withColumn("t", F.unix_micros("time_utc")).select(
        "quake_id", *_EVENT_KEY_COLUMNS
    )
    parents = _search_parents(keyed_events, to_micros(max_age), chord_km(max_km))
    return salted_join(keyed_events, parents, _EVENT_KEY_COLUMNS, "left").select(
        "quake_id", "parent_id"
    )


def _search_parents(events: DataFrame, max_age: int, reach: float) -> DataFrame:
    """Return the `parent_id` for each distinct event key that has a parent."""
    candidates = materialize(
        events.groupBy(_EVENT_KEY_COLUMNS)
        .agg(F.expr("min(quake_id) AS quake_id"))
        .select("*", *position())
    )
    levels = list(_iter_search_levels(candidates, max_age, reach))
    carried_over = []
    parents_by_level = []
    finer_level = levels[-1]
    for level in reversed(levels):
        window = min(level.buckets.period, max_age)
        unmatched = reduce(DataFrame.unionByName, carried_over, level.starters)
        parents = (
            _pairs(unmatched, candidates, window, reach, level.buckets, finer_level)
            .where("parent_mag >= mag")
            .groupBy(_EVENT_KEY_COLUMNS)
            .agg(
                F.expr(
                    "min(struct(-parent_t, parent_quake_id)).parent_quake_id AS parent_id"
                )
            )
        )
        if window < max_age:
            parents = materialize(parents)
            unmatched = unmatched.join(parents, _EVENT_KEY_COLUMNS, "anti")
            carried_over = [
                materialize(unmatched.withColumn("searched", F.expr(f"{window}L")))
            ]
        parents_by_level.append(parents)
        finer_level = level
    return reduce(DataFrame.union, parents_by_level)


def _iter_search_levels(
    events: DataFrame, max_age: int, reach: float
) -> Iterator[_SearchLevel]:
    """Yield search levels from coarse to fine, until no hot bucket can be split further by time."""
    grid = SpaceTimeGrid(1 << (max_age - 1).bit_length(), 2 * reach)
    pending = events.drop("quake_id").selectExpr("*", "0L AS searched")
    is_hot = f"members > {MAX_EVENTS_PER_BUCKET}"
    while True:
        busy_buckets, metrics = materialize_with_metrics(
            events.groupBy(grid.key().alias("crowd"))
            .agg(
                F.expr("count(*) AS members"),
                F.expr("max(mag) AS max_mag"),
                F.expr("max(t) AS max_t"),
                *(F.expr(f"min({axis}) AS {axis}") for axis in AXES),
            )
            .where(f"members * {_WINDOW_GROWTH} > {MAX_EVENTS_PER_BUCKET}"),
            crowds=F.expr(f"count_if({is_hot})"),
            divisible=F.expr(f"any({is_hot} AND t < max_t)"),
        )
        hot_buckets = busy_buckets.where(is_hot) if metrics["crowds"] else None
        if not metrics["divisible"] or grid.period < _WINDOW_GROWTH:
            yield _SearchLevel(grid, hot_buckets, pending)
            return
        flagged = materialize(
            pending.join(
                busy_buckets.select("crowd"), grid.key() == F.col("crowd"), "left"
            ).selectExpr(*pending.columns, "crowd IS NOT NULL AS is_busy")
        )
        yield _SearchLevel(
            grid, hot_buckets, flagged.where("NOT is_busy").drop("is_busy")
        )
        pending = flagged.where("is_busy").drop("is_busy")
        grid = SpaceTimeGrid(grid.period // _WINDOW_GROWTH, grid.size)


def _pairs(
    unmatched: DataFrame,
    candidates: DataFrame,
    window: int,
    reach: float,
    grid: SpaceTimeGrid,
    finer_level: _SearchLevel,
) -> DataFrame:
    """Join unmatched events to candidates within `reach` and in the unsearched part of `window`.

    Candidate columns are prefixed with `parent_`. The finer level's hot buckets are excluded from
    the bucket join and searched by bounding box instead. An event probes a hot bucket only if it
    could contain the parent, which avoids a quadratic self-join on bursts of events.
    """
    earliest = f"t - {window}"
    latest = "t - searched - 1"
    parent_columns = [f"{name} AS parent_{name}" for name in candidates.columns]

    def join_in_range(
        probe_df: DataFrame, candidate_df: DataFrame, join_key: str
    ) -> DataFrame:
        pairs = probe_df.join(
            candidate_df.selectExpr(join_key, *parent_columns), join_key
        ).drop(join_key, "whole")
        is_near = f"{chord_sql('', 'parent_')} <= {reach!r}d"
        return pairs.where(f"parent_t BETWEEN {earliest} AND {latest} AND {is_near}")

    probes = grid.around(unmatched, range(-window, 0), reach)
    bucketed = candidates.withColumn("bucket", grid.key())
    if finer_level.crowds is None:
        return join_in_range(probes, bucketed, "bucket")

    hot_buckets = finer_level.crowds.withColumn("bucket", grid.key()).selectExpr(
        "bucket", "crowd", "t AS min_t", "max_t", "max_mag"
    )
    bucketed = bucketed.join(
        hot_buckets.select("crowd"), finer_level.buckets.key() == F.col("crowd"), "left"
    )
    may_contain_parent = f"max_mag >= mag AND max_t >= {earliest} AND min_t <= {latest}"
    partly_in_range, fully_in_range = (
        f"sqrt({' + '.join(f'{template} * {template}'.format(v=axis) for axis in 'xyz')}) <= {reach!r}d"
        for template in (_MIN_BOX_DISTANCE_TEMPLATE, _MAX_BOX_DISTANCE_TEMPLATE)
    )
    box_key_sql = "string(crowd) AS box"
    box_matches, box_members = find_boxes_in_range(
        probes.join(hot_buckets, "bucket")
        .where(may_contain_parent)
        .selectExpr(*unmatched.columns, box_key_sql),
        bucketed.where("crowd IS NOT NULL").selectExpr(
            *candidates.columns, box_key_sql
        ),
        ["max(mag) AS max_mag"],
        partly=f"{may_contain_parent} AND {partly_in_range}",
        wholly=f"min_t >= {earliest} AND max_t <= {latest} AND {fully_in_range}",
    )
    return (
        join_in_range(probes, bucketed.where("crowd IS NULL"), "bucket")
        .union(
            join_in_range(
                box_matches.where("whole"), _filter_non_dominated(box_members), "box"
            )
        )
        .union(join_in_range(box_matches.where("NOT whole"), box_members, "box"))
    )


def _filter_non_dominated(box_members: DataFrame) -> DataFrame:
    """Keep the members of each box that are the best parent candidate for some magnitude."""
    sort_key = "struct(-t AS age, quake_id)"
    best_by_magnitude = box_members.groupBy("box", "mag").agg(
        F.expr(f"min_by(struct(*), {sort_key}) AS best")
    )
    return materialize(
        best_by_magnitude.select("best.*")
        .selectExpr(
            "*", f"min({sort_key}) OVER (PARTITION BY box ORDER BY mag DESC) AS best"
        )
        .where("best.quake_id = quake_id")
    )
