"""Event catalogue reports: search, density maps and most frequent localities."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.functions.sphere import is_valid_lon_lat
from tremorgrid.functions.times import (
    to_utc,
    timestamp_lit,
    format_iso_utc,
    period_index,
)
from tremorgrid.operators.graphs import with_component
from tremorgrid.operators.ranking import rank_top_n
from tremorgrid.operators.skew import salted_join
from tremorgrid.scratch import materialize
from tremorgrid.sources.feed_client import MAX_EVENTS

# Matches the distance prefix of a place such as "12 km NNE of Ridgecrest", after lower-casing.
_DISTANCE_PREFIX_PATTERN = "^[0-9]+ km [nesw]{1,3} of "
_TIME_BINS = 4096


def filter_events(
    quakes: DataFrame, start: datetime, end: datetime, min_magnitude: float
) -> DataFrame:
    """Filter events by inclusive time range and minimum magnitude, as the feed does."""
    in_range = F.col("time_utc").between(timestamp_lit(start), timestamp_lit(end))
    return quakes.where(in_range & (F.col("mag") >= min_magnitude))


def get_recent_events(
    quakes: DataFrame,
    as_of: datetime,
    days_back: int = 30,
    min_magnitude: float = 0.0,
    count: int = MAX_EVENTS,
) -> DataFrame:
    """Return the latest `count` stored events in the last `days_back` days, like a feed query."""
    start = to_utc(as_of) - timedelta(days=days_back)
    matching = filter_events(quakes, start, as_of, min_magnitude)
    cutoff = _estimate_recent_cutoff(matching, start, as_of, count)
    candidates = matching.where(F.col("time_utc") >= timestamp_lit(cutoff))
    return (
        rank_top_n(candidates, count, F.desc("time_utc"), F.asc("quake_id"))
        .withColumn("time_iso", format_iso_utc("time_utc"))
        .selectExpr(
            "rank_no", "quake_id", "time_iso", "mag", "place", "lon", "lat", "depth_km"
        )
    )


def build_density_grid(
    quakes: DataFrame,
    as_of: datetime,
    cells_per_degree: Sequence[int] = (1, 4, 16),
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Count events per grid cell at each zoom level, rolling up from the finest grid."""
    base_resolution = math.lcm(*cells_per_degree)
    zoom_levels_sql = (
        f"explode(array({', '.join(map(str, cells_per_degree))})) AS cells_per_degree"
    )
    return (
        quakes.where(is_valid_lon_lat())
        .groupBy(*_grid_cell_columns(base_resolution))
        .agg(
            F.expr("count(*) AS quakes"),
            F.count_if(rule.is_counted(as_of)).alias("counted"),
            F.expr("max(mag) AS mag"),
        )
        .selectExpr("*", zoom_levels_sql)
        .groupBy(
            "cells_per_degree",
            *(
                F.expr(
                    f"int(floor(cell_{axis} * cells_per_degree / {base_resolution})) AS cell_{axis}"
                )
                for axis in "xy"
            ),
        )
        .agg(
            F.expr("sum(quakes) AS quake_count"),
            F.expr("sum(counted) AS quakes_14d"),
            F.expr("max(mag) AS max_mag"),
        )
    )


def find_dense_areas(
    quakes: DataFrame, cells_per_degree: int = 16, min_quakes: int = 5
) -> DataFrame:
    """Group adjacent grid cells with at least `min_quakes` events each into connected areas."""
    # Cell ids sort by (cell_x, cell_y), and each neighbour's id is at a fixed offset.
    stride = 2 * 90 * cells_per_degree + 3
    dense_cells = materialize(
        quakes.where(is_valid_lon_lat())
        .groupBy(*_grid_cell_columns(cells_per_degree))
        .agg(F.expr("count(*) AS quake_count"))
        .where(f"quake_count >= {min_quakes}")
        .selectExpr("*", f"cell_x * {stride}L + cell_y AS cell")
    )
    neighbours_sql = ", ".join(
        f"cell + {offset}" for offset in (1, stride - 1, stride, stride + 1)
    )
    links = dense_cells.selectExpr(
        "cell AS one", f"explode(array({neighbours_sql})) AS other"
    ).join(dense_cells.selectExpr("cell AS other"), "other", "semi")
    members = with_component(dense_cells, "cell", links)
    areas = members.groupBy("component").agg(
        F.expr("min_by(cell_x, cell) AS area_x"),
        F.expr("min_by(cell_y, cell) AS area_y"),
        F.expr("count(*) AS area_cells"),
        F.expr("sum(quake_count) AS area_quakes"),
    )
    return salted_join(members, areas, ["component"]).drop("component", "cell")


def find_frequent_localities(quakes: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the localities that account for at least `min_share` of events with a locality.

    Partial aggregation collapses frequent localities, so exact counts cost no more than
    sketch-based estimates would.
    """
    normalized_place_sql = (
        f"translate(trim(place), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    locality = F.regexp_replace(
        F.expr(normalized_place_sql), _DISTANCE_PREFIX_PATTERN, ""
    )
    counts = (
        quakes.groupBy(locality.alias("locality"))
        .agg(F.expr("count(*) AS approx_count"))
        .where("locality != ''")
    )
    total = counts.selectExpr("sum(approx_count)").scalar()
    return counts.where(F.col("approx_count") / total >= min_share)


def _estimate_recent_cutoff(
    events: DataFrame, start: datetime, end: datetime, count: int
) -> datetime:
    """Use a histogram to find a lower bound on the timestamps of the latest `count` events.

    Without this cutoff, every partition of a large table would send its local top N to a single
    ranking task.
    """
    bin_width = (to_utc(end) - start) // _TIME_BINS + timedelta.resolution
    histogram = (
        events.groupBy(period_index("time_utc", bin_width, start)).count().collect()
    )
    for bin_index, events_in_bin in sorted(histogram, reverse=True):
        count -= events_in_bin
        if count <= 0:
            return start + bin_index * bin_width
    return start


def _grid_cell_columns(cells_per_degree: int) -> list[Column]:
    return [
        F.expr(f"int(floor({coord_col} * {cells_per_degree})) AS {cell_col}")
        for cell_col, coord_col in (("cell_x", "lon"), ("cell_y", "lat"))
    ]
