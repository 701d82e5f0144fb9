"""Distance joins that avoid quadratic cost where both sides are dense.

Probes are matched to targets within the search radius (`reach`) by an equi-join on grid cell. If
a cell would produce too many pairs, its probes are split into subcells, and targets are evaluated
once per subcell instead of once per probe: every probe is within the subcell's `radius` of its
centre, so a target's distance from the centre (`gap`) bounds its distance to all of them. Which
targets can then be pruned depends on the query and is left to a `CandidatePruner`. The results
are exact.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tremorgrid.functions.outlines import side_sql
from tremorgrid.functions.sphere import chord_km, chord_sql
from tremorgrid.scratch import materialize
from tremorgrid.session import get_default_parallelism

# Floating-point tolerance for the distance bounds, in the units of the search.
DISTANCE_EPSILON = 1e-9

# A cell is hot if it has more pairs than this, or far more pairs than rows.
MAX_PAIRS_PER_CELL = 500_000
# Another split is not worth its cost if the hot cells have at most this many pairs in total.
AFFORDABLE_PAIRS = 3_000_000

_PAIRS_PER_ROW = 24
_PAIRS_PER_TASK = 20_000_000
_MAX_TASKS = 200_000
_TARGETS_PER_SALT = 1000
_SPLIT_FACTOR = 8
_MAX_SPLITS = 6


@dataclass(frozen=True)
class Search:
    """The geometry of a distance join. Probes have a column `probe_<axis>` for each axis.

    `distance` returns SQL for a target's distance from the point whose columns have a given
    prefix, and `extent` returns SQL for a target's minimum and maximum on a given axis.
    """

    axes: str
    reach: float
    distance: Callable[[str], str]
    extent: Callable[[str], tuple[str, str]]

    @classmethod
    def on_globe(cls, reach_km: float) -> "Search":
        """Create a search for point targets (x, y, z) on the sphere, using chord distance."""
        return cls(
            "xyz",
            chord_km(reach_km),
            lambda at: chord_sql(at, ""),
            lambda axis: (axis, axis),
        )

    @classmethod
    def to_edges(cls, reach: float) -> "Search":
        """Create a search for edge targets (x1, y1, x2, y2) in the plane."""
        return cls(
            "xy",
            reach,
            _edge_distance_sql,
            lambda axis: (f"least({axis}1, {axis}2)", f"greatest({axis}1, {axis}2)"),
        )


@dataclass(frozen=True)
class Split:
    """Subdivided hot cells, with probes keyed by new `cell` and targets by original `parent`.

    To handle skew, a parent's targets are salted into `salts` buckets and its subcells are
    replicated to each bucket, which spreads a parent with most of the targets over many tasks.
    """

    search: Search
    probes: DataFrame
    targets: DataFrame
    tasks: int

    def pairs(self, cell_attributes: DataFrame | None = None) -> DataFrame:
        """Pair each target with every subcell that may be in range, adding `gap` and `radius`.

        If given, `cell_attributes` is left-joined and must have at most one row per cell.
        """
        cells = _compute_bounding_spheres(self.probes, self.search)
        if cell_attributes is not None:
            cells = cells.join(cell_attributes, "cell", "left")
        replicated_cells = cells.selectExpr(
            "* EXCEPT (salts)", "explode(sequence(0, salts - 1)) AS salt"
        )
        salted_targets = self.targets.selectExpr(
            "* EXCEPT (salts)", "pmod(xxhash64(*), salts) AS salt"
        )
        return (
            _repartition_and_join(
                salted_targets, replicated_cells, ["parent", "salt"], self.tasks
            )
            .selectExpr("*", f"{self.search.distance('centre_')} AS gap")
            .where(f"gap - radius <= {self.search.reach!r}d")
        )

    @property
    def reaches_all(self) -> str:
        """SQL predicate on `pairs`: the target is within range of every probe in the cell."""
        return f"gap + radius <= {self.search.reach!r}d"


# Filters `Split.pairs` to the targets that may still affect the result for a probe in their cell.
CandidatePruner = Callable[[Split], DataFrame]


def distance_join(
    probes: DataFrame, targets: DataFrame, search: Search, pruner: CandidatePruner
) -> DataFrame:
    """Return the probe-target pairs in range that `pruner` keeps, with their `distance`.

    Probes should be distinct points, and the two sides must have no column name in common.
    """
    size = 2 * search.reach
    target_columns = targets.columns
    probes = probes.withColumn("cell", _probe_cell_key(search, size))
    targets = _explode_to_cells_in_range(targets, search, size)
    cold_probes, cold_targets, pair_count = [], [], 0
    for depth in range(_MAX_SPLITS + 1):
        hot_cells, metrics = _find_hot_cells(probes, targets)
        pair_count += metrics["in_others"]
        if metrics["in_crowded"] <= AFFORDABLE_PAIRS or depth == _MAX_SPLITS:
            pair_count += metrics["in_crowded"]
            break
        cold_probes.append(probes.join(hot_cells, "cell", "anti"))
        cold_targets.append(targets.join(hot_cells, "cell", "anti"))
        size /= _SPLIT_FACTOR
        probes = materialize(
            probes.join(hot_cells, "cell")
            .withColumnRenamed("cell", "parent")
            .withColumn("cell", F.xxhash64("parent", _probe_cell_key(search, size)))
        )
        targets = targets.join(hot_cells, "cell").withColumnRenamed("cell", "parent")
        num_tasks = _estimate_task_count(
            probes, metrics["crowded_targets"] * _SPLIT_FACTOR**2
        )
        split = Split(search, probes, targets, num_tasks)
        probes = probes.drop("parent", "salts")
        targets = materialize(pruner(split).select("cell", *target_columns))

    probes = reduce(DataFrame.unionByName, cold_probes, probes)
    targets = reduce(DataFrame.unionByName, cold_targets, targets)
    return (
        _repartition_and_join(
            probes, targets, ["cell"], _estimate_task_count(probes, pair_count)
        )
        .selectExpr("* EXCEPT (cell)", f"{search.distance('probe_')} AS distance")
        .where(f"distance <= {search.reach!r}d")
    )


def make_nearest_pruner(count: int, tie_margin: float, id_cols: str) -> CandidatePruner:
    """Build a pruner for k-nearest-neighbour searches.

    It keeps targets that may be among a probe's `count` nearest, or within `tie_margin` of them.
    Targets are hashed into `count` buckets by `id_cols`. The largest per-bucket minimum distance
    is an upper bound on the distance to the k-th nearest target, so no sort is needed.
    """

    def prune(split: Split) -> DataFrame:
        bounds = (
            split.pairs()
            .groupBy("cell", F.expr(f"pmod(xxhash64({id_cols}), {count})"))
            .agg(F.expr("min(gap) AS gap"))
            .groupBy("cell")
            .agg(F.expr(f"if(count(*) = {count}, max(gap), NULL) AS bound"))
        )
        within_bound = f"gap <= bound + 2 * radius + {tie_margin!r}d"
        return split.pairs(bounds).where(f"bound IS NULL OR {within_bound}")

    return prune


def make_first_match_pruner(order: str) -> CandidatePruner:
    """Build a pruner that keeps targets that may be a probe's first match by column `order`."""

    def prune(split: Split) -> DataFrame:
        guaranteed_matches = split.pairs().where(split.reaches_all)
        bounds = guaranteed_matches.groupBy("cell").agg(
            F.expr(f"min({order}) AS bound")
        )
        return split.pairs(bounds).where(f"bound IS NULL OR {order} <= bound")

    return prune


def cells_in_range_sql(low: str, high: str, reach: float, size: float) -> str:
    """Return SQL that explodes to the cell indices on one axis within `reach` of [low, high]."""
    margin = f"{reach + DISTANCE_EPSILON!r}d"
    first_cell = f"floor(({low} - {margin}) / {size!r}d)"
    last_cell = f"floor(({high} + {margin}) / {size!r}d)"
    return f"explode(sequence({first_cell}, {last_cell}))"


def _probe_cell_key(search: Search, size: float) -> Column:
    cell_indices = (f"floor(probe_{axis} / {size!r}d)" for axis in search.axes)
    return F.expr(f"xxhash64({', '.join(cell_indices)})")


def _explode_to_cells_in_range(
    targets: DataFrame, search: Search, size: float
) -> DataFrame:
    exploded = targets
    for axis in search.axes:
        cells_expr = cells_in_range_sql(*search.extent(axis), search.reach, size)
        exploded = exploded.selectExpr("*", f"{cells_expr} AS cell_{axis}")
    cell_indices = ", ".join(f"cell_{axis}" for axis in search.axes)
    return exploded.selectExpr(*targets.columns, f"xxhash64({cell_indices}) AS cell")


def _find_hot_cells(probes: DataFrame, targets: DataFrame) -> tuple[DataFrame, dict]:
    """Return the hot cells with their `salts`, and pair counts for the hot and remaining cells."""
    pair_limit = f"least({_PAIRS_PER_ROW} * count(*), {MAX_PAIRS_PER_CELL})"
    observation = Observation()
    cell_stats = (
        probes.selectExpr("cell", "true AS is_probe")
        .unionByName(targets.selectExpr("cell", "false AS is_probe"))
        .groupBy("cell")
        .agg(
            F.expr("count_if(NOT is_probe) AS targets"),
            F.expr("double(count_if(is_probe)) * count_if(NOT is_probe) AS pairs"),
            F.expr(f"{pair_limit} AS allowed"),
        )
        .observe(
            observation,
            F.expr("coalesce(sum(if(pairs > allowed, pairs, 0)), 0) AS in_crowded"),
            F.expr("coalesce(sum(if(pairs > allowed, 0, pairs)), 0) AS in_others"),
            F.expr("sum(if(pairs > allowed, targets, 0)) AS crowded_targets"),
        )
    )
    salts_expr = f"ceil(targets / {_TARGETS_PER_SALT}) AS salts"
    return (
        materialize(cell_stats.where("pairs > allowed").selectExpr("cell", salts_expr)),
        observation.get,
    )


def _estimate_task_count(rows: DataFrame, pair_count: float) -> int:
    return max(
        get_default_parallelism(rows.sparkSession),
        min(int(pair_count // _PAIRS_PER_TASK), _MAX_TASKS),
    )


def _repartition_and_join(
    left: DataFrame, right: DataFrame, join_keys: list[str], num_tasks: int
) -> DataFrame:
    """Join with an explicit partition count, as Spark sizes tasks by input rows, not by pairs."""
    return left.repartition(num_tasks, *join_keys).join(
        right.repartition(num_tasks, *join_keys).hint("merge"), join_keys
    )


def _compute_bounding_spheres(probes: DataFrame, search: Search) -> DataFrame:
    centre_exprs = (
        f"(min(probe_{axis}) + max(probe_{axis})) / 2 AS centre_{axis}"
        for axis in search.axes
    )
    squared_diagonal = " + ".join(
        f"pow(max(probe_{axis}) - min(probe_{axis}), 2)" for axis in search.axes
    )
    return probes.groupBy("parent", "salts", "cell").agg(
        *map(F.expr, centre_exprs),
        F.expr(f"sqrt({squared_diagonal}) / 2 + {DISTANCE_EPSILON!r}d AS radius"),
    )


def _edge_distance_sql(at: str) -> str:
    x, y = f"{at}x", f"{at}y"

    def length_sql(dx: str, dy: str) -> str:
        return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"

    return f"""CASE
        WHEN ({x} - x1) * (x2 - x1) + ({y} - y1) * (y2 - y1) <= 0
            THEN {length_sql(f"{x} - x1", f"{y} - y1")}
        WHEN ({x} - x2) * (x2 - x1) + ({y} - y2) * (y2 - y1) >= 0
            THEN {length_sql(f"{x} - x2", f"{y} - y2")}
        ELSE abs({side_sql(x, y, "x1", "y1", "x2", "y2")}) / {length_sql("x2 - x1", "y2 - y1")} END"""
