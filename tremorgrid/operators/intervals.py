"""Time range operators: count the ranges that cover a timestamp, and find coverage gaps.

Neither operator joins rows to individual ranges, so both stay linear when many ranges overlap.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.times import epoch_micros
from tremorgrid.operators.sequences import Sequences

# Blocks of 2^bits microseconds, from about a second to about twelve days.
_FINEST_BITS = 20
_COARSEST_BITS = 40
_STEP_BITS = 4
_EXPLODE_BLOCK_BITS = (
    f"explode(sequence({_FINEST_BITS}, {_COARSEST_BITS}, {_STEP_BITS})) AS bits"
)


def count_covering_ranges(
    points: DataFrame, ranges: DataFrame, key: str, max_col: str
) -> DataFrame:
    """For each point, count the ranges with the same `key` and start_time <= time_utc <= end_time.

    Returns the covered points with `range_count` and the maximum of the ranges' `max_col`
    column. As in a segment tree, each range is split into a few aligned blocks, ranges are
    aggregated per block, and each point is joined to the one block of each size that contains it.
    """
    blocks = (
        _explode_to_blocks(ranges.where("start_time <= end_time"))
        .groupBy(key, "bits", "block", "low", "high")
        .agg(F.expr("count(*) AS range_count"), F.expr(f"max({max_col}) AS {max_col}"))
    )
    return (
        points.selectExpr("*", _EXPLODE_BLOCK_BITS)
        .selectExpr("*", "shiftright(unix_micros(time_utc), bits) AS block")
        .join(blocks, [key, "bits", "block"])
        .where("unix_micros(time_utc) BETWEEN low AND high")
        .groupBy(*points.columns)
        .agg(
            F.expr("sum(range_count) AS range_count"),
            F.expr(f"max({max_col}) AS {max_col}"),
        )
    )


def find_range_gaps(
    keys: DataFrame, ranges: DataFrame, key: str, start: datetime, end: datetime
) -> DataFrame:
    """For each row of `keys`, find the gaps in range coverage between `start` and `end`.

    Ranges must have start_time < end_time, and only count as coverage if `covers` is true.
    Returns gap_start, gap_end and `failed_ranges`, the number of non-covering ranges that overlap
    the gap. A sweep line over the range bounds keeps a running count of open ranges.
    """
    period_start, period_end = (
        f"timestamp_micros({epoch_micros(ts)})" for ts in (start, end)
    )
    aliases = "(at, opened, failures_begun, failures_ended)"
    range_bounds = ranges.selectExpr(
        key,
        f"""stack(2, start_time, int(covers), int(NOT covers), 0,
            end_time, -int(covers), 0, int(NOT covers)) AS {aliases}""",
    )
    period_bounds = keys.selectExpr(
        key, f"stack(2, {period_start}, 0, 0, 0, {period_end}, 0, 0, 0) AS {aliases}"
    )
    bounds = (
        range_bounds.unionByName(period_bounds)
        .groupBy(key, "at")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("opened", "failures_begun", "failures_ended")
            )
        )
    )
    running_sums = {
        "open": "opened",
        "begun": "failures_begun",
        "ended": "failures_ended",
    }
    is_gap_boundary = f"""at BETWEEN {period_start} AND {period_end}
        AND (at IN ({period_start}, {period_end}) OR (open = 0) != (open - opened = 0))"""
    return (
        Sequences.of(bounds, key, ["at"])
        .scan(running_sums=running_sums)
        .where(is_gap_boundary)
        .scan(following={"gap_end": "at", "begun_before_end": "begun - failures_begun"})
        .to_rows()
        .where("open = 0 AND gap_end IS NOT NULL")
        .selectExpr(
            key,
            "at AS gap_start",
            "gap_end",
            "begun_before_end - ended AS failed_ranges",
        )
    )


def _explode_to_blocks(ranges: DataFrame) -> DataFrame:
    """Return one row per range and block, with their overlap as `low` and `high` microseconds.

    A range is assigned the blocks that it fully covers, except those inside a larger assigned
    block. At the finest size it is also assigned the blocks that contain its start and end.
    """
    start = "unix_micros(start_time)"
    end = "unix_micros(end_time)"

    def covered_blocks_sql(bits: str) -> tuple[str, str]:
        """Return SQL for the half-open interval of fully covered blocks of this size."""
        return f"-shiftright(-{start}, {bits})", f"shiftright({end} + 1, {bits})"

    first, stop = covered_blocks_sql("bits")
    parent_first, parent_stop = covered_blocks_sql(f"bits + {_STEP_BITS}")
    block_runs = f"""if(bits < {_COARSEST_BITS} AND taken_first < taken_stop,
        array(array(first, taken_first), array(taken_stop, stop)), array(array(first, stop)))"""
    return (
        ranges.selectExpr("*", _EXPLODE_BLOCK_BITS)
        .selectExpr(
            "*",
            f"if(bits = {_FINEST_BITS}, shiftright({start}, bits), {first}) AS first",
            f"if(bits = {_FINEST_BITS}, shiftright({end}, bits) + 1, {stop}) AS stop",
            f"shiftleft({parent_first}, {_STEP_BITS}) AS taken_first",
            f"shiftleft({parent_stop}, {_STEP_BITS}) AS taken_stop",
        )
        .selectExpr("*", f"explode({block_runs}) AS run")
        .where("run[0] < run[1]")
        .selectExpr("*", "explode(sequence(run[0], run[1] - 1)) AS block")
        .selectExpr(
            "*",
            f"greatest({start}, shiftleft(block, bits)) AS low",
            f"least({end}, shiftleft(block + 1, bits) - 1) AS high",
        )
    )
