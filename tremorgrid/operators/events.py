"""Deduplicate and upsert event reports, using last-write-wins by arrival order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The event attributes in a report. A newer report overwrites all of them, even with nulls.
PAYLOAD_COLUMNS = ("time_utc", "mag", "place", "lon", "lat", "depth_km")

REQUIRED_COLUMNS = ("quake_id", "time_utc", "lon", "lat")
IS_WELL_FORMED = " AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS)

ARRIVAL_TYPE = "struct<at:timestamp,sequence:bigint,position:int>"
# Arrival metadata of a stored event. Both columns are null if it was not loaded from a report.
ARRIVAL_COLUMNS = f"arrival {ARRIVAL_TYPE}, first_arrival_at timestamp"


def build_arrival(timestamp: str, sequence: str, position: str = "0") -> Column:
    """Build the `arrival` column that orders reports, independently of processing order."""
    return F.expr(
        f"CAST(struct({timestamp}, {sequence}, {position}) AS {ARRIVAL_TYPE}) AS arrival"
    )


def build_initial_arrival() -> Column:
    """Build a null `arrival` for rows stored before any report. It sorts first."""
    return F.expr(f"CAST(NULL AS {ARRIVAL_TYPE}) AS arrival")


def updates_to_reports(updates: DataFrame) -> DataFrame:
    """Convert flat updates to reports by dropping malformed rows and adding `arrival`."""
    return updates.where(IS_WELL_FORMED).select(
        "quake_id",
        *PAYLOAD_COLUMNS,
        "source_name",
        build_arrival("received_at", "update_id"),
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report per event, with its earliest arrival time as `first_arrival_at`.

    This uses an aggregate rather than a window, so skewed events are partially aggregated before
    the shuffle. The id stays outside the aggregate, so a later join on it needs no extra shuffle.
    """
    value_cols = ", ".join(name for name in reports.columns if name != "quake_id")
    return (
        reports.groupBy("quake_id")
        .agg(
            F.expr(f"max_by(struct({value_cols}), arrival) AS report"),
            F.expr("min(arrival.at) AS first_arrival_at"),
        )
        .select("quake_id", "report.*", "first_arrival_at")
    )


def get_first_reports(reports: DataFrame) -> DataFrame:
    first_report = F.expr(
        f"min_by(struct({', '.join(reports.columns)}), arrival) AS report"
    )
    return reports.groupBy("quake_id").agg(first_report).select("report.*")


def semi_join_reports(
    df: DataFrame, reports: DataFrame, join_keys: Sequence[str] = ("quake_id",)
) -> DataFrame:
    """Return the rows of `df` that match a report on `join_keys`, by default the event id.

    When `reports` is small, Spark broadcasts its keys and `df` is not shuffled.
    """
    return df.join(reports.select(*join_keys).distinct(), [*join_keys], "semi")


def filter_unapplied_reports(reports: DataFrame, state: DataFrame) -> DataFrame:
    """Return the reports that arrived later than every row in `state` for the same event."""
    applied = state.selectExpr("quake_id AS known_id", "arrival AS known_arrival")
    return reports.join(
        applied, F.expr("quake_id = known_id AND arrival <= known_arrival"), "anti"
    )


def get_current_events(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the id and payload of every event after upserting `reports` into `stored`."""
    unchanged = stored.join(reports.select("quake_id").distinct(), "quake_id", "anti")
    columns = ("quake_id", *PAYLOAD_COLUMNS)
    return unchanged.selectExpr(*columns).union(
        get_latest_reports(reports).selectExpr(*columns)
    )


def get_rows_to_upsert(stored: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the rows to insert or update when applying `reports` to the `stored` events.

    A report overwrites every column that it has, unless the stored row arrived later. `updated_at`
    is the arrival time of the latest report and `ingested_at` that of the earliest, except that an
    event not loaded from a report keeps its existing `ingested_at`. The upsert is therefore
    idempotent and independent of the order and batching of reports.

    All of `stored` may be shuffled, so filter a large table to the reported events first.
    """
    latest = get_latest_reports(reports)
    stored = stored.unionByName(latest.limit(0), allowMissingColumns=True)
    join_condition = F.expr("new.quake_id = old.quake_id")
    is_newer = "(old.arrival IS NULL OR new.arrival > old.arrival)"
    is_earlier = "(old.quake_id IS NULL OR new.first_arrival_at < old.first_arrival_at)"
    column_exprs = {
        **{name: f"old.{name}" for name in stored.columns},
        **{name: f"if({is_newer}, new.{name}, old.{name})" for name in reports.columns},
        "updated_at": f"if({is_newer}, new.arrival.at, old.updated_at)",
        "ingested_at": f"if({is_earlier}, new.first_arrival_at, old.ingested_at)",
        "first_arrival_at": f"if({is_earlier}, new.first_arrival_at, old.first_arrival_at)",
    }
    return (
        latest.alias("new")
        .join(stored.alias("old"), join_condition, "left")
        .where(f"{is_newer} OR {is_earlier}")
        .selectExpr(*(f"{expr} AS {name}" for name, expr in column_exprs.items()))
    )


def payload_differs_sql(left: str, right: str) -> str:
    """Return a null-safe SQL check that the payloads of two structs or table aliases differ."""
    return f"NOT ({' AND '.join(f'{left}.{name} <=> {right}.{name}' for name in PAYLOAD_COLUMNS)})"
