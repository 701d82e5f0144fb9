"""Jobs that maintain the history tables: event versions and daily scores."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.operators.events import (
    PAYLOAD_COLUMNS,
    build_initial_arrival,
    payload_differs_sql,
    updates_to_reports,
)
from tremorgrid.operators.sequences import Sequences
from tremorgrid.reports.trends import compute_daily_scores
from tremorgrid.sources.warehouse import Warehouse


def build_event_versions(quakes: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each event, with version numbers and validity periods.

    The stored row comes first, followed by the updates in arrival order. A report with the same
    payload as the previous one does not create a new version.
    """
    payload = F.expr(f"struct({', '.join(PAYLOAD_COLUMNS)}) AS payload")
    stored_df = quakes.select(
        "quake_id", build_initial_arrival(), F.expr("updated_at AS valid_from"), payload
    )
    reports_df = (
        updates_to_reports(updates)
        .drop("source_name")
        .distinct()
        .select("quake_id", "arrival", F.expr("arrival.at AS valid_from"), payload)
    )
    return (
        Sequences.of(stored_df.union(reports_df), "quake_id", ["arrival"])
        .scan(previous={"before": "payload"})
        .where(f"before IS NULL OR {payload_differs_sql('before', 'payload')}")
        .scan(following={"valid_to": "valid_from"}, running_sums={"version_no": "1"})
        .to_rows()
        .selectExpr(
            "quake_id",
            "int(version_no) AS version_no",
            "payload.*",
            "valid_from",
            "valid_to",
        )
    )


def store_event_versions(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Overwrite and return `silver/quake_versions`, given updates not yet applied to bronze."""
    table = warehouse.table("silver", "quake_versions")
    table.replace(build_event_versions(warehouse.quakes.read(), updates))
    return table.read()


def store_daily_scores(
    warehouse: Warehouse,
    start_date: date,
    end_date: date,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
) -> DataFrame:
    """Upsert the scores for the date range into `gold/daily_scores` and return that table.

    Dates outside the range are left unchanged.
    """
    table = warehouse.table(
        "gold", "daily_scores", key=["score_date"], partition="unix_date(score_date)"
    )
    scores = compute_daily_scores(
        warehouse.quakes.read(), warehouse.counties.read(), start_date, end_date, rule
    )
    table.upsert(scores)
    return table.read()
