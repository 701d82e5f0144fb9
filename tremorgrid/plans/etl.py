"""The end-to-end ETL pipeline and the warehouse schema migration.

Every stage is atomic and idempotent, so both jobs fail fast and can be rerun to complete the
remaining work.
"""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE, ScoreRule
from tremorgrid.functions.times import timestamp_lit
from tremorgrid.operators.quality import Checks, enforce_checks, require_columns
from tremorgrid.plans.boundaries import load_counties
from tremorgrid.plans.data_tests import check_warehouse
from tremorgrid.plans.ingest import IngestTotals, ingest_feed
from tremorgrid.plans.layers import build_layers
from tremorgrid.sources.warehouse import (
    AUDIT_COLUMNS,
    Warehouse,
    get_declared_schema,
    with_point_geometry,
)


def run_etl(
    warehouse: Warehouse,
    boundaries_path: str,
    landing_path: str,
    as_of: datetime,
    rule: ScoreRule = DEFAULT_SCORE_RULE,
    rebuild_invalid: bool = True,
) -> IngestTotals:
    """Build and validate scores from boundary files and landed polls. The warehouse may be empty."""
    warehouse.create_missing()
    load_counties(warehouse, boundaries_path, rebuild_invalid)
    totals = ingest_feed(warehouse, landing_path)
    build_layers(warehouse, as_of, rule)
    check_warehouse(warehouse).raise_on_failure()
    return totals


def register_existing_table(warehouse: Warehouse, name: str, location: str) -> None:
    """Validate existing Parquet files and register them as quakes, counties or ingest_marks.

    The files are neither copied nor modified. `migrate` backfills missing audit columns on events.
    """
    table = getattr(warehouse, name)
    source_df = warehouse.spark.read.parquet(location)
    missing_audit_cols = (
        set(AUDIT_COLUMNS) - set(source_df.columns) if name == "quakes" else set()
    )
    schema = StructType(
        [
            field
            for field in get_declared_schema(name)
            if field.name not in missing_audit_cols
        ]
    )
    require_columns(
        source_df,
        StructType([field for field in schema if field.name in source_df.columns]),
    )
    not_null_cols = [
        c
        for c in table.checks.not_null
        if c not in {*missing_audit_cols, *table.defaults}
    ]
    enforce_checks(source_df, Checks(not_null_cols, table.checks.unique), table.path)
    table.adopt(location, schema)


def migrate(
    warehouse: Warehouse, run_time: datetime, rule: ScoreRule = DEFAULT_SCORE_RULE
) -> None:
    """Migrate a warehouse to the current schema and rebuild its derived tables."""
    warehouse.create_missing()
    warehouse.define_centroid_view()
    add_audit_columns(warehouse, run_time)
    build_layers(warehouse, run_time, rule)


def add_audit_columns(warehouse: Warehouse, run_time: datetime) -> None:
    """Add any missing audit columns to the bronze table, backfilled with `run_time`."""
    events = warehouse.quakes.read()
    missing_cols = {
        name: timestamp_lit(run_time)
        for name in AUDIT_COLUMNS
        if name not in events.columns
    }
    if missing_cols:
        warehouse.quakes.replace(with_point_geometry(events).withColumns(missing_cols))


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each core relation, plus the first and last audit time for bronze."""
    relations = {
        ("ref", "counties"): warehouse.counties.read(),
        ("ref", "county_centroids"): warehouse.county_centroids(),
        ("ref", "ingest_marks"): warehouse.ingest_marks.read(),
        ("bronze", "quakes"): warehouse.quakes.read(),
        ("silver", "quakes_by_county"): warehouse.quakes_by_county.read(),
        ("gold", "county_counts"): warehouse.county_counts.read(),
        ("gold", "county_scores"): warehouse.county_scores.read(),
    }

    def summarize_relation(layer: str, name: str) -> DataFrame:
        audit_cols_sql = (
            ", ".join(AUDIT_COLUMNS) if layer == "bronze" else "timestamp(NULL), NULL"
        )
        return relations[layer, name].selectExpr(
            f"'{layer}' AS layer",
            f"'{name}' AS relation_name",
            "count(*) AS row_count",
            f"min(least({audit_cols_sql})) AS first_audit_at",
            f"max(greatest({audit_cols_sql})) AS last_audit_at",
        )

    return reduce(
        DataFrame.union, (summarize_relation(*relation) for relation in relations)
    )
