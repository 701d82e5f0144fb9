"""Not-null and uniqueness checks, and the table constraints built on them."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class ConstraintError(ValueError):
    """Raised when rows violate a table's unique key, not-null or column type constraints."""


@dataclass(frozen=True)
class Checks:
    not_null: Sequence[str] = ()
    unique: str | None = None


def run_checks(
    df: DataFrame, checks: Checks, group_cols: Sequence[str] = (), row_id: str = "NULL"
) -> DataFrame:
    """Run all checks in a single scan, grouped by `group_cols`.

    Returns one row per group, column_name and test_name with rows_checked, failures, failing_rows
    and first_row_id (the smallest failing `row_id`). A not-null check counts one failure per null
    row; a uniqueness check counts one per duplicated non-null value.
    """
    agg_exprs = [
        F.expr("count(*) AS copies"),
        F.expr(f"min(bigint({row_id})) AS first_id"),
    ]
    result_exprs = []
    for i, column in enumerate(checks.not_null):
        agg_exprs += [
            F.expr(f"count_if({column} IS NULL) AS nulls_{i}"),
            F.expr(
                f"min(if({column} IS NULL, bigint({row_id}), NULL)) AS first_null_{i}"
            ),
        ]
        null_count = f"sum(nulls_{i})"
        result_exprs.append(
            _check_result_sql(
                column, "not_null", null_count, null_count, f"min(first_null_{i})"
            )
        )
    unique_cols = [checks.unique] if checks.unique else []
    for column in unique_cols:
        duplicate_filter = f"FILTER (WHERE copies > 1 AND {column} IS NOT NULL)"
        duplicate_aggs = (
            f"{agg} {duplicate_filter}"
            for agg in ("count(*)", "sum(copies)", "min(first_id)")
        )
        result_exprs.append(_check_result_sql(column, "unique", *duplicate_aggs))
    return (
        df.groupBy(*group_cols, *unique_cols)
        .agg(*agg_exprs)
        .groupBy(*group_cols)
        .agg(F.expr(f"array({', '.join(result_exprs)}) AS results"))
        .selectExpr(*group_cols, "inline(results)")
    )


def enforce_checks(df: DataFrame, checks: Checks, target_name: str) -> None:
    """Raise `ConstraintError` if any check fails."""
    failed_checks = run_checks(df, checks).where("failures > 0").collect()
    if failed_checks:
        details = ", ".join(
            f"{r.test_name}({r.column_name}) x {r.failures}" for r in failed_checks
        )
        raise ConstraintError(f"Refusing to write {target_name}: {details}")


def require_columns(df: DataFrame, expected_schema: StructType) -> None:
    """Raise `ConstraintError` if an expected column is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ConstraintError(f"Unexpected columns: {'; '.join(mismatches)}")


def _check_result_sql(
    column: str, test_name: str, failures: str, failing_rows: str, first_id: str
) -> str:
    return f"""struct(
        '{column}' AS column_name, '{test_name}' AS test_name,
        coalesce(sum(copies), 0) AS rows_checked, coalesce({failures}, 0) AS failures,
        coalesce({failing_rows}, 0) AS failing_rows, {first_id} AS first_row_id)"""
