"""Lag, lead and running sums that scale to heavily skewed keys.

A window function sends all rows of a key to one task. To avoid that, long sequences are first
range-partitioned into spans of consecutive rows. The window runs within each span, and the values
carried across span boundaries are computed from one summary row per span.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.scratch import materialize
from tremorgrid.session import get_default_parallelism

MAX_UNCUT_ROWS = 50_000

_ROWS_PER_SPAN = 2_000_000
_MAX_SPANS = 200_000
_EMPTY_MAPPING: Mapping[str, str] = MappingProxyType({})


class _Scan(NamedTuple):
    """SQL templates for the value carried over from other spans and the per-row result using it."""

    carried: str
    result: str


@dataclass(frozen=True)
class Sequences:
    """Rows ordered by `order` within each non-null `key`. The order must have no ties per key."""

    rows: DataFrame
    key: str
    order: Sequence[str]
    cut_keys: DataFrame | None

    @classmethod
    def of(cls, rows: DataFrame, key: str, order: Sequence[str]) -> "Sequences":
        max_key_rows, total_rows = (
            rows.groupBy(key).count().selectExpr("max(count)", "sum(count)").first()
        )
        if (max_key_rows or 0) <= MAX_UNCUT_ROWS:
            return cls(rows, key, order, None)
        parallelism = get_default_parallelism(rows.sparkSession)
        num_spans = min(max(4 * parallelism, total_rows // _ROWS_PER_SPAN), _MAX_SPANS)
        # Range partition bounds are sampled, so materialize the rows to keep span IDs stable.
        partitioned_df = materialize(
            rows.repartitionByRange(num_spans, key, *order).withColumn(
                "_span", F.spark_partition_id()
            )
        )
        return cls(
            partitioned_df,
            key,
            order,
            partitioned_df.groupBy("_span").agg(F.max(key).alias(key)).select(key),
        )

    def where(self, condition: str) -> "Sequences":
        filtered_df = self.rows.where(condition)
        return replace(
            self,
            rows=filtered_df if self.cut_keys is None else materialize(filtered_df),
        )

    def scan(
        self,
        previous: Mapping[str, str] = _EMPTY_MAPPING,
        following: Mapping[str, str] = _EMPTY_MAPPING,
        running_sums: Mapping[str, str] = _EMPTY_MAPPING,
    ) -> "Sequences":
        """Add lag, lead and running sum columns, each given as {column name: SQL expression}.

        Running sums include the current row.
        """
        order = ", ".join(self.order)
        scans = {
            **{
                name: _build_shift_scan("lag", "max_by", v, order)
                for name, v in previous.items()
            },
            **{
                name: _build_shift_scan("lead", "min_by", v, order)
                for name, v in following.items()
            },
            **{
                name: _build_running_sum_scan(value)
                for name, value in running_sums.items()
            },
        }
        if self.cut_keys is None:
            df, span_clause, carry_template = self.rows, "", "NULL"
        else:
            df, span_clause, carry_template = (
                self._with_carried(scans),
                ", _span",
                "_carried_{}",
            )
        window = f"PARTITION BY {self.key}{span_clause} ORDER BY {order}"
        result_exprs = (
            f"{scan.result.format(window=window, carried=carry_template.format(name))} AS {name}"
            for name, scan in scans.items()
        )
        return replace(self, rows=df.selectExpr(*self.rows.columns, *result_exprs))

    def to_rows(self) -> DataFrame:
        return self.rows.drop("_span")

    def _with_carried(self, scans: Mapping[str, _Scan]) -> DataFrame:
        """Join each span to its carry-over values. The broadcasts hold at most two rows per span."""
        window = f"PARTITION BY {self.key} ORDER BY _span"
        carry_exprs = (
            F.expr(f"{scan.carried.format(window=window)} AS _carried_{name}")
            for name, scan in scans.items()
        )
        span_summaries = (
            self.rows.join(F.broadcast(self.cut_keys), self.key, "semi")
            .groupBy(self.key, "_span")
            .agg(*carry_exprs)
        )
        return self.rows.join(F.broadcast(span_summaries), [self.key, "_span"], "left")


def _build_shift_scan(
    shift_func: str, boundary_agg: str, value: str, order: str
) -> _Scan:
    """Build a lag or lead scan. A struct wrapper distinguishes a null value from a missing row."""
    wrapped = f"struct({value} AS value)"
    return _Scan(
        carried=f"{shift_func}({boundary_agg}({wrapped}, struct({order}))) OVER ({{window}})",
        result=f"coalesce({shift_func}({wrapped}) OVER ({{window}}), {{carried}}).value",
    )


def _build_running_sum_scan(value: str) -> _Scan:
    preceding_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    span_running_sum = f"sum({value}) OVER ({{window}} ROWS UNBOUNDED PRECEDING)"
    return _Scan(
        carried=f"sum(sum({value})) OVER ({{window}} {preceding_frame})",
        result=f"{span_running_sum} + coalesce({{carried}}, 0)",
    )
