"""Spatiotemporal bucketing, so that events close in time and space can be matched by an equi-join.

Rows have a time `t` in epoch microseconds and a position (x, y, z) in kilometres.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorgrid.operators.proximity import cells_in_range_sql

AXES = "txyz"


@dataclass(frozen=True)
class SpaceTimeGrid:
    """A grid whose buckets span `period` microseconds and `size` kilometres per spatial axis."""

    period: int
    size: float

    def holding(self) -> Column:
        """Return the (t, x, y, z) indices of the bucket containing the row, as a struct."""
        cell_exprs = (f"floor({axis} / {self.size!r}d)" for axis in "xyz")
        return F.expr(f"struct({self._period_sql('t')}, {', '.join(cell_exprs)})")

    def key(self) -> Column:
        """Hash the row's bucket into a single join key. Collisions are possible but very rare."""
        return F.xxhash64(self.holding())

    def around(
        self,
        df: DataFrame,
        time_offsets: range,
        radius_km: float,
        min_prefix: str = "",
        max_prefix: str = "",
    ) -> DataFrame:
        """Explode each row to one row per `bucket` key within `time_offsets` and `radius_km`.

        A row may be a bounding box, with corner columns prefixed by `min_prefix` and `max_prefix`.
        """
        first_period = self._period_sql(f"({min_prefix}t + {time_offsets[0]})")
        last_period = self._period_sql(f"({max_prefix}t + {time_offsets[-1]})")
        exploded_df = df.selectExpr(
            "*", f"explode(sequence({first_period}, {last_period})) AS no_t"
        )
        for axis in "xyz":
            cells_sql = cells_in_range_sql(
                min_prefix + axis, max_prefix + axis, radius_km, self.size
            )
            exploded_df = exploded_df.selectExpr("*", f"{cells_sql} AS no_{axis}")
        return exploded_df.selectExpr(
            *df.columns, "xxhash64(no_t, no_x, no_y, no_z) AS bucket"
        )

    def _period_sql(self, time_sql: str) -> str:
        return f"({time_sql} - pmod({time_sql}, {self.period})) div {self.period}"
