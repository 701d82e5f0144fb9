"""Helpers for controlling the Catalyst optimiser."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pushdown_barrier(column: Column) -> Column:
    """Wrap a column in a single-row generator to block predicate pushdown.

    Spark pushes a filter down by inlining the expressions it references, so expensive ones are
    evaluated repeatedly. A filter on a generator's output is not pushed down.
    """
    return F.explode(F.array(column))
