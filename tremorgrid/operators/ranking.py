"""Order statistics that avoid shuffling a large group into a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorgrid.operators.sequences import Sequences


def rank_top_n(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the top `n` rows with a 1-based `rank_no` column.

    Each task keeps only its local top `n`, so the unpartitioned window sees at most `n` rows.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("rank_no"), "*")


def compute_exact_medians(
    df: DataFrame, key: str, value_col: str, weight: str = "1"
) -> DataFrame:
    """Return the exact `median` of the non-null values per key, weighting each row by `weight`.

    Spark's built-in median holds all distinct values of a group in memory, so this uses a running
    sum over the sorted value counts instead.
    """
    value_counts = (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(key, value_col)
        .agg(F.expr(f"sum({weight}) AS n"))
    )
    totals = value_counts.groupBy(key).agg(F.expr("sum(n) AS total"))
    return (
        Sequences.of(value_counts, key, [value_col])
        .scan(running_sums={"up_to": "n"})
        .to_rows()
        .join(totals, key)
        .where("2 * up_to >= total AND 2 * (up_to - n) <= total")
        .groupBy(key)
        .agg(F.expr(f"avg({value_col}) AS median"))
    )
