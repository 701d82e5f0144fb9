"""Salted join for skewed join keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle. That
is not the case when rows are joined back to an aggregate on the same key, so such joins are salted.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 25_000

# Caps the broadcast size. Any remaining key has under 0.1% of the rows and is joined unsalted.
_MAX_HOT_KEYS = 1000
_MAX_SALTS = 10_000


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join `rows` to `lookup_df`, which should have few rows per key.

    The rows of a hot key are distributed across salts by a hash of their columns, and its lookup
    rows are replicated for each salt. `rows` is read twice.
    """
    join_keys = list(join_keys)
    hot_keys = F.broadcast(
        rows.groupBy(join_keys)
        .count()
        .where(f"count > {ROWS_PER_SALT}")
        .orderBy(F.desc("count"), *join_keys)
        .limit(_MAX_HOT_KEYS)
        .selectExpr(
            *join_keys, f"least(ceil(count / {ROWS_PER_SALT}), {_MAX_SALTS}) AS _salts"
        )
    )
    num_salts = "coalesce(_salts, 1)"
    salted_df = rows.join(hot_keys, join_keys, "left").selectExpr(
        "* EXCEPT (_salts)", f"pmod(xxhash64(*), {num_salts}) AS _salt"
    )
    replicated_df = lookup_df.join(hot_keys, join_keys, "left").selectExpr(
        "* EXCEPT (_salts)", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")
