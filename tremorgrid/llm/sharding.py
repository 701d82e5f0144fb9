"""A seeded two-pass shuffle of a whole table into shards, using only DataFrame functions.

The first pass hash-partitions the rows into buckets that fit in memory. The second applies a
Fisher-Yates shuffle to each bucket. The concatenated buckets form a uniformly random permutation
(Rao, 1961; Sandelius, 1962), which is split into shards whose row counts differ by at most one.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.planning import pushdown_barrier
from tremorgrid.scratch import materialize
from tremorgrid.storage import write_parquet


def shuffle_into_shards(
    df: DataFrame,
    shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
    bucket_bytes: int = 32 << 20,
    bucket_rows: int = 100_000,
) -> DataFrame:
    """Assign each row a 0-based `shard` and a consecutive 0-based `slot` within that shard.

    `key_columns` identify a row and should account for most of its size. The order depends only
    on the keys and parameters, not on the partitioning of `df`, which is scanned three times.
    Keys may be null. Rows with duplicate keys are all kept and land in the same bucket, so add a
    distinguishing column to heavily duplicated keys to avoid skew. Existing `shard` and `slot`
    columns are replaced; all other columns are preserved.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    records = df.drop("shard", "slot").select(F.struct("*").alias("record"))
    keys = [F.col("record")[name] for name in key_columns]
    key_bytes = F.octet_length(
        F.concat_ws("", *(column.cast("string") for column in keys))
    )
    total_rows, total_bytes = records.select(F.count("*"), F.sum(key_bytes)).first()
    num_buckets = math.ceil(
        max(total_rows / bucket_rows, (total_bytes or 0) / bucket_bytes, 1)
    )

    # xxhash64 skips nulls, so hash each column separately before combining them.
    bucketed = records.select(
        "record", F.xxhash64(F.lit(seed), *map(F.xxhash64, keys)).alias("draw")
    ).selectExpr("*", f"int(pmod(draw, {num_buckets})) AS bucket")
    bucket_offsets = materialize(
        bucketed.groupBy("bucket")
        .agg(F.expr("int(count(*)) AS size"))
        .selectExpr("*", "sum(size) OVER (ORDER BY bucket) - size AS rows_before")
    )
    permutations = with_fisher_yates_permutation(
        bucket_offsets.repartitionById(num_buckets, "bucket"), seed
    )
    return (
        bucketed.repartitionById(num_buckets, "bucket")
        .selectExpr(
            "*", "row_number() OVER (PARTITION BY bucket ORDER BY draw) - 1 AS arrival"
        )
        .join(permutations.hint("shuffle_hash"), "bucket")
        .selectExpr("record", "rows_before + places[arrival] AS position")
        .selectExpr("*", f"int(position * {shards} DIV {max(total_rows, 1)}) AS shard")
        .selectExpr(
            "record.*",
            "shard",
            f"position - (shard * {total_rows}L + {shards - 1}) DIV {shards} AS slot",
        )
        .sortWithinPartitions("shard", "slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write Parquet to a new directory, partitioned by `shard`, and read it back.

    Reading a shard's files in filename order yields its rows in `slot` order.
    """
    write_parquet(sharded_df, path, partition_by=["shard"])
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def with_fisher_yates_permutation(buckets: DataFrame, seed: int) -> DataFrame:
    """Add `places`, each item's position after a Fisher-Yates shuffle, to (bucket, size) rows.

    Step i of the shuffle draws a position j <= i, moves the item at j to i and puts item i at j.
    SQL arrays are immutable, so each item's moves are traced instead of swapping in place. Step i
    starts two occupancy intervals (`stay` in the SQL): interval 2i at position i, and 2i + 1 at
    position j. An interval ends when the next interval n at the same position starts, and its
    item then moves to interval n - 1. Pointer doubling finds each item's final interval.
    """
    random_index_expr = (
        f"int(pmod(xxhash64({seed}L, bucket, int(stay DIV 2)), stay DIV 2 + 1))"
    )
    column_exprs = {
        "place_of": f"""transform(
            sequence(0, 2 * size - 1), stay -> if(stay % 2 = 0, int(stay DIV 2), {random_index_expr}))""",
        "by_place": """sort_array(
            transform(place_of, (place, stay) -> named_struct('place', place, 'stay', stay)))""",
        "moves": """sort_array(transform(by_place, (own, i) -> named_struct(
            'stay', own.stay,
            'next', if(get(by_place, i + 1).place = own.place, by_place[i + 1].stay - 1, own.stay)
        ))).next""",
        "places": """aggregate(
            sequence(0, int(log2(size))),
            moves,
            (jumps, doubling) -> transform(jumps, stay -> jumps[stay]),
            ends -> transform(sequence(0, size - 1), item -> place_of[ends[2 * item + 1]]))""",
    }
    result = buckets
    for name, expression in column_exprs.items():
        result = result.select("*", pushdown_barrier(F.expr(expression)).alias(name))
    return result.select(*buckets.columns, "places")
