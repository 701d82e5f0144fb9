import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.llm.corpus import make_documents_df, read_input_rows
from tremorgrid.llm.queries import shuffled_shards
from tremorgrid.llm.sharding import (
    shuffle_into_shards,
    with_fisher_yates_permutation,
    write_shards,
)

ROWS = [(i, "same text") for i in range(500)]
ROWS += [(None, None), (None, ""), (7, "twice"), (7, "twice"), (501, "long " * 200_000)]


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    counts = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert sum(counts) == len(rows) and max(counts) - min(counts) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_permutation_matches_sequential_fisher_yates(spark):
    buckets_df = spark.createDataFrame(
        list(enumerate([*range(1, 40), 3000])), "bucket int, size int"
    )
    draws_sql = "transform(sequence(0, size - 1), i -> pmod(xxhash64(9L, bucket, i), i + 1)) AS draws"
    for row in (
        with_fisher_yates_permutation(buckets_df, seed=9)
        .selectExpr("*", draws_sql)
        .collect()
    ):
        items = list(range(row.size))
        for i, j in enumerate(row.draws):
            items[i], items[j] = items[j], items[i]
        assert [items[position] for position in row.places] == list(range(row.size))


def test_bucket_permutations_are_uniformly_distributed(spark):
    buckets_df = spark.range(24_000).selectExpr("int(id) AS bucket", "4 AS size")
    counts = (
        with_fisher_yates_permutation(buckets_df, seed=0)
        .groupBy("places")
        .count()
        .collect()
    )
    assert len(counts) == 24 and all(870 < row["count"] < 1130 for row in counts)


def test_edge_case_rows_are_written_exactly_once_in_slot_order(spark, tmp_path):
    input_df = make_documents_df(spark, ROWS).selectExpr("*", "'old' AS slot")
    sharded_df = shuffle_into_shards(input_df, shards=7, bucket_rows=60)
    rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()

    assert Counter(row[:2] for row in rows) == Counter(ROWS)
    assert {(row.bucket, row["a.b"]) for row in rows} == {("extra", "extra")}
    assert_balanced_and_contiguous(rows, 7)
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert len(files) > 1 and slots == list(range(len(slots)))


def test_order_depends_on_seed_but_not_partitioning(spark):
    def get_shuffled_ids(num_partitions, seed):
        input_df = make_documents_df(spark, ROWS[:500]).repartition(num_partitions)
        sharded_df = shuffle_into_shards(input_df, 3, seed, bucket_rows=100)
        return [row.doc_id for row in sharded_df.collect()]

    baseline = get_shuffled_ids(1, seed=1)
    assert baseline == get_shuffled_ids(5, seed=1) != get_shuffled_ids(1, seed=2)
    assert 200 < sum(baseline[:100]) / 100 < 300


def test_handles_fewer_rows_than_shards(spark):
    assert shuffle_into_shards(make_documents_df(spark, []), 24).count() == 0
    assert_balanced_and_contiguous(
        shuffle_into_shards(make_documents_df(spark, ROWS[:5]), 24).collect(), 24
    )


def test_written_shards_contain_every_document(spark, data_dir):
    rows = shuffled_shards(spark, data_dir).collect()

    assert_balanced_and_contiguous(rows, 24)
    texts = {
        d["doc_id"]: (d["text"] or "").encode()
        for d in read_input_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
