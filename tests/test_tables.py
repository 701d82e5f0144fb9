from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.build import box, make_county, frames_reading_source, rows, table
from tremorgrid.operators.quality import Checks, ConstraintError
from tremorgrid.scratch import (
    kept_briefly,
    materialize_with_count,
    scratch_path,
    scratch_scope,
)
from tremorgrid.session import overridden
from tremorgrid.sources.tables import Table
from tremorgrid.sources.warehouse import CENTROID_VIEW, Warehouse


@pytest.fixture
def pairs(spark):
    def make_df(*items):
        return table(
            spark, "id bigint, value string", ({"id": k, "value": v} for k, v in items)
        )

    return make_df


@pytest.fixture
def keyed(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "table"), key=["id"], checks=Checks(["value"], "id")
    )


def test_read_raises_for_missing_table_and_is_empty_after_create(keyed):
    with pytest.raises(FileNotFoundError):
        keyed.read()
    keyed.create_if_absent("id bigint, value string")
    assert keyed.read().dtypes == [("id", "bigint"), ("value", "string")]
    assert keyed.read().count() == 0


def test_upsert_updates_inserts_and_deletes_with_snapshot_isolation(keyed, pairs):
    keyed.replace(pairs((1, "a"), (2, "b"), (3, "c")))
    snapshot_df = keyed.read()

    keyed.upsert(pairs((1, "revised"), (4, "new")), remove=pairs((1, None), (2, None)))
    keyed.upsert(pairs((4, "newer")))

    assert rows(keyed.read()) == [(1, "revised"), (3, "c"), (4, "newer")]
    assert rows(snapshot_df) == [(1, "a"), (2, "b"), (3, "c")]


def test_rejected_or_failed_write_leaves_table_unchanged(keyed, pairs):
    keyed.replace(pairs((1, "a")))

    with pytest.raises(ConstraintError, match="unique"):
        keyed.replace(pairs((2, "b"), (2, "c")))
    with pytest.raises(ConstraintError, match="not_null"):
        keyed.upsert(pairs((2, None)))
    with pytest.raises(ConstraintError, match="value is int, not string"):
        keyed.upsert(pairs((2, "b")).selectExpr("id", "7 AS value"))
    with pytest.raises(PySparkException):
        keyed.replace(
            pairs((2, "b")).selectExpr("id", "string(raise_error(value)) AS value")
        )

    assert rows(keyed.read()) == [(1, "a")]
    (active_dir,) = {Path(path).parent.name for path in keyed.read().inputFiles()}
    unused_dirs = {Path(path).name for path in keyed.unused_folders()}
    assert unused_dirs == {path.name for path in Path(keyed.path, "data").iterdir()} - {
        active_dir
    }


def test_batch_replay_is_idempotent(spark, tmp_path, pairs):
    log_table = Table(spark, str(tmp_path / "log"))
    for batch_id in (0, 0, 1):
        log_table.upsert(pairs((batch_id, "x")), batch_id=batch_id)
    assert rows(log_table.read()) == [(0, "x"), (1, "x")]


def test_upsert_on_adopted_table_preserves_data_and_source_files(
    spark, tmp_path, pairs
):
    row_count = 20_000
    source_dir = tmp_path / "existing"
    spark.range(row_count).selectExpr("id", "md5(string(id)) AS value").write.parquet(
        str(source_dir)
    )
    source_files = sorted(source_dir.iterdir())
    target = Table(spark, str(tmp_path / "table"), key=["id"])
    target.adopt(str(source_dir), "id bigint, value string")

    target.upsert(pairs((0, "first")), remove=pairs((1, None)))
    target.upsert(pairs((0, "second")))
    target.upsert(pairs((2, "third")))

    assert rows(target.read().where("id < 3")) == [(0, "second"), (2, "third")]
    assert target.read().count() == row_count - 1
    assert sorted(source_dir.iterdir()) == source_files


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, pairs):
    partitioned = Table(
        spark, str(tmp_path / "table"), key=["id"], partition="length(value)"
    )
    partitioned.replace(pairs((1, "a"), (2, "bb"), (3, "ccc"), (4, "ddd")))
    unaffected_files = partitioned.read({2}).inputFiles()

    partitioned.upsert(pairs((1, "moved")))
    partitioned.upsert(pairs((5, "eee")), remove=pairs((4, None)))

    assert rows(partitioned.read()) == [(1, "moved"), (2, "bb"), (3, "ccc"), (5, "eee")]
    assert partitioned.read({1, 2}).inputFiles() == unaffected_files
    plan = partitioned.read()._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan and "Union" not in plan
    assert [Path(path).name for path in partitioned.unused_folders()] == [
        "_part=1",
        "_part=3",
    ]


def test_centroid_view_refreshes_only_on_writes_to_its_source_table(spark, tmp_path):
    session = spark.newSession()
    county_rows = [make_county(f"0100{i}", [box(0, 0, 2, 2)]) for i in range(3)]
    Warehouse(session, tmp_path / "one").counties.replace(
        table(session, "counties", county_rows)
    )
    Warehouse(session, tmp_path / "one").define_centroid_view()

    Warehouse(session, tmp_path / "one").counties.replace(
        table(session, "counties", county_rows[:1])
    )
    Warehouse(session, tmp_path / "other").counties.replace(
        table(session, "counties", county_rows)
    )

    assert rows(session.table(CENTROID_VIEW), "county_fips") == [("01000",)]


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df, count = materialize_with_count(spark.range(10), "id < 3")
    assert count == 3 and all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )


def test_scratch_scope_removes_only_its_own_directories(spark):
    unscoped_dir = Path(scratch_path(spark, "test"))
    with scratch_scope():
        scoped_dir = Path(scratch_path(spark, "test"))
        assert scoped_dir.is_dir()
    assert unscoped_dir.is_dir() and not scoped_dir.exists()


@pytest.mark.parametrize("adopted", [False, True])
def test_upsert_does_not_shuffle_unchanged_rows_by_key(spark, tmp_path, adopted):
    plans = []

    class SpyTable(Table):
        def _write(self, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super()._write(df)

    def make_range_df(*range_args, value):
        return spark.range(*range_args).selectExpr(
            "nullif(id div 2, 0) AS id", f"'{value}' AS value"
        )

    existing_df = make_range_df(0, 900, 1, 2, value="old")
    updates_df = make_range_df(0, 999, 14, value="new")
    target = SpyTable(spark, str(tmp_path / "table"), key=["id"], partition="id % 2")
    if adopted:
        existing_df.write.parquet(str(tmp_path / "existing"))
        target.adopt(str(tmp_path / "existing"), existing_df.schema)
    else:
        target.replace(existing_df)
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        target.upsert(updates_df)

    unchanged_df = existing_df.where("id IS NULL OR id % 7 != 0")
    assert rows(target.read()) == rows(unchanged_df.union(updates_df))
    assert "hashpartitioning(id" not in plans[-1]


def test_read_keys_returns_matching_rows_without_shuffle(keyed, pairs):
    keys_df = pairs((63, None), (63, None), (64, None), (None, None), (999, None))
    keyed.create_if_absent("id bigint, value string")
    assert rows(keyed.read_keys(keys_df)) == []
    keyed.replace(pairs(*((i, f"v{i}") for i in range(200))).coalesce(1))

    matched_df = keyed.read_keys(keys_df)

    assert rows(matched_df) == [(63, "v63"), (64, "v64")]
    assert (
        "hashpartitioning"
        not in matched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_read_keys_prunes_partitions_without_matches(spark, tmp_path, pairs):
    partitioned = Table(
        spark, str(tmp_path / "table"), key=["id"], partition="length(value)"
    )
    partitioned.replace(pairs((1, None), (1, "a"), (2, "b"), (3, "cc"), (None, "ddd")))

    matched_df = partitioned.read_keys(
        pairs((1, None), (1, None), (None, None), (9, None))
    )
    empty_df = partitioned.read_keys(pairs())

    assert rows(matched_df) == [(1, None), (1, "a")]
    assert rows(empty_df) == [] and empty_df.dtypes == matched_df.dtypes
    assert not frames_reading_source([matched_df, empty_df], partitioned.read({2, 3}))


@pytest.mark.parametrize("overtaken", [False, True])
def test_upsert_by_row_position_matches_upsert_by_key(
    spark, tmp_path, pairs, overtaken
):
    partitioned = Table(
        spark, str(tmp_path / "table"), key=["id"], partition="length(value)"
    )
    existing_df = pairs((1, "a"), (1, "bb"), (2, "c"), (3, None), (None, "d"))
    partitioned.replace(existing_df)
    version = partitioned.version()
    matched_df = partitioned.read_keys(
        pairs((1, None), (2, None), (None, None)), with_position=True
    )
    if overtaken:
        partitioned.replace(existing_df)

    revised_df = matched_df.where("id = 1").replace("a", "moved")
    updates_df = revised_df.unionByName(
        pairs((4, "e"), (None, "f")), allowMissingColumns=True
    )
    partitioned.upsert(
        updates_df, remove=matched_df.where("id = 2"), read_version=version
    )

    expected = [(None, "d"), (None, "f"), (1, "bb"), (1, "moved"), (3, None), (4, "e")]
    assert rows(partitioned.read()) == expected
    assert spark.read.parquet(*partitioned.read().inputFiles()).columns == [
        "id",
        "value",
    ]


def test_kept_briefly_removes_only_directories_created_by_its_callback(spark):
    with scratch_scope():
        with kept_briefly(lambda: Path(scratch_path(spark, "test"))) as callback_dir:
            block_dir = Path(scratch_path(spark, "test"))
            assert callback_dir.is_dir()
        assert block_dir.is_dir() and not callback_dir.exists()
    assert not block_dir.exists()
