"""Parquet tables with atomic writes.

Each write puts its files in a new directory and then commits a small manifest listing the
directories that make up the table. Readers use the latest manifest, so they see the previous
version until the commit, and a failed or rejected write has no effect. A read is always a plain
scan of those directories. Committed files are never modified or deleted. Concurrent writers are
not supported.
"""

import dataclasses
import json
import uuid
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorgrid.operators.events import semi_join_reports
from tremorgrid.operators.quality import Checks, enforce_checks, require_columns
from tremorgrid.scratch import materialize, materialize_with_count, scratch_scope
from tremorgrid.session import apply_required_settings
from tremorgrid.storage import (
    Storage,
    has_input_files,
    limit_listing_parallelism,
    write_parquet,
)

# Each bitmap row covers 64 consecutive rows of a file, one bit each. The limit is about 150 MB.
MAX_BROADCAST_BITMAP_ROWS = 2_000_000

# The physical position of a stored row: its file, its row index in that file, and its partition.
ROW_POSITION_COLUMNS = ("_file", "_row", "_part")

_BITMAP_JOIN_KEY = ["_file", "_run"]
_BITMAP_WORD_AND_MASK_EXPRS = (
    "_row div 64 AS _run",
    "shiftleft(1L, int(_row % 64)) AS _bit",
)


@dataclass(frozen=True)
class Manifest:
    version: int
    schema: dict
    defaults: dict[str, str]
    folders: list[str]
    last_batch: int | None = None

    def includes(self, batch_id: int | None) -> bool:
        return None not in (batch_id, self.last_batch) and batch_id <= self.last_batch

    def folders_with(self, partitions: Container[int]) -> list[str]:
        """Return the directories of the given partitions, plus any unpartitioned directories."""
        partition_by_folder = {
            folder: folder.partition("/_part=")[2] for folder in self.folders
        }
        return [
            folder
            for folder, part in partition_by_folder.items()
            if not part or int(part) in partitions
        ]


@dataclass(frozen=True)
class _RowBitmap:
    rows: DataFrame
    count: int
    partitions: set[int]

    def pick(self, positioned_df: DataFrame, marked: bool) -> DataFrame:
        """Return the rows whose bit equals `marked`. Requires `ROW_POSITION_COLUMNS`."""
        join_hint = "broadcast" if self.count <= MAX_BROADCAST_BITMAP_ROWS else "merge"
        return (
            positioned_df.selectExpr("*", *_BITMAP_WORD_AND_MASK_EXPRS)
            .join(self.rows.drop("_part").hint(join_hint), _BITMAP_JOIN_KEY, "left")
            .where(F.expr("(coalesce(_bits, 0) & _bit) != 0") == marked)
            .drop("_run", "_bit", "_bits")
        )


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table at `path`.

    `key` lists the columns that `upsert` matches on; it need not be unique. `checks` are enforced
    on every write. `defaults` holds SQL expressions for columns missing from files registered with
    `adopt`. `partition` is a SQL expression for the integer partition value, and `order` holds the
    SQL sort expressions applied within each file. `on_publish` is called after every commit.
    """

    spark: SparkSession
    path: str
    key: Sequence[str] = ()
    checks: Checks | None = None
    defaults: Mapping[str, str] = field(default_factory=dict)
    partition: str | None = None
    order: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)
    on_publish: Callable[[], None] | None = None

    def exists(self) -> bool:
        return self._latest() is not None

    def version(self) -> int:
        """Return the current version number, or 0 if the table does not exist."""
        manifest = self._latest()
        return manifest.version if manifest else 0

    def read(self, partitions: Container[int] | None = None) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not affect the result.

        With `partitions`, all other partitions are pruned before file listing.
        """
        return self._read(self._latest(), partitions)

    def read_keys(self, keys_df: DataFrame, with_position: bool = False) -> DataFrame:
        """Return the current rows matching `keys_df`. For other rows, only the key is shuffled.

        Full rows are read only from partitions that contain a matching key.
        """
        manifest = self._latest()
        df = self.with_position(self._read(manifest))
        if manifest.folders:
            bitmap = self._marks(semi_join_reports(df, keys_df, self.key))
            candidates_df = self.with_position(self._read(manifest, bitmap.partitions))
            df = bitmap.pick(candidates_df, marked=True)
        return df if with_position else df.drop(*ROW_POSITION_COLUMNS)

    def with_position(self, stored_df: DataFrame) -> DataFrame:
        """Add `ROW_POSITION_COLUMNS` to a DataFrame returned directly by `read`."""
        file_id_sql = "xxhash64(_metadata.file_path)"
        row_index_sql = "_metadata.row_index"
        if not has_input_files(stored_df):
            file_id_sql = row_index_sql = "bigint(NULL)"
        return stored_df.selectExpr(
            "*",
            f"{file_id_sql} AS _file",
            f"{row_index_sql} AS _row",
            f"{self._part_sql} AS _part",
        )

    def create_if_absent(self, schema: StructType | str) -> None:
        if not self.exists():
            self._publish(None, self._scan([], schema, {}).schema, [])

    def adopt(self, location: str, schema: StructType | str) -> None:
        """Register existing Parquet files as the table's data, without copying or modifying them.

        Columns of `schema` missing from the files are read as their default, or null if none.
        """
        folder = Storage(self.spark, location).qualified(location)
        self._publish(self._latest(), self._scan([folder], schema, {}).schema, [folder])

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`."""
        manifest = self._latest()
        folders = self._write(rows)
        if self.checks:
            enforce_checks(
                self._scan(folders, rows.schema, self.defaults), self.checks, self.path
            )
        self._publish(manifest, rows.schema, folders)

    @scratch_scope()
    def upsert(
        self,
        rows: DataFrame,
        remove: DataFrame | None = None,
        batch_id: int | None = None,
        read_version: int | None = None,
    ) -> None:
        """Replace all stored rows for each key in `rows`, or append if the table has no key.

        Partitions that gain or lose a row are rewritten, as are files registered with `adopt`.
        Keys in `remove` are deleted even if `rows` has no replacement for them. Streaming callers
        pass `batch_id`, which makes a replayed batch a no-op.

        A caller that has already read the stored rows can skip the key lookup by passing the
        `version` from before its read as `read_version`. Together, `rows` and `remove` must then
        carry the `ROW_POSITION_COLUMNS` of every stored row for their keys. The positions are
        ignored if the table has changed since that version.
        """
        manifest = self._latest()
        if manifest and manifest.includes(batch_id):
            return
        stored_schema = (
            StructType.fromJson(manifest.schema) if manifest else StructType()
        )
        require_columns(
            rows, StructType([f for f in stored_schema if f.name in rows.columns])
        )
        new_fields = [
            f
            for f in rows.schema
            if f.name not in (*stored_schema.names, *ROW_POSITION_COLUMNS)
        ]
        schema = StructType([*stored_schema, *new_fields])
        retained_folders = manifest.folders if manifest else []
        observation = Observation()
        if self.checks or self.key and retained_folders:
            partitions_metric = F.expr(f"collect_set({self._part_sql}) AS partitions")
            rows = materialize(rows.observe(observation, partitions_metric))
        if self.checks:
            enforce_checks(rows, self.checks, self.path)
        if self.key and retained_folders:
            positions_valid = read_version == manifest.version
            match_columns = ROW_POSITION_COLUMNS if positions_valid else self.key
            deletes_df = rows.select(*match_columns)
            deletes_df = (
                deletes_df
                if remove is None
                else deletes_df.union(remove.select(*match_columns))
            )
            if not positions_valid:
                stored_df = self.with_position(
                    self._scan(retained_folders, schema, manifest.defaults)
                )
                deletes_df = semi_join_reports(stored_df, deletes_df, self.key)
            bitmap = self._marks(deletes_df)
            affected_folders = self._touched_folders(
                manifest, observation.get["partitions"], bitmap
            )
            unchanged_df = self._scan(affected_folders, schema, manifest.defaults)
            unchanged_df = (
                bitmap.pick(self.with_position(unchanged_df), marked=False)
                if affected_folders
                else unchanged_df
            )
            rows = unchanged_df.unionByName(rows, allowMissingColumns=True)
            retained_folders = sorted(set(retained_folders) - set(affected_folders))
        self._publish(
            manifest,
            schema,
            [*retained_folders, *self._write(rows.drop(*ROW_POSITION_COLUMNS))],
            batch_id,
        )

    def unused_folders(self) -> list[str]:
        """List unreferenced directories from old versions and from failed or in-progress writes."""
        manifest = self._latest()
        referenced_folders = {
            self._storage.qualified(self._locate(folder))
            for folder in (manifest.folders if manifest else ())
        }
        referenced_parents = {
            folder.rpartition("/")[0] for folder in referenced_folders
        }
        return [
            folder
            for data_folder in self._storage.matches(f"{self.path}/data/*")
            for folder in (
                self._partitions_of(data_folder)
                if data_folder in referenced_parents
                else [data_folder]
            )
            if folder not in referenced_folders
        ]

    @cached_property
    def _storage(self) -> Storage:
        return Storage(apply_required_settings(self.spark), self.path)

    def _latest(self) -> Manifest | None:
        path = self._storage.last_match(f"{self.path}/manifests/*.json")
        return Manifest(**json.loads(self._storage.read_text(path))) if path else None

    def _read(
        self, manifest: Manifest | None, partitions: Container[int] | None = None
    ) -> DataFrame:
        if manifest is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        folders = (
            manifest.folders
            if partitions is None
            else manifest.folders_with(partitions)
        )
        return self._scan(
            folders, StructType.fromJson(manifest.schema), manifest.defaults
        )

    def _publish(
        self,
        previous: Manifest | None,
        schema: StructType,
        folders: list[str],
        batch_id: int | None = None,
    ) -> None:
        """Commit a new manifest. Fails if another writer committed after `previous` was read."""
        if batch_id is None and previous:
            batch_id = previous.last_batch
        version = previous.version + 1 if previous else 1
        manifest = Manifest(
            version, schema.jsonValue(), dict(self.defaults), folders, batch_id
        )
        self._storage.publish_text(
            f"{self.path}/manifests/{version:010d}.json",
            json.dumps(dataclasses.asdict(manifest)),
        )
        if self.on_publish:
            self.on_publish()

    def _marks(self, positioned_df: DataFrame) -> _RowBitmap:
        """Build a bitmap of the given row positions. Rows not yet stored have none and are skipped.

        Unlike the keys, the bitmap stays small enough to broadcast even when it covers many rows.
        """
        observation = Observation()
        bitmap_df, count = materialize_with_count(
            positioned_df.where("_file IS NOT NULL")
            .selectExpr("_file", "_part", *_BITMAP_WORD_AND_MASK_EXPRS)
            .groupBy(_BITMAP_JOIN_KEY)
            .agg(F.expr("bit_or(_bit) AS _bits"), F.expr("min(_part) AS _part"))
            .observe(observation, F.expr("collect_set(_part) AS partitions"))
        )
        return _RowBitmap(bitmap_df, count, set(observation.get["partitions"]))

    def _touched_folders(
        self, manifest: Manifest, incoming_partitions: list[int], bitmap: _RowBitmap
    ) -> list[str]:
        """Return the directories of partitions that receive new rows or contain replaced rows."""
        return manifest.folders_with(bitmap.partitions.union(incoming_partitions))

    @property
    def _part_sql(self) -> str:
        return f"coalesce(bigint({self.partition or 0}), 0)"

    def _write(self, rows: DataFrame) -> list[str]:
        """Write new data files. Rebalancing splits skewed partitions without sampling the rows."""
        folder = f"data/{uuid.uuid4().hex}"
        location = self._locate(folder)
        if not self.partition:
            write_parquet(rows, location, options=self.write_options)
            return [folder]
        rebalanced_df = rows.selectExpr("*", f"{self._part_sql} AS _part").hint(
            "rebalance", "_part"
        )
        sorted_df = rebalanced_df.sortWithinPartitions(
            "_part", *map(F.expr, self.order)
        )
        write_parquet(sorted_df, location, "error", ["_part"], self.write_options)
        return [
            f"{folder}/{path.rpartition('/')[2]}"
            for path in self._partitions_of(location)
        ]

    def _partitions_of(self, location: str) -> list[str]:
        return self._storage.matches(f"{location}/_part=*")

    def _scan(
        self,
        folders: Sequence[str],
        schema: StructType | str,
        defaults: Mapping[str, str],
    ) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        with limit_listing_parallelism(self.spark):
            df = self.spark.read.schema(schema).parquet(*map(self._locate, folders))
        for name in defaults.keys() & set(df.columns):
            value_or_default = F.expr(f"coalesce({name}, {defaults[name]})")
            df = df.withColumn(name, value_or_default).withMetadata(
                name, schema[name].metadata
            )
        return df

    def _locate(self, folder: str) -> str:
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder
