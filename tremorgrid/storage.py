"""File system utilities for any Hadoop-compatible storage that Spark is configured to access."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tremorgrid.session import overridden

_SMALL_FILE_COST_BYTES = 256 << 10


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "error",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write a DataFrame to Parquet with timestamp statistics and frequent page size checks.

    The default timestamp encoding has no statistics, which prevents data skipping on time filters.
    Parquet also buffers 100 rows by default before checking the page size, which is too many when
    a single row can be several megabytes.
    """
    writer = df.write.option("parquet.page.size.row.check.min", 4).options(
        **options or {}
    )
    timestamp_conf = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    with overridden(df.sparkSession, timestamp_conf):
        writer.parquet(path, mode, list(partition_by) or None)


def has_input_files(df: DataFrame) -> bool:
    """Return whether the DataFrame has input files, without fetching their names into Python."""
    return len(df._jdf.inputFiles()) > 0


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager:
    """Temporarily limit partition discovery to one task per core instead of one per directory."""
    num_tasks = str(spark.sparkContext.defaultParallelism)
    return overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks}
    )


def configure_small_file_reads(spark: SparkSession) -> None:
    """Configure Spark to list and read many small files per task, preserving explicit settings.

    By default Spark launches one listing task per file and one read task per 32 files. The
    settings are not restored, because a streaming source reads the session config on every batch.
    """
    num_tasks = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks,
        "spark.sql.files.openCostInBytes": _SMALL_FILE_COST_BYTES,
    }
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, str(value))


class TemporaryFolder(NamedTuple):
    path: str
    remove: Callable[[], None]


class Storage:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isDirectory()

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def make_temporary_folder(self, parent: str, purpose: str) -> TemporaryFolder:
        """Create a uniquely named directory that is deleted on Spark exit, if not before."""
        path = f"{parent.rstrip('/')}/tremorgrid-{purpose}-{uuid.uuid4().hex}"
        hadoop_path = self._path(path)
        self._fs.mkdirs(hadoop_path)
        self._fs.deleteOnExit(hadoop_path)

        def remove() -> None:
            self._fs.delete(hadoop_path, True)
            self._fs.cancelDeleteOnExit(hadoop_path)

        return TemporaryFolder(path, remove)

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_match(self, pattern: str) -> str | None:
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def first_empty(self, path: str, suffixes: tuple[str, ...]) -> str | None:
        """Recursively search `path` for a zero-byte file with one of the given suffixes."""
        for status in self._fs.listStatus(self._path(path)):
            if status.isDirectory():
                if empty_file := self.first_empty(
                    status.getPath().toString(), suffixes
                ):
                    return empty_file
            elif not status.getLen() and (name := status.getPath().toString()).endswith(
                suffixes
            ):
                return name
        return None

    def rename(self, source: str, target: str) -> None:
        """Rename a file, raising FileExistsError if `target` exists or the rename fails."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"Cannot rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a new text file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def parquet_layout(self, path: str) -> str:
        """Return the schema from a Parquet file's footer as a string."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self._fs.getConf(), self._path(path))
        return footer.getFileMetaData().getSchema().toString()

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []
