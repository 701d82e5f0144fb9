"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. They are applied to any session that reads our data.
REQUIRED_SETTINGS = {
    # Keep the last value of a duplicate JSON key instead of failing to parse the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Settings for sessions created by this package.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Micro-batches and iterative jobs repeat more stages than the default 100-entry codegen cache
    # holds, and an isolated class loader per stream would cause cache misses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20


class SettingError(ValueError):
    """Raised when a required Spark setting is missing."""


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one set by spark-submit."""
    builder = SparkSession.builder.appName("tremorgrid")
    if master:
        builder = builder.master(master)
    return apply_required_settings(
        builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    )


def apply_required_settings(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_SETTINGS` to a session that may have been created elsewhere."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings within a `with` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` if its estimated size is too small to use all cores.

    Intended for use before expensive transformations. Larger inputs are returned unchanged.
    """
    parallelism = get_default_parallelism(df.sparkSession)
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(parallelism, *keys)
        if 2 * size_bytes < parallelism * _MIN_SPLIT_BYTES
        else df
    )


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
