"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tremorgrid.session import SettingError, is_single_machine
from tremorgrid.storage import Storage, write_parquet

_Result = TypeVar("_Result")
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Make a new, empty folder under `spark.checkpoint.dir`.

    It lasts until the end of the enclosing `scratch_scope`, or else until Spark exits.
    """
    checkpoint_dir = _get_shared_checkpoint_dir(spark)
    scratch_dir = Storage(spark, checkpoint_dir).make_temporary_folder(
        checkpoint_dir, label
    )
    if scope := _scope.get():
        scope.callback(scratch_dir.remove)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this block's scratch directories on exit, so they do not accumulate in long runs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


@contextmanager
def kept_briefly(func: Callable[[], _Result]) -> Iterator[_Result]:
    """Yield the result of `func` and delete the scratch directories it created on exit.

    Scratch directories created in the body of the `with` block are not affected.
    """
    with ExitStack() as scope:
        token = _scope.set(scope)
        try:
            result = func()
        finally:
            _scope.reset(token)
        yield result


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to scratch storage as Parquet and return a DataFrame that reads it back.

    This truncates the lineage and gives the optimiser accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{scratch_path(spark, 'rows')}/data"
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and compute aggregate `metrics` in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_cols)), observation.get


def materialize_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching a SQL `condition` in the same pass."""
    materialized_df, metrics = materialize_with_metrics(
        rows, matches=F.expr(f"count_if({condition})")
    )
    return materialized_df, metrics["matches"]


def _get_shared_checkpoint_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if is_single_machine(spark):
        return f"file:{tempfile.gettempdir()}"
    raise SettingError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )
