"""Schemas and readers for the input tables, stored as `<name>.parquet` in a data directory."""

from datetime import UTC, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorgrid.functions.outlines import OUTLINE_TYPE
from tremorgrid.functions.scoring import DEFAULT_SCORE_RULE
from tremorgrid.functions.times import WEEK
from tremorgrid.operators.quality import require_columns
from tremorgrid.session import apply_required_settings
from tremorgrid.storage import Storage

# A data directory is a snapshot: events since HISTORY_START as of SNAPSHOT_TIME, plus the polls
# and updates received until NEXT_RUN_TIME. Only the predefined queries use these timestamps.
# Jobs take their own as arguments.
HISTORY_START = datetime(2023, 9, 26, tzinfo=UTC)
SNAPSHOT_TIME = datetime(2024, 1, 30, tzinfo=UTC)
NEXT_RUN_TIME = SNAPSHOT_TIME + WEEK
HISTORY_PERIODS = (SNAPSHOT_TIME - HISTORY_START) // DEFAULT_SCORE_RULE.lookback

EVENT_SCHEMA = (
    "quake_id string, time_utc timestamp, mag double, place string, lon double, lat double, "
    "depth_km double"
)
FILE_SCHEMA = "file_path string, content binary"

SCHEMAS = {
    "quakes": (
        f"{EVENT_SCHEMA}, raw string, ingested_at timestamp, updated_at timestamp, "
        "source_name string"
    ),
    "feed_polls": (
        "poll_id bigint, source_name string, fetched_at timestamp, start_time timestamp, "
        "end_time timestamp, http_status int, body string"
    ),
    "quake_updates": (
        "update_id bigint, batch_id bigint, received_at timestamp, source_name string, "
        f"{EVENT_SCHEMA}"
    ),
    "ingest_marks": (
        "source_name string, last_success_ts timestamp, updated_at timestamp, notes string"
    ),
    "counties": f"county_fips string, state_fips string, county_name string, geom {OUTLINE_TYPE}",
    "county_files": FILE_SCHEMA,
    "boundary_files": FILE_SCHEMA,
    "zones": f"zone_id bigint, zone_name string, srid int, geom {OUTLINE_TYPE}",
    "sites": "site_id bigint, portfolio_id bigint, lon double, lat double, insured_usd bigint",
}


def get_input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_schema(spark, get_input_path(data_dir, name), name)


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in names]


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory with the declared schema of input table `name`."""
    return apply_required_settings(spark).read.schema(SCHEMAS[name]).parquet(path)


def read_with_schema_validation(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Like `read_with_schema`, but raise `ConstraintError` if any file lacks a declared column.

    Spark reads a missing column as nulls, which would overwrite valid values in an upsert.
    """
    df = read_with_schema(spark, path, name)
    storage = Storage(spark, path)
    sample_file_by_schema = {
        storage.parquet_layout(file): file for file in map(unquote, df.inputFiles())
    }
    for file in sample_file_by_schema.values():
        require_columns(spark.read.parquet(file), StructType.fromDDL(SCHEMAS[name]))
    return df
