"""Warehouse table definitions, organized in four layers under one root directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorgrid.functions.crs import LON_LAT_METADATA
from tremorgrid.functions.outlines import POINT_FROM_LON_LAT, POINT_TYPE
from tremorgrid.functions.times import (
    WEEK,
    timestamp_lit,
    period_index_sql,
    week_index_range,
)
from tremorgrid.operators.centroids import county_centroids
from tremorgrid.operators.events import ARRIVAL_COLUMNS
from tremorgrid.operators.quality import Checks
from tremorgrid.scratch import scratch_path
from tremorgrid.sources.inputs import SCHEMAS, get_input_path
from tremorgrid.sources.tables import Table
from tremorgrid.storage import Storage

# ref: boundaries and ingest state. bronze: raw events. silver: events enriched with their county.
# gold: scores and other results.
LAYERS = ("ref", "bronze", "silver", "gold")

LOADED_TABLES = ("quakes", "counties", "ingest_marks")
AUDIT_COLUMNS = ("ingested_at", "updated_at")
CENTROID_VIEW = "ref_county_centroids"
EVENT_WEEK_EXPR = period_index_sql("time_utc", WEEK)

# Session config key that records which warehouse backs the centroid view.
_CENTROID_VIEW_ROOT_KEY = "spark.tremorgrid.centroidView.root"
# Parquet keeps min/max statistics per page, so small pages of sorted rows improve data skipping.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.counties = self.table(
            "ref",
            "counties",
            checks=Checks(("county_fips", "state_fips"), "county_fips"),
            on_publish=self._refresh_centroid_view,
        )
        self.ingest_marks = self.table(
            "ref",
            "ingest_marks",
            checks=Checks(("source_name", "updated_at"), "source_name"),
        )
        self.quakes = self.table(
            "bronze",
            "quakes",
            key=["quake_id"],
            checks=Checks(
                ("quake_id", "time_utc", "lon", "lat", "geom", *AUDIT_COLUMNS),
                "quake_id",
            ),
            defaults={"geom": POINT_FROM_LON_LAT},
            partition=EVENT_WEEK_EXPR,
            order=["floor(lat)", "lon"],
            write_options=_SMALL_PAGE_OPTIONS,
        )
        self.quakes_by_county = self.table(
            "silver",
            "quakes_by_county",
            key=["quake_id"],
            partition=EVENT_WEEK_EXPR,
            order=["state_fips", "county_fips", "floor(lat * 16)", "lon"],
            write_options=_SMALL_PAGE_OPTIONS,
        )
        self.county_counts = self.table("gold", "county_counts")
        self.county_scores = self.table("gold", "county_scores")

    @classmethod
    def from_inputs(
        cls, spark: SparkSession, data_dir: str, *names: str
    ) -> "Warehouse":
        """Create a temporary warehouse seeded with the named tables from a data directory."""
        warehouse = cls.scratch(spark)
        for name in names:
            getattr(warehouse, name).adopt(
                get_input_path(data_dir, name), get_declared_schema(name)
            )
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse that lasts for the lifetime of the Spark application."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def table(self, layer: str, name: str, **table_options) -> Table:
        if layer not in LAYERS:
            raise ValueError(
                f"Unknown layer {layer!r}; the layers are {', '.join(LAYERS)}"
            )
        return Table(self.spark, f"{self.root}/{layer}/{name}", **table_options)

    def create_missing(self) -> None:
        """Create the layer directories and the loaders' target tables if they do not exist."""
        storage = Storage(self.spark, self.root)
        for layer in LAYERS:
            storage.make_folder(f"{self.root}/{layer}")
        for name in LOADED_TABLES:
            getattr(self, name).create_if_absent(get_declared_schema(name))

    def county_centroids(self) -> DataFrame:
        """Return county centroids, computed on read so they stay in sync with the county table."""
        return county_centroids(self.counties.read())

    def define_centroid_view(self) -> None:
        """Register the centroid temp view, which is refreshed after each county table write."""
        self.county_centroids().createOrReplaceTempView(CENTROID_VIEW)
        self.spark.conf.set(_CENTROID_VIEW_ROOT_KEY, self.root)

    def stored_tables(self) -> dict[str, Table]:
        """Return all existing tables, keyed by `<layer>_<name>`. Use them for reading only."""
        paths = Storage(self.spark, self.root).matches(
            f"{self.root}/{{{','.join(LAYERS)}}}/*"
        )
        tables = {
            "_".join(path.split("/")[-2:]): Table(self.spark, path) for path in paths
        }
        return {name: table for name, table in tables.items() if table.exists()}

    def define_views(self) -> None:
        """Register temp views for all `stored_tables` and the county centroids."""
        for name, table in self.stored_tables().items():
            table.read().createOrReplaceTempView(name)
        if self.counties.exists():
            self.define_centroid_view()

    def _refresh_centroid_view(self) -> None:
        if self.spark.conf.get(_CENTROID_VIEW_ROOT_KEY, None) == self.root:
            self.define_centroid_view()


def read_time_range(
    events_table: Table, since: datetime | None = None, before: datetime | None = None
) -> DataFrame:
    """Read a time range from a table partitioned by `EVENT_WEEK_EXPR`, with partition pruning.

    Filters on the sort columns need no special handling: Parquet statistics provide data skipping.
    """
    df = events_table.read(week_index_range(since, before))
    if since:
        df = df.where(F.col("time_utc") >= timestamp_lit(since))
    if before:
        df = df.where(F.col("time_utc") < timestamp_lit(before))
    return df


def get_declared_schema(name: str) -> StructType:
    """Return the current schema of one of the `LOADED_TABLES`."""
    extra_columns_ddl = (
        f", geom {POINT_TYPE}, {ARRIVAL_COLUMNS}" if name == "quakes" else ""
    )
    schema = StructType.fromDDL(SCHEMAS[name] + extra_columns_ddl)
    if "geom" in schema.names:
        schema["geom"].metadata = LON_LAT_METADATA
    return schema


def with_point_geometry(events_df: DataFrame) -> DataFrame:
    """Add or replace `geom` with each event's epicentre as a 2D EPSG:4326 point."""
    point = F.expr(POINT_FROM_LON_LAT).alias("geom", metadata=LON_LAT_METADATA)
    return events_df.drop("geom").select("*", point)
