"""Utilities to stream from a landing directory and replay archived tables through streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tremorgrid.scratch import scratch_path, scratch_scope
from tremorgrid.session import (
    get_default_parallelism,
    overridden,
    apply_required_settings,
)
from tremorgrid.sources.inputs import SCHEMAS
from tremorgrid.sources.tables import Table
from tremorgrid.sources.warehouse import Warehouse

# Streaming state is never evicted, so the state store must be able to spill to disk.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Stream:
    """Source, sink and trigger configuration for a streaming job.

    `every` is the trigger interval, such as "1 minute". If it is unset, the job processes all
    available data and stops. Checkpoints are stored in the warehouse, so a restarted job resumes
    where it left off. `max_files` limits the files per micro-batch. `state_partitions` is fixed on
    the first run and defaults to one partition per core.
    """

    warehouse: Warehouse
    landing: str
    every: str | None = None
    max_files: int | None = None
    state_partitions: int | None = None

    def read(self, table: str) -> DataFrame:
        """Stream the landing directory's Parquet files using the input table's declared schema."""
        return self.reader().schema(SCHEMAS[table]).parquet(self.landing)

    def reader(self) -> DataStreamReader:
        reader = apply_required_settings(self.warehouse.spark).readStream
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )

    def start(
        self, name: str, df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a checkpointed `foreachBatch` query.

        `process_batch` must be idempotent, because the last batch may be replayed after a restart.
        """

        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode("update")
            .foreachBatch(process_with_cleanup)
            .option("checkpointLocation", f"{self.warehouse.root}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )

    def start_upserts(
        self, name: str, aggregates: DataFrame, table: Table
    ) -> StreamingQuery:
        """Start a query that upserts a streaming aggregation into a keyed table.

        A replayed batch is rewritten rather than skipped, because Spark commits the aggregation
        state only when the batch is evaluated.
        """
        spark = self.warehouse.spark
        partitions = str(self.state_partitions or get_default_parallelism(spark))
        with overridden(
            spark,
            {
                "spark.sql.shuffle.partitions": partitions,
                **_ROCKSDB_STATE_STORE_SETTINGS,
            },
        ):
            return self.start(
                name, aggregates, lambda batch_df, _: table.upsert(batch_df)
            )


def replay_archive(
    archive: DataFrame,
    arrival_col: str,
    warehouse: Warehouse,
    job: Callable[[Stream], StreamingQuery],
    num_deliveries: int = 2,
) -> None:
    """Write archived rows to a landing directory in arrival order, running `job` after each delivery."""
    stream = Stream(warehouse, scratch_path(warehouse.spark, "landing"))
    arrival_sql = f"unix_micros({arrival_col})"
    min_micros, max_micros = (
        archive.selectExpr(f"min({arrival_sql})", f"max({arrival_sql})")
        .fillna(0)
        .first()
    )
    step_micros = (max_micros - min_micros) // num_deliveries + 1
    for start in range(min_micros, max_micros + 1, step_micros):
        bounds = (
            f"timestamp_micros({start}) AND timestamp_micros({start + step_micros - 1})"
        )
        archive.where(f"{arrival_col} BETWEEN {bounds}").write.mode("append").parquet(
            stream.landing
        )
        job(stream).awaitTermination()
