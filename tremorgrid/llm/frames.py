"""DataFrame helpers shared by the corpus operators."""

import string
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tremorgrid.scratch import materialize_with_count
from tremorgrid.session import apply_required_settings, repartition_if_small
from tremorgrid.sources.inputs import get_input_path

MAX_BROADCAST_ROWS = 1_000_000
DOCUMENT_KEY_TYPE = "struct<unnamed: boolean, doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return apply_required_settings(spark).read.parquet(get_input_path(data_dir, name))


def ascii_lower(text: Column | str) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a small table of fixed-width rows. Larger ones use a shuffle join."""
    return F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df


def materialize_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize and count a table of fixed-width rows, adding a broadcast hint if it is small."""
    return broadcast_if_small(*materialize_with_count(df))


def document_key(documents: DataFrame) -> Column:
    """Build a composite key that handles null and duplicate ids. Keys sort by id, nulls last."""
    doc_id = documents["doc_id"].cast("bigint")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(documents["text"]).alias("text_hash"),
    )


def alias_passthrough_columns(documents: DataFrame) -> DataFrame:
    """Alias all but `doc_id` and `text` by position to avoid collisions with internal columns."""
    indexed_columns = enumerate(documents.columns)
    return documents.toDF(
        *(n if n in ("doc_id", "text") else f"column_{i}" for i, n in indexed_columns)
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate on (doc_id, text). Avoids shuffling the text if the ids are already unique."""
    if documents.groupBy("doc_id").count().where("count > 1").isEmpty():
        return documents
    return documents.dropDuplicates(["doc_id", "text"])


def exclude_documents(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose `document_key` appears in the single-column DataFrame `keys`."""
    excluded_keys = materialize_lookup_table(keys.toDF("key"))
    return documents.join(
        excluded_keys, document_key(documents) == excluded_keys["key"], "anti"
    )


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
    column: str = "text",
    batch_bytes: int = 1 << 19,
) -> DataFrame:
    """Apply `func` to Arrow batches of whole rows, each with about `batch_bytes` of `column` data.

    This bounds the memory usage of vectorized code, which allocates many bytes per byte of text.
    """
    column_names = df.columns

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            input_batch.rename_columns(column_names) for input_batch in batches
        ):
            cumulative_bytes = np.cumsum(
                pc.binary_length(batch[column]).fill_null(0), dtype=np.int64
            )
            starts = np.flatnonzero(
                np.diff(cumulative_bytes // batch_bytes, prepend=-1)
            )
            for start, stop in pairwise([*starts, len(batch)]):
                yield func(batch.slice(start, stop - start))

    # Use positional aliases because Spark parses a dot in a column name as nested field access.
    aliased_df = df.toDF(*(f"column_{i}" for i in range(len(column_names))))
    return repartition_if_small(aliased_df).mapInArrow(map_partition, schema)


def to_list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split flat `values` into an Arrow list array with the given list lengths."""
    return pa.ListArray.from_arrays(
        np.r_[0, np.cumsum(lengths)].astype(np.int32), values
    )
