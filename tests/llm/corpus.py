"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorgrid.sources.inputs import get_input_path

# Names that collide with the operators' temporary columns, plus one that needs quoting.
CLASHING_NAMES = (
    "key",
    "row",
    "count",
    "bucket",
    "node",
    "number",
    "position",
    "words",
    "a.b",
)


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from `rows`, with an extra column for each of `CLASHING_NAMES`."""
    columns = spark.createDataFrame([], schema).columns
    table = pa.table({name: [row[i] for row in rows] for i, name in enumerate(columns)})
    extra_columns = {name: F.lit("extra") for name in CLASHING_NAMES}
    return spark.createDataFrame(table, schema).withColumns(extra_columns)


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_df(spark, list(rows), "doc_id bigint, text string")


def random_words(rng: random.Random, count: int, vocab_size: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], n_edits: int, vocab_size: int = 10**6
) -> list:
    edited = list(words)
    for word in random_words(rng, n_edits, vocab_size):
        edited[rng.randrange(len(edited))] = word
    return edited


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(get_input_path(data_dir, name)).to_pylist()


def brute_force_components(nodes: list, has_edge) -> dict:
    """Map each node to the smallest node in its connected component by comparing all pairs."""
    labels = {node: node for node in nodes}
    for i, u in enumerate(nodes):
        for v in nodes[:i]:
            if labels[u] != labels[v] and has_edge(u, v):
                low, high = sorted([labels[u], labels[v]])
                labels = {
                    node: low if label == high else label
                    for node, label in labels.items()
                }
    return labels
