"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006).

A document is split only if it is longer than a sequence. Each chunk is placed to minimise the
sum, over all gap sizes (remaining capacities), of the squared number of open sequences with that
gap. This keeps the gap sizes diverse, so later chunks are likely to find an exact fit.
Because the corpus is finite, a new sequence is opened only when a chunk fits in no open one.
"""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.llm.frames import map_text_batches
from tremorgrid.llm.tokens import BatchTokenizer
from tremorgrid.llm.words import concat_ranges
from tremorgrid.scratch import materialize_with_count

SEQUENCE_TOKENS = 4096

_ID_TYPE = np.dtype("<u4")
_CHUNK_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Each distinct word is encoded once per batch, so larger batches avoid more repeated work.
_BATCH_BYTES = 32 << 20


def tokenize_into_chunks(
    documents: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = 1,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise (doc_id, text), append `eos_token_id` and split into chunks of up to `capacity` ids.

    Returns doc_id, piece (0-based chunk index), start (token offset in the document), length and
    `ids` (little-endian uint32 bytes). Null or empty text yields only the EOS token. Each row is
    treated as a separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    tokenizer = BatchTokenizer(tokenizer_path)

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoded = tokenizer.encode(batch["text"])
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_token_id).astype(
            _ID_TYPE, copy=False
        )
        token_counts = np.diff(offsets) + 1
        chunk_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(batch)), chunk_counts)
        chunk_idx = concat_ranges(chunk_counts)
        lengths = np.minimum(token_counts[doc_idx] - chunk_idx * capacity, capacity)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": chunk_idx * capacity,
                "length": lengths,
                "ids": [
                    chunk.tobytes() for chunk in np.split(ids, np.cumsum(lengths)[:-1])
                ],
            }
        )

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    return map_text_batches(texts, chunk_batch, _CHUNK_SCHEMA, batch_bytes=_BATCH_BYTES)


def pack_chunks(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, chunks_per_task: int = 100_000
) -> DataFrame:
    """Assign each (doc_id, piece, length) row a `sequence_id` and an `offset` in that sequence.

    Chunks are hash-partitioned into buckets of about `chunks_per_task`. Each bucket is packed
    independently, longest chunk first, with ties broken by doc_id. The packing tasks receive
    lengths rather than token data. Every bucket has the same length distribution as the corpus,
    so partitioning costs about one partly filled sequence per bucket. Existing `sequence_id` and
    `offset` columns are replaced; all other columns are preserved.
    """
    indexed_chunks, chunk_count = materialize_with_count(
        chunks.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")
        )
    )

    def pack_bucket(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by([("length", "descending"), ("doc_id", "ascending")])
        local_ids, offsets = sum_of_squares_packing(
            bucket["length"].to_pylist(), capacity
        )
        sequence_ids = (bucket["lot"].to_numpy() << 32) + local_ids
        return pa.table(
            {"number": bucket["number"], "sequence_id": sequence_ids, "offset": offsets}
        )

    num_buckets = max(math.ceil(chunk_count / chunks_per_task), 1)
    assignments = (
        indexed_chunks.selectExpr(
            "number",
            "row.doc_id",
            "row.length",
            f"pmod(xxhash64(row.doc_id, row.piece, row.length), {num_buckets}) AS lot",
        )
        .groupBy("lot")
        .applyInArrow(pack_bucket, "number bigint, sequence_id bigint, offset bigint")
    )
    return indexed_chunks.join(assignments, "number").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate chunks into one row per sequence: `ids`, `length`, `doc_ids` and `offsets`."""
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
            F.expr("sum(length) AS length"),
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
            "length",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def sum_of_squares_packing(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` in order and return their sequence ids and offsets. Ties use the best fit."""
    if lengths and not 1 <= min(lengths) <= max(lengths) <= capacity:
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens")
    sequences_by_gap: dict[int, list[int]] = defaultdict(list)
    # Change in the sum of squares from adding or removing a sequence with each gap size. Full
    # sequences are excluded. A new sequence is always available but costs more than any open one.
    add_cost = np.ones(capacity + 1)
    remove_cost = np.full(capacity + 1, np.inf)
    add_cost[0], remove_cost[capacity] = 0, 2 * len(lengths)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for index, length in enumerate(lengths):
        new_gap = int((add_cost[:-length] + remove_cost[length:]).argmin())
        old_gap = new_gap + length
        if old_gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[old_gap].pop()
        sequences_by_gap[new_gap].append(sequence_id)
        for gap in {old_gap, new_gap} - {0, capacity}:
            count = len(sequences_by_gap[gap])
            add_cost[gap], remove_cost[gap] = 2 * count + 1, (
                1 - 2 * count if count else np.inf
            )
        sequence_ids[index], offsets[index] = sequence_id, capacity - old_gap
    return sequence_ids, offsets
