"""Exact Jaccard self-join on word shingles, using the size-aware method (Deng, Tao and Li, 2018).

1. Screen out documents with too many unique shingles to match any other. Counting a subset of
   the shingles rules out most of a corpus. Remaining identical sets are deduplicated to one node.
2. Apply a prefix filter: with shingles ordered by ascending frequency, two similar sets must
   share at least two shingles in their short prefixes.
3. Generate signatures. Small sets use the two-element subsets of their prefix, which are highly
   selective. Large sets have too many subsets, so they are indexed by single shingles. The size
   boundary between the two is chosen to minimize the estimated cost.
4. Group posting lists with the same minimum node into a bucket. Tasks scan an inverted index of
   each bucket's sets to compute intersection sizes. The `linking` module keeps this work linear
   for large clusters of near-duplicates.

Text is tokenized on ASCII whitespace, with A-Z lowercased. Shingles are compared as 64-bit
hashes, and a collision only matters if it occurs within a pair of documents.
"""

import hashlib
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.llm.frames import (
    DOCUMENT_KEY_TYPE,
    broadcast_if_small,
    deduplicate_documents,
    document_key,
    to_list_array,
    map_text_batches,
    exclude_documents,
)
from tremorgrid.llm.linking import find_linked_components
from tremorgrid.llm.words import WHITESPACE_SPLIT_TABLE, WordBatch, encode_utf8
from tremorgrid.scratch import materialize, materialize_with_count

SETS_PER_BLOCK = 128

_SHINGLES_PER_BLOCK = 500_000
_LISTS_PER_SCAN = 4096
# Shuffling one signature costs about as much as scanning this many posting list entries in a task.
_ENTRIES_PER_SIGNATURE = 100


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    A text with fewer than `shingle_words` words yields one shingle; one with no words yields none.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 51 to 100"
            )

    @property
    def slack(self) -> str:
        """SQL expression for how many of a set's `n_shingles` a matching set may be missing."""
        return f"(n_shingles * {100 - self.percent} DIV 100)"


def near_duplicate_groups(
    documents: DataFrame,
    rule: JaccardSimilarity = JaccardSimilarity(),
    boundary: int | None = None,
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and group_size for each (doc_id, text) row.

    `component_id` is the smallest doc_id in the connected component and `group_size` is its row
    count. Texts that are null or contain no words never match. Rows with a null or duplicate id
    are treated as ordinary documents, but `component_id` is null only if the component has no
    non-null id. Other columns are ignored.

    `boundary` overrides the maximum size of a small set. It never affects the result.
    """
    singletons_df, grouped_df = _group_documents(documents, rule, boundary)
    return singletons_df.selectExpr(
        "*", "doc_id AS component_id", "1L AS group_size"
    ).union(grouped_df.select("key.doc_id", "n_shingles", "first.doc_id", "group_size"))


def drop_near_duplicates(
    documents: DataFrame, rule: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the row with the smallest doc_id in each near-duplicate group, with all its columns."""
    documents = deduplicate_documents(documents)
    _, grouped_df = _group_documents(documents, rule, None)
    return exclude_documents(documents, grouped_df.where("key != first").select("key"))


def choose_size_boundary(prefixes_df: DataFrame) -> int:
    """Return the set size up to which subset enumeration is cheaper than list scans, or 0."""
    size_bins = sorted(
        prefixes_df.groupBy(F.expr("int(4 * log2(n_shingles))"))
        .agg(
            F.expr("max(n_shingles) AS largest"),
            F.expr("sum(size(prefix) / 2 * (size(prefix) - 1)) AS enumerating"),
            F.expr(
                f"sum(size(prefix) - 1 + longest_list / {_ENTRIES_PER_SIGNATURE}) AS scanning"
            ),
        )
        .select("largest", "enumerating", "scanning")
        .collect()
    )
    extra_costs = accumulate(
        (row.enumerating - row.scanning for row in size_bins), initial=0
    )
    return min(zip(extra_costs, [0, *(row.largest for row in size_bins)], strict=True))[
        1
    ]


def _group_documents(
    documents: DataFrame, rule: JaccardSimilarity, boundary: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the screened-out singletons, and the other documents with their group's `first` key."""
    texts = documents.select(document_key(documents).alias("key"), "text")
    screened_df, candidate_count = materialize_with_count(
        _screen_singletons(texts, rule), "n_shingles IS NULL"
    )
    candidates_df = broadcast_if_small(
        screened_df.where("n_shingles IS NULL"), candidate_count
    )
    shingled_df = materialize(
        _build_shingle_sets(
            texts.join(candidates_df, F.expr("key.doc_id <=> doc_id"), "semi"), rule
        )
    )
    sets_df = materialize(
        shingled_df.where("n_shingles > 0")
        .groupBy("fingerprint", "n_shingles")
        .agg(
            *map(
                F.expr,
                ("min(key) AS first", "count(*) AS copies", "first(shingles) shingles"),
            )
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    def find_edges_in_cells(cells_df: DataFrame) -> DataFrame:
        return (
            cells_df.join(sets_df.select("node", "shingles"), "node")
            .groupBy("bucket", "cell")
            .applyInArrow(
                lambda cell: _links(cell, rule.percent), "one bigint, other bigint"
            )
        )

    components_df = find_linked_components(
        _assign_buckets(sets_df, rule, boundary), find_edges_in_cells
    )
    labelled_df = sets_df.join(components_df, "node", "left").selectExpr(
        "fingerprint", "first", "copies", "coalesce(component, node) AS component"
    )
    summary_df = labelled_df.groupBy("component").agg(
        F.expr("min(first) AS first"), F.expr("sum(copies) AS group_size")
    )
    set_groups_df = labelled_df.drop("first").join(materialize(summary_df), "component")
    grouped_df = shingled_df.join(set_groups_df, "fingerprint", "left").selectExpr(
        "key",
        "n_shingles",
        "coalesce(first, key) AS first",
        "coalesce(group_size, 1) group_size",
    )
    return screened_df.where("n_shingles IS NOT NULL"), grouped_df


def _screen_singletons(texts: DataFrame, rule: JaccardSimilarity) -> DataFrame:
    """Return each doc_id, with `n_shingles` set only if the id is unique and provably has no match.

    Only part of the hash range is counted, twice the minimum needed to rule out a match. Documents
    that are not ruled out go through the full join, so there are no false negatives.
    """
    singletons_df = (
        _build_shingle_sets(texts, rule, share=2 * (100 - rule.percent) / 100)
        .selectExpr("key.doc_id", "n_shingles", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(
            *map(
                F.expr,
                ("count(*) AS holders", "max(doc_id) doc_id", "max(n_shingles) size"),
            )
        )
        .where("holders = 1")
        .groupBy("doc_id", F.col("size").alias("n_shingles"))
        .count()
        .where(f"count > {rule.slack}")
    )
    return (
        texts.selectExpr("key.doc_id", "1 AS rows")
        .unionByName(singletons_df.drop("count"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.expr("if(sum(rows) = 1, max(n_shingles), NULL) AS n_shingles"))
    )


def _build_shingle_sets(
    texts: DataFrame, rule: JaccardSimilarity, share: float = 1.0
) -> DataFrame:
    """Return each set's size, fingerprint and `shingles` in the lowest `share` of the hash range."""
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def shingle_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordBatch(encode_utf8(batch["text"]), WHITESPACE_SPLIT_TABLE)
        is_start = (words.left >= rule.shingle_words) | (words.position == 0)
        hashes = words.shingles(rule.shingle_words)[is_start]
        offsets = np.searchsorted(words.text[is_start], np.arange(len(batch) + 1))
        shingle_sets = [
            _sorted_unique(hashes[start:stop]) for start, stop in pairwise(offsets)
        ]
        sampled = [
            s[: s.searchsorted(max_hash, "right")].view(np.int64) for s in shingle_sets
        ]
        return pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": [len(s) for s in shingle_sets],
                "fingerprint": [hashlib.sha256(s).digest()[:16] for s in shingle_sets],
                "shingles": to_list_array(
                    [len(s) for s in sampled], np.concatenate(sampled)
                ),
            }
        )

    set_schema = "n_shingles bigint, fingerprint binary, shingles array<bigint>"
    return map_text_batches(
        texts, shingle_batch, f"key {DOCUMENT_KEY_TYPE}, {set_schema}"
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _build_prefixes(sets_df: DataFrame, rule: JaccardSimilarity) -> DataFrame:
    """Build each set's prefix: those of its `slack` + 2 rarest shingles that occur in other sets.

    Sets with fewer than two such shingles are dropped.
    """
    postings_df = sets_df.selectExpr(
        "node", "n_shingles", "explode(shingles) AS shingle"
    )
    shared_shingles_df = materialize(
        postings_df.groupBy("shingle")
        .agg(F.expr("count(*) AS holders"))
        .where("holders > 1")
    )
    return (
        postings_df.join(shared_shingles_df, "shingle")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle) AS from_end",
        )
        .where(f"n_shingles - from_end < {rule.slack} + 2")
        .groupBy("node", "n_shingles")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(from_end, shingle)), false).shingle AS prefix"
            ),
            F.expr("max(holders) AS longest_list"),
        )
        .where("size(prefix) >= 2")
    )


def _assign_buckets(
    sets_df: DataFrame, rule: JaccardSimilarity, boundary: int | None
) -> DataFrame:
    """Return (bucket, node, load) rows such that any two matching sets share a bucket."""
    prefixes_df = materialize(_build_prefixes(sets_df, rule))
    if boundary is None:
        boundary = choose_size_boundary(prefixes_df)
    subsets_sql = """flatten(transform(prefix, (second, i) ->
        transform(slice(prefix, 1, i), first -> xxhash64(first, second))))"""
    can_match_large_sql = f"100 * n_shingles >= {rule.percent * (boundary + 1)}"
    signatures_df = prefixes_df.selectExpr(
        "node",
        f"greatest(1 / {SETS_PER_BLOCK}, least(n_shingles / {_SHINGLES_PER_BLOCK}, 0.25)) AS load",
        f"""explode(concat(
            if(n_shingles <= {boundary}, {subsets_sql}, array()),
            if({can_match_large_sql}, slice(prefix, 1, size(prefix) - 1), array())
        )) AS signature""",
    )
    buckets_df = materialize(
        signatures_df.groupBy("signature")
        .agg(F.expr("min(node) AS bucket"), F.expr("count(*) AS length"))
        .where("length > 1")
    )
    members_df = signatures_df.join(buckets_df, "signature").select(
        "bucket", "node", "load"
    )
    return materialize(members_df.distinct())


def _links(cell: pa.Table, percent: int) -> pa.Table:
    """Return edges from each set's component to that of the first set it can reach in the cell."""
    sizes = pc.list_value_length(cell["shingles"]).to_numpy().astype(np.int64)
    overlaps = _intersection_sizes(pc.list_flatten(cell["shingles"]).to_numpy(), sizes)
    is_match = 100 * overlaps >= percent * (sizes[:, None] + sizes - overlaps)
    roots = np.arange(len(sizes))
    while (
        (min_roots := np.where(is_match, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    components = cell["component"].to_numpy()
    is_new_edge = components != components[roots]
    return pa.table(
        {"one": components[roots][is_new_edge], "other": components[is_new_edge]}
    )


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes, accumulated over posting lists."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order]
    equals_prev = np.r_[False, shingles[1:] == shingles[:-1], False]
    is_shared = equals_prev[:-1] | equals_prev[1:]
    list_ids = np.cumsum(~equals_prev[:-1][is_shared]) - 1
    set_ids = set_ids[is_shared]
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_starts = np.flatnonzero(np.diff(list_ids // _LISTS_PER_SCAN, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(list_ids)]):
        rows = list_ids[start:stop] - list_ids[start]
        incidence = np.zeros((rows[-1] + 1, len(sizes)), np.float32)
        incidence[rows, set_ids[start:stop]] = 1
        overlaps += (incidence.T @ incidence).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps
