"""Detect benchmark text in a corpus with a prefix-filtered set similarity join (Xiao et al., 2008).

1. Scan the corpus once, recording the positions of shingles that pass the benchmark's Bloom filter.
2. Order shingles by corpus frequency, rarest first. A document that reaches the overlap threshold
   must contain a shingle from the passage's prefix, so only prefix shingles are joined.
3. Prune pairs that cannot reach the threshold with length and positional filters.
4. Verify the remaining candidates on exact shingle text, in windows as long as the passage.

Document text is never shuffled, and the benchmark is a regular table of any size. Words are runs
of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.llm.frames import (
    DOCUMENT_KEY_TYPE,
    ascii_lower,
    document_key,
    to_list_array,
    map_text_batches,
    exclude_documents,
)
from tremorgrid.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch, encode_utf8
from tremorgrid.scratch import materialize, materialize_with_metrics

WINDOW_WORDS = 10

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The Bloom filter takes 1 to 32 MiB. As it saturates, the joins must discard more false positives.
_MIN_FILTER_SLOTS = 1 << 17
_MAX_FILTER_SLOTS = 1 << 22


@dataclass(frozen=True)
class ContainmentRule:
    """A window contains a passage if it has at least `percent`% of the passage's distinct shingles.

    A passage with fewer than `shingle_words` words is treated as a single shingle.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage must be from 1 to 100"
            )


def find_contained_items(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
) -> DataFrame:
    """Find exact and near matches of benchmark items (item_id, text) in documents (doc_id, text).

    Returns `doc_id`, `item_id`, the best window's `containment` score (0 to 1), and `start`, the
    position of its first matching word. Ties go to the earliest window. Texts that are null or
    have no words never match. Duplicate document rows are each reported, while duplicate item
    rows are reported once.
    """
    passages = _tokenize_items(benchmark)
    scanned_docs, windows = _find_containing_windows(documents, passages, rule)
    return (
        windows.join(_passage_item_mapping(passages), "passage")
        .groupBy("row", "item_id")
        .agg(F.expr("min(struct(-containment AS loss, start)) AS best"))
        .join(scanned_docs, "row")
        .selectExpr("key.doc_id", "item_id", "-best.loss AS containment", "best.start")
    )


def contamination_report(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Report the spans of each document that match a `window_words`-gram of a benchmark item.

    Shorter items must match in full. Returns one row per input row, including rows with null or
    duplicate ids: `doc_id`, `n_words`, `n_hit`, `hit_spans` (word offsets, end exclusive) and the
    sorted, distinct `item_ids`. A null text has zero words. Items with a null id count towards
    hits but are omitted from `item_ids`. Other columns are ignored.
    """
    passages = _item_ngrams(benchmark, window_words)
    scanned_docs, windows = _find_containing_windows(
        documents, passages, ContainmentRule(percent=100)
    )
    exact_matches = materialize(
        windows.where("verbatim").select("row", "passage", "start", "length")
    )
    hit_positions = (
        exact_matches.selectExpr(
            "row", "explode(sequence(start, start + length - 1)) AS word"
        )
        .groupBy("row")
        .agg(F.expr("sort_array(collect_set(word)) AS hit"))
    )
    matched_items = (
        exact_matches.join(_passage_item_mapping(passages), "passage")
        .groupBy("row")
        .agg(F.expr("sort_array(collect_set(item_id)) AS item_ids"))
    )
    spans_sql = """zip_with(
        filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
        filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
        (first, last) -> named_struct('start', first, 'end', last + 1))"""
    return (
        scanned_docs.join(hit_positions, "row", "left")
        .join(matched_items, "row", "left")
        .selectExpr(
            "key.doc_id",
            "n_words",
            "bigint(coalesce(array_size(hit), 0)) AS n_hit",
            f"coalesce({spans_sql}, array()) AS hit_spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents in which `contamination_report` finds a hit, preserving all columns."""
    passages = _item_ngrams(benchmark, window_words)
    scanned_docs, windows = _find_containing_windows(
        documents, passages, ContainmentRule(percent=100)
    )
    contaminated = scanned_docs.join(windows.where("verbatim"), "row", "semi")
    return exclude_documents(documents, contaminated.select("key"))


def _tokenize_items(benchmark: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(ascii_lower("text"), F.lit(_WORD_PATTERN), 0)
    return benchmark.select("item_id", words.alias("words")).where("size(words) > 0")


def _item_ngrams(benchmark: DataFrame, width: int) -> DataFrame:
    return _tokenize_items(benchmark).selectExpr(
        "item_id", f"explode({_ngrams_sql(width)}) AS words"
    )


def _ngrams_sql(width: int) -> str:
    """Return SQL for the `width`-grams of `words`. A shorter array yields a single n-gram."""
    return f"""transform(
        sequence(0, greatest(size(words) - {width}, 0)),
        first -> transform(
            sequence(first, least(first + {width}, size(words)) - 1), i -> words[i]))"""


def _with_passage_id(passages: DataFrame) -> DataFrame:
    return passages.withColumn("passage", F.unhex(F.md5(F.array_join("words", " "))))


def _passage_item_mapping(passages: DataFrame) -> DataFrame:
    return _with_passage_id(passages).select("passage", "item_id").distinct()


def _find_containing_windows(
    documents: DataFrame, passages: DataFrame, rule: ContainmentRule
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents, keyed by `row`, and their windows that contain a passage."""
    shingled_passages, metrics = materialize_with_metrics(
        _with_passage_id(passages.select("words").distinct()).selectExpr(
            "passage",
            "size(words) AS length",
            f"least(size(words), {rule.shingle_words}) AS width",
            f"transform({_ngrams_sql(rule.shingle_words)}, run -> array_join(run, ' ')) AS shingles",
            "size(array_distinct(shingles)) AS set_size",
            f"int((set_size * {rule.percent}L + 99) DIV 100) AS needed",
        ),
        shingles=F.sum("set_size"),
        widths=F.collect_set("width"),
    )
    passage_shingles = shingled_passages.selectExpr(
        "passage",
        "width",
        "set_size",
        "needed",
        "explode(array_distinct(shingles)) AS shingle",
    )
    scanned_docs = _scan(
        documents,
        _build_bloom_filter(passage_shingles, metrics["shingles"] or 0),
        metrics["widths"],
    )
    doc_shingles = scanned_docs.selectExpr("row", "n_words", "inline(sightings)")
    matches = (
        _find_candidate_pairs(doc_shingles, passage_shingles)
        .join(passage_shingles.select("passage", "shingle"), "passage")
        .join(doc_shingles, ["row", "shingle"])
        .groupBy("row", "passage")
        .agg(F.expr("sort_array(collect_list(struct(position, shingle))) AS matches"))
    )
    return scanned_docs, _verify_candidates(matches.join(shingled_passages, "passage"))


def _find_candidate_pairs(
    doc_shingles: DataFrame, passage_shingles: DataFrame
) -> DataFrame:
    """Return the (row, passage) pairs that pass the prefix, length and positional filters."""
    frequencies = materialize(
        doc_shingles.groupBy("shingle").agg(F.expr("count(*) AS frequency"))
    )
    prefixes = (
        passage_shingles.join(frequencies, "shingle", "left")
        .selectExpr(
            "* EXCEPT (frequency)",
            "row_number() OVER (PARTITION BY passage ORDER BY frequency NULLS FIRST, shingle) AS n",
        )
        .where("n <= set_size - needed + 1")
    )
    ranked_shingles = (
        doc_shingles.select("row", "n_words", "shingle")
        .distinct()
        .join(frequencies, "shingle")
        .selectExpr(
            "*",
            "rank() OVER (PARTITION BY row ORDER BY frequency DESC, shingle DESC) - 1 AS later",
        )
    )
    # Positional filter: only shingles ordered after the last prefix match can add to the overlap.
    return (
        ranked_shingles.join(prefixes, "shingle")
        .where("n_words - width + 1 >= needed")
        .groupBy("row", "passage", "needed")
        .agg(F.expr("count(*) + min(later) AS most_shared"))
        .where("most_shared >= needed")
        .select("row", "passage")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Return the windows, each starting at a match, that have enough distinct matching shingles."""
    window_end_sql = "matches[first].position + size(shingles)"
    start_indices_sql = f"""filter(
        sequence(0, size(matches) - 1),
        first -> get(matches, first + needed - 1).position < {window_end_sql})"""
    window_shingles_sql = f"""transform(
        filter(
            sequence(first, first + size(shingles) - 1), i -> get(matches, i).position < {window_end_sql}),
        i -> matches[i].shingle)"""
    window_sql = f"""transform(array({window_shingles_sql}), seen -> named_struct(
        'start', matches[first].position,
        'shared', size(array_distinct(seen)),
        'verbatim', seen = shingles))[0]"""
    return (
        candidates.selectExpr(
            "*", f"inline(transform({start_indices_sql}, first -> {window_sql}))"
        )
        .where("shared >= needed")
        .selectExpr(
            "row",
            "passage",
            "start",
            "length",
            "shared / set_size AS containment",
            "verbatim",
        )
    )


def _scan(
    documents: DataFrame, bloom_filter: np.ndarray, widths: Sequence[int]
) -> DataFrame:
    """Count each document's words and collect its shingles that pass the Bloom filter."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordBatch(encode_utf8(batch["text"]), PUNCTUATION_SPLIT_TABLE)
        bloom_hits = []
        for width in widths:
            slots, masks = _bloom_slots_and_masks(
                words.shingles(width), len(broadcast_filter.value)
            )
            is_hit = (broadcast_filter.value[slots] & masks == masks) & (
                words.left >= width
            )
            bloom_hits += [(start, width) for start in np.flatnonzero(is_hit).tolist()]
        bloom_hits.sort()
        starts = np.array([start for start, _ in bloom_hits], np.int64)
        shingles = pa.array([words.phrase(*hit) for hit in bloom_hits], pa.string())
        occurrences = pa.StructArray.from_arrays(
            [words.position[starts], shingles], ["position", "shingle"]
        )
        hit_counts = np.bincount(words.text[starts], minlength=len(batch))
        return pa.record_batch(
            [batch["key"], words.counts, to_list_array(hit_counts, occurrences)],
            ["key", "n_words", "sightings"],
        )

    scanned_docs = map_text_batches(
        documents.select(document_key(documents).alias("key"), "text"),
        scan_batch,
        f"key {DOCUMENT_KEY_TYPE}, n_words bigint, "
        "sightings array<struct<position: bigint, shingle: string>>",
    )
    return materialize(scanned_docs.withColumn("row", F.monotonically_increasing_id()))


def _build_bloom_filter(passage_shingles: DataFrame, num_shingles: int) -> np.ndarray:
    """Build a Bloom filter of bounded size over the `shingle` column of `passage_shingles`."""
    num_slots = min(
        max(1 << num_shingles.bit_length(), _MIN_FILTER_SLOTS), _MAX_FILTER_SLOTS
    )

    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordBatch(encode_utf8(batch["shingle"]), PUNCTUATION_SPLIT_TABLE)
        hashes = [
            words.shingles(width)[(words.position == 0) & (words.left == width)]
            for width in np.unique(words.counts)
        ]
        slots, masks = _bloom_slots_and_masks(np.concatenate(hashes), num_slots)
        return pa.record_batch({"slot": slots, "bits": masks.view(np.int64)})

    slot_masks = (
        map_text_batches(
            passage_shingles.select("shingle"),
            hash_batch,
            "slot bigint, bits bigint",
            column="shingle",
        )
        .groupBy("slot")
        .agg(F.expr("bit_or(bits) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(num_slots, np.int64)
    bloom_filter[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bloom_filter.view(np.uint64)


def _bloom_slots_and_masks(
    hashes: np.ndarray, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map each hash to the index of a 64-bit slot and a mask with up to four bits set."""
    masks = np.zeros_like(hashes)
    for shift in (40, 46, 52, 58):
        masks |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
    return hashes.view(np.int64) & num_slots - 1, masks
