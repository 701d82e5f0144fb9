"""Exact and near-duplicate line removal across a corpus, using only DataFrame functions.

Each line is normalised to its lower-case words. Edit distance decides whether two lines are
similar, and each connected component of similar lines keeps its first occurrence. Candidate pairs
come from two equi-joins:

- The lines share an anchor: a character n-gram, selected by its hash, at offsets that the allowed
  edits can align. At 80 percent this finds every similar pair of lines under 32 characters. Longer
  lines can be missed if their edits are so dense throughout that hardly any n-gram is left intact.
- Their 64-bit SimHashes (Charikar, 2002) differ in few bits, and so agree on whole blocks of bits
  (Manku, Jain and Das Sarma, 2007). This covers lines too repetitive to have many anchors.

The number of pairs that share an anchor by chance is quadratic in the corpus size, so pairs are
not stored or shuffled. Instead, a line and its text are replicated to each bucket in which it has
a candidate, and compared there. Anchors and replicas can be several times the size of the text,
so they are shuffled in batches, and each batch's shuffle files are released before the next one
starts. Tables with a row per line or pair get no broadcast hint, since they would have to fit in
one JVM.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorgrid.functions.planning import pushdown_barrier
from tremorgrid.llm.frames import (
    broadcast_if_small,
    deduplicate_documents,
    document_key,
    materialize_lookup_table,
    alias_passthrough_columns,
)
from tremorgrid.llm.linking import (
    bucket_layout,
    assign_first_pass_cells,
    assign_second_pass_cells,
    with_block_count,
)
from tremorgrid.operators.graphs import connected_components
from tremorgrid.scratch import kept_briefly, materialize, materialize_with_metrics
from tremorgrid.session import overridden, repartition_if_small

LINES_PER_BLOCK = 64
LINES_PER_COPIED_BLOCK = 1024
MAX_UNCROWDED_LINES = 256
MIN_BYTES_PER_PART = 128 << 20

# A run of letters, marks and digits. The middle part is only a fast path that skips the Unicode
# lookup for ASCII letters.
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}][a-z]*[\p{L}\p{M}\p{N}]*"
_NODE_COLUMNS = ["simhash", "digest"]
_PAIR_COLUMNS = ["one_digest", "other_digest"]
_MAX_LENGTH_SQL = "greatest(one_length, other_length)"
_SIMHASH_BITS = 64
# A word's weight is at most 3, so five words' votes for one SimHash bit fit in a 4-bit counter.
_WORDS_PER_BALLOT, _BALLOT_BITS = 5, 4
# The highest lane of a packed sum includes the sign bit, which must not raise an overflow error.
_WRAPPING_ARITHMETIC_CONF = {"spark.sql.ansi.enabled": "false"}
# A line has fewer votes than bytes, so up to this size its vote counts fit in 14 bits.
_MAX_BYTES_FOR_NARROW_LANES = 16_000
# Join keys are made wide enough that a bucket averages at most this many unrelated lines.
_RANDOM_COLLISIONS_PER_BUCKET = 64
_CHUNK_SIZES_IN_WORDS = (12, 200)
# Lines within this SimHash Hamming distance are likely matches. Only affects the order of checks.
_LIKELY_MATCH_MAX_BITS = 16
# Lines sharing this many buckets are likely matches. Only affects which pairs are compared first.
_LIKELY_MATCH_MIN_BUCKETS = 5
# A line's histogram packs its length and its frequent-character counts into a few longs, a byte each.
_HISTOGRAM_COLUMNS = [f"tally_{i}" for i in range(4)]
_COUNTS_PER_LONG = 7
_SUMMARY_COLUMNS = ["digest", "length", *_HISTOGRAM_COLUMNS]
# Frequent characters are estimated from a sample of line prefixes. Any choice gives the same edges.
_SAMPLED_LINES, _SAMPLED_CHARS = 2000, 100
# Line length per word of chunk size above which the chunked edit distance is worth trying, for
# likely matches and for all other pairs respectively.
_STRETCH_IF_PROMISING, _STRETCH_ANYWAY = 12, 200
_MIN_CHARS_FOR_LOST_RUNS = 128
_MIN_CHARS_FOR_WIDER_RUNS = 256
# Anchor width by minimum length of the longer line. Editing a fifth of the line must leave an
# n-gram intact at the first three widths. Unrelated lines seldom share the wider ones.
_ANCHOR_WIDTHS = {0: 2, 10: 3, 20: 4, 32: 8, 56: 12, 128: 14}
_ANCHORS_PER_LINE = 28
# Lines are split into segments so that each n-gram row does not carry the whole of a long line.
_OFFSETS_PER_SEGMENT = 1024
# Bucket sizes are estimated from every nth entry. A prime stride avoids aliasing with repeated text.
_SAMPLE_STRIDE = 17
# Approximate shuffle bytes for a line's bucket entries, and for a replica excluding its text.
_ENTRY_BYTES_PER_LINE, _BYTES_PER_COPY = 1900, 80
# A long line counts as several in a block. One with a common passage is costlier still to compare.
_CHARS_PER_LOAD = 512
_CHARS_PER_LOAD_WITH_PASSAGE = 96
_MAX_LOAD = 32
# Each batch of buckets rescans all lines, so these batches are allowed to exceed the text size.
_BUCKET_PARTITION_HEADROOM = 1.5
# Every step reads a materialized result, so none needs the shuffle files of an earlier one.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
# The JVM does not JIT-compile longer methods, so Spark has to split the code of such a stage.
_CODEGEN_METHOD_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_NamePair = tuple[str, str]


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity thresholds for near-duplicate lines.

    Two lines are similar if their edit distance is at most `100 - percent` percent of the longer
    line's length. Lines whose SimHashes differ in at most `max_bits` bits are compared even if they
    share no anchor.
    """

    max_bits: int = 3
    percent: int = 80

    def __post_init__(self):
        if not 0 <= self.max_bits < 16 or not 0 < self.percent <= 100:
            raise ValueError(
                "Allow 0 to 15 different bits, and a percentage from 1 to 100"
            )

    def key_masks(self, lines: int) -> list[int]:
        """Return signed bit masks such that any two hashes within `max_bits` agree on at least one.

        A higher line count gives more and wider masks. This affects the cost, never the pairs found.
        """
        key_bits = math.log2(max(lines / _RANDOM_COLLISIONS_PER_BUCKET, 1))
        num_blocks = max(
            math.ceil(self.max_bits / (1 - key_bits / _SIMHASH_BITS)), self.max_bits + 1
        )
        bits = [
            *(1 << bit for bit in range(_SIMHASH_BITS - 1)),
            -(1 << _SIMHASH_BITS - 1),
        ]
        blocks = [sum(bits[offset::num_blocks]) for offset in range(num_blocks)]
        return [
            sum(subset) for subset in combinations(blocks, num_blocks - self.max_bits)
        ]


@dataclass(frozen=True)
class _Corpus:
    """The normalised `texts` of the distinct lines, their `count` and their `size` in bytes."""

    texts: DataFrame
    count: int
    size: int

    def parts_for(self, shuffled_bytes: float, headroom: float = 1) -> int:
        """Return the batch count that limits each shuffle to about `headroom` times the text size."""
        return max(
            math.ceil(shuffled_bytes / headroom / max(self.size, MIN_BYTES_PER_PART)), 1
        )

    def side(self, end: str) -> DataFrame:
        """Return the texts as one side of a join, with `end` as the node name and column prefix."""
        prefixed = (F.col(name).alias(f"{end}_{name}") for name in self.texts.columns)
        return self.texts.select(F.struct(*_NODE_COLUMNS).alias(end), *prefixed).drop(
            f"{end}_simhash"
        )


def dedup_lines(
    documents: DataFrame, rule: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate lines from `text`, keeping each group's first by doc_id and line number.

    Adds `lines_removed`, replacing any existing column of that name, and preserves all others.
    Lines are split on line feeds. Lines without a letter or digit are always kept, and null text
    stays null. A document that loses all its lines is left empty. Rows with the same id and text
    are deduplicated, and rows with a null id sort last.
    """
    column_names = documents.drop("lines_removed").columns
    with overridden(
        documents.sparkSession, _LOW_DISK_USAGE_CONF | _CODEGEN_METHOD_LIMIT_CONF
    ):
        documents = deduplicate_documents(
            alias_passthrough_columns(documents.drop("lines_removed"))
        )
        with kept_briefly(
            lambda: _find_duplicate_positions(documents, rule)
        ) as positions:
            return _remove_lines(documents, positions).toDF(
                *column_names, "lines_removed"
            )


def drop_repeated_lines(
    documents: DataFrame, rule: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Apply `dedup_lines`, dropping the added column and any documents that it leaves blank."""
    aliased = alias_passthrough_columns(documents)
    deduplicated = dedup_lines(aliased, rule).where(
        r"lines_removed = 0 OR text RLIKE '\\S'"
    )
    return deduplicated.select(aliased.columns).toDF(*documents.columns)


def line_fingerprints(documents: DataFrame) -> DataFrame:
    """Return the position (`place`) and the SimHash and digest (`node`) of each line with words."""
    is_long = f"octet_length({{}}) > {_MAX_BYTES_FOR_NARROW_LANES}".format
    short_lines = _explode_lines(_texts(documents)).where(f"NOT {is_long('line')}")
    long_lines = _explode_lines(_texts(documents.where(is_long("text")))).where(
        is_long("line")
    )
    return _compute_fingerprints(short_lines, lane_bits=16).union(
        _compute_fingerprints(long_lines, lane_bits=32)
    )


def _compute_fingerprints(lines: DataFrame, lane_bits: int) -> DataFrame:
    """Sum each line's weighted votes, and set the SimHash bits that have a majority.

    One 64-bit sum packs the counters for several bits, one per lane. A bias is added so that a
    lane's second-highest bit is set exactly when that lane has a majority.
    """
    lane_ones = _repeat_in_lanes_sql(1, lane_bits)
    counter_mask = _repeat_in_lanes_sql((1 << _BALLOT_BITS) - 1, lane_bits)
    bias = f"({(1 << lane_bits - 2) - 1} - shiftright(sum(weight), 1)) * {lane_ones}"
    vote_sums = (
        F.expr(
            f"sum(shiftright(ballot_{bit}, {shift}) & {counter_mask}) AS votes_{shift + bit}"
        )
        for shift in range(0, lane_bits, _BALLOT_BITS)
        for bit in range(_BALLOT_BITS)
    )
    majority_bits = (
        f"shiftleft(shiftright(votes_{bit} + head_start, {lane_bits - 2}) & {lane_ones}, {bit})"
        for bit in range(lane_bits)
    )
    with overridden(lines.sparkSession, _WRAPPING_ARITHMETIC_CONF):
        return (
            _partial_simhash_votes(lines)
            .groupBy("unnamed", "doc_id", "text_hash", "line_no", "digest")
            .agg(*vote_sums, F.expr(f"{bias} AS head_start"))
            .selectExpr(
                "struct(struct(unnamed, doc_id, text_hash) AS key, line_no) AS place",
                f"struct({' | '.join(majority_bits)} AS simhash, digest) AS node",
            )
        )


def _partial_simhash_votes(lines: DataFrame) -> DataFrame:
    """Return one row per small group of a line's distinct words, with summed `weight` and votes.

    A word votes for the bits that are set in its hash. Short words have a lower weight, since all
    lines share them. Column `ballot_n` packs the votes for bits n, n + 4, n + 8 and so on.
    """
    slots = range(_WORDS_PER_BALLOT)
    lane_ones = _repeat_in_lanes_sql(1, _BALLOT_BITS)
    group_offsets = f"if(size(voters) > 0, sequence(0, size(voters) - 1, {_WORDS_PER_BALLOT}), NULL)"
    weight = "CASE WHEN {0} IS NULL THEN 0L WHEN octet_length({0}) > 3 THEN 3L ELSE 1L END".format
    packed_votes = (
        " + ".join(
            f"(shiftright(hash_{i}, {bit}) & {lane_ones}) * weight_{i}" for i in slots
        )
        for bit in range(_BALLOT_BITS)
    )
    return (
        lines.select("key.*", "line_no", _tokenize("line").alias("words"))
        .selectExpr("*", "xxhash64(words) AS digest", "array_distinct(words) AS voters")
        .selectExpr("*", f"explode({group_offsets}) AS first")
        .withColumns({f"word_{i}": F.expr(f"get(voters, first + {i})") for i in slots})
        .withColumns({f"hash_{i}": F.xxhash64(f"word_{i}") for i in slots})
        .withColumns({f"weight_{i}": F.expr(weight(f"word_{i}")) for i in slots})
        .withColumns(
            {f"ballot_{bit}": F.expr(votes) for bit, votes in enumerate(packed_votes)}
        )
        .withColumn("weight", F.expr(" + ".join(f"weight_{i}" for i in slots)))
    )


def _repeat_in_lanes_sql(value: int, lane_bits: int) -> str:
    """Return a 64-bit SQL literal with `value` repeated in every lane."""
    return f"{sum(value << shift for shift in range(0, _SIMHASH_BITS, lane_bits))}L"


def _texts(documents: DataFrame) -> DataFrame:
    return repartition_if_small(
        documents.select(document_key(documents).alias("key"), "text")
    )


def _explode_lines(texts: DataFrame) -> DataFrame:
    return texts.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )


def _tokenize(column: str) -> Column:
    return F.regexp_extract_all(F.lower(column), F.lit(_WORD_PATTERN), 0)


def _find_duplicate_positions(documents: DataFrame, rule: LineSimilarity) -> DataFrame:
    """Return the position (`place`) of every line that is not the first of its duplicate group."""
    occurrences = line_fingerprints(documents).select("place", "node.*")
    first_occurrences = occurrences.groupBy(_NODE_COLUMNS).agg(
        F.expr("min(place) AS first")
    )
    with kept_briefly(
        lambda: materialize(first_occurrences.select(*_NODE_COLUMNS, "first.*"))
    ) as materialized:
        lines, metrics = materialize_with_metrics(
            _lines_with_words(documents, materialized).withColumns(
                _char_histogram(_most_frequent_characters(documents))
            ),
            count=F.count("digest"),
            size=F.expr("coalesce(sum(octet_length(text)), 0)"),
        )
    distinct_lines = lines.where("digest IS NOT NULL")
    edges = _links(_Corpus(distinct_lines.drop("place"), **metrics), rule)
    return (
        lines.where("digest IS NULL")
        .select("place")
        .union(_near_duplicate_positions(distinct_lines, edges))
    )


def _lines_with_words(documents: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    """Return the `place` of each line with words, plus node and `text` for first occurrences."""
    is_first = F.col("digest").isNotNull()
    text = F.when(is_first, F.array_join(_tokenize("line"), " "))
    return (
        _explode_lines(_texts(documents))
        .join(first_occurrences, ["key", "line_no"], "left")
        .where(is_first | F.lower("line").rlike(_WORD_PATTERN))
        .select(
            F.struct("key", "line_no").alias("place"),
            *_NODE_COLUMNS,
            text.alias("text"),
        )
        .withColumn("length", F.length("text"))
        .withColumn("is_latin1", ~F.col("text").rlike(r"[^\x00-\xFF]"))
    )


def _most_frequent_characters(documents: DataFrame) -> list[str]:
    """Return the most frequent characters in a sample of lines, as many as fit in a histogram."""
    lines = documents.select(F.explode(F.split("text", "\n")).alias("line"))
    sample = lines.selectExpr(f"left(line, {_SAMPLED_CHARS}) AS line").limit(
        _SAMPLED_LINES
    )
    characters = sample.select(
        F.explode(F.split(F.array_join(_tokenize("line"), " "), "")).alias("char")
    )
    ranked = (
        characters.where("char != ''")
        .groupBy("char")
        .count()
        .orderBy(F.desc("count"), "char")
    )
    return [
        row.char for row in ranked.take(len(_HISTOGRAM_COLUMNS) * _COUNTS_PER_LONG - 1)
    ]


def _char_histogram(characters: list[str]) -> dict[str, Column]:
    """Return columns that pack the `length` of `text` and its count of each of the `characters`."""
    counts = [F.col("length")]
    for character in characters:
        counts.append(F.array_size(F.split("text", character)) - 1)
    packed = dict.fromkeys(_HISTOGRAM_COLUMNS, F.lit(0).cast("bigint"))
    for position, count in enumerate(counts):
        index, lane = divmod(position, _COUNTS_PER_LONG)
        packed[_HISTOGRAM_COLUMNS[index]] += F.shiftleft(
            count.cast("bigint").bitwiseAND(255), 8 * lane
        )
    return packed


def _near_duplicate_positions(lines: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the position of each distinct line that is connected to an earlier one."""
    components = connected_components(edges, in_jvm=True)
    nodes = lines.select(F.struct(*_NODE_COLUMNS).alias("node"), "place")
    positions = materialize(nodes.join(components, "node").drop("node"))
    first_positions = positions.groupBy("component").agg(F.expr("min(place) AS place"))
    return positions.join(first_positions, "place", "anti").select("place")


def _links(corpus: _Corpus, rule: LineSimilarity) -> DataFrame:
    """Return enough edges between nodes `one` and `other` to connect all similar candidates.

    Checking a few likely matches per line connects most near-duplicates. The remaining candidates
    are compared afterwards, unless they are already in the same component.
    """

    def prepare_cells() -> tuple[DataFrame, DataFrame, int]:
        with kept_briefly(lambda: _find_bucket_members(corpus, rule)) as members:
            hot_lines = _hot_bucket_lines(members, corpus)
            initial_edges = _verify_pairs(
                _build_adjacency_lists(_likely_pairs(members, hot_lines)), corpus, rule
            )
            components = materialize(connected_components(initial_edges, in_jvm=True))
            return components, *_build_cells(members, hot_lines, components, corpus)

    with kept_briefly(prepare_cells) as (components, cells, size_bytes):
        num_batches = corpus.parts_for(size_bytes, _BUCKET_PARTITION_HEADROOM)
        edges = _in_parts(
            cells, "bucket", num_batches, partial(_find_links_in_cells, rule=rule)
        )
        return edges.union(materialize(components.where("node != component")))


def _build_bucket_entries(
    texts: DataFrame, count: int, rule: LineSimilarity, predicate: str = "true"
) -> DataFrame:
    """Return a `bucket` row per anchor (with its `start`) and per SimHash key (with its `bits`)."""
    texts = repartition_if_small(texts)
    keys = ", ".join(
        f"xxhash64({mask}L, simhash & {mask}L)" for mask in rule.key_masks(count)
    )
    simhash_entries = texts.selectExpr(
        f"explode(array({keys})) AS bucket",
        *_SUMMARY_COLUMNS,
        "0 AS start",
        "simhash AS bits",
    )
    anchor_entries = _extract_anchors(texts, rule.percent, predicate).selectExpr(
        "*", "0L AS bits"
    )
    return anchor_entries.unionByName(simhash_entries.where(predicate))


def _extract_anchors(texts: DataFrame, percent: int, predicate: str) -> DataFrame:
    """Select each line's first and last character n-grams, and those with the lowest hashes.

    A pair is joined at the anchor width of its longer line, so a line gets anchors of every width
    up to that of the longest line it can be similar to.
    """
    upper_bounds = [*list(_ANCHOR_WIDTHS)[1:], 1 << 31]
    widths = ", ".join(
        f"if(length < {upper_bound} AND length * 100L >= {min_length * percent}, {width}, NULL)"
        for (min_length, width), upper_bound in zip(
            _ANCHOR_WIDTHS.items(), upper_bounds, strict=True
        )
    )
    segment = (
        f"substring(chars, 4 * skipped + 1, 4 * ({_OFFSETS_PER_SEGMENT} + width - 1))"
    )
    has_low_hash = f"shiftrightunsigned(bucket, 32) * (length - width + 1) < {_ANCHORS_PER_LINE << 32}L"
    return (
        texts.selectExpr("*", f"explode(array({widths})) AS width")
        .where("width <= length")
        # UTF-32 is fixed-width, so an n-gram can be sliced without scanning the text before it.
        .selectExpr(
            "digest", *_HISTOGRAM_COLUMNS, "width", "encode(text, 'UTF-32') AS chars"
        )
        .selectExpr("*", "shiftright(length(chars), 2) AS length")
        .selectExpr(
            "*",
            f"explode(sequence(0, length - width, {_OFFSETS_PER_SEGMENT})) AS skipped",
        )
        .selectExpr(*_SUMMARY_COLUMNS, "width", "skipped", f"{segment} AS piece")
        .selectExpr(
            "*", "explode(sequence(0, shiftright(length(piece), 2) - width)) AS step"
        )
        .selectExpr("*", "skipped + step AS start")
        .where(predicate)
        .selectExpr(
            "*", "xxhash64(substring(piece, 4 * step + 1, 4 * width)) AS bucket"
        )
        .where(f"start = 0 OR start = length - width OR {has_low_hash}")
        .select("bucket", *_SUMMARY_COLUMNS, "start")
    )


def _find_bucket_members(corpus: _Corpus, rule: LineSimilarity) -> DataFrame:
    """Return the bucket entries that have a candidate match or are in a hot bucket (`is_crowded`)."""
    texts, count = corpus.texts, corpus.count
    is_sampled = f"start % {_SAMPLE_STRIDE} = pmod(digest, {_SAMPLE_STRIDE})"
    hot_buckets = materialize_lookup_table(
        _build_bucket_entries(texts, count, rule, is_sampled)
        .groupBy("bucket")
        .agg(
            F.expr(f"count(*) * {_SAMPLE_STRIDE} > {MAX_UNCROWDED_LINES} AS is_crowded")
        )
        .where("is_crowded")
    )

    def filter_matched_entries(batch: DataFrame) -> DataFrame:
        # Salt hot buckets by digest to avoid skew, so their entries join only to their own line.
        join_key = pushdown_barrier(
            F.expr("if(is_crowded, xxhash64(bucket, digest), bucket)")
        )
        entries = batch.join(hot_buckets, "bucket", "left").select(
            *batch.columns, join_key.alias("cell")
        )
        # Both sides use all columns, so that Spark reuses one shuffle for them.
        join_condition = f"""a.cell = b.cell AND (b.cell != b.bucket OR
            a.digest != b.digest AND {_is_candidate_sql(rule, ("a.", "b."), ("start", "start"))})"""
        return (
            entries.alias("a")
            .join(entries.alias("b").hint("merge"), F.expr(join_condition), "semi")
            .selectExpr(
                "bucket", "digest", "bits", "start", "cell != bucket AS is_crowded"
            )
        )

    num_batches = corpus.parts_for(
        count * _ENTRY_BYTES_PER_LINE, _BUCKET_PARTITION_HEADROOM
    )
    return _in_parts(
        _build_bucket_entries(texts, count, rule),
        "bucket",
        num_batches,
        filter_matched_entries,
    )


def _is_candidate_sql(
    rule: LineSimilarity, lines: _NamePair, start_columns: _NamePair
) -> str:
    """Build a predicate that prefilters two bucket entries by length, anchor offset and histogram.

    `lines` holds their column prefixes. An edit changes at most two histogram counts, each by one.
    """
    a, b = lines
    max_edits = _allowed_edits_sql(f"greatest({a}length, {b}length)", rule.percent)
    # Counts are stored modulo 256, so a difference can only be underestimated.
    histogram_distance = " + ".join(
        f"abs((({a}{name} >> {8 * lane}) - ({b}{name} >> {8 * lane})) << 56 >> 56)"
        for name in _HISTOGRAM_COLUMNS
        for lane in range(_COUNTS_PER_LONG)
    )
    return f"""abs({a}length - {b}length) <= {max_edits} AND {_can_align_sql(rule, lines, lines, start_columns)}
        AND {histogram_distance} <= 2L * {max_edits}"""


def _can_align_sql(
    rule: LineSimilarity,
    lines: _NamePair,
    anchor_prefixes: _NamePair,
    start_columns: _NamePair,
) -> str:
    """Build a predicate for whether two lines' anchors have close `bits` and alignable offsets.

    Aligning them costs one edit for each extra character that a line has before or after its anchor.
    """
    (one, other), (a, b), (min_start, max_start) = lines, anchor_prefixes, start_columns
    max_edits = _allowed_edits_sql(
        f"greatest({one}length, {other}length)", rule.percent
    )
    return f"""bit_count({a}bits ^ {b}bits) <= {rule.max_bits}
        AND 2L * ({a}{min_start} - {b}{max_start}) <= {one}length - {other}length + {max_edits}
        AND 2L * ({a}{max_start} - {b}{min_start}) >= {one}length - {other}length - {max_edits}"""


def _allowed_edits_sql(length: str, percent: int) -> str:
    return f"int({length} * {100 - percent}L DIV 100)"


def _in_parts(
    rows: DataFrame, key: str, parts: int, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Partition `rows` by `key` into batches, materialize `step` for each in turn, and union them."""
    batches = (
        rows.where(f"pmod({key}, {parts}) = {batch_id}") for batch_id in range(parts)
    )
    return reduce(DataFrame.union, (materialize(step(batch)) for batch in batches))


def _hot_bucket_lines(members: DataFrame, corpus: _Corpus) -> DataFrame:
    """Return the lines in hot buckets, each with a sorted list of those `buckets` and its offsets."""
    return materialize(
        members.where("is_crowded")
        .repartition("digest")
        .groupBy("digest", "bucket")
        .agg(F.expr("min(start) AS start"))
        .groupBy("digest")
        .agg(F.expr("sort_array(collect_list(struct(bucket, start))) AS buckets"))
        .join(corpus.texts.select(*_NODE_COLUMNS, "length"), "digest")
    )


def _likely_pairs(members: DataFrame, crowd: DataFrame) -> DataFrame:
    """Return a few candidate pairs per line that are likely to connect it to its near-duplicates.

    Near-duplicates usually share a hub: the line with the lowest digest in several of their buckets.
    A line in several hot buckets (from `crowd`) is also paired with its nearest neighbours in a few.
    """
    hub_pairs = (
        members.where("NOT is_crowded")
        .selectExpr("min(digest) OVER (PARTITION BY bucket)", "digest")
        .toDF(*_PAIR_COLUMNS)
        .where("one_digest != other_digest")
        .groupBy(_PAIR_COLUMNS)
        .count()
        .where(f"count >= {_LIKELY_MATCH_MIN_BUCKETS}")
        .groupBy("other_digest")
        .agg(F.expr("min(one_digest) AS one_digest"))
    )
    hot_members = crowd.where(
        f"size(buckets) >= {_LIKELY_MATCH_MIN_BUCKETS}"
    ).selectExpr(
        "*",
        f"inline(slice(buckets, 1, {_LIKELY_MATCH_MIN_BUCKETS}))",
        f"1 / {LINES_PER_BLOCK} AS load",
    )
    hot_members = hot_members.withColumn(
        "node", F.struct(*_NODE_COLUMNS, "start", F.expr("length - start AS rest"))
    )
    return hub_pairs.unionByName(
        _nearest_neighbour_pairs(assign_first_pass_cells(with_block_count(hot_members)))
    )


def _nearest_neighbour_pairs(cells: DataFrame) -> DataFrame:
    """Pair each line with the nearest preceding line in its cell, by SimHash and anchor offset."""
    offset_distance = "(abs(own.start - earlier.start) + abs(own.rest - earlier.rest))"
    distance = f"bit_count(own.simhash ^ earlier.simhash) + 100L * {offset_distance} DIV (own.start + own.rest)"
    nearest = f"""transform(nodes, (own, i) -> array_min(transform(slice(nodes, 1, i), earlier ->
        named_struct('gap', {distance}, 'one', earlier, 'other', own)
    )))"""
    return (
        cells.groupBy("bucket", "cell")
        .agg(F.expr("sort_array(collect_list(node)) AS nodes"))
        .selectExpr(f"inline({nearest})")
        .where("gap IS NOT NULL")
        .selectExpr("one.digest AS one_digest", "other.digest AS other_digest")
    )


def _build_cells(
    members: DataFrame, crowd: DataFrame, components: DataFrame, corpus: _Corpus
) -> tuple[DataFrame, int]:
    """Replicate each member, with its text and component, to its cells, and estimate the bytes.

    Each row also lists the line's `earlier` anchors: those in buckets with a lower id.
    """
    digest_components = components.selectExpr(
        "node.digest", "component.digest AS component"
    )

    def with_component(rows: DataFrame) -> DataFrame:
        joined = rows.join(digest_components, "digest", "left")
        return joined.withColumn("component", F.coalesce("component", "digest"))

    anchors = (
        members.repartition("digest")
        .groupBy("digest", "bucket", "bits")
        .agg(F.expr("min(start) AS earliest"), F.expr("max(start) AS latest"))
        .groupBy("digest")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(bucket, bits, earliest, latest))) AS anchors"
            )
        )
    )
    texts = corpus.texts.join(anchors, "digest").withColumn(
        "bytes", F.octet_length("text")
    )
    lines = materialize(with_component(texts))
    entries = lines.selectExpr("*", "posexplode(anchors) AS (rank, anchor)").selectExpr(
        "* EXCEPT (simhash, digest, anchors, rank, anchor)",
        "struct(simhash, digest) AS node",
        "anchor.*",
        "slice(anchors, 1, rank) AS earlier",
    )
    has_common_passage = f"size(buckets) >= {_LIKELY_MATCH_MIN_BUCKETS}"
    chars_per_load = (
        f"if({has_common_passage}, {_CHARS_PER_LOAD_WITH_PASSAGE}, {_CHARS_PER_LOAD})"
    )
    loads = with_component(crowd).selectExpr(
        "explode(buckets.bucket) AS bucket",
        "component",
        f"least(greatest(length / {chars_per_load}, 1), {_MAX_LOAD}) AS load",
    )
    cells = assign_second_pass_cells(
        entries, bucket_layout(loads, LINES_PER_COPIED_BLOCK)
    )
    (size_bytes,) = cells.selectExpr(
        f"coalesce(sum(bytes + {_BYTES_PER_COPY}L), 0)"
    ).first()
    return cells.drop("bytes"), size_bytes


def _find_links_in_cells(cells: DataFrame, rule: LineSimilarity) -> DataFrame:
    """Return edges between similar candidates in different components, comparing each pair once."""
    prefixes = ("one_", "other_")
    start_columns = ("earliest", "latest")
    left, right = (
        cells.toDF(*(prefix + name for name in cells.columns)) for prefix in prefixes
    )
    already_compared = f"""arrays_overlap(one_earlier.bucket, other_earlier.bucket)
        AND exists(one_earlier, a -> exists(other_earlier, b ->
            a.bucket = b.bucket AND {_can_align_sql(rule, prefixes, ("a.", "b."), start_columns)}))"""
    join_condition = f"""one_bucket = other_bucket AND one_cell = other_cell
        AND one_component < other_component
        AND (one_block != other_block OR one_meets_itself AND other_meets_itself)
        AND {_is_candidate_sql(rule, prefixes, start_columns)} AND NOT ({already_compared})
        AND {_is_similar_sql(rule, "one_node", "other_node")}"""
    edges = left.join(right.hint("merge"), F.expr(join_condition))
    return edges.selectExpr("one_node AS one", "other_node AS other")


def _build_adjacency_lists(pairs: DataFrame) -> DataFrame:
    """Materialize one row per `other_digest`, with the digests paired with it as `partners`."""
    neighbours = F.collect_set("one_digest").alias("partners")
    return materialize(pairs.groupBy("other_digest").agg(neighbours))


def _verify_pairs(
    adjacency_lists: DataFrame, corpus: _Corpus, rule: LineSimilarity
) -> DataFrame:
    """Return the nodes `one` and `other` of the candidate pairs whose texts are similar.

    A line's text is looked up once. Each batch then shuffles it to the neighbours in that batch.
    """

    def filter_similar(batch: DataFrame) -> DataFrame:
        joined = batch.join(corpus.side("one").hint("merge"), "one_digest")
        return joined.where(_is_similar_sql(rule)).select("one", "other")

    other_side = corpus.side("other").join(adjacency_lists, "other_digest")
    shuffle_bytes = F.expr(
        f"sum(size(partners) * (octet_length(other_text) + {_BYTES_PER_COPY}L))"
    )
    with kept_briefly(
        lambda: materialize_with_metrics(other_side, sent=shuffle_bytes)
    ) as (materialized, metrics):
        pairs = materialized.selectExpr(
            "* EXCEPT (partners)", "explode(partners) AS one_digest"
        )
        num_batches = corpus.parts_for(corpus.size + (metrics["sent"] or 0))
        return _in_parts(pairs, "one_digest", num_batches, filter_similar)


def _is_similar_sql(
    rule: LineSimilarity, one: str = "one", other: str = "other"
) -> str:
    """Build a predicate for whether `one_text` and `other_text` are within the allowed edit distance.

    `one` and `other` name their node columns. Edit distance takes quadratic time, so it is computed
    only if cheaper bounds are inconclusive. The chunked edit distance is an upper bound, and the
    number of missing n-grams is a lower bound, since each needs an edit.
    """
    max_edits = _allowed_edits_sql(_MAX_LENGTH_SQL, rule.percent)
    is_likely_match = (
        f"bit_count({one}.simhash ^ {other}.simhash) <= {_LIKELY_MATCH_MAX_BITS}"
    )
    min_chars_per_word = (
        f"if({is_likely_match}, {_STRETCH_IF_PROMISING}, {_STRETCH_ANYWAY})"
    )
    upper_bound_checks = (
        f"WHEN {_MAX_LENGTH_SQL} > {chunk_size} * {min_chars_per_word} AND {_chunked_edit_distance_sql(chunk_size)} <= {max_edits}"
        for chunk_size in _CHUNK_SIZES_IN_WORDS
    )
    too_many_missing_ngrams = f"""if(one_is_latin1 AND other_is_latin1,
        {_exceeds_missing_ngrams_sql(max_edits, "ISO-8859-1", char_bytes=1)},
        {_exceeds_missing_ngrams_sql(max_edits, "UTF-32", char_bytes=4)})"""
    return f"""CASE
        WHEN abs(one_length - other_length) > {max_edits} THEN false
        {" THEN true ".join(upper_bound_checks)} THEN true
        WHEN {_MAX_LENGTH_SQL} >= {_MIN_CHARS_FOR_LOST_RUNS} AND {too_many_missing_ngrams} THEN false
        ELSE levenshtein(one_text, other_text, {max_edits}) >= 0 END"""


def _exceeds_missing_ngrams_sql(max_edits: str, charset: str, char_bytes: int) -> str:
    """Build a predicate for whether the shorter text lacks over `max_edits` of the longer's n-grams.

    Only non-overlapping n-grams count. One is missing if it occurs at no offset that `max_edits`
    edits can move it to. The scan advances one character after a match and skips past a missing
    n-gram. A second pointer, `goal`, starts enough skips ahead and always advances one character,
    so the limit is exceeded when the scan catches up with it.

    The shorter text is padded so that each search window starts at the n-gram's own offset. The
    search pattern starts at the last byte of the first character, which seldom matches by chance.
    """
    is_longer = "one_length >= other_length"
    padding = (
        f"repeat('-', shiftright({max_edits} + abs(one_length - other_length), 1))"
    )
    longer_text = f"encode(if({is_longer}, one_text, other_text), '{charset}')"

    def build_scan_sql(width: int) -> str:
        scan_inputs = f"""named_struct(
            'own', substring({longer_text}, {char_bytes}),
            'searched', encode({padding} || if({is_longer}, other_text, one_text), '{charset}'),
            'reach', {char_bytes} * ({max_edits} + {width}))"""
        goal_offset = f"least({width - 1} * ({max_edits} + 1), {_MAX_LENGTH_SQL})"
        goal_positions = f"sequence({char_bytes} * {goal_offset} + 1, {char_bytes} * {_MAX_LENGTH_SQL} + 1, {char_bytes})"
        is_found = f"""contains(
            string(substring(p.searched, at, p.reach)),
            string(substring(p.own, at, {char_bytes * (width - 1) + 1})))"""
        step = f"if({is_found}, {char_bytes}, {char_bytes * width})"
        return f"""{width} * ({max_edits} + 1) <= {_MAX_LENGTH_SQL} AND exists(array({scan_inputs}), p ->
            aggregate({goal_positions}, 1, (at, goal) -> if(at < goal, at + {step}, NULL)) IS NULL)"""

    return f"if({_MAX_LENGTH_SQL} < {_MIN_CHARS_FOR_WIDER_RUNS}, {build_scan_sql(3)}, {build_scan_sql(4)})"


def _chunked_edit_distance_sql(words_per_chunk: int) -> str:
    one_chunks, other_chunks = (
        f"regexp_extract_all({text}, '(?:[^ ]++ ?+){{1,{words_per_chunk}}}', 0)"
        for text in ("one_text", "other_text")
    )
    edits = "if(a = b, 0, levenshtein(coalesce(a, ''), coalesce(b, '')))"
    return f"aggregate(zip_with({one_chunks}, {other_chunks}, (a, b) -> {edits}), 0L, (sum, more) -> sum + more)"


def _remove_lines(documents: DataFrame, places: DataFrame) -> DataFrame:
    lines_to_remove, metrics = materialize_with_metrics(
        places.groupBy("place.key").agg(
            F.expr("collect_list(place.line_no) AS line_nos")
        ),
        lines=F.sum(F.size("line_nos")),
    )
    filtered_text = r"""transform(array(split(text, '\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), line_nos), i -> lines[i]), '\n'))[0]"""
    return (
        documents.withColumn("key", document_key(documents))
        .join(broadcast_if_small(lines_to_remove, metrics["lines"] or 0), "key", "left")
        .withColumn(
            "text",
            pushdown_barrier(F.expr(f"if(line_nos IS NULL, text, {filtered_text})")),
        )
        .selectExpr(
            *documents.columns, "coalesce(array_size(line_nos), 0) AS lines_removed"
        )
    )
