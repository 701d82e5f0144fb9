"""Document quality scoring with a conditional random field that labels each line good or bad.

A document's score is the length-weighted mean probability that its lines are good. The model is
fitted on a bounded sample, and scoring is a single pass over the corpus without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.llm import crf
from tremorgrid.llm.fitting import Weights
from tremorgrid.llm.frames import (
    broadcast_if_small,
    to_list_array,
    map_text_batches,
    alias_passthrough_columns,
)
from tremorgrid.llm.line_features import extract_line_features
from tremorgrid.llm.words import concat_ranges, encode_utf8

MIN_SCORE = 0.3
# SQL predicate for the 20% of documents whose labels are held out to measure accuracy.
IS_HELD_OUT = "(crc32(string(doc_id)) % 5 <=> 0)"

_MAX_CHAIN_LINES = 32


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    def score(self, documents: DataFrame) -> DataFrame:
        """Add `score`, from 0 to 1, and `line_scores`, the probability that each line is good.

        Uses only `text`, without truncation. Null or empty text is treated as one empty line.
        Existing `score` and `line_scores` columns are replaced; all rows and other columns are
        preserved.
        """

        def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            lines = extract_line_features(encode_utf8(batch["text"]))
            line_scores = crf.marginals(self.weights, lines.features, lines.counts)
            doc_starts = np.cumsum(lines.counts) - lines.counts
            weighted_sums = np.add.reduceat(line_scores * lines.characters, doc_starts)
            scores = np.minimum(
                weighted_sums / np.add.reduceat(lines.characters, doc_starts), 1
            )
            scored = batch.append_column("score", pa.array(scores))
            return scored.append_column(
                "line_scores", to_list_array(lines.counts, line_scores)
            )

        input_df = documents.drop("score", "line_scores")
        schema = input_df.selectExpr(
            "*", "0D AS score", "array(double(NULL)) AS line_scores"
        ).schema
        return map_text_batches(input_df, score_batch, schema)

    def keep_good(
        self, documents: DataFrame, min_score: float = MIN_SCORE
    ) -> DataFrame:
        """Filter to rows that score at least `min_score`, returning only the input columns."""
        aliased_df = alias_passthrough_columns(documents)
        filtered_df = self.score(aliased_df).where(F.col("score") >= min_score)
        return filtered_df.select(aliased_df.columns).toDF(*documents.columns)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 100_000,
) -> QualityModel:
    """Fit on documents (doc_id, text) that have labels (doc_id, quality), where 1 is good.

    Samples the first `max_documents` in hash order, capped at `max_lines` lines in total. Null
    labels and ids are ignored, and conflicting labels for an id resolve to the lower one. If no
    document is labelled, every score is 0.5.

    Each line inherits its document's label. Two of every three documents are concatenated into
    one chain so that the model also sees quality transitions within a text.
    """
    sample = _sample_training_lines(documents, labels, max_documents, max_lines)
    line_counts = sample["n_lines"].to_numpy()
    num_features = extract_line_features([b""]).features.shape[1]
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, num_features)
    line_idx = concat_ranges(line_counts)
    continues_chain = np.repeat(np.arange(len(line_counts)) % 3 == 2, line_counts) & (
        line_idx == 0
    )
    chain_starts = np.flatnonzero((line_idx % _MAX_CHAIN_LINES == 0) & ~continues_chain)
    line_labels = np.repeat(sample["quality"].to_numpy(), line_counts)
    return QualityModel(
        crf.fit(features, line_labels, np.diff(chain_starts, append=len(features)))
    )


def _sample_training_lines(
    documents: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    texts = documents.selectExpr("doc_id", "coalesce(text, '') AS text")
    sampled_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("min(int(quality = 1)) AS quality"))
        .join(texts, "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    window_order = "ORDER BY xxhash64(doc_id), text_hash"
    docs_within_limit = (
        texts.join(broadcast_if_small(sampled_labels, max_documents), "doc_id")
        .selectExpr(
            "doc_id",
            "quality",
            "xxhash64(text) text_hash",
            r"size(split(text, '\n')) AS n_lines",
        )
        .distinct()
        .where(f"n_lines <= {max_lines}")
        .orderBy(F.xxhash64("doc_id"), "text_hash")
        .limit(max_documents)
        .selectExpr("*", f"sum(n_lines) OVER ({window_order}) AS lines_so_far")
        .where(f"lines_so_far <= {max_lines}")
    )

    def featurize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = extract_line_features(encode_utf8(batch["text"]))
        features = to_list_array(
            lines.counts * lines.features.shape[1], lines.features.ravel()
        )
        return batch.drop_columns("text").append_column("features", features)

    sample = (
        texts.selectExpr("*", "xxhash64(text) AS text_hash")
        .join(
            broadcast_if_small(docs_within_limit, max_documents),
            ["doc_id", "text_hash"],
        )
        .select("lines_so_far", "quality", "n_lines", "text")
        .distinct()
    )
    schema = "lines_so_far bigint, quality int, n_lines int, features array<float>"
    return (
        map_text_batches(sample, featurize_batch, schema)
        .toArrow()
        .sort_by("lines_so_far")
    )
