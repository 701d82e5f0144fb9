"""Extract the main text of web pages with a recurrent block labeller (Leonhardt et al., 2020).

Each page is a sequence of leaf blocks. A bidirectional LSTM over their tag paths, words and layout
classifies each block in the context of the whole page. No manual labels are needed: the model is
trained on sampled pages whose markup identifies the main content, and on synthetic pages generated
from the sampled text.
"""

import random
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorgrid.llm import lstm
from tremorgrid.llm.block_features import (
    NUM_FEATURES,
    extract_block_features,
    find_main_zone,
)
from tremorgrid.llm.fitting import Weights, minimize
from tremorgrid.llm.frames import map_text_batches
from tremorgrid.llm.html_blocks import PATH_BITS, Block, extract_leaf_blocks
from tremorgrid.llm.layouts import generate_synthetic_page

_HIDDEN_UNITS = 24
_STEPS, _RATE = 300, 0.03
_PAGES_PER_STEP, _BLOCKS_PER_EXAMPLE = 32, 64
_NUM_SYNTHETIC_PAGES = 1000
# Probability of randomly setting each path bit in training, to simulate unseen tags and classes.
_PATH_NOISE = 0.05
# Fallback text for synthetic pages when the sample has no usable text.
_PLACEHOLDER_TEXT = "Lorem ipsum dolor sit amet, consectetur adipiscing elit. " * 8


@dataclass(frozen=True)
class BlockLabeller:
    weights: Weights

    def extract(self, pages: DataFrame) -> DataFrame:
        """Replace the `html` column with `text`: the main content blocks in order, one per line.

        Pages are not truncated. `text` is empty if `html` is null or has no main content. All
        rows and other columns are preserved, except that an existing `text` column is replaced.
        No shuffle is required.
        """

        def extract_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
            texts = pa.array(
                self.main_texts(batch["html"].to_pylist()), batch["html"].type
            )
            return batch.drop_columns("html").append_column("text", texts)

        input_df = pages.drop("text")
        schema = input_df.withColumn("text", F.col("html")).drop("html").schema
        return map_text_batches(
            input_df, extract_batch, schema, column="html", batch_bytes=2 << 20
        )

    def main_texts(self, htmls: list[str | None]) -> list[str]:
        pages = [extract_leaf_blocks(html or "") for html in htmls]
        lengths = np.array([len(page) for page in pages])
        is_main = (
            lstm.predict_log_odds(self.weights, extract_block_features(pages), lengths)
            > 0
        )
        return [
            "\n".join(block.text for block in compress(page, mask))
            for page, mask in zip(
                pages, np.split(is_main, np.cumsum(lengths)[:-1]), strict=True
            )
        ]


def fit_block_labeller(
    pages: DataFrame, max_pages: int = 250, max_page_bytes: int = 200_000, seed: int = 0
) -> BlockLabeller:
    """Fit on a hash-based sample of up to `max_pages` pages with `html` within `max_page_bytes`."""
    sample = (
        pages.select("html")
        .where(F.octet_length("html") <= max_page_bytes)
        .orderBy(F.xxhash64(F.lit(seed), "html"))
        .limit(max_pages)
        .distinct()
    )
    parsed_pages = [
        extract_leaf_blocks(html)
        for html in sorted(row.html for row in sample.collect())
    ]
    examples = [
        (extract_block_features([blocks]), np.array(labels, np.float32))
        for blocks, labels in _build_training_examples(
            parsed_pages, random.Random(seed)
        )
    ]
    rng = np.random.default_rng(seed)

    def compute_gradients(weights: Weights) -> Weights:
        return lstm.loss_gradients(weights, *_sample_training_batch(examples, rng))

    initial_weights = lstm.init_weights(NUM_FEATURES, _HIDDEN_UNITS, rng)
    return BlockLabeller(minimize(initial_weights, compute_gradients, _STEPS, _RATE))


def _build_training_examples(
    pages: list[list[Block]], rng: random.Random
) -> list[tuple[list[Block], list[bool]]]:
    markup_examples = [
        (blocks, [block.element.zone >= zone for block in blocks])
        for blocks in pages
        if (zone := find_main_zone(blocks))
    ]
    texts = [
        block.text for blocks in pages for block in blocks if block.link_share < 0.5
    ]
    synthetic_examples = (
        generate_synthetic_page(texts or [_PLACEHOLDER_TEXT], rng)
        for _ in range(_NUM_SYNTHETIC_PAGES)
    )
    return [*markup_examples, *synthetic_examples]


def _sample_training_batch(
    examples: list[tuple[np.ndarray, np.ndarray]], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample a minibatch of contiguous page segments and return its inputs, labels and lengths."""
    inputs, labels = [], []
    for index in rng.integers(len(examples), size=_PAGES_PER_STEP):
        features, is_main = examples[index]
        start = rng.integers(max(len(is_main) - _BLOCKS_PER_EXAMPLE, 0) + 1)
        inputs.append(features[start : start + _BLOCKS_PER_EXAMPLE])
        labels.append(is_main[start : start + _BLOCKS_PER_EXAMPLE])
    noisy_inputs = np.concatenate(inputs)
    path_features = noisy_inputs[:, :PATH_BITS]
    path_features[rng.random(path_features.shape) < _PATH_NOISE] = path_features.max()
    return (
        noisy_inputs,
        np.concatenate(labels),
        np.array([len(segment) for segment in labels]),
    )
