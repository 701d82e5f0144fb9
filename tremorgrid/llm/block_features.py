"""Feature vectors for the block labeller: hashed tag path, hashed words and layout features."""

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

from tremorgrid.llm.html_blocks import (
    ARTICLE,
    HEADING_TAGS,
    MAIN,
    PATH_BITS,
    UNMARKED,
    Block,
    Element,
    hashed_bit,
)
from tremorgrid.llm.words import PUNCTUATION_SPLIT_TABLE, WordBatch

_LEAF_BITS = 64 - PATH_BITS
_WORD_HASH_BUCKETS = 32
_NUM_LAYOUT_FEATURES = 14
NUM_FEATURES = PATH_BITS + _LEAF_BITS + _WORD_HASH_BUCKETS + _NUM_LAYOUT_FEATURES

# Tags that structure body text, as opposed to layout containers.
_TEXT_TAGS = HEADING_TAGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)
_MAX_ANCESTORS = 6


def find_main_zone(blocks: Sequence[Block]) -> int | None:
    """Return the lowest zone that counts as main content, or None if the markup marks none.

    Articles that hold only a small share of the marked text are assumed to be teasers.
    """
    chars_by_zone = Counter()
    for block in blocks:
        chars_by_zone[block.element.zone] += len(block.text)
    if chars_by_zone[ARTICLE] and 2 * chars_by_zone[ARTICLE] >= chars_by_zone[MAIN]:
        return ARTICLE
    return MAIN if chars_by_zone[MAIN] else None


def extract_block_features(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Return a matrix with one row of `NUM_FEATURES` values per block, concatenated across pages."""
    blocks = [block for page in pages for block in page]
    path_masks = [
        block.element.path
        | hashed_bit(block.element.block.tag, _LEAF_BITS) << PATH_BITS
        for block in blocks
    ]
    path_bits = np.unpackbits(
        np.array(path_masks, "<u8").view(np.uint8), bitorder="little"
    )
    words = WordBatch(
        [block.text.encode() for block in blocks], PUNCTUATION_SPLIT_TABLE
    )
    flat_indices = (
        words.text * _WORD_HASH_BUCKETS
        + words.hashes.view(np.int64) % _WORD_HASH_BUCKETS
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_HASH_BUCKETS
    ).reshape(-1, _WORD_HASH_BUCKETS)
    layout = np.array(
        [row for page in pages for row in _layout_features(page)], np.float32
    )
    return np.hstack(
        [
            path_bits.reshape(-1, 64) / 4,
            bucket_counts / np.maximum(words.counts, 4)[:, None],
            layout.reshape(-1, _NUM_LAYOUT_FEATURES),
        ],
        dtype=np.float32,
    )


def _layout_features(blocks: Sequence[Block]) -> Iterator[tuple]:
    containers = [_find_container(block.element.block) for block in blocks]
    non_link_chars = Counter()
    for block, container in zip(blocks, containers, strict=True):
        if block.element.zone >= UNMARKED:
            non_link_chars[container] += len(block.text) * (1 - block.link_share)
    total_chars = non_link_chars.total() or 1
    largest_container = max(non_link_chars, key=non_link_chars.get, default=None)
    ancestors = {
        container: _nearest_ancestors(container) for container in set(containers)
    }
    main_zone = find_main_zone(blocks)
    h1_containers = {
        c
        for b, c in zip(blocks, containers, strict=True)
        if b.element.block.tag == "h1"
    }
    previous_container = None
    for (text, link_share, element), container in zip(blocks, containers, strict=True):
        yield (
            2 * (element.zone < UNMARKED),
            2 * (main_zone is not None and element.zone >= main_zone),
            2 * (main_zone is not None and element.zone < main_zone),
            min(math.log(len(text)) / 6, 1),
            link_share,
            text[-1] in ".!?",
            "©" in text,
            element.block.tag == "h1",
            element.block.tag in HEADING_TAGS,
            element.block.tag == "p",
            non_link_chars[container] / total_chars,
            largest_container in ancestors[container],
            not h1_containers.isdisjoint(ancestors[container]),
            container is previous_container,
        )
        previous_container = container


def _nearest_ancestors(element: Element) -> list[Element]:
    """Return the element and its nearest ancestors, up to `_MAX_ANCESTORS` elements in total."""
    ancestors = [element]
    while len(ancestors) < _MAX_ANCESTORS and ancestors[-1].parent:
        ancestors.append(ancestors[-1].parent)
    return ancestors


def _find_container(element: Element) -> Element:
    """Return the nearest layout container of a block element, skipping over `_TEXT_TAGS`."""
    for _ in range(_MAX_ANCESTORS):
        if element.tag not in _TEXT_TAGS:
            break
        element = element.parent.block
    return element
