"""Extract per-line numeric features that apply to any whitespace-delimited language."""

import string
from typing import NamedTuple

import numpy as np

from tremorgrid.llm.words import WHITESPACE_SPLIT_TABLE, WordBatch, mix64

# Character classes. Unlisted ASCII bytes are symbols, and non-ASCII bytes have their own class.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "stop": ".",
    "pause": ",;:",
    "emphasis": "!?",
    "joiner": "'\"()-",
}
_SYMBOL = len(_CHAR_CLASSES)
_NOT_ASCII = len(_CHAR_CLASSES) + 1
_CHAR_CLASS_BY_BYTE = np.array(
    [
        next(
            (i for i, chars in enumerate(_CHAR_CLASSES.values()) if chr(byte) in chars),
            _SYMBOL,
        )
        for byte in range(128)
    ]
    + [_NOT_ASCII] * 128
)
_UPPER = list(_CHAR_CLASSES).index("upper")
_STOP = list(_CHAR_CLASSES).index("stop")


class LineFeatures(NamedTuple):
    """Per-line features concatenated across a batch of texts. `counts` holds the lines per text."""

    features: np.ndarray
    characters: np.ndarray
    counts: np.ndarray


def extract_line_features(texts: list[bytes]) -> LineFeatures:
    """Split UTF-8 texts on line feeds and featurize each line. An empty text is one empty line."""
    joined = b"\n".join(texts)
    lines = joined.split(b"\n")
    line_counts = np.array([text.count(b"\n") + 1 for text in texts])
    text_ids = np.repeat(np.arange(len(texts)), line_counts)

    data = np.frombuffer(joined + b"\n", np.uint8)
    line_sizes = np.array([len(line) + 1 for line in lines])
    line_starts = np.cumsum(line_sizes) - line_sizes
    byte_classes = _CHAR_CLASS_BY_BYTE[data]
    n_classes = _NOT_ASCII + 1
    bin_ids = np.repeat(np.arange(len(lines)) * n_classes, line_sizes) + byte_classes
    class_counts = np.bincount(bin_ids, minlength=len(lines) * n_classes).reshape(
        -1, n_classes
    )
    char_counts = np.add.reduceat(data >> 6 != 0b10, line_starts, dtype=np.int64)

    words = WordBatch(lines, WHITESPACE_SPLIT_TABLE)
    line_word_hashes = mix64(words.hashes + words.text.astype(np.uint64))
    text_trigram_hashes = mix64(
        words.shingles(3) + text_ids[words.text].astype(np.uint64)
    )
    word_flags = (
        words.lengths == 1,
        words.lengths <= 3,
        words.lengths > 20,
        (line_word_hashes == np.roll(line_word_hashes, 1)) & (words.position > 0),
        _is_duplicated(line_word_hashes),
        _is_duplicated(text_trigram_hashes),
    )
    flag_counts = [np.bincount(words.text, flag, len(lines)) for flag in word_flags]
    ratios = np.c_[
        class_counts / line_sizes[:, None],
        np.array(flag_counts).T / np.maximum(words.counts, 1)[:, None],
    ]
    features = np.c_[
        ratios,
        np.sqrt(ratios),
        byte_classes[line_starts] == _UPPER,
        byte_classes[line_starts + line_sizes - 2] == _STOP,
        np.log1p(words.counts) / 5,
    ]
    return LineFeatures(features.astype(np.float32), char_counts, line_counts)


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the values that occur more than once."""
    order = np.argsort(values)
    equals_prev = values[order[1:]] == values[order[:-1]]
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[1:][equals_prev]] = is_duplicate[order[:-1][equals_prev]] = True
    return is_duplicate
