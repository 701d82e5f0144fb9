"""Vectorised splitting and hashing of words and word shingles for batches of texts."""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_SPACE = ord(" ")
# The multipliers of the SplitMix64 finaliser, and its golden-ratio increment.
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def _build_translation_table(separators: str) -> bytes:
    """Build a translation table that lower-cases A-Z and maps the ASCII `separators` to spaces."""
    return bytes(
        _SPACE if chr(byte) in separators else byte
        for byte in bytes(range(256)).lower()
    )


WHITESPACE_SPLIT_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text. Nulls become empty bytes."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to uint64 values."""
    values = (values ^ values >> np.uint64(30)) * _MIX_MULTIPLIER_1
    values = (values ^ values >> np.uint64(27)) * _MIX_MULTIPLIER_2
    return values ^ values >> np.uint64(31)


def concat_ranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(length)` for each length in `lengths`."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class WordBatch:
    """The words of all `texts`, in order, split using one of the translation tables above.

    `counts` holds the number of words per text. The other arrays have one entry per word: `text`
    (index of its text), `position` (index within that text), `left` (words remaining in the text,
    including this one), `lengths` and `hashes`.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self._data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        is_word_byte = np.frombuffer(self._data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.counts = np.diff(np.searchsorted(self._starts, text_starts))
        self.lengths = self._ends - self._starts
        self.text = np.repeat(np.arange(len(texts)), self.counts)
        self.position = concat_ranges(self.counts)
        self.left = self.counts[self.text] - self.position
        self.hashes = self._hash()

    def shingles(self, width: int) -> np.ndarray:
        """Hash the `width`-word shingle starting at each word, truncated at the end of its text."""
        padded = np.r_[self.hashes, np.zeros(width, np.uint64)]
        combined = self.hashes
        for offset in range(1, width):
            combined = combined * _GOLDEN_GAMMA + padded[offset : offset - width] * (
                self.left > offset
            )
        return mix64(combined)

    def phrase(self, start: int, width: int) -> bytes:
        """Return `width` words starting at word index `start`, joined by single spaces."""
        return b" ".join(
            self._data[self._starts[start] : self._ends[start + width - 1]].split()
        )

    def _hash(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        chunk_counts = (self.lengths + 7) // 8
        chunk_starts = np.repeat(self._starts, chunk_counts) + 8 * concat_ranges(
            chunk_counts
        )
        bytes_left = (np.repeat(self._ends, chunk_counts) - chunk_starts).astype(
            np.uint64
        )
        chunks = uint64_view[chunk_starts] << np.uint64(64) - np.uint64(8) * np.minimum(
            bytes_left, 8
        )
        return np.add.reduceat(
            mix64(mix64(chunks) + bytes_left), np.cumsum(chunk_counts) - chunk_counts
        )
