"""Batch text tokenisation using a vocabulary file from the `tokenizers` library."""

import json
import os
from array import array
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tremorgrid.llm.frames import to_list_array

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Config of a tokenizer that lower-cases text and splits it into runs of letters, single digits
# and runs of other symbols, dropping whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}
# With this config, a plain word encodes as its lower-cased letters followed by its punctuation.
_PUNCTUATION_PATTERN = "[.,;:!?#$%&*]"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿ]+{_PUNCTUATION_PATTERN}*$"
_LOWER_CASE = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_ENCODE_BATCH_SIZE = 1000


class BatchTokenizer:
    """Encodes texts exactly as `Tokenizer.encode(text, add_special_tokens=False)` does.

    `path` defaults to `DEFAULT_VOCABULARY` in the `TOKENIZER_DIR` directory. The file is read on
    the driver and serialised with the tasks, so executors need no local copy. If the tokenizer
    encodes words independently, each distinct word in a batch is encoded only once, which is
    several times faster.
    """

    def __init__(self, path: str | None = None):
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._definition = vocab_path.read_text(encoding="utf-8")
        self._by_word = _supports_per_word_encoding(json.loads(self._definition))
        self._loaded = None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the uint32 token ids of each text. Null text yields an empty list."""
        texts = texts.fill_null("")
        return (
            _by_word(texts, self._encode_words)
            if self._by_word
            else self._encode_each(texts)
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(words), f"{_PUNCTUATION_PATTERN}+$", r" \0"
        )
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN)
        return _by_word(pc.if_else(is_plain, normalized, words), self._encode_parts)

    def _encode_parts(self, parts: pa.Array) -> pa.ListArray:
        """Encode word parts. Lower-case words are already normalised and go directly to BPE."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        tokenize = self._tokenizer.model.tokenize
        byte_level_table = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LOWER_CASE
        }
        is_lowercase = pc.match_substring_regex(parts, f"^[{_LOWER_CASE}]+$")
        lengths, ids = [], array("I")
        for word in parts.filter(is_lowercase).to_numpy(zero_copy_only=False):
            tokens = tokenize(
                word if word.isascii() else word.translate(byte_level_table)
            )
            lengths.append(len(tokens))
            ids.fromlist([token.id for token in tokens])
        fallback_ids = self._encode_each(parts.filter(pc.invert(is_lowercase)))
        encoded = pa.concat_arrays(
            [fallback_ids, to_list_array(lengths, np.array(ids, np.uint32))]
        )
        return encoded.take(pc.sort_indices(pc.sort_indices(is_lowercase)))

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        lengths, ids = [], [np.empty(0, np.uint32)]
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = texts.slice(start, _ENCODE_BATCH_SIZE).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            lengths += map(len, encodings)
            ids.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), np.uint32)
            )
        return to_list_array(lengths, np.concatenate(ids))

    @property
    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            # Avoid oversubscription: Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            self._loaded = Tokenizer.from_str(self._definition)
        return self._loaded


def _supports_per_word_encoding(config: dict) -> bool:
    normalizers = (config["normalizer"] or {}).get("normalizers")
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        normalizers == _WORD_NORMALIZERS
        and pre_tokenizers == [_WORD_SPLIT, _BYTE_LEVEL_PRE_TOKENIZER]
        and not (config["truncation"] or config["padding"])
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
    )


def _by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Split on whitespace, `encode` each distinct word once, and concatenate the ids per text."""
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.flatten().dictionary_encode()
    ids = encode(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)
