import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import make_documents_df, read_input_rows
from tremorgrid.llm.packing import (
    assemble_sequences,
    pack_chunks,
    sum_of_squares_packing,
    tokenize_into_chunks,
)
from tremorgrid.llm.queries import packed_pieces
from tremorgrid.llm.tokens import DEFAULT_VOCABULARY, BatchTokenizer

EDGE_CASE_PARTS = [
    *" \t\n\x0b\x1c\x85\xa0\u2003\0.,!'<|>7ßÉİΣJ\u030c\u0301\u0338語😀",
    *["The", "it's", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>", "###"],
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(DEFAULT_VOCABULARY))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def test_batch_encoding_matches_per_text_encoding(name):
    reference = Tokenizer.from_file(get_tokenizer_path(name))
    batched = BatchTokenizer(get_tokenizer_path(name))
    texts = (
        st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_PARTS)).map("".join)
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(texts, max_size=8))
    def check_batch(batch):
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert (
            batched.encode(pa.array(["skipped", *batch]).slice(1)).to_pylist()
            == expected
        )

    check_batch()


def test_each_chunk_placement_minimizes_sum_of_squares():
    rng, capacity = random.Random(1), 20
    lengths = [rng.randint(1, capacity) for _ in range(400)]
    gaps = {}

    def sum_of_squares_after(sequence_id, length):
        counts = Counter({**gaps, sequence_id: gaps[sequence_id] - length}.values())
        return sum(count**2 for gap, count in counts.items() if gap)

    for length, chosen_id, offset in zip(
        lengths, *sum_of_squares_packing(lengths, capacity)
    ):
        costs = [
            sum_of_squares_after(candidate_id, length)
            for candidate_id, gap in gaps.items()
            if gap >= length
        ]
        assert (
            sum_of_squares_after(chosen_id, length) == min(costs)
            if costs
            else chosen_id not in gaps
        )
        assert offset == capacity - gaps.get(chosen_id, capacity)
        gaps[chosen_id] = capacity - offset - length
    assert min(gaps.values()) >= 0


def test_rejects_chunk_larger_than_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        sum_of_squares_packing([3, 9], 8)


def test_edge_case_documents_round_trip_through_sequences(spark, plain_ids):
    rows = [
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, "long word " * 20_000),
    ]
    rows += [
        (6, "twice over"),
        (6, "twice over"),
        (None, "no id"),
        (7, "tie"),
        (8, "tie"),
    ]
    chunks_df = tokenize_into_chunks(make_documents_df(spark, rows), capacity=16)
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "0 AS offset", "1 AS row"), 16, 1000
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }

    assert all(len(row.ids) == 4 * row.length <= 64 for row in sequences.values())
    ids_by_sequence = {
        sequence_id: np.frombuffer(row.ids, "<u4")
        for sequence_id, row in sequences.items()
    }
    actual = Counter(
        (
            chunk.doc_id,
            chunk.start,
            *ids_by_sequence[chunk.sequence_id][chunk.offset :][: chunk.length],
        )
        for chunk in packed_df.collect()
    )
    encoded = [(doc_id, plain_ids(text)) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, start, *ids[start : start + 16])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 16)
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_chunks(tokenize_into_chunks(make_documents_df(spark, [])))
        ).count()
        == 0
    )


def test_corpus_packing_is_contiguous_and_near_optimal(spark, data_dir, plain_ids):
    ids_by_doc = {
        row["doc_id"]: plain_ids(row["text"])
        for row in read_input_rows(data_dir, "documents")
    }
    chunks = packed_pieces(spark, data_dir).orderBy("offset").collect()

    sequence_lengths = defaultdict(int)
    for chunk in chunks:
        expected_ids = np.array(
            ids_by_doc[chunk.doc_id][chunk.start : chunk.start + 4096], "<u4"
        )
        assert (chunk.length, chunk.ids_crc32) == (
            len(expected_ids),
            zlib.crc32(expected_ids),
        )
        assert (chunk.start, chunk.offset) == (
            4096 * chunk.piece,
            sequence_lengths[chunk.sequence_id],
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert (
        sum(sequence_lengths.values()) == total_tokens
        and max(sequence_lengths.values()) <= 4096
    )
    assert len(sequence_lengths) <= 1.002 * total_tokens / 4096 + 2
