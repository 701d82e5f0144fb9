import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    random_words,
    brute_force_components,
)
from tremorgrid.llm import jaccard
from tremorgrid.llm.jaccard import (
    JaccardSimilarity,
    choose_size_boundary,
    drop_near_duplicates,
    near_duplicate_groups,
)

LONG_TEXT = " ".join(random_words(random.Random(10), 60_000))
EDGE_CASE_ROWS = [
    (1, None),
    (2, None),
    (3, " \t\n"),
    (4, "Two\x0bWORDS"),
    (5, "two words"),
    (None, "two  words"),
    (6, "two words É"),
    (7, "two words é"),
    (8, LONG_TEXT),
    (9, f"{LONG_TEXT} and more"),
    (10, "a row that came twice over"),
    (10, "a row that came twice over"),
    (11, "one id with a first text"),
    (11, "and its quite different second text"),
]


def make_borderline_corpus():
    """Build clusters and chains of near-duplicates with many pairs on each side of the threshold."""
    rng, texts = random.Random(11), []
    for length in (3, 8, 12, 20, 25, 40, 90):
        original = chained = random_words(rng, length, 40)
        for _ in range(40):
            chained = apply_random_edits(rng, chained, rng.randint(0, 1), 40)
            variant = apply_random_edits(
                rng, original, rng.randint(0, 1 + length // 20), 40
            )
            texts += [
                chained,
                variant[rng.randint(0, 2) :] + ["end"] * rng.randint(0, 2),
            ]
    rng.shuffle(texts)
    return texts + [random_words(rng, 30) for _ in range(50)]


@pytest.mark.parametrize("boundary, sets_per_block", [(0, 3), (19, 128), (1000, 8)])
def test_groups_match_brute_force(spark, monkeypatch, boundary, sets_per_block):
    monkeypatch.setattr(jaccard, "SETS_PER_BLOCK", sets_per_block)
    texts = make_borderline_corpus()
    sets = [
        {tuple(text[i : i + 3]) for i in range(max(len(text) - 2, 1))} for text in texts
    ]
    expected = brute_force_components(
        list(range(len(sets))),
        lambda a, b: 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]),
    )

    documents_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    groups_df = near_duplicate_groups(
        documents_df, JaccardSimilarity(shingle_words=3, percent=75), boundary
    )
    group_sizes = Counter(expected.values())
    assert sorted(groups_df.collect()) == [
        (doc_id, len(sets[doc_id]), group_id, group_sizes[group_id])
        for doc_id, group_id in expected.items()
    ]


def test_grouping_handles_edge_case_rows(spark):
    assert Counter(
        near_duplicate_groups(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    ) == Counter(
        [
            (1, 0, 1, 1),
            (2, 0, 2, 1),
            (3, 0, 3, 1),
            (4, 1, 4, 3),
            (5, 1, 4, 3),
            (None, 1, 4, 3),
        ]
        + [(6, 1, 6, 1), (7, 1, 7, 1), (8, 59_996, 8, 2), (9, 59_998, 8, 2)]
        + [(10, 2, 10, 2), (11, 2, 11, 1)] * 2
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        10,
        11,
        11,
    ]


def test_empty_input_produces_no_groups(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_long_posting_lists_increase_size_boundary(spark):
    def get_boundary(longest_list):
        rows = [
            (size, list(range(size // 5 + 2)), longest_list) for size in (10, 50, 2000)
        ]
        schema = "n_shingles bigint, prefix array<bigint>, longest_list bigint"
        return choose_size_boundary(spark.createDataFrame(rows, schema))

    assert [get_boundary(longest_list) for longest_list in (2, 1000, 100_000)] == [
        0,
        10,
        50,
    ]
