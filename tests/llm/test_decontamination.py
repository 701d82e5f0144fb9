import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    make_df,
    random_words,
)
from tremorgrid.llm.decontamination import (
    ContainmentRule,
    find_contained_items,
    contamination_report,
    drop_contaminated,
)

QUESTION = "one two three four five six seven eight nine ten eleven twelve"
ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (10, f"zero {QUESTION}"),
    (2, "Short, É item!"),
    (3, "la " * 12),
    (4, "seven words make up this whole item"),
    (5, None),
    (6, " ?! "),
    (None, "unnamed"),
    (7, "a b c d e f a b c d"),
]
DOCUMENTS = [
    (1, f"Before: {QUESTION.upper().replace(' ', ' -- ')}; after."),
    (2, "one two three four five six seven eight nine, but not ten"),
    (3, "a short_É\nitem, and a short é item"),
    (4, "la " * 5000),
    (5, "la " * 9),
    (6, None),
    (7, ""),
    (8, "seven words make up this whole item"),
    (8, "seven words make up this whole item"),
    (8, "the same id with a clean text"),
    (None, "an unnamed document"),
    (9, "filler " * 200_000 + QUESTION),
    (10, "b c d e f a b c d e"),
    (11, "one two three four five"),
    (12, "six seven eight nine ten"),
]


def make_benchmark_df(spark, rows):
    return make_df(spark, rows, "item_id bigint, text string")


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def word_ngrams(words, n):
    return [words[i : i + n] for i in range(max(len(words) - n, 0) + 1) if words]


def brute_force_contamination(text):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in ITEMS:
        ngrams, n = set(word_ngrams(tokenize(item), 10)), min(len(tokenize(item)), 10)
        for start in (i for i in range(len(words)) if words[i : i + n] in ngrams):
            hit_positions.update(range(start, start + n))
            item_ids.add(item_id)
    return len(words), tuple(sorted(hit_positions)), tuple(sorted(item_ids - {None}))


def test_report_matches_brute_force_on_edge_cases(spark):
    report = contamination_report(
        make_documents_df(spark, DOCUMENTS), make_benchmark_df(spark, ITEMS)
    ).collect()

    actual = Counter()
    for row in report:
        hit_positions = tuple(
            position for span in row.hit_spans for position in range(*span)
        )
        assert row.n_hit == len(hit_positions)
        actual[row.doc_id, row.n_words, hit_positions, tuple(row.item_ids)] += 1
    assert actual == Counter(
        (doc_id, *brute_force_contamination(text)) for doc_id, text in DOCUMENTS
    )
    assert {row.doc_id for row in report if row.n_hit} == {1, 3, 4, 8, 9, None}


def test_only_contaminated_rows_are_dropped(spark):
    documents_df = make_documents_df(spark, DOCUMENTS)
    clean_df = drop_contaminated(documents_df, make_benchmark_df(spark, ITEMS))

    assert clean_df.columns == documents_df.columns
    expected = Counter(
        row for row in DOCUMENTS if not brute_force_contamination(row[1])[1]
    )
    assert Counter(row[:2] for row in clean_df.collect()) == expected


def test_containment_of_edited_items_matches_brute_force_sliding_window(spark):
    rng = random.Random(2)
    items = [random_words(rng, rng.randint(2, 40), 30) for _ in range(25)]
    texts = [
        random_words(rng, rng.randint(0, 30), 30)
        + apply_random_edits(rng, rng.choice(items), rng.randint(0, 4), 30)[
            rng.randint(0, 3) :
        ]
        + random_words(rng, rng.choice([0, 20]), 30)
        for _ in range(120)
    ]
    expected = {}
    for item_id, item in enumerate(map(tuple, items)):
        shingles = set(word_ngrams(item, 3))
        for doc_id, text in enumerate(map(tuple, texts)):
            windows = (
                word_ngrams(window, min(3, len(item)))
                for window in word_ngrams(text, len(item))
            )
            max_overlap = max(
                (len(shingles.intersection(window)) for window in windows), default=0
            )
            if 100 * max_overlap >= 70 * len(shingles):
                expected[doc_id, item_id] = max_overlap / len(shingles)

    matches_df = find_contained_items(
        make_documents_df(spark, enumerate(map(" ".join, texts))),
        make_benchmark_df(spark, list(enumerate(map(" ".join, items)))),
        ContainmentRule(shingle_words=3, percent=70),
    )
    assert {row[:2]: row.containment for row in matches_df.collect()} == pytest.approx(
        expected
    )
    assert 20 < sum(containment < 1 for containment in expected.values()) < 100


def test_report_handles_empty_tables(spark):
    assert (
        contamination_report(
            make_documents_df(spark, []), make_benchmark_df(spark, ITEMS)
        ).count()
        == 0
    )
    report = contamination_report(
        make_documents_df(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
    )
    assert report.collect() == [(1, 12, 0, [], [])]
