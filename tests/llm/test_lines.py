import random
from collections import Counter
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    make_documents_df,
    apply_random_edits,
    read_input_rows,
    random_words,
    brute_force_components,
)
from tremorgrid.llm import lines
from tremorgrid.llm.lines import (
    LineSimilarity,
    dedup_lines,
    drop_repeated_lines,
    line_fingerprints,
)
from tremorgrid.llm.queries import deduplicated_lines


def edit_distance(left, right):
    offsets = row = np.arange(len(right) + 1)
    right_chars = np.array(list(right))
    for char in left:
        row = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))
        ]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


@cache
def is_alike(left, right):
    max_edits = max(len(left), len(right)) // 5
    return (
        abs(len(left) - len(right)) <= max_edits
        and edit_distance(left, right) <= max_edits
    )


def simhashes(spark, texts):
    vocabulary = sorted({(word,) for text in texts for word in text.split()})
    hashes = dict(
        spark.createDataFrame(vocabulary).selectExpr("_1", "xxhash64(_1)").collect()
    )

    def signed_weight(word, bit):
        return (3 if len(word) > 3 else 1) * (1 if hashes[word] >> bit & 1 else -1)

    return [
        sum(
            (sum(signed_weight(word, bit) for word in set(text.split())) > 0) << bit
            for bit in range(64)
        )
        for text in texts
    ]


@pytest.mark.parametrize("count", [0, 10**6, 10**9, 10**12])
def test_key_masks_tolerate_any_three_bit_flips(count):
    masks = LineSimilarity().key_masks(count)
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)
    assert all(count / 2 ** (mask % 2**64).bit_count() <= 128 for mask in masks)


def test_simhash_is_weighted_majority_of_distinct_words(spark):
    texts = [
        "a",
        "of of the lighthouse",
        " ".join(random_words(random.Random(12), 500)),
    ]
    fingerprints = sorted(
        line_fingerprints(make_documents_df(spark, [(1, "\n".join(texts))])).collect()
    )
    assert [row.node.simhash % 2**64 for row in fingerprints] == simhashes(spark, texts)


def test_simhash_handles_full_and_partial_word_batches_and_wide_lanes(spark):
    # All synthetic words are long, so the highest lane of a packed counter can fill up to its sign bit.
    texts = [" ".join(f"wörd{n}x{i}" for i in range(n)) for n in (*range(1, 42), 2500)]
    fingerprints = sorted(
        line_fingerprints(make_documents_df(spark, [(1, "\n".join(texts))])).collect()
    )
    assert [row.node.simhash % 2**64 for row in fingerprints] == simhashes(spark, texts)
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


@pytest.mark.parametrize("crowded_from", [4, 256])
def test_dedup_matches_brute_force_comparison(spark, monkeypatch, crowded_from):
    monkeypatch.setattr(lines, "MAX_UNCROWDED_LINES", crowded_from)
    monkeypatch.setattr(lines, "LINES_PER_BLOCK", crowded_from)
    rng, texts = random.Random(13), []
    for length in (3, 30, 45, 60):
        original = random_words(rng, length)
        variants = [
            apply_random_edits(rng, original, rng.randint(0, 2)) for _ in range(40)
        ]
        texts += map(
            " ".join,
            [*variants, original[::-1], original[3:] + original[:3], original * 2],
        )
    rng.shuffle(texts)

    def is_linked(a, b):
        return is_alike(texts[a], texts[b])

    expected_indices = sorted(
        set(brute_force_components(list(range(len(texts))), is_linked).values())
    )
    input_df = make_documents_df(
        spark, [(i, "\n".join(texts[i : i + 4])) for i in range(0, len(texts), 4)]
    )
    actual = [
        line
        for row in sorted(dedup_lines(input_df).collect())
        for line in row.text.splitlines()
    ]
    assert actual == [texts[i] for i in expected_indices]
    assert 20 < len(expected_indices) < len(set(texts)) - 10


def test_removes_near_duplicates_at_every_length(spark):
    # Synthetic lines: long ones with edited words, and short ones with every fifth character corrupted.
    rng, pairs = random.Random(15), []
    for length in (5, 8, 12, 19, 30, 50, 90) * 10:
        words = random_words(rng, length)
        variant = apply_random_edits(rng, words, rng.choice((1, length // 5)))
        pairs.append((" ".join(words), " ".join(variant)))
    for length in range(5, 32):
        for typo in ("", "0"):
            line = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß語", k=length))
            pairs.append(
                (line, "".join(typo if i % 5 == 4 else c for i, c in enumerate(line)))
            )
    pairs = [pair for pair in pairs if is_alike(*pair)]

    result_df = dedup_lines(
        make_documents_df(spark, list(enumerate(map("\n".join, pairs))))
    )
    assert [row.text for row in sorted(result_df.collect())] == [
        line for line, _ in pairs
    ]
    assert len(pairs) > 100


def test_dedup_handles_edge_case_rows(spark):
    long_line = " ".join(random_words(random.Random(14), 100_000))
    cases = [
        (None, "hello world\nno id", "no id", 1),
        (
            1,
            "Hello, World!\r\n\n---\nÉté\nhello  world\n",
            "Hello, World!\r\n\n---\nÉté\n",
            1,
        ),
        (2, "---\néTÉ\n\nhello world 2", "---\n", 2),
        (3, "HELLO WORLD", "", 1),
        (4, None, None, 0),
        (5, "", "", 0),
        (6, long_line, long_line, 0),
        (7, f"{long_line} x\nend", "end", 1),
        (8, "one id", "one id", 0),
        (8, "two texts", "two texts", 0),
        (9, "hello world 3456", "hello world 3456", 0),
    ]
    input_df = make_documents_df(spark, [row[:2] for row in cases * 2])
    result_df = dedup_lines(input_df.selectExpr("*", "'old' AS lines_removed"))

    assert result_df.columns == [*input_df.columns, "lines_removed"]
    assert Counter(
        result_df.select("doc_id", "text", "lines_removed").collect()
    ) == Counter(
        (doc_id, expected_text, num_removed)
        for doc_id, _, expected_text, num_removed in cases
    )


def test_drops_emptied_documents_and_handles_empty_input(spark):
    input_df = make_documents_df(
        spark, [(1, "a\nb"), (2, "B\n\nA\n"), (3, ""), (4, None), (5, "b\nc")]
    )
    result_df = drop_repeated_lines(input_df)
    assert result_df.columns == input_df.columns
    assert sorted(row[:2] for row in result_df.collect()) == [
        (1, "a\nb"),
        (3, ""),
        (4, None),
        (5, "c"),
    ]
    assert dedup_lines(make_documents_df(spark, [])).count() == 0


def test_corpus_dedup_removes_duplicates_and_keeps_most_distinct_lines(spark, data_dir):
    texts = [row["text"] for row in read_input_rows(data_dir, "documents")]
    before = [line for text in texts if text for line in text.split("\n")]
    rows = deduplicated_lines(spark, data_dir).collect()
    after = [line for row in rows if row.text for line in row.text.split("\n")]

    assert len(rows) == len(texts)
    assert len(before) - len(after) == sum(row.lines_removed for row in rows)
    assert set(after) <= set(before) and len(after) == len(set(after)) > 0.95 * len(
        set(before)
    )


def test_shuffle_files_are_cleaned_up(spark):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_shuffle_ids():
        files = (
            f
            for root in disk_manager.localDirsString()
            for f in Path(root).glob("*/shuffle_*")
        )
        return {file.name.split("_")[1] for file in files}

    before = get_shuffle_ids()
    result_df = dedup_lines(
        make_documents_df(spark, [(1, "hello world"), (2, "hello world 2")])
    )

    # Cleanup is asynchronous, so the last step's shuffle files may still exist.
    assert len(get_shuffle_ids() - before) <= 3
    assert [row.text for row in sorted(result_df.collect())] == ["hello world", ""]


def test_pairs_are_verified_in_batches_up_to_max_edit_distance(spark, monkeypatch):
    # Synthetic lines. Each variant is shifted by the maximum allowed number of edits, or by one more.
    rng, pairs, batch_counts = random.Random(17), [], {}
    for length in (200, 400, 800):
        for padding in (length // 4, length // 4 + 1):
            first, second, third = (
                "".join(rng.choices("abcdefghé語𐐨", k=length)) for _ in range(3)
            )
            pairs += [(first, "0" * padding + first), (second + "0" * padding, second)]
            pairs.append(("0" * (length // 9) + third, third + "1" * (length // 9)))
    original_in_parts = lines._in_parts

    def spy_in_parts(rows, key, count, step):
        batch_counts[key] = count
        return original_in_parts(rows, key, count, step)

    monkeypatch.setattr(lines, "MIN_BYTES_PER_PART", 1)
    monkeypatch.setattr(lines, "_in_parts", spy_in_parts)
    result_df = dedup_lines(
        make_documents_df(spark, list(enumerate(map("\n".join, pairs))))
    )

    expected = [int(is_alike(*pair)) for pair in pairs]
    assert [row.lines_removed for row in sorted(result_df.collect())] == expected
    assert (
        0 < sum(expected) < len(pairs)
        and min(batch_counts["bucket"], batch_counts["one_digest"]) > 1
    )


def test_line_and_pair_tables_are_not_broadcast(spark, monkeypatch):
    # Synthetic lines: one with many variants, others with one variant each, and a duplicate of them all.
    rng, broadcast_row_counts = random.Random(18), []
    common_words = random_words(rng, 30)
    originals = [random_words(rng, 30) for _ in range(300)]
    variants = [
        apply_random_edits(rng, words, 1)
        for words in [*originals, *[common_words] * 600]
    ]
    first, second = (
        "\n".join(map(" ".join, doc_lines))
        for doc_lines in ([common_words, *originals], variants)
    )
    original_broadcast = F.broadcast

    def spy_broadcast(df):
        broadcast_row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    result_df = dedup_lines(
        make_documents_df(spark, list(enumerate([first, second, first, second])))
    )

    assert [row.text for row in sorted(result_df.collect())] == [first, "", "", ""]
    assert 4 < max(broadcast_row_counts) < 100


def test_line_variants_avoid_all_pairs_comparison(spark, monkeypatch):
    # Synthetic lines: too few variants to make a bucket oversized, though they form 1,770 pairs.
    rng, pair_counts = random.Random(19), []
    words = random_words(rng, 60)
    texts = [" ".join(apply_random_edits(rng, words, 1)) for _ in range(60)]
    original_in_parts = lines._in_parts

    def spy_in_parts(rows, key, count, step):
        if key == "one_digest":
            pair_counts.append(rows.count())
        return original_in_parts(rows, key, count, step)

    monkeypatch.setattr(lines, "_in_parts", spy_in_parts)
    result_df = dedup_lines(make_documents_df(spark, [(1, "\n".join(texts))]))

    assert [row.text for row in result_df.collect()] == texts[:1]
    assert 0 < sum(pair_counts) < 2 * len(texts)


@pytest.mark.parametrize(
    "letters, charset, char_bytes",
    [("abcdefghéÿ", "ISO-8859-1", 1), ("abcdefgš語𐐨", "UTF-32", 4)],
)
def test_missing_ngram_filter_rejects_only_unrelated_lines(
    spark, letters, charset, char_bytes
):
    # Synthetic lines, with variants that are shifted, or corrupted at random or at regular intervals.
    rng, rows = random.Random(20), []
    for length in (200, 201, 333, 639, 640, 900) * 3:
        line, unrelated = ("".join(rng.choices(letters, k=length)) for _ in range(2))
        variants = [
            "0" * 40 + line,
            line + "0" * 41,
            line[20:] + "0" * 20,
            "0" * 20 + line[:-20],
        ]
        for rate in (0.05, 0.2, 0.9):
            typos = (
                rng.choice(("", "0", c + "0")) if rng.random() < rate else c
                for c in line
            )
            variants.append("".join(typos))
        for typo in ("", "0", "00"):
            variants.append(
                "".join(typo if i % 5 == 4 else c for i, c in enumerate(line))
            )
        rows += [
            (line, variant, int(edit_distance(line, variant)), False)
            for variant in variants
        ]
        rows.append((line, unrelated, length // 5, True))

    pairs_df = spark.createDataFrame(
        rows, "one_text string, other_text string, edits int, is_far boolean"
    ).selectExpr(
        "*", "length(one_text) AS one_length", "length(other_text) AS other_length"
    )
    result_df = pairs_df.selectExpr(
        lines._exceeds_missing_ngrams_sql("edits", charset, char_bytes)
    )
    assert [is_far for (is_far,) in result_df.collect()] == [row[-1] for row in rows]


def random_lines_with_shared_prefix(rng, count):
    """Generate equal-length lines that share a prefix and are otherwise unrelated."""
    return [
        "as was said before " + "".join(rng.choices("abcdefgé", k=60))
        for _ in range(count)
    ]


def test_pairs_sharing_only_a_prefix_are_not_shuffled(spark, monkeypatch):
    texts = random_lines_with_shared_prefix(random.Random(21), 400)
    shuffled_row_counts = []
    original_in_parts = lines._in_parts

    def spy_in_parts(rows, key, count, step):
        shuffled_row_counts.append(rows.count())
        return original_in_parts(rows, key, count, step)

    monkeypatch.setattr(lines, "_in_parts", spy_in_parts)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    before = set(checkpoint_dir.glob("tremorgrid-*"))
    result_df = dedup_lines(make_documents_df(spark, list(enumerate(texts))))

    assert [row.text for row in sorted(result_df.collect())] == texts
    assert max(shuffled_row_counts) < 50 * len(texts)
    assert len(set(checkpoint_dir.glob("tremorgrid-*")) - before) == 1


@pytest.mark.parametrize("crowded_from", [4, 256])
def test_matches_do_not_depend_on_likely_pairs(spark, monkeypatch, crowded_from):
    # Synthetic variants with the maximum allowed number of edits, or one more, everywhere but the start.
    texts = random_lines_with_shared_prefix(random.Random(22), 40)
    for line, first_edit in zip(list(texts), [19, 15] * 20):
        texts.append(
            "".join(
                "0" if i >= first_edit and i % 4 == 3 else c for i, c in enumerate(line)
            )
        )
    original_likely_pairs = lines._likely_pairs
    monkeypatch.setattr(
        lines, "_likely_pairs", lambda *args: original_likely_pairs(*args).limit(1)
    )
    monkeypatch.setattr(lines, "MAX_UNCROWDED_LINES", crowded_from)
    monkeypatch.setattr(lines, "LINES_PER_COPIED_BLOCK", 8)

    result_df = dedup_lines(make_documents_df(spark, list(enumerate(texts))))

    expected = [0] * 40 + [int(is_alike(*pair)) for pair in zip(texts, texts[40:])]
    assert [row.lines_removed for row in sorted(result_df.collect())] == expected
    assert sum(expected) == 20


def test_char_histogram_filter_rejects_only_dissimilar_lines(spark):
    # Synthetic lines, some with character counts on either side of 256.
    rows = [
        ("a" * 100, "a" * 80 + "é" * 20, True),
        ("a" * 100, "a" * 79 + "é" * 21, False),
        ("a" * 100, "a" * 80, True),
        ("a" * 100, "a" * 79 + "𐐨", False),
        ("a " * 260, "a " * 250, True),
        ("語" * 3000, "語" * 2400 + "a" * 600, True),
    ]
    texts = [(i, side, row[side]) for i, row in enumerate(rows) for side in (0, 1)]
    entries_df = (
        spark.createDataFrame(texts, "pair int, side int, text string")
        .selectExpr("*", "length(text) AS length", "0L AS bits", "0 AS start")
        .withColumns(lines._char_histogram([*"a é𐐨bcdefghijklmnopqrstuvw語"]))
    )
    is_candidate = lines._is_candidate_sql(
        LineSimilarity(), ("a.", "b."), ("start", "start")
    )
    pairs_df = (
        entries_df.alias("a")
        .join(entries_df.alias("b"), "pair")
        .where("a.side < b.side")
    )
    actual = sorted(pairs_df.selectExpr("pair", is_candidate).collect())
    assert [row[1] for row in actual] == [row[2] for row in rows]
