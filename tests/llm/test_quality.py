import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import make_documents_df, make_df, read_input_rows
from tremorgrid.llm import crf
from tremorgrid.llm.frames import read_table
from tremorgrid.llm.quality import fit_quality_model
from tremorgrid.llm.queries import quality_scores

LABEL_SCHEMA = "doc_id bigint, quality int"
PROSE = "The keeper of the light walked down to the shore, and there she counted the boats in turn."
# Synthetic text, deliberately corrupted for these tests.
JUNK = "BUY!! THE!! BEST!! THING!! NOW!! AND!! GET!! ANOTHER!! THING!! FOR!! FREE!! TODAY!! OK!!"


@pytest.fixture(scope="module")
def model(spark, data_dir):
    tables = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return fit_quality_model(*tables)


def path_probabilities(scores, transition):
    paths = list(product([0, 1], repeat=len(scores)))
    potentials = np.exp(
        [scores @ path + sum(transition[p] for p in pairwise(path)) for path in paths]
    )
    return dict(zip(paths, potentials / potentials.sum(), strict=True))


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(7)
    features = rng.normal(size=(10, 1))
    lengths = np.array([4, 1, 5])
    weights = {"emission": rng.normal(size=6), "transition": rng.normal(size=(2, 2))}

    expected = []
    for chain in np.split(features, np.cumsum(lengths)[:-1]):
        to_self, to_next, to_previous = (
            weights["emission"].reshape(3, 2) @ np.c_[chain, 0 * chain + 1].T
        )
        scores = to_self + np.r_[0, to_next[:-1]] + np.r_[to_previous[1:], 0]
        paths = path_probabilities(scores, weights["transition"])
        expected += list(
            sum(np.array(path) * probability for path, probability in paths.items())
        )
    assert crf.marginals(weights, features, lengths) == pytest.approx(expected)


def test_loss_gradients_match_finite_differences():
    rng = np.random.default_rng(8)
    inputs = rng.normal(size=(5, 3))
    labels = (1, 0, 0, 1, 1)
    weights = {"emission": rng.normal(size=3), "transition": rng.normal(size=(2, 2))}

    def loss(params):
        return -np.log(
            path_probabilities(inputs @ params["emission"], params["transition"])[
                labels
            ]
        )

    gradients = crf.loss_gradients(weights, inputs, np.array(labels), np.array([5]))
    for name, value in weights.items():
        step = 1e-6 * rng.normal(size=value.shape)
        loss_delta = loss({**weights, name: value + step}) - loss(weights)
        assert loss_delta == pytest.approx((gradients[name] * step).sum(), rel=1e-3)


def test_held_out_recall_meets_per_class_thresholds(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(data_dir, "labels")
    }
    rows = quality_scores(spark, data_dir).collect()

    assert len(rows) == len(read_input_rows(data_dir, "documents"))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label, min_recall in ((0, 0.85), (1, 0.98)):
        predictions = [
            row.predicted
            for row in rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 0


def test_score_is_length_weighted_mean_of_all_lines(spark, model):
    texts = [
        PROSE,
        JUNK,
        "\n".join([PROSE, " ".join([JUNK] * 5000)]),
        None,
        "",
        "\n" * 20_000,
    ]
    rows = (
        model.score(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )

    assert rows[0].score > 0.9 and rows[1].score < 0.1 and rows[2].score < 0.1
    assert rows[3].score == pytest.approx(rows[4].score)
    for row in rows:
        lengths = [len(line) + 1 for line in (row.text or "").split("\n")]
        assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_filter_preserves_duplicate_rows_and_all_columns(spark, model):
    rows = [(1, PROSE, "own"), (1, PROSE, "own"), (None, PROSE, None), (2, JUNK, "own")]
    input_df = make_df(spark, rows, "doc_id bigint, text string, score string")
    filtered_df = model.keep_good(input_df)
    assert filtered_df.columns == input_df.columns
    assert sorted((row[:3] for row in filtered_df.collect()), key=str) == rows[:3]


def test_training_sample_is_bounded_and_may_be_empty(spark):
    input_df = make_documents_df(
        spark, [(1, f"{PROSE}\n{PROSE}"), (2, JUNK), (None, JUNK)]
    )
    labels_df = make_df(spark, [(1, 1), (2, None), (None, 0), (3, 0)], LABEL_SCHEMA)
    untrained_model = fit_quality_model(input_df, labels_df, max_lines=1)
    assert [
        row.score for row in untrained_model.score(input_df).collect()
    ] == pytest.approx([0.5] * 3)
    assert untrained_model.score(make_documents_df(spark, [])).count() == 0
