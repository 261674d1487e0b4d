import random
from itertools import pairwise, product

import numpy as np
import pytest

from bookend.llm.crf import ChainModel, fit_chains
from bookend.llm.quality_classifier import fit_quality_model, score_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    frame,
    generate_prose,
    with_clashing_columns,
)

LABELS = "doc_id bigint, quality int"


def corrupt_text(rng: random.Random, text: str) -> str:
    # Synthetic text, deliberately corrupted for testing.
    return rng.choice(
        [
            text.replace(" ", "### "),
            text.upper().replace(" ", "!! "),
            text.replace(" ", " | "),
        ]
    )


def generate_labelled_docs(count: int, seed: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    texts = [
        generate_prose(rng, rng.randint(1, 8), rng.randint(5, 30)) for _ in range(count)
    ]
    return [
        (n, t, 1) if n % 3 else (n, corrupt_text(rng, t), 0)
        for n, t in enumerate(texts)
    ]


def fit_model(spark, rows, extra_labels=(), **fit_kwargs):
    labels_df = spark.createDataFrame(
        [*((n, label) for n, _, label in rows), *extra_labels], LABELS
    )
    return fit_quality_model(
        with_clashing_columns(frame(spark, rows)), labels_df, **fit_kwargs
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, generate_labelled_docs(150, seed=1))


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    model = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(15, 3))
    offsets = np.array([0, 1, 1, 8, 10, 15])
    expected = []
    for start, end in pairwise(offsets):
        label_seqs = np.array(list(product((0, 1), repeat=end - start)), int)
        transition_scores = model.transitions[
            label_seqs[:, :-1], label_seqs[:, 1:]
        ].sum(axis=1)
        weights = np.exp(
            label_seqs @ features[start:end] @ model.weights + transition_scores
        )
        expected.extend(weights @ label_seqs / weights.sum())
    assert model.marginals(features, offsets) == pytest.approx(expected)


def test_fit_recovers_label_transition_odds():
    labels = np.cumsum(np.random.default_rng(0).random(20_000) < 0.1) % 2
    transitions = fit_chains(
        np.zeros((20_000, 1)), labels, np.arange(0, 20_001, 50)
    ).transitions
    assert np.exp(
        (transitions.trace() - transitions[0, 1] - transitions[1, 0]) / 2
    ) == pytest.approx(9, rel=0.1)


def test_unseen_documents_are_classified_correctly(spark, model):
    rows = generate_labelled_docs(120, seed=2)
    predictions = collect_by_id(score_quality(frame(spark, rows), model))
    assert [predictions[n].predicted for n, _, _ in rows] == [
        label for _, _, label in rows
    ]


def test_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(3)
    clean_text, corrupted_text = generate_prose(rng, 6), generate_prose(rng, 3).replace(
        " ", "### "
    )
    row = score_quality(
        frame(spark, [(0, f"{clean_text}\n\n{corrupted_text}")]), model
    ).first()
    lengths = [len(line) + 1 for line in f"{clean_text}\n{corrupted_text}".split("\n")]
    assert [round(score) for score in row.line_scores] == [1] * 6 + [0] * 3
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_handles_edge_case_rows(spark, model):
    line = generate_prose(random.Random(4), 1, 8)
    long_text = "\n".join([line, *(f"{n}### x### y###" for n in range(50_000))])
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, line),
        (10, line),
        (10, line),
        (11, long_text),
    ]
    result = score_quality(
        with_clashing_columns(frame(spark, rows), "score"), model
    ).collect()
    predictions = {row.doc_id: row for row in result}
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert [predictions[n].score for n in range(3)] == [0, 0, 0]
    assert predictions[None].score == pytest.approx(predictions[10].score)
    assert (predictions[11].predicted, len(predictions[11].line_scores)) == (0, 50_001)
    assert_columns_preserved(result)


def test_fit_ignores_invalid_labels_and_duplicate_rows(spark, model):
    rows = generate_labelled_docs(150, seed=1)
    invalid_rows = [
        (None, "x", 1),
        (900, "y", None),
        (901, "z", 1),
        (902, None, 1),
        (903, "w", 7),
    ]
    refit_model = fit_model(
        spark, [*rows, *rows[:20], *invalid_rows], extra_labels=[(901, 0)]
    )
    assert refit_model.chain.weights == pytest.approx(model.chain.weights)


def test_training_sample_respects_line_limit(spark):
    rows = [(n, generate_prose(random.Random(n), lines=5), n % 2) for n in range(6)]
    assert not fit_model(spark, rows, sample_lines=4).chain.weights.any()


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_model = fit_model(spark, [])
    assert score_quality(frame(spark, []), untrained_model).collect() == []
    row = score_quality(
        frame(spark, [(0, "any text\nat all")]), untrained_model
    ).first()
    assert (row.score, row.predicted) == (0.5, 1)
