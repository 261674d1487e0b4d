import random
import re
from collections import Counter

import numpy as np
import pytest

from bookend.llm.language_id import fit_languages, identify_language
from tests.llm.support import (
    assert_columns_preserved,
    collect_by_id,
    frame,
    with_clashing_columns,
)

# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES_BY_LANGUAGE = {
    "fwd": ["bak", "dil", "mor", "sut"],
    "rev": ["kab", "lid", "rom", "tus"],
    "cyr": ["жи", "ло", "пра", "ст"],
    "han": ["語", "文", "学", "生"],
}


def generate_text(language: str, rng: random.Random, num_words: int = 15) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES_BY_LANGUAGE[language], k=2))
        for _ in range(num_words)
    )


def make_examples_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "text string, lang string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(language, rng), language)
        for language in [*SYLLABLES_BY_LANGUAGE] * 10
    ]
    return fit_languages(
        make_examples_df(spark, [*rows, (None, "nul"), ("12 ?", "num"), ("abc", None)])
    )


def test_identifies_language_of_unseen_texts(spark, model):
    rng = random.Random(1)
    languages = [*SYLLABLES_BY_LANGUAGE] * 25
    texts = [
        generate_text(language, rng, rng.randint(1, 40)).title()
        for language in languages
    ]
    predictions = collect_by_id(
        identify_language(frame(spark, enumerate(texts)), model)
    )
    assert model.languages == tuple(sorted(SYLLABLES_BY_LANGUAGE))
    assert [predictions[n].lang_pred for n in range(len(texts))] == languages


def test_score_approximates_trigram_cosine_similarity(spark):
    def get_trigram_weights(text: str) -> Counter:
        padded = f" {' '.join(re.findall('[a-z]+', text.lower()))} "
        counts = Counter(padded[i : i + 3] for i in range(len(padded) - 2))
        return Counter(
            {trigram: count.bit_length() for trigram, count in counts.items()}
        )

    train_text = "The cat sat on the mat, then the hat."
    query_text = "That rat sat; the end!"
    a = get_trigram_weights(train_text)
    b = get_trigram_weights(query_text)
    norm_product = np.linalg.norm(list(a.values())) * np.linalg.norm(list(b.values()))
    model = fit_languages(
        make_examples_df(spark, [(train_text, "zz"), (train_text, "aa")])
    )
    row = identify_language(frame(spark, [(0, query_text)]), model).first()
    assert row.score == pytest.approx(
        sum(a[key] * b[key] for key in a) / norm_product, abs=0.05
    )
    assert row.lang_pred == "aa"


def test_handles_edge_case_rows(spark, model):
    rng = random.Random(2)
    long_text = (
        generate_text("fwd", rng, 30)
        + " 0" * 50_000
        + generate_text("cyr", rng, 90_000)
    )
    rows = [
        (0, None),
        (1, ""),
        (2, "12, 😀!"),
        (None, "bak"),
        (4, "x"),
        (4, "x"),
        (5, long_text),
    ]
    result = identify_language(
        with_clashing_columns(frame(spark, rows), "score"), model
    ).collect()
    predictions = {row.doc_id: row for row in result}
    assert len(result) == len(rows) and all(0 <= row.score <= 1 for row in result)
    assert [(predictions[n].lang_pred, predictions[n].score) for n in range(3)] == [
        ("und", 0)
    ] * 3
    assert (predictions[None].lang_pred, predictions[5].lang_pred) == ("fwd", "cyr")
    assert predictions[4].lang_pred in SYLLABLES_BY_LANGUAGE
    assert_columns_preserved(result)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_model = fit_languages(make_examples_df(spark, []))
    assert identify_language(frame(spark, []), untrained_model).collect() == []
    assert (
        identify_language(frame(spark, [(0, "words")]), untrained_model)
        .first()
        .lang_pred
        == "und"
    )
