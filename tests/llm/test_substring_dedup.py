import random

import pytest

from bookend.llm.substring_dedup import dedupe_substrings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    frame,
    generate_prose,
    with_clashing_columns,
    remove_repeated_spans,
    tokenize,
)


@pytest.mark.parametrize(("window", "vocabulary"), [(1, 5000), (6, 4), (20, 50)])
def test_deduplicated_text_matches_brute_force(spark, window, vocabulary):
    rng, corpus, documents = random.Random(window), ["start"], {}
    for doc_id in rng.sample(range(-50, 500), 80):
        doc_start = len(corpus)
        for _ in range(rng.randint(0, 6)):
            start = rng.randrange(len(corpus))
            size = rng.choice([3, 19, 20, 21, 45, 600])
            corpus += corpus[start : start + size]
            num_new_words = rng.choice([0, 1, 60])
            corpus += [f"w{rng.randrange(vocabulary)}" for _ in range(num_new_words)]
        documents[doc_id] = "".join(
            w + rng.choice([" ", "\n", " \t"]) for w in corpus[doc_start:]
        )
    result = collect_by_id(
        dedupe_substrings(frame(spark, documents.items()), window, bucket_bytes=10_000)
    )
    assert {
        n: tokenize(row.text) for n, row in result.items()
    } == remove_repeated_spans(documents, window)
    for doc_id, row in result.items():
        words = tokenize(documents[doc_id])
        removed_indices = {i for span in row.removed_spans for i in range(*span)}
        assert (row.n_words, row.n_removed) == (len(words), len(removed_indices))
        assert [
            word for i, word in enumerate(words) if i not in removed_indices
        ] == tokenize(row.text)


def test_removes_window_spanning_factor_boundary(spark):
    rows = [(0, "a b c d e f"), (1, "e f g h"), (2, "keep\n a b c d e f g h\ti j")]
    row = collect_by_id(dedupe_substrings(frame(spark, rows), window=4))[2]
    assert (row.text, row.removed_spans) == ("keep\n i j", [(1, 9)])


def test_handles_edge_case_rows_long_texts_and_frequent_passage(spark):
    rng = random.Random(0)
    passage, unique_text, shared_text, long_text = (
        generate_prose(rng, lines) for lines in (1, 1, 1, 5000)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"mine {passage}"),
        (10, unique_text),
        (10, unique_text),
    ]
    rows += [
        (11, f"{shared_text} left"),
        (11, f"{shared_text} right"),
        (12, long_text),
        (13, f"{long_text} more"),
    ]
    rows += [
        (14, "ha " * 30_000),
        *((100 + n, f"{n} {passage} {n}") for n in range(2000)),
    ]
    result = dedupe_substrings(
        with_clashing_columns(frame(spark, rows), "n_words")
    ).collect()
    text_by_id = {row.doc_id: row.text for row in result}
    assert len(result) == len(rows)
    assert [text_by_id[n] for n in range(len(EDGE_CASE_TEXTS))] == EDGE_CASE_TEXTS
    assert [row.text for row in result if row.doc_id == 10] == [
        unique_text,
        unique_text,
    ]
    assert sorted(row.n_removed for row in result if row.doc_id == 11) == [0, 20]
    assert (text_by_id[None], text_by_id[12], text_by_id[13], text_by_id[14]) == (
        "mine ",
        long_text,
        "more",
        "ha ",
    )
    assert [n for n in range(2000) if text_by_id[100 + n] != f"{n} {n}"] == [0]
    assert_columns_preserved(result)


def test_handles_empty_input(spark):
    assert dedupe_substrings(frame(spark, [])).collect() == []
