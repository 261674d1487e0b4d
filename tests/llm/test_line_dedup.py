import random

import pytest

from bookend.llm.line_dedup import dedupe_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    edit_distance,
    frame,
    generate_words,
    with_clashing_columns,
    tokenize,
)


def deduplicate_lines(texts: list[str], min_words: int) -> list[str]:
    seen: list[list[str]] = []

    def is_match(words: list[str], other: list[str]) -> bool:
        is_candidate = (
            min(len(words), len(other)) >= min_words
            and abs(len(words) - len(other)) <= 1
        )
        return words == other or is_candidate and edit_distance(words, other) <= 1

    def should_keep(line: str) -> bool:
        words = tokenize(line)
        is_duplicate = words and any(is_match(words, other) for other in seen)
        seen.append(words)
        return not is_duplicate

    return ["\n".join(filter(should_keep, text.split("\n"))) for text in texts]


@pytest.mark.parametrize(("least_words", "vocabulary"), [(2, "abcdefgh"), (5, "abc")])
def test_deduplicated_lines_match_brute_force(spark, least_words, vocabulary):
    rng = random.Random(least_words)
    base_lines = [rng.choices(vocabulary, k=rng.randint(0, 13)) for _ in range(150)]

    def generate_line() -> str:
        words = list(rng.choice(base_lines))
        for _ in range(rng.choice([0, 1, 1, 2])):
            pos = rng.randint(0, len(words))
            words[pos : pos + rng.randint(0, 1)] = rng.choice(["", *vocabulary])
        return rng.choice([" ", "\t", "  "]).join(words) + rng.choice(["", " ", "\r"])

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 8))) for _ in range(90)
    ]
    result = collect_by_id(dedupe_lines(frame(spark, enumerate(texts)), least_words))
    assert [result[n].text for n in range(len(texts))] == deduplicate_lines(
        texts, least_words
    )
    for doc_id, row in result.items():
        lines = texts[doc_id].split("\n")
        assert (row.n_lines, row.n_removed) == (len(lines), len(row.removed_lines))
        assert row.text == "\n".join(
            x for i, x in enumerate(lines) if i not in row.removed_lines
        )


def test_handles_edge_cases_long_lines_and_skewed_patterns(spark):
    long_line = generate_words(random.Random(0), 40_000)
    many_lines = "\n".join(map(str, range(30_000)))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one\nmine"),
        (10, "x\nx\none"),
        (10, "x\nx\none"),
    ]
    rows += [(11, "shared\nleft"), (11, "shared\nright"), (14, f"{many_lines}\n7")]
    rows += [
        (12, " ".join(long_line)),
        (13, " ".join(long_line[:30_000] + long_line[30_001:])),
    ]
    rows += [(100 + n, f"this is page {n} of many") for n in range(3000)]
    result = dedupe_lines(
        with_clashing_columns(frame(spark, rows), "n_lines")
    ).collect()
    texts = {row.doc_id: row.text for row in result}
    assert len(result) == len(rows)
    assert [texts[n] for n in range(len(EDGE_CASE_TEXTS))] == EDGE_CASE_TEXTS
    assert [row.text for row in result if row.doc_id == 10] == ["x", "x"]
    assert sum("shared" in row.text for row in result if row.doc_id == 11) == 1
    assert (texts[None], texts[12], texts[13], texts[14]) == (
        "mine",
        " ".join(long_line),
        "",
        many_lines,
    )
    assert [n for n in range(100, 3100) if texts[n]] == [100]
    assert_columns_preserved(result)


def test_handles_empty_input(spark):
    assert dedupe_lines(frame(spark, [])).collect() == []
