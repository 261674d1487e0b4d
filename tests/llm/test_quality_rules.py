import random
from collections import Counter

import pytest

from bookend.llm.quality_rules import Threshold, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    frame,
    generate_prose,
    ngrams,
    with_clashing_columns,
    tokenize,
)


def expected_text_stats(text: str | None) -> dict:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngram_counts = Counter(ngrams(words, 5))
    repeat_starts = [
        start for start, ngram in enumerate(ngrams(words, 5)) if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len(
        {start + offset for start in repeat_starts for offset in range(5)}
    )
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    }


def test_counts_match_brute_force_on_edge_case_and_random_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "a\n", "#<\t", "😀\xa0", "\r\n"]
    texts = [
        "".join(rng.choices(fragments, [9, 5, 3, 1, 1, 1], k=size))
        for size in range(80)
    ]
    long_text = generate_prose(rng, 3000) + " same old words once more" * 2
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts, long_text]),
        (None, "a " * 6),
        (3, "one"),
    ]
    result = apply_quality_rules(
        with_clashing_columns(frame(spark, rows), "kept")
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        expected = expected_text_stats(row.text)
        assert {name: row[name] for name in expected} == expected
        assert row.kept == (not row.base_failed and not row.failed_rules)
    assert_columns_preserved(result)


def test_each_rule_rejects_only_text_violating_its_threshold(spark):
    clean_text = generate_prose(random.Random(1), lines=6)
    # Synthetic texts, deliberately corrupted for testing.
    failing_texts = {
        "mean_word_length": clean_text + " " + "x" * 2000,
        "symbol_ratio": clean_text + " " + "#" * 20,
        "stop_word_ratio": " ".join(f"item{n}" for n in range(50)),
        "duplicate_line_ratio": clean_text + "\nmenu" * 9,
        "bullet_line_ratio": "• " + clean_text.replace("\n", "\n  - "),
        "ellipsis_line_ratio": clean_text.replace(".\n", "... \n"),
    }
    result = collect_by_id(
        apply_quality_rules(
            frame(spark, enumerate([*failing_texts.values(), clean_text]))
        )
    )
    assert [result[n].failed_rules for n in range(6)] == [
        [metric] for metric in failing_texts
    ]
    assert [result[n].kept for n in range(7)] == [False] * 6 + [True]


def test_threshold_bounds_are_inclusive(spark):
    rows = [(n, " ".join(map(str, range(n)))) for n in (11, 12, 13, 14)]
    result = collect_by_id(
        apply_quality_rules(frame(spark, rows), [Threshold("n_words", 12, 13)])
    )
    assert sorted(n for n, row in result.items() if row.kept) == [12, 13]


def test_plan_has_no_shuffle_python_udf_or_explode(spark):
    texts_df = spark.range(3).selectExpr("string(id) AS text")
    plan = apply_quality_rules(texts_df)._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Exchange", "Python", "Generate"))


def test_handles_empty_input_and_rejects_unknown_metrics(spark):
    assert apply_quality_rules(frame(spark, []), thresholds=[]).collect() == []
    with pytest.raises(ValueError, match="unknown measures"):
        apply_quality_rules(frame(spark, []), [Threshold("charm", least=1)])
