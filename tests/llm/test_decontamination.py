import random
import re
from itertools import combinations

import pytest

from bookend.llm.decontamination import (
    MIN_ITEM_TOKENS,
    SEED_MASKS,
    MAX_SUBSTITUTIONS,
    WINDOW,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    frame,
    generate_words,
    generate_prose,
    ngrams,
    with_clashing_columns,
)


def make_benchmark_df(spark, rows):
    return with_clashing_columns(
        frame(spark, rows).withColumnRenamed("doc_id", "item_id")
    )


def overlapping_tokens(text: str, item: str) -> set[int]:
    doc_tokens, item_tokens = (
        re.findall(r"[^\W_]+", value.lower()) for value in (text, item)
    )
    width, max_subs = (
        (WINDOW, MAX_SUBSTITUTIONS)
        if len(item_tokens) >= WINDOW
        else (len(item_tokens), 0)
    )
    return {
        start + offset
        for start, window in enumerate(
            ngrams(doc_tokens, width) if width >= MIN_ITEM_TOKENS else []
        )
        if any(
            sum(map(str.__ne__, window, ngram)) <= max_subs
            for ngram in ngrams(item_tokens, width)
        )
        for offset in range(width)
    }


def test_seed_masks_cover_all_substitution_patterns():
    seed_positions = [
        {shift + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for shift in range(WINDOW - len(mask) + 1)
    ]
    for substitutions in combinations(range(WINDOW), MAX_SUBSTITUTIONS):
        assert any(positions.isdisjoint(substitutions) for positions in seed_positions)


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_overlaps_match_brute_force(spark, block_bytes):
    rng = random.Random(0)
    items = [generate_words(rng, size) for size in (5, 8, 12, 13, 14, 25, 40)] + [
        ["ha"] * 15
    ]
    texts = []
    for _ in range(150):
        excerpt = rng.choice(items)[rng.choice([0, 0, 3]) :]
        substitution_rate = rng.choice([0, 0.1, 0.3])
        mutated = [
            word if rng.random() >= substitution_rate else "other" for word in excerpt
        ]
        prefix, suffix = (generate_words(rng, rng.choice([0, 2, 20])) for _ in range(2))
        texts.append(
            rng.choice([" ", ", ", "—\n"]).join(prefix + mutated + suffix).title()
        )
    items = [" ".join(item) for item in items]
    input_dfs = frame(spark, enumerate(texts)), make_benchmark_df(
        spark, enumerate(items)
    )
    result = find_contamination(*input_dfs, block_bytes).collect()
    assert 40 < sum(row.contaminated for row in result) < 130
    for row in result:
        matches = {
            (o.item_id, pos) for o in row.overlaps for pos in range(o.start, o.end)
        }
        assert matches == {
            (n, pos)
            for n, item in enumerate(items)
            for pos in overlapping_tokens(row.text, item)
        }
        assert row.item_ids == sorted({item_id for item_id, _ in matches})
        assert row.contaminated == bool(matches)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    rng = random.Random(1)
    item = generate_prose(rng, 1)
    null_id_item = generate_prose(rng, 1)
    cjk_item = "一二三四五六七八九十百千万円年"
    items = [
        (1, item),
        (1, item),
        (2, item),
        (None, null_id_item),
        (3, None),
        (4, ""),
        (5, cjk_item),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, item),
        (10, null_id_item),
        (10, null_id_item),
    ]
    rows += [(11, generate_prose(rng, 5000) + item), (12, f"「{cjk_item}」と")]
    docs = with_clashing_columns(frame(spark, rows), "contaminated")
    result = find_contamination(docs, make_benchmark_df(spark, items)).collect()
    item_ids_by_doc = {row.doc_id: row.item_ids for row in result if row.contaminated}
    assert len(result) == len(rows)
    assert item_ids_by_doc == {None: [1, 2], 10: [None], 11: [1, 2], 12: [5]}
    assert_columns_preserved(result)


def test_handles_empty_inputs(spark):
    text = generate_prose(random.Random(2))
    assert (
        find_contamination(
            frame(spark, []), make_benchmark_df(spark, [(0, text)])
        ).collect()
        == []
    )
    result = collect_by_id(
        find_contamination(frame(spark, [(0, text)]), make_benchmark_df(spark, []))
    )
    assert (result[0].contaminated, result[0].overlaps) == (False, [])
