import random
from itertools import pairwise

import pytest

from bookend.llm.chosen_path import Search
from bookend.llm.near_dedup import find_near_duplicates
from bookend.llm.stars import find_connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    collect_by_id,
    frame,
    generate_words,
    generate_prose,
    get_shingles,
    cluster_by_similarity,
    with_clashing_columns,
)


def test_clusters_match_brute_force(spark):
    rng = random.Random(0)

    def mutate_words(words: list[str], num_substitutions: int) -> list[str]:
        positions = set(rng.sample(range(len(words)), num_substitutions))
        return [
            str(rng.random()) if i in positions else word
            for i, word in enumerate(words)
        ]

    base_words, shared_prefix, window_source = (
        generate_words(rng, size) for size in (150, 60, 600)
    )
    texts = [
        base_words,
        *(mutate_words(base_words, rng.randint(0, 8)) for _ in range(250)),
    ]
    texts += [
        shared_prefix + generate_words(rng, rng.randint(1, 90)) for _ in range(200)
    ]
    texts += [window_source[start : start + 100] for start in range(0, 500, 12)]
    for _ in range(300):
        words = generate_words(rng, 44)
        # A copy sharing 30 of 40 shingles is exactly at the threshold; 29 is just below it.
        texts += [words, words[: rng.choice([33, 34])]]
    documents = dict(zip(rng.sample(range(9999), len(texts)), map(" ".join, texts)))

    result = collect_by_id(find_near_duplicates(frame(spark, documents.items())))
    assert {n: row.component_id for n, row in result.items()} == cluster_by_similarity(
        documents
    )
    assert all(row.kept == (n == row.component_id) for n, row in result.items())
    assert all(row.n_shingles == len(get_shingles(row.text)) for row in result.values())


def test_handles_edge_cases_long_texts_and_large_clusters(spark):
    rng = random.Random(1)
    common_text = generate_prose(rng)
    long_text = generate_prose(rng, 4000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (6, ""),
        (7, " ONE\n"),
        (8, "É"),
        (9, "é"),
        (None, "one"),
    ]
    rows += [(10, "twice over"), (10, "twice over"), (None, "all alone")]
    rows += [(11, long_text), (12, long_text[50_000:]), (13, long_text[:50_000])]
    rows += [(100 + n, common_text + (f" {n}" if n % 2 else "")) for n in range(3000)]
    result = find_near_duplicates(
        with_clashing_columns(frame(spark, rows), "kept")
    ).collect()
    component_ids = {
        row.doc_id: row.component_id for row in result if row.doc_id is not None
    }
    assert len(result) == len(rows)
    assert component_ids == {n: min(n, 100) for n in component_ids} | {7: 3, 12: 11}
    assert {
        (row.text, row.component_id, row.kept) for row in result if row.doc_id is None
    } == {
        ("one", 3, False),
        ("all alone", None, True),
    }
    assert_columns_preserved(result)


def test_tree_count_scales_with_recall_and_depth_with_corpus_size():
    assert (
        Search.planned(0.75, 0.9, 1000).trees
        < Search.planned(0.75, 0.9999, 1000).trees
        < 64
    )
    assert Search.planned(1, 0.9999, 1000).trees == 1
    assert [
        Search.planned(0.75, 0.9, size).depth for size in (0, 10**8, 10**10)
    ] == [6, 9, 12]
    with pytest.raises(ValueError, match="recall"):
        Search.planned(0.75, 1, 1000)


def test_connected_components_use_min_node_id_for_chains_and_hubs(spark):
    chain = random.Random(2).sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((777, n) for n in range(500, 1000)),
        (2000, 2001),
        (2001, 2000),
    ]
    components = dict(
        find_connected_components(
            spark.createDataFrame(edges, "a int, b int")
        ).collect()
    )
    assert components == {node: node // 500 * 500 for edge in edges for node in edge}


def test_handles_empty_input(spark):
    assert find_near_duplicates(frame(spark, [])).collect() == []
