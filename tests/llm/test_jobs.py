"""Validate each job on the sample tables against reference SQL, brute force or held-out labels."""

import zlib
from importlib.resources import files
from math import ceil
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bookend.llm import jobs
from bookend.llm.tokenizer import tokenizer_path
from tests.llm.support import (
    get_sequence_lengths,
    get_shingles,
    cluster_by_similarity,
    tokenize,
)
from tests.support.results import assert_rows, job

SAMPLE = "sf0.01"


@pytest.fixture
def column(data, data_folder):
    """Return a function that reads a sample table column into a dict keyed by row ID."""

    def read_column(table: str, name: str) -> dict:
        arrow_table = pq.read_table(Path(data_folder(data)) / f"{table}.parquet")
        return dict(zip(arrow_table[0].to_pylist(), arrow_table[name].to_pylist()))

    return read_column


@pytest.fixture
def stated(data, data_folder):
    """Return a function that runs a named reference query in DuckDB and fetches its rows."""

    def run_query(name: str) -> list[tuple]:
        with duckdb.connect() as conn:
            for table in ("documents", "pages"):
                conn.read_parquet(f"{data_folder(data)}/{table}.parquet").create_view(
                    table
                )
            return conn.sql(
                (files("bookend.llm") / f"sql/{name}.sql").read_text()
            ).fetchall()

    return run_query


def held_out_accuracy(result, labels: dict, prediction_col: str) -> float:
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    held_out_rows = [row for row in result if row.held_out and row.doc_id in labels]
    return np.mean(
        [getattr(row, prediction_col) == labels[row.doc_id] for row in held_out_rows]
    )


@job(jobs.quality_scores, data=SAMPLE)
def test_quality_classifier_held_out_accuracy(result, column):
    assert len(result.rows) == len(column("documents", "text"))
    assert held_out_accuracy(result, column("labels", "quality"), "predicted") > 0.97


@job(jobs.predicted_languages, data=SAMPLE)
def test_language_id_held_out_accuracy(result, column):
    assert held_out_accuracy(result, column("documents", "lang"), "lang_pred") > 0.99


@job(jobs.quality_verdicts, data=SAMPLE)
def test_quality_rules_match_sql_metrics_and_labels(result, stated, column):
    assert_rows([row[:7] for row in result], stated("quality_measures"))
    labels = column("labels", "quality")
    assert not any(
        row.failed_rules for row in result if labels.get(row.doc_id) and row.n_words > 9
    )
    assert np.mean([row.kept for row in result if labels.get(row.doc_id) == 0]) < 0.1


@job(jobs.url_verdicts, data=SAMPLE)
def test_url_verdicts_match_sql(result, stated):
    assert_rows(result, stated("url_verdicts"))


@job(jobs.repeated_passages, data=SAMPLE)
def test_repeated_passages_match_sql(result, stated):
    assert_rows(result, stated("repeated_passages"))


@job(jobs.repeated_lines, data=SAMPLE)
def test_line_dedup_removes_lines_matching_earlier_patterns(result, column):
    seen = set()

    def is_first_occurrence(line: str) -> bool:
        words = tuple(tokenize(line))
        wildcards = [
            (i, i + size) for size in (0, 1) for i in range(len(words) + 1 - size)
        ]
        patterns = {
            hash((words[:a], words[b:])) for a, b in wildcards if len(words) >= 5
        } | {words}
        is_duplicate = not seen.isdisjoint(patterns)
        seen.update(patterns)
        return not (words and is_duplicate)

    texts = sorted(column("documents", "text").items())
    expected = [
        (doc_id, "\n".join(filter(is_first_occurrence, text.split("\n"))))
        for doc_id, text in texts
    ]
    assert_rows([(row.doc_id, row.text) for row in result], expected)


@job(jobs.near_duplicate_groups, data=SAMPLE)
def test_near_duplicate_groups_match_brute_force(result, column):
    texts = column("documents", "text")
    clusters = cluster_by_similarity(texts).items()
    assert_rows(
        result,
        [(n, len(get_shingles(texts[n])), root, n == root) for n, root in clusters],
    )


@job(jobs.benchmark_overlaps, data=SAMPLE)
def test_benchmark_overlaps_match_substring_search(result, column):
    texts = column("documents", "text")
    items = column("benchmark", "text")
    assert any(row.contaminated for row in result)
    for row in result:
        text = texts[row.doc_id].lower()
        assert row.item_ids == [n for n in sorted(items) if items[n].lower() in text]


@job(jobs.packing_layout, data=SAMPLE)
def test_packing_preserves_all_tokens_and_is_near_optimal(result, column):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(jobs.TRAINING_TOKENIZER)))
    expected = []
    for doc_id, text in column("documents", "text").items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece in enumerate(
            np.split(token_ids, range(4096, len(token_ids), 4096))
        ):
            expected.append(
                (doc_id, piece_index, piece_index * 4096, len(piece), zlib.crc32(piece))
            )
    assert_rows([row[:5] for row in result], expected)
    seq_lengths = get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in result
    )
    assert (
        max(seq_lengths) <= 4096
        and len(seq_lengths) <= ceil(sum(seq_lengths) / 4096) + 1
    )
