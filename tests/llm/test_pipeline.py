import random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from bookend.llm.corpus import SCHEMAS, read_table
from bookend.sources.scratch import keep_as_table
from tests.llm.support import (
    assert_columns_preserved,
    frame,
    generate_prose,
    with_clashing_columns,
)
from tests.support import build

_random = random.Random(0)
CLEAN_DOCS = {n: generate_prose(_random) for n in range(60)}
# Synthetic texts, deliberately corrupted for testing.
LOW_QUALITY_DOCS = {
    n: generate_prose(_random).replace(" ", "### ") for n in range(60, 90)
}
BENCHMARK_ITEM = generate_prose(_random, 1)
INJECTED_DOCS = {
    100: CLEAN_DOCS[0],
    101: CLEAN_DOCS[1].replace("\n", " "),
    102: f"{generate_prose(_random)} {BENCHMARK_ITEM}",
    103: CLEAN_DOCS[2].split("\n")[0] + "\n" + generate_prose(_random),
    104: generate_prose(_random, 1500),
    105: None,
    106: "",
    None: generate_prose(_random),
}
ROWS = [*(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(), (5, CLEAN_DOCS[5])]


def write_folder(spark, data_dir, **tables) -> str:
    for name in ("documents", "labels", "benchmark"):
        arrow_table = build.frame(spark, SCHEMAS[name], tables.get(name, [])).toArrow()
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture
def folder(spark, tmp_path):
    return write_folder(
        spark,
        tmp_path,
        documents=[
            (n, text, None, "web", text and len(text) or None) for n, text in ROWS
        ],
        labels=[(n, int(n in CLEAN_DOCS)) for n in CLEAN_DOCS | LOW_QUALITY_DOCS],
        benchmark=[(0, BENCHMARK_ITEM)],
    )


def test_each_stage_drops_expected_documents(spark, folder):
    docs = with_clashing_columns(
        read_table(spark, folder, "documents"), "score", "n_removed"
    )
    input_dtypes = docs.dtypes
    remaining_ids = dict(ROWS).keys()
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep_as_table(stage(spark, docs, folder))
        rows = docs.collect()
        assert docs.dtypes == input_dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
        assert_columns_preserved(rows)
        dropped_by_stage.append(
            remaining_ids - (remaining_ids := {row.doc_id for row in rows})
        )
    assert dropped_by_stage == [{*LOW_QUALITY_DOCS, 105, 106}, {100}, {101}, {102}]
    texts = {row.doc_id: row.text for row in rows}
    assert len(rows) == len(texts) and texts.items() >= CLEAN_DOCS.items()
    assert texts[103] == INJECTED_DOCS[103].partition("\n")[2]
    pieces = corpus_pipeline.pack_sequences(spark, docs, folder).collect()
    assert {piece.doc_id for piece in pieces} == remaining_ids and len(pieces) > len(
        remaining_ids
    )


def test_null_and_blank_texts_pass_through_downstream_stages(spark, folder):
    rows = [(0, None), (1, ""), (2, ""), (None, " \n")]
    docs = frame(spark, rows)
    for _, stage in corpus_pipeline.STAGES[1:]:
        docs = keep_as_table(stage(spark, docs, folder))
    assert {piece.doc_id: piece.length for piece in docs.collect()} == {
        n: 1 for n, _ in rows
    }


def test_handles_empty_inputs(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(spark, tmp_path)).collect() == []
