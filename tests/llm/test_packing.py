import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bookend.llm.jobs import TRAINING_TOKENIZER
from bookend.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_slots,
)
from bookend.llm.tokenizer import tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    frame,
    get_sequence_lengths,
    generate_prose,
    with_clashing_columns,
)


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[int]:
    bin_loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            bin_loads.remove(best_fit_load)
        bin_loads.append(best_fit_load + length)
    return sorted(bin_loads)


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
@settings(deadline=None)
def test_histogram_plan_matches_best_fit_decreasing(histogram):
    placements, ranks = [], Counter()
    for slots in plan_slots(histogram, 30):
        assert slots.first_rank == ranks[slots.length]
        ranks[slots.length] += slots.count
        for sequence_index, slot_index in (
            divmod(n, slots.per_sequence) for n in range(slots.count)
        ):
            offset = slots.offset + slot_index * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
    assert ranks == histogram
    assert get_sequence_lengths(placements) == best_fit_decreasing(
        list(ranks.elements()), 30
    )


def test_plan_size_is_bounded_for_trillions_of_pieces():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**12 // length) for length in range(1, 4097)}
    assert len(plan_slots(histogram, 4096)) < 50_000


def test_packed_sequences_round_trip_all_documents(spark):
    rng = random.Random(1)
    tokenizer_file = tokenizer_path(TRAINING_TOKENIZER)
    texts = [generate_prose(rng, 1, rng.randint(1, 40)) for _ in range(200)]
    texts += ["a " * 63, "a " * 64, "a " * 127, generate_prose(rng, 1000)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *texts]),
        (None, "no id"),
        *[(900, "many times over")] * 300,
    ]
    packed_df = pack_pieces(
        tokenize_and_split(
            with_clashing_columns(frame(spark, rows), "length"), tokenizer_file, 64
        ),
        64,
    )
    pieces = packed_df.collect()
    sequences = {
        s.sequence_id: np.frombuffer(s.ids, "<u4")
        for s in assemble_sequences(packed_df).collect()
    }

    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        expected.update(
            (doc_id, i // 64, i, ids[i : i + 64]) for i in range(0, len(ids), 64)
        )
    assert expected == Counter(
        (
            p.doc_id,
            p.piece,
            p.start,
            tuple(sequences[p.sequence_id][p.offset :][: p.length]),
        )
        for p in pieces
    )
    seq_lengths = get_sequence_lengths(
        (p.sequence_id, p.offset, p.length) for p in pieces
    )
    assert seq_lengths == best_fit_decreasing([p.length for p in pieces], 64)


def test_pieces_with_invalid_lengths_get_null_offsets(spark):
    pieces_df = spark.createDataFrame([(None,), (0,), (11,), (10,)], "length int")
    result = pack_pieces(
        with_clashing_columns(pieces_df, "offset"), capacity=10
    ).collect()
    assert {row.length: row.offset for row in result} == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }
    assert_columns_preserved(result)


def test_handles_empty_input(spark):
    packed_df = pack_pieces(
        tokenize_and_split(frame(spark, []), tokenizer_path(TRAINING_TOKENIZER))
    )
    assert packed_df.collect() == assemble_sequences(packed_df).collect() == []
