import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bookend.llm.arrays import first_occurrence_indices, batch_slices
from bookend.llm.shingles import intersection_sizes, shingle_sets
from bookend.llm.words import Words, window_hashes
from tests.llm.support import ngrams, get_shingles, tokenize

TEXTS = st.lists(
    st.none() | st.text("aaabA é\x00\t\n\xa0", max_size=60), min_size=1, max_size=6
)


@given(TEXTS)
@settings(deadline=None)
def test_words_and_hashes_match_reference_tokenizer(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize(text)]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(tokenize(text)) for text in texts]
    assert first_occurrence_indices(words.hashes()).tolist() == [
        expected.index(word) for word in expected
    ]


@given(st.lists(st.sampled_from("ab"), max_size=40), st.integers(1, 7))
@settings(deadline=None)
def test_window_hashes_match_only_for_equal_windows(words, width):
    hashes = window_hashes(Words.of(pa.array([" ".join(words)])).hashes(), width)
    expected = ngrams(words, width)
    assert first_occurrence_indices(hashes).tolist() == [
        expected.index(ngram) for ngram in expected
    ]


@given(TEXTS)
@settings(deadline=None)
def test_shingle_intersection_sizes_match_python_sets(texts):
    shingles, offsets = shingle_sets(pa.array(texts, pa.string()), 5)
    sets = [get_shingles(text) for text in texts]
    overlap_sizes = intersection_sizes(shingles, offsets)
    assert np.diff(offsets).tolist() == [len(shingle_set) for shingle_set in sets]
    assert all(
        overlap_sizes[i, j] == len(sets[i] & sets[j])
        for i in range(len(sets))
        for j in range(i)
    )


@given(st.lists(st.integers(0, 30)))
@settings(deadline=None)
def test_batch_slices_cover_input_and_split_at_size_limit(sizes):
    batches = [
        sizes[batch_slice] for batch_slice in batch_slices(np.array(sizes, int), 20)
    ]
    assert sum(batches, []) == sizes
    assert all(sum(batch[:-1]) < 20 for batch in batches)
