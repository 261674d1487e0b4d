"""Synthetic text generators and brute-force reference implementations of the operators."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "nul\x00byte no\xa0break 語 😀",
    "\n\nend\n",
]
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id version tag line line_no words item node size place first key row piece salt rank count "
    "digest document excerpts quality features value a b"
).split()

_SYLLABLES = "ba ko mi tur sel an dre pho wil ost".split()
_STOP_WORDS = "the of and to a in".split()


def frame(spark, rows, num_partitions: int = 3) -> DataFrame:
    """Build a repartitioned documents DataFrame from ``(doc_id, text)`` pairs."""
    rows = list(rows)
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_clashing_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CLASHING_COLUMNS, "odd.name", *output_cols]}
    )


def assert_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in [*CLASHING_COLUMNS, "odd.name"]
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}


def generate_words(rng: random.Random, count: int) -> list[str]:
    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))

    return [generate_word() for _ in range(count)]


def generate_prose(rng: random.Random, lines: int = 4, words_per_line: int = 20) -> str:
    sentences = (" ".join(generate_words(rng, words_per_line)) for _ in range(lines))
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words: list[str], n: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(n))))


def remove_repeated_spans(documents: dict, window_size: int) -> dict:
    """Return each document's words, excluding those covered by a repeat of an earlier n-gram."""
    seen, remaining_words = set(), {}
    for doc_id in sorted(documents):
        words, removed_positions = tokenize(documents[doc_id]), set()
        for start, ngram in enumerate(ngrams(words, window_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return remaining_words


def get_shingles(text: str | None) -> set:
    words = tokenize((text or "").encode().lower().decode())
    return set(ngrams(words, min(len(words), 5)))


def cluster_by_similarity(documents: dict, threshold_pct: int = 75) -> dict:
    """Map each document to the lowest ID in its connected component, using Jaccard similarity."""
    shingles = {key: get_shingles(text) for key, text in documents.items()}
    postings = defaultdict(list)
    for doc_id in sorted(shingles):
        for shingle in shingles[doc_id]:
            postings[shingle].append(doc_id)
    intersection_sizes = Counter()
    for doc_ids, count in Counter(map(tuple, postings.values())).items():
        for pair in combinations(doc_ids, 2):
            intersection_sizes[pair] += count
    parent = {doc_id: doc_id for doc_id in shingles}

    def find_root(doc_id):
        while parent[doc_id] != doc_id:
            doc_id = parent[doc_id]
        return doc_id

    for (a, b), count in intersection_sizes.items():
        if 100 * count >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - count):
            min_root, max_root = sorted([find_root(a), find_root(b)])
            parent[max_root] = min_root
    return {doc_id: find_root(doc_id) for doc_id in shingles}


def edit_distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, left in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, right in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (left != right))
            )
    return row[-1]


def get_sequence_lengths(placements) -> list[int]:
    """Return sorted sequence lengths, given each piece's ``(sequence_id, offset, length)``."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return sorted(sequence_lengths.values())
