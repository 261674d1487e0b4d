"""Compare the generic operators with simple, non-scalable reference implementations."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bookend.operators import graph
from bookend.operators.fingerprints import anti_join_summary, build_fingerprint_summary
from bookend.operators.lookup import BROADCAST_BYTES_CONF, lookup
from bookend.operators.positions import count_records
from bookend.operators.ranks import percentiles
from bookend.operators.sequence import (
    Ordering,
    preceding_agg,
    partition_agg,
    cumulative_agg,
    with_adjacent_rows,
    with_window_aggregates,
)
from tests.support.build import frame
from tests.support.model import group_by
from tests.support.results import assert_rows, collect_rows

STEP_ORDERING = Ordering(("key",), ("step",), "step div 4")
SEQUENCES = st.dictionaries(
    st.tuples(st.sampled_from(["a", "b", None]), st.integers(-15, 15)),
    st.none() | st.integers(-9, 9),
    min_size=10,
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def make_sequence_df(spark, values):
    return frame(
        spark, "key string, step int, value int", [(*k, v) for k, v in values.items()]
    )


@HYPOTHESIS_SETTINGS
@given(values=SEQUENCES)
def test_adjacent_rows_match_lag_and_lead(spark, values):
    df = make_sequence_df(spark, values)
    over = "OVER (PARTITION BY key ORDER BY step)"
    reference_df = df.selectExpr(
        "*", f"lag(struct(value)) {over} AS prev", f"lead(struct(step)) {over} AS next"
    )
    assert_rows(
        collect_rows(with_adjacent_rows(df, STEP_ORDERING, ["value"], ["step"])),
        collect_rows(reference_df),
    )

    conditions = {"among": "value > 0", "where": "prev.value IS NULL"}
    filtered_df = with_adjacent_rows(df, STEP_ORDERING, ["value"], **conditions)
    expected_df = reference_df.filter("value > 0 AND prev.value IS NULL").drop("next")
    assert_rows(collect_rows(filtered_df), collect_rows(expected_df))


@HYPOTHESIS_SETTINGS
@given(values=SEQUENCES)
def test_window_aggregates_match_native_window_functions(spark, values):
    df = make_sequence_df(spark, values)
    window = "PARTITION BY key ORDER BY step"
    aggs = dict(
        a=cumulative_agg("sum", "value"),
        b=preceding_agg("max", "value"),
        c=partition_agg("sum", "value"),
    )
    expected_df = df.selectExpr(
        "*",
        f"sum(value) OVER ({window})",
        f"max(value) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        "sum(value) OVER (PARTITION BY key)",
    )
    assert_rows(
        collect_rows(with_window_aggregates(df, STEP_ORDERING, **aggs)),
        collect_rows(expected_df),
    )


@pytest.fixture
def no_broadcasts(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_without_broadcast_matches_native_join(no_broadcasts, how, capsys):
    df = no_broadcasts.range(300).selectExpr(
        "id", "nullif(if(id < 100, 0, id % 7), 6) AS key"
    )
    lookup_df = no_broadcasts.range(4).selectExpr(
        "nullif(id, 3) AS key", "-id AS value"
    )
    joined_df = lookup(df, lookup_df, ["key"], how)
    assert_rows(collect_rows(joined_df), collect_rows(df.join(lookup_df, "key", how)))
    joined_df.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_count_records_deduplicates_across_bitmap_words_and_negative_offsets(spark):
    offsets = [-65, -64, -1, 0, 0, 1, 63, 63, 64, 2**40, 2**63 - 1]
    rows = [("t", partition, offset) for partition in (0, 1) for offset in offsets]
    log_df = frame(spark, "topic string, partition_no int, record_offset bigint", rows)
    assert collect_rows(count_records(log_df, ["topic"])) == [("t", len(set(rows)))]


def test_percentiles_handle_multiple_buckets_and_duplicates(spark):
    values = sorted([-100_000, -1, 0, 7, 7, 7, 40_000, 40_000, 10**9, 10**12] * 3)
    df = frame(spark, "key int, value bigint", [(1, value) for value in values])
    percentiles_df = percentiles(df, ["key"], "value", a=1, b=31, c=60, d=61, e=100)
    assert collect_rows(percentiles_df, *"abcde") == [(-100_000, 7, 7, 40_000, 10**12)]


def test_fingerprint_summary_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(60_000).selectExpr("id", "concat('pay-', id) AS name")
    summary = build_fingerprint_summary(ids_df.filter("id < 30000"), "name")
    ((min_id, num_rejected),) = collect_rows(
        anti_join_summary(ids_df, "name", summary), "min(id)", "count(*)"
    )
    assert min_id >= 30_000 and num_rejected >= 29_995


def make_mixed_graph_edges():
    """Return edges for a long path, a cycle, a cycle with a tail, a star, a self-loop and a random graph."""
    path = [(n, n + 1) for n in range(300)]
    cycles = [(base + n, base + (n + 1) % 9) for base in (400, 500) for n in range(9)]
    star = [(600, n) for n in range(601, 700)]
    random_edges = [
        tuple(random.Random(n).sample(range(700, 760), 2)) for n in range(60)
    ]
    return [
        *path,
        *cycles,
        (503, 520),
        (520, 521),
        *star,
        (650, 150),
        (1, 0),
        (7, 7),
        *random_edges,
    ]


def distances(edges, start):
    adjacency = group_by(
        [*edges, *(edge[::-1] for edge in edges)], lambda edge: edge[0]
    )
    distance_by_node, queue = {start: 0}, [start]
    for node in queue:
        for _, neighbour in adjacency[node]:
            if neighbour not in distance_by_node:
                distance_by_node[neighbour] = distance_by_node[node] + 1
                queue.append(neighbour)
    return distance_by_node


def test_connected_components_match_bfs(spark):
    edges = make_mixed_graph_edges()
    labels = collect_rows(
        graph.connected_components(frame(spark, "a int, b int", edges)),
        "node",
        "component",
    )
    components = {
        frozenset(n for n, _ in group)
        for group in group_by(labels, lambda row: row[1]).values()
    }
    assert components == {frozenset(distances(edges, node)) for node, _ in edges}


def test_nearest_sources_match_bfs(spark):
    edges = make_mixed_graph_edges()
    sources = [0, 10, 521, 705, 706, 999]
    paths = [
        (node, distance, s)
        for s in sources
        for node, distance in distances(edges, s).items()
    ]
    nearest_df = graph.nearest_sources(
        frame(spark, "a int, b int", edges), frame(spark, "node int", zip(sources))
    )
    assert_rows(
        collect_rows(nearest_df),
        map(min, group_by(paths, lambda path: path[0]).values()),
    )
