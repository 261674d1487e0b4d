import pytest

from bookend.sources import scratch
from bookend.sources.folders import Folder
from bookend.sources.kafka import from_kafka_layout, to_kafka_layout
from bookend.sources.logs import LOG_SCHEMA
from bookend.sources.outputs import Outputs
from bookend.sources.tables import AppendTable, KeyedTable, TableSet, VersionedTable
from bookend.streaming.batches import Batch, SeenPositions
from tests.support.build import frame
from tests.support.results import assert_rows, collect_rows

SCHEMA = "id string, value int"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "table")


@pytest.fixture
def rows(spark):
    return lambda **values: frame(spark, SCHEMA, values.items())


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises an error partway through a write."""
    value_expr = "int(if(id = 5, raise_error('interrupted'), id)) AS value"
    return spark.range(6, numPartitions=2).selectExpr("string(id) AS id", value_expr)


def test_write_ignores_duplicate_batch_id(folder, rows):
    table = AppendTable(folder)
    table.write(rows(a=1), 0)
    table.write(rows(b=2), 0)
    assert collect_rows(table.read()) == [("a", 1)]


def test_overlapping_loads_append_only_new_keys(folder, rows):
    for load_df in (rows(a=1), rows(a=1, b=2), rows(b=2)):
        AppendTable(folder).add_missing(load_df, ["id"])
    assert_rows(collect_rows(AppendTable(folder).read()), [("a", 1), ("b", 2)])
    assert AppendTable(folder).batches() == [0, 1]


def test_failed_write_leaves_no_partial_output(folder, rows, failing):
    table = VersionedTable(folder)
    table.replace(rows(a=1))
    with pytest.raises(Exception, match="interrupted"):
        table.replace(failing)
    assert folder.names() == ["batch=0"]
    assert collect_rows(table.read()) == [("a", 1)]


def test_table_set_append_is_atomic(folder, rows, failing):
    tables = TableSet(folder)
    tables.append({"left": rows(a=1), "right": rows(b=1)})
    with pytest.raises(Exception, match="interrupted"):
        tables.append({"left": rows(a=2), "right": failing})
    assert collect_rows(tables.newest("left")) == [("a", 1)]


def test_keyed_table_applies_merges_across_compactions(folder, rows, failing):
    table = KeyedTable(folder, SCHEMA, ["id"], fold_every=2)
    table.start_from(rows(a=0, b=0, c=0))
    table.merge(0, upserts=rows(a=1, d=1), deletes=rows(a=0, b=0, z=0))
    table.merge(1, upserts=rows(b=2, d=None))
    with pytest.raises(Exception, match="interrupted"):
        table.merge(2, upserts=failing)
    table.merge(2, upserts=rows(), deletes=rows(c=0))
    table.merge(0, upserts=rows(a=9))
    table.start_from(rows(q=9))

    assert_rows(collect_rows(table.read()), [("a", 1), ("b", 2), ("d", None)])
    assert_rows(collect_rows(table.read(before=1)), [("a", 1), ("c", 0), ("d", 1)])
    assert collect_rows(table.read(keys=rows(b=0, c=0))) == [("b", 2)]


def test_stream_expires_only_its_own_versions(folder, rows):
    VersionedTable(folder).advance(rows(a=0), 0)
    table = VersionedTable(folder)
    for batch_id in range(4):
        table.advance(rows(a=batch_id), batch_id)
    assert table.batches() == [0, 2, 3]


def test_compaction_expires_old_changes_but_retains_those_needed_for_retry(
    folder, rows
):
    table = KeyedTable(folder, SCHEMA, ["id"], fold_every=2)
    for batch_id, key in enumerate("abcd"):
        table.merge(batch_id, rows(**{key: batch_id}))
    assert sorted((folder / "changes").names()) == ["batch=2", "batch=3"]
    assert_rows(collect_rows(table.read(before=3)), [("a", 0), ("b", 1), ("c", 2)])


def test_seen_positions_deduplicates_offsets_across_compactions(spark, folder):
    seen_positions = SeenPositions(folder)
    emitted_offsets = []
    seen_positions.fold_every = 2
    schema = "topic string, partition_no int, record_offset bigint"
    for batch_id, offsets in enumerate([(0, 0, 63), (1, 63, 64), (0, 1, 2, 64)]):
        batch_df = frame(spark, schema, [("t", 0, offset) for offset in offsets])
        with Batch(batch_id, Outputs(spark, folder)) as batch:
            new_records = collect_rows(seen_positions.first_deliveries(batch_df, batch))
        emitted_offsets.append(sorted(record.record_offset for record in new_records))
    assert emitted_offsets == [[0, 63], [1, 64], [2]]


def test_scratch_tables_are_written_to_session_checkpoint_dir(spark, rows):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = scratch.keep_as_table(rows(a=1)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_kafka_rows_convert_to_log_records_and_back(spark):
    kafka_df = spark.sql(
        """SELECT X'01' AS key, X'02' AS value, 't' AS topic, 3 AS `partition`, 44L AS `offset`,
                  timestamp_millis(5) AS `timestamp`, 0 AS timestampType, headers
           FROM VALUES (array(named_struct('key', 'trace', 'value', X'03'))), (NULL)
               AS given(headers)"""
    )
    log_df = from_kafka_layout(kafka_df)
    assert log_df.dtypes == spark.createDataFrame([], LOG_SCHEMA).dtypes
    trace = {"key": "trace", "value": b"\3"}
    source = {"key": "source-position", "value": b"3:44"}
    expected = [("t", b"\1", b"\2", [trace, source]), ("t", b"\1", b"\2", [source])]
    assert_rows(collect_rows(to_kafka_layout(log_df)), expected)


def test_small_batches_avoid_full_table_scan_and_rewrite(spark, folder, rows):
    table = KeyedTable(folder, SCHEMA, ["id"], fold_every=2, part_rows=100)
    table.start_from(
        spark.range(2000).selectExpr("concat('k', id) AS id", "0 AS value")
    )
    for batch_id in range(4):
        table.merge(
            batch_id,
            upserts=rows(k1=batch_id, new=1),
            deletes=rows(k2=0).limit(int(batch_id == 0)),
        )
    keys_df = rows(k1=0, k2=0, k3=0)
    assert_rows(collect_rows(table.read(keys=keys_df)), [("k1", 3), ("k3", 0)])
    assert_rows(
        collect_rows(table.read(before=3, keys=keys_df)), [("k1", 2), ("k3", 0)]
    )
    assert (
        len(table.read(keys=keys_df).inputFiles())
        <= 4
        < 20
        <= len(table.read().inputFiles())
    )
    assert (table.read().count(), (folder / "base").names()) == (2000, ["batch=-1"])


def test_iteration_checkpointer_deletes_previous_checkpoint(spark, rows):
    checkpointer = scratch.IterationCheckpointer()
    first_df = checkpointer(rows(a=1))
    files = first_df.inputFiles()
    assert collect_rows(checkpointer(first_df)) == [("a", 1)]
    assert not any(Folder(spark, file).exists() for file in files)
