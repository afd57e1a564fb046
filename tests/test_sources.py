"""Tests for file formats, stored tables and scratch space."""

from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from tests.odd_shop import NOTES
from tests.support import assert_rows_equal, timestamp_at, make_df, stopping_at_publish
from tillwork.session import configured
from tillwork.sources.formats import FORMATS, TEXT_FORMATS, read_table, write_table
from tillwork.sources.scratch import materialize, create_scratch_folder, workspace
from tillwork.sources.stored import Batch, StoredTable

SCHEMA = "id INT, day DATE"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FIRST, SECOND = Batch("job", 1), Batch("job", 2)


@pytest.fixture
def table(spark, store):
    table = StoredTable(spark, store, SCHEMA, "day")
    table.append(make_df(spark, [(1, MONDAY), (2, TUESDAY), (3, None)], SCHEMA), FIRST)
    return table


@pytest.mark.parametrize("file_format", FORMATS)
def test_round_trip_preserves_edge_case_values(spark, store, file_format):
    texts = [
        *NOTES,
        None,
        *(chr(code) for code in range(256)),
        "text",
        '\\"',
        "'",
        ",,",
    ]
    timestamps = [
        timestamp_at(150, 1),
        datetime.min,
        datetime.max,
        datetime(1582, 10, 10),
        None,
    ]
    rows = [(text, timestamps[i % 5], i % 2) for i, text in enumerate(texts)]
    rows += [(None, None, 0)] * 2
    schema = "text STRING, time TIMESTAMP_NTZ, part INT"
    write_table(make_df(spark, rows, schema), store, file_format, ["part"])
    assert_rows_equal(read_table(spark, store, file_format, schema), rows)


@pytest.mark.parametrize("file_format", TEXT_FORMATS)
def test_text_formats_require_schema(spark, store, file_format):
    with pytest.raises(ValueError, match="needs a declared schema"):
        read_table(spark, store, file_format)


@pytest.mark.parametrize("file_format", FORMATS)
def test_write_to_existing_path_raises(spark, tmp_path, file_format):
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path), file_format)


def test_batch_append_is_idempotent_across_restarts(spark, store, table):
    StoredTable(spark, store, SCHEMA, "day").append(
        make_df(spark, [(4, MONDAY)], SCHEMA), FIRST
    )
    assert table.read().count() == 3


def test_committed_batches_never_expire_and_are_tracked_per_writer(spark, table):
    df = make_df(spark, [(4, MONDAY)], SCHEMA)
    for batch in (Batch("job", 5000), FIRST, Batch("another job", 1)):
        table.append(df, batch)
    assert table.read().count() == 5 and table.writers() == {"job", "another job"}


def test_incremental_compaction_limits_file_count_and_skips_compacted_files(
    spark, store, monkeypatch
):
    monkeypatch.setattr("tillwork.sources.stored.FOLD_AT", 2)
    table = StoredTable(spark, store, "id INT, turn INT", key=["id"], sequence="turn")
    file_sets = []
    for sequence in range(6):
        table.append(make_df(spark, [(sequence % 3, sequence)], table.schema))
        table.fold()
        file_sets.append(set(table.read().inputFiles()))
    assert (
        list(map(len, file_sets)) == [1, 1, 2, 1, 2, 2] and file_sets[3] < file_sets[5]
    )
    assert_rows_equal(StoredTable.open(spark, store).read(), [(0, 3), (1, 4), (2, 5)])


def test_only_new_keys_are_appended(spark, table):
    table.append_new(
        make_df(spark, [(1, MONDAY), (3, None), (4, MONDAY)], SCHEMA), "id"
    )
    assert_rows_equal(table.read(), [(1, MONDAY), (2, TUESDAY), (3, None), (4, MONDAY)])


def test_partition_overwrite_can_empty_partition_and_preserves_snapshots(spark, table):
    snapshot_df = table.read()
    table.replace(
        make_df(spark, [(9, MONDAY)], SCHEMA), partitions={str(MONDAY), str(TUESDAY)}
    )
    assert_rows_equal(table.read(), [(9, MONDAY), (3, None)])
    assert_rows_equal(snapshot_df, [(1, MONDAY), (2, TUESDAY), (3, None)])


def test_uncommitted_write_is_invisible_and_later_retired(spark, store, table):
    df = make_df(spark, [(9, MONDAY)], SCHEMA)
    with stopping_at_publish(1):
        table.replace(df, SECOND)
    assert (
        table.read().count() == 3
        and not table.has(SECOND)
        and not table.retired_folders()
    )
    table.replace(df, SECOND)
    assert_rows_equal(table.read(), [(9, MONDAY)])
    assert len(table.retired_folders()) == 2
    assert len(list(Path(store, "data").iterdir())) == 3


def test_new_reader_loads_latest_version(spark, store, table):
    for i in range(10):
        table.append(make_df(spark, [(i, MONDAY)], SCHEMA))
        assert StoredTable(spark, store, SCHEMA, "day").read().count() == 4 + i


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    spark, store, table
):
    table.append(make_df(spark, [(4, MONDAY), (5, None)], SCHEMA))
    tuesday_files = table.read({str(TUESDAY)}).inputFiles()
    StoredTable.open(spark, store).compact()
    assert_rows_equal(
        table.read(), [(1, MONDAY), (2, TUESDAY), (3, None), (4, MONDAY), (5, None)]
    )
    assert len(table.read().inputFiles()) == 3 and table.has(FIRST)
    assert table.read({str(TUESDAY)}).inputFiles() == tuesday_files

    retired_prefixes = tuple(f"{folder}/" for folder in table.retired_folders())
    active_files = [
        path
        for path in Path(store).rglob("*.parquet")
        if not str(path).startswith(retired_prefixes)
    ]
    assert {f"file://{path}" for path in active_files} == set(table.read().inputFiles())


def test_compacts_unpartitioned_table(spark, store):
    table = StoredTable(spark, store, SCHEMA)
    for i in range(2):
        table.append(make_df(spark, [(i, MONDAY)], SCHEMA))
    table.compact()
    assert_rows_equal(table.read(), [(0, MONDAY), (1, MONDAY)])
    assert len(table.read().inputFiles()) == 1


def test_scratch_space_uses_configured_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(str(tmp_path) in name for name in files)


def test_workspace_is_deleted_on_context_exit(spark):
    with workspace(spark, "numbers") as materialize_temp:
        files = [
            Path(name.removeprefix("file://"))
            for name in materialize_temp(spark.range(3)).inputFiles()
        ]
        assert files and all(map(Path.exists, files))
    assert not any(map(Path.exists, files))


def test_scratch_space_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = None
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark, "numbers")
