"""Tests for FileTable appends and rewrites, including rollback and crash recovery."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from tests.support import (
    SimulatedCrash,
    bag,
    read_data_files,
    failing,
    make_df,
    settings,
)
from tremorlake.schemas import DATE, LONG, record
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.folder import FileTable

SCHEMA = record(value=LONG, day=DATE)
FIRST, SECOND, THIRD = (date(2024, 1, day) for day in (1, 2, 3))
INITIAL_ROWS = [(0, None), (1, FIRST), (2, SECOND)]


def rows(spark, values):
    return make_df(
        spark, [dict(zip(SCHEMA.names, row, strict=True)) for row in values], SCHEMA
    )


@pytest.fixture
def folder(spark, tmp_path) -> FileTable:
    table = FileTable(str(tmp_path / "it's a table"), SCHEMA, "day")
    table.overwrite(rows(spark, INITIAL_ROWS))
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = FileTable(str(tmp_path / "absent"), SCHEMA, "day")
    assert missing_table.read(spark).schema == SCHEMA
    assert (
        missing_table.read(spark).isEmpty()
        and missing_table.read(spark, [FIRST]).isEmpty()
    )


def test_read_lists_only_requested_partitions(spark, folder):
    pruned_df = folder.read(spark, [None, SECOND, THIRD])
    assert bag(pruned_df) == [(0, None), (2, SECOND)]
    assert len(pruned_df.inputFiles()) == 2


def test_overwrite_removes_stale_partitions_even_in_dynamic_mode(spark, folder):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        folder.overwrite(rows(spark, [(3, THIRD)]))
    assert folder.dates(spark) == {THIRD}


def test_append_preserves_existing_files_and_is_idempotent_per_batch_id(spark, folder):
    files_before = read_data_files(folder.path)
    for batch_id in ("run/1", "run/1", None, None):
        folder.append(rows(spark, [(7, FIRST)]), batch_id)
    assert bag(folder.read(spark)) == [*INITIAL_ROWS, *[(7, FIRST)] * 3]
    assert files_before.items() <= read_data_files(folder.path).items()


def test_failed_job_appends_nothing_and_can_be_retried(spark, folder):
    files_before = read_data_files(folder.path)
    batch_df = rows(spark, [(7, FIRST), (8, THIRD)])
    value_col = col("value")
    with pytest.raises(Exception, match="bad row"):
        folder.append(
            batch_df.withColumn(
                "value",
                when(value_col == 8, raise_error("bad row")).otherwise(value_col),
            ),
            "run",
        )
    assert read_data_files(folder.path) == files_before
    folder.append(batch_df, "run")
    assert bag(folder.read(spark)) == [*INITIAL_ROWS, (7, FIRST), (8, THIRD)]


@pytest.mark.parametrize("batch_id", [None, "run"])
def test_failed_move_rolls_back_append_and_recovery_does_not_replay_it(
    spark, folder, batch_id
):
    files_before = read_data_files(folder.path)
    batch_df = rows(spark, [(7, FIRST), (8, THIRD)])
    with failing(
        FileSystemClient, "move", OSError("disk"), call=2, matching="day="
    ), pytest.raises(OSError):
        folder.append(batch_df, batch_id)
    folder.recover(spark)
    assert read_data_files(folder.path) == files_before
    assert folder.append(batch_df, batch_id)


@pytest.mark.parametrize(
    ("method", "call"),
    [
        ("write_note", 1),
        ("move", 2),
        ("move", 3),
        ("write_note", 2),
        ("remove", 1),
        ("remove", 2),
    ],
)
def test_interrupted_append_completes_on_retry(spark, folder, method, call):
    batch_df = rows(spark, [(7, FIRST), (8, THIRD)])
    with failing(FileSystemClient, method, SimulatedCrash(), call), pytest.raises(
        SimulatedCrash
    ):
        folder.append(batch_df, "run")
    folder.append(batch_df, "run")
    assert bag(folder.read(spark)) == [*INITIAL_ROWS, (7, FIRST), (8, THIRD)]


@pytest.mark.parametrize(("method", "call"), [("move", 2), ("move", 3), ("remove", 1)])
def test_interrupted_append_without_batch_id_rolls_back_so_retry_adds_no_duplicates(
    spark, folder, method, call
):
    batch_df = rows(spark, [(7, FIRST), (8, THIRD)])
    with failing(FileSystemClient, method, SimulatedCrash(), call), pytest.raises(
        SimulatedCrash
    ):
        folder.append(batch_df)
    folder.append(batch_df)
    assert bag(folder.read(spark)) == [*INITIAL_ROWS, (7, FIRST), (8, THIRD)]


@pytest.mark.parametrize("date_column", ["day", None])
@pytest.mark.parametrize("write", [FileTable.overwrite, FileTable.rewrite])
def test_refuses_to_replace_directory_with_unrelated_files(
    spark, tmp_path, write, date_column
):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(FileTable(str(tmp_path), SCHEMA, date_column), rows(spark, INITIAL_ROWS))
    assert read_data_files(str(tmp_path)) == {"notes.txt": b"keep"}


def rewrite(spark, table) -> None:
    """Update the FIRST partition, clear the null partition and add the THIRD partition."""
    updated_df = table.read(spark, [FIRST]).withColumn("value", col("value") + 10)
    table.rewrite(updated_df.union(rows(spark, [(3, THIRD)])), [None, FIRST, THIRD])


OVERWRITE_ROWS = [(2, SECOND), (3, THIRD), (11, FIRST)]


def test_rewrite_modifies_only_target_partitions(spark, folder):
    untouched_files = read_data_files(f"{folder.path}/day={SECOND}")
    rewrite(spark, folder)
    assert bag(folder.read(spark)) == OVERWRITE_ROWS
    assert read_data_files(f"{folder.path}/day={SECOND}") == untouched_files
    assert not read_data_files(f"{folder.path}.journal")


def test_rewrite_writes_once_and_backs_up_replaced_files(spark, folder):
    files_before = read_data_files(folder.path)
    with failing(DataFrameWriter, "save", SimulatedCrash(), call=2):
        rewrite(spark, folder)
    backup_files = {
        name.partition("/")[2]: content
        for name, content in read_data_files(f"{folder.path}.replaced").items()
    }
    assert len(backup_files) == 2 and backup_files == {
        name: files_before[name]
        for name in files_before.keys() - read_data_files(folder.path).keys()
    }


@pytest.mark.parametrize(
    ("method", "call"),
    [("move", 2), ("move", 3), ("move", 4), ("move", 5), ("remove", 1)],
)
def test_interrupted_rewrite_recovers_even_after_old_rows_are_removed(
    spark, folder, method, call
):
    with failing(FileSystemClient, method, SimulatedCrash(), call), pytest.raises(
        SimulatedCrash
    ):
        rewrite(spark, folder)
    with pytest.raises(RuntimeError, match="unfinished rewrite"):
        folder.require_settled(spark)
    folder.recover(spark)
    assert bag(folder.read(spark)) == OVERWRITE_ROWS
    folder.append(rows(spark, [(12, FIRST)]))
    assert bag(folder.read(spark)) == [*OVERWRITE_ROWS, (12, FIRST)]


def test_unpartitioned_table_can_be_rewritten_in_place(spark, folder):
    unpartitioned_table = replace(
        folder, path=f"{folder.path} flat", date_column=None, format="json"
    )
    unpartitioned_table.append(rows(spark, INITIAL_ROWS))
    unpartitioned_table.rewrite(unpartitioned_table.read(spark).filter("value > 0"))
    assert bag(unpartitioned_table.read(spark)) == INITIAL_ROWS[1:]


def test_compaction_merges_only_small_files_in_fragmented_partitions_and_is_crash_safe(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("tremorlake.sources.folder.FILES_PER_MERGE", 2)
    large_df = spark.range(50_000).select(
        xxhash64("id").alias("value"), lit(FIRST).alias("day")
    )
    folder.append(large_df)
    folder.append(rows(spark, [(0, None), (1, FIRST)]))
    expected = bag(folder.read(spark))
    files_before = read_data_files(folder.path)
    with failing(
        FileSystemClient, "move", SimulatedCrash(), matching="/rows/"
    ), pytest.raises(SimulatedCrash):
        folder.merge_small_files(spark, [None])

    assert folder.merge_small_files(spark, [None, FIRST, SECOND, THIRD]) == 2
    assert folder.merge_small_files(spark, [None, FIRST, SECOND, THIRD]) == 0
    files_after = read_data_files(folder.path)
    assert bag(folder.read(spark)) == expected and len(files_after) == 4
    untouched_files = {
        name
        for name, content in files_before.items()
        if len(content) > 300_000 or str(SECOND) in name
    }
    assert (
        files_before.keys() & files_after.keys() == untouched_files
        and len(untouched_files) == 2
    )
