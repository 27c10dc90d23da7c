"""Tests for idempotent batch commits to a catalog-managed gold table, with crashes injected at each step."""

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from tests.support import (
    SimulatedCrash,
    bag,
    read_data_files,
    failing,
    make_df,
    layer_row,
)
from tremorlake.plans.publish import publish_all
from tremorlake.schemas import GOLD_SCHEMA, PROCESSED_SCHEMA
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.tables import CatalogTable, CommitLabel, Table

IDS = [(str(day),) for day in range(10, 20)]


@pytest.fixture
def gold(spark, lake) -> CatalogTable:
    table = CatalogTable(
        lake.gold.name, database_location=f"{lake.derived}/it's 100% mine"
    )
    table.register(spark, make_df(spark, [layer_row("old")], GOLD_SCHEMA))
    return table


@pytest.fixture
def batch(spark):
    return make_df(
        spark,
        [layer_row(day, f"2024-01-{day} 10:00") for (day,) in IDS],
        PROCESSED_SCHEMA,
    )


@pytest.mark.parametrize(
    ("owner", "step", "call", "matching"),
    [
        (FileSystemClient, "move", 4, "quake_date="),
        (Table, "_list_new_dates", 1, ""),
        (FileSystemClient, "write_note", 1, "batch-b"),
    ],
)
def test_partial_commit_is_not_recorded_and_retry_writes_rows_exactly_once(
    spark, lake, gold, batch, owner, step, call, matching
):
    files_before = read_data_files(lake.derived)
    with failing(owner, step, SimulatedCrash(), call, matching), pytest.raises(
        SimulatedCrash
    ):
        publish_all(batch, gold, "b")
    assert not gold.as_files(spark).folder.appends(spark).batch_ids()

    reopened_table = CatalogTable(gold.name)
    publish_all(batch, reopened_table, "b")
    assert bag(reopened_table.read(spark), "id") == [
        *IDS,
        ("old",),
    ] and reopened_table.published_batches(spark) == {"b"}
    assert files_before.items() <= read_data_files(lake.derived).items()


def test_partial_commit_with_missing_staged_files_raises(spark, lake, gold, batch):
    with failing(
        FileSystemClient, "move", SimulatedCrash(), matching="quake_date=2024-01-15"
    ), pytest.raises(SimulatedCrash):
        publish_all(batch, gold, "b")
    next(Path(lake.derived).glob("*/*/_journal/appends/*/rows/*/*.parquet")).unlink()
    for batch_id in ("b", "c"):
        with pytest.raises(FileNotFoundError, match="is lost"):
            publish_all(batch, gold, batch_id)


def test_audit_receives_staged_rows_and_can_block_publish(spark, gold, batch):
    def reject_batch(staged_df):
        raise ValueError(f"{staged_df.count()} rows")

    with pytest.raises(ValueError, match="10 rows"):
        publish_all(batch, gold, "b", audit=reject_batch)
    assert bag(gold.read(spark), "id") == [("old",)] and not gold.published_batches(
        spark
    )
    assert [publish_all(df, gold, "b") for df in (batch.limit(0), batch)] == [
        True,
        False,
    ]


def test_recreated_table_has_no_batch_history(spark, gold, batch):
    publish_all(batch, gold, "b")
    spark.sql(f"DROP TABLE {gold.name}")
    assert publish_all(batch, gold, "b") and bag(gold.read(spark), "id") == IDS


def test_transactional_format_commits_batch_id_with_rows(spark, batch, tmp_path):
    format_name = f"made_up_{uuid.uuid4().hex}"
    table_schema = GOLD_SCHEMA
    commits_dir = tmp_path / "commits"
    commits_dir.mkdir()
    (commits_dir / "first.json").write_text('{"label": "first", "ids": []}')

    class FakeTransactionalFormat(DataSource, DataSourceReader, DataSourceWriter):
        """Fake data source that writes each commit as one JSON file containing its label and row IDs."""

        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return table_schema

        def writer(self, schema, overwrite):
            return self

        def read(self, partition):
            return iter([])

        def write(self, iterator):
            message = WriterCommitMessage()
            message.ids = [row.id for row in iterator]
            return message

        def commit(self, messages):
            commit = {
                "label": self.options.get("label"),
                "ids": [row_id for message in messages for row_id in message.ids],
            }
            (commits_dir / f"{uuid.uuid4().hex}.json").write_text(json.dumps(commit))

    spark.dataSource.register(FakeTransactionalFormat)
    spark.sql(f"CREATE TABLE default.{format_name} USING {format_name}")
    with pytest.raises(ValueError, match="labels a commit"):
        publish_all(batch, CatalogTable(f"default.{format_name}"), "b")
    gold = CatalogTable(
        f"default.{format_name}",
        label=CommitLabel("label", f"SELECT * FROM json.`{commits_dir}`", "label"),
    )
    assert [publish_all(batch, gold, "b") for _ in range(2)] == [True, False]
    assert gold.published_batches(spark) == {"first", "b"}
    assert bag(spark.read.json(str(commits_dir)).selectExpr("explode(ids)")) == IDS
