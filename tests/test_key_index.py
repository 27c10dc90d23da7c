"""Tests for the weather store's key index."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import concat, lit, spark_partition_id

from tests.support import (
    NO_AUTO_TUNING_CONF,
    SimulatedCrash,
    bag,
    events,
    failing,
    feature,
    make_df,
    settings,
    spark_work,
    weather_record,
)
from tremorlake.operators.enrich import filter_enrichable, skip_enriched
from tremorlake.plans.compaction import compact_weather_files
from tremorlake.schemas import WEATHER_RECORD_SCHEMA
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.key_index import KeyIndex, KeySpan
from tremorlake.sources.weather_store import read_done_keys, write_weather

KEYS = [
    "a_2024-01-15T10-00-00",
    "b_2024-01-16T10-00-00",
    "c_2024-01-16T11-00-00",
    "odd key",
]


def records(spark, *keys):
    return make_df(spark, [weather_record(key) for key in keys], WEATHER_RECORD_SCHEMA)


def done(spark, lake, *keys):
    return read_done_keys(spark, lake.weather, KeySpan.of(records(spark, *keys)))


@pytest.fixture
def indexed(spark, lake):
    write_weather(records(spark, *KEYS[:2]), lake.weather)
    read_done_keys(spark, lake.weather)
    return lake


def test_batch_does_not_list_or_parse_weather_store(spark, indexed, monkeypatch):
    listed_paths = []
    original_listing = FileSystemClient._listing
    monkeypatch.setattr(
        FileSystemClient,
        "_listing",
        lambda self, path: listed_paths.append(str(path))
        or original_listing(self, path),
    )
    with failing(DataFrameReader, "json", SimulatedCrash()):
        write_weather(records(spark, *KEYS[2:]), indexed.weather)
        done_keys_df = done(spark, indexed, *KEYS[2:], "new_2024-01-17T00-00-00", None)
    assert (
        bag(done_keys_df) == [(key,) for key in KEYS[2:]]
        and indexed.weather.path not in listed_paths
    )
    assert not any("2024-01-15" in path for path in done_keys_df.inputFiles())


def test_small_lookup_reads_only_matching_buckets_of_large_partition(spark, lake):
    keys = spark.range(400_000).select(
        concat("id", lit("_2024-01-15T10-00-00")).alias("enrichment_key")
    )
    Path(lake.weather.path).mkdir(parents=True)
    KeyIndex(spark, lake.weather.path).rebuild(keys)
    with spark_work(spark) as metrics:
        assert ("7_2024-01-15T10-00-00",) in bag(
            done(spark, lake, "7_2024-01-15T10-00-00")
        )
    assert metrics.rows_read < 100_000


def test_compaction_writes_one_file_per_day_and_preserves_keys(spark, indexed):
    write_weather(records(spark, *KEYS[2:]), indexed.weather)
    compact_weather_files(spark, indexed.weather)
    index = KeyIndex(spark, indexed.weather.path)
    assert (
        index.is_current()
        and len(index.read().inputFiles()) == 3
        and bag(index.read()) == [(key,) for key in KEYS]
    )


def test_detects_externally_added_and_removed_files(spark, indexed):
    Path(indexed.weather.path, f"{KEYS[2]}.json").write_text('{"latitude": 1.0}')
    next(Path(indexed.weather.path).glob("day-2024-01-15*")).unlink()
    write_weather(records(spark, KEYS[3]), indexed.weather)
    assert bag(done(spark, indexed, *KEYS)) == [(key,) for key in KEYS[1:]]


@pytest.mark.parametrize("batch_id", [None, "named"])
def test_keys_and_records_commit_atomically_without_directory_mtime(
    spark, lake, monkeypatch, batch_id
):
    monkeypatch.setattr(FileSystemClient, "changed_at", lambda self, folder: None)
    write_weather(records(spark, KEYS[0]), lake.weather)
    read_done_keys(spark, lake.weather)
    with failing(
        FileSystemClient, "move", SimulatedCrash(), matching="/keys/"
    ), pytest.raises(SimulatedCrash):
        write_weather(records(spark, KEYS[1]), lake.weather, batch_id)
    lake.weather.recover(spark)
    expected = [(key,) for key in KEYS[: 2 if batch_id else 1]]
    assert (
        bag(read_done_keys(spark, lake.weather))
        == bag(lake.weather.read(spark), "enrichment_key")
        == expected
    )


def test_skewed_key_is_spread_across_partitions(spark):
    enrichable_df = filter_enrichable(
        events(spark, [feature(str(n) if n % 3 else "hot") for n in range(900)])
    )
    with settings(spark, NO_AUTO_TUNING_CONF):
        pending_df = skip_enriched(
            enrichable_df, records(spark, "1_2024-01-15T10-59-59")
        )
        partition_sizes = [
            row[1] for row in pending_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 899 and max(partition_sizes) < 200
