"""Tests that force the skew-handling code paths on small inputs and compare them with brute-force results."""

import re
from itertools import accumulate
from pathlib import Path
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    spark_partition_id,
    xxhash64,
)

from tests.odd_snapshot import generate_edge_case_tables
from tests.support import (
    NO_AUTO_TUNING_CONF,
    assert_same_rows,
    bag,
    deliveries,
    executed_plan,
    feature,
    make_df,
    ms,
    run_sql,
    settings,
    write_snapshot,
)
from tremorlake import scratch
from tremorlake.operators import declustering, fallback, proximity, running, seismicity
from tremorlake.operators.components import connected_components
from tremorlake.operators.keyed import (
    join_null_safe,
    top_n_per_key,
    union_all,
    anti_join_skewed,
)
from tremorlake.queries.catalog import QUERIES
from tremorlake.queries.enrich_sql import NEAREST_WEATHER_FALLBACK
from tremorlake.queries.events_sql import AFTERSHOCK_COUNTS, DECLUSTERED_EVENTS
from tremorlake.schemas import DOUBLE, LONG, MEASURES, TEXT, record
from tremorlake.sources.files import FileSystemClient
from tremorlake.sources.snapshot import Snapshot

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_running_aggregates_span_blocks_of_skewed_key(spark):
    rng = Random(1)
    rows = [
        {
            "key": rng.choice("aaab" + "cd"[: n % 3]),
            "place": n,
            "value": rng.randrange(-9, 9),
        }
        for n in range(900)
    ]
    blocks_df = running.assign_balanced_blocks(
        make_df(spark, rows, record(key=TEXT, place=LONG, value=LONG)),
        ["key"],
        ["place"],
    )
    assert (
        max(row["count"] for row in blocks_df.groupBy("block").count().collect()) < 200
    )
    value_col = col("value")
    aggregates_df = running.with_running_aggregates(
        blocks_df,
        ["key"],
        ["place"],
        before=running.running_sum(value_col),
        after=running.running_max(value_col, True),
    )
    expected = []
    for key in "abcd":
        positions, values = zip(
            *[(row["place"], row["value"]) for row in rows if row["key"] == key],
            strict=True,
        )
        following_max = [
            max(values[index + 1 :], default=None) for index in range(len(values))
        ]
        expected += zip(
            [key] * len(values),
            positions,
            accumulate(values, initial=0),
            following_max,
            strict=False,
        )
    assert bag(aggregates_df, "key", "place", "before", "after") == expected


def test_exact_quantiles_match_numpy(spark):
    rng = Random(2)
    groups = {
        "spread": [rng.gauss(0, 1) * 10 ** rng.randrange(-9, 9) for _ in range(500)],
        "ties": [rng.choice([-1.0, 0.0, 0.0, 2.5]) for _ in range(100)],
        "one": [4.0],
    }
    rows = [
        {"key": key, "value": value}
        for key, values in groups.items()
        for value in [*values, None]
    ]
    probabilities = {
        "least": 0.0,
        "low": 0.13,
        "median": 0.5,
        "high": 0.95,
        "greatest": 1.0,
    }
    for key, *actual in running.exact_quantiles(
        make_df(spark, rows, record(key=TEXT, value=DOUBLE)),
        ["key"],
        "value",
        probabilities,
    ).collect():
        assert actual == pytest.approx(
            np.quantile(groups[key], list(probabilities.values()))
        )


@pytest.mark.parametrize("name", [int, str])
def test_connected_components_handles_chains_and_hubs_across_partitions(spark, name):
    rng = Random(3)
    nodes = list(map(name, rng.sample(range(10**6), 3300)))
    chain = nodes[:2000]
    hub = nodes[2000:3000]
    pairs = nodes[3000:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(node, hub[0]) for node in hub],
        *zip(pairs[::2], pairs[1::2], strict=True),
    ]
    node_type = LONG if name is int else TEXT
    edges_df = make_df(
        spark,
        [{"source": a, "target": b} for a, b in edges * 2],
        record(source=node_type, target=node_type),
    )
    with settings(
        spark, NO_COALESCE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        components = (
            connected_components(edges_df, edges_per_merge=100)
            .groupBy("component")
            .agg(collect_list("node"))
            .collect()
        )
    expected = [chain, hub, *zip(pairs[::2], pairs[1::2], strict=True)]
    assert sorted(sorted(members) for _, members in components) == sorted(
        map(sorted, expected)
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a skewed snapshot: edge-case rows, a swarm on the antimeridian, another about 50 km away, and many copies of one event."""
    rng = Random(4)
    start_ms = ms("2024-01-10")
    tables = generate_edge_case_tables(2)

    def random_position() -> tuple[float, float]:
        longitude = rng.choice([180.0, 180.0, 179.55]) + rng.choice(
            [0, rng.uniform(-0.01, 0.01)]
        )
        return (longitude + 180) % 360 - 180, rng.choice(
            [0.0, rng.uniform(-0.01, 0.01)]
        )

    def random_time_ms() -> int:
        return start_ms + rng.choice(
            [rng.randrange(10 * 86_400_000), rng.randrange(30) * 3_600_000]
        )

    swarm = [
        feature(
            f"s{n}", random_time_ms(), random_position(), round(rng.uniform(3, 6), 1)
        )
        for n in range(700)
    ]
    swarm += [{**swarm[0], "id": f"copy{n}"} for n in range(100)]
    tables["raw_quakes"] += [
        {**row, "delivery_id": 100_000 + row["delivery_id"]}
        for row in deliveries(swarm)
    ]
    for index in range(700):
        coordinates = dict(
            zip(("longitude", "latitude"), random_position(), strict=True)
        )
        quake_time = np.datetime64(random_time_ms() // 1000, "s")
        tables["weather_records"].append(
            {
                "enrichment_key": f"k{index}",
                "quake_time": str(quake_time),
                **coordinates,
                **dict.fromkeys(MEASURES, 1.0),
            }
        )
    return write_snapshot(tmp_path_factory.mktemp("crowded"), tables)


@pytest.mark.parametrize(
    ("search", "statement"),
    [
        (
            lambda snapshot: seismicity.aftershock_counts(snapshot.events()),
            AFTERSHOCK_COUNTS,
        ),
        (
            lambda snapshot: fallback.nearest_weather_fallback(
                snapshot.events(), snapshot.table("weather_records")
            ),
            NEAREST_WEATHER_FALLBACK,
        ),
    ],
    ids=["aftershocks", "nearest"],
)
def test_salted_spatial_join_does_not_drop_or_duplicate_pairs(
    spark, crowded_dir, monkeypatch, search, statement
):
    monkeypatch.setattr(proximity, "_PAIRS_PER_TASK", 500)
    assert_same_rows(
        search(Snapshot(spark, crowded_dir)), run_sql(statement, crowded_dir)
    )


def test_bounding_box_aftershock_counts_match_pairwise_counts(spark, crowded_dir):
    counts_df = seismicity.aftershock_counts(
        Snapshot(spark, crowded_dir).events(), leaf_size=3
    )
    assert_same_rows(counts_df, run_sql(AFTERSHOCK_COUNTS, crowded_dir))


def test_bounding_box_pruning_keeps_nearest_record(spark, crowded_dir):
    snapshot = Snapshot(spark, crowded_dir)
    nearest_df = fallback.nearest_weather_fallback(
        snapshot.events(), snapshot.table("weather_records"), leaf_size=2
    )
    assert_same_rows(nearest_df, run_sql(NEAREST_WEATHER_FALLBACK, crowded_dir))


def test_join_to_aggregate_splits_skewed_partition(spark):
    hot_key_df = spark.range(60_000, numPartitions=6).select(
        lit(None).cast("long").alias("key"), xxhash64("id").alias("value")
    )
    df = union_all(
        [
            hot_key_df,
            spark.range(4000).select(col("id").alias("key"), col("id").alias("value")),
        ]
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        joined_df = join_null_safe(df, df.groupBy("key").count(), ["key"], "left")
        assert "skew=true" in executed_plan(
            joined_df.groupBy("key").agg(F.max("value"), F.max("count"))
        )


def test_skewed_anti_join_does_not_shuffle_hot_key_duplicates(spark):
    key_col = expr("CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN -1 ELSE id END").alias(
        "key"
    )
    left_df = spark.range(1800, numPartitions=12).select(key_col)
    right_df = make_df(spark, [{"key": -1}, {"key": 2}, {"key": 2}], record(key=LONG))
    with settings(spark, NO_AUTO_TUNING_CONF):
        unmatched_df = anti_join_skewed(left_df, right_df, ["key"], crowded_from=100)
        assert bag(unmatched_df) == [(None,)] * 600 + [
            (key,) for key in range(5, 1800, 3)
        ]
        assert (
            max(
                size
                for _, size in unmatched_df.groupBy(spark_partition_id())
                .count()
                .collect()
            )
            < 100
        )


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", col("id") > 10)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit .*Partial",
        executed_plan(top_n_per_key(df, ["key"], ["id"], 3)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "enrichment_run_outcomes",
        "weather_before_quake",
        "weather_coverage_by_day",
        "join_fanout_by_cell_day",
        "late_arrival_profile",
        "weather_magnitude_correlation",
        "approx_busiest_locations",
        "nearest_weather_fallback",
        "aftershock_counts",
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, odd_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", executed_plan(QUERIES[name](spark, odd_dir))
    )


def test_scan_prunes_unused_nested_fields(spark, odd_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = executed_plan(QUERIES["magnitude_frequency_by_network"](spark, odd_dir))
    assert (
        "ReadSchema: struct<delivery_id:bigint,id:string,properties:struct<mag:double,net:string>>"
        in plan
    )


def test_materialize_uses_checkpoint_dir_and_cleanup_is_scoped_to_job(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    retained_df = scratch.materialize(spark.range(3))
    with scratch.temporary_results(spark):
        temp_file = scratch.materialize(spark.range(3)).inputFiles()[0]
    assert checkpoint_dir in temp_file and not FileSystemClient(
        spark, checkpoint_dir
    ).exists(temp_file)
    assert checkpoint_dir in retained_df.inputFiles()[0] and retained_df.count() == 3


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    class FakeClusterSession:
        master = "yarn"
        conf = {}

        def getCheckpointDir(self):
            return None

        @property
        def sparkContext(self):
            return self

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(FakeClusterSession())


@pytest.mark.parametrize("events_per_box", [3, 64])
def test_declustering_dense_swarm_matches_brute_force(spark, tmp_path, events_per_box):
    rng, start_ms = Random(5), ms("2020-01-01")
    magnitudes = [-3.0, 1.0, 1.0, 2.0, 2.5, 3.0, 3.0, 4.0]

    def make_event(index: int) -> dict:
        position = ((179.9 + rng.gauss(0, 0.4) + 180) % 360 - 180, rng.gauss(10, 0.3))
        magnitude = (
            rng.choice(magnitudes) if index % 60 else rng.choice([6.4, 6.49, 6.5, 6.6])
        )
        return feature(
            f"e{index}",
            start_ms + rng.randrange(600) * 4 * 86_400_000,
            position,
            magnitude,
        )

    tables = {
        **generate_edge_case_tables(),
        "raw_quakes": deliveries([make_event(index) for index in range(500)]),
    }
    snapshot_dir = write_snapshot(tmp_path, tables)
    expected = run_sql(DECLUSTERED_EVENTS, snapshot_dir)
    assert 50 < sum(expected["is_mainshock"].to_pylist()) < 450
    assert_same_rows(
        declustering.decluster(Snapshot(spark, snapshot_dir).events(), events_per_box),
        expected,
    )


def test_declustering_dense_region_materializes_few_rows_per_event(spark, tmp_path):
    rng = Random(6)
    start_ms = ms("2024-01-01")
    num_events = 8_000

    def make_event(index: int) -> dict:
        position = (rng.gauss(20, 0.2), rng.gauss(40, 0.2))
        magnitude = round(min(rng.expovariate(1), 7), 1)
        return feature(
            f"e{index}", start_ms + rng.randrange(45 * 86_400_000), position, magnitude
        )

    events = [make_event(index) for index in range(num_events - 500)]
    strongest = max(events, key=lambda event: event["properties"]["mag"])
    events += [{**strongest, "id": f"copy{index}"} for index in range(500)]
    snapshot_dir = write_snapshot(
        tmp_path, {**generate_edge_case_tables(), "raw_quakes": deliveries(events)}
    )
    scratch_root = Path(scratch.get_scratch_root(spark))
    existing_dirs = set(scratch_root.glob("*"))
    declustered_df = declustering.decluster(Snapshot(spark, snapshot_dir).events())
    assert_same_rows(declustered_df, run_sql(DECLUSTERED_EVENTS, snapshot_dir))
    files = [
        file
        for new_dir in set(scratch_root.glob("*")) - existing_dirs
        for file in new_dir.glob("*.parquet")
    ]
    assert (
        num_events
        < sum(pq.read_metadata(file).num_rows for file in files)
        < 12 * num_events
    )
