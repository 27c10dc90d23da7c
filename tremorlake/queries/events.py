"""Queries for event version history and seismic clustering."""

from pyspark.sql import DataFrame, SparkSession

from tremorlake.operators import declustering, history, seismicity
from tremorlake.plans.reports import write_current_versions
from tremorlake.queries.replay import get_or_create_lake
from tremorlake.sources.snapshot import Snapshot


def latest_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each event to a table and return its rows."""
    return write_current_versions(
        Snapshot(spark, data_dir).events(),
        f"{get_or_create_lake(spark).derived}/current_events",
    )


def event_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time revision history of each event."""
    return history.revision_history(Snapshot(spark, data_dir).events())


def redelivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each day's deliveries into new, duplicate and stale data."""
    return history.redelivery_profile(Snapshot(spark, data_dir).events())


def revision_drift_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each network's initial reports change in later revisions."""
    return history.revision_drift(Snapshot(spark, data_dir).events())


def event_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each event's aliases to a canonical id, the smallest in the group."""
    return history.alias_groups(Snapshot(spark, data_dir).events())


def magnitude_frequency_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative magnitude counts and b-values per network."""
    return seismicity.magnitude_frequency(Snapshot(spark, data_dir).events())


def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the smaller events within 50 km and one week after each event of magnitude 5 or more."""
    return seismicity.aftershock_counts(Snapshot(spark, data_dir).events())


def swarm_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each delivery to a swarm, a cluster of events connected through adjacent grid cells and days."""
    return seismicity.swarm_clusters(Snapshot(spark, data_dir).events())


def activity_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an area's activity spiked relative to the preceding week."""
    return seismicity.activity_spike_days(
        Snapshot(spark, data_dir).table("gold_quakes")
    )


def declustered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event as a mainshock, or link it to its larger parent event and root mainshock."""
    return declustering.decluster(Snapshot(spark, data_dir).events())
