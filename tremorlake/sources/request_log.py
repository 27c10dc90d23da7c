"""The event feed's request log, used to detect coverage gaps in the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tremorlake.functions.times import TimeRange
from tremorlake.operators.ingest import FAILED
from tremorlake.operators.monitoring import find_coverage_gaps
from tremorlake.schemas import DATE, INT, LONG, TIMESTAMP, record
from tremorlake.scratch import materialize
from tremorlake.sources.folder import FileTable
from tremorlake.sources.literals import create_small_df

# status_code holds the request's outcome: features landed (200), no features (204), or failed (500).
REQUEST_LOG_SCHEMA = record(
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    requested_at=TIMESTAMP,
    http_status=INT,
    status_code=INT,
    features=LONG,
    ingest_date=DATE,
)


def request_log_table(path: str) -> FileTable:
    return FileTable(path, REQUEST_LOG_SCHEMA, "ingest_date")


def missing_periods(
    spark: SparkSession, request_log: FileTable, time_range: TimeRange
) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for each interval of the range that no successful request covers.

    The range is truncated to whole seconds.
    """
    start, end = (
        timestamp.replace(microsecond=0)
        for timestamp in (time_range.start, time_range.end)
    )
    request_log.recover(spark)
    # A response never arrives before the end of its period, so earlier partitions can be pruned.
    requests_df = request_log.read(
        spark, [day for day in request_log.dates(spark) if day >= start.date()]
    )
    provides_coverage = (
        (col("status_code") != FAILED)
        & (col("start_time") < end)
        & (col("end_time") > start)
    )
    covered_df = requests_df.filter(provides_coverage).select("start_time", "end_time")
    boundaries_df = create_small_df(
        spark, [(start, start), (end, end)], covered_df.schema
    )
    return find_coverage_gaps(
        materialize(covered_df.union(boundaries_df)).withColumn("feed_id", lit(0))
    ).drop("feed_id")
