"""Reader for snapshots: directories that hold each of the lake's datasets as one Parquet table."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tremorlake import schemas
from tremorlake.operators.ingest import extract_event_fields
from tremorlake.sources.files import FileSystemClient

TABLES = {
    "feed_responses": schemas.FEED_RESPONSE_SCHEMA,
    "raw_lines": schemas.RAW_LINE_SCHEMA,
    "raw_quakes": schemas.RAW_QUAKE_SCHEMA,
    "weather_responses": schemas.WEATHER_RESPONSE_SCHEMA,
    "weather_records": schemas.STORED_WEATHER_RECORD_SCHEMA,
    "processed_quakes": schemas.PROCESSED_SCHEMA,
    "gold_quakes": schemas.GOLD_SCHEMA,
}


@dataclass(frozen=True)
class Snapshot:
    """Reads ``<folder>/<table>.parquet``, either a file or a directory, in batch or streaming mode."""

    spark: SparkSession
    folder: str

    def table(self, name: str, streaming: bool = False) -> DataFrame:
        if streaming:
            # The streaming file source accepts a single file only when its path is a glob pattern.
            return self.spark.readStream.schema(TABLES[name]).parquet(
                f"{self.folder}/{{{name}.parquet}}"
            )
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def is_partitioned(self, name: str, column: str) -> bool:
        """Return whether the table has Hive-style partition directories for ``column``."""
        path = self.path(name)
        return any(
            entry.startswith(f"{column}=")
            for entry in FileSystemClient(self.spark, path).names(path)
        )

    def stored_table(self, name: str) -> DataFrame:
        """Read a table with the schema stored in its files rather than the expected schema."""
        return self.spark.read.parquet(self.path(name))

    def view(self, name: str) -> str:
        """Register a table as a temporary view and return the view name."""
        view_name = f"{name}_{uuid.uuid5(uuid.NAMESPACE_URL, self.folder).hex}"
        self.table(name).createOrReplaceTempView(view_name)
        return view_name

    def events(self, streaming: bool = False) -> DataFrame:
        """Read the raw history as flattened events."""
        return extract_event_fields(self.table("raw_quakes", streaming))

    def lines(self, streaming: bool = False) -> DataFrame:
        """Read the landed lines, renaming ``line_id`` to ``delivery_id``, the ordering key used by other sources."""
        return self.table("raw_lines", streaming).withColumnRenamed(
            "line_id", "delivery_id"
        )

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
