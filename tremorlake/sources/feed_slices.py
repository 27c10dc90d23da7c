"""A streaming source that emits consecutive time slices, using their end times as offsets."""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from tremorlake.functions.times import DAY, as_utc
from tremorlake.schemas import LONG, record

SLICES_PER_PARTITION = 1_000


@dataclass(frozen=True)
class SliceSchedule:
    """Slices of ``width`` from ``start``, both truncated to seconds. A slice is due once ``clock`` reaches its end."""

    start: datetime
    width: timedelta = DAY
    clock: Callable[[], datetime] = partial(datetime.now, UTC)
    per_part: int = SLICES_PER_PARTITION

    def __post_init__(self) -> None:
        if self.seconds < 1:
            raise ValueError("a slice must be at least a second long")

    @property
    def seconds(self) -> int:
        return int(self.width.total_seconds())

    @property
    def origin(self) -> int:
        return int(as_utc(self.start).replace(microsecond=0).timestamp())

    def due_until(self) -> int:
        """Return the end time of the latest due slice, in epoch seconds."""
        elapsed = max(as_utc(self.clock()).timestamp() - self.origin, 0)
        return self.origin + int(elapsed // self.seconds) * self.seconds


class _SliceReader(DataSourceStreamReader):
    def __init__(self, slices: SliceSchedule) -> None:
        self._slices = slices

    def initialOffset(self) -> dict:
        return {"until": self._slices.origin}

    def latestOffset(self) -> dict:
        return {"until": self._slices.due_until()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        partition_seconds = self._slices.seconds * self._slices.per_part
        partition_starts = range(start["until"], end["until"], partition_seconds) or [
            start["until"]
        ]
        return [
            InputPartition((offset, min(offset + partition_seconds, end["until"])))
            for offset in partition_starts
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple[int, int, int]]:
        (partition_start, partition_end), width_seconds = (
            partition.value,
            self._slices.seconds,
        )
        for slice_start in range(partition_start, partition_end, width_seconds):
            yield partition_start, slice_start, min(
                slice_start + width_seconds, partition_end
            )


def read_slice_stream(spark: SparkSession, slices: SliceSchedule) -> DataFrame:
    """Stream each slice's ``start_time`` and ``end_time`` once it is due. A backlog is partitioned by ``part``."""
    source_name = f"time_slices_{uuid.uuid4().hex}"

    class SliceSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return source_name

        def schema(self) -> StructType:
            return record(part=LONG, start_time=LONG, end_time=LONG)

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _SliceReader(slices)

    spark.dataSource.register(SliceSource)
    slices_df = spark.readStream.format(source_name).load()
    return slices_df.withColumns(
        {name: timestamp_seconds(name) for name in ("start_time", "end_time")}
    )
