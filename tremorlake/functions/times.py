"""UTC date and timestamp helpers for bucketing, parsing and formatting."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lpad,
    pmod,
    rpad,
    substring_index,
    timestamp_add,
    timestamp_millis,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
DASHBOARD_DAYS = 30
# Years 1 to 9999 in epoch milliseconds. Values outside this range are not valid timestamps and would fail the job.
TIME_LIMITS_MS = (-62_135_596_800_000, 253_402_300_799_999)

_MINUTE_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d"


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive start and end bounds."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", as_utc(self.start))
        object.__setattr__(self, "end", as_utc(self.end))
        if self.start > self.end:
            raise ValueError(
                f"the range starts at {self.start}, after its end {self.end}"
            )

    def contains(self, timestamp: Column | str) -> Column:
        return (col(timestamp) if isinstance(timestamp, str) else timestamp).between(
            self.start, self.end
        )

    def dates(self) -> list[date]:
        """Return the UTC dates that overlap this range."""
        return [
            self.start.date() + offset * DAY
            for offset in range((self.end.date() - self.start.date()).days + 1)
        ]


def lookback_bounds(
    as_of: datetime | None = None, days: float = DASHBOARD_DAYS
) -> TimeRange:
    """Return the lookback window of ``days`` days ending at ``as_of``, which defaults to now."""
    end = as_of or datetime.now(UTC)
    return TimeRange(end - timedelta(days=days), end)


def to_microseconds(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def epoch_ms_to_timestamp(ms: Column | str) -> Column:
    return timestamp_millis(ms)


def epoch_ms_to_second(ms: Column) -> Column:
    """Convert epoch milliseconds to a whole-second timestamp. Truncates toward zero, so pre-1970 values round up."""
    return timestamp_millis(ms - ms % 1000)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / DAY.total_seconds()).cast("int")
    )


def time_bucket(timestamp: Column | str, width: timedelta | Column) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned bucket. If ``width`` is a column, it is in seconds."""
    seconds = unix_seconds(timestamp)
    width_seconds = (
        width if isinstance(width, Column) else lit(int(width.total_seconds()))
    )
    return timestamp_seconds(seconds - pmod(seconds, width_seconds))


def hour_distance(event_time: Column, reading_time: Column) -> Column:
    """Return the seconds between a reading and the start of the event's hour: 0 for a 10:59 event and 10:00 reading."""
    return F.abs(
        unix_seconds(reading_time) - unix_seconds(time_bucket(event_time, HOUR))
    )


def _as_utc_timestamp(text: Column) -> Column:
    return concat(text, lit("Z")).try_cast("timestamp")


def parse_reading_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm[:ss]`` as a UTC timestamp, returning null if invalid or suffixed with a time zone."""
    return when(
        text.rlike(rf"\A{_MINUTE_PATTERN}(:\d\d)?\z"),
        _as_utc_timestamp(rpad(text, 19, ":00")),
    )


def parse_record_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` as a UTC timestamp, returning null if invalid."""
    return when(
        text.rlike(rf"\A{_MINUTE_PATTERN}:\d\d(\.\d{{6}})?\z"), _as_utc_timestamp(text)
    )


def parse_key_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH-mm-ss`` as a UTC timestamp, returning null if invalid."""
    date_part = substring_index(text, "T", 1)
    time_part = translate(substring_index(text, "T", -1), "-", ":")
    return when(
        text.rlike(r"\A\d{4}-\d\d-\d\dT\d\d-\d\d-\d\d\z"),
        _as_utc_timestamp(concat_ws("T", date_part, time_part)),
    )


def _format_utc(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss`` in UTC. Avoids ``date_format``, which uses the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp), epoch).cast("string")


def format_request_time(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss``, as required by the event feed."""
    return translate(_format_utc(timestamp), " ", "T")


def format_key_time(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-ddTHH-mm-ss``, which is safe to use in file names."""
    return translate(_format_utc(timestamp), " :", "T-")


def format_record_time(timestamp: Column | str) -> Column:
    """Format as ``yyyy-MM-ddTHH:mm:ss[.ffffff]``, omitting the microseconds when they are zero."""
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    suffix = when(micros == 0, "").otherwise(
        concat(lit("."), lpad(micros.cast("string"), 6, "0"))
    )
    return concat(format_request_time(timestamp), suffix)
