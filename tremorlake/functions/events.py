"""Keys, labels and validation rules for seismic events."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    right,
    substring,
    substring_index,
    trim,
    when,
)

from tremorlake.functions.geo import has_valid_coordinates
from tremorlake.functions.times import (
    epoch_ms_to_timestamp,
    format_key_time,
    parse_key_time,
    utc_date,
)

UNKNOWN_ID = "unknown"
PLAUSIBLE_MAGNITUDE_RANGE = (-3, 10)

_KEY_TIME_LENGTH = len("yyyy-MM-ddTHH-mm-ss")


def has_position() -> Column:
    return col("longitude").isNotNull() & col("latitude").isNotNull()


def has_event_key() -> Column:
    """Check that both key columns of a processed or gold row are non-null."""
    return col("id").isNotNull() & col("quake_time").isNotNull()


def has_time() -> Column:
    """Check that the event time is set. Feeds use 0 as a sentinel for an unknown time."""
    return col("time_ms").isNotNull() & (col("time_ms") != 0)


def has_valid_time_and_position() -> Column:
    """Check that the event has a time and valid coordinates."""
    return has_valid_coordinates() & has_time()


def has_plausible_magnitude() -> Column:
    """Check that the magnitude is in range. Feeds use sentinels such as -9.99 and 99.99 for an unknown magnitude."""
    return col("magnitude").between(*PLAUSIBLE_MAGNITUDE_RANGE)


def event_time() -> Column:
    return epoch_ms_to_timestamp("time_ms")


def event_date() -> Column:
    return utc_date(event_time())


def is_older_than_yesterday(today: Column) -> Column:
    """Check whether the event is late, meaning its weather has moved from the forecast service to the archive."""
    return event_date() < date_sub(today, 1)


def enrichment_key() -> Column:
    """Build the key of an event's weather record from the event ID and the event time, to the second."""
    return concat(
        coalesce("id", lit(UNKNOWN_ID)), lit("_"), format_key_time(event_time())
    )


def extract_key_date() -> Column:
    """Extract ``yyyy-MM-dd`` from the timestamp suffix of ``enrichment_key``, or null if the key is malformed."""
    return nullif(
        regexp_extract("enrichment_key", r"_(\d{4}-\d\d-\d\d)T\d\d-\d\d-\d\d\z", 1),
        lit(""),
    )


def split_enrichment_key(key: Column) -> dict[str, Column]:
    """Split a key into ``event_id`` and ``key_time``. Both are null unless it ends in ``_`` and a valid timestamp."""
    id_length = length(key) - _KEY_TIME_LENGTH - 1
    has_separator = (id_length >= 0) & (substring(key, id_length + 1, 1) == "_")
    key_time = when(has_separator, parse_key_time(right(key, lit(_KEY_TIME_LENGTH))))
    event_id = when(key_time.isNotNull(), nullif(left(key, id_length), lit(UNKNOWN_ID)))
    return {"event_id": event_id, "key_time": key_time}


def magnitude_label(magnitude: Column) -> Column:
    """Round the magnitude to one decimal place, half away from zero. Results outside [-99.9, 99.9] become null."""
    return magnitude.try_cast("decimal(3,1)")


def extract_region(location: Column) -> Column:
    """Extract the lowercased text after the last comma of a location such as "12 km NNE of Town, Region"."""
    region = lower(trim(substring_index(location, ",", -1)))
    return coalesce(nullif(region, lit("")), lit("unknown"))
