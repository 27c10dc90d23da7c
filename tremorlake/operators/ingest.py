"""Convert feed responses to JSON lines, and flatten JSON lines or typed features into events.

*Events*, the input of most operators, have one row per delivery: the columns added by both ``parse_event_lines`` and
``extract_event_fields``, plus a unique ``delivery_id`` of any orderable type that increases with delivery order.
Coordinates are unrounded, and times are epoch milliseconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, struct, when, zeroifnull
from pyspark.sql.types import ArrayType

from tremorlake.functions.binding import evaluate_once
from tremorlake.functions.events import (
    event_time,
    has_position,
    has_time,
    is_older_than_yesterday,
)
from tremorlake.functions.geo import POSITION_PARTS, point_coordinates
from tremorlake.functions.json_arrays import explode_json_array, json_array_size
from tremorlake.functions.json_values import (
    parse_json_integer,
    to_json_line,
    parse_json_object,
    cast_json_scalar,
    parse_json_string,
)
from tremorlake.functions.times import HOUR, TIME_LIMITS_MS, time_bucket, utc_date
from tremorlake.schemas import (
    DOUBLE,
    FEATURE_SCHEMA,
    PROPERTIES_SCHEMA,
    TEXT,
    VARIANT,
    record,
)

LANDED, NO_EVENTS, FAILED = 200, 204, 500

# Maps each event column to its source field in a feature's properties.
_COLUMN_TO_PROPERTY = {
    "time_ms": "time",
    "updated_ms": "updated",
    "magnitude": "mag",
    "location": "place",
    "status": "status",
    "net": "net",
    "ids": "ids",
    "nst": "nst",
    "rms": "rms",
    "event_type": "type",
}

_RAW_FEATURE_SCHEMA = record(
    id=VARIANT,
    properties=record(
        **{
            field.name: VARIANT if field.dataType == TEXT else field.dataType
            for field in PROPERTIES_SCHEMA
        }
    ),
    geometry=record(coordinates=ArrayType(VARIANT)),
)


def parse_responses(responses: DataFrame) -> DataFrame:
    """Replace ``body`` with the ``size`` of its ``features`` array and a ``status_code``: landed, no events or failed.

    A response is ``readable`` if the request succeeded and returned a single JSON object, regardless of its contents.
    """
    with_size = responses.withColumn(
        "body", json_array_size(_successful_response_body(), "features")
    )
    return (
        with_size.select("*", "body.*")
        .drop("body")
        .withColumn("status_code", _status_code())
    )


def ingest_summary(responses: DataFrame) -> DataFrame:
    """Return the status and number of ingested features for each feed request."""
    ingested_count = zeroifnull("size").cast("long")
    return parse_responses(responses).select(
        "fetch_id", "feed_id", "status_code", ingested_count.alias("ingested")
    )


def explode_features(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each ``features`` array into rows with a ``position``, ``id``, ``time_ms`` and JSON ``line``.

    Elements are not validated, and each line is the element's raw text, regardless of size or nesting depth. With
    ``keep_empty``, a response without features yields one row with a null position so that it can be reported.
    """
    bodies = responses.withColumn("body", _successful_response_body())
    elements = explode_json_array(
        bodies, "body", "features", id=["id"], time_ms=["properties", "time"]
    )
    columns = {
        "status_code": _status_code(),
        "id": parse_json_string(col("id")),
        "time_ms": parse_json_integer(col("time_ms")),
    }
    features = elements.withColumns(columns).drop("size")
    return features if keep_empty else features.dropna(subset="position")


def _successful_response_body() -> Column:
    return when(col("http_status") == 200, col("body"))


def _status_code() -> Column:
    return (
        when(col("size") > 0, LANDED)
        .when(col("size") == 0, NO_EVENTS)
        .otherwise(FAILED)
    )


def format_event_lines(features: DataFrame) -> DataFrame:
    """Serialize the typed feature columns into a single JSON ``line`` that ``parse_event_lines`` can read."""
    return features.withColumn(
        "line", to_json_line(struct(*FEATURE_SCHEMA.names))
    ).drop(*FEATURE_SCHEMA.names)


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into event columns and a ``malformed`` flag. No rows are dropped."""
    feature = col("feature")
    columns = {
        "id": feature["id"],
        **_event_columns(feature["properties"], feature["geometry"]),
    }
    string_columns = [
        "id",
        *[
            column
            for column, property_name in _COLUMN_TO_PROPERTY.items()
            if PROPERTIES_SCHEMA[property_name].dataType == TEXT
        ],
    ]
    columns |= {name: cast_json_scalar(columns[name], TEXT) for name in string_columns}
    columns |= {
        name: cast_json_scalar(columns[name], DOUBLE) for name in POSITION_PARTS
    }
    columns["time_ms"] = when(
        columns["time_ms"].between(*TIME_LIMITS_MS), columns["time_ms"]
    )
    parsed = lines.withColumn(
        "feature", evaluate_once(parse_json_object(col("line"), _RAW_FEATURE_SCHEMA))
    )
    return parsed.withColumns({"malformed": feature.isNull(), **columns}).drop(
        "feature"
    )


def extract_event_fields(features: DataFrame) -> DataFrame:
    """Flatten the ``properties`` and ``geometry`` structs of typed features into event columns."""
    return features.withColumns(
        _event_columns(col("properties"), col("geometry"))
    ).drop("properties", "geometry")


def _event_columns(properties: Column, geometry: Column) -> dict[str, Column]:
    return {
        "has_coordinates": geometry["coordinates"].isNotNull(),
        **point_coordinates(geometry["coordinates"]),
        **{
            column: properties[property_name]
            for column, property_name in _COLUMN_TO_PROPERTY.items()
        },
    }


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and assign each the first applicable ``status``: malformed, no_position, no_time or ok."""
    status = (
        when(col("malformed"), "malformed")
        .when(~has_position(), "no_position")
        .when(~has_time(), "no_time")
        .otherwise("ok")
    )
    columns = {
        "status": status,
        "event_time": event_time(),
        "arrival_date": utc_date("arrived_at"),
    }
    return parse_event_lines(lines).withColumns(columns)


def landing_health(lines: DataFrame) -> DataFrame:
    """Count lines per arrival hour: total, malformed, invalid, and valid but late or missing a magnitude."""
    is_valid = col("status") == "ok"
    return (
        classify_lines(lines)
        .groupBy(time_bucket("arrived_at", HOUR).alias("arrival_hour"))
        .agg(
            count("*").alias("lines"),
            count_if("malformed").alias("malformed"),
            count_if(~is_valid & ~col("malformed")).alias("invalid"),
            count_if(is_valid & is_older_than_yesterday(col("arrival_date"))).alias(
                "late"
            ),
            count_if(is_valid & col("magnitude").isNull()).alias("no_magnitude"),
        )
    )
