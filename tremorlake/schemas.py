"""Schemas for every dataset, from the feed responses to the gold table."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def record(**fields: DataType) -> StructType:
    """Build a struct type of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Hourly variables requested from the weather service, in degrees Celsius, percent and km/h respectively.
MEASURES = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")
_MEASURE_FIELDS = dict.fromkeys(MEASURES, DOUBLE)

FEED_RESPONSE_SCHEMA = record(
    fetch_id=LONG,
    feed_id=LONG,
    fetched_at=TIMESTAMP,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    http_status=INT,
    body=TEXT,
)

RAW_LINE_SCHEMA = record(line_id=LONG, arrived_at=TIMESTAMP, file_path=TEXT, line=TEXT)

PROPERTIES_SCHEMA = record(
    mag=DOUBLE,
    place=TEXT,
    time=LONG,
    updated=LONG,
    status=TEXT,
    net=TEXT,
    ids=TEXT,
    nst=LONG,
    rms=DOUBLE,
    type=TEXT,
)
GEOMETRY_SCHEMA = record(type=TEXT, coordinates=ArrayType(DOUBLE))
FEATURE_SCHEMA = record(id=TEXT, properties=PROPERTIES_SCHEMA, geometry=GEOMETRY_SCHEMA)
RAW_QUAKE_SCHEMA = record(
    delivery_id=LONG,
    arrived_at=TIMESTAMP,
    id=TEXT,
    properties=PROPERTIES_SCHEMA,
    geometry=GEOMETRY_SCHEMA,
)

HOURLY_SCHEMA = record(
    time=ArrayType(TEXT), **dict.fromkeys(MEASURES, ArrayType(DOUBLE))
)
WEATHER_RESPONSE_SCHEMA = record(
    response_id=LONG,
    fetched_at=TIMESTAMP,
    source=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    past_days=INT,
    start_date=DATE,
    end_date=DATE,
    http_status=INT,
    hourly=HOURLY_SCHEMA,
)

WEATHER_RECORD_SCHEMA = record(
    enrichment_key=TEXT,
    quake_time=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    **_MEASURE_FIELDS,
)
STORED_WEATHER_RECORD_SCHEMA = StructType(
    [*WEATHER_RECORD_SCHEMA.fields, StructField("written_at", TIMESTAMP)]
)

PROCESSED_SCHEMA = record(
    id=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    quake_time=TIMESTAMP,
    quake_date=DATE,
    magnitude=DOUBLE,
    location=TEXT,
    weather_latitude=DOUBLE,
    weather_longitude=DOUBLE,
    weather_time=TIMESTAMP,
    weather_date=DATE,
    **_MEASURE_FIELDS,
)
GOLD_SCHEMA = StructType(
    [
        field
        for field in PROCESSED_SCHEMA
        if field.name not in ("weather_latitude", "weather_longitude")
    ]
)

POSITION_COLUMNS = ("latitude", "longitude")

# Natural key of an event in the processed and gold layers. Uniqueness is audited, not enforced.
EVENT_KEY_COLUMNS = ("id", "quake_time")
