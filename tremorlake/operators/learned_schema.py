"""Incremental schema inference for JSON lines, and readers that apply the inferred schema to events and weather records.

Spark's built-in inference must rescan all files each time, treats ``mag`` and ``Mag`` as one column, and widens the
``geometry`` struct to a string for every row if a single line has a string there. Here each field is typed independently
and only ever widens, so the schema of new files can be merged into a stored one, and no line affects another's values.
"""

import re
import zlib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import IntEnum
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    concat,
    count,
    create_map,
    desc,
    explode,
    format_string,
    from_json,
    lit,
    map_filter,
    map_from_arrays,
    map_keys,
    regexp_replace,
    schema_of_variant,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructField, StructType

from tremorlake.functions.binding import evaluate_once, let
from tremorlake.functions.geo import point_coordinates
from tremorlake.functions.json_values import parse_json_object
from tremorlake.functions.times import TIME_LIMITS_MS
from tremorlake.schemas import (
    DOUBLE,
    LONG,
    MEASURES,
    POSITION_COLUMNS,
    PROCESSED_SCHEMA,
    TEXT,
    VARIANT,
    record,
)
from tremorlake.sources.literals import create_small_df

MAX_FIELDS = 1_000
OTHER_PROPERTIES = "other_properties"
# Parent path of top-level fields, as opposed to the fields of a nested object.
ROOT_PATH = ""

_DECIMAL_PATTERN = r"\A[+-]?\d+(\.\d+)?\z"
_MAX_SAFE_INTEGER = 2**53


class FieldType(IntEnum):
    """Field types in widening order. ``TEXT`` stores numbers as plain decimals and other non-string values as JSON."""

    WHOLE, FRACTION, TEXT = range(3)


_STORAGE_TYPES = {
    FieldType.WHOLE: LONG,
    FieldType.FRACTION: DOUBLE,
    FieldType.TEXT: TEXT,
}
_PARSE_TYPES = _STORAGE_TYPES | {FieldType.TEXT: VARIANT}


@dataclass(frozen=True)
class InferredSchema:
    """Field types by ``(parent, name)``, in discovery order. ``has_others`` is set if the field limit was exceeded."""

    members: Mapping[tuple[str, str], FieldType] = field(default_factory=dict)
    has_others: bool = False

    def learn(
        self,
        lines: DataFrame,
        parents: Sequence[str] = (),
        max_fields: int = MAX_FIELDS,
    ) -> Self:
        """Return this schema merged with the fields of each well-formed ``line`` and of its objects named in ``parents``.

        An all-null field is typed as ``WHOLE``. New fields are added, most frequent first, up to ``max_fields`` in total.
        """
        field_key = ["owner", "name"]
        inferred = (
            _infer_field_types(lines, parents)
            .groupBy(*field_key)
            .agg(F.max("kind").alias("kind"), count("*").alias("lines"))
        )
        known = create_small_df(
            lines.sparkSession, list(self.members), record(owner=TEXT, name=TEXT)
        )
        candidates = inferred.join(
            known.withColumn("is_known", lit(True)), field_key, "left"
        )
        rows = candidates.orderBy(desc("is_known"), desc("lines"), *field_key).take(
            len(self.members) + max_fields + 1
        )

        field_types = dict(self.members)
        has_others = self.has_others
        for parent, name, field_type, *_ in rows:
            if (parent, name) in field_types or len(field_types) < max_fields:
                field_types[parent, name] = max(
                    FieldType(field_type),
                    field_types.get((parent, name), FieldType.WHOLE),
                )
            else:
                has_others = True
        return InferredSchema(field_types, has_others)

    def kinds(self, parent: str) -> dict[str, FieldType]:
        return {
            name: field_type
            for (path, name), field_type in self.members.items()
            if path == parent
        }

    def property_fields(self) -> list[StructField]:
        """Return one column per ``properties`` field, with its source name in the metadata, plus an overflow map if needed.

        A name that isn't a simple identifier, or collides case-insensitively with an earlier column, is sanitized and
        given a checksum suffix. Existing columns are never renamed.
        """
        fields = []
        used_names = {*PROCESSED_SCHEMA.names, OTHER_PROPERTIES}
        for name, field_type in self.kinds("properties").items():
            column = name
            while (
                not re.fullmatch("[A-Za-z][A-Za-z0-9_]{0,99}", column)
                or column.lower() in used_names
            ):
                column = f"p_{re.sub('[^A-Za-z0-9]+', '_', name)[:80]}_{zlib.crc32(column.encode()):08x}"
            used_names.add(column.lower())
            fields.append(
                StructField(
                    column, _STORAGE_TYPES[field_type], metadata={"member": name}
                )
            )
        return (
            fields
            + [StructField(OTHER_PROPERTIES, MapType(TEXT, TEXT))] * self.has_others
        )


def read_events_with_schema(lines: DataFrame, schema: InferredSchema) -> DataFrame:
    """Parse well-formed lines into events, with all ``property_fields`` in a ``properties`` struct.

    Plain decimal strings are accepted as numbers. A non-string id or place is kept as its JSON text.
    """
    field_types = schema.kinds("properties")
    parse_types = dict.fromkeys(["time", "mag"], VARIANT) | {
        name: _PARSE_TYPES[field_type] for name, field_type in field_types.items()
    }
    properties_schema = record(**parse_types | {"place": TEXT})
    feature_schema = record(
        id=TEXT,
        properties=properties_schema,
        geometry=record(coordinates=ArrayType(VARIANT)),
    )
    properties = col("parsed.properties")
    coordinates = col("parsed.geometry.coordinates")
    # Access fields by position, since names that differ only in case would be ambiguous.
    positional = properties.cast(
        record(**{f"_{i}": f.dataType for i, f in enumerate(properties_schema)})
    )
    values = {
        f.name: _to_storage_type(col("members")[f"_{i}"], f)
        for i, f in enumerate(properties_schema)
    }

    stored_values = [
        values[name].try_cast(_STORAGE_TYPES[field_type])
        for name, field_type in field_types.items()
    ]
    stored_values += [_extract_other_properties(list(field_types))] * schema.has_others
    time = _to_double(values["time"], properties_schema["time"])
    position = {
        name: parse_number(_variant_to_string(value))
        for name, value in point_coordinates(coordinates).items()
    }
    return (
        _parse_lines(lines, feature_schema)
        .withColumn("members", evaluate_once(positional))
        .select(
            "delivery_id",
            "parsed.id",
            coordinates.isNotNull().alias("has_coordinates"),
            *[position[name].alias(name) for name in POSITION_COLUMNS],
            when(time.between(*TIME_LIMITS_MS), time).try_cast(LONG).alias("time_ms"),
            _to_double(values["mag"], properties_schema["mag"]).alias("magnitude"),
            values["place"].alias("location"),
            struct(
                *[
                    v.alias(f.name)
                    for v, f in zip(
                        stored_values, schema.property_fields(), strict=True
                    )
                ]
            ).alias("properties"),
        )
    )


def read_weather_with_schema(lines: DataFrame, schema: InferredSchema) -> DataFrame:
    """Parse weather records from rows of ``line`` and ``key_in_name``, accepting numeric strings as numbers."""
    field_types = schema.kinds(ROOT_PATH)
    numeric_fields = record(
        **{
            name: _PARSE_TYPES[field_types.get(name, FieldType.TEXT)]
            for name in (*POSITION_COLUMNS, *MEASURES)
        }
    )
    return _parse_lines(
        lines,
        StructType([*record(enrichment_key=TEXT, quake_time=TEXT), *numeric_fields]),
    ).select(
        coalesce("parsed.enrichment_key", "key_in_name").alias("enrichment_key"),
        "parsed.quake_time",
        *[
            _to_double(_to_storage_type(col("parsed")[f.name], f), f).alias(f.name)
            for f in numeric_fields
        ],
    )


def parse_number(text: Column) -> Column:
    """Parse a plain decimal string as a double, returning null for anything else."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(DOUBLE))


def get_numeric_property(processed: DataFrame, name: str) -> Column:
    """Return a processed-layer property as a double, whatever type it was widened to, or null if no line had it."""
    for f in processed.schema:
        if f.metadata.get("member") == name:
            return _to_double(col(f.name), f)
    return parse_number(_get_other_properties(processed)[name])


def property_names(processed: DataFrame) -> Column:
    """Return the names of each processed row's non-null properties, sorted by code point."""
    known_names = [
        when(col(f.name).isNotNull(), f.metadata["member"])
        for f in processed.schema
        if f.metadata
    ]
    names = concat(
        array(*known_names).cast(ArrayType(TEXT)),
        map_keys(_get_other_properties(processed)),
    )
    return sort_array(array_compact(names))


def _get_other_properties(processed: DataFrame) -> Column:
    empty_map = create_map().cast(MapType(TEXT, TEXT))
    return (
        coalesce(OTHER_PROPERTIES, empty_map)
        if OTHER_PROPERTIES in processed.columns
        else empty_map
    )


def _parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    return lines.withColumn(
        "parsed", evaluate_once(parse_json_object(col("line"), schema))
    ).dropna(subset="parsed")


def _infer_field_types(lines: DataFrame, parents: Sequence[str]) -> DataFrame:
    """Return one ``(owner, name, kind)`` row per field per line: its parent, name and inferred type."""
    variant_map = MapType(TEXT, VARIANT)
    root = from_json(concat(lit('{"top":'), "line", lit("}")), record(top=variant_map))[
        "top"
    ]
    objects = {ROOT_PATH: root} | {parent: col("parsed")[parent] for parent in parents}
    fields_by_parent = create_map(
        *[item for parent, fields in objects.items() for item in (lit(parent), fields)]
    )
    well_formed = _parse_lines(lines, record(**dict.fromkeys(parents, variant_map)))
    object_rows = well_formed.select(
        explode(fields_by_parent).alias("owner", "members")
    )

    value = col("value")
    json_type = col("json_type")
    field_rows = object_rows.select("owner", explode("members").alias("name", "value"))
    is_safe_integer = (json_type == "BIGINT") & value.try_cast(LONG).between(
        -_MAX_SAFE_INTEGER, _MAX_SAFE_INTEGER
    )
    field_type = (
        when(
            json_type.isNull() | (json_type == "VOID") | is_safe_integer,
            FieldType.WHOLE.value,
        )
        .when(
            json_type.startswith("DECIMAL") | (json_type == "DOUBLE"),
            FieldType.FRACTION.value,
        )
        .otherwise(FieldType.TEXT.value)
    )
    return field_rows.withColumn("json_type", schema_of_variant(value)).select(
        "owner", "name", field_type.alias("kind")
    )


def _extract_other_properties(known_names: Sequence[str]) -> Column:
    def select_unknown_fields(fields: Column) -> Column:
        names = array_except(map_keys(fields), lit(known_names).cast(ArrayType(TEXT)))
        unknown_fields = map_from_arrays(
            names, transform(names, lambda name: _variant_to_string(fields[name]))
        )
        return map_filter(unknown_fields, lambda _, value: value.isNotNull())

    return let(
        parse_json_object(col("line"), record(properties=MapType(TEXT, VARIANT)))[
            "properties"
        ],
        select_unknown_fields,
    )


def _to_storage_type(value: Column, struct_field: StructField) -> Column:
    return _variant_to_string(value) if struct_field.dataType == VARIANT else value


def _to_double(value: Column, struct_field: StructField) -> Column:
    return (
        value.cast(DOUBLE)
        if struct_field.dataType in (LONG, DOUBLE)
        else parse_number(value)
    )


def _variant_to_string(value: Column) -> Column:
    """Cast a variant to string, expanding scientific notation so numbers still parse after their field widens to text."""
    plain_decimal = regexp_replace(
        format_string("%.340f", value.try_cast(DOUBLE)), r"\.?0+\z", ""
    )
    return when(schema_of_variant(value) == "DOUBLE", plain_decimal).otherwise(
        value.try_cast(TEXT)
    )
