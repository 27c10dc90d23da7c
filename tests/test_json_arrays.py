"""Fuzz test of the JSON array scanner against Python's parser. All feed bodies are synthetic and many are malformed."""

import json
from random import Random

import pyarrow as pa
from pyspark.sql.functions import col

from tremorlake.functions.json_arrays import explode_json_array, json_array_size

MEMBER_NAMES = ["features", "id", "properties", "time", "Features", "", 'a"],{:']
SCALARS = [None, True, 0, -1.5e-7, 12, "", "\\", '\\"', "é\n]", "features"]
FRAGMENTS = [*'{}[],:"\\ \n01-.e', "null", '"a":', ",{}", "[]", "\\u0069", "\x01"]


def value(rng: Random, depth: int):
    kind = rng.randrange(3) if depth else 0
    size = rng.randrange(4)
    if kind == 1:
        return [value(rng, depth - 1) for _ in range(size)]
    return (
        {rng.choice(MEMBER_NAMES): value(rng, depth - 1) for _ in range(2 * size)}
        if kind
        else rng.choice(SCALARS)
    )


def body(rng: Random) -> str:
    features = [value(rng, 3) for _ in range(rng.randrange(4))]
    document = {"features": features, rng.choice(MEMBER_NAMES): value(rng, 2)}
    text = json.dumps(
        document, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    for _ in range(rng.choice([0, 1, 1, 2])):
        mutation_offsets = [
            offset for offset, char in enumerate(text) if char in "{}[],:i"
        ]
        offset = rng.choice(mutation_offsets)
        text = (
            text[:offset]
            + rng.choice(["", *FRAGMENTS])
            + text[offset + rng.randrange(2) :]
        )
    return text


def parsed(text: str | None) -> tuple[bool, list | None]:
    try:
        document = json.loads(text)
    except (TypeError, ValueError):
        return False, None
    if not isinstance(document, dict):
        return False, None
    features = [] if document.get("features") is None else document["features"]
    return True, features if isinstance(features, list) else None


def get_at_path(item, *path):
    for key in path:
        item = item.get(key) if isinstance(item, dict) else None
    return item


def test_scanner_matches_stdlib_parser_on_valid_and_malformed_bodies(spark):
    rng = Random(1)
    bodies = [
        None,
        "",
        "{}",
        "{},{}",
        '{"a":1}],[{"a":1}',
        '{"a":[1,"b":2]}',
        '{"a":{"b":1,2}}',
        '{"a":[{"b":1]}}',
    ]
    bodies += [body(rng) for _ in range(6_000)]
    bodies_df = spark.createDataFrame(
        pa.table({"number": list(range(len(bodies))), "body": bodies})
    )
    expected = list(map(parsed, bodies))
    assert 1_000 < sum(is_valid for is_valid, _ in expected) < 5_000

    sizes = [
        row[0]
        for row in bodies_df.select(json_array_size(col("body"), "features")).collect()
    ]
    assert sizes == [
        (is_valid, None if items is None else len(items))
        for is_valid, items in expected
    ]
    exploded_df = explode_json_array(
        bodies_df,
        "body",
        "features",
        batch_bytes=900,
        id=["id"],
        time=["properties", "time"],
    )
    assert [
        (*row[:3], *(text and json.loads(text) for text in row[3:]))
        for row in exploded_df.collect()
    ] == [
        (
            row_index,
            size,
            position,
            item,
            get_at_path(item, "id"),
            get_at_path(item, "properties", "time"),
        )
        for row_index, ((_, items), (_, size)) in enumerate(
            zip(expected, sizes, strict=True)
        )
        for position, item in list(enumerate(items or [])) or [(None, None)]
    ]
