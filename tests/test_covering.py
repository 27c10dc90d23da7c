"""Tests the minimum-precedence covering window search against a brute-force reference."""

from math import dist
from random import Random

from tests.support import bag, make_df
from tremorlake.operators.covering import with_min_covering_precedence
from tremorlake.schemas import DOUBLE, LONG, record

POINT_FIELDS = {"x": DOUBLE, "y": DOUBLE, "z": DOUBLE, "t": LONG}


def test_windows_are_start_exclusive_and_end_inclusive_across_tiles(spark):
    rng = Random(1)

    def make_point() -> dict:
        return {axis: rng.randrange(-2, 3) * 1_000.0 for axis in "xyz"} | {
            "t": rng.randrange(-6, 6)
        }

    def make_window(precedence: int) -> dict:
        origin = make_point()
        extent = {
            "metres": rng.choice([500.0, 1_500.0, 2_500.0]),
            "until": origin["t"] + rng.randrange(3),
        }
        return {**origin, **extent, "precedence": precedence}

    def covers(window: dict, point: dict) -> bool:
        distance = dist(*([row[axis] for axis in "xyz"] for row in (window, point)))
        return (
            window["t"] < point["t"] <= window["until"] and distance <= window["metres"]
        )

    points = [{**make_point(), "number": i} for i in range(400)]
    windows = list(map(make_window, range(300)))
    expected = [
        (
            p["number"],
            min((w["precedence"] for w in windows if covers(w, p)), default=None),
        )
        for p in points
    ]
    assert 20 < sum(precedence is None for _, precedence in expected) < 380
    result_df = with_min_covering_precedence(
        make_df(spark, points, record(**POINT_FIELDS, number=LONG)),
        make_df(
            spark,
            windows,
            record(**POINT_FIELDS, metres=DOUBLE, until=LONG, precedence=LONG),
        ),
        leaf_size=2,
    )
    assert bag(result_df, "number", "precedence") == expected
