"""Significance tests for the effect of temperature on seismic activity.

The raw rows can show a spurious correlation: an event is published many times, an aftershock sequence repeats one
day's temperature, and both climate and detection vary by region and time of day. The slope is retested as each of
these confounders is controlled for. Only the fully adjusted results should be used to draw conclusions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    log,
    rint,
    struct,
    unix_micros,
    zeroifnull,
)

from tremorlake.functions.events import has_event_key, has_plausible_magnitude
from tremorlake.functions.geo import has_valid_coordinates, solar_hour, grid_index
from tremorlake.functions.times import utc_date
from tremorlake.operators.keyed import least_per_key, union_all
from tremorlake.schemas import (
    BOOLEAN,
    DOUBLE,
    EVENT_KEY_COLUMNS,
    INT,
    LONG,
    POSITION_COLUMNS,
    TEXT,
    record,
)
from tremorlake.scratch import materialize
from tremorlake.sources.literals import create_small_df

REGION_DEGREES = 5
SEQUENCE_DEGREES = 0.1
HOURS_PER_PERIOD = 2
SIGNIFICANCE_LEVEL = 0.05

_TEMPERATURE = "temperature_2m"
_REGION = ("region_y", "region_x")
_REGION_AND_PERIOD = (*_REGION, "period")
# Round deviations to this precision so that floating-point error in a constant's mean isn't mistaken for variance.
_TOLERANCE = 1e-9

_REPORT_SCHEMA = record(
    step=INT,
    outcome=TEXT,
    adjusted_for=TEXT,
    observations=LONG,
    independent_groups=LONG,
    slope_per_degree=DOUBLE,
    std_error=DOUBLE,
    p_value=DOUBLE,
    significant=BOOLEAN,
)


@dataclass(frozen=True)
class _SlopeTest:
    """A score test of ``outcome`` on temperature within ``strata``, with standard errors clustered by ``groups``."""

    rows: DataFrame
    outcome: str
    adjusted_for: str
    strata: Sequence[str] = ()
    groups: Sequence[str] = ()

    def sums(self) -> DataFrame:
        temperature = col(_TEMPERATURE)
        terms = {
            "observations": lit(1),
            "score": temperature * col(self.outcome),
            "variation": temperature**2,
        }
        scores = _centre_within_strata(
            self.rows, self.strata, _TEMPERATURE, self.outcome
        ).withColumns(terms)
        totals = [zeroifnull(F.sum(name)).alias(name) for name in terms]
        if self.groups:
            scores = scores.groupBy(*self.groups).agg(*totals)
        return scores.agg(
            *totals,
            count("*").alias("groups"),
            F.sum(col("score") ** 2).alias("score_variance"),
        )

    def result(self, sums: Row, alpha: float) -> tuple:
        metadata = (self.outcome, self.adjusted_for, sums.observations, sums.groups)
        if sums.groups < 2 or not sums.score_variance:
            return *metadata, None, None, None, None
        slope = sums.score / sums.variation
        std_error = math.sqrt(sums.score_variance) / sums.variation
        p_value = math.erfc(abs(slope / std_error) / math.sqrt(2))
        return *metadata, slope, std_error, p_value, p_value < alpha


def temperature_effect(gold: DataFrame, alpha: float = SIGNIFICANCE_LEVEL) -> DataFrame:
    """Test the slopes of magnitude and of the daily sequence count on temperature.

    The gold table only has temperatures where an event occurred, so the last test compares a region's active days.
    """
    rows = gold.filter(
        has_event_key()
        & has_valid_coordinates()
        & has_plausible_magnitude()
        & col(_TEMPERATURE).isNotNull()
    )
    events = materialize(_select_nearest_weather(rows))
    sequences = materialize(_first_event_per_sequence(events))
    anomalies = _centre_within_strata(
        sequences, _REGION_AND_PERIOD, _TEMPERATURE
    ).groupBy(*_REGION, "day")
    daily_stats = anomalies.agg(
        avg(_TEMPERATURE).alias(_TEMPERATURE),
        log(count("*")).alias("log_daily_sequences"),
    )

    all_confounders = "repeats, aftershocks, region, time of day"
    tests = [
        _SlopeTest(rows, "magnitude", "nothing"),
        _SlopeTest(events, "magnitude", "repeats"),
        _SlopeTest(sequences, "magnitude", "repeats, aftershocks"),
        _SlopeTest(
            sequences,
            "magnitude",
            all_confounders,
            strata=_REGION_AND_PERIOD,
            groups=_REGION,
        ),
        _SlopeTest(
            daily_stats,
            "log_daily_sequences",
            all_confounders,
            strata=_REGION,
            groups=_REGION,
        ),
    ]
    steps = dict(enumerate(tests, start=1))
    sums = union_all(
        [test.sums().withColumn("step", lit(step)) for step, test in steps.items()]
    ).collect()
    report = sorted((row.step, *steps[row.step].result(row, alpha)) for row in sums)
    return create_small_df(gold.sparkSession, report, _REPORT_SCHEMA)


def _select_nearest_weather(df: DataFrame) -> DataFrame:
    """Deduplicate events, keeping the row whose weather time is closest to the event time."""
    value_columns = (_TEMPERATURE, "magnitude", *POSITION_COLUMNS)
    time_diff = F.abs(unix_micros("weather_time") - unix_micros("quake_time"))
    sort_key = struct(time_diff.isNull(), time_diff, *value_columns)
    return least_per_key(
        df.select(*EVENT_KEY_COLUMNS, "weather_time", *value_columns),
        EVENT_KEY_COLUMNS,
        sort_key,
    )


def _first_event_per_sequence(events: DataFrame) -> DataFrame:
    """Keep the first event per grid cell and day. Keeping the largest instead would bias the magnitudes."""
    sequence_key = {
        "square_y": grid_index("latitude", SEQUENCE_DEGREES),
        "square_x": grid_index("longitude", SEQUENCE_DEGREES),
        "day": utc_date("quake_time"),
    }
    return least_per_key(
        events.withColumns(sequence_key), list(sequence_key), struct("quake_time", "id")
    ).select(
        grid_index("latitude", REGION_DEGREES).alias("region_y"),
        grid_index("longitude", REGION_DEGREES).alias("region_x"),
        grid_index(solar_hour("quake_time"), HOURS_PER_PERIOD).alias("period"),
        "day",
        _TEMPERATURE,
        "magnitude",
    )


def _centre_within_strata(
    df: DataFrame, strata: Sequence[str], *columns: str
) -> DataFrame:
    """Subtract each stratum's mean. The number of regions and periods is bounded, so the means are broadcast."""
    means = df.groupBy(*strata).agg(
        struct(*[avg(name).alias(name) for name in columns]).alias("mean")
    )
    joined = (
        df.join(broadcast(means), list(strata))
        if strata
        else df.withColumn("mean", means.scalar())
    )
    deviations = {
        name: rint((col(name) - col("mean")[name]) / _TOLERANCE) * _TOLERANCE
        for name in columns
    }
    return joined.withColumns(deviations).drop("mean")
