"""Forecast next week's event count per one-degree grid cell with a self-exciting model of daily counts.

A cell's expected daily count is its background rate plus the events triggered by earlier ones. The triggering rate
depends on the event's magnitude bin, the lag in days, and the *ring*: 0 for the same cell, 1 for its eight neighbours.
The weights are fitted non-parametrically by expectation-maximisation (EM), following Marsan and Lengliné,
"Extending earthquakes' reach through cascading", 2008.

Daily counts don't preserve event order, so same-day triggering is fitted as a branching process within each cell and
day: of n events, one must have another cause, and each of the rest may be triggered by any of the n.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import product
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    nth_value,
    pmod,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from tremorlake.functions.events import (
    event_date,
    has_plausible_magnitude,
    has_valid_time_and_position,
)
from tremorlake.functions.geo import grid_index
from tremorlake.functions.times import utc_date
from tremorlake.models import MAX_ITERATIONS
from tremorlake.operators.history import last_deliveries
from tremorlake.operators.keyed import union_all
from tremorlake.schemas import DOUBLE, INT, POSITION_COLUMNS, record
from tremorlake.scratch import materialize
from tremorlake.sources.literals import create_small_df

HORIZON_DAYS = 7
# Lower edges of the magnitude bins after the first. Events without a valid magnitude go in the lowest bin.
MAGNITUDE_BIN_EDGES = (3.0, 5.0)
# Inclusive ranges of days after an event. Each range shares one weight.
LAGS = ((0, 0), (1, 1), (2, 3), (4, 7), (8, 28))
# Cap on one cell's share of the fit, so that a single swarm can't dominate the global triggering weights.
MAX_INFLUENCE = 0.02
# Cap on the branching ratio (direct offspring per event) within the horizon. At 1 or more, a sequence never dies out.
MAX_BRANCHING = 0.95

_CELL_KEY = ("lat_floor", "lon_floor")
_CELLS_PER_RING = (1, 8)
_GLOBAL_CELL_COUNT = 180 * 360
_RINGS = range(len(_CELLS_PER_RING))
_SIZES = range(len(MAGNITUDE_BIN_EDGES) + 1)
_WEIGHT_SHAPE = (len(_RINGS), len(_SIZES), len(LAGS))
_MAX_LAG_DAYS = LAGS[-1][1]
_MAX_FEED_GAP_DAYS = 7

# Initial shares of events attributed to the constant and background terms; the rest is split evenly among the triggers.
_INITIAL_SHARES = (0.01, 0.7)
_MIN_GAIN_PER_EVENT = 2e-4


def daily_counts(events: DataFrame, today: date) -> DataFrame:
    """Count distinct events before ``today`` by grid cell, magnitude bin (``size``) and ``age`` in days."""
    latest = last_deliveries(events, *POSITION_COLUMNS, "time_ms", "magnitude").filter(
        has_valid_time_and_position()
    )
    magnitude = when(has_plausible_magnitude(), col("magnitude"))
    binned = latest.select(
        least(grid_index("latitude", 1), lit(89)).alias("lat_floor"),
        _wrap_longitude(grid_index("longitude", 1)).alias("lon_floor"),
        zeroifnull(
            sum((magnitude >= edge).cast("int") for edge in MAGNITUDE_BIN_EDGES)
        ).alias("size"),
        datediff(lit(today), event_date()).alias("age"),
    )
    return (
        binned.filter(col("age") >= 1)
        .groupBy(binned.columns)
        .agg(F.count("*").alias("events"))
    )


def get_covered_day_offsets(events: DataFrame, today: date) -> list[int]:
    """Return the ages of the days covered by the feed, inferred from arrival dates rather than event volume.

    A day counts as polled if anything arrived on it or the next day, and as backfilled if most of its events arrived
    on one date. Before polling began, coverage stops at the first day that wasn't backfilled or at a week-long gap.
    """
    ages = [datediff(lit(today), day) for day in (event_date(), utc_date("arrived_at"))]
    deliveries = (
        events.filter(has_valid_time_and_position())
        .groupBy(*ages)
        .count()
        .toDF("age", "arrival", "count")
    )
    days = (
        deliveries.groupBy("age")
        .agg(2 * F.max("count") > F.sum("count"), collect_set("arrival"))
        .collect()
    )
    polled = {
        arrival + offset
        for _, _, arrivals in days
        for arrival in arrivals
        for offset in (0, 1)
    }
    covered, first_polled = [], max(polled, default=0)
    for age, is_backfilled, _ in sorted(day for day in days if day.age >= 1):
        if (
            covered
            and age > first_polled
            and (not is_backfilled or age - covered[-1] > _MAX_FEED_GAP_DAYS)
        ):
            break
        if age in polled or is_backfilled:
            covered.append(age)
    return covered


@dataclass(frozen=True)
class TriggerModel:
    """Self-exciting model of daily event counts.

    ``triggered[ring][size][lag]`` is the daily rate that one event adds to one cell of that ring. ``covered`` lists the
    ages of the days covered by the feed; events on other days act as triggers but are not used as observations.
    ``converged`` is false if the fit was still improving when it stopped after ``passes`` iterations.
    """

    covered: list[int]
    size_shares: list[float]
    background_weight: float
    triggered: list[list[list[float]]]
    passes: int = 0
    converged: bool = True

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        max_passes: int = MAX_ITERATIONS,
        covered: Sequence[int] | None = None,
    ) -> Self:
        """Fit the model on materialized ``daily_counts``. ``covered`` defaults to every day in ``counts``.

        Each iteration runs one aggregation over the cell-days that had events.
        """
        influence = _compute_influence_weights(counts)
        grouped = _with_weights(_expand_to_neighbours(counts), influence).groupBy(
            "age", "ring", "size"
        )
        totals = grouped.agg(
            F.sum(col("events") * col("weight")).alias("events")
        ).collect()
        ages = {row.age for row in totals}
        covered = sorted(ages if covered is None else covered)
        if ages.isdisjoint(covered):
            return cls([], [0.0] * len(_SIZES), 0.0, np.zeros(_WEIGHT_SHAPE).tolist())
        by_size = np.array(
            [
                sum(row.events for row in totals if row[1:3] == (0, size))
                for size in _SIZES
            ]
        )

        observations = materialize(_build_observations(counts, covered, influence))
        total_events, clipped_total = observations.agg(
            F.sum("events"), F.sum("quiet_events")
        ).first()
        exposure = np.array(
            [
                _GLOBAL_CELL_COUNT * len(covered),
                clipped_total,
                *_trigger_exposure(totals, covered).flat,
            ]
        )
        weights, iterations, converged = _maximise_likelihood(
            observations, exposure, total_events, max_passes
        )
        triggered = weights[2:].reshape(_WEIGHT_SHAPE).tolist()
        return cls(
            covered,
            (by_size / by_size.sum()).tolist(),
            float(weights[1]),
            triggered,
            iterations,
            converged,
        )

    def forecast(self, counts: DataFrame, today: date) -> DataFrame:
        """Forecast event counts for the week starting ``today``, for cells with or adjacent to recent events."""
        daily_weights = self._weights_by_day()
        cluster_sizes = self._family_sizes()
        gains = [
            (
                ring,
                size,
                age,
                float(
                    daily_weights[ring, size, age : age + HORIZON_DAYS] @ cluster_sizes
                ),
            )
            for ring, size, age in product(_RINGS, _SIZES, range(1, _MAX_LAG_DAYS + 1))
        ]
        gain_table = create_small_df(
            counts.sparkSession, gains, record(ring=INT, size=INT, age=INT, gain=DOUBLE)
        )
        triggers = _expand_to_neighbours(counts).join(
            broadcast(gain_table), ["ring", "size", "age"]
        )

        events = col("events")
        last_week = when((col("ring") == 0) & (col("age") <= HORIZON_DAYS), events)
        background = col("quiet_events") * (
            self.background_weight
            * float(cluster_sizes.sum())
            / max(len(self.covered), 1)
        )
        parts = [
            triggers.select(
                *_CELL_KEY,
                last_week.alias("last_week"),
                (events * col("gain")).alias("triggered"),
            ),
            _clip_daily_counts(counts, self.covered).select(
                *_CELL_KEY, background.alias("background")
            ),
        ]
        sums = [
            zeroifnull(F.sum(name)).alias(f"{name}_events")
            for name in ("last_week", "background", "triggered")
        ]
        week = [
            lit(today).alias("first_day"),
            lit(today + timedelta(days=HORIZON_DAYS - 1)).alias("last_day"),
        ]
        cell_totals = union_all(parts).groupBy(*_CELL_KEY).agg(*week, *sums)
        return cell_totals.withColumn(
            "expected_events", col("background_events") + col("triggered_events")
        )

    def _weights_by_day(self) -> np.ndarray:
        """Expand ``triggered`` from lag ranges to single days, padded with zeros beyond the longest lag."""
        daily_weights = np.zeros(
            (len(_RINGS), len(_SIZES), _MAX_LAG_DAYS + HORIZON_DAYS + 1)
        )
        for index, (first, last) in enumerate(LAGS):
            daily_weights[:, :, first : last + 1] = np.array(self.triggered)[
                :, :, [index]
            ]
        return daily_weights

    def _family_sizes(self) -> np.ndarray:
        """Return the expected cluster size for each forecast day: one event plus its descendants within the horizon.

        The forecast attributes these descendants to the event's own cell.
        """
        offspring = np.einsum(
            "r,s,rsd->d", _CELLS_PER_RING, self.size_shares, self._weights_by_day()
        )
        same_day = np.dot(self.size_shares, np.array(self.triggered)[0, :, 0])
        damping = MAX_BRANCHING / max(
            same_day + offspring[1:HORIZON_DAYS].sum(), MAX_BRANCHING
        )
        offspring = damping * offspring
        same_day = damping * same_day
        cluster_sizes = np.ones(HORIZON_DAYS)
        for day in reversed(range(HORIZON_DAYS)):
            cluster_sizes[day] = (
                1 + offspring[1 : HORIZON_DAYS - day] @ cluster_sizes[day + 1 :]
            ) / (1 - same_day)
        return cluster_sizes


def _wrap_longitude(lon_floor: Column) -> Column:
    return pmod(lon_floor + 180, lit(360)) - 180


def _expand_to_neighbours(df: DataFrame) -> DataFrame:
    """Explode each row to its own cell (``ring`` 0) and the adjacent cells (``ring`` 1)."""
    offsets = explode(lit([-1, 0, 1]))
    north = col("north")
    east = col("east")
    neighbour_columns = {
        "ring": greatest(F.abs(north), F.abs(east)),
        "lat_floor": col("lat_floor") + north,
        "lon_floor": _wrap_longitude(col("lon_floor") + east),
    }
    expanded = (
        df.withColumn("north", offsets)
        .withColumn("east", offsets)
        .withColumns(neighbour_columns)
    )
    return expanded.filter(col("lat_floor").between(-90, 89)).drop("north", "east")


def _compute_influence_weights(counts: DataFrame) -> DataFrame:
    """Compute the sample ``weight`` for cells that would exceed ``MAX_INFLUENCE``, and for their neighbours.

    Events are downweighted rather than dropped, and the cap never falls below the median cell's count. Collecting the
    cell totals is safe because the global grid bounds their number.
    """
    cell_totals = counts.groupBy(*_CELL_KEY).agg(F.sum("events")).collect()
    totals = np.sort([total for *_, total in cell_totals] or [0])
    cap = float(totals[-1])
    while (
        new_cap := max(
            MAX_INFLUENCE * np.minimum(totals, cap).sum(),
            totals[(len(totals) - 1) // 2],
        )
    ) < 0.99 * cap:
        cap = float(new_cap)
    capped_cells = [(*cell, cap / total) for *cell, total in cell_totals if total > cap]
    weights = create_small_df(
        counts.sparkSession,
        capped_cells,
        record(lat_floor=INT, lon_floor=INT, weight=DOUBLE),
    )
    return (
        _expand_to_neighbours(weights)
        .groupBy(*_CELL_KEY)
        .agg(F.min("weight").alias("weight"))
    )


def _with_weights(cells: DataFrame, influence: DataFrame) -> DataFrame:
    return cells.join(broadcast(influence), list(_CELL_KEY), "left").fillna(
        1.0, ["weight"]
    )


def _clip_daily_counts(counts: DataFrame, covered: Sequence[int]) -> DataFrame:
    """Return each covered cell-day with ``quiet_events``: its count, clipped to a bound based on the cell's median.

    The mean of the clipped counts is the cell's background rate, which makes it robust to bursts. Each window partition
    holds at most one row per day.
    """
    cell_days = (
        counts.filter(col("age").isin(covered))
        .groupBy(*_CELL_KEY, "age")
        .agg(F.sum("events").alias("events"))
    )
    by_count_desc = Window.partitionBy(*_CELL_KEY).orderBy(desc("events"))
    all_days = by_count_desc.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    median = zeroifnull(nth_value("events", len(covered) // 2 + 1).over(all_days))
    return cell_days.withColumn(
        "quiet_events", least("events", median + 3 * sqrt(median) + 3)
    )


def _build_observations(
    counts: DataFrame, covered: Sequence[int], influence: DataFrame
) -> DataFrame:
    """Build weighted event counts per cell-day, with features in ``causes``: constant, background and lagged counts.

    The first event of each cell-day gets a separate row, with the same-day features set to zero.
    """
    bin_counts = {
        f"ring_{ring}_size_{size}": when(
            (col("ring") == ring) & (col("size") == size), col("events")
        )
        for ring, size in product(_RINGS, _SIZES)
    }
    pivoted = (
        _expand_to_neighbours(counts)
        .groupBy(*_CELL_KEY, "age")
        .agg(*[F.sum(v).alias(name) for name, v in bin_counts.items()])
    )
    timeline = pivoted.join(
        _clip_daily_counts(counts, covered), [*_CELL_KEY, "age"], "left"
    )
    cell_window = Window.partitionBy(*_CELL_KEY)
    lagged = [
        F.sum(name).over(cell_window.orderBy("age").rangeBetween(*lag))
        for name in bin_counts
        for lag in LAGS
    ]
    # Exclude each day from its own background rate to avoid target leakage.
    background = (F.sum("quiet_events").over(cell_window) - col("quiet_events")) / max(
        len(covered) - 1, 1
    )
    features = array(
        lit(1.0), background, *[zeroifnull(count).cast("double") for count in lagged]
    )
    cell_days = _with_weights(
        timeline.withColumn("causes", features).dropna(subset="events"), influence
    )
    same_day_indices = [2 + index * len(LAGS) for index in range(len(bin_counts))]
    masked_features = transform(
        "causes", lambda x, index: when(index.isin(same_day_indices), 0.0).otherwise(x)
    )
    weight = col("weight")
    clipped_count = (col("weight") * col("quiet_events")).alias("quiet_events")
    first = struct(
        weight.alias("events"), clipped_count, masked_features.alias("causes")
    )
    rest = struct(
        (weight * (col("events") - 1)).alias("events"),
        lit(0.0).alias("quiet_events"),
        "causes",
    )
    return cell_days.select(inline(array(first, rest))).filter(col("events") > 0)


def _trigger_exposure(totals: Sequence[Row], covered: Sequence[int]) -> np.ndarray:
    """Compute each weight's exposure: the covered cell-days it applies to, counted once per triggering event."""
    exposure = np.zeros(_WEIGHT_SHAPE)
    for row in totals:
        days_per_lag = [
            bisect_right(covered, row.age - low) - bisect_left(covered, row.age - high)
            for low, high in LAGS
        ]
        exposure[row.ring, row.size] += row.events * np.array(days_per_lag)
    # Disable same-day triggering between neighbouring cells, which would otherwise explain each other's events.
    exposure[1:, :, 0] = 0
    return exposure


def _maximise_likelihood(
    observations: DataFrame, exposure: np.ndarray, total_events: float, max_passes: int
) -> tuple[np.ndarray, int, bool]:
    """Run EM: attribute events to causes in proportion to their rates, then update each weight to match its share."""
    num_triggers = len(exposure) - len(_INITIAL_SHARES)
    shares = np.array(
        [*_INITIAL_SHARES, *[(1 - sum(_INITIAL_SHARES)) / num_triggers] * num_triggers]
    )
    inverse_exposure = np.divide(
        1, exposure, out=np.zeros_like(exposure), where=exposure > 0
    )
    weights = total_events * shares * inverse_exposure

    update_expr = array(
        *[
            expr(f"sum(events * causes[{index}] / rate)")
            for index in range(len(exposure))
        ]
    )
    log_likelihood_expr = F.sum(col("events") * log("rate"))
    previous_log_likelihood = -np.inf
    for iteration in range(1, max_passes + 1):
        rate = expr(
            " + ".join(
                f"causes[{index}] * {weight!r}D"
                for index, weight in enumerate(weights.tolist())
            )
        )
        update, log_likelihood = (
            observations.withColumn("rate", rate)
            .agg(update_expr, log_likelihood_expr)
            .first()
        )
        weights = weights * np.array(update) * inverse_exposure
        if (
            log_likelihood - previous_log_likelihood
            < _MIN_GAIN_PER_EVENT * total_events
        ):
            return weights, iteration, True
        previous_log_likelihood = log_likelihood
    return weights, max_passes, False
