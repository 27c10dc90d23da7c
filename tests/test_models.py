"""Tests for the models against reference computations, holdout sets, and synthetic data with known ground truth."""

import math
from collections import Counter
from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, upper, when

from tests.support import (
    NOW,
    TODAY,
    parse_utc,
    bag,
    events,
    feature,
    make_df,
    layer_row,
    ms,
    tuples,
    weather_record,
)
from tremorlake.functions.events import event_time
from tremorlake.models.blasts import BlastModel
from tremorlake.models.forecast import (
    TriggerModel,
    get_covered_day_offsets,
    daily_counts,
)
from tremorlake.models.regression import magnitude_weather_regression
from tremorlake.models.significance import temperature_effect
from tremorlake.models.temperature import TemperatureModel
from tremorlake.models.zones import ZoneModel
from tremorlake.operators.ingest import extract_event_fields
from tremorlake.plans import training
from tremorlake.schemas import (
    GOLD_SCHEMA,
    MEASURES,
    RAW_QUAKE_SCHEMA,
    WEATHER_RECORD_SCHEMA,
)
from tremorlake.sources.model_store import load_model
from tremorlake.sources.snapshot import Snapshot

DAY_MS = 86_400_000


@pytest.fixture
def model_path(tmp_path) -> str:
    return str(tmp_path / "model")


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_regression_matches_numpy_least_squares(spark, request, data):
    gold_df = Snapshot(spark, request.getfixturevalue(data)).table("gold_quakes")
    valid_df = (
        gold_df.distinct()
        .filter("magnitude BETWEEN -3 AND 10")
        .select(lit(1.0).alias("one"), *MEASURES, "magnitude")
    )
    samples = np.array(tuples(valid_df.dropna()))
    design_matrix = samples[:, :-1]
    magnitudes = samples[:, -1]
    count = len(samples)
    coefficients, (rss,), _, _ = np.linalg.lstsq(design_matrix, magnitudes)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design_matrix.T @ design_matrix)) * rss / (count - 4)
    )
    expected = np.column_stack(
        [coefficients, std_errors, [count] * 4, [math.sqrt(rss / count)] * 4]
    )
    assert np.array(
        [row[1:] for row in magnitude_weather_regression(gold_df).collect()]
    ) == pytest.approx(expected, rel=1e-8)


@pytest.mark.parametrize(
    ("count", "wind"),
    [(4, lambda n: n**3), (20, lambda n: 0.1), (20, lambda n: 0.3 * n - 0.7 * n**2)],
)
def test_regression_returns_nulls_for_degenerate_fit(spark, count, wind):
    rows = [
        layer_row(temperature_2m=n, relative_humidity_2m=n**2, wind_speed_10m=wind(n))
        for n in map(float, range(count))
    ]
    fit_df = magnitude_weather_regression(make_df(spark, rows, GOLD_SCHEMA))
    assert (
        tuples(fit_df, "coefficient", "std_error", "n", "rmse")
        == [(None, None, count, None)] * 4
    )


def unit_vectors(degrees) -> np.ndarray:
    latitude, longitude = np.radians(np.array(degrees, dtype=float)).T
    return np.column_stack(
        [
            np.cos(latitude) * np.cos(longitude),
            np.cos(latitude) * np.sin(longitude),
            np.sin(latitude),
        ]
    )


def distances(positions, centroids) -> np.ndarray:
    return np.linalg.norm(
        unit_vectors(positions)[:, None] - unit_vectors(centroids), axis=2
    )


@pytest.mark.parametrize("data", ["sample_dir", "odd_dir"])
def test_zone_model_assigns_nearest_centroid_and_beats_densest_cell_baseline(
    spark, request, model_path, data
):
    quakes_df = Snapshot(spark, request.getfixturevalue(data)).events()
    zoned_df = training.train_zone_model(quakes_df, model_path)
    rows = np.array(tuples(zoned_df.drop("id")))
    positions = rows[:, :2]
    zones = rows[:, 2].astype(int)
    centroids = load_model(spark, ZoneModel, model_path).centres
    assert set(zones) == set(range(len(centroids))) and len(centroids) <= 20
    assert np.array(centroids)[zones].tolist() == rows[:, 3:].tolist()
    centroid_distances = distances(positions, centroids)
    assert centroid_distances[np.arange(len(zones)), zones] == pytest.approx(
        centroid_distances.min(axis=1), abs=1e-7
    )

    cell_counts = Counter(map(tuple, positions // 10))
    baseline_centroids = (
        np.array(sorted(cell_counts, key=lambda cell: (-cell_counts[cell], cell))[:20])
        * 10
        + 5
    )
    assert (centroid_distances.min(axis=1) ** 2).sum() < (
        distances(positions, baseline_centroids).min(axis=1) ** 2
    ).sum()
    assert bag(training.train_zone_model(quakes_df.repartition(5), model_path)) == bag(
        zoned_df
    )


def test_zone_can_span_antimeridian(spark):
    positions_df = events(
        spark, [feature(position=(longitude, 0.0)) for longitude in (179.0, -179.0)]
    )
    [(latitude, longitude)] = ZoneModel.fit(positions_df, count=1).centres
    assert (latitude, abs(longitude)) == pytest.approx((0, 180))


def test_temperature_model_beats_baseline_without_holdout_leakage(
    spark, sample_dir, model_path
):
    weather_df = Snapshot(spark, sample_dir).table("weather_records")
    cutoff = parse_utc("2024-01-24")
    evaluation = training.train_temperature_model(weather_df, cutoff, model_path)
    actual, predicted = np.array(
        tuples(evaluation.rows, "temperature_2m", "predicted_temperature")
    ).T
    assert evaluation.metrics["model_rmse"] == pytest.approx(
        np.sqrt(np.mean((actual - predicted) ** 2))
    )
    assert evaluation.metrics["model_rmse"] < 0.4 * evaluation.metrics["mean_rmse"]

    columns = ("enrichment_key", "predicted_temperature")
    predictions = bag(evaluation.rows, *columns)
    loaded_model = load_model(spark, TemperatureModel, model_path)
    assert (
        bag(loaded_model.predict(evaluation.rows.drop("temperature_2m")), *columns)
        == predictions
    )
    temperature = col("temperature_2m")
    perturbed_df = weather_df.withColumn(
        "temperature_2m",
        when(col("quake_time") >= "2024-01-24", -temperature).otherwise(temperature),
    )
    assert (
        bag(
            training.train_temperature_model(perturbed_df, cutoff, model_path).rows,
            *columns,
        )
        == predictions
    )


@pytest.mark.parametrize(
    ("training_rows", "predictions"), [(0, []), (1, [(4.0,)]), (3, [(4.0,)])]
)
def test_temperature_model_handles_empty_or_tiny_training_set(
    spark, model_path, training_rows, predictions
):
    rows = [weather_record(temperature_2m=4.0)] * training_rows + [
        weather_record(time="2024-01-30T00:00:00")
    ]
    evaluation = training.train_temperature_model(
        make_df(spark, rows, WEATHER_RECORD_SCHEMA), parse_utc("2024-01-24"), model_path
    )
    assert tuples(evaluation.rows, "predicted_temperature") == predictions


def test_blast_classifier_separates_classes_without_holdout_leakage(
    spark, sample_dir, model_path
):
    quakes_df = Snapshot(spark, sample_dir).events()
    cutoff = parse_utc("2024-01-17")
    evaluation = training.train_blast_classifier(quakes_df, cutoff, model_path)
    labels, scores = np.array(tuples(evaluation.rows, "is_blast", "score")).T
    margins = scores[labels == 1][:, None] - scores[labels == 0]
    assert evaluation.metrics["area_under_roc"] == pytest.approx(
        np.mean(np.sign(margins)) / 2 + 0.5
    )
    assert (
        evaluation.metrics["area_under_roc"] > 0.93
        and 0 <= scores.min() <= scores.max() <= 1
    )

    scored_rows = bag(evaluation.rows, "id", "score")
    assert (
        bag(
            load_model(spark, BlastModel, model_path).score(evaluation.rows),
            "id",
            "score",
        )
        == scored_rows
    )
    event_type = col("event_type")
    perturbed_df = quakes_df.withColumn(
        "event_type",
        when(event_time() >= cutoff, upper(event_type)).otherwise(event_type),
    )
    assert (
        bag(
            training.train_blast_classifier(
                perturbed_df.repartition(3), cutoff, model_path
            ).rows,
            "id",
            "score",
        )
        == scored_rows
    )


def test_blast_classifier_handles_single_class_training_set(spark, model_path):
    quakes_df = events(
        spark,
        [
            feature("a", type="earthquake"),
            feature("b", "2024-01-30", mag=None, type="quarry blast"),
        ],
    )
    [(label, score)] = tuples(
        training.train_blast_classifier(
            quakes_df, parse_utc("2024-01-17"), model_path
        ).rows,
        "is_blast",
        "score",
    )
    assert label and 0 < score < 0.5


def make_confounded_gold(spark, magnitude_effect: float, rate_effect: float):
    """Build gold data with higher magnitudes in warm regions, aftershocks of each day's first event, and every row duplicated."""
    rng, rows = np.random.default_rng(1), []
    for region in range(40):
        for day in range(1, 29):
            temperature_anomaly = rng.normal(0, 4)
            for event_index in range(
                rng.poisson(3 * math.exp(rate_effect * temperature_anomaly))
            ):
                time = f"2024-01-{day:02d} 12:{event_index:02d}"
                values = {
                    "latitude": 5.0 * (region % 10) + event_index / 8,
                    "longitude": 30.0 * (region // 10),
                    "temperature_2m": region + temperature_anomaly,
                    "magnitude": region / 20
                    + magnitude_effect * temperature_anomaly
                    + rng.normal(0, 0.5),
                }
                rows += [
                    layer_row(
                        f"{region}-{shock_index}", f"{time}:{shock_index:02d}", **values
                    )
                    for shock_index in range(1 if event_index else 4)
                ] * 2
    return make_df(spark, rows, GOLD_SCHEMA)


@pytest.mark.parametrize(
    ("size_effect", "rate_effect"), [(0.0, 0.0), (0.03, 0.0), (0.0, 0.06)]
)
def test_only_true_temperature_effect_is_significant_after_adjustment(
    spark, size_effect, rate_effect
):
    *unadjusted, magnitude_result, rate_result = results = temperature_effect(
        make_confounded_gold(spark, size_effect, rate_effect)
    ).collect()
    assert all(result.p_value < 1e-6 for result in unadjusted)
    assert (
        results[0].observations
        == 2 * results[1].observations
        > 2 * results[2].observations
    )
    assert (magnitude_result.significant, rate_result.significant) == (
        size_effect > 0,
        rate_effect > 0,
    )
    assert magnitude_result.slope_per_degree == pytest.approx(size_effect, abs=0.007)


def test_significance_is_null_for_constant_temperature(spark):
    rows = [
        layer_row(str(n), latitude=float(n), magnitude=n / 10, temperature_2m=0.1)
        for n in range(30)
    ]
    assert (
        tuples(
            temperature_effect(make_df(spark, rows, GOLD_SCHEMA)),
            "p_value",
            "significant",
        )
        == [(None, None)] * 5
    )


STRONG_EVENT_PROBABILITY = 0.015
AFTERSHOCKS_BY_LAG = {1: 20, 2: 10, 3: 10}


def make_synthetic_catalog() -> tuple[list[dict], dict[tuple, float]]:
    """Return 60 days of constant-rate background and rare strong events, and each grid cell's true expected count for next week."""
    rng, quakes, ground_truth = np.random.default_rng(2), [], {}

    def expected_aftershocks_next_week(day: int) -> int:
        return sum(
            mean for lag, mean in AFTERSHOCKS_BY_LAG.items() if 0 <= day + lag < 7
        )

    for cell_index in range(150):
        cell, rate = (cell_index % 30 * 3 - 45, cell_index * 2 - 151), 0.3 * (
            1 + cell_index % 4
        )
        ground_truth[cell] = sum(
            rate + STRONG_EVENT_PROBABILITY * (1 + expected_aftershocks_next_week(day))
            for day in range(7)
        )
        for day in range(-60, 0):
            quakes += [(day, cell, 2.0)] * rng.poisson(rate)
            if rng.random() < STRONG_EVENT_PROBABILITY:
                ground_truth[cell] += expected_aftershocks_next_week(day)
                quakes.append((day, cell, 6.0))
                for lag, mean in AFTERSHOCKS_BY_LAG.items():
                    quakes += [(day + lag, cell, 2.0)] * rng.poisson(mean)
    noon_ms = ms("2024-01-31 12:00")
    features = [
        feature(
            str(event_index),
            noon_ms + day * DAY_MS,
            (longitude + 0.5, latitude + 0.5),
            magnitude,
        )
        for event_index, (day, (latitude, longitude), magnitude) in enumerate(quakes)
    ]
    return features, ground_truth


def test_forecast_recovers_trigger_rates_and_beats_baselines(spark, model_path):
    catalog, ground_truth = make_synthetic_catalog()
    quakes_df = events(
        spark, catalog + catalog[:100] + [feature(None), feature("lost", position=None)]
    )
    forecast = training.forecast_weekly_events(quakes_df, TODAY, model_path).collect()
    same_cell_rates, adjacent_cell_rates = np.array(
        load_model(spark, TriggerModel, model_path).triggered
    )
    assert (
        same_cell_rates[2] == pytest.approx([0, 20, 10, 0, 0], abs=3)
        and adjacent_cell_rates.max() < 0.01
    )

    def count_recent_events(days: int) -> np.ndarray:
        end_ms = ms("2024-01-31")
        recent_events = (
            event
            for event in catalog
            if end_ms - days * DAY_MS <= event["properties"]["time"] < end_ms
        )
        counts = Counter(
            tuple(map(math.floor, reversed(event["geometry"]["coordinates"])))
            for event in recent_events
        )
        return np.array([counts[row[:2]] for row in forecast])

    true_means = np.array([ground_truth.get(row[:2], 0) for row in forecast])
    predicted = np.array([row.expected_events for row in forecast])
    assert [row.last_week_events for row in forecast] == count_recent_events(7).tolist()
    assert predicted.sum() == pytest.approx(true_means.sum(), rel=0.15)
    for baseline in (count_recent_events(7), count_recent_events(60) * 7 / 60):
        assert ((true_means - predicted) ** 2).sum() < 0.7 * (
            (true_means - baseline) ** 2
        ).sum()


def test_forecast_beats_baselines_on_holdout_week(spark, sample_dir, model_path):
    quakes_df = Snapshot(spark, sample_dir).events()
    holdout_start = TODAY - timedelta(days=7)
    forecast = {
        row[:2]: row.expected_events
        for row in training.forecast_weekly_events(
            quakes_df, holdout_start, model_path
        ).collect()
    }
    counts = daily_counts(quakes_df, TODAY).collect()
    max_age = max(row.age for row in counts)

    def weekly_mean(first_age: int, last_age: int) -> Counter:
        means = Counter()
        for row in counts:
            means[row[:2]] += (
                row.events
                * 7
                / (last_age - first_age + 1)
                * (first_age <= row.age <= last_age)
            )
        return means

    def squared_error(predicted) -> float:
        actual = weekly_mean(1, 7)
        return sum(
            (actual[cell] - predicted.get(cell, 0)) ** 2
            for cell in {*actual, *predicted}
        )

    assert squared_error(forecast) < min(
        squared_error(weekly_mean(8, 14)), squared_error(weekly_mean(8, max_age))
    )


def test_forecast_uses_only_past_events_and_wraps_at_antimeridian(spark):
    times = [NOW - timedelta(days=1), NOW, NOW - timedelta(days=400)]
    counts_df = daily_counts(
        events(
            spark, [feature(str(t), str(t)[:19], (180.0, 90.0), None) for t in times]
        ),
        TODAY,
    )
    assert bag(counts_df) == [(89, -180, 0, 1, 1), (89, -180, 0, 400, 1)]
    cells = bag(
        TriggerModel.fit(counts_df).forecast(counts_df, TODAY), "lat_floor", "lon_floor"
    )
    assert cells == [
        (latitude, longitude)
        for latitude in (88, 89)
        for longitude in (-180, -179, 179)
    ]


def test_forecast_is_robust_to_single_old_outlier(spark, sample_dir, model_path):
    quakes_df = Snapshot(spark, sample_dir).events()
    with_outlier_df = quakes_df.unionByName(
        events(spark, [feature("stray", "2023-02-05 12:00:00")])
    )
    baseline_totals, outlier_totals = (
        training.forecast_weekly_events(df, TODAY, model_path)
        .groupBy()
        .sum("background_events", "expected_events")
        .first()
        for df in (quakes_df, with_outlier_df)
    )
    assert tuple(outlier_totals) == pytest.approx(tuple(baseline_totals), rel=0.01)


def test_distant_swarm_preserves_day_coverage_and_barely_affects_other_cells(
    spark, model_path
):
    rng = np.random.default_rng(4)
    noon_ms = ms("2024-01-31 12:00")
    age_longitude_pairs = [
        (age, 4.0 * int(cell))
        for age in range(1, 61)
        for cell in rng.integers(0, 40, 100)
    ]
    background = [
        feature(str(n), noon_ms - age * DAY_MS, (longitude, 10.5))
        for n, (age, longitude) in enumerate(age_longitude_pairs)
    ]
    swarm = [
        feature(f"s{n}", noon_ms - 20 * DAY_MS, (-100.5, -40.5)) for n in range(7_000)
    ]
    forecasts = (
        training.forecast_weekly_events(events(spark, rows), TODAY, model_path)
        for rows in (background, background + swarm)
    )
    baseline_total, total_with_swarm = (
        df.filter("lat_floor > 0").groupBy().sum("expected_events").first()[0]
        for df in forecasts
    )
    assert load_model(spark, TriggerModel, model_path).covered == list(range(1, 61))
    assert baseline_total == pytest.approx(
        700, rel=0.05
    ) and total_with_swarm == pytest.approx(baseline_total, rel=0.05)


def test_covered_days_are_derived_from_arrival_times(spark):
    # Each pair is (days since the event, days since its arrival).
    polled = [(1, 0), (2, 2), (6, 5), (7, 6)]
    backfilled = [(3, 0), (8, 6), (9, 6)]
    late_arrivals = [(10, 2), (10, 5), (11, 6)]
    rows = [
        {
            **feature(time=ms("2024-01-31") - event_age * DAY_MS),
            "arrived_at": NOW - timedelta(days=arrival_age),
        }
        for event_age, arrival_age in polled + backfilled + late_arrivals
    ]
    assert get_covered_day_offsets(
        extract_event_fields(make_df(spark, rows, RAW_QUAKE_SCHEMA)), TODAY
    ) == [1, 2, 3, 6, 7, 8, 9]


def test_fit_recovers_same_day_trigger_rate_and_reports_non_convergence(spark):
    rng, rows = np.random.default_rng(3), []
    for cell, age in product(range(0, 160, 4), range(1, 61)):
        total = generation_size = rng.poisson(0.6)
        while generation_size := rng.poisson(0.4 * generation_size):
            total += generation_size
        rows += [(0, cell, 0, age, int(total))] * bool(total)
    counts_df = spark.createDataFrame(
        rows, "lat_floor int, lon_floor int, size int, age int, events long"
    )
    model = TriggerModel.fit(counts_df)
    assert model.converged and model.triggered[0][0][0] == pytest.approx(0.4, abs=0.05)
    assert not TriggerModel.fit(counts_df, max_passes=2).converged
    positions_df = spark.createDataFrame(
        [(1.0, 2.0), (3.0, 4.0)], "latitude double, longitude double"
    )
    assert [
        ZoneModel.fit(positions_df, max_passes=passes).converged for passes in (1, 9)
    ] == [False, True]
