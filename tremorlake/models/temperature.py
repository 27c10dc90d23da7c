"""Predict temperature from position and time, to impute values where a weather lookup failed."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, cos, lit, radians, sin, sqrt, unix_seconds

from tremorlake.functions.geo import has_valid_coordinates, solar_hour
from tremorlake.functions.times import DAY, parse_record_time

_YEAR_SECONDS = 365.2425 * DAY.total_seconds()
# Limits extrapolation from features that barely vary in the training data, such as the season over a few weeks.
_RIDGE_PENALTY = 0.01


def observed_temperatures(records: DataFrame) -> DataFrame:
    """Return the records that are valid for training or evaluation, with a parsed ``time`` column."""
    parsed = records.withColumn("time", parse_record_time(F.col("quake_time")))
    valid = parsed.filter(
        F.col("temperature_2m").isNotNull()
        & has_valid_coordinates()
        & F.col("time").isNotNull()
    )
    return valid.select(
        "enrichment_key", "latitude", "longitude", "time", "temperature_2m"
    )


def _build_features() -> list[Column]:
    """Build Fourier features for climate zones, continents, time of day and each hemisphere's season."""

    def fourier_terms(angle: Column, *harmonics: int) -> list[Column]:
        return [
            trig_fn(angle * harmonic)
            for harmonic in harmonics
            for trig_fn in (sin, cos)
        ]

    latitude = radians("latitude")
    day_angle = solar_hour("time") * (math.tau / 24)
    year_angle = unix_seconds("time") * (math.tau / _YEAR_SECONDS)
    return [
        F.abs(latitude),
        *fourier_terms(latitude, 1, 2, 4),
        *[cos(latitude) * term for term in fourier_terms(radians("longitude"), 1, 2)],
        *fourier_terms(day_angle, 1, 2),
        *[sin(latitude) * term for term in fourier_terms(year_angle, 1)],
    ]


@dataclass(frozen=True)
class TemperatureModel:
    """A ridge regression on ``_build_features``, with the training mean as a baseline."""

    intercept: float
    weights: list[float]
    training_mean: float

    @classmethod
    def fit(cls, observations: DataFrame) -> Self | None:
        """Fit the model, or return None if there are no training rows."""
        mean = observations.agg(avg("temperature_2m")).first()[0]
        if mean is None:
            return None
        training = observations.select(
            array_to_vector(array(*_build_features())).alias("features"),
            "temperature_2m",
        )
        model = LinearRegression(
            labelCol="temperature_2m", regParam=_RIDGE_PENALTY, standardization=False
        ).fit(training)
        return cls(model.intercept, model.coefficients.toArray().tolist(), mean)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_temperature`` to rows with a ``latitude``, ``longitude`` and ``time``."""
        estimate = self.intercept + sum(
            term * weight
            for term, weight in zip(_build_features(), self.weights, strict=True)
        )
        return df.withColumn("predicted_temperature", F.round(estimate, 2))

    def errors(self, predictions: DataFrame) -> dict[str, float | None]:
        """Return the RMSE of the model and of a baseline that always predicts the training mean."""
        estimates = {
            "model_rmse": F.col("predicted_temperature"),
            "mean_rmse": lit(self.training_mean),
        }
        rmse = [
            sqrt(avg((col - F.col("temperature_2m")) ** 2)).alias(name)
            for name, col in estimates.items()
        ]
        return predictions.agg(*rmse).first().asDict()
