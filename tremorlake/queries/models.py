"""Model training queries. Where a model can be evaluated, it trains on earlier rows and predicts a recent holdout."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tremorlake.models import regression, significance
from tremorlake.plans import training
from tremorlake.plans.training import BLAST_HOLDOUT_PERIOD, TEMPERATURE_HOLDOUT_PERIOD
from tremorlake.queries.replay import SNAPSHOT_TIME, get_or_create_lake
from tremorlake.sources.snapshot import Snapshot


def _model_path(spark: SparkSession, name: str) -> str:
    return f"{get_or_create_lake(spark).models}/{name}"


def magnitude_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a multiple regression of magnitude on temperature, humidity and wind speed."""
    return regression.magnitude_weather_regression(
        Snapshot(spark, data_dir).table("gold_quakes")
    )


def temperature_effect_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether event magnitude or count depends on temperature, controlling for successive confounders."""
    return significance.temperature_effect(
        Snapshot(spark, data_dir).table("gold_quakes")
    )


def epicentre_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events into twenty seismic zones and return each event's zone."""
    return training.train_zone_model(
        Snapshot(spark, data_dir).events(), _model_path(spark, "zones")
    )


def estimate_missing_temperature(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Predict the last week's temperatures from position and time, and return them with the actual values."""
    weather_records = Snapshot(spark, data_dir).table("weather_records")
    evaluation = training.train_temperature_model(
        weather_records,
        now - TEMPERATURE_HOLDOUT_PERIOD,
        _model_path(spark, "temperature"),
    )
    return evaluation.rows.select(
        "enrichment_key", "temperature_2m", "predicted_temperature"
    )


def quarry_blast_classifier(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the predicted quarry blast probability and the analyst's label for each event in the last two weeks."""
    events = Snapshot(spark, data_dir).events()
    evaluation = training.train_blast_classifier(
        events, now - BLAST_HOLDOUT_PERIOD, _model_path(spark, "blasts")
    )
    return evaluation.rows.select("id", "is_blast", "score")


def aftershock_rate_forecast(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Forecast next week's event count per one-degree grid cell, split into background and triggered events."""
    return training.forecast_weekly_events(
        Snapshot(spark, data_dir).events(), now.date(), _model_path(spark, "forecast")
    )
