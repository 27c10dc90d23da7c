"""Train, save and apply models. Where ground truth exists, they are evaluated on a time-based holdout set."""

import logging
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tremorlake.functions.events import event_time
from tremorlake.functions.times import as_utc
from tremorlake.models import MAX_ITERATIONS
from tremorlake.models.blasts import BlastModel, area_under_roc, get_labelled_events
from tremorlake.models.forecast import (
    TriggerModel,
    get_covered_day_offsets,
    daily_counts,
)
from tremorlake.models.temperature import TemperatureModel, observed_temperatures
from tremorlake.models.zones import ZoneModel, get_latest_epicentres
from tremorlake.scratch import materialize
from tremorlake.sources.model_store import save_model

log = logging.getLogger(__name__)

# How much of the most recent data is held out for testing. Blasts are rare, so they need a longer period.
TEMPERATURE_HOLDOUT_PERIOD = timedelta(days=7)
BLAST_HOLDOUT_PERIOD = timedelta(days=14)


@dataclass(frozen=True)
class EvaluationResult:
    """The holdout rows with the model's predictions, and the evaluation metrics."""

    rows: DataFrame
    metrics: dict[str, float | None]


def _log_convergence(name: str, model: ZoneModel | TriggerModel) -> None:
    if model.converged:
        log.info("the %s converged in %d passes", name, model.passes)
    else:
        log.warning(
            "the %s hadn't converged after %d passes; allow more with max_passes",
            name,
            model.passes,
        )


def train_zone_model(
    events: DataFrame, model_path: str, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Train and save the zone model. Returns every event with its assigned zone and that zone's centroid."""
    epicentres = materialize(get_latest_epicentres(events))
    model = ZoneModel.fit(epicentres, max_passes=max_passes)
    _log_convergence("zones", model)
    save_model(events.sparkSession, model, model_path)
    return model.assign(epicentres)


def train_temperature_model(
    records: DataFrame, train_before: datetime, model_path: str
) -> EvaluationResult:
    """Train and save the temperature model. Returns predicted and actual temperatures for the holdout records.

    If there is no training data before ``train_before``, no model is saved and the result is empty.
    """
    observations = materialize(observed_temperatures(records))
    is_train = col("time") < as_utc(train_before)
    model = TemperatureModel.fit(observations.filter(is_train))
    if model is None:
        log.warning(
            "no usable weather record before %s; nothing was learned", train_before
        )
        return EvaluationResult(
            observations.limit(0).withColumn(
                "predicted_temperature", col("temperature_2m")
            ),
            {},
        )
    save_model(records.sparkSession, model, model_path)
    predictions = model.predict(observations.filter(~is_train))
    metrics = model.errors(predictions)
    log.info("held-out error of the temperature model: %s", metrics)
    return EvaluationResult(predictions, metrics)


def train_blast_classifier(
    events: DataFrame, train_before: datetime, model_path: str
) -> EvaluationResult:
    """Train and save the blast classifier. Returns scores and true labels for the holdout events."""
    labelled = materialize(get_labelled_events(events))
    is_train = event_time() < as_utc(train_before)
    model = BlastModel.fit(labelled.filter(is_train))
    save_model(events.sparkSession, model, model_path)
    scored = model.score(labelled.filter(~is_train))
    metrics = {"area_under_roc": area_under_roc(scored)}
    log.info("held-out accuracy of the blast model: %s", metrics)
    return EvaluationResult(scored, metrics)


def forecast_weekly_events(
    events: DataFrame,
    today: date,
    model_path: str,
    max_passes: int = MAX_ITERATIONS,
    since: date | None = None,
) -> DataFrame:
    """Forecast event counts per grid square for the seven days starting ``today``, training on earlier days.

    Rates are estimated over every day from ``since`` onwards. Without ``since``, the days with data coverage are
    inferred from arrival times.
    """
    counts = materialize(daily_counts(events, today))
    covered_offsets = (
        range(1, (today - since).days + 1)
        if since
        else get_covered_day_offsets(events, today)
    )
    model = TriggerModel.fit(counts, max_passes, covered_offsets)
    _log_convergence("forecast", model)
    save_model(events.sparkSession, model, model_path)
    return model.forecast(counts, today)
