"""Classify events as quarry blasts, which are shallow, low in magnitude, and occur during working hours."""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, get, lit, when, zeroifnull

from tremorlake.functions.events import (
    event_time,
    has_plausible_magnitude,
    has_position,
    has_time,
)
from tremorlake.functions.geo import solar_hour
from tremorlake.operators.history import last_deliveries
from tremorlake.schemas import POSITION_COLUMNS

BLAST_TYPE = "quarry blast"

# Bin edges for each feature. Missing values get a separate bin.
_BIN_EDGES = {
    "depth": (-1, 0, 0.5, 1, 1.5, 2, 3, 5, 10),
    "magnitude": (0.5, 1, 1.5, 2, 2.5, 3.5),
    "hour": (6, 8, 9.5, 11, 15, 16.5, 18, 20),
    "nst": (10, 25),
    "rms": (0.15, 0.4),
}
# Weak L2 regularization, applied equally to all bins, keeps the weights of rare bins near zero.
_FIT_PARAMS = {"regParam": 1e-4, "standardization": False, "maxIter": 40}


def get_labelled_events(events: DataFrame) -> DataFrame:
    """Return the latest delivery of each analyst-classified event, with an ``is_blast`` label."""
    latest = last_deliveries(
        events,
        "event_type",
        *POSITION_COLUMNS,
        "depth",
        "time_ms",
        "magnitude",
        "nst",
        "rms",
    )
    labelled = latest.filter(
        col("event_type").isNotNull() & has_position() & has_time()
    )
    return labelled.withColumn("is_blast", col("event_type") == BLAST_TYPE).drop(
        "event_type"
    )


def _bin_features() -> dict[str, Column]:
    """Return each feature's bin index: 0 if missing, otherwise 1 plus the number of edges at or below the value."""
    features = {
        **{name: col(name) for name in _BIN_EDGES},
        "magnitude": when(has_plausible_magnitude(), col("magnitude")),
        "hour": solar_hour(event_time()),
    }
    return {
        name: zeroifnull(
            sum(((features[name] >= edge).cast("int") for edge in edges), lit(1))
        )
        for name, edges in _BIN_EDGES.items()
    }


def _label() -> Column:
    return col("is_blast").cast("double").alias("label")


def _bin_indices(feature: str) -> range:
    return range(len(_BIN_EDGES[feature]) + 2)


@dataclass(frozen=True)
class BlastModel:
    """Logistic regression on binned, one-hot encoded features, with one weight per bin."""

    intercept: float
    weights: dict[str, list[float]]

    @classmethod
    def fit(cls, labelled: DataFrame) -> Self:
        """Count events per bin combination in a single pass, then fit on those counts (at most 30,000 rows)."""
        counts = (
            labelled.withColumns(_bin_features())
            .groupBy(*_BIN_EDGES, "is_blast")
            .count()
        )
        indicators = [
            f"double({name} = {bin_index})"
            for name in _BIN_EDGES
            for bin_index in _bin_indices(name)
        ]
        features = array_to_vector(expr(f"array({', '.join(indicators)})"))
        # Sort the counts so that the fit is exactly reproducible.
        sorted_counts = counts.repartition(1).sortWithinPartitions(*counts.columns)
        train_df = sorted_counts.select(
            features.alias("features"), _label(), "count"
        ).cache()
        try:
            label_counts = dict(train_df.groupBy("label").sum("count").collect())
            if len(label_counts) < 2:
                return cls(
                    math.log(
                        (label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1)
                    ),
                    {},
                )
            model = LogisticRegression(weightCol="count", **_FIT_PARAMS).fit(train_df)
        finally:
            train_df.unpersist()
        weights = iter(model.coefficients.toArray().tolist())
        return cls(
            model.intercept,
            {name: [next(weights) for _ in _bin_indices(name)] for name in _BIN_EDGES},
        )

    def score(self, events: DataFrame) -> DataFrame:
        """Add a ``score`` column with the predicted probability that the event is a blast."""
        bins = _bin_features()
        terms = (
            get(lit(weights), bins[name]) for name, weights in self.weights.items()
        )
        return events.withColumn(
            "score", 1 / (1 + exp(-sum(terms, lit(self.intercept))))
        )


def area_under_roc(predictions: DataFrame) -> float:
    """Return the ROC AUC: the probability that a blast scores higher than a non-blast, counting ties as half."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    return evaluator.evaluate(predictions.select("score", _label()))
