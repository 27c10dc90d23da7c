"""Ordinary least squares (OLS) regression of magnitude on weather measures."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, covar_pop

from tremorlake.functions.events import has_plausible_magnitude
from tremorlake.operators.enrich import has_all_measures
from tremorlake.schemas import DOUBLE, GOLD_SCHEMA, LONG, MEASURES, TEXT, record
from tremorlake.sources.literals import create_small_df

TERMS = ("intercept", *MEASURES)

_FIT_SCHEMA = record(
    term=TEXT, coefficient=DOUBLE, std_error=DOUBLE, n=LONG, rmse=DOUBLE
)
# The measures are treated as collinear if the smallest eigenvalue of their correlation matrix is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def magnitude_weather_regression(gold: DataFrame) -> DataFrame:
    """Return each term's coefficient and standard error over deduplicated rows, or nulls if the fit isn't unique.

    The fit only needs the means and covariances, which are computed in a single pass.
    """
    columns = (*MEASURES, "magnitude")
    valid_rows = (
        gold.filter(has_plausible_magnitude() & has_all_measures())
        .select(*GOLD_SCHEMA.names)
        .distinct()
    )
    moments = valid_rows.agg(
        count("*").alias("n"),
        array(*map(avg, columns)).alias("means"),
        array(
            *[covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2)]
        ).alias("covariances"),
        array(*[F.min(name) < F.max(name) for name in MEASURES]).alias("varies"),
    ).first()
    coefficients, std_errors, rmse = _solve_ols(moments) or (
        [None] * len(TERMS),
        [None] * len(TERMS),
        None,
    )
    fit_rows = [
        (*term, moments.n, rmse)
        for term in zip(TERMS, coefficients, std_errors, strict=True)
    ]
    return create_small_df(gold.sparkSession, fit_rows, _FIT_SCHEMA)


def _solve_ols(moments: Row) -> tuple[list[float], list[float], float] | None:
    if moments.n <= len(TERMS) or not all(moments.varies):
        return None
    upper = np.zeros((len(moments.means), len(moments.means)))
    upper[np.triu_indices_from(upper)] = moments.covariances
    covariance = upper + np.triu(upper, 1).T
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    means = np.array(moments.means[:-1])
    scale = np.outer(*[np.sqrt(np.diag(cov_xx))] * 2)
    if np.linalg.eigvalsh(cov_xx / scale)[0] < _COLLINEARITY_TOLERANCE:
        return None

    inverse = np.linalg.inv(cov_xx / scale) / scale
    slopes = inverse @ cov_xy
    mse = max(covariance[-1, -1] - slopes @ cov_xy, 0.0)
    variances = (
        np.array([1 + means @ inverse @ means, *np.diag(inverse)])
        * mse
        / (moments.n - len(TERMS))
    )
    coefficients = np.array([moments.means[-1] - slopes @ means, *slopes])
    return coefficients.tolist(), np.sqrt(variances).tolist(), float(np.sqrt(mse))
