"""Cluster epicentres into seismic zones with spherical k-means, so that a zone can cross the date line."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, get, lit

from tremorlake.functions.geo import has_valid_coordinates, to_cartesian, grid_index
from tremorlake.models import MAX_ITERATIONS
from tremorlake.operators.history import last_deliveries

ZONE_COUNT = 20

_SEED_CELL_DEGREES = 10
_MIN_GAIN = 0.002
# Coordinates are summed in fixed point at this precision, so the centroids don't depend on row order.
_TOLERANCE = 1e-12


def get_latest_epicentres(events: DataFrame) -> DataFrame:
    """Return the most recently delivered position of each event, dropping invalid coordinates."""
    return last_deliveries(events, "latitude", "longitude").filter(
        has_valid_coordinates()
    )


@dataclass(frozen=True)
class ZoneModel:
    """Zone centroids as ``(latitude, longitude)``, and whether the fit ``converged`` after ``passes`` iterations."""

    centres: list[list[float]]
    passes: int = 0
    converged: bool = True

    @classmethod
    def fit(
        cls,
        positions: DataFrame,
        count: int = ZONE_COUNT,
        max_passes: int = MAX_ITERATIONS,
    ) -> Self:
        """Run k-means, seeded with the centres of the ten-degree grid cells that have the most events.

        Each iteration runs one aggregation over ``positions``, so it should be materialized first.
        """
        cell_counts = positions.groupBy(
            *[
                grid_index(name, _SEED_CELL_DEGREES).alias(name)
                for name in ("latitude", "longitude")
            ]
        ).count()
        seed_cells = cell_counts.orderBy(desc("count"), "latitude", "longitude").take(
            count
        )
        if not seed_cells:
            return cls([])
        centroids = _to_vectors(
            (np.array([row[:2] for row in seed_cells]) + 0.5) * _SEED_CELL_DEGREES
        )

        points = positions.withColumns(to_cartesian())
        sums = [
            F.sum((col(axis) / _TOLERANCE).cast("long").cast("decimal(14,0)"))
            for axis in "xyz"
        ]
        previous_cost = np.inf
        for iteration in range(1, max_passes + 1):
            zones = sorted(
                points.groupBy(_nearest_centroid(centroids).alias("zone"))
                .agg(F.count("*"), *sums)
                .collect()
            )
            centroids = centroids[[row.zone for row in zones]]
            totals = np.array([row[2:] for row in zones], dtype=float) * _TOLERANCE
            cost = 2 * max(sum(row[1] for row in zones) - (totals * centroids).sum(), 0)
            converged = bool(cost >= previous_cost * (1 - _MIN_GAIN))
            if converged or iteration == max_passes:
                break
            previous_cost = cost
            norms = np.linalg.norm(totals, axis=1, keepdims=True)
            centroids = np.divide(totals, norms, out=centroids, where=norms > 0)
        return cls(_to_degrees(centroids).tolist(), iteration, converged)

    def assign(self, positions: DataFrame) -> DataFrame:
        """Add the nearest ``zone`` and its centroid to rows with coordinates, or nulls if the model has no zones."""
        zone = (
            _nearest_centroid(_to_vectors(np.array(self.centres)))
            if self.centres
            else lit(None).cast("int")
        )
        assigned = (
            positions.withColumns(to_cartesian()).withColumn("zone", zone).drop(*"xyz")
        )
        return assigned.withColumns(
            {
                name: get(
                    lit([centre[index] for centre in self.centres]).cast(
                        "array<double>"
                    ),
                    "zone",
                )
                for index, name in enumerate(("centre_latitude", "centre_longitude"))
            }
        )


def _nearest_centroid(centroids: np.ndarray) -> Column:
    """Return the index of the nearest centroid, which on the unit sphere is the one with the largest dot product."""
    dot_products = ", ".join(
        f"{x!r}D * x + {y!r}D * y + {z!r}D * z" for x, y, z in centroids.tolist()
    )
    return expr(
        f"int(array_position(array({dot_products}), array_max(array({dot_products}))) - 1)"
    )


def _to_vectors(degrees: np.ndarray) -> np.ndarray:
    latitude, longitude = np.radians(degrees).T
    cos_latitude = np.cos(latitude)
    return np.column_stack(
        [
            cos_latitude * np.cos(longitude),
            cos_latitude * np.sin(longitude),
            np.sin(latitude),
        ]
    )


def _to_degrees(vectors: np.ndarray) -> np.ndarray:
    x, y, z = vectors.T
    return np.degrees(
        np.column_stack([np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)])
    )
