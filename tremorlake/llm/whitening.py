"""PCA whitening of embeddings without materializing the covariance matrix.

Vectors are quantised to integers and deduplicated before fitting, so duplicates carry no extra weight. They are stored
as dense blocks. For each covariance product the eigensolver requests, every task centres its blocks and computes
``X.T @ (X @ V)``, and the small partial results are summed by tree aggregation. Memory usage is linear in the number
of dimensions rather than quadratic, and independent of the row count.
"""

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrow_udf,
    col,
    concat,
    floor,
    forall,
    lit,
    posexplode,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zeroifnull,
    zip_with,
)

from tremorlake.functions.binding import let
from tremorlake.llm.jacobi_davidson import SolverConfig, largest_eigenpairs
from tremorlake.llm.words import lengths_to_offsets
from tremorlake.scratch import materialize, temporary_results

GRID_STEPS = 256
COMPONENTS = 4

_BLOCK_ENTRIES = 1_000_000
_SUMS_AT_ONCE = 64


@dataclass(frozen=True)
class Mean:
    """The exact mean of ``n`` vectors, stored as per-dimension ``sums``."""

    n: int
    sums: tuple[int, ...]

    @cached_property
    def _parts(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as doubles plus rounding residuals, to keep precision when the mean dwarfs the variance."""
        means = [Fraction(total, self.n) for total in self.sums]
        return np.array(means, float), np.array(
            [mean - Fraction(float(mean)) for mean in means], float
        )

    def centre(self, vectors: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(vectors), len(self.sums)))
        padded[:, : vectors.shape[1]] = vectors[:, : len(self.sums)]
        for part in self._parts:
            padded -= part
        return padded


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    The columns of ``components`` are unit vectors in descending order of ``variances``, each signed so that its
    largest-magnitude entry is positive. ``identity_error`` is the maximum absolute difference between the whitened
    covariance of the training data and the identity matrix.
    """

    mean: Mean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / (self.total_variance or 1)


def quantise(embeddings: DataFrame, steps: int = GRID_STEPS) -> DataFrame:
    """Return ``vec_id`` and ``vector``, which is ``embedding`` scaled by ``steps`` and floored to 64-bit integers.

    Rows are dropped if the embedding is null or contains a null, NaN or infinite value. Out-of-range values are clamped
    to the 64-bit range. Duplicate rows and null IDs are kept, and extra columns are ignored regardless of name.
    """
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x) < math.inf)
    vector = transform(embedding, lambda x: floor(x * steps))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def fit_whitening(
    vectors: DataFrame,
    n_components: int = COMPONENTS,
    config: SolverConfig = SolverConfig(),
) -> WhiteningModel:
    """Fit a whitening model on the distinct integer ``vector`` values, using the population covariance (divisor n).

    Shorter vectors are zero-padded. Zero-variance directions can't be whitened, so the model has fewer than
    ``n_components`` components if the data has lower rank, and none for a single vector or empty input. Components
    with equal variance form an arbitrary orthonormal basis of their eigenspace.
    """
    with temporary_results(vectors.sparkSession):
        blocks = materialize(_distinct_blocks(vectors))
        mean = _compute_mean(blocks)
        n_partitions = blocks.rdd.getNumPartitions()
        if not mean.sums:
            return WhiteningModel(mean, np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)

        def compute_average(term: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
            return (
                _sum_over_blocks(
                    blocks, n_partitions, lambda block: term(mean.centre(block))
                )
                / mean.n
            )

        def multiply_covariance(columns: np.ndarray) -> np.ndarray:
            return compute_average(lambda centred: centred.T @ (centred @ columns))

        eigenpairs = largest_eigenpairs(
            multiply_covariance, len(mean.sums), n_components, config
        )
        pivots = np.take_along_axis(
            eigenpairs.vectors, np.abs(eigenpairs.vectors).argmax(axis=0)[None], axis=0
        )
        components = eigenpairs.vectors * np.sign(pivots)
        whitening_matrix = components / np.sqrt(eigenpairs.values)

        def compute_moments(centred: np.ndarray) -> np.ndarray:
            whitened = centred @ whitening_matrix
            return np.append(whitened.T @ whitened, np.square(centred).sum())

        *covariance, trace = compute_average(compute_moments)
    identity_error = np.abs(covariance - np.eye(len(eigenpairs.values)).ravel()).max(
        initial=0
    )
    return WhiteningModel(
        mean, components, eigenpairs.values, float(trace), float(identity_error)
    )


def whiten(vectors: DataFrame, model: WhiteningModel) -> DataFrame:
    """Add or replace ``whitened``: the centred ``vector`` projected onto each component and scaled to unit variance.

    Rows are projected independently, without a shuffle. Entries beyond the fitted dimensions are ignored, and a null
    vector yields null.
    """
    mean = model.mean
    whitening_matrix = model.components / np.sqrt(model.variances)

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        projected = np.concatenate(
            [mean.centre(block) @ whitening_matrix for block in _dense_blocks(batch)]
        )
        offsets = lengths_to_offsets(
            np.full(len(batch), whitening_matrix.shape[1])
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, projected.ravel(), mask=batch.is_null()
        )

    return vectors.withColumn("whitened", project("vector"))


def scaled_deviation(mean: Mean) -> Column:
    """Return the squared distance from ``vector`` to the mean, multiplied by n^2 so that it is an exact integer.

    The result is null if it overflows 38 digits.
    """
    dtype = "decimal(38, 0)"

    def square_diff(entry: Column, total: Column) -> Column:
        difference = try_subtract(
            try_multiply(zeroifnull(entry).cast(dtype), lit(mean.n)), total
        )
        return let(difference, lambda value: try_multiply(value, value))

    sums = lit([str(total) for total in mean.sums]).cast(f"array<{dtype}>")
    return aggregate(
        zip_with("vector", sums, square_diff),
        lit(0).cast(dtype),
        lambda acc, x: try_add(acc, x),
    )


def _distinct_blocks(vectors: DataFrame) -> DataFrame:
    """Deduplicate the vectors and pack them into matrices of the narrowest integer dtype, with exact column sums."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            block for batch in batches for block in _dense_blocks(batch["vector"])
        ):
            high_low = zip(
                (block >> 32).sum(axis=0).tolist(),
                (block & 0xFFFFFFFF).sum(axis=0).tolist(),
                strict=True,
            )
            sums = pa.array(
                [[Decimal((high << 32) + low) for high, low in high_low]],
                pa.list_(pa.decimal128(38, 0)),
            )
            downcast = block.astype(
                np.min_scalar_type(min(block.min(initial=-1), ~block.max(initial=0)))
            )
            yield pa.record_batch(
                {
                    "matrix": [_serialize_matrix(downcast)],
                    "n": [len(block)],
                    "sums": sums,
                }
            )

    n_dims = vectors.agg(F.max(size("vector"))).first()[0] or 0
    padded = concat(
        "vector", array_repeat(lit(0).cast("long"), n_dims - size("vector"))
    )
    distinct_vectors = vectors.select(padded.alias("vector")).dropna().distinct()
    return distinct_vectors.mapInArrow(
        pack_blocks, "matrix binary, n long, sums array<decimal(38, 0)>"
    )


def _compute_mean(blocks: DataFrame) -> Mean:
    exploded = blocks.select(
        posexplode(concat(array(col("n").cast("decimal(38, 0)")), "sums"))
    )
    totals = [
        int(total) for _, total in sorted(exploded.groupBy("pos").sum("col").collect())
    ] or [0]
    return Mean(totals[0], tuple(totals[1:]))


def _sum_over_blocks(
    blocks: DataFrame, n_partitions: int, term: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``term`` over all blocks by tree aggregation, so no task or driver merges more than a few dozen results."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(
            term(_deserialize_matrix(matrix.as_py()))
            for batch in batches
            for matrix in batch["matrix"]
        )
        if np.ndim(total):
            yield pa.record_batch({"matrix": [_serialize_matrix(total)]})

    partial_sums = blocks.select("matrix").mapInArrow(sum_partition, "matrix binary")
    if n_partitions <= _SUMS_AT_ONCE:
        return sum(_deserialize_matrix(row.matrix) for row in partial_sums.collect())
    n_reducers = math.ceil(n_partitions / _SUMS_AT_ONCE)
    return _sum_over_blocks(
        partial_sums.repartition(n_reducers), n_reducers, np.asarray
    )


def _dense_blocks(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Convert an Arrow list array to dense matrices of bounded size, with one zero-padded row per vector."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    n_dims = lengths.max(initial=0)
    rows_per_block = max(_BLOCK_ENTRIES // max(n_dims, 1), 1)
    for start in range(0, len(vectors), rows_per_block):
        mask = np.arange(n_dims) < lengths[start : start + rows_per_block, None]
        block = np.zeros(mask.shape, np.int64)
        block[mask] = vectors.slice(start, rows_per_block).flatten().to_numpy()
        yield block


def _serialize_matrix(matrix: np.ndarray) -> bytes:
    np.save(stream := io.BytesIO(), matrix)
    return stream.getvalue()


def _deserialize_matrix(stored: bytes) -> np.ndarray:
    return np.load(io.BytesIO(stored))
