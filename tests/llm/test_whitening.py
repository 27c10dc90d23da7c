import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import read_rows, table
from tests.support import settings
from tremorlake.llm import queries, whitening
from tremorlake.llm.jacobi_davidson import SolverConfig, largest_eigenpairs, minres
from tremorlake.llm.whitening import fit_whitening, quantise, scaled_deviation, whiten

SPECTRA = {
    "clustered": 1 + np.linspace(0.2, 0, 400),
    "decaying": 0.8 ** np.arange(400),
    "ties": np.array([5, 5, 5, 2, 2, 2, *[1] * 100]),
    "graded": np.array([1e12, 3, 2, 1e-3, *[1e-4] * 60]),
    "two directions": np.array([7, 3, *[0] * 40]),
    "none": np.zeros(9),
    "few dimensions": np.array([2, 1]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    """Return a matrix A whose Gram matrix `A.T @ A` has the given eigenvalues."""
    return (
        np.sqrt(eigenvalues)[:, None]
        * np.linalg.qr(np.random.default_rng(1).normal(size=(len(eigenvalues),) * 2))[0]
    )


def embeddings(spark, vectors, ids=None):
    columns = {
        "vec_id": pa.array(ids or range(len(vectors)), pa.int64()),
        "embedding": pa.array(vectors, pa.list_(pa.float64())),
    }
    return table(
        spark,
        columns
        | dict.fromkeys(
            ["vector", "matrix", "n"], pa.array(["x"] * len(vectors), pa.string())
        ),
    )


def test_minres_minimises_residual_of_indefinite_system():
    rng = np.random.default_rng(1)
    matrix = np.diag(np.linspace(-3, 5, 30))
    rhs = rng.normal(size=(30, 2))
    for solution, rhs_column in zip(minres(matrix.dot, rhs, 5).T, rhs.T, strict=True):
        krylov_basis = np.column_stack(
            [np.linalg.matrix_power(matrix, power) @ rhs_column for power in range(5)]
        )
        assert solution == pytest.approx(
            krylov_basis @ np.linalg.lstsq(matrix @ krylov_basis, rhs_column)[0]
        )
    assert not minres(matrix.dot, np.zeros((30, 1)), 3).any()


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    eigenvalues = SPECTRA[name]
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    eigenpairs = largest_eigenpairs(
        lambda vectors: matrix.T @ (matrix @ vectors), len(eigenvalues), 4
    )
    assert eigenpairs.values == pytest.approx(
        eigenvalues[eigenvalues > 0][:4], rel=1e-7
    )
    residuals = (
        matrix.T @ (matrix @ eigenpairs.vectors)
        - eigenpairs.vectors * eigenpairs.values
    )
    assert np.abs(residuals).max(initial=0) <= 5e-14 * eigenvalues[0]
    whitened = matrix @ eigenpairs.vectors / np.sqrt(eigenpairs.values)
    assert whitened.T @ whitened == pytest.approx(
        np.eye(len(eigenpairs.values)), abs=1e-7
    )


def test_eigensolver_raises_on_non_convergence():
    matrix = make_matrix_with_spectrum(SPECTRA["clustered"])
    with pytest.raises(ArithmeticError, match="0 of 4"):
        largest_eigenpairs(
            lambda vectors: matrix.T @ (matrix @ vectors),
            400,
            4,
            SolverConfig(max_rounds=2),
        )


def test_tree_aggregation_matches_dense_solution_on_edge_cases_with_large_offset(
    spark, monkeypatch
):
    monkeypatch.setattr(whitening, "_SUMS_AT_ONCE", 2)
    base_vectors = np.random.default_rng(2).integers(-40, 40, (60, 5)) * [5, 4, 3, 2, 1]
    base_vectors[0, -1] = 0
    vectors = ((base_vectors + [2**50, 0, 0, 0, 0]) / 256).tolist()
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf], [-math.inf]]
    input_vectors = [*vectors, *[vectors[1]] * 40, vectors[0][:-1], *invalid_vectors]
    quantised_df = quantise(
        embeddings(spark, input_vectors, [None, *[7] * (len(input_vectors) - 1)])
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        model = fit_whitening(quantised_df)

    centred = base_vectors - base_vectors.mean(axis=0)
    eigenvalues, components = (
        array[..., ::-1] for array in np.linalg.eigh(centred.T @ centred / 60)
    )
    assert model.mean.n == 60 and model.identity_error < 1e-12
    assert model.explained == pytest.approx(
        eigenvalues[:4] / eigenvalues.sum(), rel=1e-12
    )
    actual = (
        whiten(quantised_df, model)
        .select("whitened", scaled_deviation(model.mean))
        .collect()
    )
    row_indices = [*range(60), *[1] * 40, 0]
    expected = (centred @ components / np.sqrt(eigenvalues))[row_indices, :4]
    assert np.abs([row[0] for row in actual]) == pytest.approx(
        np.abs(expected), abs=1e-10
    )
    assert [row[1] for row in actual] == np.square(
        60 * base_vectors - base_vectors.sum(axis=0)
    ).sum(axis=1)[row_indices].tolist()


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([[]], 0),
        ([[0.5, -0.0], [0.5, 0.001]], 0),
        ([[1e30, 1.0], [-1e30, 1.0]], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, n_components):
    quantised_df = quantise(embeddings(spark, vectors))
    actual = whiten(quantised_df, fit_whitening(quantised_df)).collect()
    assert [np.abs(row.whitened).round(9).tolist() for row in actual] == [
        [1.0] * n_components
    ] * len(vectors)


def test_sample_embeddings_match_dense_solution(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "embeddings"), key=lambda row: row["vec_id"])
    vectors = np.floor(np.array([row["embedding"] for row in rows]) * 256).astype(
        np.int64
    )
    unique_vectors = np.unique(vectors, axis=0)
    eigenvalues, components = (
        array[..., ::-1]
        for array in np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    )
    expected = (
        (vectors - unique_vectors.mean(axis=0)) @ components / np.sqrt(eigenvalues)
    )[:, :4]

    actual = (
        queries.whitened_embeddings(spark, sample_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    whitened = actual["whitened"].to_numpy().reshape(-1, 4)
    assert whitened * np.sign(whitened[0] * expected[0]) == pytest.approx(
        expected, abs=1e-9
    )
    assert actual["explained"].to_pylist()[:4] == pytest.approx(
        eigenvalues[:4] / eigenvalues.sum(), rel=1e-12
    )
    assert (
        actual["deviation"].to_pylist()[::4]
        == np.square(len(unique_vectors) * vectors - unique_vectors.sum(axis=0))
        .sum(1)
        .tolist()
    )
    assert (
        set(actual["n"].to_pylist()) == {len(unique_vectors)}
        and max(actual["identity_error"].to_pylist()) < 1e-12
    )
