"""Matrix-free Jacobi-Davidson solver for a covariance matrix's largest eigenpairs (Sleijpen and van der Vorst, 1996).

Rayleigh-Ritz extracts the best approximations from a small search subspace. Pairs whose residual has converged to
double precision are locked, and the search continues in their orthogonal complement. For the next block of pairs, the
projected correction equation

    (I - Q Q^T)(V - theta I)(I - Q Q^T) t = -r

is solved approximately with a few MINRES steps (Paige and Saunders, 1975), and the solutions expand the subspace. Each
matrix product requires a pass over the data, so the equations are solved as a batch and share each pass.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Multiplies the covariance matrix by each column of the input matrix.
LinearOperator = Callable[[np.ndarray], np.ndarray]

# Residual tolerance relative to the scale of the matrix products, set at the level of their rounding error.
TOLERANCE = 64 * np.finfo(float).eps
# Eigenvalues below this fraction of the largest are numerically zero.
ZERO_THRESHOLD = 1e-20

# Remaining eigenvalues below this fraction of the cached products' scale would be lost in their rounding error.
_RESCALE_THRESHOLD = 1e-4


@dataclass(frozen=True)
class SolverConfig:
    """Jacobi-Davidson solver settings.

    Each block corrects ``spare`` pairs in addition to those requested. The subspace restarts at ``max_blocks`` blocks.
    """

    spare: int = 6
    inner_steps: int = 3
    max_blocks: int = 16
    max_rounds: int = 200
    seed: int = 0


@dataclass(frozen=True)
class Eigenpairs:
    """Eigenvalues in descending order, with their unit eigenvectors (as columns) and residual norms."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def largest_eigenpairs(
    matmul: LinearOperator,
    dimensions: int,
    n_pairs: int,
    config: SolverConfig = SolverConfig(),
) -> Eigenpairs:
    """Return the ``n_pairs`` largest eigenpairs, or fewer if the remaining eigenvalues are zero.

    Raises ``ArithmeticError`` if they do not converge.
    """
    rng, n_pairs, block_size = (
        np.random.default_rng(config.seed),
        min(n_pairs, dimensions),
        n_pairs + config.spare,
    )
    locked = basis = products = np.zeros((dimensions, 0))
    directions = rng.normal(size=(dimensions, block_size))
    converged = []
    scale = 0.0
    for _ in range(config.max_rounds):
        if len(converged) == n_pairs:
            break
        new_basis = _orthonormalize_against(directions, np.hstack([locked, basis]))
        if new_basis.shape[1]:
            basis, products = np.hstack([basis, new_basis]), np.hstack(
                [products, _project_out(locked, matmul(new_basis))]
            )
        values, basis, products = _rayleigh_ritz(basis, products)
        residuals = products - basis * values
        scale = max(scale, values[0])
        max_eigenvalue = converged[0][0] if converged else scale

        norms = np.linalg.norm(residuals, axis=0)
        n_to_lock = min(
            int(np.cumprod(norms <= TOLERANCE * np.sqrt(max_eigenvalue * scale)).sum()),
            n_pairs - len(converged),
        )
        n_to_lock = int((values[:n_to_lock] > _RESCALE_THRESHOLD * scale).sum())
        if scale <= ZERO_THRESHOLD * max_eigenvalue:
            break
        converged += zip(values[:n_to_lock], norms[:n_to_lock], strict=True)
        locked = np.hstack([locked, basis[:, :n_to_lock]])
        values, basis, products, residuals = (
            array[..., n_to_lock:] for array in (values, basis, products, residuals)
        )

        if not len(values) or values[0] <= _RESCALE_THRESHOLD * scale:
            directions = np.hstack(
                [basis[:, :block_size], rng.normal(size=(dimensions, block_size))]
            )
            basis, products, scale = basis[:, :0], products[:, :0], 0.0
        elif len(converged) < n_pairs:
            deflation_basis = np.hstack([locked, basis[:, :block_size]])
            directions = _solve_correction_equations(
                matmul,
                deflation_basis,
                values[:block_size],
                residuals[:, :block_size],
                config.inner_steps,
            )
            if basis.shape[1] >= config.max_blocks * block_size:
                # Restart from the leading Ritz vectors, recomputing their products so rounding error can't accumulate.
                directions = np.hstack([basis[:, : 2 * block_size], directions])
                basis, products = basis[:, :0], products[:, :0]
    else:
        raise ArithmeticError(
            f"only {len(converged)} of {n_pairs} eigenpairs converged in {config.max_rounds} rounds"
        )
    values, norms = np.array(converged).reshape(-1, 2).T
    order = np.argsort(-values, kind="stable")
    return Eigenpairs(values[order], locked[:, order], norms[order])


def minres(matmul: LinearOperator, rhs: np.ndarray, n_steps: int) -> np.ndarray:
    """Return the minimum-residual solution for each column of ``rhs`` after ``n_steps`` Lanczos steps.

    ``matmul`` may apply a different operator to each column.
    """
    signed_residual_norm = np.linalg.norm(rhs, axis=0)
    vector = _safe_divide(rhs, signed_residual_norm)
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    beta = 0.0
    cos = 1.0
    sin = 0.0
    prev_cos = 1.0
    prev_sin = 0.0
    for _ in range(n_steps):
        product = matmul(vector)
        alpha = np.einsum("ij,ij->j", vector, product)
        product = product - alpha * vector - beta * prev_vector
        next_beta = np.linalg.norm(product, axis=0)

        # Apply the last two Givens rotations to the new tridiagonal column, then zero its subdiagonal with a new one.
        epsilon = prev_sin * beta
        delta = cos * prev_cos * beta + sin * alpha
        gamma_bar = cos * alpha - sin * prev_cos * beta
        gamma = np.hypot(gamma_bar, next_beta)
        prev_cos = cos
        prev_sin = sin
        cos = _safe_divide(gamma_bar, gamma)
        sin = _safe_divide(next_beta, gamma)

        prev_direction, direction = direction, _safe_divide(
            vector - delta * direction - epsilon * prev_direction, gamma
        )
        solution = solution + cos * signed_residual_norm * direction
        signed_residual_norm = -sin * signed_residual_norm
        prev_vector = vector
        vector = _safe_divide(product, next_beta)
        beta = next_beta
    return solution


def _solve_correction_equations(
    matmul: LinearOperator,
    deflation_basis: np.ndarray,
    ritz_values: np.ndarray,
    residuals: np.ndarray,
    n_steps: int,
) -> np.ndarray:
    def apply_shifted_operator(vectors: np.ndarray) -> np.ndarray:
        vectors = _project_out(deflation_basis, vectors)
        return _project_out(deflation_basis, matmul(vectors) - vectors * ritz_values)

    return minres(
        apply_shifted_operator, -_project_out(deflation_basis, residuals), n_steps
    )


def _rayleigh_ritz(
    basis: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the Ritz values in descending order, the Ritz vectors, and their products with the operator."""
    projected = basis.T @ products
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], products @ rotation[:, ::-1]


def _orthonormalize_against(directions: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``directions`` against ``basis`` and each other, dropping linearly dependent ones.

    Each direction is orthogonalized twice to remove the rounding error of the first pass.
    """
    extended_basis = basis
    for direction in _safe_divide(directions, np.linalg.norm(directions, axis=0)).T:
        orthogonal = _project_out(
            extended_basis, _project_out(extended_basis, direction)
        )
        if (norm := np.linalg.norm(orthogonal)) > 1e-10:
            extended_basis = np.column_stack([extended_basis, orthogonal / norm])
    return extended_basis[:, basis.shape[1] :]


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide elementwise, returning zero where the divisor is zero, as happens once an equation is solved exactly."""
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
