"""Least-squares solvers for small dense cross-product matrices, sized by the annotation count.

Each matrix holds the cross products of the constant, the regressors and the response, in that
order. Coefficients are returned with the intercept first, and are NaN if they are not unique.
"""

import numpy as np

# Below this ratio of smallest to largest eigenvalue, a matrix is numerically singular.
SINGULAR_RATIO = 1e-13


def leave_one_out_sums(blocks: np.ndarray) -> np.ndarray:
    """For each block, sum all the others, using prefix and suffix sums to avoid cancellation."""
    sums = np.zeros_like(blocks)
    sums[1:] += np.cumsum(blocks[:-1], axis=0)
    sums[:-1] += np.cumsum(blocks[:0:-1], axis=0)[::-1]
    return sums


def least_squares(
    matrices: np.ndarray, counts: np.ndarray, fixed_intercept: float | None = None
) -> np.ndarray:
    """Solve a batch of least-squares problems, where ``counts`` gives each one's row count."""
    first_free = 0 if fixed_intercept is None else 1
    with np.errstate(all="ignore"):
        rhs = (
            matrices[:, first_free:-1, -1]
            - (fixed_intercept or 0.0) * matrices[:, first_free:-1, 0]
        )
        gram, scale = _scale_to_unit_diagonal(matrices[:, first_free:-1, first_free:-1])
        rhs = rhs / scale
    solvable = (counts >= rhs.shape[1]) & np.isfinite(gram.sum(axis=2) + rhs).all(
        axis=1
    )
    eigenvalues = np.linalg.eigvalsh(gram[solvable])
    solvable[solvable] = (
        eigenvalues[:, :1] > SINGULAR_RATIO * eigenvalues[:, -1:]
    ).all(axis=1)

    coefficients = np.full((len(matrices), matrices.shape[1] - 1), np.nan)
    scaled_coefficients = np.linalg.solve(gram[solvable], rhs[solvable][..., None])[
        ..., 0
    ]
    coefficients[solvable, first_free:] = scaled_coefficients / scale[solvable]
    coefficients[:, :first_free] = fixed_intercept
    return coefficients


def nonnegative_least_squares(matrix: np.ndarray) -> np.ndarray:
    """Solve a full-rank least-squares problem with a free intercept and non-negative slopes.

    Uses the active-set method of Lawson and Hanson (1974) on the centred columns.
    """
    centred = partial_out(matrix, [0])
    gram, scale = _scale_to_unit_diagonal(centred[1:-1, 1:-1])
    rhs = centred[1:-1, -1] / scale
    slopes = np.zeros(len(rhs))
    active = np.zeros(len(rhs), dtype=bool)
    tolerance = 1e-10 * np.abs(rhs).max(initial=0.0)
    while (neg_gradient := np.where(active, 0.0, rhs - gram @ slopes)).max(
        initial=0.0
    ) > tolerance:
        entering = neg_gradient.argmax()
        active[entering] = True
        candidate = _solve_subset(gram, rhs, active)
        if candidate[entering] <= 0:
            break
        while (infeasible := np.flatnonzero(active & (candidate < 0))).size:
            step_sizes = slopes[infeasible] / (
                slopes[infeasible] - candidate[infeasible]
            )
            slopes += step_sizes.min() * (candidate - slopes)
            active[infeasible[step_sizes.argmin()]] = False
            candidate = _solve_subset(gram, rhs, active)
        slopes = candidate
    slopes = slopes / scale
    return np.r_[(matrix[0, -1] - matrix[0, 1:-1] @ slopes) / matrix[0, 0], slopes]


def ridge_path(
    matrix: np.ndarray, unpenalised: list[int], penalties: np.ndarray
) -> np.ndarray:
    """Return one row of coefficients per penalty, shrinking all but the ``unpenalised`` columns.

    Penalties are relative to each column's variance, and an infinite penalty fits only the
    unpenalised columns. The result is finite even if the matrix is rank-deficient.
    """
    residual = partial_out(matrix, unpenalised)
    informative = np.flatnonzero(np.diag(residual)[:-1] > 1e-9 * np.diag(matrix)[:-1])
    penalised = np.setdiff1d(informative, unpenalised)
    gram, scale = _scale_to_unit_diagonal(residual[np.ix_(penalised, penalised)])
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projected_rhs = eigenvectors.T @ (residual[penalised, -1] / scale)

    path = np.zeros((len(penalties), len(matrix) - 1))
    path[:, penalised] = (
        projected_rhs / (eigenvalues + penalties[:, None]) @ eigenvectors.T / scale
    )
    residual_rhs = matrix[unpenalised, -1] - path @ matrix[:-1, unpenalised]
    path[:, unpenalised] = residual_rhs @ _pseudo_inverse(matrix, unpenalised)
    return path


def squared_error(matrix: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Return the weighted sum of squared residuals for each row of ``coefficients``."""
    residual = np.c_[-coefficients, np.ones(len(coefficients))]
    return (residual @ matrix * residual).sum(axis=1)


def condition_number(matrix: np.ndarray, n_rows: int) -> float:
    """Return the regressors' largest-to-smallest singular value ratio, or infinity if singular."""
    gram = matrix[1:-1, 1:-1]
    if not len(gram) or not np.isfinite(gram).all():
        return np.nan
    smallest, largest = np.linalg.eigvalsh(gram)[[0, -1]]
    return (
        np.sqrt(largest / smallest) if n_rows >= len(gram) and smallest > 0 else np.inf
    )


def partial_out(matrix: np.ndarray, columns: list[int]) -> np.ndarray:
    """Return the cross products of the residuals from regressing every column on ``columns``."""
    return (
        matrix - matrix[:, columns] @ _pseudo_inverse(matrix, columns) @ matrix[columns]
    )


def _pseudo_inverse(matrix: np.ndarray, columns: list[int]) -> np.ndarray:
    submatrix = matrix[np.ix_(columns, columns)]
    scale = np.sqrt(np.where(np.diag(submatrix) > 0, np.diag(submatrix), 1.0))
    scale_matrix = np.outer(scale, scale)
    return (
        np.linalg.pinv(submatrix / scale_matrix, SINGULAR_RATIO, hermitian=True)
        / scale_matrix
    )


def _scale_to_unit_diagonal(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale columns to unit norm, so differences in scale are not mistaken for collinearity."""
    scale = np.sqrt(np.diagonal(gram, axis1=-2, axis2=-1))
    return gram / scale[..., :, None] / scale[..., None, :], scale


def _solve_subset(gram: np.ndarray, rhs: np.ndarray, active: np.ndarray) -> np.ndarray:
    slopes = np.zeros(len(rhs))
    slopes[active] = np.linalg.solve(gram[np.ix_(active, active)], rhs[active])
    return slopes
