"""Truncated SVD of a tall matrix X by Golub-Kahan-Lanczos bidiagonalisation.

Alternating products Xv and X'u build orthonormal bases V and U with XV = UB, where B is small and
bidiagonal. Its singular values converge to the largest of X. Each new vector is fully
reorthogonalised against its basis, since rounding error would reintroduce converged directions.

U has an entry per row of X, so it stays distributed, co-located with the rows. Each iteration is
one pass over the data and returns aggregates no longer than a row. X'X is never formed.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark import RDD

from wattcurve.models.blocks import CachedBlocks, Sums

# Threshold for treating a value as zero, relative to the matrix norm.
_TOLERANCE = 1e-14
_STEPS_PER_CHECKPOINT = 8

# A block of rows of X and the matching entries of the left basis so far, one matrix row per u.
_Block = tuple[np.ndarray, np.ndarray]


def leading_singular_vectors(
    matrices: RDD, num_cols: int, norm: float, k: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest singular values and their right singular vectors as rows.

    ``matrices`` holds the rows of X, and ``norm`` is its Frobenius norm. V is complete after
    ``num_cols`` iterations, which is the maximum. The loop stops early once the same values have
    stayed converged for half of all iterations: a start vector reveals only one direction of a
    repeated singular value, and the others can take as many iterations again to appear.
    """
    rng = np.random.default_rng(seed)
    atol = _TOLERANCE * norm
    right_basis = np.zeros((0, num_cols))
    alphas = []
    betas = [0.0]
    next_direction = None
    stable_values = np.zeros(0)
    stable_since = 0
    blocks = matrices.map(lambda rows: (rows, np.zeros((0, len(rows)))))
    with CachedBlocks(blocks, _STEPS_PER_CHECKPOINT) as cached_blocks:
        while True:
            # If beta is zero, the span of V is invariant under X'X, so restart from a random vector.
            direction = (
                next_direction
                if betas[-1]
                else _orthogonalize(rng.normal(size=num_cols), right_basis)
            )
            right_basis = np.vstack(
                [right_basis, direction / np.linalg.norm(direction)]
            )
            residual_func = partial(_residual, right_basis[-1], betas[-1])

            overlaps, squared_norm, product = cached_blocks.summed(
                partial(_residual_products, residual_func)
            )
            alpha = np.sqrt(max(squared_norm - overlaps @ overlaps, 0))
            scale = 1 / alpha if alpha > atol else 0.0
            cached_blocks.change(partial(_extend_basis, residual_func, overlaps, scale))
            next_direction = _orthogonalize(scale * product, right_basis)
            beta = np.linalg.norm(next_direction)
            alphas.append(alpha)
            betas.append(beta if beta > atol else 0.0)

            left_coeffs, values, right_coeffs = np.linalg.svd(
                np.diag(alphas) + np.diag(betas[1:-1], 1)
            )
            values, residuals = values[:k], beta * np.abs(left_coeffs[-1, :k])
            is_stable = len(stable_values) == k and np.allclose(
                values, stable_values, 0, atol
            )
            if not is_stable or residuals.max() > atol:
                stable_values, stable_since = values, len(right_basis)
            if len(right_basis) >= min(num_cols, 2 * stable_since):
                return values, right_coeffs[:k] @ right_basis


def _orthogonalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return the component orthogonal to the basis. A second pass corrects rounding error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def _residual(direction: np.ndarray, beta: float, block: _Block) -> np.ndarray:
    """Return Xv minus beta times the last u: the next u, before reorthogonalising and scaling."""
    rows, left_basis = block
    return rows @ direction - (beta * left_basis[-1] if beta else 0)


def _residual_products(rest_of, block: _Block) -> Sums:
    """Return the residual's products with U, with itself, and with X.

    Its projection onto U only adds components along V to the last product, which are removed later.
    """
    (rows, left_basis), residual = block, rest_of(block)
    return [left_basis @ residual, residual @ residual, residual @ rows]


def _extend_basis(rest_of, overlaps: np.ndarray, scale: float, block: _Block) -> _Block:
    rows, left_basis = block
    return rows, np.vstack(
        [left_basis, scale * (rest_of(block) - overlaps @ left_basis)]
    )
