"""The largest eigenpairs of a symmetric matrix that is only known by its products.

Jacobi-Davidson in blocks: the vectors sought are corrected side by side, so every
inner step needs a single product, which may be a pass over distributed data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

#: Steps of the inner solver for each correction, and columns of the search space at most.
INNER, SPACE = 6, 96
#: A residual counts as zero up to so many roundings of the largest eigenvalue.
ROUNDINGS = 64


def minres(product: Callable, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of K_i x = right[:, i] by ``steps`` steps of MINRES.

    ``product`` applies the symmetric K_i to the column i of a matrix, all at once.
    """
    old, beta = np.zeros_like(right), np.linalg.norm(right, axis=0)
    eta, vector = beta.copy(), right / np.where(beta > 0, beta, 1)
    solution, w, w_old = np.zeros_like(right), np.zeros_like(right), np.zeros_like(right)
    cos_old, cos, sin_old, sin = np.ones_like(beta), np.ones_like(beta), np.zeros_like(beta), np.zeros_like(beta)
    for _ in range(steps):
        image = product(vector)
        alpha = (vector * image).sum(0)
        following = image - alpha * vector - beta * old
        beta_next = np.linalg.norm(following, axis=0)
        turned = cos * alpha - cos_old * sin * beta
        diagonal = np.hypot(turned, beta_next)
        safe = np.where(diagonal > 0, diagonal, 1)
        w, w_old = (vector - sin_old * beta * w_old - (sin * alpha + cos_old * cos * beta) * w) / safe, w
        cos_old, cos, sin_old, sin = cos, turned / safe, sin, beta_next / safe
        solution += cos * eta * w
        eta = -sin * eta
        old, vector, beta = vector, following / np.where(beta_next > 0, beta_next, 1), beta_next
    return solution


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to the orthonormal ``basis``."""
    for _ in range(3):
        new = new - basis @ (basis.T @ new)
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
    q, r = np.linalg.qr(new)
    q = q[:, np.abs(np.diag(r)) > 1e-8]
    q -= basis @ (basis.T @ q)
    return np.linalg.qr(q)[0] if q.shape[1] else q


def largest_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix (``size`` rows, positive semidefinite) with a
    block of columns. Each round takes the best approximations that the search space
    holds (Rayleigh-Ritz). Those whose residual has reached rounding error are locked;
    for the others, MINRES solves the correction equation, projected to be orthogonal
    to all approximations, and the solutions extend the space. A full space starts anew
    from its best part. The search also ends when rounding keeps residuals from falling.
    """
    count, limit = min(count, size), min(size, SPACE)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(2 * count, size))))[0]
    images, stalled, best = product(basis), 0, np.inf
    while True:
        small = basis.T @ images
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        found, theta = basis @ turn[:, :count], values[:count]
        residuals = images @ turn[:, :count] - found * theta
        norms = np.linalg.norm(residuals, axis=0)
        stalled, best = (0, norms.max()) if norms.max() < best / 2 else (stalled + 1, best)
        open_ = norms > ROUNDINGS * np.finfo(float).eps * max(theta[0], 0)
        if not open_.any() or stalled > 5:
            return theta, found

        def projected(block: np.ndarray) -> np.ndarray:
            block = block - found @ (found.T @ block)
            block = product(block) - theta[open_] * block
            return block - found @ (found.T @ block)

        if basis.shape[1] + open_.sum() > limit and limit < size:
            keep = turn[:, :2 * count]
            basis, images = basis @ keep, images @ keep
        new = _orthonormal(minres(projected, -residuals[:, open_], INNER), basis)
        if not new.shape[1]:
            return theta, found
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])
