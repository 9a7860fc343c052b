"""Largest eigenvalues of a symmetric matrix, by contour integration (FEAST).

Each slice of the spectrum is projected on by a quadrature of shifted solves along a
circle around it, and Rayleigh-Ritz extracts its eigenvectors.  The pivot signs of a
symmetric factorisation (inertia) tell how many eigenvalues lie above a cut, so slices
are placed without knowing the spectrum, and none of it is missed.
"""

from __future__ import annotations

import numpy as np

NODES, WEIGHTS = np.polynomial.legendre.leggauss(12)
SLICE_VALUES = 24
PRECISION = 1e-13


def count_above(matrix: np.ndarray, cut: float) -> int:
    """Eigenvalues greater than ``cut``: positive pivots of the shifted matrix, pivoted by one or two rows."""
    rest, positive = matrix - cut * np.eye(len(matrix)), 0
    while len(rest):
        size = np.abs(rest)
        diagonal = size.diagonal()
        i = j = int(diagonal.argmax())
        if diagonal[i] < 0.64 * size.max():
            i, j = np.unravel_index(size.argmax(), size.shape)
        elif diagonal[i] == 0:
            break
        pivot = np.unique([i, j])
        block = rest[np.ix_(pivot, pivot)]
        # a pivot of two rows has one eigenvalue of each sign
        positive += 1 if len(pivot) == 2 else int(block[0, 0] > 0)
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(block, side.T)
    return positive


def slices(matrix: np.ndarray, low: float, high: float, above_low: int, above_high: int) -> list[tuple[float, float, int]]:
    """Cut (low, high] until each slice holds few eigenvalues, or equal ones that no cut can part."""
    count = above_low - above_high
    if count == 0:
        return []
    if count <= SLICE_VALUES or high - low <= 1e-9 * high:
        return [(low, high, count)]
    middle = (low + high) / 2
    above = count_above(matrix, middle)
    return slices(matrix, low, middle, above_low, above) + slices(matrix, middle, high, above, above_high)


def project(matrix: np.ndarray, low: float, high: float, basis: np.ndarray) -> np.ndarray:
    """Damp the parts of ``basis`` that belong to eigenvalues outside (low, high)."""
    centre, radius = (low + high) / 2, (high - low) / 2
    out = np.zeros_like(basis)
    for node, weight in zip(NODES, WEIGHTS, strict=True):
        turn = radius * np.exp(0.5j * np.pi * (1 + node))
        shifted = (centre + turn) * np.eye(len(matrix)) - matrix
        out += weight / 2 * (turn * np.linalg.solve(shifted, basis)).real
    return out


def rayleigh_ritz(matrix: np.ndarray, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    q, _ = np.linalg.qr(basis)
    reduced = q.T @ matrix @ q
    values, vectors = np.linalg.eigh((reduced + reduced.T) / 2)
    return values, q @ vectors


def slice_vectors(matrix: np.ndarray, low: float, high: float, count: int, norm: float) -> np.ndarray:
    """The ``count`` eigenvectors of one slice."""
    width, margin = min(len(matrix), 2 * count + 8), 1e-12 * norm
    basis = np.random.default_rng(0).normal(size=(len(matrix), width))
    while True:
        for _ in range(8):
            values, basis = rayleigh_ritz(matrix, project(matrix, low, high, basis))
            error = np.linalg.norm(matrix @ basis - basis * values, axis=0)
            found = (values > low - margin) & (values <= high + margin) & (error <= PRECISION * norm * len(matrix))
            if found.sum() == count:
                return basis[:, found]
        if width == len(matrix):
            # the whole space: Ritz vectors are the eigenvectors, the inertia count names the slice's
            inside = np.argsort(np.maximum(low - values, values - high))[:count]
            return basis[:, inside]
        width = min(len(matrix), 2 * width)
        extra = np.random.default_rng(width).normal(size=(len(matrix), width - basis.shape[1]))
        basis = np.hstack([basis, extra])


def largest_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``k`` largest positive eigenvalues, falling, and their unit vectors as rows.

    Eigenvalues within rounding of zero are left out.  A vector's largest entry is
    positive, so equal matrices give equal signs.
    """
    norm = np.linalg.norm(matrix)
    low = 1e-12 * norm
    above_low = count_above(matrix, low) if norm > 0 else 0
    if above_low == 0:
        return np.zeros(0), np.zeros((0, len(matrix)))
    # raise the lower cut while k eigenvalues stay above it, and lower the upper one while none is
    high = top = norm * 1.001
    k = min(k, above_low)
    while above_low > k and high - low > 1e-9 * norm:
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        if above >= k:
            low, above_low = middle, above
        else:
            high = middle
    while count_above(matrix, 0.9 * top) == 0:
        top *= 0.9
    parts = [slice_vectors(matrix, *part, norm) for part in slices(matrix, low, top, above_low, 0)]
    values, vectors = rayleigh_ritz(matrix, np.hstack(parts))
    vectors = vectors.T[::-1][:k]
    sign = np.sign(vectors[np.arange(k), np.abs(vectors).argmax(axis=1)])
    return values[::-1][:k], vectors * sign[:, None]
