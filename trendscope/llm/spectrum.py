"""Leading eigenvectors of a small symmetric matrix by spectrum slicing.

The signs of the pivots of an LDL^T factorization tell how many eigenvalues lie above a
shift. Such counts cut the line into intervals that hold one eigenvalue each. Rayleigh
quotient iteration then finds the eigenvector of an interval, and counts on both sides of
the eigenvalue certify its number.
"""

from __future__ import annotations

import numpy as np

#: Rounding of an eigenvalue, as a share of the matrix's norm. Closer eigenvalues count as equal.
ROUNDING = 1e-13


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of `matrix` exceed `shift`: the positive pivots of the shifted matrix.

    The pivot is the largest diagonal entry, or a block of two rows with one positive and
    one negative eigenvalue where that entry is too small to divide by.
    """
    rest = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(rest):
        diagonal = rest.diagonal()
        i = int(np.abs(diagonal).argmax())
        column = np.abs(rest[i])
        column[i] = 0
        j = int(column.argmax())
        if not (diagonal[i] or column[j]):
            # Every remaining diagonal entry is zero, and this row holds nothing else.
            rest = np.delete(np.delete(rest, i, 0), i, 1)
            continue
        pivot = [i] if abs(diagonal[i]) >= 0.64 * column[j] else [i, j]
        positive += len(pivot) == 2 or diagonal[i] > 0
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return positive


def _iterate(matrix: np.ndarray, shift: float, found: np.ndarray, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from `shift`, at right angles to the vectors found before."""
    identity = np.eye(len(matrix))
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    value, best = shift, np.inf
    for step in range(50):
        try:
            vector = np.linalg.solve(matrix - value * identity, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + ROUNDING * scale) * identity, vector)
        vector /= np.abs(vector).max()
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ matrix @ vector)
        residual = float(np.linalg.norm(matrix @ vector - quotient * vector))
        # The first steps keep the shift, which turns the vector to the nearest eigenvalue.
        if step >= 2:
            value = quotient
            if residual >= best / 2 and residual <= 100 * ROUNDING * scale:
                break
            best = min(best, residual)
    return quotient, vector


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The up to `count` largest positive eigenvalues, falling, and their unit vectors as rows.

    Eigenvalues that are zero but for rounding are left out. Equal eigenvalues get vectors
    at right angles.
    """
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    floor = len(matrix) * ROUNDING * scale
    count = min(count, count_above(matrix, floor)) if scale else 0
    values, vectors = np.zeros(count), np.zeros((count, len(matrix)))
    # Shifts tried so far, with the number of eigenvalues above them.
    counts = {floor: count_above(matrix, floor), 1.001 * scale: 0} if count else {}
    for k in range(count):
        while True:
            low = max(shift for shift, above in counts.items() if above > k)
            high = min(shift for shift, above in counts.items() if above <= k)
            middle, close = (low + high) / 2, high - low <= 4 * ROUNDING * scale
            if close or counts[low] - counts[high] == 1:
                values[k], vectors[k] = _iterate(matrix, middle, vectors[:k], scale)
                if close or low < values[k] < high:
                    break
            counts[middle] = count_above(matrix, middle)
        margin = 10 * len(matrix) * ROUNDING * scale
        if not count_above(matrix, values[k] + margin) <= k < count_above(matrix, values[k] - margin):
            raise ArithmeticError(f"eigenvalue {k + 1} is not certified")
    return values, vectors
