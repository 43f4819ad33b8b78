"""Leading eigenvalues and eigenvectors of a symmetric matrix, numbered with certainty.

The signs of D in a factorisation LDL' of the matrix less a shift tell how many
eigenvalues lie above the shift. Bisecting by such counts isolates each eigenvalue,
Rayleigh quotient iteration then sharpens it, and two more counts confirm its number.
"""

from __future__ import annotations

import numpy as np

# A pivot of one row is stable if it is this large beside the largest entry off the diagonal.
_PIVOT_SHARE = (1 + 17**0.5) / 8
_STEPS = 40


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift` by more than rounding, by LDL' with complete pivoting."""
    rounding = len(matrix) * np.finfo(float).eps * np.abs(matrix).sum(axis=1).max(initial=0.0)
    rest, above = matrix - (shift + rounding) * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diagonal(rest))
        off = np.abs(rest)
        np.fill_diagonal(off, 0)
        i, j = np.unravel_index(off.argmax(), off.shape)
        if diagonal.max() == 0 == off[i, j]:
            break
        if diagonal.max() >= _PIVOT_SHARE * off[i, j]:
            pivots = [int(diagonal.argmax())]
            above += int(rest[pivots[0], pivots[0]] > 0)
        else:
            # The determinant of such a block is negative: one eigenvalue on either side.
            pivots = [int(i), int(j)]
            above += 1
        others = np.delete(np.arange(len(rest)), pivots)
        side = rest[np.ix_(others, pivots)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivots, pivots)], side.T)
    return above


def _sharpen(matrix: np.ndarray, value: float, found: np.ndarray, small: float, seed: int) -> tuple[float, np.ndarray, float]:
    """Rayleigh quotient iteration from `value`: eigenvalue, eigenvector and residual.

    Vectors stay at right angles to those found before, which parts equal eigenvalues.
    """
    vector = np.random.default_rng(seed).standard_normal(len(matrix))
    best = (value, vector, np.inf)
    for step in range(_STEPS):
        shifted = matrix - value * np.eye(len(matrix))
        try:
            vector = np.linalg.solve(shifted, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(shifted + small * np.eye(len(matrix)), vector)
        vector /= np.abs(vector).max()
        for _ in range(2):
            vector -= found.T @ (found @ vector)
        vector /= np.linalg.norm(vector)
        quotient = vector @ matrix @ vector
        residual = float(np.linalg.norm(matrix @ vector - quotient * vector))
        if residual < best[2]:
            best = (float(quotient), vector, residual)
        elif best[2] <= small:
            break
        # Two steps with the shift held let the wanted direction grow before the shift follows it.
        if step > 0:
            value = float(quotient)
    return best


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to `most` positive eigenvalues of a positive semidefinite matrix, falling, and a row vector for each.

    Eigenvalues that rounding can't tell from 0 are left out.
    """
    size = len(matrix)
    bound = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    small = 4 * size * np.finfo(float).eps * bound
    values, vectors = [], np.empty((0, size))
    for number in range(1, min(most, size) + 1):
        if eigenvalues_above(matrix, 16 * small) < number:
            break
        low, high = 0.0, (values[-1] if values else bound) + small
        at_low, at_high = size, number - 1
        while True:
            # Narrow until the interval has this eigenvalue alone, or equal ones.
            while (at_low != number or at_high != number - 1) and high - low > small:
                middle = (low + high) / 2
                above = eigenvalues_above(matrix, middle)
                if above >= number:
                    low, at_low = middle, above
                else:
                    high, at_high = middle, above
            value, vector, residual = _sharpen(matrix, (low + high) / 2, vectors, small, number)
            reach = residual + small
            if eigenvalues_above(matrix, value + reach) < number <= eigenvalues_above(matrix, value - reach) or high - low <= small:
                break
            middle = (low + high) / 2
            if eigenvalues_above(matrix, middle) >= number:
                low = middle
            else:
                high = middle
        values.append(value)
        vectors = np.vstack((vectors, vector))
    return np.array(values), vectors
