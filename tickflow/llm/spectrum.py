"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

By Sylvester's law, the signs in the factorization L D L' of A - s I tell how
many eigenvalues of A lie above s. Such counts isolate each eigenvalue, and
Rayleigh quotient iteration refines it.
"""

from __future__ import annotations

import numpy as np

#: A pivot of one row is taken if it is at least this share of the largest entry; it bounds the growth of entries.
PIVOT_SHARE = (1 + 17**0.5) / 8
#: Steps after which an interval is halved again; few are needed where its eigenvalue lies well apart.
MOST_STEPS = 12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """The number of eigenvalues above ``shift``, by a factorization with pivots of one or two rows."""
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        sizes = np.abs(rest)
        own = int(sizes.diagonal().argmax())
        row, column = sorted(map(int, np.unravel_index(int(sizes.argmax()), rest.shape)))
        if sizes[row, column] == 0:
            break
        # A pivot of two rows has one eigenvalue on either side.
        single = sizes[own, own] >= PIVOT_SHARE * sizes[row, column]
        above += int(rest[own, own] > 0) if single else 1
        for place, pivot in enumerate([own] if single else [column, row], 1):
            rest[[pivot, -place]] = rest[[-place, pivot]]
            rest[:, [pivot, -place]] = rest[:, [-place, pivot]]
        left = len(rest) - (1 if single else 2)
        beside, pivots = rest[:left, left:], rest[left:, left:]
        rest = rest[:left, :left] - beside @ np.linalg.solve(pivots, beside.T)
    return above


def bracket(matrix: np.ndarray, number: int, counts: dict[float, int], width: float) -> tuple[float, float]:
    """An interval that holds the ``number``-th largest eigenvalue and no other, or is at most ``width`` wide.

    ``counts`` has the eigenvalues above each shift tried so far, on both
    sides of the one looked for, and gains those tried now.
    """
    while True:
        low = max(shift for shift, count in counts.items() if count >= number)
        high = min(shift for shift, count in counts.items() if count < number)
        if high - low <= width or (counts[low], counts[high]) == (number, number - 1):
            return low, high
        counts[(low + high) / 2] = count_above(matrix, (low + high) / 2)


def solved(matrix: np.ndarray, shift: float, vector: np.ndarray) -> np.ndarray | None:
    """The unit vector along (matrix - shift I)^-1 vector; None where that has no inverse."""
    try:
        found = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        return None
    size = np.linalg.norm(found)
    return found / size if np.isfinite(size) and size > 0 else None


def refine(matrix: np.ndarray, low: float, high: float, found: list[np.ndarray], width: float) -> np.ndarray | None:
    """A unit eigenvector for the eigenvalue between ``low`` and ``high``, orthogonal to those ``found``.

    Inverse iteration at the interval's middle comes close; from there the
    Rayleigh quotient is the shift, which converges cubically. None if the
    iteration does not settle within the interval.
    """
    others, spare = np.array(found).reshape(-1, len(matrix)), width if high - low <= width else 0.0

    def apart(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - others.T @ (others @ vector)
        return vector / np.linalg.norm(vector)

    vector = apart(np.random.default_rng(len(found)).standard_normal(len(matrix)))
    for step in range(MOST_STEPS):
        quotient = float(vector @ matrix @ vector)
        inside = low - spare <= quotient <= high + spare
        if step > 2 and inside and np.linalg.norm(matrix @ vector - quotient * vector) <= width:
            return vector
        shift = quotient if step > 2 and inside else (low + high) / 2
        # A shift that is an eigenvalue to the last digit is moved by less than the precision asked for.
        moved = solved(matrix, shift, vector)
        vector = apart(moved if moved is not None else solved(matrix, shift + width / 8, vector))
    return None


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues above rounding error, falling, and their unit eigenvectors as columns.

    The matrix must be symmetric without negative eigenvalues, as covariances
    are. Equal eigenvalues get orthogonal vectors of their common space.
    """
    trace = float(np.trace(matrix))
    if not trace > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    # Scaled, so that neither tiny nor huge entries leave the range of numbers.
    scaled, width = matrix / trace, 8 * len(matrix) * np.finfo(float).eps
    values: list[float] = []
    vectors: list[np.ndarray] = []
    counts = {width: count_above(scaled, width), 1.0 + width: 0}
    for number in range(1, min(count, counts[width]) + 1):
        vector = None
        while vector is None:
            low, high = bracket(scaled, number, counts, width)
            vector = refine(scaled, low, high, vectors, width)
            middle = (low + high) / 2
            if vector is None and middle in counts:
                raise ArithmeticError("an eigenvector did not converge")
            if vector is None:
                counts[middle] = count_above(scaled, middle)
        vectors.append(vector)
        values.append(float(vector @ scaled @ vector))
    return trace * np.array(values), np.array(vectors).reshape(-1, len(matrix)).T
