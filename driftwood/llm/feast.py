"""Leading eigenvectors of a symmetric matrix by contour integration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Places on the upper half of each contour where shifted systems are solved.
NODES = 8
#: Eigenvalues that one contour encloses, unless more of them lie too close together to be parted.
SLICE = 8
#: Beyond this ratio of its ends an interval is parted, as its contour would not tell small eigenvalues from zero.
WIDEST = 16.0
#: No contour is narrower than this share of the greatest eigenvalue, so that none runs through equal eigenvalues.
NARROWEST = 1e-7
#: Rounds of one contour, and the error at which they end, relative to the matrix.
ROUNDS, ERROR = 40, 1e-13
SEED = 3


class Inertia:
    """Counts eigenvalues above a shift by the signs of the pivots of the shifted matrix, in tridiagonal form."""

    def __init__(self, matrix: np.ndarray) -> None:
        a = matrix.copy()
        for k in range(len(a) - 2):
            v = a[k + 1:, k].copy()
            norm = np.copysign(np.linalg.norm(v), v[0])
            if norm:
                v[0] += norm
                v /= np.linalg.norm(v)
                p = a[k + 1:, k + 1:] @ v
                w = 2 * (p - (v @ p) * v)
                a[k + 1:, k + 1:] -= np.outer(v, w) + np.outer(w, v)
                a[k + 1, k] = -norm
        self.diagonal, self.beside = np.diag(a).copy(), np.diag(a, -1).copy()
        reach = np.pad(abs(self.beside), 1)
        reach = reach[1:] + reach[:-1]
        self.low, self.high = float((self.diagonal - reach).min()), float((self.diagonal + reach).max())

    def above(self, shift: float) -> int:
        tiny = np.finfo(float).tiny ** 0.5
        pivot, count = 1.0, 0
        for d, e in zip(self.diagonal - shift, [0.0, *self.beside]):
            pivot = (d - e * e / pivot) or -tiny
            count += pivot > 0
        return count


def slices(inertia: Inertia, low: float, high: float) -> Iterator[tuple[float, float, int]]:
    """(low, high, eigenvalues in it) of intervals that cover all eigenvalues between ``low``, which is positive, and ``high``."""
    held, wide = inertia.above(low) - inertia.above(high), high > WIDEST * low
    if held and wide or held > SLICE and high - low > 2 * NARROWEST * inertia.high:
        middle = np.sqrt(low * high) if wide else (low + high) / 2
        yield from slices(inertia, low, middle)
        yield from slices(inertia, middle, high)
    elif held:
        yield low, high, held


def within(matrix: np.ndarray, low: float, high: float, held: int) -> np.ndarray:
    """The eigenvectors of the ``held`` eigenvalues between ``low`` and ``high``.

    Solves of the shifted matrix along a circle through both ends, summed by Gauss-Legendre quadrature, keep of
    any vectors the part that these eigenvectors span.  Rayleigh-Ritz takes them from there.
    """
    size, scale = len(matrix), np.abs(matrix).max()
    basis = np.random.default_rng(SEED).normal(size=(size, min(size, 2 * held + SLICE)))
    centre, radius = (low + high) / 2, (high - low) / 2
    places, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(1j * np.pi * (places + 1) / 2)
    for _ in range(ROUNDS):
        part = sum(w / 2 * (radius * turn * np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis)).real
                   for turn, w in zip(turns, weights))
        orthogonal = np.linalg.qr(part)[0]
        values, mixed = np.linalg.eigh(orthogonal.T @ matrix @ orthogonal)
        basis = orthogonal @ mixed
        errors = np.linalg.norm(matrix @ basis - basis * values, axis=0)
        error = ERROR * scale * size
        found = (values > low - error) & (values < high + error) & (errors <= error)
        if found.sum() == held:
            return basis[:, found]
    raise ArithmeticError(f"{int(found.sum())} of {held} eigenvectors found between {low} and {high}")


def leading(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues that rounding tells from zero, falling, and their unit eigenvectors as columns.

    ``matrix`` is symmetric and has no negative eigenvalue beyond rounding.  Inertia counts choose the contours and
    tell how many eigenvectors each must yield, so none is missed.
    """
    size = len(matrix)
    if not size or not np.abs(matrix).max():
        return np.zeros(0), np.zeros((size, 0))
    inertia = Inertia(matrix)
    high = inertia.high + 1e-6 * abs(inertia.high)
    zero = 4 * ERROR * size * np.abs(matrix).max()
    wanted = min(wanted, inertia.above(zero))
    low, top = zero, high
    while top - low > 2 * NARROWEST * high and inertia.above(low) > wanted:
        middle = (low + top) / 2
        low, top = (middle, top) if inertia.above(middle) >= wanted else (low, middle)
    vectors = np.linalg.qr(np.hstack([within(matrix, *part) for part in slices(inertia, low, high)]))[0]
    values, mixed = np.linalg.eigh(vectors.T @ matrix @ vectors)
    order = np.argsort(-values)[:wanted]
    return values[order], vectors @ mixed[:, order]
