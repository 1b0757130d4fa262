"""Right singular vectors of a triangular matrix by way of a bidiagonal one.

Householder reflections make the matrix bidiagonal. The dqds algorithm then finds the
squared singular values to high relative accuracy, and a twisted factorisation of the
shifted matrix gives the vector of each: it joins an elimination from the top with one
from the bottom where the remainder is smallest.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
CLOSE = 1e-5  # values this close, relatively, share a space in which any right-angled vectors will do


def reflection(x: np.ndarray) -> np.ndarray | None:
    """The unit vector v for which x - 2 v (v.x) is zero but for its first entry; None if it is already."""
    if not x[1:].any():
        return None
    v = x / np.abs(x).max()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v / np.linalg.norm(v)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a, upper diagonal b and orthogonal W, for which matrix W and the bidiagonal matrix differ only by a rotation from the left."""
    m, n = matrix.astype(float), matrix.shape[0]
    turned = np.eye(n)
    for i in range(n):
        if (v := reflection(m[i:, i])) is not None:
            m[i:, i:] -= 2 * np.outer(v, v @ m[i:, i:])
        if i + 2 < n and (v := reflection(m[i, i + 1:])) is not None:
            m[i:, i + 1:] -= 2 * np.outer(m[i:, i + 1:] @ v, v)
            turned[:, i + 1:] -= 2 * np.outer(turned[:, i + 1:] @ v, v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), turned


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squares of the singular values of the bidiagonal matrix with diagonal `a` and upper diagonal `b`, in no order."""
    found, waiting = [], [((a * a).tolist(), (b * b).tolist(), 0.0)]
    while waiting:
        q, e, shifted = waiting.pop()
        while q:
            if len(q) == 1 or e[-1] <= EPS * EPS * (shifted + q[-1]):
                found.append(shifted + q.pop())
                e = e[:-1]
                continue
            cut = next((i for i in range(len(e) - 2, -1, -1) if e[i] <= EPS * EPS * (shifted + min(q[i], q[i + 1]))), None)
            if cut is not None:  # the parts have nothing to do with each other
                waiting.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            shift = safe_shift(q, e)
            while (step := dqds(q, e, shift)) is None:
                shift = shift / 2 if shift > EPS * shifted else 0.0
            q, e = step
            shifted += shift
    return np.array(found)


def safe_shift(q: list[float], e: list[float]) -> float:
    """A lower bound of the smallest squared singular value: the inverse matrix's trace is the sum of 1/d."""
    d = q[0]
    total = 1 / d if d else float("inf")
    for i, off in enumerate(e):
        over = d + off
        d = d * (q[i + 1] / over) if over else 0.0
        total += 1 / d if d else float("inf")
    return (1 - 8 * len(q) * EPS) / total


def dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float]] | None:
    """One differential quotient-difference step with a shift; None if the shift was too large."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, off in enumerate(e):
        if d < 0:
            return None
        over = d + off
        ratio = q[i + 1] / over if over else 0.0
        new_q.append(over)
        new_e.append(off * ratio)
        d = d * ratio - shift if over else q[i + 1] - shift
    return None if d < 0 else ([*new_q, d], new_e)


def twisted_vectors(a: np.ndarray, b: np.ndarray, value: float, others: list[np.ndarray]) -> np.ndarray:
    """A unit eigenvector of B'B for the eigenvalue `value`, at right angles to `others`, which belong to close values."""
    n = len(a)
    tiny = EPS * max(np.abs(a).max(), np.abs(b).max(initial=0)) or 1.0
    a = np.where(np.abs(a) < tiny, tiny, a)
    pivot, down = a * a, np.append(b / a[:-1], 0)  # B'B = L D L'
    top, low = np.zeros(n), np.zeros(n)  # multipliers of the eliminations from the top and from the bottom
    s, p = np.full(n, -value), np.full(n, pivot[-1] - value)
    for i in range(n - 1):
        over = s[i] + pivot[i] or tiny * tiny
        top[i] = pivot[i] * down[i] / over
        s[i + 1] = top[i] * down[i] * s[i] - value
    for i in range(n - 2, -1, -1):
        over = pivot[i] * down[i] ** 2 + p[i + 1] or tiny * tiny
        low[i] = down[i] * pivot[i] / over
        p[i] = p[i + 1] * pivot[i] / over - value
    best, most = np.zeros(n), -1.0
    for twist in np.argsort(np.abs(s + p + value), kind="stable"):
        if most > 0.5 or (most >= 0 and not others):
            break
        z = np.zeros(n)
        z[twist] = 1
        for i in range(twist - 1, -1, -1):
            z[i] = -top[i] * z[i + 1]
        for i in range(twist, n - 1):
            z[i + 1] = -low[i] * z[i]
        z /= np.linalg.norm(z)
        for _ in range(2):
            for other in others:
                z -= other * (other @ z)
        if (size := np.linalg.norm(z)) > most:
            best, most = z / (size or 1), size
    return best


def leading_directions(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` largest squared singular values of a square matrix and, as columns, their right singular vectors.

    Values that are zero but for rounding are left out.
    """
    a, b, turned = bidiagonalise(matrix)
    values = np.sort(squared_singular_values(a, b))[::-1]
    values = values[:k][values[:k] > (len(a) * EPS) ** 2 * values[0]]
    # Parts of the matrix that nothing joins are solved alone, each value in the part where it lies.
    cuts = np.flatnonzero(np.abs(b) <= EPS * (np.abs(a[:-1]) + np.abs(a[1:]))) + 1
    parts = [slice(i, j) for i, j in zip([0, *cuts], [*cuts, len(a)], strict=True)]
    inside = sorted(((v, p.start, p) for p in parts for v in squared_singular_values(a[p], b[p.start:p.stop - 1]).tolist()), key=lambda x: (-x[0], x[1]))
    vectors = np.zeros((len(a), len(values)))
    for i, (value, _, part) in enumerate(inside[:len(values)]):
        close = [vectors[part, j] for j in range(i) if inside[j][2] == part and inside[j][0] - value <= CLOSE * value]
        vectors[part, i] = twisted_vectors(a[part], b[part.start:part.stop - 1], value, close)
    return values, turned @ vectors
