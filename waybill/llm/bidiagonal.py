"""Compute the singular values and right singular vectors of a small square matrix using dqds.

Householder reflections reduce the matrix to bidiagonal form. The dqds algorithm (Fernando and
Parlett, 1994) avoids cancellation, so small singular values have the same relative accuracy as
large ones. A twisted factorization (Dhillon and Parlett, 2004) then yields each singular vector.

A bidiagonal matrix ``B`` is stored as its ``diagonal`` and its superdiagonal ``upper``; ``q`` and
``e`` are their element-wise squares.
"""

from __future__ import annotations

import numpy as np

_EPS = float(np.finfo(np.float64).eps)

# Inverse iteration separates the vectors of clustered singular values, using this relative shift.
_CLUSTER_OFFSET = 512 * _EPS
_CLUSTER_STEPS = 3


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return ``v`` so that ``I - v v'`` maps the vector to the first axis; zero if aligned."""
    if not vector[1:].any():
        return np.zeros_like(vector)
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal * np.sqrt(2 / (normal @ normal))


def bidiagonalize(
    matrix: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return both diagonals of ``B = U' matrix V`` and the reflectors whose product is ``V``."""
    work, reflectors = matrix.astype(np.float64), []
    for k in range(len(work) - 1):
        left = _householder_vector(work[k:, k])
        work[k:, k:] -= np.outer(left, left @ work[k:, k:])
        right = _householder_vector(work[k, k + 1 :])
        work[k:, k + 1 :] -= np.outer(work[k:, k + 1 :] @ right, right)
        reflectors.append(right)
    return work.diagonal().copy(), work.diagonal(1).copy(), reflectors


def _dqds_step(q: list, e: list, shift: float) -> tuple[list, list, float] | None:
    """Apply one dqds transform, reducing each squared singular value by ``shift``.

    Return the new ``q`` and ``e`` and an upper bound on their smallest squared singular value, or
    None if ``shift`` exceeds the current smallest.
    """
    new_q, new_e = [], []
    pivot = upper_bound = q[0] - shift
    for off_diagonal, next_q in zip(e, q[1:]):
        if pivot < 0:
            return None
        new_q.append(pivot + off_diagonal)
        new_e.append(next_q * (off_diagonal / new_q[-1]))
        pivot = next_q * (pivot / new_q[-1]) - shift
        upper_bound = min(upper_bound, pivot)
    return None if pivot < 0 else ([*new_q, pivot], new_e, upper_bound)


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return all squared singular values in descending order.

    Each block is iterated until an off-diagonal entry is negligible, then split at that entry.
    """
    eigenvalues = []
    blocks = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        upper_bound, margin = 0.0, 1.0
        while e and min(e) > _EPS**2 * total_shift:
            shift = upper_bound * (1 - margin)
            if step := _dqds_step(q, e, shift):
                (q, e, upper_bound), total_shift, margin = (
                    step,
                    total_shift + shift,
                    margin / 4,
                )
            else:
                upper_bound, margin = shift, 0.75
        if e:
            split = e.index(min(e))
            blocks += [
                (q[: split + 1], e[:split], total_shift),
                (q[split + 1 :], e[split + 1 :], total_shift),
            ]
        else:
            eigenvalues.append(total_shift + q[0])
    return np.sort(eigenvalues)[::-1]


class _TwistedFactorization:
    """Top-down and bottom-up factorizations of ``B'B - shift``, joined at row ``twist``.

    The twist index has the smallest pivot magnitude, so it marks the vector's largest component.
    """

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, shift: float) -> None:
        q = (diagonal**2).tolist()
        e = (upper**2).tolist()
        tiny = shift * _EPS**2
        forward = [-shift]
        forward_pivots = []
        backward = [q[-1] - shift]
        backward_pivots = []
        for q_i, e_i in zip(q, e):
            forward_pivots.append(q_i + forward[-1] or tiny)
            forward.append(forward[-1] * e_i / forward_pivots[-1] - shift)
        for q_i, e_i in reversed(list(zip(q, e))):
            backward_pivots.append(e_i + backward[-1] or tiny)
            backward.append(backward[-1] * q_i / backward_pivots[-1] - shift)
        backward_pivots.reverse()
        twist_pivots = np.add(forward, backward[::-1]) + shift
        self.twist = k = int(np.abs(twist_pivots).argmin())
        self._pivots = np.array(
            [*forward_pivots[:k], twist_pivots[k] or tiny, *backward_pivots[k:]]
        )
        # Store (row, adjacent row towards the twist, multiplier) for every row except the twist.
        off_diagonal = diagonal[:-1] * upper
        self._links = [
            (row, row + 1, off_diagonal[row] / forward_pivots[row]) for row in range(k)
        ]
        for row in reversed(range(k, len(e))):
            self._links.append((row + 1, row, off_diagonal[row] / backward_pivots[row]))

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the factored system for ``rhs`` and normalize the solution to unit length."""
        solution = rhs.copy()
        for row, neighbor, multiplier in self._links:
            solution[neighbor] -= multiplier * solution[row]
        solution /= self._pivots
        for row, neighbor, multiplier in reversed(self._links):
            solution[row] -= multiplier * solution[neighbor]
        return solution / np.linalg.norm(solution)


def _orthogonalize(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Return the component of ``vector`` orthogonal to the orthonormal rows of ``basis``."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def singular_vectors(
    diagonal: np.ndarray, upper: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return right singular vectors of ``B`` as rows, one per entry of ``eigenvalues``.

    ``eigenvalues`` must be the leading positive squared singular values of ``B``.
    """
    size = len(diagonal)
    vectors = np.zeros((len(eigenvalues), size))
    rng = np.random.default_rng(0)
    for i, eigenvalue in enumerate(eigenvalues.tolist()):
        factors = _TwistedFactorization(diagonal, upper, eigenvalue)
        basis = vectors[:i]
        vector = _orthogonalize(basis, factors.solve(np.eye(1, size, factors.twist)[0]))
        if not np.linalg.norm(vector) > 0.5:
            factors = _TwistedFactorization(
                diagonal, upper, eigenvalue * (1 + _CLUSTER_OFFSET)
            )
            vector = rng.standard_normal(size)
            for _ in range(_CLUSTER_STEPS):
                vector = _orthogonalize(basis, factors.solve(vector))
        vectors[i] = vector / np.linalg.norm(vector)
    return vectors


def principal_axes(
    matrix: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``n_components`` singular values and their right singular vectors as columns.

    Numerically zero values are omitted. Each vector's largest-magnitude entry is positive.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(0), np.zeros((size, 0))
    diagonal, upper, reflectors = bidiagonalize(matrix / scale)
    eigenvalues = squared_singular_values(diagonal, upper)
    eigenvalues = eigenvalues[
        eigenvalues > eigenvalues[0] * (max(size, 64) * _EPS) ** 2
    ][:n_components]

    axes = singular_vectors(diagonal, upper, eigenvalues).T
    for reflector in reversed(reflectors):
        trailing_rows = axes[size - len(reflector) :]
        trailing_rows -= np.outer(reflector, reflector @ trailing_rows)
    largest_entries = axes[np.abs(axes).argmax(axis=0), np.arange(len(eigenvalues))]
    return scale * np.sqrt(eigenvalues), axes * np.sign(largest_entries)
