"""Compute the leading eigenpairs of a covariance matrix by spectrum slicing (Parlett, 1980).

By Sylvester's law of inertia, the number of positive pivots in the LDL^T factorization of
``A - shift * I`` equals the number of eigenvalues of the symmetric matrix ``A`` above the shift.
The matrix is first reduced to tridiagonal form, which preserves its spectrum and makes the
factorization cheap and stable.
"""

import numpy as np

# Eigenvalues below this fraction of the spectral bound are rounding noise and treated as zero.
_ZERO_TOLERANCE = 1e-11
_EPSILON = np.finfo(float).eps
_MAX_ITERATIONS = 200


def leading_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``count`` positive eigenvalues, descending, and their unit eigenvectors as rows.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get a deterministic
    orthonormal basis of their eigenspace.
    """
    scale = np.abs(covariance).max(initial=0)
    values = []
    vectors = np.empty((0, len(covariance)))
    if not scale:
        return np.array(values), vectors
    tridiagonal, basis = _tridiagonalize(covariance / scale)
    spectrum = _TridiagonalSpectrum(tridiagonal)
    for rank in range(
        1, min(count, spectrum.count_above(_ZERO_TOLERANCE * spectrum.bound)) + 1
    ):
        value, vector = spectrum.eigenpair(rank, vectors)
        values = [*values, value]
        vectors = np.vstack([vectors, vector])
    vectors = vectors @ basis.T
    largest_entries = np.take_along_axis(
        vectors, np.abs(vectors).argmax(axis=1, keepdims=True), axis=1
    )
    # Rounding error may leave repeated eigenvalues slightly out of order.
    return scale * np.minimum.accumulate(values), vectors * np.sign(largest_entries)


class _TridiagonalSpectrum:
    """Eigensolver for a symmetric tridiagonal matrix. Rank 1 is the largest eigenvalue."""

    def __init__(self, matrix: np.ndarray):
        self._matrix = matrix
        self._rows = list(
            zip(np.diag(matrix).tolist(), [0.0, *(np.diag(matrix, 1) ** 2).tolist()])
        )
        self.bound = 1.01 * float(np.abs(matrix).sum(axis=1).max())
        self._resolution = 4 * (len(matrix) + 8) * _EPSILON * self.bound

    def count_above(self, shift: float) -> int:
        """Count the eigenvalues above ``shift`` as the shifted matrix's positive LDL^T pivots."""
        num_positive, pivot, shift = 0, 1.0, float(shift)
        for diagonal, off_diagonal_squared in self._rows:
            pivot = diagonal - shift - off_diagonal_squared / pivot or -1e-200
            num_positive += pivot > 0
        return num_positive

    def eigenpair(
        self, rank: int, previous_vectors: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the eigenvalue at ``rank`` and a unit eigenvector orthogonal to the previous ones.

        Rayleigh quotient iteration converges cubically, but may reach any eigenvalue. The interval
        bracketing the target is therefore bisected at every step, and its midpoint is used as the
        shift whenever the quotient falls outside it.
        """
        low, high = self._isolate(rank)
        vector = np.random.default_rng(rank).standard_normal(len(self._matrix))
        quotient, was_converged = low, False
        for _ in range(_MAX_ITERATIONS):
            vector = self._solve(
                quotient if low < quotient < high else (low + high) / 2, vector
            )
            for _ in ("remove", "what rounding left"):
                vector -= previous_vectors.T @ (previous_vectors @ vector)
                vector /= np.linalg.norm(vector)
            matvec = self._matrix @ vector
            quotient = float(vector @ matvec)
            residual = np.linalg.norm(matvec - quotient * vector)
            is_converged = self._certifies(rank, quotient, residual)
            # One extra iteration after convergence brings the vector to full precision.
            if is_converged and was_converged:
                return quotient, vector
            (low, high), was_converged = self._halve(rank, low, high), is_converged
        raise ArithmeticError(f"eigenvalue {rank} could not be certified")

    def _isolate(self, rank: int) -> tuple[float, float]:
        """Return an interval that contains only this eigenvalue or is too narrow to bisect."""
        low, high = 0.0, self.bound
        while (
            self.count_above(low) - self.count_above(high) > 1
            and high - low > self._resolution
        ):
            low, high = self._halve(rank, low, high)
        return low, high

    def _halve(self, rank: int, low: float, high: float) -> tuple[float, float]:
        midpoint = (low + high) / 2
        return (
            (midpoint, high) if self.count_above(midpoint) >= rank else (low, midpoint)
        )

    def _certifies(self, rank: int, value: float, residual: float) -> bool:
        """Check that the residual is within rounding error and ``value`` has the expected rank."""
        tolerance = rank * self._resolution
        has_expected_rank = (
            self.count_above(value + tolerance)
            < rank
            <= self.count_above(value - tolerance)
        )
        return residual <= tolerance and has_expected_rank

    def _solve(self, shift: float, vector: np.ndarray) -> np.ndarray:
        try:
            solution = np.linalg.solve(
                self._matrix - shift * np.eye(len(vector)), vector
            )
            if np.isfinite(solution).all():
                return solution / np.abs(solution).max()
        except np.linalg.LinAlgError:
            pass
        # The shift is an eigenvalue to machine precision. A slightly perturbed shift works as well.
        return self._solve(shift + 2 * _EPSILON * self.bound, vector)


def _tridiagonalize(symmetric: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``T`` and orthogonal ``Q`` with ``symmetric = Q T Q^T`` by Householder reflections."""
    matrix = symmetric.copy()
    basis = np.eye(len(symmetric))
    for k in range(1, len(matrix) - 1):
        reflector = matrix[k:, k - 1].copy()
        norm = np.linalg.norm(reflector)
        if norm < _EPSILON**2:
            continue
        reflector[0] += np.copysign(norm, reflector[0])
        reflector /= np.linalg.norm(reflector)
        for block in (matrix[k:, k - 1 :].T, matrix[k - 1 :, k:], basis[:, k:]):
            block -= 2 * np.outer(block @ reflector, reflector)
    superdiagonal = np.diag(np.diag(matrix, 1), 1)
    return np.diag(np.diag(matrix)) + superdiagonal + superdiagonal.T, basis
