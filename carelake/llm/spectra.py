"""Eigenvalues and eigenvectors of symmetric integer matrices, from the exact characteristic polynomial."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import SparkSession

FRACTION = 64  # binary places of eigenvalues


def primes_below(top: int, count: int) -> list[int]:
    """The ``count`` largest odd primes below ``top``, which is at most 2**31."""
    sieve = np.ones(int(top**0.5) + 2, bool)
    sieve[:2] = False
    for i in range(2, int(len(sieve)**0.5) + 1):
        sieve[i * i::i] &= not sieve[i]
    small = np.flatnonzero(sieve)
    odd = range(top - 1 - top % 2, 2, -2)
    return list(itertools.islice((c for c in odd if (c % small[small < c]).all()), count))


def polynomial_mod(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomial modulo each prime, constant term first.

    ``matrix`` holds the residues for each prime. Similar transformations bring it to
    Hessenberg form, whose leading minors follow a recurrence.
    """
    h, n, p = matrix.copy(), matrix.shape[1], primes[:, None]
    every = np.arange(len(primes))
    for k in range(1, n - 1):
        pivot = k + (h[:, k:, k - 1] != 0).argmax(1)
        h[every, pivot], h[every, k] = h[every, k], h[every, pivot]
        h[every, :, pivot], h[every, :, k] = h[every, :, k], h[every, :, pivot]
        inverse = np.array([pow(int(v), -1, int(q)) if v else 0 for v, q in zip(h[:, k, k - 1], primes)])
        factor = h[:, k + 1:, k - 1] * inverse[:, None] % p
        h[:, k + 1:] = (h[:, k + 1:] - factor[:, :, None] * h[:, None, k] % p[:, :, None]) % p[:, :, None]
        # The inverse transformation adds each column, times its factor, to column k.
        for i in range(k + 1, n):
            h[:, :, k] = (h[:, :, k] + h[:, :, i] * factor[:, i - k - 1, None]) % p
    minors = np.zeros((n + 1, len(primes), n + 1), np.int64)
    minors[0, :, 0] = 1
    for k in range(1, n + 1):
        new = -h[:, k - 1, k - 1, None] * minors[k - 1] % p
        new[:, 1:] += minors[k - 1, :, :-1]
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, 0, -1):
            below = below * h[:, i, i - 1] % primes
            new -= (below * h[:, i - 1, k - 1] % primes)[:, None] * minors[i - 1] % p
        minors[k] = new % p
    return minors[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact characteristic polynomial of a symmetric matrix of Python integers with no negative eigenvalue.

    No coefficient exceeds (1 + trace / size) ** size. As many primes as that takes are
    dealt over tasks, and the remainders put together by the Chinese remainder theorem.
    """
    n = len(matrix)
    bound = (2 + int(np.trace(matrix)) // n) ** n
    primes = primes_below(1 << 31, 2 + bound.bit_length() // 30)

    def run(batches):
        for batch in batches:
            q = batch["prime"].to_numpy()
            found = polynomial_mod(np.stack([(matrix % int(p)).astype(np.int64) for p in q]), q) if len(q) else []
            yield batch.assign(remainders=list(found))

    tasks = max(1, len(primes) * n**3 // 10**8)
    rows = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(tasks).mapInPandas(
        run, "prime long, remainders array<long>").collect()
    product, found = 1, [0] * (n + 1)
    for p, remainders in rows:
        inverse = pow(product, -1, p)
        found = [c + (r - c) * inverse % p * product for c, r in zip(found, remainders)]
        product *= p
    return [c - product if c > product // 2 else c for c in found]


def _above(polynomial: list[int], at: int) -> int:
    """How many roots lie above ``at``: the sign changes after a shift by it, as all roots are real."""
    c = polynomial[:]
    for i in range(len(c) - 1):
        for k in range(len(c) - 2, i - 1, -1):
            c[k] += at * c[k + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _refine(polynomial: list[int], low: int, high: int) -> int:
    """The one root in (low, high], rounded up: Newton steps, or halving where these leave the interval."""
    def value(x: int) -> tuple[int, int]:
        v = slope = 0
        for c in reversed(polynomial):
            slope = slope * x + v
            v = v * x + c
        return v, slope

    v, slope = value(high)
    if v == 0:
        return high
    positive, x = v > 0, high
    while high - low > 1:
        step = x - v // slope if slope else low
        x = step if low < step < high else (low + high) // 2
        v, slope = value(x)
        if v == 0:
            return x
        if (v > 0) == positive:
            high = x
            # A step that stays on one side closes in from there only, so look just below as well.
            if high - 1 > low and (value(high - 1)[0] > 0) != positive:
                return high
        else:
            low = x
    return high


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The ``count`` largest positive roots as (root * 2**FRACTION, multiplicity), largest first.

    All roots must be real and none negative. Intervals are halved until each holds one
    root, or roots that agree in all binary places.
    """
    zeros = next(i for i, c in enumerate(polynomial) if c)
    n = len(polynomial) - 1 - zeros
    scaled = [c << FRACTION * (n - i) for i, c in enumerate(polynomial[zeros:])]
    top = 1 << (abs(scaled[-2]).bit_length() if n else 0)  # above the sum of all roots
    found, open_parts = [], [(0, top, n, 0)] if n else []
    while open_parts and sum(m for _, m in found) < count:
        low, high, above_low, above_high = open_parts.pop()
        inside = above_low - above_high
        if inside == 1:
            found.append((_refine(scaled, low, high), 1))
        elif inside and high - low == 1:
            found.append((high, inside))
        elif inside:
            middle = (low + high) // 2
            above = _above(scaled, middle)
            open_parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found


def null_vectors(matrix: np.ndarray, root: int, count: int, places: int = 192) -> np.ndarray:
    """``count`` orthogonal unit vectors for an eigenvalue with that multiplicity, as columns.

    Inverse iteration on the matrix less the eigenvalue, in fixed-point numbers with
    ``places`` binary places: the last pivots all but vanish, and the solutions point
    along the null space.
    """
    n, one = len(matrix), 1 << places
    a = matrix * one
    a[np.diag_indices(n)] -= root << places - FRACTION
    rng = np.random.default_rng(0)
    b = rng.integers(-1 << 30, 1 << 30, (n, count)).astype(object) * one
    a = np.concatenate([a, b], axis=1)
    for k in range(n):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factors = a[k + 1:, k] * one // a[k, k]
        a[k + 1:, k:] -= factors[:, None] * a[k, k:] >> places
    x = np.zeros((n, count), object)
    for k in range(n - 1, -1, -1):
        x[k] = (a[k, n:] - ((a[k, k + 1:n] @ x[k + 1:] >> places) if k < n - 1 else 0)) * one // a[k, k]
    scale = max(abs(v) for v in x.flat)
    return np.linalg.qr((x * (1 << 60) // scale).astype(float))[0]


def principal_axes(spark: SparkSession, matrix: np.ndarray, count: int) -> tuple[list[float], np.ndarray]:
    """Up to ``count`` positive eigenvalues, falling, and their unit eigenvectors as columns."""
    values, vectors = [], [np.zeros((len(matrix), 0))]
    for root, times in largest_roots(characteristic_polynomial(spark, matrix), count):
        values += [root / (1 << FRACTION)] * times
        vectors.append(null_vectors(matrix, root, times))
    return values[:count], np.concatenate(vectors, axis=1)[:, :count]
