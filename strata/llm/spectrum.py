"""Exact eigenvalues and eigenvectors of small symmetric matrices of whole numbers.

The characteristic polynomial is computed without rounding: modulo many primes by
reduction to Hessenberg form, then joined by the Chinese remainder theorem.  All its
roots are real, so the sign changes of its coefficients, once it is shifted by a,
count the roots above a exactly.  That isolates every root; inverse iteration in
decimal arithmetic finds the vectors.
"""

from __future__ import annotations

import math
from decimal import Decimal, localcontext

import numpy as np

# Roots are found to this many binary places after the point, vectors with this many digits.
ROOT_BITS = 128
DIGITS = 80


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every n below 3.2 * 10^9."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    return all(any(pow(base, odd << i, n) == n - 1 for i in range(twos)) or pow(base, odd, n) == 1 for base in (2, 3, 5, 7))


def _primes_beyond(bound: int) -> list[int]:
    """The largest primes below 2^31 whose product exceeds ``bound``."""
    primes, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(n):
            primes.append(n)
            product *= n
        n -= 2
    return primes


def _modular_polynomials(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """The coefficients of ``det(x - matrix)`` modulo every prime, lowest power first."""
    h = np.stack([(matrix % p).astype(np.int64) for p in primes])
    p, every, d = np.array(primes), np.arange(len(primes)), len(matrix)
    for k in range(d - 2):
        below = k + 1
        pivot = below + np.argmax(h[:, below:, k] != 0, axis=1)
        h[every, below], h[every, pivot] = h[every, pivot], h[every, below]
        h[every, :, below], h[every, :, pivot] = h[every, :, pivot], h[every, :, below]
        inverse = np.array([pow(int(a), -1, q) if a else 0 for a, q in zip(h[:, below, k], primes, strict=True)])
        factors = h[:, below + 1 :, k] * inverse[:, None] % p[:, None]
        h[:, below + 1 :] = (h[:, below + 1 :] - factors[:, :, None] * h[:, below, None, :]) % p[:, None, None]
        moved = (h[:, :, below + 1 :] * factors[:, None, :] % p[:, None, None]).sum(axis=2)
        h[:, :, below] = (h[:, :, below] + moved) % p[:, None]

    polynomials = np.zeros((d + 1, len(primes), d + 1), dtype=np.int64)
    polynomials[0, :, 0] = 1
    for k in range(d):
        new = -h[:, k, k, None] * polynomials[k] % p[:, None]
        new[:, 1:] += polynomials[k, :, :-1]
        chain = np.ones(len(primes), dtype=np.int64)
        for i in range(k - 1, -1, -1):
            chain = chain * h[:, i + 1, i] % p
            new -= (h[:, i, k] * chain % p)[:, None] * polynomials[i] % p[:, None]
        polynomials[k + 1] = new % p[:, None]
    return polynomials[d]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """The exact coefficients of ``det(x - matrix)``, lowest power first.

    ``matrix`` holds Python integers, is symmetric and has no negative eigenvalue, so
    no coefficient exceeds ``(1 + trace / d) ^ d``.
    """
    d = len(matrix)
    if not d:
        return [1]
    primes = _primes_beyond(2 * (2 + int(np.trace(matrix)) // d) ** d)
    residues = _modular_polynomials(matrix, primes)
    product = math.prod(primes)
    shares = [product // p * pow(product // p, -1, p) for p in primes]
    whole = [sum(int(r) * s for r, s in zip(column, shares, strict=True)) % product for column in residues.T]
    return [c - product if c > product // 2 else c for c in whole]


def _roots_above(polynomial: list[int], a: int) -> int:
    """How many roots of a polynomial with only real roots exceed ``a``, repeated ones counted each time."""
    shifted = polynomial[::-1]
    for stop in range(len(shifted), 1, -1):
        for i in range(1, stop):
            shifted[i] += a * shifted[i - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(x != y for x, y in zip(signs, signs[1:], strict=False))


def _value(polynomial: list[int], a: int) -> int:
    value = 0
    for c in reversed(polynomial):
        value = value * a + c
    return value


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest positive roots in falling order, in units of ``2 ^ -ROOT_BITS``, rounded up.

    Fewer if there are fewer.  All roots must be real and none negative.
    """
    zeros = next(i for i, c in enumerate(polynomial) if c)
    scaled = [c << (ROOT_BITS * (len(polynomial) - 1 - i)) for i, c in enumerate(polynomial)][zeros:]
    count = min(count, len(scaled) - 1)
    if count < 1:
        return []
    # No root exceeds their sum, which is the negative of the second coefficient.
    waiting, roots = [(0, -scaled[-2], len(scaled) - 1, 0)], []
    while waiting and len(roots) < count:
        low, high, above_low, above_high = waiting.pop()
        inside = above_low - above_high
        if not inside:
            continue
        if inside == 1:  # the sign changes once in between
            while high - low > 1:
                middle = (low + high) // 2
                value = _value(scaled, middle)
                passed = not value or (value > 0) == (above_high % 2 == 0)
                low, high = (low, middle) if passed else (middle, high)
            roots.append(high)
        elif high - low <= 1:
            roots += [high] * inside
        else:
            middle = (low + high) // 2
            above = _roots_above(scaled, middle)
            waiting += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return roots[:count]


def _eliminated(matrix: np.ndarray, tiny: Decimal) -> tuple[np.ndarray, np.ndarray]:
    """Triangular factors of ``matrix`` in one array, and the order of its rows; zero pivots become ``tiny``."""
    a, order = matrix.copy(), np.arange(len(matrix))
    for k in range(len(a)):
        pivot = k + int(np.argmax(abs(a[k:, k])))
        a[[k, pivot]], order[[k, pivot]] = a[[pivot, k]], order[[pivot, k]]
        a[k, k] = a[k, k] or tiny
        a[k + 1 :, k] /= a[k, k]
        a[k + 1 :, k + 1 :] -= a[k + 1 :, k, None] * a[k, k + 1 :]
    return a, order


def _solved(factors: np.ndarray, order: np.ndarray, right: np.ndarray) -> np.ndarray:
    y = right[order]
    for k in range(1, len(y)):
        y[k] -= factors[k, :k] @ y[:k]
    for k in reversed(range(len(y))):
        y[k] = (y[k] - (factors[k, k + 1 :] @ y[k + 1 :] if k + 1 < len(y) else 0)) / factors[k, k]
    return y


def leading_components(matrix: np.ndarray, count: int) -> tuple[list[Decimal], np.ndarray]:
    """The ``count`` largest positive eigenvalues in falling order, and their unit eigenvectors as columns.

    ``matrix`` holds Python integers, is symmetric and has no negative eigenvalue.
    Vectors of a repeated eigenvalue are orthogonal to each other.
    """
    roots = largest_roots(characteristic_polynomial(matrix), count)
    with localcontext() as context:
        context.prec = DIGITS + len(str(max(map(abs, matrix.ravel().tolist()), default=0)))
        exact = np.array([[Decimal(int(v)) for v in row] for row in matrix], dtype=object).reshape(matrix.shape)
        values = [Decimal(root) / 2**ROOT_BITS for root in roots]
        tiny, found = Decimal(2) ** -ROOT_BITS, []
        for i, value in enumerate(values):
            factors = _eliminated(exact - np.diag([value] * len(exact)), tiny)
            # A fixed start that no eigenvector is likely to be orthogonal to.
            vector = np.array([Decimal((j + 1) * (i + 7) * 7919 % 1009 + 1) for j in range(len(exact))], dtype=object)
            for _ in range(3):
                vector = _solved(*factors, vector)
                for other in found:
                    vector = vector - (vector @ other) * other
                vector = vector / (vector @ vector).sqrt()
            found.append(vector)
    return values, np.array(found, dtype=np.float64).reshape(len(found), len(matrix)).T
