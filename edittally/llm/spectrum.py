"""Exact eigenvalues of integer matrices that are symmetric and positive semidefinite.

The characteristic polynomial is computed modulo many primes and put together by Chinese
remaindering, so every coefficient is exact.  All its roots are real, so the sign changes of the
polynomial moved to any point count the roots beyond it exactly, repeated ones included; halving
intervals isolates each root to any precision.  The null space at a root gives its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np

#: Significant bits of every root, and bits behind the point when looking for null spaces.
_BITS = 80


def primes(n: int) -> list[int]:
    """The ``n`` largest primes below 2**31."""
    found, candidate = [], (1 << 31) - 1
    while len(found) < n:
        if _is_prime(candidate):
            found.append(candidate)
        candidate -= 2
    return found


def _is_prime(n: int) -> bool:
    """Miller-Rabin with bases that decide every number below 2**32."""
    odd = (n - 1) // ((n - 1) & (1 - n))
    for base in (2, 7, 61):
        x, power = pow(base, odd, n), odd
        if x == 1:
            continue
        while x != n - 1 and power < n // 2:
            x, power = x * x % n, power * 2
        if x != n - 1:
            return False
    return True


def primes_needed(matrix: np.ndarray) -> int:
    """How many primes determine every coefficient: the k-th is at most ``comb(d, k) * (trace / d) ** k``."""
    d, trace = len(matrix), int(np.trace(matrix))
    most = max(comb(d, k) * (trace // d + 1) ** k for k in range(d + 1))
    return most.bit_length() // 30 + 1


def polynomial_modulo(matrix: np.ndarray, moduli: list[int]) -> np.ndarray:
    """The characteristic polynomial modulo each prime, leading coefficient first.

    Similarity transforms clear everything below the first subdiagonal (Hessenberg form), all
    primes together; the polynomial then follows from its leading minors.
    """
    p = np.array(moduli, np.int64)[:, None]
    p3 = p[:, :, None]
    h = np.stack([(matrix % m).astype(np.int64) for m in moduli])
    rows, d = np.arange(len(moduli)), len(matrix)
    for k in range(1, d - 1):
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        h[rows, k], h[rows, pivot] = h[rows, pivot], h[rows, k]
        h[rows, :, k], h[rows, :, pivot] = h[rows, :, pivot], h[rows, :, k]
        inverse = np.array([pow(int(x), -1, m) if x else 0 for x, m in zip(h[:, k, k - 1], moduli)])
        factor = h[:, k + 1 :, k - 1] * inverse[:, None] % p
        h[:, k + 1 :] = (h[:, k + 1 :] - factor[:, :, None] * h[:, k, None] % p3) % p3
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factor[:, None] % p3).sum(axis=2)) % p
    minors = [np.zeros((len(moduli), d + 1), np.int64)]
    minors[0][:, 0] = 1  # coefficients by rising power
    for k in range(d):
        new = np.roll(minors[k], 1, axis=1) - h[:, k, k, None] * minors[k] % p
        below = np.ones(len(moduli), np.int64)
        for i in range(k - 1, -1, -1):
            below = below * h[:, i + 1, i] % p[:, 0]
            new = new - (h[:, i, k] * below % p[:, 0])[:, None] * minors[i] % p
        minors.append(new % p)
    return minors[d][:, ::-1]


def join_remainders(remainders: np.ndarray, moduli: list[int]) -> list[int]:
    """The polynomial whose coefficients, alternating in sign, leave these remainders."""
    signs = np.where(np.arange(remainders.shape[1]) % 2, -1, 1)
    values, product = [0] * len(signs), 1
    for row, m in zip((remainders * signs) % np.array(moduli)[:, None], moduli):
        inverse = pow(product, -1, m)
        values = [v + product * ((int(r) - v) * inverse % m) for v, r in zip(values, row)]
        product *= m
    return [v * int(s) for v, s in zip(values, signs)]


def largest_roots(polynomial: list[int], most: int) -> Iterator[tuple[int, int]]:
    """The largest positive roots, repeated ones repeated, as ``(root * 2**scale, scale)`` rounded down."""
    rank = max(k for k, c in enumerate(polynomial) if c)
    trace = -polynomial[1] if len(polynomial) > 1 else 0

    for place in range(1, min(most, rank) + 1):
        scale = _BITS
        while _above(tuple(polynomial), 1 << _BITS, scale) < place:
            scale += _BITS  # a root far below one
        low, high = 1 << _BITS, (trace << scale) + 1
        scaled = [c << scale * k for k, c in enumerate(polynomial)]
        many = True
        while high - low > max(1, low >> _BITS):
            middle = (low + high) // 2
            if many:
                beyond = _above(tuple(polynomial), middle, scale) >= place
                low, high = (middle, high) if beyond else (low, middle)
                many = _above(tuple(polynomial), low, scale) != place or _above(tuple(polynomial), high, scale) != place - 1
            else:  # a single root is left, where the sign changes
                value = 0
                for c in scaled:
                    value = value * middle + c
                beyond = value != 0 and (value < 0) == bool(place % 2)
                low, high = (middle, high) if beyond else (low, middle)
        yield low, scale


@lru_cache(maxsize=4096)
def _above(polynomial: tuple[int, ...], point: int, scale: int) -> int:
    """How many roots lie beyond ``point / 2**scale``: the sign changes of the polynomial moved there."""
    moved = [c << scale * k for k, c in enumerate(polynomial)]
    for end in range(len(moved), 1, -1):
        for k in range(1, end):
            moved[k] += point * moved[k - 1]
    signs = [c > 0 for c in moved if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def null_vectors(matrix: np.ndarray, root: int, scale: int, n: int) -> np.ndarray:
    """``n`` orthonormal eigenvectors for ``root / 2**scale``, as rows.

    One step of inverse iteration from fixed vectors, in integers with many bits behind the point:
    the root is so close that everything outside its null space vanishes.
    """
    d = len(matrix)
    start = np.random.default_rng(d).integers(-(1 << 30), 1 << 30, (d, n)).astype(object)
    a = np.hstack([matrix * (1 << scale) - np.diag([root] * d).astype(object), start << scale])
    for k in range(d):
        pivot = k + int(np.argmax(np.abs(a[k:, k])))
        a[[k, pivot]] = a[[pivot, k]]
        if not a[k, k]:
            a[k, k] = 1
        a[k + 1 :, k:] -= a[k + 1 :, k, None] * a[None, k, k:] // a[k, k]
    out = a[:, d:] << 2 * _BITS
    for k in range(d - 1, -1, -1):
        out[k] = (out[k] - (a[k, k + 1 : d, None] * out[k + 1 :]).sum(axis=0)) // a[k, k]
    largest = np.abs(out).max(axis=0)
    return np.linalg.qr((out / largest).astype(float))[0].T
