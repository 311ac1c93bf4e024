"""Distribution tails used by the model reports (no SciPy needed)."""

from __future__ import annotations

import math


def normal_two_sided_p(z: float) -> float:
    """Two-sided standard-normal p-value of z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi2_sf(x: float, df: int) -> float:
    """Upper tail P(X >= x) of the chi-square distribution with integer ``df`` degrees."""
    if df <= 0:
        raise ValueError("df must be positive")
    if x <= 0:
        return 1.0
    h = x / 2.0
    if df % 2 == 0:
        term, total = 1.0, 1.0
        for i in range(1, df // 2):
            term *= h / i
            total += term
        return math.exp(-h) * total
    p = math.erfc(math.sqrt(h))
    if df == 1:
        return p
    term = math.sqrt(x) * math.exp(-h) / math.sqrt(math.pi / 2.0)
    total = term
    for i in range(1, (df - 1) // 2):
        term *= x / (2 * i + 1)
        total += term
    return p + total
