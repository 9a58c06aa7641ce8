"""Plain-Python statistics used as independent checks of the Spark expressions.

Tails are integrals of the densities, computed numerically.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np


def norm_sf2(z):
    return None if z is None else math.erfc(abs(z) / math.sqrt(2.0))


def _area(density, start, end, steps=4000):
    """The integral of a smooth density by Gauss-Legendre quadrature on equal parts."""
    nodes, weights = np.polynomial.legendre.leggauss(12)
    edges = np.linspace(start, end, steps // 12 + 1)
    half = np.diff(edges)[:, None] / 2
    points = (edges[:-1, None] + half) + half * nodes
    return float((density(points) * weights * half).sum())


def chi2_sf(x, k):
    """P(X > x), X being the sum of k squared standard normals: the distance from the origin of
    a k-dimensional standard normal point exceeds sqrt(x)."""
    if x is None or k is None or k < 1:
        return None
    if x <= 0:
        return 1.0
    scale = math.log(2) * (1 - k / 2) - math.lgamma(k / 2)
    start = math.sqrt(x)
    return _area(lambda r: np.exp(scale + (k - 1) * np.log(r) - r * r / 2), start, max(start, math.sqrt(k)) + 14)


def t_sf2(t, v):
    """P(|T| > |t|) for v degrees of freedom. With t = sqrt(v) tan(angle) the density is
    proportional to cos(angle) ** (v - 1)."""
    if t is None or v is None or v < 1:
        return None
    scale = math.lgamma((v + 1) / 2) - math.lgamma(v / 2) - math.log(math.pi) / 2
    angle = math.atan(abs(t) / math.sqrt(v))
    return 2 * _area(lambda a: np.exp(scale) * np.cos(a) ** (v - 1), angle, math.pi / 2)


def div(a, b):
    return None if a is None or b is None or b == 0 else a / b


def ztest(k_t, n_t, k_c, n_c):
    r_t, r_c = div(k_t, n_t), div(k_c, n_c)
    pooled = div(k_t + k_c, n_t + n_c)
    z = None
    if r_t is not None and r_c is not None and pooled is not None:
        se = math.sqrt(pooled * (1 - pooled) * (1 / n_t + 1 / n_c))
        z = div(r_t - r_c, se)
    lift = None if r_t is None or not r_c else r_t / r_c - 1
    return dict(rate_control=r_c, rate_treatment=r_t, lift=lift, z=z, p_value=norm_sf2(z))


def zq(p):
    return NormalDist().inv_cdf(p)
