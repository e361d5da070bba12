"""Numerics for sizing a two-sample t-test (no SciPy needed).

The power of a two-sided two-sample t-test with first arm ``n``, second arm
``ratio * n``, standardised effect ``d`` and level ``alpha`` is

    P(T > c) + P(T < -c),   T ~ noncentral t(df, nc),
    df = n (1 + ratio) - 2,  nc = d * sqrt(n * ratio / (1 + ratio)),
    c  = upper alpha/2 point of the central t(df).

With ``S = sqrt(V / df)`` and ``V ~ chi2(df)`` independent of ``Z ~ N(0, 1)``,
``T = (Z + nc) / S``, so every tail above is an expectation over one variable,
``E[Phi(+-(c S) -+ nc)]``.  We integrate over ``y = log(V / df)`` on a grid with
the trapezoid rule; the integrand is smooth and decays fast, which makes that
rule converge very quickly.

Power rises with the size and with the effect, so either follows from the other by a
search for a root.  Every function works on whole arrays: all rows of an Arrow batch
that have not found theirs yet take each step of a search together.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np

_STD = NormalDist()
#: Nodes of a grid at least and at most, and the distance of two nodes where the range of y is wide.
FEWEST, MOST, SPACING = 161, 40_001, 0.02
#: Numbers that one grid holds at most.
CELLS = 2_000_000


def _each(f: Callable[[float], float], x: np.ndarray) -> np.ndarray:
    """A scalar function of every element."""
    return np.frompyfunc(f, 1, 1)(x).astype(float)


def _upper_normal(x: np.ndarray) -> np.ndarray:
    """P(Z > x), elementwise."""
    return 0.5 * _each(math.erfc, x / math.sqrt(2.0))


class ChiGrid:
    """Nodes ``S = sqrt(V / df)`` and weights for ``V ~ chi2(df)``, for an array of ``df``.

    The range in ``y`` covers all but about 1e-15 of the mass in each tail: a normal range for large ``df`` and the
    chi-square tail bounds ``P(V < v) ~ (v/2)^(df/2) / Gamma(df/2 + 1)`` and ``V < df + 14 sqrt(2 df) + 80`` otherwise.
    Rows that need similarly many nodes share a matrix.
    """

    def __init__(self, df: np.ndarray) -> None:
        half, wide = df / 2.0, 14.0 * np.sqrt(2.0 * df)
        gamma = _each(math.lgamma, half + 1.0)
        low = (math.log(1e-15) + gamma) / half + math.log(2.0) - np.log(df)
        low = np.maximum(low, np.where(df > wide, np.log(np.maximum(df - wide, 1e-300) / df), -np.inf)).clip(-700.0)
        high = np.log((df + wide + 80.0) / df).clip(max=700.0)
        nodes = np.clip((high - low) / SPACING, FEWEST, MOST)
        size = np.minimum(FEWEST * 2 ** np.ceil(np.log2(nodes / FEWEST)), MOST).astype(int)
        self.length, self.parts = len(df), []
        for n in np.unique(size):
            same = np.nonzero(size == n)[0]
            for rows in np.array_split(same, -(-len(same) * n // CELLS)):
                y = np.linspace(low[rows], high[rows], n, axis=1)
                log_w = half[rows, None] * (y - np.expm1(y))  # up to a constant
                w = np.exp(log_w - log_w.max(1, keepdims=True))
                w[:, [0, -1]] *= 0.5
                self.parts.append((rows, np.exp(y / 2.0), w / w.sum(1, keepdims=True)))

    def upper_tail(self, c: np.ndarray, nc: np.ndarray | None = None, of: np.ndarray | None = None) -> np.ndarray:
        """P(T > c) for a t with these degrees of freedom (those at the positions ``of``, if given) and noncentrality ``nc``."""
        place = np.arange(self.length)
        if of is not None:
            place = np.full(self.length, -1)
            place[of] = np.arange(len(of))
        out = np.empty(len(c))
        for rows, s, w in self.parts:
            at = place[rows]
            if (at < 0).any():
                s, w, at = s[at >= 0], w[at >= 0], at[at >= 0]
            shift = 0.0 if nc is None else nc[at, None]
            out[at] = (w * _upper_normal(np.minimum(c[at, None] * s, 1e300) - shift)).sum(1)
        return out


def rising_root(f: Callable[[np.ndarray, np.ndarray], np.ndarray], start: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Where the rising function ``f`` is zero, for every element of an array; NaN where no bracket is found.

    ``f`` gets values and the positions of the elements that they belong to, as those that are found leave the search.
    Growing steps from ``start`` bracket the roots, which regula falsi (Illinois variant) then narrows.
    """
    low, high = start.copy(), start.copy()
    f_low = f(start, np.arange(len(start)))
    f_high = f_low.copy()
    for _ in range(80):
        open_ = np.nonzero((f_low > 0) | (f_high < 0))[0]
        if not len(open_):
            break
        down = f_low[open_] > 0
        near, f_near = np.where(down, low[open_], high[open_]), np.where(down, f_low[open_], f_high[open_])
        far = np.where(down, near - step[open_], near + step[open_])
        f_far = f(far, open_)
        low[open_], f_low[open_] = np.where(down, far, near), np.where(down, f_far, f_near)
        high[open_], f_high[open_] = np.where(down, near, far), np.where(down, f_near, f_far)
        step = step * 4.0
    roots = (low + high) / 2.0
    roots[(f_low > 0) | (f_high < 0)] = np.nan
    rows = np.nonzero(~np.isnan(roots))[0]
    low, high, f_low, f_high, found, side = low[rows], high[rows], f_low[rows], f_high[rows], roots[rows], np.zeros(len(rows))
    for _ in range(200):
        if not len(rows):
            break
        with np.errstate(divide="ignore", invalid="ignore"):
            at = high - f_high * (high - low) / (f_high - f_low)
        at = np.where((at > low) & (at < high), at, (low + high) / 2.0)
        value = f(at, rows)
        moved, found = np.abs(at - found), at
        roots[rows] = at
        below = value < 0
        f_high = np.where(below & (side < 0), f_high / 2.0, f_high)
        f_low = np.where(~below & (side > 0), f_low / 2.0, f_low)
        low, f_low = np.where(below, at, low), np.where(below, value, f_low)
        high, f_high = np.where(below, high, at), np.where(below, f_high, value)
        side = np.where(below, -1.0, 1.0)
        close = 1e-13 * np.maximum(1.0, np.abs(at))
        left = ~((high - low <= close) | (moved <= close) | (np.abs(value) < 1e-15) | np.isnan(at))
        rows, low, high, f_low, f_high, found, side = (x[left] for x in (rows, low, high, f_low, f_high, found, side))
    return roots


def critical_value(p: np.ndarray, df: np.ndarray, grid: ChiGrid) -> np.ndarray:
    """The ``c`` that a central t exceeds with probability ``p`` (below 0.5).

    The search starts from the first terms of the expansion of ``c`` in powers of ``1 / df``.
    """
    z, v = _each(_STD.inv_cdf, 1.0 - p), np.maximum(df, 1.0)
    start = z + (z**3 + z) / (4 * v) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * v**2)
    step = np.minimum(1.0, 10.0 / v**3 + 1e-12)
    return np.exp(rising_root(lambda x, of: p[of] - grid.upper_tail(np.exp(np.minimum(x, 700.0)), of=of), np.log(start), step))


def p_value(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Two-sided p-value of a t statistic."""
    return 2.0 * ChiGrid(np.asarray(df, float)).upper_tail(np.abs(np.asarray(t, float)))


def _power(grid: ChiGrid, c: np.ndarray, nc: np.ndarray, alternative: str, of: np.ndarray | None = None) -> np.ndarray:
    """Share of tests beyond the critical value at noncentrality ``nc``."""
    if alternative == "two-sided":
        return grid.upper_tail(c, nc, of) + grid.upper_tail(c, -nc, of)
    return grid.upper_tail(c, nc if alternative == "larger" else -nc, of)


def _tail(alpha: np.ndarray, alternative: str) -> np.ndarray:
    return alpha / 2.0 if alternative == "two-sided" else alpha


def _arrays(*values) -> tuple[tuple[int, ...], list[np.ndarray]]:
    """Values of one shape as flat arrays of doubles, NaN for None, and that shape."""
    values = np.broadcast_arrays(*[np.asarray(v, dtype=float) for v in values])
    return values[0].shape, [v.ravel().copy() for v in values]


def ttest_power(d, n, alpha, ratio=1.0, alternative: str = "two-sided"):
    """Power of the two-sample t-test with first arm ``n`` (may be fractional)."""
    shape, (d, n, alpha, ratio) = _arrays(d, n, alpha, ratio)
    df = n * (1.0 + ratio) - 2.0
    grid = ChiGrid(df)
    c = critical_value(_tail(alpha, alternative), df, grid)
    return _power(grid, c, d * np.sqrt(n * ratio / (1.0 + ratio)), alternative).reshape(shape)[()]


def normal_design_constants(alpha: float, power: float, alternative: str = "two-sided") -> tuple[float, float]:
    """``(z, delta)`` of the normal approximation for one design.

    ``z`` is the critical normal point and ``delta`` the standardised shift at
    which a z-test reaches ``power`` (both tails counted when two-sided).
    """
    if alternative == "two-sided":
        z = _STD.inv_cdf(1.0 - alpha / 2.0)
        delta = z + _STD.inv_cdf(power)
        for _ in range(50):
            nxt = z + _STD.inv_cdf(power - _STD.cdf(-delta - z))
            if abs(nxt - delta) < 1e-15:
                break
            delta = nxt
        return z, delta
    z = _STD.inv_cdf(1.0 - alpha)
    return z, z + _STD.inv_cdf(power)


def closed_form_n(d, z, delta, ratio=1.0):
    """First-arm size from the normal approximation with Guenther's small-sample term."""
    return (1.0 + 1.0 / ratio) * delta * delta / (d * d) + z * z / (2.0 * (1.0 + ratio))


def _constants(alpha: np.ndarray, power: np.ndarray, alternative: str) -> np.ndarray:
    """``z`` and ``delta`` of every row, solved once per distinct design."""
    designs, row = np.unique(np.stack([alpha, power]), axis=1, return_inverse=True)
    return np.array([normal_design_constants(a, b, alternative) for a, b in designs.T]).reshape(-1, 2)[row.ravel()].T


def solve_n(d, alpha, power, ratio=1.0, alternative: str = "two-sided"):
    """First-arm size ``n > 1`` at which the t-test has exactly ``power``; NaN if undefined.

    The search runs over the logarithm of the size above the least one that leaves degrees of freedom, from the
    closed form on, which is about ``1 / n`` off.
    """
    shape, (d, alpha, power, ratio) = _arrays(d, alpha, power, ratio)
    d, out = np.abs(d), np.full(d.size, np.nan)
    ok = np.isfinite(d) & (d > 0) & (alpha > 0) & (alpha < 1) & (power > 0) & (power < 1) & (ratio > 0)
    if ok.any():
        d, alpha, power, ratio = d[ok], alpha[ok], power[ok], ratio[ok]
        least = np.maximum(2.0 / (1.0 + ratio), 1.0)
        start = np.maximum(closed_form_n(d, *_constants(alpha, power, alternative), ratio) - least, 1e-3)
        size = lambda x, of: least[of] + np.exp(np.maximum(x, -27.0))
        missed = lambda x, of: ttest_power(d[of], size(x, of), alpha[of], ratio[of], alternative) - power[of]
        root = rising_root(missed, np.log(start), np.minimum(1.0, 1.0 / start**2 + 1e-12))
        out[ok] = np.where(np.isnan(root), least, size(root, slice(None)))
    return out.reshape(shape)[()]


def solve_effect(n, alpha, power, ratio=1.0):
    """Standardised effect ``d > 0`` at which a two-sided t-test with first arm ``n`` has exactly ``power``.

    NaN if undefined: without degrees of freedom, or where no effect is needed because ``power`` is at most ``alpha``.
    """
    shape, (n, alpha, power, ratio) = _arrays(n, alpha, power, ratio)
    out = np.full(n.size, np.nan)
    ok = np.isfinite(n) & (n * (1.0 + ratio) > 2.0) & (alpha > 0) & (alpha < power) & (power < 1) & (ratio > 0)
    if ok.any():
        n, alpha, power, ratio = n[ok], alpha[ok], power[ok], ratio[ok]
        df = n * (1.0 + ratio) - 2.0
        grid = ChiGrid(df)
        c = critical_value(alpha / 2.0, df, grid)
        start = np.log(_constants(alpha, power, "two-sided")[1])
        nc = np.exp(rising_root(lambda x, of: _power(grid, c[of], np.exp(x), "two-sided", of) - power[of], start, np.full(len(n), 0.01)))
        out[ok] = nc / np.sqrt(n * ratio / (1.0 + ratio))
    return out.reshape(shape)[()]
