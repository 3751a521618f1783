"""Least-squares slopes after allowing for groups.

Spark adds the loans up per combination of groups; what is left is a small system
with one unknown per state and legal form, solved on the driver. Sums are whole
numbers, so results do not depend on the order of rows.
"""

from __future__ import annotations

from math import fsum

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.dimensions import materialize

# Shares of the spread below these count as rounding errors.
NEGLIGIBLE = 1e-10


def _moments(x: Column, y: Column) -> dict[str, Column]:
    x, y = x.cast("decimal(18,0)"), y.cast("decimal(18,0)")
    return {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}


def _spread(n: int, a: int, b: int, ab: int) -> float:
    """Sum of products of deviations from the means, from plain sums."""
    return (n * ab - a * b) / n


def nested_fits(df: DataFrame, x: str, y: str, main: str, further: list[str]) -> list[tuple[int, float | None, float | None]]:
    """Rows, slope and r2 of three least-squares fits of ``y`` on ``x``.

    The first has one constant, the second one per value of ``main``, the third
    the sum of those and of one per value of each column in ``further``. ``x`` and
    ``y`` hold whole numbers. A slope is None when the constants alone reproduce
    ``x``; r2 is None then and when ``y`` is constant.

    Only sums per value of ``main`` and value of a further column reach the
    driver, so these columns must be categories.
    """
    sums = _moments(F.col(x), F.col(y))
    cells = materialize(df.groupBy(main, *further).agg(*[F.sum(c).alias(k) for k, c in sums.items()]), "regression_cells")

    def added(*keys: str) -> list:
        return cells.groupBy(*keys).agg(*[F.sum(k).alias(k) for k in sums]).collect()

    mains = {r[main]: {k: int(r[k]) for k in sums} for r in added(main)}
    if not mains:
        return [(0, None, None)] * 3
    total = {k: sum(m[k] for m in mains.values()) for k in sums}
    products = [("x", "x", "xx"), ("x", "y", "xy"), ("y", "y", "yy")]
    plain = [_spread(total["n"], total[a], total[b], total[ab]) for a, b, ab in products]
    within = [fsum(_spread(m["n"], m[a], m[b], m[ab]) for m in mains.values()) for a, b, ab in products]

    # Every further constant, freed of what the constants of ``main`` explain.
    place = {value: i for i, value in enumerate(mains)}
    levels: dict[tuple, int] = {}
    entries = []
    for column in further:
        for r in added(main, column):
            level = levels.setdefault((column, r[column]), len(levels))
            m = mains[r[main]]
            left = [(int(r[k]) * m["n"] - r["n"] * m[k]) / m["n"] for k in ("x", "y")]
            entries.append((place[r[main]], level, r["n"], *left))
    counts = np.zeros((len(mains), len(levels)))
    explained = np.zeros((len(levels), 2))
    for i, level, n, left_x, left_y in entries:
        counts[i, level] = n
        explained[level] += left_x, left_y
    together = np.diag(counts.sum(0))
    for k, a in enumerate(further):
        for b in further[k + 1 :]:
            for r in added(a, b):
                i, j = levels[a, r[a]], levels[b, r[b]]
                together[i, j] = together[j, i] = r["n"]
    size = np.array([[m["n"]] for m in mains.values()], float)
    together -= (counts / size).T @ counts
    free = np.diag(together) > NEGLIGIBLE * counts.sum(0)
    scale = np.sqrt(np.diag(together)[free])
    explained = explained[free] / scale[:, None]
    weights = np.linalg.pinv(together[np.ix_(free, free)] / np.outer(scale, scale), rcond=NEGLIGIBLE, hermitian=True)
    taken = explained.T @ weights @ explained
    full = [within[0] - taken[0, 0], within[1] - taken[0, 1], within[2] - taken[1, 1]]
    if full[0] <= NEGLIGIBLE * within[0]:
        full[0] = 0.0

    def fit(xx: float, xy: float, yy: float) -> tuple[int, float | None, float | None]:
        if not xx:
            return total["n"], None, None
        return total["n"], float(xy / xx), float(1 - (yy - xy * xy / xx) / plain[2]) if plain[2] else None

    return [fit(*plain), fit(*within), fit(*full)]
