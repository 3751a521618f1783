"""Dividing a daily series into spells of an even level."""

from __future__ import annotations

import math

import numpy as np

# Divisions whose costs differ by less than this share are equally good.
EQUAL = 1e-9


def even_spells(series: np.ndarray) -> list[tuple[int, int]]:
    """First and last place of each spell of the best division of ``series``.

    The best division has the least sum of squared deviations from the spells'
    means plus a price per spell, ``2 v ln(n)``, where ``v``, half the mean squared
    step between neighbours, is what chance alone moves. Of equally good ones it is the one with fewer
    spells, then the one whose first differing spell starts earlier. Work grows
    with the square of the number of days.
    """
    n = len(series)
    sums = np.concatenate([[0.0], np.cumsum(series, dtype=float)])
    squares = np.concatenate([[0.0], np.cumsum(np.square(series, dtype=float))])
    price = float(np.mean(np.diff(series.astype(float)) ** 2)) * math.log(n) if n > 1 else 0.0
    # Best division of the series from each place on: its cost, spells and next start.
    cost, spells, following = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n, np.int64)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        apart = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.maximum(apart, 0) + price + cost[ends]
        good = np.flatnonzero(total <= total.min() * (1 + EQUAL) + 1e-12)
        best = good[np.argmin(spells[ends[good]])]
        following[start], cost[start], spells[start] = ends[best], total[best], spells[ends[best]] + 1
    found, at = [], 0
    while at < n:
        found.append((at, int(following[at]) - 1))
        at = int(following[at])
    return found
