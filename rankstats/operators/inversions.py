"""Pairs of points that two columns order differently, and ranks, counted or listed inside a task.

Points are taken in order of x, each with its place in order of y. Splitting the places by
their bits from the top, as a merge sort run backwards, every such pair parts at exactly one
bit: the point with the set bit comes first. So all of them are met in O(n log n).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def places(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the points by x, and the place by y of each in that order.

    Points equal in x or in y never count as ordered differently.
    """
    order = np.lexsort((y, x))
    place = np.empty(len(order), np.int64)
    place[np.argsort(y[order], kind="stable")] = np.arange(len(order))
    return order, place


def _levels(place: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per bit: point numbers, whether their bit is set, the running count of set bits, and where their node starts."""
    at = np.arange(len(place))
    points = at
    for bit in reversed(range(max(len(place) - 1, 0).bit_length())):
        start = at >> (bit + 1) << (bit + 1)
        upper = (place >> bit) & 1 == 1
        seen = np.concatenate(([0], np.cumsum(upper)))
        yield points, upper, seen, start
        before = seen[:-1] - seen[start]
        to = start + np.where(upper, (1 << bit) + before, at - start - before)
        moved = np.empty_like(place), np.empty_like(points)
        moved[0][to], moved[1][to] = place, points
        place, points = moved


def count_inversions(place: np.ndarray, weight: np.ndarray | None = None) -> int:
    """Number of pairs i < j with place[i] > place[j], or the sum of their weights' products."""
    total = 0
    for points, upper, seen, start in _levels(place):
        if weight is None:
            total += int((seen[:-1] - seen[start])[~upper].sum())
        else:
            w = weight[points]
            above = np.concatenate(([0], np.cumsum(np.where(upper, w, 0))))
            total += int((w * (above[:-1] - above[start]))[~upper].sum())
    return total


def list_inversions(place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs i < j with place[i] > place[j], as the array of every i and that of every j."""
    first, second = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for points, upper, seen, start in _levels(place):
        low = np.flatnonzero(~upper)
        begin = seen[start[low]]
        count = seen[low] - begin
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        first.append(points[np.flatnonzero(upper)[np.repeat(begin, count) + within]])
        second.append(points[np.repeat(low, count)])
    return np.concatenate(first), np.concatenate(second)


def _firsts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of entries equal in all ``columns`` starts."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def average_ranks(value: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Average ranks of ascending values that stand for ``weight`` rows each, and the sum of squared rank deviations."""
    if not len(value):
        return np.empty(0), 0.0
    firsts = _firsts(value)
    ties = np.add.reduceat(weight, firsts).astype(float)
    upto = np.cumsum(ties)
    ranks = np.repeat(upto - (ties - 1) / 2, np.diff(firsts, append=len(value)))
    n = upto[-1]
    return ranks, float(n * n * n - n - (ties * ties * ties - ties).sum()) / 12


def tied_pairs(value: np.ndarray, weight: np.ndarray, *more: np.ndarray) -> int:
    """Pairs of equal value (and equal in ``more``) when each entry stands for ``weight`` rows; equal ones are neighbours."""
    if not len(value):
        return 0
    ties = np.add.reduceat(weight, _firsts(value, *more))
    return int(np.where(ties % 2 == 0, ties // 2 * (ties - 1), ties * ((ties - 1) // 2)).sum())
