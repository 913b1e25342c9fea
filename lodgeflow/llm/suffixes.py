"""Column-wise construction of the sorted suffixes of many short strings.

The collection's Burrows-Wheeler transform and the common prefixes of neighbouring
suffixes grow by one symbol per string and round, from the strings' ends to their
starts. A new suffix is the last one of its string with one symbol before it, so
its place follows from counting that symbol in the transform, and its common
prefix with a neighbour from the smallest common prefix between the two places
they come from. No suffixes are compared or sorted, and no suffix array is kept.
"""

from __future__ import annotations

import numpy as np


class Uses:
    """Where each symbol stands in a transform, which tells where the suffix one symbol longer stands."""

    def __init__(self, transform: np.ndarray):
        self.order = np.argsort(transform, kind="stable").astype(np.int32)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(transform, minlength=int(np.iinfo(transform.dtype).max) + 1))])

    def rank(self, symbols: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The rank of each place among all, sorted by symbol and then by place."""
        found = np.empty(len(place), np.int64)
        by_symbol = np.argsort(symbols, kind="stable")
        ends = np.cumsum(np.bincount(symbols))
        for symbol, end in enumerate(ends.tolist()):
            own = by_symbol[ends[symbol - 1] if symbol else 0:end]
            if len(own):
                low, high = self.first[symbol], self.first[symbol + 1]
                found[own] = low + np.searchsorted(self.order[low:high], place[own].astype(np.int32))
        return found


def range_minima(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The minimum of ``values[low:high]`` for each pair of bounds, low < high."""
    by_low = np.argsort(low, kind="stable")
    bounds = np.stack([low[by_low], high[by_low]], axis=1).ravel()
    found = np.empty(len(low), values.dtype)
    if len(low):
        # Only the last pair can reach the end of the values, which is no valid start.
        found[by_low] = np.minimum.reduceat(values, np.where(bounds < len(values), bounds, len(values) - 1))[::2]
        last = high[by_low] == len(values)
        for k in by_low[last]:
            found[k] = values[low[k]:].min()
    return found


def sorted_suffixes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The transform and common prefixes of the strings ``data[bounds[i]:bounds[i + 1]]``.

    Each string ends with a mark of its own that sorts before all symbols, so every
    string also has an empty suffix; these come first. Where a suffix is a whole string the
    transform holds the greatest value of its type.
    """
    kind = np.uint8 if not len(data) or data.max() < 255 else np.uint16
    end = np.iinfo(kind).max
    lengths, n = np.diff(bounds), len(bounds) - 1

    def symbol(strings: np.ndarray, column: int) -> np.ndarray:
        """Each string's symbol so many places before its last, or the end mark before its first."""
        found = np.full(len(strings), end, kind)
        there = column < lengths[strings]
        found[there] = data[bounds[strings[there] + 1] - 1 - column]
        return found

    strings, place = np.arange(n), np.arange(n)
    transform, common = symbol(strings, 0), np.zeros(n, np.int16)
    for column in range(1, int(lengths.max(initial=0)) + 1):
        growing = lengths[strings] >= column
        strings, place = strings[growing], place[growing]
        own, uses = transform[place], Uses(transform)
        order, rank = uses.order, uses.rank(own, place)
        new = n + rank
        # Neighbours in sorted order that begin with the same symbol come from neighbouring uses of that symbol.
        before, after = order[np.maximum(rank - 1, 0)], order[np.minimum(rank + 1, len(order) - 1)]
        joined_before = (rank > 0) & (transform[before] == own)
        joined_after = (rank + 1 < len(order)) & (transform[after] == own)
        with_before, with_after = np.zeros(len(new), np.int16), np.zeros(len(new), np.int16)
        with_before[joined_before] = range_minima(common, before[joined_before] + 1, place[joined_before] + 1) + 1
        with_after[joined_after] = range_minima(common, place[joined_after] + 1, after[joined_after] + 1) + 1
        by_place = np.argsort(new)
        spot = new[by_place]
        old = np.ones(len(transform) + len(new), dtype=bool)
        old[spot] = False
        grown, prefixes = np.empty(len(old), kind), np.empty(len(old), np.int16)
        grown[old], prefixes[old] = transform, common
        grown[spot] = symbol(strings, column)[by_place]
        follows = new + 1 < len(old)
        prefixes[new[follows] + 1] = with_after[follows]
        prefixes[new] = with_before
        transform, common, place = grown, prefixes, new
    return transform, common


def equal_windows(data: np.ndarray, bounds: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String, offset and class of every ``window``-symbol substring; equal substrings share a class.

    Walks all strings back through the finished transform at once, one symbol a step.
    """
    n, lengths = len(bounds) - 1, np.diff(bounds)
    transform, common = sorted_suffixes(data, bounds)
    classes = np.cumsum(common < window)
    longer = np.empty(len(transform), np.int32)
    longer[Uses(transform).order] = np.arange(n, n + len(transform))
    strings, place = np.arange(n), np.arange(n)
    found = []
    for length in range(1, int(lengths.max(initial=0)) + 1):
        alive = lengths[strings] >= length
        strings, place = strings[alive], longer[place[alive]]
        if length >= window:
            found.append((strings, lengths[strings] - length, classes[place]))
    none = np.zeros(0, np.int64)
    return tuple(map(np.concatenate, zip(*found))) if found else (none, none, none)
