"""Which pieces share a sequence, decided on a histogram of piece lengths.

See ``packing`` for the method. Pieces are known by their position in the order by length,
longest first. A plan is a list of runs ``(position, count, sequence, offset)``: the pieces
from ``position`` on go to the sequences from ``sequence`` on, one each, at ``offset``.
"""

from __future__ import annotations

import bisect
from dataclasses import dataclass, field

import numpy as np

GROUPS = 400
# Pieces of at most a third of a sequence are small.
SMALL_SHARE = 3


@dataclass
class _Size:
    """A group of large pieces that all count as long as the longest of them."""

    length: int
    next_position: int
    left: int


@dataclass
class Plan:
    """Runs, and the sequences with space left: by free space, ``(sequence, count)`` each."""

    capacity: int
    runs: list[tuple[int, int, int, int]] = field(default_factory=list)
    sequences: int = 0
    _open: dict[int, list[tuple[int, int]]] = field(default_factory=dict)
    _spaces: list[int] = field(default_factory=list)

    def add(self, position: int, count: int, sequence: int, free: int) -> None:
        self.runs.append((position, count, sequence, self.capacity - free))

    def leave(self, free: int, sequence: int, count: int) -> None:
        if free and free not in self._open:
            self._open[free] = []
            bisect.insort(self._spaces, free)
        if free:
            self._open[free].append((sequence, count))

    def best_fit(self, length: int, position: int, count: int) -> None:
        """Put ``count`` pieces where the least space remains, opening sequences at need."""
        while count:
            at = bisect.bisect_left(self._spaces, length)
            if at == len(self._spaces):
                opened = -(-count // (self.capacity // length))
                self.leave(self.capacity, self.sequences, opened)
                self.sequences += opened
                continue
            free = self._spaces[at]
            sequence, there = self._open[free].pop()
            if not self._open[free]:
                del self._open[free], self._spaces[at]
            used = min(there, count)
            self.add(position, used, sequence, free)
            self.leave(free - length, sequence, used)
            if used < there:
                self.leave(free, sequence + used, there - used)
            position, count = position + used, count - used


def _grouped(lengths: np.ndarray, counts: np.ndarray, groups: int) -> list[_Size]:
    """Equal-cardinality groups; pieces of one length stay in one group."""
    ends = np.cumsum(counts)
    group = (ends - counts) * groups // max(int(ends[-1]), 1) if len(ends) else ends
    sizes = []
    for g in np.unique(group):
        own = np.flatnonzero(group == g)
        sizes.append(_Size(int(lengths[own[0]]), int(ends[own[0]] - counts[own[0]]),
                           int(counts[own].sum())))
    return sizes


def _fullest(sizes: list[_Size], room: int) -> list[int]:
    """Indexes of sizes, repeated as used, that fill ``room`` best with what is left."""
    reached: dict[int, tuple[int, ...]] = {0: ()}
    for k, size in enumerate(sizes):
        if not size.left or size.length > room:
            continue
        for total, chosen in list(reached.items()):
            for _ in range(min(size.left, (room - total) // size.length)):
                total, chosen = total + size.length, (*chosen, k)
                if total in reached:
                    break
                reached[total] = chosen
        if room in reached:
            break
    return list(reached[max(reached)])


def _place(plan: Plan, slots: list[_Size], times: int, starts: np.ndarray,
           lengths: np.ndarray) -> None:
    """Fill ``times`` sequences with one actual piece per slot; runs end where a length does."""
    first = []
    for slot in slots:  # A size used twice takes the pieces after those just taken.
        first.append(slot.next_position)
        slot.next_position += times
        slot.left -= times
    cuts = {0, times}
    for position in first:
        low, high = np.searchsorted(starts, [position + 1, position + times])
        cuts.update(int(s) - position for s in starts[low:high])
    edges = sorted(cuts)
    for low, high in zip(edges, edges[1:]):
        free, sequence = plan.capacity, plan.sequences + low
        for position in first:
            plan.add(position + low, high - low, sequence, free)
            free -= int(lengths[np.searchsorted(starts, position + low, "right") - 1])
        plan.leave(free, sequence, high - low)
    plan.sequences += times


def plan_packing(histogram: dict[int, int], capacity: int) -> Plan:
    """Runs that place every piece of a histogram ``{length: count}`` (lengths 1 to
    ``capacity``)."""
    plan = Plan(capacity)
    lengths = np.array(sorted(histogram, reverse=True), int)
    counts = np.array([histogram[n] for n in lengths.tolist()], int)
    starts = np.cumsum(counts) - counts
    large = int((lengths > capacity // SMALL_SHARE).sum())
    sizes = _grouped(lengths[:large], counts[:large], GROUPS)
    for k, size in enumerate(sizes):
        while size.left:
            size.left -= 1
            chosen = [k, *_fullest(sizes, capacity - size.length)]
            size.left += 1
            times = min(sizes[j].left // chosen.count(j) for j in set(chosen))
            _place(plan, [sizes[j] for j in chosen], times, starts, lengths)
    for length, start, count in zip(lengths[large:], starts[large:], counts[large:]):
        plan.best_fit(int(length), int(start), int(count))
    return plan
