"""How to fill sequences of a fixed length, worked out on lengths alone.

There are no more different lengths than tokens in a sequence, so a plan takes
the same small time and memory for any number of documents: it says which
lengths go together, and how often.

1. *Linear grouping.* Large lengths are sorted and cut into groups of equally
   many documents; in a group all count as its largest.
2. *Configurations.* With these few sizes, the best mix of ways to fill a
   sequence is a small linear program. It is solved by column generation: a
   knapsack over the current prices finds the next useful way.
3. *Substitution.* Real lengths take the places of the rounded ones. The last
   place of a sequence goes to the longest one left that fits.
4. *Best fit.* Small lengths, and what rounding the mix down left over, go
   longest first to where the least room stays.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Groups of large lengths, and the share of a sequence from which a length is large: the best of these counts.
# From one half on, plain best fit is among them.
GROUPS = 32
LARGE = (1 / 2, 1 / 3, 1 / 6)


@dataclass(frozen=True)
class Plan:
    """Places for documents: per length, runs of places in like sequences.

    Run ``i`` of ``length[i]`` has ``copies[i]`` documents side by side in each of
    ``times[i]`` sequences from number ``sequence[i]`` on, starting at ``offset[i]``.
    Runs are sorted by length; ``first[i]`` counts the places of that length before.
    """

    length: np.ndarray
    copies: np.ndarray
    times: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    first: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the document with this ``number`` (from 0) among those of its length."""
        step = int(self.first.max(initial=0)) + int((self.copies * self.times).max(initial=0)) + 1
        run = np.searchsorted(self.length * step + self.first, length * step + number, side="right") - 1
        within = number - self.first[run]
        return (self.sequence[run] + within // self.copies[run],
                self.offset[run] + within % self.copies[run] * length)


def _groups(counts: np.ndarray, least: int, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Rounded sizes, largest first, and how many documents each stands for."""
    lengths = np.flatnonzero(counts)[::-1]
    lengths = lengths[lengths >= least]
    upto = np.cumsum(counts[lengths])
    if not len(lengths):
        return lengths, upto
    group = (upto - counts[lengths]) * groups // upto[-1]
    start = np.flatnonzero(np.diff(group, prepend=-1))
    return lengths[start], np.add.reduceat(counts[lengths], start)


def _knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size fill ``capacity`` at the highest total price."""
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fitting = np.where(sizes <= room, best[room - sizes] + prices, -1.0)
        pick = int(fitting.argmax())
        if fitting[pick] > best[room - 1]:
            best[room], taken[room] = fitting[pick], pick
        else:
            best[room] = best[room - 1]
    used, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
        else:
            used[taken[room]] += 1
            room -= sizes[taken[room]]
    return used


def _configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Ways to fill a sequence (columns) and how often to use each, for the fewest sequences."""
    ways = np.diag((capacity // sizes).astype(float))
    amount = demand / np.diag(ways)
    for _ in range(20 * len(sizes)):
        prices = np.linalg.solve(ways.T, np.ones(len(sizes)))
        new = _knapsack(sizes, prices, capacity)
        if new @ prices <= 1 + 1e-6:
            break
        change = np.linalg.solve(ways, new)
        ratio = np.where(change > 1e-9, amount / np.maximum(change, 1e-9), np.inf)
        out = int(ratio.argmin())
        amount = np.maximum(amount - ratio[out] * change, 0)
        ways[:, out], amount[out] = new, ratio[out]
    return ways.astype(int), np.floor(amount + 1e-6).astype(int)


class _Filling:
    """Sequences so far, as (times, lengths) by the room that they have left."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.copy()
        self.lengths = np.flatnonzero(counts).tolist()
        self.rooms: list[int] = []
        self.open: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def longest(self, most: int) -> int:
        """The longest length up to ``most`` of which documents are left; 0 if none."""
        at = bisect_left(self.lengths, most + 1) - 1
        while at >= 0 and not self.left[self.lengths[at]]:
            self.lengths.pop(at)
            at -= 1
        return self.lengths[at] if at >= 0 else 0

    def keep(self, room: int, times: int, lengths: tuple[int, ...]) -> None:
        if room not in self.open:
            insort(self.rooms, room)
            self.open[room] = []
        self.open[room].append((times, lengths))

    def use(self, way: np.ndarray, sizes: np.ndarray, times: int, capacity: int) -> None:
        """Fill ``times`` sequences this way with the real lengths."""
        places = np.repeat(sizes, way).tolist()
        while times:
            room, chosen = capacity, []
            for place in places:
                # What is left may no longer be as long as the place allows.
                length = self.longest(room if place is places[-1] and len(chosen) == len(places) - 1 else min(place, room))
                if not length:
                    break
                chosen.append(length)
                room -= length
            if not chosen:
                return
            alike = min([times, *(int(self.left[x]) // chosen.count(x) for x in set(chosen))])
            if not alike:
                # Too few of one length for all of its places: the last of them falls to a shorter one.
                scarce = next(x for x in chosen if self.left[x] < chosen.count(x))
                chosen = chosen[:chosen.index(scarce) + int(self.left[scarce])]
                room, alike = capacity - sum(chosen), 1
            for x in chosen:
                self.left[x] -= alike
            self.keep(room, alike, tuple(chosen))
            times -= alike

    def sequences(self) -> int:
        return sum(times for kept in self.open.values() for times, _ in kept)

    def best_fit(self, capacity: int) -> None:
        """Put all that is left, longest first, where the least room stays."""
        while length := self.longest(capacity):
            count = int(self.left[length])
            self.left[length] = 0
            while count:
                at = bisect_left(self.rooms, length)
                if at == len(self.rooms):
                    each = capacity // length
                    full, rest = divmod(count, each)
                    for times, n in ((full, each), (min(rest, 1), rest)):
                        if times:
                            self.keep(capacity - n * length, times, (length,) * n)
                    break
                room = self.rooms[at]
                times, lengths = self.open[room].pop()
                fitting = min(times, count)
                if times > fitting:
                    self.open[room].append((times - fitting, lengths))
                elif not self.open[room]:
                    del self.open[room], self.rooms[at]
                self.keep(room - length, fitting, (*lengths, length))
                count -= fitting


def _fill(counts: np.ndarray, groups: int, large: float) -> _Filling:
    capacity, filling = len(counts) - 1, _Filling(counts)
    sizes, demand = _groups(counts, max(1, int(capacity * large)), groups)
    if len(sizes):
        ways, amounts = _configurations(sizes, demand, capacity)
        for i in np.argsort(-(sizes @ ways), kind="stable"):
            filling.use(ways[:, i], sizes, int(amounts[i]), capacity)
    filling.best_fit(capacity)
    return filling


def packing_plan(counts: np.ndarray, groups: int = GROUPS, large: Sequence[float] = LARGE) -> Plan:
    """Plan for ``counts[n]`` documents of each length ``n`` from 1 to the length of a sequence."""
    filling = min((_fill(counts, groups, share) for share in large), key=_Filling.sequences)
    runs, sequence = [], 0
    for room in filling.rooms:
        for times, lengths in filling.open[room]:
            ordered = sorted(lengths, reverse=True)
            for length in set(lengths):
                before = ordered.index(length)
                runs.append((length, ordered.count(length), times, sequence, sum(ordered[:before])))
            sequence += times
    length, copies, times, first_sequence, offset = np.array(sorted(runs), np.int64).reshape(-1, 5).T
    places = copies * times
    before = np.cumsum(places) - places
    return Plan(length, copies, times, first_sequence, offset, before - before[np.searchsorted(length, length)], sequence)
