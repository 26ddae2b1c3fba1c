"""Build a bin packing plan from a length histogram using linear grouping.

See Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + ε in linear time", 1981.
Sequences with the same layout are planned together as one *run*, so the plan's size depends on the
capacity and not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

from wardlens.llm.configurations import solve_bin_configurations


class Placement(NamedTuple):
    """An assignment of ``count`` equal-length chunks to sequences, starting at ``first_rank``.

    The chunks fill consecutive sequences from ``first_sequence``, with ``each`` chunks per
    sequence, beginning at ``offset``.
    """

    length: int
    first_rank: int
    count: int
    first_sequence: int
    each: int
    offset: int


class _SequenceRun(NamedTuple):
    """``count`` consecutive sequences with the same remaining capacity (``room``)."""

    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, num_groups: int, small_fraction: float
) -> list[Placement]:
    """Return placements covering every rank of every length once, in sequences numbered from 0.

    Lengths above ``small_fraction`` of the capacity are sorted into ``num_groups`` groups of equal
    cardinality and rounded up to their group's maximum. The best bin configurations for those few
    sizes are filled with the actual chunks. The remaining chunks, mostly small ones, are placed
    using best-fit decreasing.
    """
    plan = _PackingPlan(capacity)
    large_histogram = {
        size: n
        for size, n in histogram.items()
        if small_fraction * capacity < size < capacity
    }
    if large_histogram:
        queues = _split_into_equal_groups(large_histogram, num_groups)
        sizes = np.array([queue[0][0] for queue in queues])
        counts = np.array([sum(count for _, count in queue) for queue in queues])
        for configuration, num_sequences in solve_bin_configurations(
            sizes, counts, capacity
        ):
            plan.substitute([queues[group] for group in configuration], num_sequences)
    for length in sorted(histogram, reverse=True):
        plan.best_fit(length, histogram[length] - plan.placed[length])
    return plan.placements


def _split_into_equal_groups(
    histogram: Mapping[int, int], num_groups: int
) -> list[deque[tuple[int, int]]]:
    """Return queues of (length, count), longest first, merging groups with the same rounded size."""
    cardinality = -(-sum(histogram.values()) // num_groups)
    queues, free_slots = [], 0
    for length, count in sorted(histogram.items(), reverse=True):
        if fill_count := min(free_slots, count):
            queues[-1].append((length, fill_count))
        if count > fill_count:
            queues.append(deque([(length, count - fill_count)]))
        free_slots = (free_slots - count) % cardinality
    return queues


class _PackingPlan:
    def __init__(self, capacity: int):
        self.placements: list[Placement] = []
        self.placed: Counter[int] = Counter()
        self._capacity = capacity
        self._sequences = 0
        self._by_room: list[_SequenceRun] = []

    def substitute(
        self, slot_queues: list[deque[tuple[int, int]]], num_sequences: int
    ) -> None:
        """Open new sequences and fill each slot with actual chunks from that slot's queue."""
        runs = deque([self._open(num_sequences)])
        for queue in slot_queues:
            filled_runs = deque()
            while runs and queue:
                run, (length, count) = runs.popleft(), queue.popleft()
                num_placed = min(run.count, count)
                filled_runs.append(
                    self._place(length, run._replace(count=num_placed), each=1)
                )
                if run.count > num_placed:
                    runs.appendleft(
                        _SequenceRun(
                            run.room, run.first + num_placed, run.count - num_placed
                        )
                    )
                if count > num_placed:
                    queue.appendleft((length, count - num_placed))
            runs = filled_runs + runs
        for run in runs:
            insort(self._by_room, run)

    def best_fit(self, length: int, count: int) -> None:
        """Place each chunk in the fullest sequence it fits, opening new ones only when needed."""
        while count:
            best_idx = bisect_left(self._by_room, (length,))
            if best_idx < len(self._by_room):
                run = self._by_room.pop(best_idx)
            else:
                run = self._open(-(-count // (self._capacity // length)))
            # A sequence remains the best fit as long as it can hold another chunk of this length.
            per_sequence = min(run.room // length, count)
            num_used = min(run.count, count // per_sequence)
            insort(
                self._by_room,
                self._place(length, run._replace(count=num_used), per_sequence),
            )
            if num_used < run.count:
                insort(
                    self._by_room,
                    _SequenceRun(run.room, run.first + num_used, run.count - num_used),
                )
            count -= num_used * per_sequence

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._sequences += num_sequences
        return _SequenceRun(
            self._capacity, self._sequences - num_sequences, num_sequences
        )

    def _place(self, length: int, run: _SequenceRun, each: int) -> _SequenceRun:
        count = run.count * each
        offset = self._capacity - run.room
        first_rank = self.placed[length]
        self.placements.append(
            Placement(length, first_rank, count, run.first, each, offset)
        )
        self.placed[length] += count
        return run._replace(room=run.room - each * length)
