"""Greedily match the orders and parcels in one timeline slice, closest first, without enumerating all pairs.

The closest unmatched pair is always found around a point where a parcel directly follows an order. A heap holds
one entry per such point, so matching ``n`` rows takes ``O(n log n)`` time.
"""

import heapq
import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence

from shipmatch.functions.times import SECOND
from shipmatch.workers import register_pickle_by_value

register_pickle_by_value(__name__)

ORDER, PARCEL = 0, 1
# A Row is (time, rank of its order or parcel). A Pair is (gap, parcel rank, order rank).
Row = tuple[int, int]
Pair = tuple[int, int, int]
_REMOVED = (math.inf, -1)


class _SortedRows:
    """Time-sorted rows that support removal, with a segment tree for minimum-rank range queries."""

    def __init__(self, rows: Sequence[Row]):
        self.times = [*(time for time, _ in rows), math.inf]
        self._next = list(range(len(rows) + 1))
        self._previous = [*range(len(rows)), -1]
        self._tree = [_REMOVED] * len(rows) + [
            (rank, index) for index, (_, rank) in enumerate(rows)
        ]
        for node in reversed(range(1, len(rows))):
            self._tree[node] = min(self._tree[2 * node], self._tree[2 * node + 1])

    def remove(self, index: int) -> None:
        self._next[index], self._previous[index] = index + 1, index - 1
        node = index + len(self._tree) // 2
        self._tree[node] = _REMOVED
        while (node := node // 2) and self._tree[node][1] == index:
            self._tree[node] = min(self._tree[2 * node], self._tree[2 * node + 1])

    def first_from(self, index: int) -> int:
        return _follow_skip_pointers(self._next, index)

    def last_until(self, index: int) -> int:
        return _follow_skip_pointers(self._previous, index)

    def lowest_rank(self, start_time: int, end_time: int) -> tuple[int, int]:
        """Return the rank and index of the remaining row with the lowest rank in ``[start_time, end_time)``."""
        low, high = (
            bisect_left(self.times, time) + len(self._tree) // 2
            for time in (start_time, end_time)
        )
        best = _REMOVED
        while low < high:
            best = min(best, self._tree[low], self._tree[high - 1])
            low, high = (low + 1) // 2, high // 2
        return best


def _follow_skip_pointers(pointers: list[int], index: int) -> int:
    while pointers[index] != index:
        pointers[index] = index = pointers[pointers[index]]
    return index


class _ClosestPairFinder:
    """Track the closest order-parcel pair as rows are removed from either side."""

    def __init__(self, orders: _SortedRows, parcels: _SortedRows, max_gap: int):
        self._orders = orders
        self._parcels = parcels
        self._longest = max_gap
        self._heap = [
            (pair, index)
            for index in range(len(orders.times) - 1)
            if (pair := self._best_at(index))
        ]
        heapq.heapify(self._heap)

    def _best_at(self, index: int) -> Pair | None:
        """Return the best pair for the parcels between the order at ``index`` and the next remaining order."""
        orders, parcels = self._orders, self._parcels
        if index < 0 or orders.first_from(index) != index:
            return None
        placed_at = orders.times[index]
        end_time = min(
            orders.times[orders.first_from(index + 1)], placed_at + self._longest + 1
        )
        landed_at = parcels.times[
            parcels.first_from(bisect_left(parcels.times, placed_at))
        ]
        if landed_at >= end_time:
            return None
        gap_seconds = (landed_at - placed_at) // SECOND
        max_tied_gap = min((gap_seconds + 1) * SECOND - 1, self._longest)
        parcel_rank, parcel_index = parcels.lowest_rank(
            landed_at, min(end_time, placed_at + max_tied_gap + 1)
        )
        order_rank, _ = orders.lowest_rank(
            parcels.times[parcel_index] - max_tied_gap, placed_at + 1
        )
        return gap_seconds, parcel_rank, order_rank

    def order_removed(self, index: int) -> None:
        """Recompute the best pair for the previous order, which the removed order's parcels now follow."""
        previous_index = self._orders.last_until(index)
        if pair := self._best_at(previous_index):
            heapq.heappush(self._heap, (pair, previous_index))

    def peek(self) -> Pair | None:
        while self._heap:
            cached_pair, index = self._heap[0]
            if (pair := self._best_at(index)) == cached_pair:
                return pair
            heapq.heappop(self._heap)
            while self._heap and self._heap[0] == (cached_pair, index):
                heapq.heappop(self._heap)
            if pair:
                heapq.heappush(self._heap, (pair, index))
        return None


def find_closest_pairs(
    orders: Sequence[Row],
    parcels: Sequence[Row],
    unresolved: Iterable[tuple[int, int]],
    max_gap: int,
) -> tuple[list[Pair], set[tuple[int, int]]]:
    """Return the confirmed pairs and the (side, rank) of all unresolved entries. Orders and parcels must be sorted.

    ``unresolved`` entries may be matched outside this slice, so any entry that would pair with one is also unresolved.
    """
    row_indices = defaultdict(list)
    for side, rows in ((ORDER, orders), (PARCEL, parcels)):
        for index, (_, rank) in enumerate(rows):
            row_indices[side, rank].append(index)
    unresolved = set(unresolved)
    available = _SortedRows(orders), _SortedRows(parcels)
    unmatched = (_SortedRows(orders), _SortedRows(parcels)) if unresolved else available
    finders = [_ClosestPairFinder(available[ORDER], unmatched[PARCEL], max_gap)]
    finders += (
        [_ClosestPairFinder(unmatched[ORDER], available[PARCEL], max_gap)]
        if unresolved
        else []
    )

    def remove(
        side: int, rank: int, *row_sets: tuple[_SortedRows, _SortedRows]
    ) -> None:
        for index in row_indices[side, rank]:
            for rows in row_sets:
                rows[side].remove(index)
            for finder in finders if side == ORDER else ():
                finder.order_removed(index)

    for endpoint in unresolved:
        remove(*endpoint, available)
    confirmed_pairs = []
    while pair := min(
        filter(None, (finder.peek() for finder in finders)), default=None
    ):
        endpoints = {(PARCEL, pair[1]), (ORDER, pair[2])}
        if endpoints & unresolved:
            (endpoint,) = endpoints - unresolved
            unresolved.add(endpoint)
            remove(*endpoint, available)
        else:
            confirmed_pairs.append(pair)
            for endpoint in endpoints:
                remove(*endpoint, available, unmatched)
    return confirmed_pairs, unresolved
