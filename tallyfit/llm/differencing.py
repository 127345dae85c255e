"""Karmarkar-Karp multiway differencing: partition items into windows of nearly equal load."""

import heapq
import math
from collections.abc import Sequence

Window = tuple[int, list[int]]


def balance_windows(lengths: Sequence[int], n_windows: int) -> list[Window]:
    """Partition items into at most ``n_windows`` windows, each returned as ``(load, item indices)``.

    Each item starts as its own partial partition. The two partitions with the largest imbalance (maximum minus
    minimum load) are repeatedly merged, pairing the most loaded windows of one with the least loaded of the other,
    until one remains. A partition is a heap of its non-empty windows, so merge cost scales with the smaller side.
    """
    queue = [
        (-length, item_idx, length, [(length, [item_idx])])
        for item_idx, length in enumerate(lengths)
    ]
    heapq.heapify(queue)
    while len(queue) > 1:
        _, tie_breaker, max_load, larger = heapq.heappop(queue)
        _, _, other_max_load, smaller = heapq.heappop(queue)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        max_load = max(max_load, other_max_load)

        smaller.sort()
        for i in reversed(range(len(larger) + len(smaller) - n_windows)):
            load, items = heapq.heappop(larger)
            items += smaller[i][1]
            smaller[i] = (load + smaller[i][0], items)
            max_load = max(max_load, smaller[i][0])
        for window in smaller:
            heapq.heappush(larger, window)

        min_load = larger[0][0] if len(larger) == n_windows else 0
        heapq.heappush(queue, (min_load - max_load, tie_breaker, max_load, larger))
    return queue[0][3] if queue else []


def balance_within_capacity(lengths: Sequence[int], capacity: int) -> list[Window]:
    """Balance items across the fewest windows that differencing can keep within ``capacity``.

    Runs an exponential search on the window count, starting from the lower bound implied by the total length, until
    no window exceeds the capacity. A binary search over the last step then reduces the count.
    """
    if max(lengths, default=0) > capacity:
        raise ValueError(
            f"an item of length {max(lengths)} fits no window of {capacity}"
        )
    low = max(1, math.ceil(sum(lengths) / capacity)) - 1
    step = 1
    while _exceeds_capacity(windows := balance_windows(lengths, low + step), capacity):
        low, step = low + step, 4 * step
    high = low + step
    while high - low > 1:
        mid = (low + high) // 2
        if _exceeds_capacity(candidate := balance_windows(lengths, mid), capacity):
            low = mid
        else:
            high, windows = mid, candidate
    return windows


def _exceeds_capacity(windows: list[Window], capacity: int) -> bool:
    return any(load > capacity for load, _ in windows)
