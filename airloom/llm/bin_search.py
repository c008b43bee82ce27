"""Bin packing for one shard's sequence lengths: best-fit decreasing, then swap-based local search.

A swap exchanges up to two items in one underfull bin for one or two in another, or moves items one way. It is
applied only if it increases the sum of squared bin loads, which drives bins towards either full or empty.
"""

from collections import Counter, defaultdict
from heapq import heappop, heappush
from itertools import combinations_with_replacement

Bin = list[int]
ItemGroup = tuple[int, ...]


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[Bin]:
    """Assign each item, longest first, to the fullest bin that can hold it."""
    bins, bins_by_free_space = [], defaultdict(list)
    free_space_mask = (
        0  # Bit n is set while some bin has a remaining capacity of exactly n.
    )
    for length in sorted(lengths, reverse=True):
        if feasible_mask := free_space_mask >> length:
            free_space = length + (feasible_mask & -feasible_mask).bit_length() - 1
            best_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, best_bin = capacity, []
            bins.append(best_bin)
        best_bin.append(length)
        bins_by_free_space[free_space - length].append(best_bin)
        free_space_mask |= 1 << free_space - length
    return bins


def improve_packing(bins: list[Bin], capacity: int, max_passes: int) -> list[Bin]:
    """Run swap passes over the underfull bins until convergence or ``max_passes``, then drop empty bins."""
    bins = [list(items) for items in bins]
    for _ in range(max_passes):
        if not _run_swap_pass(
            sorted((items for items in bins if 0 < sum(items) < capacity), key=sum),
            capacity,
        ):
            break
    return [items for items in bins if items]


def _run_swap_pass(underfull_bins: list[Bin], capacity: int) -> bool:
    """Fill each bin, least loaded first, by swapping with earlier bins. Return whether anything changed."""
    donor_index, changed = _DonorIndex(), False
    for recipient_id, recipient in enumerate(underfull_bins):
        while swap := donor_index.best_swap(recipient, capacity):
            outgoing, donor_id, incoming = swap
            _move_items(outgoing, recipient, underfull_bins[donor_id])
            _move_items(incoming, underfull_bins[donor_id], recipient)
            donor_index.offer(donor_id, underfull_bins[donor_id])
            changed = True
        if sum(recipient) < capacity:
            donor_index.offer(recipient_id, recipient)
    return changed


def _move_items(items: ItemGroup, source: Bin, target: Bin) -> None:
    for length in items:
        source.remove(length)
        target.append(length)


def _item_groups_by_total(items: Bin) -> dict[int, ItemGroup]:
    """Map each total length attainable with one or two of a bin's items to one such group."""
    counts = Counter(items)
    pairs = {
        a + b: (a, b)
        for a, b in combinations_with_replacement(counts, 2)
        if a != b or counts[a] > 1
    }
    return pairs | {length: (length,) for length in counts}


class _DonorIndex:
    """Index of donor item groups by total length, used to find the best swap without scanning every donor."""

    def __init__(self):
        self._offers = defaultdict(list)
        self._totals = 0
        self._fills = {}

    def offer(self, donor_id: int, items: Bin) -> None:
        """Index a bin's item groups. A donor's load only decreases, so an outdated load identifies a stale entry."""
        load = self._fills[donor_id] = sum(items)
        for total, group in _item_groups_by_total(items).items():
            heappush(self._offers[total], (load, donor_id, group))
            self._totals |= 1 << total

    def best_swap(
        self, recipient: Bin, capacity: int
    ) -> tuple[ItemGroup, int, ItemGroup] | None:
        """Return the ``(outgoing, donor_id, incoming)`` swap that adds the most load to the recipient, or None.

        The recipient's new load must exceed the donor's load before the swap.
        """
        load, best, best_gain = sum(recipient), None, 0
        feasible_mask = (2 << capacity - load) - 1
        for total, outgoing in ({0: ()} | _item_groups_by_total(recipient)).items():
            while (
                gain := (self._totals >> total & feasible_mask).bit_length() - 1
            ) > best_gain:
                if candidate := self._emptiest_donor(total + gain):
                    donor_load, donor_id, incoming = candidate
                    if load + gain > donor_load:
                        best = (outgoing, donor_id, incoming)
                        best_gain = gain
                    break
        return best

    def _emptiest_donor(self, total: int) -> tuple[int, int, ItemGroup] | None:
        heap = self._offers[total]
        while heap and heap[0][0] != self._fills[heap[0][1]]:
            heappop(heap)
        if not heap:
            self._totals ^= 1 << total
        return heap[0] if heap else None
