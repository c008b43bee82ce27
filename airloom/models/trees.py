"""NumPy training and inference for regression forests, run within a Spark task for a single series."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

FOREST_TYPE = "struct<sizes array<int>, feature array<tinyint>, value array<double>, left array<int>, right array<int>>"
LEAF = -1

# Training and prediction are vectorized in batches of about this many (tree, row) pairs. This does not affect results.
_TRAIN_BATCH_PAIRS = 250_000
_PREDICT_BATCH_PAIRS = 25_000
# These also affect only performance. The split search runs on blocks of _BLOCK_SIZE samples, which fit the CPU cache.
# Nodes with up to _SMALL_NODE_MAX_SAMPLES samples are sorted in bulk, and larger ones are chunked into lanes.
_BLOCK_SIZE = 4_096
_SMALL_NODE_MAX_SAMPLES = 24
_LANE_SIZE = 16
_WEIGHT_MASK = 2**32 - 1
# The probability that a bootstrap sample draws a row 32 times is below 1 in 10**35, for any number of rows.
_WEIGHT_BITS = 5
_SIDES = np.array([[0], [1]])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. By default, splits consider every value of every feature until the leaves are pure.

    ``input_share`` is the fraction of features sampled at each split. Breiman recommends one third with a
    minimum leaf size of 5 for regression, which gives much smaller forests.
    """

    trees: int = 200
    seed: int = 42
    max_depth: int | None = None
    min_leaf: int = 1
    input_share: float = 1.0


class Forest(NamedTuple):
    """Trees concatenated into flat node arrays; ``sizes`` holds the node count of each tree.

    ``feature`` is an index into the feature vector, or ``LEAF``. ``value`` is the prediction at a leaf and the split
    threshold elsewhere. ``left`` and ``right`` are child indices relative to the tree's root and are ignored at leaves.
    Spark reads and shuffles flat arrays more than twice as fast as arrays of structs.
    """

    sizes: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def from_arrow(cls, parts: pa.StructArray) -> "Forest":
        """Build one forest from all the trees in an array of ``FOREST_TYPE`` values."""
        return cls(*[parts.field(name).flatten().to_numpy() for name in cls._fields])

    def to_arrow(self) -> pa.StructArray:
        """Convert this forest to a single ``FOREST_TYPE`` value."""
        types = (pa.int32(), pa.int8(), pa.float64(), pa.int32(), pa.int32())
        lists = [
            pa.ListArray.from_arrays([0, len(items)], pa.array(items, dtype))
            for items, dtype in zip(self, types)
        ]
        return pa.StructArray.from_arrays(lists, self._fields)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return each row's mean leaf value across the trees. Values at or below a threshold go left."""
        n_trees = len(self.sizes)
        offsets = np.cumsum(self.sizes) - self.sizes
        batch_size = max(1, _PREDICT_BATCH_PAIRS // n_trees)
        predictions = np.empty(len(inputs))
        for start in range(0, len(inputs), batch_size):
            batch = inputs[start : start + batch_size]
            roots = np.tile(offsets, len(batch))
            current_nodes = roots.copy()
            active = np.flatnonzero(self.feature[current_nodes] != LEAF)
            while len(active):
                idx = current_nodes[active]
                goes_left = (
                    batch[active // n_trees, self.feature[idx]] <= self.value[idx]
                )
                current_nodes[active] = idx = roots[active] + np.where(
                    goes_left, self.left[idx], self.right[idx]
                )
                active = active[self.feature[idx] != LEAF]
            predictions[start : start + batch_size] = (
                self.value[current_nodes].reshape(-1, n_trees).mean(axis=1)
            )
        return predictions


def train_forest(
    inputs: np.ndarray, labels: np.ndarray, tree_ids: range, settings: ForestSettings
) -> Forest:
    """Train a subset of a forest's trees. Each tree is determined by the training data, the settings and its ID."""
    search = _SplitSearch(inputs, settings)
    batch_size = max(1, _TRAIN_BATCH_PAIRS // len(labels))
    batches = (
        tree_ids[start : start + batch_size]
        for start in range(0, len(tree_ids), batch_size)
    )
    parts = [
        _TreeBatch(inputs, labels, search, settings).grow(batch_ids)
        for batch_ids in batches
    ]
    return Forest(*map(np.concatenate, zip(*parts)))


class _PendingNodes(NamedTuple):
    """Nodes queued for splitting, with their *samples* (in-bag rows) stored contiguously, ``count`` per node.

    ``lots`` holds a random priority for each node and feature. ``term`` packs a sample's scaled residual and
    bootstrap weight into the two halves of one integer, so a single cumulative sum computes both exactly.
    """

    number: np.ndarray
    tree: np.ndarray
    depth: np.ndarray
    lots: np.ndarray
    count: np.ndarray
    row: np.ndarray
    term: np.ndarray


class _TreeBatch:
    """Trains a batch of trees together. Nodes start as leaves; small nodes, the majority, are split last in bulk."""

    def __init__(
        self,
        inputs: np.ndarray,
        labels: np.ndarray,
        search: "_SplitSearch",
        settings: ForestSettings,
    ):
        self._inputs = inputs
        self._labels = labels
        self._search = search
        self._settings = settings
        self._n_nodes = 0
        self._leaves = []
        self._splits = []
        self._wide: list[_PendingNodes] = []
        self._narrow: list[_PendingNodes] = []

    def grow(self, tree_ids: range) -> Forest:
        self._plant(tree_ids)
        while queue := self._wide or self._narrow:
            nodes = (
                queue[0]
                if len(queue) == 1
                else _PendingNodes(*map(np.concatenate, zip(*queue)))
            )
            queue.clear()
            self._divide(nodes)
        tree, value = map(np.concatenate, zip(*self._leaves))
        feature, (left, right) = np.full(len(tree), LEAF, np.int8), np.zeros(
            (2, len(tree)), np.intp
        )
        for node_ids, *split in self._splits:
            feature[node_ids], value[node_ids], left[node_ids], right[node_ids] = split
        return _assemble_forest(tree, feature, value, left, right)

    def _plant(self, tree_ids: range) -> None:
        n_rows, n_features = self._inputs.shape
        rngs = [
            np.random.default_rng([self._settings.seed, tree_id])
            for tree_id in tree_ids
        ]
        weights = np.array(
            [
                np.bincount(rng.integers(n_rows, size=n_rows), minlength=n_rows)
                for rng in rngs
            ]
        )
        priorities = np.array(
            [rng.integers(2**64, size=n_features, dtype=np.uint64) for rng in rngs]
        )
        # A node's labels are summed in the sort order of the first feature.
        order = np.argsort(self._inputs[:, 0], kind="stable")
        tree, position = np.nonzero(weights[:, order])
        roots = np.arange(len(weights), dtype=np.min_scalar_type(len(weights)))
        row = order[position]
        self._add(
            roots,
            np.zeros(len(roots), int),
            lambda idx: priorities[idx],
            np.bincount(tree),
            row,
            weights[tree, row],
        )

    def _add(self, tree, depth, get_priorities, count, row, weight) -> None:
        """Add leaves and queue the splittable ones. ``get_priorities`` is called only for the queued nodes."""
        offsets = np.cumsum(count) - count
        label = self._labels.take(row)
        # Compute the mean relative to the node's first label so that it is exact for pure nodes.
        first_label = label.take(offsets)
        total_weight = np.add.reduceat(weight, offsets)
        mean = (
            first_label
            + np.add.reduceat(weight * (label - first_label.repeat(count)), offsets)
            / total_weight
        )
        residual = weight * (label - mean.repeat(count))
        abs_error = np.add.reduceat(np.abs(residual), offsets)
        residual /= np.where(abs_error > 0, abs_error, 1).repeat(count)
        packed = (np.rint(residual * 2**30).astype(np.int64) << 32) + weight

        can_split = (abs_error > 0) & (depth != self._settings.max_depth)
        is_large = count > _SMALL_NODE_MAX_SAMPLES
        for queue, mask in (self._wide, can_split & is_large), (
            self._narrow,
            can_split & ~is_large,
        ):
            if len(idx := np.flatnonzero(mask)):
                node_ids = self._n_nodes + idx
                samples = np.flatnonzero(mask.repeat(count))
                queue.append(
                    _PendingNodes(
                        node_ids,
                        tree[idx],
                        depth[idx],
                        get_priorities(idx),
                        count[idx],
                        row[samples],
                        packed[samples],
                    )
                )
        self._leaves.append((tree, mean))
        self._n_nodes += len(tree)

    def _divide(self, nodes: _PendingNodes) -> None:
        """Record the feature and threshold of each split, then add all left children followed by all right children."""
        has_split, feature, low_row, high_row = self._search.best_splits(nodes)
        if not len(idx := np.flatnonzero(has_split)):
            return
        low, high = (
            self._inputs[row[idx], feature[idx]] for row in (low_row, high_row)
        )
        midpoint = low / 2 + high / 2
        left = self._n_nodes + np.arange(len(idx))
        threshold = np.where((low <= midpoint) & (midpoint < high), midpoint, low)
        self._splits.append(
            (nodes.number[idx], feature[idx], threshold, left, left + len(idx))
        )

        count, rank = nodes.count, self._search.rank
        goes_left = rank(nodes.row, feature.repeat(count)) <= rank(
            low_row, feature
        ).repeat(count)
        n_left = np.add.reduceat(goes_left, np.cumsum(count) - count)[idx]
        in_split = has_split.repeat(count)
        samples = np.concatenate(
            [
                np.flatnonzero(in_split & goes_left),
                np.flatnonzero(in_split & ~goes_left),
            ]
        )
        parent = np.tile(idx, 2)
        child_counts = np.concatenate([n_left, count[idx] - n_left])

        def get_priorities(children: np.ndarray) -> np.ndarray:
            priorities = nodes.lots.take(parent[children], axis=0)
            priorities[np.searchsorted(children, len(idx)) :] ^= ~np.uint64(0)
            priorities *= _HASH_MULTIPLIER
            priorities ^= priorities >> 32
            priorities *= _HASH_MULTIPLIER
            return priorities

        weight = nodes.term.take(samples) & _WEIGHT_MASK
        self._add(
            nodes.tree[parent],
            nodes.depth[parent] + 1,
            get_priorities,
            child_counts,
            nodes.row.take(samples),
            weight,
        )


class _SplitSearch:
    """Exhaustive split search over all feature values, run on blocks of nodes padded to the same width.

    A *key* packs a sample's feature rank, weight and position in the block into one integer, so sorting the keys
    sorts the samples. Each node is padded with zero-weight copies of its last sample.

    A *lane* is a short run of sorted keys for one node and feature. Lanes are stored as array columns so that
    cumulative sums are vectorized across all of them.
    """

    def __init__(self, inputs: np.ndarray, settings: ForestSettings):
        index_bits = (max(len(inputs), _BLOCK_SIZE) - 1).bit_length()
        key_type = np.int32 if 2 * index_bits + _WEIGHT_BITS < 32 else np.int64
        ranks = np.array(
            [np.unique(column, return_inverse=True)[1] for column in inputs.T], key_type
        )
        self._by_input = ranks << (index_bits + _WEIGHT_BITS)
        self._by_row = self._by_input.T.copy()
        # Weights keep their bit offset within the key. This scales all gains by a power of two, preserving their order.
        self._one_draw = 2**index_bits
        self._one_rank = 2 ** (index_bits + _WEIGHT_BITS)
        self._min_leaf = settings.min_leaf
        self._n_tried = max(1, int(len(ranks) * settings.input_share))

    def rank(self, row: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Return integers that sort in the same order as the rows' feature values, with missing values last."""
        return self._by_row.take(row * len(self._by_input) + feature)

    def best_splits(self, nodes: _PendingNodes) -> tuple[np.ndarray, ...]:
        """Return, per node, whether the best split reduces the error, its feature, and the rows on either side."""
        offsets = np.cumsum(nodes.count) - nodes.count
        total_weight = (np.add.reduceat(nodes.term, offsets) & _WEIGHT_MASK).astype(
            np.float32
        ) * self._one_draw
        has_split, (feature, low, high) = np.empty(len(offsets), bool), np.empty(
            (3, len(offsets)), np.intp
        )
        for width, idx in _bucket_nodes_by_size(nodes.count):
            positions = np.arange(width)
            start = offsets[idx]
            last = nodes.count[idx] - 1
            if width <= _SMALL_NODE_MAX_SAMPLES:
                search = self._search_narrow
                positions = positions[:, None]
            else:
                search = self._search_wide
                start = start[:, None]
                last = last[:, None]
            samples = start + np.minimum(positions, last)
            row = nodes.row.take(samples)
            packed = nodes.term.take(samples) * (positions <= last)
            low_bits = (packed & _WEIGHT_MASK).astype(
                self._by_row.dtype
            ) * self._one_draw
            low_bits |= np.arange(row.size, dtype=low_bits.dtype).reshape(row.shape)
            residual = (packed >> 32).astype(np.int32)
            priorities = nodes.lots.take(idx, axis=0)
            gain, feature[idx], boundary_keys = search(
                row, low_bits, residual, total_weight[idx], priorities
            )
            has_split[idx], (low[idx], high[idx]) = gain > 0, row.take(
                boundary_keys & (self._one_draw - 1)
            )
        return has_split, feature, low, high

    def _search_narrow(
        self, row, low_bits, residual, total_weight, priorities
    ) -> tuple[np.ndarray, ...]:
        """Return each small node's best gain, feature and two boundary keys. Samples are indexed (position, node)."""
        keys = self._by_row.take(row, axis=0)
        keys |= low_bits[:, :, None]
        key_rows = list(keys.reshape(len(keys), -1))
        buffer = np.empty_like(key_rows[0])
        for a, b in _SORTING_NETWORKS[len(keys)]:
            np.minimum(key_rows[a], key_rows[b], out=buffer)
            np.maximum(key_rows[a], key_rows[b], out=key_rows[b])
            key_rows[a], buffer = buffer, key_rows[a]
        keys = np.array(key_rows)
        del key_rows, buffer
        gains = self._gains(keys, residual, total_weight.repeat(priorities.shape[1]), 1)
        best_gains = gains.max(axis=0)
        feature = self._choose(best_gains.reshape(priorities.shape), priorities)
        lane = np.arange(0, priorities.size, priorities.shape[1]) + feature
        return (
            best_gains[lane],
            feature,
            keys[gains.take(lane, axis=1).argmax(axis=0) + _SIDES, lane],
        )

    def _search_wide(
        self, row, low_bits, residual, total_weight, priorities
    ) -> tuple[np.ndarray, ...]:
        """Like ``_search_narrow`` for large nodes, indexed (node, position). Sorted features are chunked into lanes."""
        (n_nodes, width), node = row.shape, np.arange(len(row))
        lane_size = math.gcd(width, _LANE_SIZE)
        n_lanes = width // lane_size
        sorted_keys = self._by_input.take(row, axis=1, mode="clip")
        sorted_keys |= low_bits
        sorted_keys.sort()
        keys = np.empty(
            (lane_size + 1, sorted_keys.size // lane_size), sorted_keys.dtype
        )
        keys[:-1] = sorted_keys.reshape(-1, lane_size).T
        del sorted_keys
        # Each lane ends with the next lane's first key; a node's last lane ends with a sentinel that prevents a split.
        keys[-1, :-1] = keys[0, 1:]
        keys[-1, n_lanes - 1 :: n_lanes] = 0
        gains = self._gains(
            keys,
            residual,
            np.tile(total_weight.repeat(n_lanes), priorities.shape[1]),
            n_lanes,
        )
        lane_gains = gains.max(axis=0)
        best_gains = np.maximum.reduceat(
            lane_gains, np.arange(0, len(lane_gains), n_lanes)
        )
        feature = self._choose(best_gains.reshape(-1, n_nodes).T, priorities)
        flat_idx = feature * n_nodes + node
        lane = flat_idx * n_lanes + lane_gains.reshape(-1, n_lanes).take(
            flat_idx, axis=0
        ).argmax(axis=1)
        return (
            best_gains[flat_idx],
            feature,
            keys[gains.take(lane, axis=1).argmax(axis=0) + _SIDES, lane],
        )

    def _choose(self, best_gains: np.ndarray, priorities: np.ndarray) -> np.ndarray:
        """Select the sampled feature with the highest gain for each node, breaking ties by highest priority."""
        priorities |= 1
        if self._n_tried < best_gains.shape[1]:
            # Features that cannot split a node are sampled last.
            priorities *= best_gains > 0
            best_gains = best_gains * (
                priorities >= np.sort(priorities)[:, [-self._n_tried]]
            )
        priorities *= (
            best_gains == np.ascontiguousarray(best_gains.T).max(axis=0)[:, None]
        )
        return priorities.argmax(axis=1)

    def _gains(
        self,
        keys: np.ndarray,
        residual: np.ndarray,
        total_weight: np.ndarray,
        n_lanes: int,
    ) -> np.ndarray:
        """Compute the squared error reduction of splitting between adjacent keys in a lane; 0 between equal values.

        Gains are returned as floats reinterpreted as integers, which preserves their order.
        """
        left_keys = keys[:-1]
        gains = _cumulative_sums(
            residual.take(left_keys & (self._one_draw - 1), mode="clip"), n_lanes
        )
        left_weight = _cumulative_sums(
            left_keys & (self._one_rank - self._one_draw), n_lanes
        )
        right_weight = total_weight - left_weight
        if self._min_leaf > 1:
            gains *= (
                np.minimum(left_weight, right_weight) >= self._min_leaf * self._one_draw
            )
        right_weight *= left_weight
        gains *= gains
        with np.errstate(divide="ignore", invalid="ignore"):
            gains /= right_weight
        del right_weight, left_weight
        gains = gains.view(np.int32)
        gains *= (left_keys | (self._one_rank - 1)) < keys[1:]
        return gains


def _cumulative_sums(values: np.ndarray, n_lanes: int) -> np.ndarray:
    """Return exact cumulative sums over each group of ``n_lanes`` adjacent lanes, as floats. Overwrites ``values``."""
    if n_lanes > 1:
        totals = values.sum(axis=0, dtype=values.dtype)
        # This sum may overflow, but its differences within a node remain exact.
        prefix_sums = totals.cumsum(dtype=values.dtype) - totals
        values[0] += prefix_sums - prefix_sums[::n_lanes].repeat(n_lanes)
    for previous, current in pairwise(values):
        current += previous
    return values.astype(np.float32)


def _bucket_nodes_by_size(counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the padded width and node indices of each block of similarly sized nodes. Padding stays below 25%."""
    alignment = 1 << np.maximum(np.frexp(counts - 1)[1] - 3, 0)
    widths = (counts + alignment - 1) & -alignment
    for width in np.unique(widths).tolist():
        nodes = np.flatnonzero(widths == width)
        nodes_per_block = max(1, _BLOCK_SIZE // width)
        for start in range(0, len(nodes), nodes_per_block):
            yield width, nodes[start : start + nodes_per_block]


def _sorting_network(width: int) -> Iterator[tuple[int, int]]:
    """Yield the compare-exchange index pairs of Batcher's odd-even merge sort, in execution order."""
    for power in range((width - 1).bit_length()):
        run_length = 2**power
        for gap in (run_length >> shift for shift in range(power + 1)):
            for start in range(gap % run_length, width - gap, 2 * gap):
                indices = range(start, min(start + gap, width - gap))
                yield from (
                    (i, i + gap)
                    for i in indices
                    if i // (2 * run_length) == (i + gap) // (2 * run_length)
                )


_SORTING_NETWORKS = {
    width: list(_sorting_network(width))
    for width in range(2, _SMALL_NODE_MAX_SAMPLES + 1)
}


def _assemble_forest(tree, feature, value, left, right) -> Forest:
    """Regroup nodes from insertion order by tree, and make child indices relative to each tree's root."""
    order = np.argsort(tree, kind="stable")
    sizes = np.bincount(tree)
    local_idx = np.empty(len(tree), np.int32)
    local_idx[order] = np.arange(len(tree)) - (np.cumsum(sizes) - sizes).repeat(sizes)
    # Forward-fill child indices at leaves to keep the deltas small, so Parquet encodes them in a few bits.
    last_split = order[
        np.maximum.accumulate(np.arange(len(tree)) * (feature[order] != LEAF))
    ]
    return Forest(
        sizes,
        feature[order],
        value[order],
        local_idx[left[last_split]],
        local_idx[right[last_split]],
    )
