"""Level-wise regression tree growth from histograms aggregated over all flights per node, feature and bin."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import Self

import numpy as np

from wheelsdown.models.blocks import FLIGHTS_PER_CHUNK, Binning, take_flat, iter_chunks

# Differences between means below this tolerance are treated as floating-point error.
ROUNDING_NOISE = 1e-9
# Route a level with bitsets while it averages at least this many flights per node. Eight levels of branches fill a byte.
FLIGHTS_PER_BIT_SET, MAX_BIT_LEVELS = 1_000, 8

# Per node: the byte index, bit mask and threshold of its split, and its left child. A leaf points to itself.
Paths = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# Per open node: its mean and whether it splits. Per split: its feature, last left bin and decrease in
# squared error. Per child: its mean and whether it has enough flights to split again.
Level = tuple[np.ndarray, ...]


def descend(
    paths: Paths, n_steps: int, codes: np.ndarray, flights: np.ndarray, node: np.ndarray
) -> np.ndarray:
    """Return the node that each given flight of a block reaches ``n_steps`` levels below its starting ``node``."""
    if n_steps:
        byte, mask, threshold, left = paths
        offset = byte.astype(np.intp) * codes.shape[1]
        left = left.astype(np.intp)
        for _ in range(n_steps):
            flat_index = take_flat(offset, node)
            flat_index += flights
            is_above = take_flat(codes, flat_index) & take_flat(mask, node) > take_flat(
                threshold, node
            )
            node = take_flat(left, node)
            node += is_above
    return node


@dataclass(frozen=True)
class BlockRouter:
    """Routes the flights of one block through trees.

    The top levels have few nodes, so their flights are partitioned with bitsets, and each split condition is evaluated
    once and cached for all trees. Only the deeper levels are traversed per flight.
    """

    codes: np.ndarray
    max_bit_levels: int = MAX_BIT_LEVELS
    flights_per_run: int = FLIGHTS_PER_CHUNK
    _tested: dict[tuple[int, int, int], np.ndarray] = field(
        default_factory=dict, init=False
    )

    def route(
        self, paths: Paths, depth: int, flights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of flights with the node that each flight reaches after ``depth`` steps."""
        n_levels = min(
            depth,
            self.max_bit_levels,
            (self.codes.shape[1] // FLIGHTS_PER_BIT_SET).bit_length(),
        )
        path_ids, end_nodes = self._ways(paths, n_levels)
        for chunk in iter_chunks(flights, self.flights_per_run):
            yield chunk, descend(
                paths,
                depth - n_levels,
                self.codes,
                chunk,
                take_flat(end_nodes, take_flat(path_ids, chunk)),
            )

    def _above(self, byte: int, mask: int, threshold: int) -> np.ndarray:
        if (byte, mask, threshold) not in self._tested:
            self._tested[byte, mask, threshold] = np.packbits(
                self.codes[byte] & mask > threshold
            )
        return self._tested[byte, mask, threshold]

    def _ways(self, paths: Paths, n_levels: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each flight's path through the top levels (one bit set per right branch) and each path's end node."""
        byte, mask, threshold, left = (
            column[: 2**n_levels].tolist() for column in paths
        )
        path_ids = np.zeros(self.codes.shape[1], np.uint8)
        end_nodes = np.zeros(2**n_levels, np.intp)
        root_bits = np.packbits(path_ids == 0)
        right_bits_by_level = [np.zeros_like(root_bits) for _ in range(n_levels)]
        stack = [(0, 0, 0, root_bits)]
        while stack:
            node, level, path_id, node_bits = stack.pop()
            end_nodes[path_id] = node
            if level < n_levels and mask[node]:
                right_bits = node_bits & self._above(
                    byte[node], mask[node], threshold[node]
                )
                right_bits_by_level[level] |= right_bits
                stack.append((left[node], level + 1, path_id, node_bits ^ right_bits))
                stack.append(
                    (left[node] + 1, level + 1, path_id + 2**level, right_bits)
                )
        for level, level_bits in enumerate(right_bits_by_level):
            path_ids |= np.unpackbits(level_bits, count=len(path_ids)) * np.uint8(
                2**level
            )
        return path_ids, end_nodes


def sample_features(
    seed: Sequence[int], n_nodes: int, n_features: int, n_candidates: int
) -> np.ndarray:
    """Sample candidate features, returning one row of ascending feature indices per node."""
    random_keys = np.random.default_rng([part % 2**64 for part in seed]).random(
        (n_nodes, n_features)
    )
    return np.sort(random_keys.argpartition(n_candidates - 1)[:, :n_candidates])


def find_best_splits(
    left: np.ndarray, candidate_features: np.ndarray, n_bins: np.ndarray, min_leaf: int
) -> Level:
    """Find the split with the largest decrease in squared error for each node; ties go to the first candidate.

    ``left`` is a cumulative histogram with three rows: flight count, weight and weighted target, each summed up to and
    including a bin. Its columns are ordered by node, then by the node's ``candidate_features``, then by bin.
    """
    bin_counts = n_bins[candidate_features]
    feature_ends = bin_counts.cumsum()
    bins_per_node = bin_counts.sum(axis=1)
    node_starts = bins_per_node.cumsum() - bins_per_node
    node_totals = left[:, node_starts + bins_per_node - 1]
    right = np.repeat(node_totals, bins_per_node, axis=1) - left
    with np.errstate(divide="ignore", invalid="ignore"):
        squared_diff = (left[2] / left[1] - right[2] / right[1]) ** 2
        is_valid = (np.minimum(left[0], right[0]) >= max(min_leaf, 1)) & (
            squared_diff > ROUNDING_NOISE**2
        )
        gain = np.where(
            is_valid, squared_diff * left[1] * right[1] / (left[1] + right[1]), 0
        )
    max_gain = np.maximum.reduceat(gain, node_starts)
    max_indices = np.flatnonzero(gain == np.repeat(max_gain, bins_per_node))
    best = max_indices[np.searchsorted(max_indices, node_starts[max_gain > 0])]
    index = np.searchsorted(feature_ends, best, side="right")
    feature = candidate_features.take(index).astype(np.int16)
    last_bin = (best - feature_ends[index] + bin_counts.take(index)).astype(np.uint8)
    n_flights, weight, target_sum = np.stack(
        [left[:, best], right[:, best]], axis=-1
    ).reshape(3, -1)
    means = node_totals[2] / np.where(node_totals[1] > 0, node_totals[1], 1)
    return (
        means,
        max_gain > 0,
        feature,
        last_bin,
        gain[best],
        target_sum / weight,
        n_flights >= 2 * min_leaf,
    )


@dataclass(frozen=True)
class TreeBuilder:
    """A partially grown tree in breadth-first order. ``open_nodes`` are the last level's nodes that can still split."""

    feature: np.ndarray
    last_bin: np.ndarray
    left: np.ndarray
    value: np.ndarray
    decrease: np.ndarray
    open_nodes: np.ndarray
    depth: int

    @classmethod
    def root(cls) -> Self:
        """Create a tree with a single open node."""
        return cls(
            *(
                np.zeros(1, dtype)
                for dtype in (np.int16, np.uint8, np.int32, float, float, np.int32)
            ),
            depth=0,
        )

    @property
    def is_split(self) -> np.ndarray:
        """Boolean mask of the nodes that have children."""
        return self.left != np.arange(len(self.left))

    def with_level(self, level: Level) -> Self:
        """Return a new tree with the splits from ``find_best_splits`` applied to the open nodes."""
        means, has_split, *split_fields, child_means, can_split = level
        parents = self.open_nodes[has_split]
        children = len(self.left) + np.arange(len(child_means), dtype=np.int32)
        feature, last_bin, decrease = (
            np.append(arr, np.zeros(len(children), arr.dtype))
            for arr in (self.feature, self.last_bin, self.decrease)
        )
        left = np.append(self.left, children)
        value = np.append(self.value, child_means)
        feature[parents], last_bin[parents], decrease[parents] = split_fields
        left[parents], value[self.open_nodes] = children[::2], means
        return type(self)(
            feature,
            last_bin,
            left,
            value,
            decrease,
            children[can_split],
            self.depth + 1,
        )

    def paths(self, binning: Binning) -> Paths:
        """Return the arrays that ``descend`` uses to traverse the tree."""
        byte = binning.byte[self.feature].astype(np.int16)
        threshold = self.last_bin << binning.shift[self.feature]
        return byte, binning.mask[self.feature] * self.is_split, threshold, self.left

    def nodes(self, binning: Binning) -> dict[str, np.ndarray]:
        """Return the tree as node table columns, with bin indices converted to feature-value thresholds."""
        return {
            "feature": self.feature,
            "threshold": np.where(
                self.is_split, binning.edges[self.feature, self.last_bin], np.inf
            ),
            "at_most": self.left,
            "above": self.left + self.is_split,
            "value": self.value,
            "decrease": self.decrease,
        }
