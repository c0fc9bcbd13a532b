"""Encode training flights for tree learning as cached blocks of binned, bit-packed features."""

import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, posexplode

from wheelsdown.functions.draws import hash_flight_id
from wheelsdown.models.batches import as_matrix, persisted

MAX_BINS = 32
CODE_BITS = 6
# Only the bin edges are fitted on a sample. All flights are then binned and used for every split.
BIN_EDGE_SAMPLE_SIZE = 30_000
FLIGHTS_PER_PIECE = 512
MAX_PIECES_PER_BLOCK = 1_000
FLIGHTS_PER_TASK = 450_000
# Sized so that a chunk's arrays fit in the CPU cache.
FLIGHTS_PER_CHUNK = 16_000

# Packed bin codes (one row per byte, one column per flight), followed by each flight's label and hash.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def _compute_bin_edges(counted: pa.Table) -> pa.Table:
    """Compute one feature's bin edges as midpoints between values: one bin per value, or quantile bins if too many."""
    counted = counted.sort_by("value")
    values = counted["value"].to_numpy()
    cumulative_counts = counted["count"].to_numpy().cumsum()
    edge_indices = np.arange(len(values) - 1)
    if len(values) > MAX_BINS:
        selected = []
        for i in edge_indices:
            if (
                cumulative_counts[i] + cumulative_counts[i + 1]
                > 2 * (len(selected) + 1) * cumulative_counts[-1] / MAX_BINS
            ):
                selected.append(i)
        edge_indices = np.array(selected, np.intp)
    edges = pa.array(
        [(values[edge_indices] + values[edge_indices + 1]) / 2], pa.list_(pa.float64())
    )
    return pa.table({"position": counted["position"][:1], "edges": edges})


@dataclass(frozen=True)
class Binning:
    """Per-feature upper bin edges, bin count and bit-packing layout (byte index, shift and mask)."""

    edges: np.ndarray
    n_bins: np.ndarray
    byte: np.ndarray
    shift: np.ndarray
    mask: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, n_flights: int, seed: int) -> Self:
        """Fit the bin edges on a hash-based sample, so the result is independent of row order."""
        sample_df = df.filter(
            pmod(hash_flight_id(seed), lit(n_flights)) < BIN_EDGE_SAMPLE_SIZE
        )
        values = sample_df.select(posexplode("features").alias("position", "value"))
        value_counts = values.groupBy("position", "value").count()
        edge_rows = sorted(
            value_counts.groupBy("position")
            .applyInArrow(_compute_bin_edges, "position int, edges array<double>")
            .collect()
        )
        edges = np.full((len(edge_rows), MAX_BINS), np.inf)
        layout = []
        bits_used = [0] * len(edge_rows)
        for position, feature_edges in edge_rows:
            n_bits = len(feature_edges).bit_length()
            byte = next(
                byte
                for byte, n_used in enumerate(bits_used)
                if n_used + n_bits <= CODE_BITS
            )
            edges[position, : len(feature_edges)] = feature_edges
            layout.append(
                (
                    len(feature_edges) + 1,
                    byte,
                    bits_used[byte],
                    (2**n_bits - 1) << bits_used[byte],
                )
            )
            bits_used[byte] += n_bits
        n_bins, byte, shift, mask = np.array(layout).T.copy()
        return cls(edges, n_bins, byte, shift.astype(np.uint8), mask.astype(np.uint8))

    @contextmanager
    def blocks(
        self, df: DataFrame, n_flights: int, flights_per_shard: int, seed: int
    ) -> Iterator[RDD]:
        """Encode all rows as cached blocks of bounded size, using up to one core per ``flights_per_shard`` flights."""
        record_dtype = np.dtype(
            [
                ("codes", np.uint8, (self.byte.max() + 1,)),
                ("label", np.uint8),
                ("draw", np.uint32),
            ]
        )

        def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records, features = np.zeros(len(batch), record_dtype), as_matrix(
                    batch["features"], len(self.edges)
                )
                records["label"], records["draw"] = (
                    batch["y_true"].to_numpy(),
                    batch["draw"].to_numpy(),
                )
                for i, values in enumerate(features.T):
                    bins = np.searchsorted(
                        self.edges[i, : self.n_bins[i] - 1], values
                    ).astype(np.uint8)
                    records["codes"][:, self.byte[i]] |= bins << self.shift[i]
                pieces = [
                    piece.tobytes() for piece in iter_chunks(records, FLIGHTS_PER_PIECE)
                ]
                yield pa.record_batch({"piece": pa.array(pieces, pa.binary())})

        def assemble_blocks(pieces: Iterable[tuple[bytes]]) -> Iterator[Block]:
            for block_pieces in batched(pieces, MAX_PIECES_PER_BLOCK):
                records = np.frombuffer(
                    b"".join(piece for (piece,) in block_pieces), record_dtype
                )
                yield records["codes"].T.copy(), records["label"].copy(), records[
                    "draw"
                ].copy()

        n_cores = min(
            df.sparkSession.sparkContext.defaultParallelism,
            math.ceil(n_flights / flights_per_shard),
        )
        n_tasks = n_cores * math.ceil(n_flights / (n_cores * FLIGHTS_PER_TASK))
        encoded_df = df.select(
            "features", "y_true", hash_flight_id(seed).alias("draw")
        ).mapInArrow(encode, "piece binary")
        with persisted(
            encoded_df.repartition(n_tasks).rdd.mapPartitions(assemble_blocks)
        ) as blocks:
            yield blocks


def iter_chunks(
    items: np.ndarray, size: int = FLIGHTS_PER_CHUNK
) -> Iterator[np.ndarray]:
    """Iterate over consecutive chunks of at most ``size`` items."""
    return (items[start : start + size] for start in range(0, len(items), size))


def take_flat(items: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the items at the given flat indices, which must be in range. Wrap mode is faster than bounds checking."""
    return items.take(indices, mode="wrap")


def rehash_for_tree(hashes: np.ndarray, tree_idx: int) -> np.ndarray:
    """Derive a uniform 32-bit hash per flight for the given tree, using the MurmurHash3 finalizer."""
    bits = hashes + np.uint32((tree_idx + 1) * 0x9E3779B9 % 2**32)
    shifted = np.empty_like(bits)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        bits ^= np.right_shift(bits, shift, out=shifted)
        bits *= np.uint32(multiplier)
    bits ^= np.right_shift(bits, 16, out=shifted)
    return bits
