"""Exact corpus-wide n-gram counts for count tables too large for a single machine.

The corpus is split into blocks. Each block sends its distinct n-grams and local counts to the shards that own them;
each shard sums the counts and replies to every block with the totals, in request order. This limits skew, since even
the most frequent n-gram contributes at most one entry per block. Entries are shuffled as packed arrays rather than
individual rows. Shards are range-partitioned by hash, so each shard's hashes are close together and are delta-encoded.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from wheelsdown.runtime import get_shuffle_partitions

ENTRIES_PER_SHARD = 1_000_000
MODELS = ("target", "background")
REQUESTS = "block_id bigint, shard bigint, ngrams binary, counts binary"
REPLIES = "block_id bigint, shard bigint, counts binary"

BlockCountFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
"""Maps a block's single-row batch to its distinct n-gram hashes and their counts, with one row of counts per model."""


class CountExchange:
    """Sharded count aggregation for up to ``n_entries`` n-grams. The number of shards does not affect results."""

    def __init__(self, n_entries: int) -> None:
        self.n_shards = max(1, math.ceil(n_entries / ENTRIES_PER_SHARD))

    def replies(self, blocks: DataFrame, count_block: BlockCountFn) -> DataFrame:
        """Return the shard replies for all blocks. Group them by ``block_id`` and pass each group to ``totals``."""

        def build_requests(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index, block_id in enumerate(batch["block_id"].to_pylist()):
                    yield self._requests(
                        block_id, *count_block(batch.slice(row_index, 1))
                    )

        n_partitions = min(self.n_shards, get_shuffle_partitions(blocks.sparkSession))
        requests = blocks.mapInArrow(build_requests, REQUESTS).repartition(
            n_partitions, "shard"
        )
        return requests.groupBy("shard").applyInArrow(_answer_count_requests, REPLIES)

    def totals(self, ngrams: np.ndarray, replies: pa.Table) -> np.ndarray:
        """Return corpus-wide counts, one row per model, for a block's distinct n-grams given in their original order."""
        totals = np.empty((len(MODELS), len(ngrams)), np.int64)
        totals[:, np.argsort(ngrams, kind="stable")] = _unpack_counts(
            replies.sort_by("shard")
        )
        return totals

    def _shards(self, ngrams: np.ndarray) -> np.ndarray:
        return ((ngrams >> 32) + 2**31) * self.n_shards >> 32

    def _requests(
        self, block_id: int, ngrams: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        order = np.argsort(ngrams, kind="stable")
        shard_ids, shard_starts = np.unique(
            self._shards(ngrams[order]), return_index=True
        )
        indices_by_shard = np.split(order, shard_starts[1:])
        deltas = [
            pack(np.diff(ngrams[indices], prepend=0)) for indices in indices_by_shard
        ]
        columns = [
            np.full(len(shard_ids), block_id),
            shard_ids,
            deltas,
            [pack(counts[:, indices]) for indices in indices_by_shard],
        ]
        return pa.record_batch(columns, ["block_id", "shard", "ngrams", "counts"])


def pack(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Most values are small, so their high-order byte planes compress very well."""
    byte_planes = (
        values.astype(np.int64, copy=False).ravel().view(np.uint8).reshape(-1, 8).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack_ints(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into a flat integer array in row-major order."""
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.copy()
        .view(np.int64)
        .ravel()
    )


def _unpack_counts(messages: pa.Table) -> np.ndarray:
    return np.hstack(
        [
            unpack_ints(packed).reshape(len(MODELS), -1)
            for packed in messages["counts"].to_pylist()
        ]
    )


def _answer_count_requests(requests: pa.Table) -> pa.Table:
    requested_ngrams = [
        unpack_ints(deltas).cumsum() for deltas in requests["ngrams"].to_pylist()
    ]
    ngram_ids = (
        pa.array(np.concatenate(requested_ngrams))
        .dictionary_encode()
        .indices.to_numpy()
    )
    totals = np.array(
        [np.bincount(ngram_ids, counts) for counts in _unpack_counts(requests)]
    ).astype(np.int64)
    ids_by_request = np.split(
        ngram_ids, np.cumsum([len(ngrams) for ngrams in requested_ngrams])[:-1]
    )
    packed_totals = pa.array([pack(totals[:, ids]) for ids in ids_by_request])
    return requests.select(["block_id", "shard"]).append_column("counts", packed_totals)
