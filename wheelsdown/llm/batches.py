"""Executor-side text processing: splitting Arrow batches into bounded chunks and tokenizing them into numpy arrays."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wheelsdown.llm.corpus import get_passthrough_columns
from wheelsdown.sources.tables import to_ddl

CHUNK_BYTES = 1 << 20
SPACE, TAB, NEWLINE, CARRIAGE_RETURN = b" \t\n\r"

TextMetricsFn = Callable[[pa.Array], Mapping[str, np.ndarray]]


def iter_chunks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = CHUNK_BYTES, by: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield row slices with about ``n_bytes`` of text. Task memory scales with this size or with the longest text."""
    for batch in batches:
        sizes = pc.binary_length(batch[by]).fill_null(0).to_numpy().astype(np.int64)
        chunk_starts = np.flatnonzero(
            np.diff((np.cumsum(sizes) - sizes) // n_bytes, prepend=-1)
        )
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)


def compute_text_metrics(
    docs: DataFrame,
    metrics_fn: TextMetricsFn,
    metric_types: Mapping[str, str],
    keep: Sequence[str],
) -> DataFrame:
    """Apply ``metrics_fn`` to ``text`` and return the ``keep`` columns plus the columns in ``metric_types``."""
    passthrough_cols = get_passthrough_columns(keep, metric_types)
    input_df = docs.select(*dict.fromkeys([*passthrough_cols, "text"]))
    metrics_schema = StructType.fromDDL(to_ddl(metric_types))
    schema = StructType(
        [*(input_df.schema[name] for name in passthrough_cols), *metrics_schema]
    )

    def annotate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            metrics = metrics_fn(chunk["text"])
            metric_arrays = [
                pa.array(metrics[field.name], to_arrow_type(field.dataType))
                for field in metrics_schema
            ]
            yield pa.record_batch(
                [*(chunk[name] for name in passthrough_cols), *metric_arrays],
                schema.names,
            )

    return input_df.mapInArrow(annotate_partition, schema)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow string array from a byte buffer and its offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def hash_spans(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return the XXH64 hash of each span of ``data``."""
    digest = xxhash.xxh64_intdigest
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    return np.array([digest(data[start:end], seed) for start, end in spans], np.uint64)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace (space, and tab through carriage return)."""

    data: np.ndarray
    """The UTF-8 bytes of all texts, each followed by a newline."""
    in_word: np.ndarray
    """Boolean mask of the bytes that belong to a word."""
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    """Word offsets per text: text ``i`` has the words ``bounds[i]:bounds[i + 1]``."""

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize ``texts``; a null text has no words."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
        in_word = (data != SPACE) & ((data < TAB) | (data > CARRIAGE_RETURN))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        text_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in encoded]))
        return cls(data, in_word, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return to_string_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their byte offsets."""
        keep_mask = self.in_word.copy()
        keep_mask[self.ends] = True
        data = self.data[keep_mask]
        offsets = lengths_to_offsets(self.ends - self.starts + 1)
        data[offsets[1:] - 1] = SPACE
        return data.tobytes(), offsets
