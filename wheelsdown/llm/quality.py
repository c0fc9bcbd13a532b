"""Repetition-based quality filters that measure the fraction of a text covered by duplicate word n-grams and lines."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wheelsdown.llm.batches import (
    NEWLINE,
    TokenizedTexts,
    compute_text_metrics,
    to_string_array,
    lengths_to_offsets,
)
from wheelsdown.llm.corpus import ID_COLUMNS

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Coverage is a fraction of word characters and includes first occurrences."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_line_coverage: float = 0.35
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {3: 0.50, 4: 0.42, 5: 0.36, 6: 0.34, 8: 0.32, 10: 0.30}
    )
    """Keyed by n-gram length. Short n-grams repeat naturally in long prose, so their limits are higher."""

    def __post_init__(self) -> None:
        if any(length < 2 for length in self.max_ngram_coverage):
            raise ValueError("n-grams need at least two words")


def assess_quality(
    docs: DataFrame, rules: QualityRules | None = None, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Compute quality metrics over each full text and apply the rules, without a shuffle.

    Returns one row per input row, including duplicate rows, with these columns:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    - ``line_coverage`` and ``ngram_coverage_<n>``: the fraction of ``word_chars`` in duplicate lines and n-grams.
    - ``base_failed``: true if there are too few words or too many repeated words.
    - ``kept``: true if not ``base_failed`` and no coverage exceeds its limit. Limits are inclusive.

    All metrics are zero for null or blank texts, so they fail the minimum word count.
    """
    rules = rules or QualityRules()
    column_types = {
        **dict.fromkeys(
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"],
            "bigint",
        ),
        **dict.fromkeys(["base_failed", "kept"], "boolean"),
        **dict.fromkeys(_get_coverage_limits(rules), "double"),
    }
    return compute_text_metrics(docs, partial(_assess_batch, rules), column_types, keep)


def _get_coverage_limits(rules: QualityRules) -> dict[str, float]:
    ngram_limits = {
        f"ngram_coverage_{length}": limit
        for length, limit in sorted(rules.max_ngram_coverage.items())
    }
    return {"line_coverage": rules.max_line_coverage, **ngram_limits}


def _assess_batch(rules: QualityRules, texts: pa.Array) -> dict[str, np.ndarray]:
    metrics = _compute_metrics(
        TokenizedTexts.of(texts), max([REPEAT_WINDOW, *rules.max_ngram_coverage])
    )
    too_repetitive = (
        100 * metrics["n_repeat_words"]
        > rules.max_repeat_word_percent * metrics["n_words"]
    )
    base_failed = (metrics["n_words"] < rules.min_words) | too_repetitive
    within_limits = np.all(
        [metrics[name] <= limit for name, limit in _get_coverage_limits(rules).items()],
        axis=0,
    )
    return {**metrics, "base_failed": base_failed, "kept": within_limits & ~base_failed}


def _compute_metrics(
    words: TokenizedTexts, max_ngram_length: int
) -> dict[str, np.ndarray]:
    tokens = words.strings()
    doc_indices = words.owners()
    char_offsets = lengths_to_offsets(pc.utf8_length(tokens).to_numpy())
    word_chars = np.diff(char_offsets[words.bounds])

    def count_per_doc(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices[word_indices], weights, len(word_chars)).astype(
            np.int64
        )

    def compute_coverage(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return count_per_doc(
            starts, char_offsets[ends] - char_offsets[starts]
        ) / np.maximum(word_chars, 1)

    symbol_offsets = np.flatnonzero(
        np.any([words.data == symbol for symbol in SYMBOLS], axis=0)
    )
    line_starts, line_ends, line_hashes = _hash_lines(words, doc_indices)
    is_duplicated, is_redundant = _flag_duplicates(line_hashes)
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": count_per_doc(
            np.searchsorted(words.ends, symbol_offsets, side="right")
        ),
        "n_dup_lines": count_per_doc(line_starts[is_redundant]),
        "line_coverage": compute_coverage(
            line_starts[is_duplicated], line_ends[is_duplicated]
        ),
    }
    for length, starts in _find_duplicate_ngrams(tokens, doc_indices, max_ngram_length):
        # Clip each n-gram at the start of the next one so that overlapping words are counted only once.
        ends = np.minimum(starts + length, np.append(starts, len(doc_indices))[1:])
        metrics[f"ngram_coverage_{length}"] = compute_coverage(starts, ends)
        if length == REPEAT_WINDOW:
            metrics["n_repeat_words"] = count_per_doc(starts, ends - starts)
    return metrics


def _hash_lines(
    words: TokenizedTexts, doc_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end word indices of each non-blank line, and a hash shared by equal lines in a document."""
    offsets = np.concatenate([[0], np.flatnonzero(words.data == NEWLINE) + 1])
    bounds = np.searchsorted(words.starts, offsets)
    has_word = np.diff(bounds) > 0
    starts = bounds[:-1][has_word]
    ends = bounds[1:][has_word]
    return (
        starts,
        ends,
        _hash_strings(
            to_string_array(words.data, offsets).filter(has_word), doc_indices[starts]
        ),
    )


def _find_duplicate_ngrams(
    tokens: pa.Array, doc_indices: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length from 2 to ``max_length`` with the sorted start indices of n-grams repeated within a document.

    A rolling hash extends each (n-1)-gram by one word. An n-gram can only be a duplicate if both of its (n-1)-grams
    are, so in typical prose most candidates are pruned after the bigram pass.
    """
    word_hashes = _hash_strings(tokens, doc_indices)
    starts = np.arange(len(doc_indices))
    hashes = word_hashes
    for length in range(2, max_length + 1):
        extendable = np.flatnonzero(
            (np.diff(starts) == 1) & (np.diff(doc_indices[starts]) == 0)
        )
        starts = starts[extendable]
        hashes = (
            hashes[extendable] * ROLLING_HASH_BASE + word_hashes[starts + length - 1]
        )
        is_duplicated, _ = _flag_duplicates(hashes)
        starts = starts[is_duplicated]
        hashes = hashes[is_duplicated]
        yield length, starts


def _hash_strings(strings: pa.Array, doc_indices: np.ndarray) -> np.ndarray:
    """Return well-mixed 64-bit hashes that match if and only if the strings are equal and in the same document."""
    keys = (doc_indices << 32 | strings.dictionary_encode().indices.to_numpy()).astype(
        np.uint64
    )
    # The SplitMix64 finalizer is a bijection, so it introduces no collisions.
    keys = (keys ^ keys >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ keys >> 27) * np.uint64(0x94D049BB133111EB)
    return keys ^ keys >> 31


def _flag_duplicates(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks: every occurrence of a duplicated key, and all but one occurrence of each."""
    order = np.argsort(keys)
    repeat_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[repeat_indices + 1]] = True
    is_duplicated = is_redundant.copy()
    is_duplicated[order[repeat_indices]] = True
    return is_duplicated, is_redundant
