"""Scoring documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained: a target model on the target documents and a background model on all documents. They
share the same vocabulary, order and smoothing, and the background counts are scaled down to the target size rather than
sampled. Each order is interpolated with the next lower one,

    P(word | context) = (count(context, word) + prior * P(word | shorter context)) / (count(context) + prior),

down to add-one unigrams. Scoring is leave-one-out: a document's own counts are excluded, because otherwise the scores
would mostly reflect which documents each model was trained on.

Words and n-grams are identified by 64-bit hashes. The vocabulary is never collected on one machine: each block of
documents assigns its own token ids and fetches corpus-wide counts only for the words and n-grams it contains.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, monotonically_increasing_id

from wheelsdown.llm.batches import TokenizedTexts, iter_chunks, lengths_to_offsets
from wheelsdown.llm.ngram_counts import MODELS, CountExchange, pack, unpack_ints
from wheelsdown.sources.workspace import materialize_bucketed

BLOCK_BYTES = 6 << 20
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2
# Words never contain a space, so none can be mistaken for the boundary or unknown token.
MARK_HASHES = np.array(
    [xxhash.xxh64_intdigest(token) for token in (b" boundary", b" unknown")], np.uint64
).view(np.int64)
BLOCKS = "doc_ids array<bigint>, lengths array<bigint>, in_target array<boolean>, tokens binary, hashes binary"
COUNTED_BLOCKS = f"block_id bigint, {BLOCKS}, unigrams binary, n_tokens array<bigint>, n_unknown array<bigint>, n_known double"
SCORES = "doc_id bigint, n_tokens bigint, target_entropy double, background_entropy double, score double"


@dataclass(frozen=True)
class NgramSettings:
    """Hyperparameters shared by the target and background models."""

    order: int = 2
    prior: float = 500.0
    min_word_count: int = 2
    """The minimum target count for a word to enter the vocabulary; rarer words map to the unknown token."""

    def __post_init__(self) -> None:
        if self.order not in (2, 3) or self.prior <= 0:
            raise ValueError(f"invalid settings: {self}")


@dataclass(frozen=True)
class TokenBlock:
    """A block of documents concatenated into one token array, each terminated by the boundary token."""

    tokens: np.ndarray
    lengths: np.ndarray
    in_target: np.ndarray
    hashes: np.ndarray
    """The word hash for each block-local token id."""

    @classmethod
    def read(cls, row: pa.RecordBatch | pa.Table) -> Self:
        """Deserialize a row with the ``BLOCKS`` schema."""
        tokens = unpack_ints(row["tokens"][0].as_py())
        hashes = np.frombuffer(row["hashes"][0].as_py(), np.int64)
        return cls(
            tokens,
            np.array(row["lengths"][0].as_py()),
            np.array(row["in_target"][0].as_py()),
            hashes,
        )

    @property
    def firsts(self) -> np.ndarray:
        """The start offset of each document."""
        return lengths_to_offsets(self.lengths)[:-1]

    def token_counts(self) -> np.ndarray:
        """Return the counts this block contributes, per model and token id."""
        target_tokens = self.tokens[np.repeat(self.in_target, self.lengths)]
        return np.array(
            [
                np.bincount(tokens, minlength=len(self.hashes))
                for tokens in (target_tokens, self.tokens)
            ]
        )

    def ngrams(self, order: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each token, with one row for each n from 2 to ``order``."""
        shifted_hashes = self.hashes[self.tokens]
        ngram_hashes = [shifted_hashes]
        for _ in range(1, order):
            shifted_hashes = np.roll(shifted_hashes, 1)
            shifted_hashes[self.firsts] = self.hashes[BOUNDARY]
            ngram_hashes.append(_mix_hashes(ngram_hashes[-1]) + shifted_hashes)
        return np.array(ngram_hashes[1:])

    def own_counts(self, ngram_ids: np.ndarray) -> np.ndarray:
        """Return, per model and token, the count that the token's own document contributes for its n-gram."""
        doc_indices = np.repeat(np.arange(len(self.lengths)), self.lengths)
        _, inverse, counts = np.unique(
            doc_indices << 32 | ngram_ids, return_inverse=True, return_counts=True
        )
        return np.array(
            [counts[inverse] * self.in_target[doc_indices], counts[inverse]]
        )


@dataclass(frozen=True)
class UnigramStats:
    """Each model's corpus-wide ``counts`` for one block's tokens, its total token count, and the vocabulary size."""

    counts: np.ndarray
    n_tokens: np.ndarray
    n_types: int


def cross_entropy_difference(
    docs: DataFrame, in_target: Column, settings: NgramSettings | None = None
) -> DataFrame:
    """Score every row by how much better the target model predicts its whole text than the background model.

    The target corpus is the rows where ``in_target`` is true; null counts as false. Tokens are lowercased,
    whitespace-delimited words plus a boundary token, so null or blank text has one token and is scored normally.
    Duplicate rows are all counted and returned. If the target is empty, the models are equal and all scores are 0.

    Returns ``doc_id``, ``n_tokens``, ``target_entropy`` and ``background_entropy`` in bits per token, and ``score``,
    the target entropy minus the background entropy. Lower scores mean the document is more similar to the target.
    """
    settings = settings or NgramSettings()
    target_flag = coalesce(in_target, lit(False))
    texts = docs.select(
        col("doc_id").cast("long"), "text", target_flag.alias("in_target")
    )
    blocks = _build_token_blocks(texts, settings.min_word_count)
    n_tokens, n_unknown, n_known = _compute_corpus_sizes(blocks)
    exchange = CountExchange(n_tokens[-1] * (settings.order - 1))
    tokens_df = blocks.select("block_id", "lengths", "in_target", "tokens", "hashes")
    replies_df = exchange.replies(
        tokens_df, partial(_count_block_ngrams, settings.order)
    )

    def score_block(row: pa.Table, block_replies: pa.Table) -> pa.Table:
        block = TokenBlock.read(row)
        counts = unpack_ints(row["unigrams"][0].as_py()).reshape(len(MODELS), -1)
        counts[:, UNKNOWN] = n_unknown
        unigrams = UnigramStats(counts, np.array(n_tokens), FIRST_WORD + n_known)
        ngrams, slots = np.unique(block.ngrams(settings.order), return_inverse=True)
        target_entropy, background_entropy = _compute_cross_entropies(
            block,
            unigrams,
            exchange.totals(ngrams, block_replies),
            slots,
            settings.prior,
        )
        columns = [
            row["doc_ids"][0].values,
            block.lengths,
            target_entropy,
            background_entropy,
            target_entropy - background_entropy,
        ]
        return pa.table(
            columns,
            ["doc_id", "n_tokens", "target_entropy", "background_entropy", "score"],
        )

    return (
        blocks.groupBy("block_id")
        .cogroup(replies_df.groupBy("block_id"))
        .applyInArrow(score_block, SCORES)
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that makes n-gram hashes sensitive to word order."""
    bits = hashes.view(np.uint64)
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return (bits ^ bits >> 31).view(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes of the distinct words, each word's index into them, and the word count of each text."""
    words = TokenizedTexts.of(pc.utf8_lower(texts))
    encoded = words.strings().cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes.view(np.int64), encoded.indices.to_numpy(), words.counts


def _build_token_blocks(texts: DataFrame, min_word_count: int) -> DataFrame:
    """Tokenize texts into blocks, mapping rare words to the unknown token and adding corpus-wide counts for the rest."""
    encoded_df = texts.mapInArrow(_encode_blocks, f"{BLOCKS}, n_hashes bigint")
    blocks = materialize_bucketed(
        encoded_df.withColumn("block_id", monotonically_increasing_id()),
        "word-blocks",
        "block_id",
    )
    exchange = CountExchange(blocks.agg(F.sum("n_hashes")).first()[0] or 0)
    replies_df = exchange.replies(blocks.drop("doc_ids"), _count_words)

    def prune_vocabulary(row: pa.Table, block_replies: pa.Table) -> pa.Table:
        block = TokenBlock.read(row)
        corpus_counts = exchange.totals(block.hashes, block_replies)
        in_vocab = corpus_counts[0] >= max(1, min_word_count)
        in_vocab[:FIRST_WORD] = True
        token_ids = np.where(in_vocab, np.cumsum(in_vocab) - 1, UNKNOWN)
        block = replace(
            block, tokens=token_ids[block.tokens], hashes=block.hashes[in_vocab]
        )
        block_counts = block.token_counts()
        corpus_counts = corpus_counts[:, in_vocab]
        return pa.table(
            {
                **{
                    name: row[name]
                    for name in ("block_id", "doc_ids", "lengths", "in_target")
                },
                "tokens": [pack(block.tokens)],
                "hashes": [block.hashes.tobytes()],
                "unigrams": [pack(corpus_counts)],
                "n_tokens": [block_counts.sum(axis=1).tolist()],
                "n_unknown": [block_counts[:, UNKNOWN].tolist()],
                # Each word's per-block fractions sum to 1, so summing this column gives the vocabulary size.
                "n_known": [
                    float(
                        (
                            block_counts[-1, FIRST_WORD:]
                            / corpus_counts[-1, FIRST_WORD:]
                        ).sum()
                    )
                ],
            }
        )

    counted_df = (
        blocks.groupBy("block_id")
        .cogroup(replies_df.groupBy("block_id"))
        .applyInArrow(prune_vocabulary, COUNTED_BLOCKS)
    )
    return materialize_bucketed(counted_df, "token-blocks", "block_id")


def _compute_corpus_sizes(blocks: DataFrame) -> tuple[list[int], list[int], int]:
    """Return each model's total and unknown token counts, and the number of words in the vocabulary."""

    def sum_by_model(name: str) -> Column:
        return array(
            *(coalesce(F.sum(col(name)[model]), lit(0)) for model in range(len(MODELS)))
        )

    n_tokens, n_unknown, n_known = blocks.agg(
        sum_by_model("n_tokens"), sum_by_model("n_unknown"), F.sum("n_known")
    ).first()
    return n_tokens, n_unknown, round(n_known or 0)


def _encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, BLOCK_BYTES):
        hashes, word_indices, n_words = _hash_words(chunk["text"])
        # Assign small ids to frequent words for better compression.
        frequency_order = np.argsort(-np.bincount(word_indices), kind="stable")
        token_ids = FIRST_WORD + np.argsort(frequency_order)
        tokens = np.insert(token_ids[word_indices], np.cumsum(n_words), BOUNDARY)
        hashes = np.concatenate([MARK_HASHES, hashes[frequency_order]])
        doc_arrays = {
            "doc_ids": chunk["doc_id"],
            "lengths": n_words + 1,
            "in_target": chunk["in_target"],
        }
        doc_columns = {
            name: pa.ListArray.from_arrays([0, len(chunk)], values)
            for name, values in doc_arrays.items()
        }
        token_columns = {
            "tokens": [pack(tokens)],
            "hashes": [hashes.tobytes()],
            "n_hashes": [len(hashes)],
        }
        yield pa.record_batch(doc_columns | token_columns)


def _count_words(row: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    block = TokenBlock.read(row)
    return block.hashes, block.token_counts()


def _count_block_ngrams(
    order: int, row: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    block = TokenBlock.read(row)
    ngram_hashes = block.ngrams(order)
    ngrams, background_counts = np.unique(ngram_hashes, return_counts=True)
    target_ngrams, counts = np.unique(
        ngram_hashes[:, np.repeat(block.in_target, block.lengths)], return_counts=True
    )
    target_counts = np.zeros_like(background_counts)
    target_counts[np.searchsorted(ngrams, target_ngrams)] = counts
    return ngrams, np.array([target_counts, background_counts])


def _compute_cross_entropies(
    block: TokenBlock,
    unigrams: UnigramStats,
    ngram_counts: np.ndarray,
    slots: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return bits per token for each model and document. ``slots`` indexes ``ngram_counts`` by order and token."""
    in_model = np.array([block.in_target, np.ones_like(block.in_target)])
    corpus_sizes = unigrams.n_tokens[:, np.newaxis] - in_model * block.lengths
    scale = np.repeat(
        corpus_sizes[0] / np.maximum(corpus_sizes, 1), block.lengths, axis=1
    )
    n_documents = (unigrams.counts[:, [BOUNDARY]] - in_model) * scale[:, block.firsts]

    counts = scale * (unigrams.counts[:, block.tokens] - block.own_counts(block.tokens))
    probabilities = (counts + 1) / np.repeat(
        corpus_sizes[0] + unigrams.n_types, block.lengths
    )
    for ngram_ids in slots:
        context_counts = np.roll(counts, 1, axis=1)
        context_counts[:, block.firsts] = n_documents
        counts = scale * (ngram_counts[:, ngram_ids] - block.own_counts(ngram_ids))
        probabilities = (counts + prior * probabilities) / (context_counts + prior)
    return (
        -np.add.reduceat(np.log2(probabilities), block.firsts, axis=1) / block.lengths
    )
