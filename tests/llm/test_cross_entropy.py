"""Tests for cross-entropy difference scoring."""

import math
import random
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, read_rows, table
from wheelsdown.llm import cross_entropy, ngram_counts, queries
from wheelsdown.llm.cross_entropy import NgramSettings, cross_entropy_difference


def expected_scores(rows, settings):
    """Yield reference scores using leave-one-out counts for the target and background models."""
    tokenized_docs = [(text or "").lower().split() for _, text, _ in rows]
    in_target = [lang == "target" for _, _, lang in rows]
    word_counts = Counter(
        word
        for words, is_target in zip(tokenized_docs, in_target, strict=True)
        if is_target
        for word in words
    )
    vocabulary = {
        word for word, count in word_counts.items() if count >= settings.min_word_count
    }

    def get_ngrams(words):
        tokens = (
            ["</>"] * (settings.order - 1)
            + [word if word in vocabulary else "<?>" for word in words]
            + ["</>"]
        )
        return [
            tuple(tokens[start : start + settings.order])
            for start in range(len(words) + 1)
        ]

    def count_ngrams(words):
        suffixes = [
            ngram[offset:]
            for ngram in get_ngrams(words)
            for offset in range(settings.order)
        ]
        return Counter(suffixes) + Counter((*suffix[:-1], None) for suffix in suffixes)

    def compute_entropy(words, model, held_out, target_size):
        def scaled_count(key):
            return (
                (model[key] - held_out[key])
                * target_size
                / max(model[None,] - held_out[None,], 1)
            )

        def probability(ngram):
            if len(ngram) == 1:
                return (scaled_count(ngram) + 1) / (target_size + len(vocabulary) + 2)
            prior = settings.prior
            return (scaled_count(ngram) + prior * probability(ngram[1:])) / (
                scaled_count((*ngram[:-1], None)) + prior
            )

        return mean(-math.log2(probability(ngram)) for ngram in get_ngrams(words))

    doc_counts = [count_ngrams(words) for words in tokenized_docs]
    target_doc_counts = [
        counts if is_target else Counter()
        for counts, is_target in zip(doc_counts, in_target, strict=True)
    ]
    target = sum(target_doc_counts, Counter())
    background = sum(doc_counts, Counter())
    for row, words, target_held_out, background_held_out in zip(
        rows, tokenized_docs, target_doc_counts, doc_counts, strict=True
    ):
        target_size = target[None,] - target_held_out[None,]
        target_entropy = compute_entropy(words, target, target_held_out, target_size)
        background_entropy = compute_entropy(
            words, background, background_held_out, target_size
        )
        yield row[0], len(
            words
        ) + 1, target_entropy, background_entropy, target_entropy - background_entropy


@pytest.mark.parametrize(
    "settings", [NgramSettings(), NgramSettings(order=3, prior=2.0, min_word_count=22)]
)
def test_scores_match_brute_force_across_blocks_and_shards(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 500)
    monkeypatch.setattr(ngram_counts, "ENTRIES_PER_SHARD", 2_000)
    rng = random.Random(3)
    words = [*"aAaabbcdéÉ", *(f"w{i}" for i in range(30))]
    texts = [
        " ".join(rng.choices(words[: rng.choice([8, 40])], k=rng.randrange(80)))
        for _ in range(60)
    ]
    rows = [(*row, rng.choice(["target", "other", None])) for row in enumerate(texts)]
    rows += [(*row, "target" if row[0] in (-1, -5) else None) for row in EDGE_CASE_ROWS]
    docs = table(spark, "documents", rows, clashing=["score", "in_target", "tokens"])
    result = cross_entropy_difference(docs, col("lang") == "target", settings)
    assert_rows_equal(result, expected_scores(rows, settings))


def test_large_target_keeps_rare_words_in_vocabulary(spark):
    rows = [(doc_id, "a b c " * 100_000, "target") for doc_id in range(7)]
    rows += [
        (10, "a rare", "target"),
        (11, "a rare", "target"),
        (12, "a rare", None),
        (13, "a junk", None),
    ]
    result = cross_entropy_difference(
        table(spark, "documents", rows), col("lang") == "target"
    )
    entropies = dict(result.select("doc_id", "target_entropy").collect())
    assert entropies[12] < entropies[13]


def test_high_quality_documents_score_lower(spark, larger_dir):
    scores = dict(
        queries.target_likeness(spark, larger_dir).select("doc_id", "score").collect()
    )
    pairs = [
        (row["quality"], -scores[row["doc_id"]])
        for row in read_rows(larger_dir, "labels")
    ]
    assert len(scores) == len(read_rows(larger_dir, "documents"))
    assert brute_force.pairwise_auc(*np.array(pairs).T) > 0.8


@pytest.mark.parametrize(
    "rows", [[], [(1, "a b a"), (2, None)]], ids=["no rows", "no target"]
)
def test_score_is_zero_without_target_documents(spark, rows):
    result = cross_entropy_difference(table(spark, "documents", rows), lit(None))
    assert_rows_equal(
        result.select("doc_id", "score"), [(doc_id, 0.0) for doc_id, _ in rows]
    )


@pytest.mark.parametrize("n_shards", [1, 500])
def test_hash_encoding_is_lossless_and_under_seven_bytes_per_hash(n_shards):
    random_hashes = np.random.default_rng(1).integers(-(2**63), 2**63, 300_000)
    hashes = np.concatenate(
        [random_hashes, [2**63 - 1, 0, -(2**63), -1, random_hashes[0] ^ 1]]
    )
    counts = np.ones((2, len(hashes)), int)
    exchange = ngram_counts.CountExchange(n_shards * 1_000_000)
    full_batch = exchange._requests(0, hashes, counts)
    partial_batch = exchange._requests(1, hashes[-5:], counts[:, -5:])
    assert full_batch["ngrams"].nbytes < 7 * len(hashes)
    responses = ngram_counts._answer_count_requests(
        pa.Table.from_batches([full_batch, partial_batch])
    )
    assert (
        exchange.totals(hashes, responses.slice(0, len(full_batch))).tolist()
        == [[1] * len(random_hashes) + [2] * 5] * 2
    )


def test_shuffles_counts_but_not_blocks(spark, capsys):
    docs = table(spark, "documents", [(1, "a b a"), (2, "b a")])
    tables_before = spark.catalog.listTables()
    cross_entropy_difference(docs, lit(True)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(block_id") == 1
    assert spark.catalog.listTables() == tables_before
