"""Tests for hierarchical token budget allocation and mixture sampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import (
    array_remove,
    explode,
    lit,
    sequence,
    size,
    split,
    xxhash64,
)

from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, random_text, read_rows, table
from tests.tables import session_settings
from wheelsdown.llm import queries
from wheelsdown.llm.mixing import (
    WILDCARD,
    MixtureConfig,
    allocate_leaf_budgets,
    mix_sources,
)
from wheelsdown.operators.lookups import BROADCAST_LIMIT_CONF
from wheelsdown.sources.tables import create_literal_table

LEAF_TOKEN_COUNTS = {
    ("a", "x"): 10,
    ("a", "y"): 100,
    ("a", None): 100,
    ("b", "x"): 1000,
    ("b", "y"): 1000,
    ("c", "x"): 1000,
}
WEIGHTS = {("a",): 2, ("b",): 1, ("c",): 0, (WILDCARD, "y"): 2, ("b", "y"): 3}


@pytest.mark.parametrize(
    ("total", "budgets"),
    [
        (60, [10, 20, 10, 5, 15]),
        (240, [10, 100, 50, 20, 60]),
        (611, [10, 100, 100, 100, 301]),
        (9000, LEAF_TOKEN_COUNTS.values()),
    ],
    ids=["no shortage", "siblings step in", "ancestors step in", "the tree runs dry"],
)
def test_reallocates_unfilled_budget_to_siblings_before_ancestors(
    spark, total, budgets
):
    leaves = create_literal_table(
        spark, LEAF_TOKEN_COUNTS.items(), "path array<string>, leaf_tokens bigint"
    )
    config = MixtureConfig(
        WEIGHTS, levels=["lang", "source"], total_tokens=total, max_epochs=1
    )
    actual = {
        tuple(row.path): row.budget
        for row in allocate_leaf_budgets(leaves, config).collect()
    }
    assert actual == dict(zip(list(LEAF_TOKEN_COUNTS)[:5], budgets, strict=False))


def test_fills_leaf_budgets_in_seeded_epoch_order(spark):
    rows = [
        (i, random_text(1 + i % 40, i), "hot" if i % 10 else "rare") for i in range(300)
    ] + [(7, "same row", "rare")] * 20
    docs = table(
        spark,
        "documents",
        [*rows, *EDGE_CASE_ROWS],
        clashing=["path", "epoch", "n_tokens", "carried"],
    )
    config = MixtureConfig(levels=["lang"], total_tokens=3 * 1501, seed=5)

    n_tokens = size(array_remove(split("text", r"\s+"), ""))
    sort_key = xxhash64(lit(5), "epoch", xxhash64("doc_id", "text"))
    epochs_df = docs.withColumn("epoch", explode(sequence(lit(0), lit(3))))
    ordered_df = (
        epochs_df.filter(n_tokens > 0)
        .orderBy("epoch", sort_key)
        .select("doc_id", "lang", "epoch", sort_key, n_tokens)
    )
    expected, tokens_seen = [], Counter()
    for doc_id, lang, epoch, sort_value, doc_tokens in ordered_df.collect():
        if tokens_seen[lang] < 1501:
            expected.append(
                (
                    doc_id,
                    "in the way",
                    lang,
                    epoch,
                    sort_value,
                    doc_tokens,
                    min(doc_tokens, 1501 - tokens_seen[lang]),
                )
            )
        tokens_seen[lang] += doc_tokens
    assert {epoch for _, _, _, epoch, *_ in expected} == {0, 1, 2, 3}

    for n_partitions, broadcast_limit in (("3", "0"), ("40", "1000000")):
        with session_settings(
            spark,
            {
                "spark.sql.shuffle.partitions": n_partitions,
                BROADCAST_LIMIT_CONF: broadcast_limit,
            },
        ):
            assert_rows_equal(
                mix_sources(docs, config, keep=["doc_id", "path", "epoch"]), expected
            )


def test_training_mixture_matches_domain_weights(spark, larger_dir):
    total = int(
        0.8
        * sum(len(row["text"].split()) for row in read_rows(larger_dir, "documents"))
    )
    tokens_by_domain = dict(
        queries.training_mixture(spark, larger_dir)
        .groupBy("domain")
        .sum("tokens_taken")
        .collect()
    )
    assert sum(tokens_by_domain.values()) == total
    weights = {"web": 0.5, "reference": 0.2, "news": 0.2, "forums": 0.1}
    assert tokens_by_domain == pytest.approx(
        {domain: weight * total for domain, weight in weights.items()}, abs=1
    )


def test_empty_input(spark):
    assert mix_sources(
        table(spark, "documents", []), MixtureConfig(levels=["source"])
    ).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="invalid recipe"):
        MixtureConfig({("web",): -1})
