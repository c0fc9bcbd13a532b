"""Tests for each stage of the corpus pipeline. The email address is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, random_text, write_tables
from tests.tables import session_settings
from wheelsdown.llm.corpus import CORPUS_SCHEMAS, read_corpus_table
from wheelsdown.operators.lookups import BROADCAST_LIMIT_CONF
from wheelsdown.sources.workspace import materialize

ITEM = random_text(30, "item")
TEXTS = {
    1: random_text(200, 1),
    2: "buy it now " * 40,
    3: random_text(200, 1).replace(" ", "\n", 5),
    4: f"{random_text(80, 4)} {ITEM}",
    5: f"{random_text(80, 5)} ask Mary Quill at mary@example.com",
}
CONFLICTING_COLUMNS = [
    "kept",
    "fingerprint",
    "matches",
    "n_replaced",
    "domain",
    "epoch",
    "row_key",
    "carried",
]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    rows = [(doc_id, text, "en", "src0", len(text)) for doc_id, text in TEXTS.items()]
    data_dir = write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=rows + EDGE_CASE_ROWS,
        benchmark=[(1, ITEM)],
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        conflicting_df = docs.withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, lit("in the way"))
        )
        docs = results[name] = materialize(stage(spark, conflicting_df, data_dir), name)
    return results


def test_each_stage_drops_only_expected_rows(results):
    ids = {
        name: Counter(row.doc_id for row in docs.collect())
        for name, docs in results.items()
    }
    assert ids["quality_rules"] == Counter([1, 3, 4, 5, None, -4, -5, -5, -6, -6])
    assert ids["near_duplicates"] == ids["quality_rules"] - Counter([3, -5])
    assert (
        ids["decontamination"]
        == ids["personal_data"]
        == ids["near_duplicates"] - Counter([4])
    )


def test_intermediate_stages_return_documents_schema(results):
    assert all(
        docs.dtypes == list(CORPUS_SCHEMAS["documents"].items())
        for docs in list(results.values())[:-1]
    )


def test_pii_is_replaced_and_n_chars_is_updated(results):
    rows = {row.doc_id: row for row in results["personal_data"].collect()}
    assert rows[1].text == TEXTS[1]
    assert not {"Mary", "Quill", "mary@example.com"} & set(rows[5].text.split())
    assert rows[5].n_chars == len(rows[5].text)


def test_mixture_fills_token_budget_from_cleaned_texts(results):
    texts = [row.text for row in results["personal_data"].collect()]
    mixture = results["mixing"].collect()
    assert {row.text for row in mixture} <= set(texts)
    assert sum(row.tokens_taken for row in mixture) == int(
        0.8 * sum(len(text.split()) for text in texts)
    )


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        (
            "near_duplicates",
            [(-1, None), (-2, ""), (None, None), (-5, random_text(60, "repeated"))],
        ),
        ("decontamination", []),
        ("personal_data", []),
    ],
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(
    spark, tmp_path, name, dropped
):
    data_dir = write_tables(tmp_path, documents=EDGE_CASE_ROWS, benchmark=[(1, ITEM)])
    result = dict(corpus_pipeline.STAGES)[name](
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    assert_rows_equal(
        result,
        [
            (*row, None, None, None)
            for row in (Counter(EDGE_CASE_ROWS) - Counter(dropped)).elements()
        ],
    )


@pytest.mark.parametrize("stage_no", [1, 2, 3])
def test_stage_output_is_unchanged_when_broadcast_limit_is_exceeded(
    spark, results, tmp_path, stage_no
):
    (previous_name, _), (name, stage) = corpus_pipeline.STAGES[
        stage_no - 1 : stage_no + 1
    ]
    with session_settings(spark, {BROADCAST_LIMIT_CONF: "0"}):
        result = stage(
            spark, results[previous_name], write_tables(tmp_path, benchmark=[(1, ITEM)])
        )
        assert_rows_equal(result, results[name].collect())


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    corpus_pipeline.main([write_tables(tmp_path), f"{tmp_path}/mixture"])
    assert spark.read.parquet(f"{tmp_path}/mixture").isEmpty()
