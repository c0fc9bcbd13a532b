"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, pseudonymize and mix.

Each stage takes the session, the previous stage's output and the input data directory. All but the last stage return
the ``documents`` schema. Extra input columns are dropped, and an empty input produces an empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from wheelsdown.llm.corpus import DOCUMENT_COLUMNS, read_corpus_table
from wheelsdown.llm.decontamination import drop_contaminated
from wheelsdown.llm.pii import replace_personal_data
from wheelsdown.llm.quality import assess_quality
from wheelsdown.llm.queries import SIMHASH_CONFIG, mix_for_training, get_surrogate_key
from wheelsdown.llm.simhash import drop_near_duplicates
from wheelsdown.runtime import build_session
from wheelsdown.sources.tables import write_table
from wheelsdown.sources.workspace import job_scratch, new_temp_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive, null and blank documents. Duplicate rows are all kept or all dropped."""
    return (
        assess_quality(docs, keep=DOCUMENT_COLUMNS)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), SIMHASH_CONFIG)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and blank texts are kept."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts. No rows are dropped."""
    pseudonymized_df = replace_personal_data(
        docs, get_surrogate_key(spark), keep=DOCUMENT_COLUMNS
    )
    n_chars = when(col("n_replaced") > 0, length("text")).otherwise(col("n_chars"))
    return pseudonymized_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the training mixture, one row per sampled document and epoch. Texts with no words are never sampled."""
    return mix_for_training(docs, keep=DOCUMENT_COLUMNS)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", pseudonymize),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in shared storage for the next stage to read.

    A stage's intermediate tables, including the table of detected PII, are deleted once its output is written.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_temp_path(spark, name)
        with job_scratch(spark):
            docs = write_table(
                stage(spark, docs, sf_dir), output_path, mode="errorifexists"
            )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and clean up all intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mixture."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mixture")
    args = parser.parse_args(argv)
    spark = build_session()
    with job_scratch(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
