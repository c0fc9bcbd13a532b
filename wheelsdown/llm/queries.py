"""Queries that run the operators with production settings, given a SparkSession and a directory of tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    when,
)

from wheelsdown.llm.corpus import ID_COLUMNS, read_corpus_table
from wheelsdown.llm.cross_entropy import cross_entropy_difference
from wheelsdown.llm.decontamination import find_benchmark_items
from wheelsdown.llm.html import extract_main_text
from wheelsdown.llm.language_id import fit_dictionaries, identify_language
from wheelsdown.llm.licenses import scan_licenses
from wheelsdown.llm.mixing import WILDCARD, MixtureConfig, mix_sources
from wheelsdown.llm.pii import replace_personal_data
from wheelsdown.llm.quality import assess_quality
from wheelsdown.llm.simhash import SimHashConfig, find_near_duplicate_groups
from wheelsdown.llm.warc import read_warc, resolve_revisits, write_warc
from wheelsdown.operators.lookups import prepare_lookup
from wheelsdown.sources.workspace import new_temp_path

SIMHASH_CONFIG = SimHashConfig(shingle_words=3, seed=42, max_distance=2)

SURROGATE_KEY_CONF = "spark.wheelsdown.surrogateSecret"
# This default key is public. Configure a secret key before sharing pseudonymized data.
DEFAULT_SURROGATE_KEY = "wheelsdown"

# Maps each domain to its sources. Unlisted sources default to the web domain.
DOMAINS = {
    "reference": ["src1", "src2"],
    "news": ["src3", "src4", "src5", "src6"],
    "forums": ["src7", "src8", "src9", "src10"],
}
TRAINING_RECIPE = MixtureConfig(
    weights={
        ("web",): 0.50,
        ("reference",): 0.20,
        ("news",): 0.20,
        ("forums",): 0.10,
        (WILDCARD, "en"): 3.0,
        ("web", WILDCARD, "src0"): 3.0,
    },
    corpus_share=0.8,
    max_epochs=2.0,
)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality rules."""
    return assess_quality(read_corpus_table(spark, data_dir, "documents"))


def documents_with_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates."""
    return replace_personal_data(
        read_corpus_table(spark, data_dir, "documents"), get_surrogate_key(spark)
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_benchmark_items(
        read_corpus_table(spark, data_dir, "documents"), benchmark
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents and epochs selected for the training mixture."""
    return mix_for_training(read_corpus_table(spark, data_dir, "documents"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, using the documents labeled good as the target corpus."""
    good_labels = read_corpus_table(spark, data_dir, "labels").filter(
        col("quality") == 1
    )
    target_ids = prepare_lookup(
        good_labels.select("doc_id", lit(True).alias("is_good")).distinct()
    )
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return cross_entropy_difference(
        docs.join(target_ids, "doc_id", "left"), col("is_good")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using dictionaries fitted with a quarter of the documents held out.

    ``score`` is the margin over the second-best language. ``accepted_lang`` is ``und`` if that margin is too small.
    """
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    predictions = identify_language(
        docs,
        fit_dictionaries(docs.filter(~col("held_out"))),
        keep=["doc_id", "held_out"],
    )
    return predictions.withColumnsRenamed(
        {"closest_lang": "lang_pred", "margin": "score"}
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return the size and digest of each payload read back."""
    archive_dir = new_temp_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = read_warc(spark, archive_dir).withColumns(payload_columns)
    records = records.select(
        "page_id", *payload_columns, "record_type", "record_id", "refers_to_id"
    )
    is_revisit = col("record_type") == "revisit"
    return resolve_revisits(records, ["page_id", *payload_columns]).select(
        "page_id",
        *(
            when(is_revisit, col("original")[name]).otherwise(col(name)).alias(name)
            for name in payload_columns
        ),
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash as a hex string and the smallest ID in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SIMHASH_CONFIG
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key. The config name contains "secret", so Spark redacts it from its logs."""
    return spark.conf.get(SURROGATE_KEY_CONF, DEFAULT_SURROGATE_KEY)


def mix_for_training(docs: DataFrame, keep: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Map each document's source to a domain and mix the documents according to ``TRAINING_RECIPE``."""
    domain_cases = [
        when(col("source").isin(sources), domain) for domain, sources in DOMAINS.items()
    ]
    return mix_sources(
        docs.withColumn("domain", coalesce(*domain_cases, lit("web"))),
        TRAINING_RECIPE,
        keep=keep,
    )
