"""Five-stage pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the output of the previous stage, and the data directory. All
stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from sirengrid.llm.decontamination import drop_contaminated
from sirengrid.llm.language import drop_unidentified, fit_language_model
from sirengrid.llm.minhash import drop_near_duplicates
from sirengrid.llm.pieces import encode_documents
from sirengrid.llm.pii import fit_pii_model, redact_pii
from sirengrid.llm.pii_examples import generate_examples
from sirengrid.llm.queries import read_corpus_table
from sirengrid.sources.tables import spool


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is ambiguous among `lang` labels."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and keep the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an item from the `benchmark` table; a no-op if it is empty."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute `n_chars`. No rows are dropped."""
    model = fit_pii_model(generate_examples(spark))
    redacted_df = docs.withColumn("text", redact_pii(spark, model, col("text")))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as token ids (none for null text) and verify the decode round trip."""
    return encode_documents(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spool(stage(spark, docs, sf_dir), name)
    return docs
