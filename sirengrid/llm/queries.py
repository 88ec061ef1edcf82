"""Jobs that run each corpus operator with production settings on the tables in a data directory."""

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    sort_array,
    transform,
)

from sirengrid.llm import language, licenses, pii, warc, wrappers
from sirengrid.llm.decontamination import detect_contamination
from sirengrid.llm.line_dedup import deduplicate_units
from sirengrid.llm.minhash import MinHash, find_near_duplicate_groups
from sirengrid.llm.neighbours import quantize, top_inner_products
from sirengrid.llm.pieces import encode_documents
from sirengrid.llm.pii_examples import generate_examples
from sirengrid.llm.pii_patterns import PATTERN_KINDS
from sirengrid.runtime import materialize, new_scratch_path

# Base license names. Every occurrence is counted, even where a longer rule takes precedence.
BASE_LICENSE_PHRASES = (
    "gnu general public license",
    "apache license",
    "cc by",
    "mit license",
)


def get_reference_sql(name: str) -> str:
    """Return the brute-force DuckDB reference query for a job's exactly specified columns."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `<name>.parquet` file or directory under `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses mentioned in each document and locate the four most common names."""
    scanned = licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "detections", lambda match: match["pattern"].isin(*BASE_LICENSE_PHRASES)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.start").cast("bigint").alias("first_word"),
        array_max("base.start").cast("bigint").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "licenses")).alias("labels"),
        "score",
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to its text."""
    return encode_documents(read_corpus_table(spark, data_dir, "documents"), model_path)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing its host's template boilerplate."""
    pages = read_corpus_table(spark, data_dir, "pages")
    articles = wrappers.extract_main_text(pages, wrappers.induce_wrappers(pages))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars, "n_template_blocks")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and passages, keeping first occurrences and reporting removed positions."""
    return deduplicate_units(read_corpus_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th vector by inner product.

    Vectors are quantized in steps of 1/256.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(col("embedding")).alias("vector"))
    return top_inner_products(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and identify the matching item."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% `held_out` split."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    model = language.fit_language_model(docs.filter(~is_held_out))
    prediction_col = language.detect_language(spark, model, col("text"))
    predictions = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction_col.alias("verdict")
    )
    return predictions.select("doc_id", "held_out", "verdict.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document, with counts and a digest of the pattern-validated ones."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = pii.fit_pii_model(generate_examples(spark))
    detections = docs.select(
        "doc_id", pii.detect_pii(spark, model, col("text")).alias("found")
    )

    def format_spans(spans_column: str) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans_column,
            lambda span: concat_ws(":", *(span[field] for field in fields)),
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("base", lambda span: span["kind"] == kind)).cast("bigint")

    return detections.withColumn(
        "base", F.filter("found", lambda span: span["by_pattern"])
    ).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(format_spans("base"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinHash(shingle_words=4))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives to a new directory and read back the record metadata."""
    archive_dir = str(out_dir or new_scratch_path(spark, "archives"))
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = materialize(warc.read_archives(spark, archive_dir, with_payload=False))
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        document_languages,
        near_duplicates,
        repeated_line_removal,
        benchmark_leaks,
        personal_data,
        license_scan,
        page_main_text,
        piece_encoding,
        nearest_embeddings,
        archived_pages,
    )
}
