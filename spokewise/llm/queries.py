"""Corpus operators wrapped as full-table queries that take ``(spark, data_dir)``.

Each query returns one compact row per input row, with digests in place of long outputs, so that
results can be compared across runs or corpus versions.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.llm import bpe
from spokewise.llm.decontamination import find_contamination
from spokewise.llm.documents import text_or_empty
from spokewise.llm.exact_duplicates import find_exact_duplicates
from spokewise.llm.html_text import extract_main_text
from spokewise.llm.lexicon import TOXICITY_THRESHOLD, Lexicon
from spokewise.llm.near_duplicates import find_near_duplicates
from spokewise.llm.repeated_passages import remove_repeated_passages
from spokewise.llm.secret_scan import BASE_RULES, SECRET_RULES, find_secrets
from spokewise.llm.sharding import assign_shards, rendezvous_shard
from spokewise.llm.toxicity import fit_lexicon, toxicity_score
from spokewise.llm.warc import read_archives, write_archives
from spokewise.session import (
    ARROW_BATCH_SETTINGS,
    apply_default_settings,
    create_scratch_dir,
)

VOCABULARY_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 24
ID_BYTES = 8


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session for long texts and read ``<data_dir>/<name>.parquet``."""
    apply_default_settings(spark, ARROW_BATCH_SETTINGS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def train_lexicon(docs: DataFrame, data_dir: str) -> Lexicon:
    """Fit a lexicon on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return fit_lexicon(docs, labels.where(~_is_held_out()))


def _array_digest(values: Column | str) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def tokenize_documents(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return each row's ``token_ids``, token count, and digests of the IDs and decoded text."""
    tokenized = docs.select("doc_id", bpe.round_trip("text", vocabulary).alias("coded"))
    token_ids = F.col("coded.token_ids")
    return tokenized.select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        _array_digest(token_ids.cast("array<string>")).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
        token_ids,
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return tokenize_documents(docs, load_vocabulary()).drop("token_ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot for 24 equal-weight shards, and its shard for 25."""
    content = text_or_empty("text").cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(content).cast("long") + ID_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
    )
    return assign_shards(records, [1] * NUM_SHARDS).select(
        *records.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rendezvous_shard("doc_id", [1] * (NUM_SHARDS + 1)).alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether it was held out from lexicon training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    score = toxicity_score("text", train_lexicon(docs, data_dir))
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _array_digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing passages that occur more than once in the corpus."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    clusters = find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "class_id", "kept")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to WARC and read it back. The query fails on any invalid record."""
    archive_dir = f"{create_scratch_dir(spark, 'warc')}/archives"
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    failure = F.raise_error(F.concat_ws(": ", "archive", "offset", "error"))
    header_digest = F.substring_index("payload_digest", ":", -1)
    return read_archives(spark, archive_dir).select(
        F.when(F.col("error").isNull(), F.col("page_id"))
        .otherwise(failure)
        .alias("page_id"),
        "payload_bytes",
        F.coalesce(F.sha2("payload", 256), header_digest).alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy retained by exact deduplication."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "doc"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for credentials, using ``source`` as owner and ``doc_id`` as repository."""
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def to_sortable_span(finding: Column) -> Column:
        rule_order = F.array_position(
            F.lit([rule.name for rule in SECRET_RULES]), finding.kind
        )
        span = F.concat_ws(":", finding.kind, finding.match_start, finding.end)
        return F.struct(finding.match_start, rule_order, span.alias("span"))

    def get_spans(findings: Column | str) -> Column:
        return F.sort_array(F.transform(findings, to_sortable_span))["span"]

    base_kinds = [rule.name for rule in BASE_RULES]
    return find_secrets(docs, owner="source", repository="doc_id").select(
        "doc_id",
        *[
            F.size(filter_findings("kind", k)).cast("long").alias(f"n_{k}")
            for k in base_kinds
        ],
        _array_digest(get_spans(filter_findings("kind", *base_kinds))).alias(
            "base_sha256"
        ),
        F.array_join(get_spans("findings"), ",").alias("spans"),
        F.array_join(get_spans(filter_findings("verdict", "live")), ",").alias(
            "live_spans"
        ),
        F.array_join(get_spans(filter_findings("verdict", "example")), ",").alias(
            "example_spans"
        ),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    texts = pages.select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
