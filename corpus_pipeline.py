"""Turn raw documents into training tokens: filter toxicity, deduplicate, decontaminate, tokenize.

Each stage reads the full output of the previous one, and all but the last preserve the input
columns, regardless of their names. Null texts are treated as empty and are neither toxic nor
contaminated. Duplicate rows and blank texts are deduplicated. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from spokewise.llm.decontamination import drop_contaminated
from spokewise.llm.exact_duplicates import drop_exact_duplicates
from spokewise.llm.near_duplicates import drop_near_duplicates
from spokewise.llm.queries import (
    load_vocabulary,
    read_corpus_table,
    tokenize_documents,
    train_lexicon,
)
from spokewise.llm.runtime import materialize
from spokewise.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by a lexicon fitted to the training labels."""
    return drop_toxic(docs, train_lexicon(docs, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark text."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a digest of the decoded text."""
    return tokenize_documents(docs, load_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``<sf_dir>/documents.parquet``, with a Parquet table after each."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
