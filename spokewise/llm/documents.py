"""Document keys and helpers for applying keep/drop decisions to the source DataFrame."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.runtime import materialize
from spokewise.operators.bloom import BloomFilter

DOC_KEY_TYPE = "struct<id: bigint, version: bigint>"
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def doc_key(doc_id: str, text: str) -> Column:
    """Build a non-null key that sorts by id and distinguishes texts that share an id."""
    non_null_id = F.coalesce(F.col(doc_id).cast("long"), F.lit(_NULL_ID_SENTINEL))
    return F.struct(
        non_null_id.alias("id"), F.xxhash64(text_or_empty(text)).alias("version")
    )


def doc_id_from_key(key: str) -> Column:
    return F.nullif(F.col(key).id, F.lit(_NULL_ID_SENTINEL))


def keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Select the document key as ``doc`` and the text as ``text``, with null texts as empty."""
    return docs.select(
        doc_key(doc_id, text).alias("doc"), text_or_empty(text).alias("text")
    )


def prefilter_docs(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter keyed documents to the ``doc`` keys in the materialized ``keys_df``.

    Uses a Bloom filter to avoid shuffling text, so the result may include false positives.
    """
    return docs.where(BloomFilter(keys_df.select("doc")).might_contain("doc"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def filter_by_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    doc_id: str,
    text: str,
    drop_repeats: bool = False,
) -> DataFrame:
    """Drop documents rejected by ``decisions`` (``doc``, ``kept``); keep those with no decision.

    With ``drop_repeats``, rows that have a decision are also deduplicated by id and text. Only
    documents with a decision and Bloom filter false positives are shuffled.
    """
    decisions = materialize(decisions.select("doc", "kept").distinct())
    key = doc_key(doc_id, text)
    temp_col = unique_column_name(docs, "verdict")
    might_have_decision = BloomFilter(decisions.select("doc")).might_contain(key)
    candidates = docs.where(might_have_decision)
    if drop_repeats:
        dedup_window = Window.partitionBy(key).orderBy(
            F.xxhash64(F.to_json(F.struct("*")))
        )
        ranked = candidates.withColumn(temp_col, F.row_number().over(dedup_window))
        candidates = ranked.where(F.col(temp_col) == 1).drop(temp_col)
    rejected_keys = decisions.where(~F.col("kept")).select(F.col("doc").alias(temp_col))
    return docs.where(~might_have_decision).union(
        candidates.join(rejected_keys, key == F.col(temp_col), "left_anti")
    )
