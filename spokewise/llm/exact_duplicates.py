"""Exact deduplication using Golomb-coded fingerprints.

1. Each block of documents (a sender) sorts its short fingerprints and range-partitions them,
   sending one Golomb-coded message to each range's owner. This costs a few bytes per document.
2. The owner replies to each message with a bitmap of the fingerprints it received more than once.
3. Only the flagged documents, the candidates, are shuffled and compared byte for byte.

The scheme is from Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental
big data problems" (2013).
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm import golomb
from spokewise.llm.documents import (
    DOC_KEY_TYPE,
    filter_by_decisions,
    doc_id_from_key,
    keyed,
    prefilter_docs,
)
from spokewise.llm.groups import salt, totals_per_salt
from spokewise.llm.runtime import (
    blocks_of,
    flatten_bytes,
    map_batches,
    run_starts,
    materialize,
)

ROWS_PER_SENDER = 500_000
ROWS_PER_OWNER = 2_000_000
# Size of the fingerprint space per document. The false positive rate is about its reciprocal.
VALUES_PER_DOCUMENT = 1024

# Matches runs of ASCII whitespace, except a single space, which needs no replacement.
_WHITE_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_OUTBOX = f"doc {DOC_KEY_TYPE}, digest binary, sender long, owner long, place int, message binary"


def find_exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Group texts that are identical after collapsing each run of ASCII whitespace to one space.

    For each input row, returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``,
    ``kept``, ``text_sha256`` of the normalized text, and the key ``doc``. Null texts are treated as
    empty, and null ids sort last. Repeated rows all count towards the size and get the same
    decision. Other columns are ignored, and empty input produces empty output.
    """
    n_docs = docs.count()
    docs = keyed(docs, doc_id, text).withColumn(
        "text", F.regexp_replace("text", _WHITE_SPACE, " ")
    )
    flagged = materialize(
        _flag_candidate_duplicates(docs.select("doc", _digest("text")), n_docs)
    )
    candidates = flagged.where("suspect").select("doc", "digest", salt("doc"))

    candidate_texts = prefilter_docs(docs, candidates).select("*", salt("doc"))
    groups = totals_per_salt(
        candidate_texts, "text", keeper=F.min("doc"), group_size=F.count("*")
    )
    groups = groups.select(_digest("text"), "salt", "keeper", "group_size")
    verified = candidates.join(groups, ["digest", "salt"]).drop("salt")
    unique_docs = flagged.where(~F.col("suspect")).select(
        "doc", "digest", F.col("doc").alias("keeper"), F.lit(1).alias("group_size")
    )
    return verified.unionByName(unique_docs).select(
        doc_id_from_key("doc").alias("doc_id"),
        doc_id_from_key("keeper").alias("keep_id"),
        "group_size",
        (F.col("doc") == F.col("keeper")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "doc",
    )


def drop_exact_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep exactly one row per duplicate group, the one with the smallest id, with all columns."""
    duplicates = find_exact_duplicates(docs, doc_id, text).where(
        F.col("group_size") > 1
    )
    return filter_by_decisions(docs, duplicates, doc_id, text, drop_repeats=True)


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("digest")


def _flag_candidate_duplicates(digests: DataFrame, n_docs: int) -> DataFrame:
    """Add a ``suspect`` flag that is true for every duplicate digest. May have false positives."""
    min_tasks = 4 * digests.sparkSession.sparkContext.defaultParallelism
    n_owners = max(min_tasks, n_docs // ROWS_PER_OWNER)
    owned_range = (n_docs // n_owners + 1) * VALUES_PER_DOCUMENT
    senders = digests.coalesce(max(min_tasks, n_docs // ROWS_PER_SENDER))
    # Materialize, because each bitmap is only valid for the exact message it was built from.
    outbox = materialize(
        map_batches(
            senders,
            partial(_encode_fingerprint_messages, n_owners, owned_range),
            _OUTBOX,
        )
    )
    messages = outbox.where(F.col("message").isNotNull()).select(
        "sender", "owner", "message"
    )
    bitmaps = messages.groupBy("owner").applyInArrow(
        _build_duplicate_bitmaps, "sender long, owner long, bitmap array<long>"
    )
    is_candidate = F.expr("getbit(bitmap[place div 64], place % 64) = 1").alias(
        "suspect"
    )
    return outbox.join(materialize(bitmaps), ["sender", "owner"]).select(
        "doc", "digest", is_candidate
    )


def _encode_fingerprint_messages(
    n_owners: int, owned_range: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Encode each block's fingerprints into one message per owner.

    Each document gets its position in a message. The encoded message is stored on its first row.
    """
    for block_index, block in enumerate(blocks_of(batches, ROWS_PER_SENDER)):
        sender_id = TaskContext.get().partitionId() << 32 | block_index
        digest_prefixes = flatten_bytes(block["digest"])[0].view(">u8")[::4]
        fingerprints = (digest_prefixes % np.uint64(n_owners * owned_range)).astype(
            np.int64
        )
        sort_order = np.argsort(fingerprints)
        block = block.take(sort_order)
        fingerprints = fingerprints[sort_order]
        owner_ids, offsets = np.divmod(fingerprints, owned_range)

        # Two copies prove a duplicate, so send at most two per sender to limit skew from hot keys.
        send_mask = np.ones(len(block), bool)
        send_mask[2:] = fingerprints[2:] != fingerprints[:-2]
        positions = np.zeros(len(block), np.int32)
        messages = [None] * len(block)
        starts = run_starts(owner_ids)
        for start, end in zip(starts, [*starts[1:], len(block)], strict=True):
            positions[start:end] = np.cumsum(send_mask[start:end]) - 1
            messages[start] = golomb.encode(offsets[start:end][send_mask[start:end]])
        yield [
            *block.columns,
            np.full(len(block), sender_id),
            owner_ids,
            positions,
            messages,
        ]


def _build_duplicate_bitmaps(inbox: pa.Table) -> pa.Table:
    """Build one bitmap per message, with a bit set for each fingerprint received more than once."""
    decoded = [golomb.decode(message) for message in inbox["message"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(decoded), return_inverse=True, return_counts=True
    )
    ends = np.cumsum([len(values) for values in decoded])
    bitmaps = [
        np.packbits(np.pad(bits, (0, -len(bits) % 64)), bitorder="little").view("<i8")
        for bits in np.split(counts[inverse] > 1, ends[:-1])
    ]
    return inbox.select(["sender", "owner"]).append_column("bitmap", pa.array(bitmaps))
