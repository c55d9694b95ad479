"""Exact substring deduplication across a corpus, using suffix sorting over a prefix-free parse.

1. Parse each text into phrases. The parse stores only fingerprints, not text.
2. Deduplicate equal phrases with equal continuations into dictionary entries. Every suffix of a
   duplicated entry is already known to repeat, so extra copies add no sorting cost.
3. Bucket entries by *core*, the bytes starting at a window's first trigger. Equal windows share a
   core, so buckets can be sorted independently. Only buckets with multiple entries are processed:
   their text is fetched, and the dictionary and parse suffix arrays are combined.
4. For buckets too large for one task, count individual windows across all tasks instead.

Entries are treated as equal when both 64-bit fingerprints match; the rest are compared bytewise.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from spokewise.llm.documents import DOC_KEY_TYPE, doc_id_from_key, keyed, prefilter_docs
from spokewise.llm.groups import with_salted_totals
from spokewise.llm.prefix_free import PrefixFreeParser
from spokewise.llm.runtime import map_batches, run_starts, materialize, rebatch_by_group
from spokewise.llm.spans import total_span_length, merge_spans, spans_or_empty
from spokewise.operators.bloom import BloomFilter

MIN_BYTES = 200
MAX_BUCKET_ENTRIES = 8192
ENTRIES_SORTED_TOGETHER = 1024

_PARSE = (
    f"doc {DOC_KEY_TYPE}, start int, length int, lead int, core long, fingerprint long"
)


def remove_repeated_passages(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_bytes: int = MIN_BYTES,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a text. Matches never cross
    document boundaries. Each output row has ``doc_id``, ``n_bytes``, the maximal removed ``spans``,
    ``n_removed`` and the remaining bytes in ``kept``, which may be split mid-character.

    Null and empty texts have zero bytes. IDs do not affect matching, and duplicate rows count as
    repeats. Other columns are ignored, and empty input produces empty output.
    """
    parser = PrefixFreeParser(min_bytes)
    docs = keyed(docs, doc_id, text).withColumn("text", F.col("text").cast("binary"))
    phrases = _phrases_with_shared_cores(
        materialize(map_batches(docs, partial(_parse_phrases, parser), _PARSE))
    )
    entries = _with_contexts(_select_entries_to_sort(phrases), docs)

    buckets = (
        entries.where(~F.col("crowded"))
        .repartition("core")
        .sortWithinPartitions("core")
    )
    ranges = (
        phrases.where("copies > 1")
        .select("doc", "start", (F.col("start") + F.col("length")).alias("end"))
        .union(
            map_batches(
                buckets,
                partial(_find_repeats_by_sorting, parser),
                f"doc {DOC_KEY_TYPE}, start int, end int",
            )
        )
        .union(_find_repeats_by_counting(entries.where("crowded"), min_bytes))
    )
    spans = spans_or_empty("spans")
    return docs.join(
        materialize(merge_spans(ranges.distinct(), "doc")), "doc", "left"
    ).select(
        doc_id_from_key("doc").alias("doc_id"),
        F.length("text").cast("long").alias("n_bytes"),
        spans.alias("spans"),
        total_span_length(spans).alias("n_removed"),
        _remove_spans(F.col("text"), spans).alias("kept"),
    )


def _parse_phrases(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    def hash_slices(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        slices = [
            text[start:end]
            for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        return np.fromiter(map(xxh3_64_intdigest, slices), np.uint64, len(slices)).view(
            np.int64
        )

    def parse_text(text: bytes) -> np.ndarray:
        starts, window_counts, triggers = parser.parse(text)
        lengths = window_counts + parser.window - 1
        core_hashes = hash_slices(text, triggers, triggers + parser.core_bytes)
        context_hashes = hash_slices(text, starts, starts + lengths)
        return np.stack(
            [starts, lengths, triggers - starts, core_hashes, context_hashes]
        )

    for batch in filter(len, batches):
        parsed = [parse_text(text.as_py()) for text in batch["text"]]
        doc_indices = np.repeat(
            np.arange(len(batch)), [phrases.shape[1] for phrases in parsed]
        )
        yield [batch["doc"].take(doc_indices), *np.concatenate(parsed, axis=1)]


def _phrases_with_shared_cores(phrases: DataFrame) -> DataFrame:
    """Return phrases that may contain a repeat, with their entry's frequency in ``copies``."""
    shared_cores = BloomFilter(
        materialize(phrases.groupBy("core").count().where("count > 1").select("core"))
    )
    candidates = phrases.where(shared_cores.might_contain("core"))
    position = F.struct("doc", "start")
    with_counts = with_salted_totals(
        candidates.withColumn("entry", F.struct("core", "fingerprint")),
        "entry",
        spread_by=position,
        copies=F.count("*"),
        first=F.min(position),
    )
    is_first = (position == F.col("first")).alias("is_first")
    return materialize(
        with_counts.select(
            "doc", "start", "length", "lead", "entry.core", "copies", is_first
        )
    )


def _select_entries_to_sort(phrases: DataFrame) -> DataFrame:
    """Select dictionary entries from multi-entry buckets where some entry occurs only once."""
    entries = with_salted_totals(
        phrases.where("is_first").drop("is_first").distinct(),
        "core",
        spread_by=F.struct("doc", "start"),
        size=F.count("*"),
        fewest_copies=F.min("copies"),
    )
    candidates = entries.where("size > 1 AND fewest_copies = 1")
    is_oversized = (F.col("size") > MAX_BUCKET_ENTRIES).alias("crowded")
    return materialize(
        candidates.select("doc", "start", "length", "lead", "core", is_oversized)
    )


def _with_contexts(entries: DataFrame, docs: DataFrame) -> DataFrame:
    by_doc = entries.groupBy("doc").agg(
        F.collect_list(F.struct(*entries.columns[1:])).alias("all")
    )
    texts = prefilter_docs(docs, entries).dropDuplicates(["doc"])
    context = F.substring("text", F.col("start") + 1, F.col("length"))
    joined = texts.join(by_doc, "doc").select("doc", "text", F.inline("all"))
    return materialize(joined.withColumn("context", context).drop("text"))


def _find_repeats_by_sorting(
    parser: PrefixFreeParser, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield the byte ranges covered by runs of repeated windows."""
    for entries in rebatch_by_group(batches, "core", ENTRIES_SORTED_TOGETHER):
        contexts = entries["context"].to_pylist()
        trigger_offsets = entries["lead"].to_numpy()
        context_ids, offsets = parser.repeated_windows(contexts, trigger_offsets)
        runs = run_starts((context_ids << 32) + offsets - np.arange(len(offsets)))
        starts = entries["start"].to_numpy()[context_ids[runs]] + offsets[runs]
        ends = starts + np.diff(runs, append=len(offsets)) + parser.window - 1
        yield [entries["doc"].take(context_ids[runs]), starts, ends]


def _find_repeats_by_counting(entries: DataFrame, window: int) -> DataFrame:
    """Find repeated byte ranges by counting window hashes. Works for buckets of any size."""
    offsets = F.explode(F.sequence(F.lit(0), F.col("length") - window)).alias("offset")
    windows = entries.select("*", offsets).select(
        "doc",
        (F.col("start") + F.col("offset")).alias("start"),
        F.unhex(F.sha2(F.substring("context", F.col("offset") + 1, window), 256)).alias(
            "window"
        ),
    )
    with_counts = with_salted_totals(
        windows, "window", spread_by="doc", copies=F.count("*")
    )
    return with_counts.where("copies > 1").select(
        "doc", "start", F.col("start") + window
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Concatenate the bytes outside the spans. Casts between binary and string are lossless."""
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.length(content))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(content, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "").cast("binary")
