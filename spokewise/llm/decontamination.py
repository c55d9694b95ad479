"""Finding benchmark text in a corpus by a prefix-filtered set join, in SQL functions only.

Each window of a benchmark item is a set of word shingles. A document that must contain a share t
of a set of n has to contain one of any n - ceil(t * n) + 1 of them. Whole windows are looked for,
so t is 1 and that prefix is one shingle: the window's rarest in the corpus. Documents meet windows
on it alone, pairs in which the window cannot fit are dropped, and the rest are compared word for
word. The corpus is read once, and its texts are never shuffled.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.documents import (
    filter_by_decisions,
    doc_id_from_key,
    keyed,
    text_or_empty,
)
from spokewise.llm.groups import salt
from spokewise.llm.runtime import materialize
from spokewise.llm.spans import total_span_length, merge_spans, spans_or_empty
from spokewise.operators.bloom import BloomFilter

# A word is a run of digits, small ASCII letters and characters beyond ASCII.
WORD_PATTERN = r"[0-9a-z\x{80}-\x{10FFFF}]+"
WINDOW_WORDS = 13
SHINGLE_WORDS = 5
CONTAMINATION_THRESHOLD_PERCENT = 5


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """How much of each document stands in ``benchmark`` (``item_id``, ``text``).

    Any ``window`` consecutive words of an item are a window, and so is a whole shorter item. Only
    A-Z are lower-cased. Returns per row ``doc_id``, ``n_words``, the ``spans`` of words that lie in
    an occurrence of a window, their total ``n_hit``, the distinct ``item_ids`` as sorted strings,
    ``contaminated`` (at least ``percent`` of the words, and one, are hit) and the key ``doc``.

    Null and empty texts have no words on either side. An item without an id hits words but is not
    listed. Every row is judged by itself, whatever its id, and other columns are ignored. An empty
    benchmark leaves all documents clean; no documents give no rows.
    """
    width = min(SHINGLE_WORDS, window)
    windows = materialize(_build_benchmark_windows(benchmark, window, width))
    probes = materialize(
        _build_probes(keyed(docs, doc_id, text), windows, window, width)
    )
    hits = materialize(
        _find_window_matches(probes.where(F.col("context").isNotNull()), windows)
    )

    items = hits.select("row", F.explode("item_ids").alias("item_id")).groupBy("row")
    items = items.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    spans = spans_or_empty("spans")
    n_hit = total_span_length(spans)
    return (
        probes.where("opens_document")
        .join(merge_spans(hits, "row"), "row", "left")
        .join(items, "row", "left")
        .select(
            doc_id_from_key("doc").alias("doc_id"),
            F.col("n_words").cast("long"),
            spans.alias("spans"),
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            "doc",
        )
        .withColumn(
            "contaminated", F.expr(f"n_hit > 0 AND 100 * n_hit >= {percent} * n_words")
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows that ``find_contamination`` finds clean, repeated ones too, with all columns."""
    found = find_contamination(docs, benchmark, doc_id, text).where("contaminated")
    return filter_by_decisions(
        docs, found.withColumn("kept", F.lit(False)), doc_id, text
    )


def _words(text: str) -> Column:
    lowered = F.translate(text_or_empty(text), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0).alias("words")


def _ngrams(words: str, length: int) -> Column:
    """All runs of ``length`` words, or the words themselves if they are fewer."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(words) - length + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.slice(words, start, length))


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, width: int
) -> DataFrame:
    """Each distinct window with the items that have it and the hashes of its shingles."""
    return (
        benchmark.select(F.col("item_id").cast("string"), _words("text"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(_ngrams("words", window)).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
        .withColumn(
            "shingles",
            F.transform(_ngrams("window", width), lambda run: F.xxhash64(run)),
        )
    )


def _build_probes(
    docs: DataFrame, windows: DataFrame, window: int, width: int
) -> DataFrame:
    """The shingles of the corpus that the benchmark may have, with the words around each.

    Every document also gets one row that ``opens_document``, which carries its length.
    """
    known = BloomFilter(windows.select(F.explode("shingles")))
    lengths = windows.select(F.size("window").alias("length"))
    short = [
        row.length
        for row in lengths.where(F.col("length") < width).distinct().collect()
    ]

    at, size = F.col("at"), F.col("size")
    shingle = F.xxhash64(F.slice("words", at + 1, size))
    wanted = (at + size <= F.size("words")) & known.might_contain("shingle")
    reach = F.when(size == width, window - width).otherwise(0)
    context_start = F.greatest(at - reach, F.lit(0))
    context = F.slice("words", context_start + 1, at - context_start + size + reach)
    return (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc", _words("text"))
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .select("*", F.explode(F.lit([*short, width])).alias("size"))
        # Exploding one value keeps the optimizer from hashing anew for each of the filter's bits.
        .select("*", F.explode(F.array(shingle)).alias("shingle"))
        .withColumn("opens_document", (F.coalesce(at, F.lit(0)) == 0) & (size == width))
        .where(F.col("opens_document") | wanted)
        .select(
            "row",
            "opens_document",
            F.when(F.col("opens_document"), F.col("doc")).alias("doc"),
            F.size("words").alias("n_words"),
            "at",
            "shingle",
            context_start.alias("context_start"),
            F.when(wanted, context).alias("context"),
        )
    )


def _find_window_matches(probes: DataFrame, windows: DataFrame) -> DataFrame:
    """``row``, ``start``, ``end`` and ``item_ids`` of every place where a window stands."""
    probes = probes.select("*", salt("row"))
    rarity = probes.groupBy("shingle").agg(
        F.count("*").alias("frequency"), F.collect_set("salt").alias("salts")
    )
    # A shingle that no document has sorts first and has no salts, which drops its window.
    rarest = F.min(F.struct("frequency", "shingle", "offset", "salts"))
    prefixes = (
        windows.select("window", F.posexplode("shingles").alias("offset", "shingle"))
        .join(rarity, "shingle", "left")
        .groupBy("window")
        .agg(rarest.alias("rarest"))
        .join(windows, "window")
        .select("window", "item_ids", "rarest.*")
        .withColumn("salt", F.explode("salts"))
    )
    start = F.col("at") - F.col("offset")
    length = F.size("window")
    fits = (length <= F.col("n_words")) & start.between(0, F.col("n_words") - length)
    found = F.when(fits, F.slice("context", start - F.col("context_start") + 1, length))
    return (
        probes.join(prefixes, ["shingle", "salt"])
        .where(found == F.col("window"))
        .select("row", start.alias("start"), (start + length).alias("end"), "item_ids")
    )
