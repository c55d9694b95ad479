"""Near-duplicate detection using Order MinHash, verified by banded alignment.

1. Texts with the same word sequence are deduplicated, so copies add no further work.
2. Texts that share a sketch hash form an LSH bucket. Each text is first assigned to one *hub*, the
   best-connected text in its buckets. This links a cluster of any size with one alignment per text.
3. Buckets that still span several clusters are fully resolved, each in a task that aligns only
   texts not yet connected and returns a spanning forest rather than all pairs.
4. If such a bucket is too large for one task, a prefix filter on the rarest shingles of its texts
   finds every near-duplicate pair not yet connected, so no link within a bucket is missed.
5. The final clusters (classes in the output) are the connected components of the resulting graph.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from spokewise.llm.components import connected_components
from spokewise.llm.documents import (
    DOC_KEY_TYPE,
    filter_by_decisions,
    doc_id_from_key,
    keyed,
    prefilter_docs,
)
from spokewise.llm.groups import salt, with_salted_totals
from spokewise.llm.order_minhash import (
    ROUNDING,
    OrderMinHash,
    hash_with_occurrence_index,
    within_edit_distance,
)
from spokewise.llm.runtime import (
    make_arrow_udf,
    map_batches,
    map_texts,
    materialize,
    rebatch_by_group,
)
from spokewise.operators.bloom import BloomFilter

TEXTS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 2**20
DEFAULT_METHOD = OrderMinHash()


def find_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = DEFAULT_METHOD,
) -> DataFrame:
    """Cluster documents that are transitively connected by near-duplicate pairs.

    For each input row, returns ``doc_id``, ``class_id`` (the cluster's smallest id),
    ``class_size``, ``kept`` and the key ``doc``. Text is tokenized on ASCII whitespace and case is
    ignored. Null, empty and blank texts form one cluster, and a text shorter than a shingle matches
    only its copies. Null ids sort last. Repeated rows all count towards the size and get the same
    decision. Other columns are ignored, and empty input produces empty output.
    """
    docs = keyed(docs, doc_id, text)
    sketches = materialize(_compute_sketches(docs, method))
    unique_texts = materialize(_deduplicate_texts(sketches))
    members = materialize(_bucket_members(unique_texts))
    hub_assignments = materialize(_assign_hubs(members))
    shingles = map_texts(
        lambda content: method.shingles(content).tobytes(), "text", "binary"
    )
    candidates = prefilter_docs(docs, hub_assignments).dropDuplicates(["doc"])
    sequences = materialize(candidates.select("doc", shingles.alias("shingles")))

    singletons = sequences.withColumn("root", F.col("doc"))
    roots = connected_components(
        _verify_candidates(_build_hub_blocks(hub_assignments), singletons, method)
    )
    clustered = _with_roots(sequences, roots)
    extra_edges = _verify_candidates(
        _build_candidate_groups(_with_roots(members, roots), clustered, method),
        clustered,
        method,
    )
    if not extra_edges.isEmpty():
        roots = connected_components(roots.union(extra_edges))

    clusters = with_salted_totals(
        _with_roots(unique_texts, roots), "root", "doc", class_size=F.sum("copies")
    )
    clusters = clusters.select(
        "digest", "root", "class_size", F.explode("salts").alias("salt")
    )
    return (
        sketches.select("doc", "digest", salt("doc"))
        .join(clusters, ["digest", "salt"])
        .select(
            doc_id_from_key("doc").alias("doc_id"),
            doc_id_from_key("root").alias("class_id"),
            "class_size",
            (F.col("doc") == F.col("root")).alias("kept"),
            "doc",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    method: OrderMinHash = DEFAULT_METHOD,
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the smallest id, with all columns."""
    duplicates = find_near_duplicates(docs, doc_id, text, method).where(
        F.col("class_size") > 1
    )
    return filter_by_decisions(docs, duplicates, doc_id, text, drop_repeats=True)


def _compute_sketches(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    def compute_features(text: str) -> tuple:
        shingles = method.shingles(text)
        return (
            xxh3_128_digest(shingles.tobytes()),
            len(shingles),
            method.sketch(shingles),
        )

    features = map_texts(
        compute_features,
        "text",
        "struct<digest: binary, length: int, sketch: array<long>>",
    )
    return docs.select("doc", features.alias("described")).select("doc", "described.*")


def _deduplicate_texts(sketches: DataFrame) -> DataFrame:
    return (
        sketches.select("*", salt("doc"))
        .groupBy("digest", "length", "sketch")
        .agg(
            F.min("doc").alias("doc"),
            F.count("*").alias("copies"),
            F.collect_set("salt").alias("salts"),
        )
    )


def _required_block_count() -> Column:
    """Return an aggregate for the number of blocks a group needs so that each fits in one task."""
    return F.ceil(
        F.greatest(F.count("*") / TEXTS_PER_BLOCK, F.sum("length") / SHINGLES_PER_BLOCK)
    )


def _bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members of every bucket with at least two texts.

    ``company`` is the total size of all such buckets that a text belongs to.
    """
    postings = texts.select("doc", "length", F.explode("sketch").alias("bucket"))
    shared_buckets = materialize(
        postings.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    members = with_salted_totals(
        postings.where(BloomFilter(shared_buckets).might_contain("bucket")),
        "bucket",
        spread_by="doc",
        size=F.count("*"),
        crowded=_required_block_count() > 1,
    )
    total_bucket_size = F.sum("size").over(Window.partitionBy("doc"))
    return (
        members.where("size > 1").withColumn("company", total_bucket_size).drop("size")
    )


def _assign_hubs(members: DataFrame) -> DataFrame:
    with_leaders = with_salted_totals(
        members, "bucket", "doc", leader=F.max(F.struct("company", "doc"))
    )
    return with_leaders.groupBy("doc", "length").agg(
        F.max("leader")["doc"].alias("hub")
    )


def _build_hub_blocks(hub_assignments: DataFrame) -> DataFrame:
    """Build task-sized ``docs`` lists, each holding a hub and a subset of its assigned texts."""
    with_block_counts = with_salted_totals(
        hub_assignments, "hub", "doc", n_blocks=_required_block_count()
    )
    blocks = with_block_counts.groupBy("hub", F.pmod(F.xxhash64("doc"), "n_blocks"))
    return blocks.agg(
        F.array_union(F.collect_list("doc"), F.array("hub")).alias("docs")
    )


def _build_candidate_groups(
    members: DataFrame, sequences: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Build ``docs`` lists covering every cross-cluster near-duplicate pair within a bucket."""
    flagged = with_salted_totals(
        members, "bucket", "doc", mixed=F.min("root") != F.max("root")
    )
    unresolved = materialize(flagged.where("mixed").select("bucket", "doc", "crowded"))
    doc_list = F.sort_array(F.collect_list("doc")).alias("docs")
    buckets = (
        unresolved.where(~F.col("crowded"))
        .groupBy("bucket")
        .agg(doc_list)
        .select("docs")
    )
    if (oversized := unresolved.where("crowded")).isEmpty():
        return buckets
    return buckets.union(
        _find_cross_class_pairs(sequences.join(oversized, "doc", "left_semi"), method)
    )


def _with_roots(texts: DataFrame, roots: DataFrame) -> DataFrame:
    return texts.join(roots, "doc", "left").withColumn(
        "root", F.coalesce("root", "doc")
    )


def _verify_candidates(
    groups: DataFrame, sequences: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return edges that connect all near-duplicate pairs within each distinct ``docs`` list."""
    distinct_groups = groups.select("docs").where(F.size("docs") > 1).distinct()
    groups_with_ids = materialize(
        distinct_groups.withColumn("group", F.monotonically_increasing_id())
    )
    members = groups_with_ids.select("group", F.explode("docs").alias("doc")).join(
        sequences, "doc"
    )
    partitioned = members.repartition("group").sortWithinPartitions("group")
    return materialize(
        map_batches(
            partitioned,
            partial(_link_near_duplicates, method),
            f"doc {DOC_KEY_TYPE}, other {DOC_KEY_TYPE}",
        )
    )


def _link_near_duplicates(
    method: OrderMinHash, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in rebatch_by_group(batches, "group", TEXTS_PER_BLOCK):
        edges, offset = [], 0
        for group in rebatch_by_group([batch], "group", 1):
            sequences = [
                np.frombuffer(value, np.uint64)
                for value in group["shingles"].to_pylist()
            ]
            roots = [tuple(root.values()) for root in group["root"].to_pylist()]
            group_edges = _find_spanning_links(
                sequences, np.array([roots.index(root) for root in roots]), method
            )
            edges += [(offset + a, offset + b) for a, b in group_edges]
            offset += len(group)
        yield [
            batch["doc"].take(endpoints)
            for endpoints in np.array(edges, np.int64).reshape(-1, 2).T
        ]


def _find_spanning_links(
    sequences: list[np.ndarray], cluster_ids: np.ndarray, method: OrderMinHash
) -> Iterator[tuple[int, int]]:
    """Yield near-duplicate pairs that form a spanning forest over the clusters in a block.

    Each shingle of the longer text that the other lacks costs one edit. This lower bound prunes
    most pairs. The rest are aligned, closest first, unless other edges already connect them.
    """
    lengths = np.array([len(sequence) for sequence in sequences])
    starts = np.cumsum(lengths) - lengths
    occurrence_hashes = np.concatenate(
        [hash_with_occurrence_index(sequence) for sequence in sequences]
    )
    _, shingle_ids, counts = np.unique(
        occurrence_hashes, return_inverse=True, return_counts=True
    )
    unmatched_counts = np.add.reduceat(counts[shingle_ids] == 1, starts, dtype=np.int64)
    is_candidate = unmatched_counts <= method.allowed_edits(lengths)
    for a in np.argsort(unmatched_counts):
        was_candidate, is_candidate[a] = is_candidate[a], False
        if (
            not was_candidate
            or not (
                cross_cluster_mask := is_candidate & (cluster_ids != cluster_ids[a])
            ).any()
        ):
            continue
        shingle_mask = np.zeros(len(counts), bool)
        shingle_mask[shingle_ids[starts[a] : starts[a] + lengths[a]]] = True
        max_lengths = np.maximum(lengths, lengths[a])
        min_edits = max_lengths - np.add.reduceat(
            shingle_mask[shingle_ids], starts, dtype=np.int64
        )
        max_edits = method.allowed_edits(max_lengths)
        for b in sorted(
            np.flatnonzero(cross_cluster_mask & (min_edits <= max_edits)),
            key=min_edits.__getitem__,
        ):
            is_cross_cluster = cluster_ids[b] != cluster_ids[a]
            if is_cross_cluster and within_edit_distance(
                sequences[a].tolist(), sequences[b].tolist(), int(max_edits[b])
            ):
                cluster_ids[cluster_ids == cluster_ids[b]] = cluster_ids[a]
                yield a, b


def _find_cross_class_pairs(candidates: DataFrame, method: OrderMinHash) -> DataFrame:
    """Find cross-cluster candidate pairs among texts from oversized buckets by prefix filtering.

    With shingles sorted by ascending frequency, the overlap of two texts is at most ``rest``, the
    number each has left from their first common shingle on. So only the rarest shingles can produce
    a pair. A widely quoted passage sorts last and produces no pairs, and large groups of near
    duplicates have already been merged into one cluster.
    """

    def hash_occurrences(values: pa.Array) -> pa.Array:
        sequences = (np.frombuffer(value.as_py(), np.uint64) for value in values)
        return pa.array(
            [hash_with_occurrence_index(seq).view(np.int64) for seq in sequences],
            pa.list_(pa.int64()),
        )

    with_cluster_sizes = with_salted_totals(
        candidates, "root", "doc", size=F.count("*")
    )
    occurrence_hashes = make_arrow_udf(hash_occurrences, "array<long>")(
        "shingles"
    ).alias("shingles")
    texts = materialize(
        with_cluster_sizes.select(
            "doc", F.struct("size", "root").alias("family"), occurrence_hashes
        )
    )
    postings = texts.select("doc", F.explode("shingles").alias("shingle"))
    sorted_shingles = F.sort_array(
        F.collect_list(F.struct("frequency", "shingle"))
    ).alias("by_rarity")

    def can_meet_threshold(max_overlap: Column, length: Column) -> Column:
        return max_overlap >= method.similarity * length - ROUNDING

    prefixes = materialize(
        with_salted_totals(postings, "shingle", "doc", frequency=F.count("*"))
        .where("frequency > 1")
        .groupBy("doc")
        .agg(sorted_shingles)
        .join(texts.select("doc", "family", F.size("shingles").alias("length")), "doc")
        .select("*", F.posexplode("by_rarity").alias("rank", "entry"))
        .withColumn("rest", F.size("by_rarity") - F.col("rank"))
        .where(can_meet_threshold(F.col("rest"), F.col("length")))
        .select("entry.shingle", "doc", "family", "length", "rest")
    )
    shared_prefixes = with_salted_totals(
        prefixes, "shingle", "doc", largest=F.max("family"), least=F.min("family")
    )
    shared_prefixes = materialize(shared_prefixes.where("least < largest"))
    smaller_cluster_prefixes = shared_prefixes.where("family < largest").select(
        "shingle", F.struct("*").alias("other")
    )
    overlap_filter = can_meet_threshold(
        F.least("rest", "other.rest"), F.greatest("length", "other.length")
    )
    pairs = (
        shared_prefixes.join(smaller_cluster_prefixes, "shingle")
        .where("other.family < family")
        .where(overlap_filter)
    )
    return pairs.select(F.array("doc", "other.doc").alias("docs"))
