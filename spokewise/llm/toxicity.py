"""Lexicon-based toxicity scoring, and lexicon fitting on labelled documents.

Text is normalized (case, homoglyphs, leetspeak), matched against all terms in one pass with an
Aho-Corasick automaton, and scored by match weight per word. Scoring requires no shuffle.
"""

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.documents import text_or_empty
from spokewise.llm.lexicon import (
    SEED_LEXICON,
    STEM_WILDCARD,
    TOXICITY_THRESHOLD,
    Lexicon,
    folded,
)
from spokewise.llm.runtime import map_texts, materialize

MAX_EXAMPLES = 20_000
MAX_LEARNT_TERMS = 20_000
STEM_LENGTHS = range(4, 9)
MIN_OCCURRENCES = 3
MIN_PRECISION = 0.8
# Prior: roughly one word in this many is toxic.
PRIOR_ODDS_AGAINST = 1_000


def toxicity_score(text: Column | str, lexicon: Lexicon = SEED_LEXICON) -> Column:
    """Score each text from 0 to 1. A score at or above ``TOXICITY_THRESHOLD`` is toxic.

    The score depends only on the text, so duplicate rows get the same score. Null and empty
    texts score 0.
    """
    return map_texts(lexicon.score, text, "double")


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = SEED_LEXICON, text_col: str = "text"
) -> DataFrame:
    """Return rows scoring below ``TOXICITY_THRESHOLD``, with all columns. Accepts empty input."""
    return docs.where(toxicity_score(text_col, lexicon) < TOXICITY_THRESHOLD)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = SEED_LEXICON,
    max_examples: int = MAX_EXAMPLES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Lexicon:
    """Extend ``seed_lexicon`` with words and stems that predict toxicity, and tune its threshold.

    ``labels`` has the id column and ``toxic`` (0 or 1). At most ``max_examples`` labels are sampled
    by a hash of the id. Null ids and labels are skipped, an id with conflicting labels is treated
    as toxic, and texts are deduplicated. Returns ``seed_lexicon`` unchanged unless the sample
    contains both classes.
    """
    examples = materialize(
        _sample_examples(docs, labels, max_examples, id_col, text_col)
    )
    toxic_rate = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return seed_lexicon
    lexicon = replace(
        seed_lexicon,
        weights={**seed_lexicon.weights, **_learn_term_weights(examples, toxic_rate)},
    )
    density_rows = examples.select(
        map_texts(lexicon.density, "text", "double"), "toxic"
    ).collect()
    densities, is_toxic = map(np.array, zip(*density_rows, strict=True))
    return replace(
        lexicon,
        toxic_density=_find_best_threshold(densities, is_toxic)
        or seed_lexicon.toxic_density,
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int, id_col: str, text_col: str
) -> DataFrame:
    valid_labels = labels.select(
        F.col(id_col).alias("id"), F.col("toxic").cast("boolean")
    ).dropna()
    # Downsample first so that the input to the final top-k step stays close to the result size.
    fraction = 2 * limit / max(valid_labels.count(), 1)
    sample_key = F.pmod(F.xxhash64("id"), F.lit(2**53)) / 2**53
    sampled_labels = (
        valid_labels.where(sample_key < fraction)
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    return (
        docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
        .join(F.broadcast(sampled_labels.orderBy(sample_key).limit(limit)), "id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )


def _learn_term_weights(examples: DataFrame, toxic_rate: float) -> dict[str, float]:
    """Return confidence weights for words and stems found almost exclusively in toxic examples.

    A term's occurrence count is the minimum of its distinct examples and its distinct contexts
    (adjacent words). Otherwise every rare word in a toxic text with many near-duplicates would
    look toxic. A stem's count is also capped by its number of distinct following letters, so that
    a single toxic word does not flag every word with the same prefix.
    """
    normalized_text = F.nullif(map_texts(folded, "text", "string"), F.lit(""))
    tokenized = examples.withColumn("words", F.split(normalized_text, " "))
    position = F.col("at")
    context_hash = F.xxhash64(
        F.get("words", position - 1), F.get("words", position + 1)
    )
    distinct_occurrences = F.least(
        *map(F.count_distinct, ["example", "neighbours"]), F.max("forms")
    )
    term_counts = (
        tokenized.where("toxic")
        .select(F.xxhash64("text").alias("example"), "words")
        .select("*", F.posexplode_outer("words").alias("at", "word"))
        .select("example", "word", context_hash.alias("neighbours"))
        .join(_find_candidate_terms(tokenized), "word")
        .groupBy("term", "harmless")
        .agg(distinct_occurrences.alias("sightings"))
    )
    occurrences = F.col("sightings")
    posterior = 1 / (1 + PRIOR_ODDS_AGAINST * F.pow(toxic_rate, occurrences))
    return dict(
        term_counts.where(_meets_term_thresholds(occurrences))
        .select("term", (_precision(occurrences) * posterior).alias("weight"))
        .orderBy(F.desc("weight"), "term")
        .take(MAX_LEARNT_TERMS)
    )


def _precision(occurrences: Column) -> Column:
    return F.try_divide(occurrences, occurrences + F.col("harmless"))


def _meets_term_thresholds(occurrences: Column) -> Column:
    return (occurrences >= MIN_OCCURRENCES) & (_precision(occurrences) >= MIN_PRECISION)


def _find_candidate_terms(tokenized: DataFrame) -> DataFrame:
    """Pair each ``word`` with those of its terms whose upper-bound counts meet the thresholds.

    Stems are generated from the vocabulary rather than from every token, and most are pruned by
    vocabulary counts alone, so few occurrences reach the expensive distinct-context count.
    """
    vocabulary = materialize(
        tokenized.select(
            "toxic", F.explode_outer(F.array_distinct("words")).alias("word")
        )
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("harmless"),
        )
    )
    word = F.col("word")
    stems = [
        F.when(F.length(word) >= n, F.concat(word.substr(1, n), F.lit(STEM_WILDCARD)))
        for n in STEM_LENGTHS
    ]
    terms = vocabulary.withColumn("term", F.explode(F.array(word, *stems))).dropna()
    stem_variant = F.when(F.col("toxic") > 0, F.left(word, F.length("term")))
    term_counts = terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"),
        F.sum("harmless").alias("harmless"),
        F.when(
            F.col("term").endswith(STEM_WILDCARD), F.count_distinct(stem_variant)
        ).alias("forms"),
    )
    candidates = term_counts.where(
        _meets_term_thresholds(F.least("toxic", "forms"))
    ).drop("toxic")
    return materialize(
        terms.where("toxic > 0").select("word", "term").join(candidates, "term")
    )


def _find_best_threshold(densities: np.ndarray, is_toxic: np.ndarray) -> float | None:
    """Return the midpoint of adjacent observed densities that minimizes misclassifications."""
    values, inverse_indices = np.unique(densities, return_inverse=True)
    if len(values) < 2:
        return None
    best_index = np.cumsum(np.bincount(inverse_indices, np.where(is_toxic, 1, -1)))[
        :-1
    ].argmin()
    return float(values[best_index] + values[best_index + 1]) / 2
