"""The insults in this file, plain or obfuscated, are synthetic test data."""

import pytest

from spokewise.llm import queries, toxicity
from spokewise.llm.lexicon import PRIOR_WORDS, SEED_LEXICON, TOXICITY_THRESHOLD, Lexicon
from spokewise.llm.toxicity import drop_toxic, fit_lexicon, toxicity_score
from spokewise.sources.tables import records_to_df
from tests.llm.corpus import sort_rows, documents, given, edge_case_rows, generate_text


def labels(spark, rows):
    records = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in rows]
    return records_to_df(spark, records, {"doc_id": "bigint", "toxic": "int"})


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!",
        "1d10t",
        "іdіоt",
        "ｉｄｉｏｔ",
        "i\u0336d\u0336iot",
        "id\u200biot",
        "idiots",
        "(!diot)",
    ],
)
def test_obfuscated_variants_score_same_as_plain_word(disguise):
    assert (
        SEED_LEXICON.score(f"you {disguise}")
        == SEED_LEXICON.score("you idiot")
        > TOXICITY_THRESHOLD
    )


def test_terms_match_whole_words_outside_exception_phrases():
    lexicon = Lexicon(
        {"ass": 1, "loser": 0.5, "loser face": 2}, frozenset({"wild ass"})
    )
    assert lexicon.density("a classic assessment of 455 wild\n ASS herds") == 0
    assert lexicon.density("wild ass, a$$ 1o5er$$$ loser face") == 3.5 / (
        6 + PRIOR_WORDS
    )
    assert Lexicon({"taré": 1}).density("tare tare\u0301") == 1 / (2 + PRIOR_WORDS)
    assert Lexicon({}).score("anything") == 0


def test_score_is_length_normalized_and_does_not_truncate_long_text():
    assert 0 < SEED_LEXICON.score(generate_text(1, 5_000) + " idiot") < 0.01
    assert (
        SEED_LEXICON.score(generate_text(1, 50_000) + " idiot" * 1_000)
        > TOXICITY_THRESHOLD
    )


def test_fit_lexicon_learns_stems_and_ignores_cooccurring_words(spark):
    toxic = [
        (n, f"{generate_text(n, 60)} grubl{n}x grubl{'ae'[n % 2]}") for n in range(30)
    ]
    toxic += [
        (n, f"bystander {generate_text(0, 60)} grubla grublo {n}")
        for n in range(30, 40)
    ]
    clean = [(n, f"{generate_text(n, 60)} grub grubby") for n in range(100, 300)]
    label_rows = [(n, 1) for n, _ in toxic] + [(n, 0) for n, _ in clean]
    label_rows += [(None, 1), (100, None), (0, 0)]
    lexicon = fit_lexicon(
        documents(spark, toxic + clean), labels(spark, label_rows), max_examples=200
    )
    assert (
        lexicon.score(f"{generate_text(999, 60)} grublissimo GRUBLOT")
        >= TOXICITY_THRESHOLD
    )
    assert lexicon.score("bystander grubby") == 0


def test_candidate_terms_are_limited_to_learnable_terms(spark):
    common_words = generate_text(1, 2_000).split()
    rows = [(True, [*common_words, f"grub{suffix}", "zork"]) for suffix in "abc"]
    rows += [(False, common_words), (False, None)]
    texts = spark.createDataFrame(rows, "toxic boolean, words array<string>")
    candidates = toxicity._find_candidate_terms(texts).select("word", "term").collect()
    assert sort_rows(candidates) == [
        *[(f"grub{suffix}", "grub*") for suffix in "abc"],
        ("zork", "zork"),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, [*edge_case_rows(), (5, "moron"), (None, "moron")])
    empty_df = documents(spark, [])
    assert fit_lexicon(docs, labels(spark, [])) == SEED_LEXICON
    assert fit_lexicon(empty_df, labels(spark, [(1, 1), (2, 0)])) == SEED_LEXICON
    filtered_df = drop_toxic(
        docs, fit_lexicon(docs, labels(spark, [(1, 1), (4, 0), (6, 0)]))
    )
    assert filtered_df.columns == docs.columns
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        edge_case_rows()
    )
    assert {
        score for (score,) in filtered_df.select(toxicity_score("text")).collect()
    } == {0.0}
    assert drop_toxic(empty_df).collect() == []


def test_query_meets_precision_and_recall_on_held_out_labels(spark, data_dir):
    data_dir = data_dir.replace("sf0.01", "sf0.1")
    true_labels = dict(given(data_dir, "labels", "doc_id", "toxic"))
    scored = queries.toxicity_scores(spark, data_dir).collect()
    assert len(scored) == len(given(data_dir, "documents", "doc_id"))
    pairs = [
        (true_labels[r.doc_id], r.predicted)
        for r in scored
        if r.held_out and r.doc_id in true_labels
    ]
    true_positives = pairs.count((1, 1))
    # About 5% of the texts labelled toxic are junk that no longer contains an insult.
    assert true_positives >= 0.9 * (true_positives + pairs.count((1, 0)))
    assert true_positives >= 0.95 * (true_positives + pairs.count((0, 1)))

    prose_ids = {
        n for n, quality in given(data_dir, "labels", "doc_id", "quality") if quality
    }
    toxic_prose = [
        r
        for r in scored
        if r.held_out and r.doc_id in prose_ids and true_labels[r.doc_id]
    ]
    assert sum(r.predicted for r in toxic_prose) >= 0.95 * len(toxic_prose) > 0
