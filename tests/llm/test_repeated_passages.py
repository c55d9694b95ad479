import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spokewise.llm import queries, repeated_passages
from spokewise.llm.prefix_free import PrefixFreeParser, suffix_ranks
from spokewise.llm.repeated_passages import remove_repeated_passages
from spokewise.llm.runtime import flatten_bytes
from tests.llm.corpus import (
    sort_rows,
    documents,
    edited,
    given,
    edge_case_rows,
    generate_text,
    sha256,
)


def brute_force(rows, min_bytes=200):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[n : n + min_bytes] for _, t in texts for n in range(len(t) - min_bytes + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for n in range(len(text) - min_bytes + 1):
            if counts[text[n : n + min_bytes]] > 1:
                mask[n : n + min_bytes] = b"\1" * min_bytes
        cleaned = bytes(
            byte for byte, removed in zip(text, mask, strict=True) if not removed
        )
        yield doc_id, len(text), [
            match.span() for match in re.finditer(b"\1+", mask)
        ], sum(mask), cleaned


def assert_matches_brute_force(spark, rows, min_bytes=200):
    actual = remove_repeated_passages(
        documents(spark, rows), min_bytes=min_bytes
    ).collect()
    actual = [
        (n, size, list(map(tuple, spans)), n_removed, bytes(cleaned))
        for n, size, spans, n_removed, cleaned in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, min_bytes))


def repeated_passage_rows():
    rng = random.Random(5)
    passage = generate_text(1, 150)
    texts = [
        f"{generate_text(n, 30)}{passage[rng.randrange(300) : rng.randrange(400, 900)]}"
        for n in range(40)
    ]
    texts += [edited(generate_text(50, 400), seed, 6) for seed in range(8)]
    digits = "".join(rng.choices("0123456789", k=399))
    texts += [f"{a}{digits[:200]}{a}|{a}{digits[200:]}{a}" for a in "xy"]
    texts += [
        "a" * 200,
        "b" * 201,
        "ab" * 3_000,
        "\x00" * 450,
        "é" * 99 + "è",
        "😀" * 60,
    ]
    texts += [
        generate_text(60, 60) + "|" + generate_text(60, 60),
        generate_text(61, 60),
        generate_text(61, 60)[:150],
        generate_text(61, 60)[150:],
    ]
    return list(enumerate(texts, start=100))


@pytest.mark.parametrize("bucket_limit", [3, 8192])
def test_repeated_passages_and_edge_cases_match_brute_force(
    spark, monkeypatch, bucket_limit
):
    monkeypatch.setattr(repeated_passages, "MAX_BUCKET_ENTRIES", bucket_limit)
    assert_matches_brute_force(spark, repeated_passage_rows() + edge_case_rows())


@pytest.mark.parametrize("size", [8, 19, 40])
def test_binary_alphabet_texts_match_brute_force(spark, size):
    rng = random.Random(size)
    texts = [
        "".join(rng.choices("a\0", [1, size / 8], k=rng.randrange(300)))
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), size)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [])


def test_phrase_boundaries_are_content_defined():
    text = generate_text(1, 2_000).encode()
    _, widths, triggers = PrefixFreeParser(200).parse(text)
    assert set(triggers + 7) <= set(PrefixFreeParser(200).parse(b"shifted" + text)[2])
    assert widths.sum() == len(text) - 199 and 30 < widths.mean() < 80


def test_suffix_ranks_match_lexicographic_order():
    strings = [b"banana", b"bandana", b"a\0", b"nab"]
    suffixes = [string[n:] for string in strings for n in range(len(string))]
    ranks = suffix_ranks(*flatten_bytes(pa.array(strings)))
    assert np.array_equal(ranks - 1, [sorted(set(suffixes)).index(s) for s in suffixes])


def test_query_matches_brute_force(spark, data_dir):
    expected = brute_force(given(data_dir, "documents", "doc_id", "text"))
    expected = [
        (n, size, n_removed, len(spans), sha256(cleaned))
        for n, size, spans, n_removed, cleaned in expected
    ]
    assert sort_rows(queries.repeated_passages(spark, data_dir).collect()) == sort_rows(
        expected
    )
