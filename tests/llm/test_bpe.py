import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spokewise.llm import bpe, queries
from tests.llm.corpus import sort_rows, documents, given, edge_case_rows, sha256

TEXT_FRAGMENTS = [
    *" \n\t\x1c\x85\xa0 　'<.1²éß漢😀",
    "'s",
    "'ll",
    "the",
    "ab",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )


def encode_with_library(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@for_all(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=6
    )
)
def test_batch_encoding_matches_reference_tokenizer(vocabulary, library, texts):
    encoded = bpe.encode_batch(vocabulary, pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [encode_with_library(library, text) for text in texts]
    assert bpe.decode_batch(vocabulary, encoded).to_pylist() == texts


def test_character_classes_match_reference_tokenizer(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000)]
    texts = [
        "".join(f"{chr(c)}'s " for c in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    actual = bpe.encode_batch(vocabulary, pa.array(texts)).to_pylist()
    assert [
        hex(ord(t[0]))
        for t, a, b in zip(texts, actual, expected, strict=True)
        if a != b
    ] == []


def test_long_word_merges_match_reference_tokenizer(vocabulary, library):
    texts = [
        "a" * 64,
        "a" * 65,
        "thereabouts" * 2000,
        "=" * 5001,
        " " * 300 + "x",
        "漢字" * 400,
    ]
    actual = bpe.encode_batch(vocabulary, pa.array(texts)).to_pylist()
    assert actual == [encode_with_library(library, text) for text in texts]


def test_encodes_and_decodes_edge_case_rows(spark, vocabulary, library):
    docs = documents(spark, edge_case_rows()).select(
        "doc_id", bpe.encode("text", vocabulary).alias("ids")
    )
    actual = docs.select("*", bpe.decode("ids", vocabulary)).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, encode_with_library(library, text), text or "")
        for doc_id, text in edge_case_rows()
    )
    assert queries.tokenize_documents(documents(spark, []), vocabulary).collect() == []


def test_decode_handles_truncated_characters_and_invalid_ids(vocabulary, library):
    truncated_ids = encode_with_library(library, "a😀")[:-1]
    batch = pa.array(
        [truncated_ids, None, [64, None, -1, 999_999, 50256]], pa.list_(pa.int32())
    )
    expected = [library.decode(truncated_ids), "", "a<|endoftext|>"]
    assert bpe.decode_batch(vocabulary, batch).to_pylist() == expected


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_matches_reference_tokenizer(spark, data_dir, library):
    expected = []
    for doc_id, text in given(data_dir, "documents", "doc_id", "text"):
        ids = encode_with_library(library, text)
        decoded = library.decode(ids, skip_special_tokens=False)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(decoded))
        )
    assert sort_rows(queries.bpe_round_trip(spark, data_dir).collect()) == sort_rows(
        expected
    )
