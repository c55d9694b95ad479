"""Byte-level BPE encoding and decoding, as column functions.

A short word is stored as two contiguous arrays: its tokens and the merge rank of each adjacent
pair. Each step scans for the lowest rank, merges that pair and recomputes the two neighbouring
ranks. Words of equal length are stacked in a matrix to vectorize the step, and each distinct word
in a batch is encoded only once. No shuffle is required.
"""

import heapq
import json
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from tokenizers import Regex, pre_tokenizers

from spokewise.llm.runtime import (
    make_arrow_udf,
    flatten_bytes,
    positions_in_runs,
    sanitize_utf8,
)

# The pattern byte-level tokenizers use to split text into words.
PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
MAX_SHORT_WORD_BYTES = 64
NO_MERGE = 2**31 - 1

# Bytes that map to their own code point in vocabulary files. Others map to U+0100 and up, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's tokens and merge rules. Size depends on the tokenizer file, not the corpus."""

    tokens: pa.Array
    byte_ids: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    specials: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> "Vocabulary":
        """Load a plain byte-level BPE ``tokenizer.json``; raise ``ValueError`` for other types."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        remapped = enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=256)
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
            chr(c): byte for c, byte in remapped
        }
        tokens = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in ids.items()
        }
        tokens |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pairs = np.array(
            [ids[left] << 32 | ids[right] for left, right in merges], np.int64
        )
        order = np.argsort(pairs)
        return cls(
            # All unknown ids map to an empty sentinel token at the end.
            tokens=pa.array(
                [tokens.get(n, b"") for n in range(max(tokens) + 2)], pa.large_binary()
            ),
            byte_ids=np.array(
                [ids[c] for c in sorted(char_to_byte, key=char_to_byte.get)], np.int32
            ),
            sorted_pairs=np.append(pairs[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, NO_MERGE).astype(np.int32),
            merged_ids=np.array(
                [ids[left + right] for left, right in merges], np.int32
            ),
            specials=special_tokens,
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_MERGE`` if it has no merge rule."""
        pairs = np.asarray(left, np.int64) << 32 | right
        indices = self.sorted_pairs.searchsorted(pairs)
        return np.where(
            self.sorted_pairs[indices] == pairs, self.pair_ranks[indices], NO_MERGE
        )


def encode(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Encode each text as token ids, without truncation. Null or empty text gives an empty array.

    Special tokens in the text are mapped to their ids; none are added automatically.
    """
    return make_arrow_udf(partial(encode_batch, vocabulary), "array<int>")(
        sanitize_utf8(text)
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode each list of token ids to text, including special tokens.

    Null lists are treated as empty, null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    return make_arrow_udf(partial(decode_batch, vocabulary), "string")(token_ids)


def round_trip(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return ``token_ids`` and their ``decoded`` text from a single Python UDF call."""

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_batch(vocabulary, texts)
        return pa.StructArray.from_arrays(
            [ids, decode_batch(vocabulary, ids)], ["token_ids", "decoded"]
        )

    return make_arrow_udf(
        encode_and_decode, "struct<token_ids: array<int>, decoded: string>"
    )(sanitize_utf8(text))


def encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.ListArray:
    chunks, text_offsets = _split_at_spaces(vocabulary, texts)
    chunks = chunks.dictionary_encode()
    words = _split_words(vocabulary, chunks.dictionary.to_pylist())
    dict_encoded = words.values.dictionary_encode()
    word_token_ids = _encode_words(vocabulary, dict_encoded.dictionary).take(
        dict_encoded.indices
    )
    chunk_token_ids = _concat_list_groups(word_token_ids, words.offsets).take(
        chunks.indices
    )
    return _concat_list_groups(chunk_token_ids, text_offsets)


def decode_batch(vocabulary: Vocabulary, lists: pa.ListArray) -> pa.Array:
    ids = lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(vocabulary.tokens) - 1
    tokens = vocabulary.tokens.take(
        np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
    )
    data, offsets = flatten_bytes(tokens)
    end_offsets = offsets[np.cumsum(lists.value_lengths().fill_null(0).to_numpy())]
    texts = np.split(data, end_offsets)[:-1]
    return pa.array(
        (text.tobytes().decode(errors="replace") for text in texts), pa.string()
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pretokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens = config["added_tokens"]
    return (
        model.get("type") == "BPE"
        and pretokenizer.get("type") == "ByteLevel"
        and pretokenizer.get("use_regex", True)
        and not (pretokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(map(model.get, unsupported_options))
        and not any(
            t["single_word"] or t["lstrip"] or t["rstrip"] for t in added_tokens
        )
        and not any(" " in token["content"] for token in added_tokens)
    )


def _split_at_spaces(
    vocabulary: Vocabulary, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Split at guaranteed word boundaries so that pre-tokenization runs only on distinct chunks.

    A boundary is a space followed by a byte that cannot start whitespace or a special token.
    """
    data, offsets = flatten_bytes(texts)
    is_word_start = np.ones(256, bool)
    is_word_start[
        _WHITESPACE_LEAD_BYTES + [token.encode()[0] for token in vocabulary.specials]
    ] = False
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[spaces[is_word_start[data[spaces + 1]] & ~is_boundary[spaces + 1]]] = (
        True
    )
    boundaries = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return chunks, boundaries.searchsorted(offsets)


def _split_words(vocabulary: Vocabulary, chunks: list[str]) -> pa.ListArray:
    batch_text = " ".join(chunks)
    special_tokens = sorted(
        (s for s in vocabulary.specials if s in batch_text), key=len, reverse=True
    )
    special_pattern = regex.compile(f"({'|'.join(map(regex.escape, special_tokens))})")
    pretokenize = _get_pretokenizer(set(batch_text))

    def split_with_special_tokens(chunk: str) -> list[str]:
        pieces = enumerate(special_pattern.split(chunk))
        return [
            word
            for i, piece in pieces
            for word in ([piece] if i % 2 else pretokenize(piece))
        ]

    split_fn = split_with_special_tokens if special_tokens else pretokenize
    return pa.array(
        map(split_fn, chunks), pa.list_(pa.large_string()), size=len(chunks)
    )


def _get_pretokenizer(characters: set[str]) -> Callable[[str], list[str]]:
    """Return a word splitter. Regex engines disagree on which new Unicode characters are letters,
    so chunks with unassigned code points are split by the tokenizers library to match its ids.
    """
    unassigned_chars = {c for c in characters if unicodedata.category(c) == "Cn"}
    if not unassigned_chars:
        return PRETOKENIZE_PATTERN.findall
    splitter = pre_tokenizers.Split(Regex(PRETOKENIZE_PATTERN.pattern), "isolated")

    def pretokenize(chunk: str) -> list[str]:
        if unassigned_chars.isdisjoint(chunk):
            return PRETOKENIZE_PATTERN.findall(chunk)
        return [word for word, _ in splitter.pre_tokenize_str(chunk)]

    return pretokenize


def _concat_list_groups(
    lists: pa.ListArray, group_offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    """Encode each word in place at the start of its buffer slice, then drop the unused slots."""
    data, offsets = flatten_bytes(words)
    ids = vocabulary.byte_ids[data]
    starts = offsets[:-1]
    lengths = np.diff(offsets)
    counts = lengths.copy()
    for token, token_id in vocabulary.specials.items():
        if (word_idx := words.index(token).as_py()) >= 0:
            ids[starts[word_idx]], counts[word_idx] = token_id, 1
    long_word_indices = np.flatnonzero(counts > MAX_SHORT_WORD_BYTES)
    _merge_short_words(vocabulary, ids, starts, counts)
    for word_idx in long_word_indices:
        start = starts[word_idx]
        tokens = _merge_long_word(vocabulary, ids[start : start + counts[word_idx]])
        ids[start : start + len(tokens)], counts[word_idx] = tokens, len(tokens)
    is_used = positions_in_runs(lengths) < np.repeat(counts, lengths)
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), ids[is_used]
    )


def _merge_short_words(
    vocabulary: Vocabulary, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> None:
    """Merge in place, longest words first. Each merge moves a word to the next shorter batch."""
    max_width = min(counts.max(initial=0), MAX_SHORT_WORD_BYTES)
    word_idx = np.zeros(0, np.int64)
    tokens = np.zeros((0, max_width), np.int32)
    ranks = np.zeros((0, max(max_width - 1, 0)), np.int32)
    for width in range(max_width, 1, -1):
        new_idx = np.flatnonzero(counts == width)
        columns = np.arange(width)
        unmerged = ids[starts[new_idx, None] + columns]
        word_idx = np.concatenate([word_idx, new_idx])
        tokens = np.concatenate([tokens, unmerged])
        ranks = np.concatenate(
            [ranks, vocabulary.rank(unmerged[:, :-1], unmerged[:, 1:])]
        )

        merge_pos = ranks.argmin(axis=1)
        min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        done = min_ranks == NO_MERGE
        ids[starts[word_idx[done], None] + columns], counts[word_idx[done]] = (
            tokens[done],
            width,
        )

        active = ~done[:, None]
        tokens = tokens[active & (columns != merge_pos[:, None])].reshape(-1, width - 1)
        ranks = ranks[active & (columns[:-1] != merge_pos[:, None])].reshape(
            len(tokens), width - 2
        )
        word_idx = word_idx[~done]
        merge_pos = merge_pos[~done]
        tokens[np.arange(len(merge_pos)), merge_pos] = vocabulary.merged_ids[
            min_ranks[~done]
        ]
        for adjacent_pos in (merge_pos - 1, merge_pos):
            rows = np.flatnonzero((adjacent_pos >= 0) & (adjacent_pos < width - 2))
            left = adjacent_pos[rows]
            ranks[rows, left] = vocabulary.rank(
                tokens[rows, left], tokens[rows, left + 1]
            )
    ids[starts[word_idx]], counts[word_idx] = tokens.ravel(), 1


def _merge_long_word(vocabulary: Vocabulary, ids: np.ndarray) -> list[int]:
    """Apply BPE merges using a min-heap, since repeatedly scanning a long word is quadratic."""
    tokens, size = ids.tolist(), len(ids)
    ranks = [*vocabulary.rank(ids[:-1], ids[1:]).tolist(), NO_MERGE]
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))
    heap = sorted((rank, pos) for pos, rank in enumerate(ranks))
    while heap[0][0] != NO_MERGE:
        rank, pos = heapq.heappop(heap)
        if ranks[pos] != rank:
            continue
        right = next_pos[pos]
        tokens[pos], tokens[right] = int(vocabulary.merged_ids[rank]), None
        ranks[pos] = ranks[right] = NO_MERGE
        next_pos[pos] = next_pos[right]
        prev_pos[next_pos[pos]] = pos
        for left in (prev_pos[pos], pos):
            if left >= 0 and next_pos[left] < size:
                ranks[left] = int(vocabulary.rank(tokens[left], tokens[next_pos[left]]))
                heapq.heappush(heap, (ranks[left], left))
    return [token for token in tokens if token is not None]
