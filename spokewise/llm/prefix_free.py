"""Prefix-free parsing and suffix sorting based on the parse.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A *trigger* is a string
of ``TRIGGER_BYTES`` bytes whose rolling hash is below a threshold, and a *phrase* extends to the
end of the next trigger. Every suffix of the text is then a phrase suffix followed by a parse
suffix. Only the first ``window`` bytes of each suffix matter, so both are sorted to that depth.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spokewise.llm.runtime import flatten_bytes, positions_in_runs, run_starts

TRIGGER_BYTES = 8
# Mean distances between triggers. Where one spacing leaves too long a gap, fall back to the next.
TRIGGER_SPACINGS = (64, 16, 4)
_HASH_BASE = 0x9E3779B1


@dataclass(frozen=True)
class PrefixFreeParser:
    """Splits texts into content-defined phrases, so equal windows always split the same way."""

    window: int

    def __post_init__(self) -> None:
        if self.window < TRIGGER_BYTES:
            raise ValueError(f"windows must have at least {TRIGGER_BYTES} bytes")

    @property
    def core_bytes(self) -> int:
        """Number of bytes from a phrase's trigger onward that all of its windows contain."""
        return max(self.window // 5, TRIGGER_BYTES)

    def parse(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and trigger offset of each phrase.

        Each window uses its first trigger, so the choice depends only on the window's own bytes. A
        window with no trigger, such as a run of one character, forms its own phrase.
        """
        hashes = _rolling_hashes(np.frombuffer(text, np.uint8))
        unassigned = np.arange(len(text) - self.window + 1)
        window_triggers = unassigned.copy()
        for spacing in TRIGGER_SPACINGS:
            triggers = np.append(np.flatnonzero(hashes < 2**32 // spacing), len(text))
            next_triggers = triggers[triggers.searchsorted(unassigned)]
            in_range = next_triggers - unassigned <= self.window - self.core_bytes
            window_triggers[unassigned[in_range]] = next_triggers[in_range]
            unassigned = unassigned[~in_range]
        starts = run_starts(window_triggers)
        return (
            starts,
            np.diff(starts, append=len(window_triggers)),
            window_triggers[starts],
        )

    def repeated_windows(
        self, contexts: list[bytes], trigger_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the context index and offset of every window that occurs more than once.

        A context is a phrase plus the trailing text that its windows cover, and ``trigger_offsets``
        locates the trigger in each context. Suffixes are sorted by their rank in the dictionary's
        suffix array, then by that of the following parse suffix, making equal windows adjacent.
        """
        pairs = list(zip(contexts, trigger_offsets.tolist(), strict=True))
        phrases = pa.array([text[: pos + TRIGGER_BYTES] for text, pos in pairs])
        phrases = phrases.dictionary_encode()
        dictionary, offsets = flatten_bytes(phrases.dictionary)
        parse_ranks, parse_lcp = _sort_strings(
            [text[pos:] for text, pos in pairs], self.window
        )

        counts = np.array([len(text) - self.window + 1 for text in contexts])
        context_ids = np.repeat(np.arange(len(contexts)), counts)
        starts = positions_in_runs(counts)
        dict_positions = offsets[phrases.indices.to_numpy()][context_ids] + starts
        head = suffix_ranks(dictionary, offsets)[dict_positions]
        tail = parse_ranks[context_ids]
        order = np.argsort(head * len(contexts) + tail)

        ties = np.flatnonzero(head[order[:-1]] == head[order[1:]])
        lower, upper = order[ties], order[ties + 1]
        bytes_to_trigger = trigger_offsets[context_ids[lower]] - starts[lower]
        lcp = bytes_to_trigger + _range_min(parse_lcp, tail[lower], tail[upper])
        is_repeated = np.zeros(len(order), bool)
        is_repeated[lower[lcp >= self.window]] = is_repeated[
            upper[lcp >= self.window]
        ] = True
        return context_ids[is_repeated], starts[is_repeated]


def suffix_ranks(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a generalized inverse suffix array by prefix doubling. Equal suffixes share a rank."""
    lengths = np.diff(offsets)
    remaining = np.repeat(lengths, lengths) - positions_in_runs(lengths)
    ranks, depth = data.astype(np.int64) + 1, 1
    while depth < lengths.max():
        keys = ranks << 32 | np.where(remaining > depth, np.roll(ranks, -depth), 0)
        order = np.argsort(keys)
        ranks[order] = np.cumsum(np.diff(keys[order], prepend=0) > 0)
        depth *= 2
    return ranks


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the Karp-Rabin hash of every ``TRIGGER_BYTES``-byte substring by width doubling."""
    hashes = (data + np.uint32(1)) * np.uint32(_HASH_BASE)
    width = 1
    while width < TRIGGER_BYTES:
        hashes = (
            hashes[:-width] * np.uint32(pow(_HASH_BASE, width, 2**32)) + hashes[width:]
        )
        width *= 2
    return hashes


def _sort_strings(strings: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranks and longest common prefix (LCP) array of strings padded to ``depth``."""
    padded = np.array(strings, f"S{depth}")
    order = np.argsort(padded)
    rows = padded[order].view(np.uint8).reshape(-1, depth)
    differs = rows[1:] != rows[:-1]
    return np.argsort(order), np.where(
        differs.any(axis=1), differs.argmax(axis=1), depth
    )


def _range_min(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the minimum of each non-empty ``values[start:end]``, using a sparse table."""
    minima = np.zeros(len(starts), values.dtype)
    width = 1
    while len(values):
        queries = np.flatnonzero((ends - starts) // width == 1)
        minima[queries] = np.minimum(
            values[starts[queries]], values[ends[queries] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
    return minima
