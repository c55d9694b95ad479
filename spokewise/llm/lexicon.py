"""A weighted lexicon of abusive terms, with matching that handles obfuscated text."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick

# Cyrillic, Greek and other letters that look like Latin letters.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιı",
    "j": "ј",
    "k": "кκ",
    "l": "ӏł",
    "m": "м",
    "n": "η",
    "o": "оοø",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}
# Digits and symbols used in place of letters. "1" can mean "i" or "l", so both normalize to "i".
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "l": "i",
}
STEM_WILDCARD = "*"
# Smoothing term added to the word count, so that short texts cannot reach an extreme density.
PRIOR_WORDS = 20
TOXICITY_THRESHOLD = 0.7

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TABLE = bytes.maketrans(
    "".join(LEET_SUBSTITUTIONS).encode(), "".join(LEET_SUBSTITUTIONS.values()).encode()
)
_WORD_PATTERN = re.compile(r"\w+")


class _NormalizationTable(dict):
    """A translation table that lazily computes and caches each character's normalized form."""

    def __missing__(self, codepoint: int) -> str:
        normalized = unicodedata.normalize("NFKC", chr(codepoint)).casefold()
        visible_chars = (
            _HOMOGLYPH_TO_LATIN.get(c, c)
            for c in normalized
            if unicodedata.category(c) not in ("Mn", "Cf")
        )
        self[codepoint] = "".join(
            c if c.isalnum() or c in LEET_SUBSTITUTIONS else " " for c in visible_chars
        )
        return self[codepoint]


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into case-folded words with homoglyphs mapped to Latin letters.

    Invisible characters and leftover combining marks are removed. Accented letters are preserved,
    since in many languages they distinguish an insult from a harmless word.
    """
    return unicodedata.normalize("NFC", text).translate(_NORMALIZATION_TABLE).split()


def decode_leetspeak(text: str) -> str:
    """Replace leetspeak digits and symbols with letters, preserving character offsets."""
    return text.encode().translate(_LEET_TABLE).decode()


def folded(text: str) -> str:
    """Normalize text to the form used for lexicon terms, with words separated by single spaces."""
    return decode_leetspeak(
        " ".join(_WORD_PATTERN.findall(" ".join(normalize_words(text))))
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, an allowlist of harmless phrases containing them, and a density threshold.

    A term is a word or a phrase. A trailing ``*`` makes it a prefix match.
    """

    weights: Mapping[str, float]
    exceptions: frozenset[str] = frozenset()
    toxic_density: float = 0.01

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        terms_by_pattern = defaultdict(list)
        for term in {*self.weights, *self.exceptions}:
            terms_by_pattern[decode_leetspeak(" ".join(normalize_words(term)))].append(
                term
            )
        automaton = ahocorasick.Automaton()
        for pattern, terms in terms_by_pattern.items():
            automaton.add_word(pattern, (len(pattern), terms))
        automaton.make_automaton()
        return automaton

    def _matches(self, words: list[str]) -> Iterator[tuple[int, int, str]]:
        """Yield ``(start, end, term)`` for each matching term or exception phrase.

        Word boundaries are checked before leetspeak decoding, so ``$`` or ``!`` can end a word.
        """
        padded_text = f" {' '.join(words)} "
        raw_matches = (
            self._automaton.iter(decode_leetspeak(padded_text))
            if len(self._automaton)
            else ()
        )
        for last_index, (length, terms) in raw_matches:
            start, end = last_index + 1 - length, last_index + 1
            if not padded_text[start - 1].isalnum() and any(
                map(str.isalpha, padded_text[start:end])
            ):
                ends_word = not padded_text[end].isalnum()
                yield from (
                    (start, end, t)
                    for t in terms
                    if ends_word or t.endswith(STEM_WILDCARD)
                )

    def hits(self, words: list[str]) -> list[tuple[int, str]]:
        """Return ``(offset, term)`` for each match not starting inside an exception phrase."""
        matches = list(self._matches(words))
        excluded_offsets = {
            i
            for start, end, term in matches
            if term in self.exceptions
            for i in range(start, end)
        }
        return [
            (start, term) for start, _, term in matches if start not in excluded_offsets
        ]

    def density(self, text: str) -> float:
        """Return the smoothed match weight per word, using the maximum weight at each offset."""
        words = normalize_words(text)
        max_weights = defaultdict(float)
        for start, term in self.hits(words):
            max_weights[start] = max(max_weights[start], self.weights[term])
        return sum(max_weights.values()) / (len(words) + PRIOR_WORDS)

    def score(self, text: str) -> float:
        """Return a toxicity score that is 0 with no matches and approaches 1 as density grows.

        The score equals ``TOXICITY_THRESHOLD`` at ``toxic_density``.
        """
        odds = (
            (self.density(text) / self.toxic_density) ** 2
            * TOXICITY_THRESHOLD
            / (1 - TOXICITY_THRESHOLD)
        )
        return odds / (1 + odds)


# Common English insults. Terms that also have a harmless meaning get lower weights.
SEED_LEXICON = Lexicon(
    weights={
        "asshole*": 1.0,
        "bastard": 0.8,
        "bitch*": 1.0,
        "cretin*": 1.0,
        "dumbass*": 1.0,
        "fuck*": 1.0,
        "idiot*": 1.0,
        "imbecile*": 1.0,
        "jerk": 0.5,
        "kill yourself": 2.0,
        "loser": 0.6,
        "moron*": 1.0,
        "piece of shit": 2.0,
        "scum": 0.8,
        "scumbag*": 1.0,
        "shut up": 0.5,
        "stupid": 0.8,
        "trash": 0.4,
    },
    exceptions=frozenset(
        {
            "clown fish",
            "idiot proof",
            "jerk chicken",
            "knee jerk",
            "pond scum",
            "soap scum",
            "take out the trash",
            "trash bag*",
            "trash bin*",
            "trash can",
            "trash collect*",
            "winner and loser",
        }
    ),
)
