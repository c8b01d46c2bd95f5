"""Romanize a string to ASCII using a per-character translation table.

Some characters are context-dependent. Their table entries contain one of the markers below, which
regex rules resolve after the whole string is translated. This module is pickled by value for the
executors, so it must not import the rest of the library.
"""

import re
import unicodedata
from collections.abc import Mapping

# The markers are lone surrogates, which never occur in valid text.
INHERENT_VOWEL, OWN_VOWEL, DOUBLING, GLIDE = map(chr, range(0xD800, 0xD804))

_RULES = [
    # An Indic consonant has an inherent "a" unless a vowel sign or a virama follows.
    (re.compile(f"{INHERENT_VOWEL}?{OWN_VOWEL}"), ""),
    (re.compile(INHERENT_VOWEL), "a"),
    # A small kana replaces the vowel before it, and a small tsu doubles the next consonant.
    (re.compile(f"(sh|ch|j)i{GLIDE}y?"), r"\1"),
    (re.compile(f"(?:(?<=[a-z])[aeiou])?{GLIDE}"), ""),
    (re.compile(f"{DOUBLING}([a-z]?)"), r"\1\1"),
]
_NON_ASCII = re.compile(r"[^\x00-\x7f]")
_HANGUL = re.compile(r"[\uac00-\ud7a3]+")
# Thai and Lao write these vowels before the consonant that they follow in speech.
_LEADING_VOWEL = re.compile(
    r"([\u0e40-\u0e44\u0ec0-\u0ec4])([\u0e01-\u0e2e\u0e81-\u0eae])"
)
_GREEK_DIPHTHONG = re.compile("(?<=[αεο])[υύ]")


def normalize_unicode(text: str) -> str:
    """Apply NFKC normalization, convert to lowercase and decompose Hangul syllables into jamo."""
    composed = unicodedata.normalize("NFKC", text).lower()
    return _HANGUL.sub(lambda match: unicodedata.normalize("NFD", match[0]), composed)


def romanize(text: str, translation_table: Mapping[int, str]) -> str:
    """Convert text to ASCII, escaping unmapped characters as code points so they are not lost."""
    text = _GREEK_DIPHTHONG.sub(
        "u", _LEADING_VOWEL.sub(r"\2\1", normalize_unicode(text))
    )
    romanized = text.translate(translation_table)
    for pattern, replacement in _RULES:
        romanized = pattern.sub(replacement, romanized)
    if not romanized.strip():
        romanized = text
    return _NON_ASCII.sub(lambda match: f"u{ord(match[0]):04x}", romanized)
