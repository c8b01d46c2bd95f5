"""Column expressions for normalizing manually entered text."""

import operator
import re
import unicodedata
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    length,
    lit,
    lower,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    translate,
    trim,
    when,
)

from rehabtally.functions.stats import finite_or_null

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Latin letters whose ASCII equivalent cannot be derived from their Unicode name.
_SPECIAL_LETTER_TO_ASCII = {"ð": "d", "ə": "e", "ʒ": "z", "ʃ": "s"}

# Latin letters that expand to multiple ASCII letters.
_LIGATURES = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "þ": "th",
    "ŋ": "ng",
    "ĳ": "ij",
    "ǳ": "dz",
    "ǉ": "lj",
    "ǌ": "nj",
    "ﬀ": "ff",
    "ﬁ": "fi",
    "ﬂ": "fl",
    "ﬃ": "ffi",
    "ﬄ": "ffl",
    "ﬆ": "st",
}

# Unicode blocks of combining diacritical marks, as half-open code point ranges.
_MARK_BLOCKS = (
    (0x0300, 0x0370),
    (0x1AB0, 0x1B00),
    (0x1DC0, 0x1E00),
    (0x20D0, 0x2100),
    (0xFE20, 0xFE30),
)
_COMBINING_MARKS = "".join(
    chr(code) for block in _MARK_BLOCKS for code in range(*block)
)
_WORD_CHARACTERS = r"\p{L}\p{N}_"
# The first two Unicode planes contain all Latin letters and decimal digits.
_NON_ASCII = "".join(map(chr, range(0x80, 0x20000)))
_NON_ASCII_DIGITS = "".join(filter(str.isdecimal, _NON_ASCII))


def _base_letter(letter: str) -> str | None:
    """Return the base ASCII letter or ligature of a Latin letter, or None for other scripts."""
    base = unicodedata.normalize("NFD", letter.lower())[0]
    name = unicodedata.name(base, "")
    if "LATIN" not in name.split():
        return None
    ascii_form = unicodedata.normalize("NFKD", base).encode("ascii", "ignore").decode()
    words = name.lower().partition(" with ")[0].split()
    spelling = ascii_form or next((word for word in words if len(word) == 1), words[-1])
    ligatures = (
        char
        for char, expansion in _LIGATURES.items()
        if base == char or spelling == expansion
    )
    return _SPECIAL_LETTER_TO_ASCII.get(base) or next(ligatures, spelling[0])


_SINGLE_CHAR_REPLACEMENTS = dict.fromkeys(WHITE_SPACE, " ") | {
    letter: base
    for letter in _NON_ASCII
    if unicodedata.category(letter) in ("Lu", "Ll", "Lt")
    and (base := _base_letter(letter))
}

# Character replacements applied by normalization, other than plain lowercasing.
NORMALIZATION_MAP = dict.fromkeys(_COMBINING_MARKS, "") | {
    character: _LIGATURES.get(base, base)
    for character, base in _SINGLE_CHAR_REPLACEMENTS.items()
}


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive ASCII spaces and trim leading and trailing ones."""
    return trim(regexp_replace(text, "  +", " "))


def normalize_text(text: Column) -> Column:
    """Lowercase text, transliterate Latin letters to ASCII, and collapse and trim whitespace.

    Other scripts are preserved. Almost all values need only a single ``translate``, so ligature
    expansion and space collapsing run only where they could change the result.
    """
    translated = translate(
        text,
        "".join(_SINGLE_CHAR_REPLACEMENTS) + _COMBINING_MARKS,
        "".join(_SINGLE_CHAR_REPLACEMENTS.values()),
    )
    lowercased = expanded = lower(translated)
    for ligature, expansion in _LIGATURES.items():
        expanded = replace(expanded, lit(ligature), lit(expansion))
    use_fast_path = is_ascii(lowercased) & ~lowercased.contains("  ")
    return when(use_fast_path, trim(lowercased)).otherwise(collapse_spaces(expanded))


def remove_words(normalized: Column, words: Sequence[str]) -> Column:
    """Remove whole words from normalized text. The result may be an empty string."""
    if not words:
        return normalized
    alternatives = "|".join(map(re.escape, words))
    word_pattern = (
        f"(^|[^{_WORD_CHARACTERS}])(?:{alternatives})(?![{_WORD_CHARACTERS}])"
    )
    may_match = reduce(operator.or_, (normalized.contains(word) for word in words))
    cleaned = collapse_spaces(regexp_replace(normalized, word_pattern, "$1"))
    return when(may_match, cleaned).otherwise(normalized)


def extract_first_number(text: Column) -> Column:
    """Extract the first sequence of ASCII digits as a double, ignoring sign and fractional part.

    Returns null if there are no digits or the number overflows a double.
    """
    return finite_or_null(regexp_extract(text, "[0-9]+", 0).try_cast("double"))


def normalize_digits(text: Column) -> Column:
    """Convert decimal digits in any script to ASCII."""
    return translate(
        text, _NON_ASCII_DIGITS, "".join(str(int(d)) for d in _NON_ASCII_DIGITS)
    )


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether text is empty or only whitespace. Null input yields null."""
    return ltrim(text, lit(WHITE_SPACE)) == ""


def is_ascii(text: Column) -> Column:
    return octet_length(text) == length(text)
