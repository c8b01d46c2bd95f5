"""Transliterate text in any script to ASCII.

Spark collects the table's distinct characters, a set bounded by Unicode regardless of table size.
Each character is mapped using ICU, which ships with Spark, falling back to its Unicode name. Tasks
then transliterate whole strings, using Python only for those still non-ASCII after normalization.
"""

import re
import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    regexp_extract_all,
    when,
)

from rehabtally.functions.text import (
    NORMALIZATION_MAP,
    normalize_text,
    is_ascii,
    collapse_spaces,
)
from rehabtally.operators import romanize
from rehabtally.operators.romanize import DOUBLING, GLIDE, INHERENT_VOWEL, OWN_VOWEL

cloudpickle.register_pickle_by_value(romanize)

# Conventional romanizations of Cyrillic letters that ICU would map to a single accented letter.
_CYRILLIC = {
    "ё": "io",
    "ж": "zh",
    "й": "i",
    "х": "kh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ю": "iu",
    "я": "ia",
}
# Symbols that are meaningful in clinical notes and that ICU leaves unchanged.
_SYMBOLS = {
    "°": "deg",
    "×": "x",
    "≤": "<=",
    "≥": ">=",
    "↑": "up",
    "↓": "down",
    "€": "eur",
    "£": "ps",
    "₺": "tl",
}
# Kana that lengthen the consonant after them or the vowel before them.
_KANA = {"っ": DOUBLING, "ッ": DOUBLING, "ー": ""}

_ICU_TRANSFORM = "Any-Latin; Latin-ASCII; Lower"
_INDIC_SCRIPTS = range(0x0900, 0x0D80)
_UNICODE_NAME_SOUND = re.compile(
    r"(?:LETTER|VOWEL SIGN|VOWEL|SYLLABLE) (?:SMALL |FINAL )?-?([A-Z]+)"
)
_VIRAMA_CLASS = 9
_PAGE_SIZE = 128
# Characters below this code point make up most text. They are always mapped, so scans skip them.
_COMMON_CODE_POINT_LIMIT = 0x180
_FOLDING_TABLE = str.maketrans(NORMALIZATION_MAP)


def transliterate(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Normalize text columns and romanize the values that remain non-ASCII.

    Composed and decomposed Unicode forms give the same result.
    """
    translation_table = _build_translation_table(
        df.sparkSession, _collect_alphabet(df, columns)
    )
    romanize_text = romanize.romanize

    @arrow_udf("string")
    def romanize_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        romanized = [
            romanize_text(text, translation_table)
            for text in encoded.dictionary.to_pylist()
        ]
        return pa.array(romanized, pa.string()).take(encoded.indices)

    normalized_df = df.withColumns(
        {f"_folded_{name}": normalize_text(col(name)) for name in columns}
    )
    output_columns = {}
    for name in columns:
        non_ascii_text = when(~is_ascii(col(f"_folded_{name}")), col(name))
        output_columns[name] = coalesce(
            collapse_spaces(romanize_udf(non_ascii_text)), f"_folded_{name}"
        )
    return normalized_df.withColumns(output_columns).select(*df.columns)


def _collect_alphabet(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Collect the characters that can occur in the columns after normalization.

    These lie near the input characters, so whole pages of code points are included.
    """
    uncommon_pattern = lit(f"[^\\x00-\\x{{{_COMMON_CODE_POINT_LIMIT - 1:x}}}]")
    matches = regexp_extract_all(concat_ws("", *columns), uncommon_pattern, 0)
    chars = "".join(c for (c,) in df.select(explode(matches)).distinct().collect())
    chars += "".join(map(chr, range(_COMMON_CODE_POINT_LIMIT)))
    pages = {
        ord(c) // _PAGE_SIZE for c in chars + romanize.normalize_unicode(chars)
    } - {0}
    return [
        chr(page * _PAGE_SIZE + offset)
        for page in pages
        for offset in range(_PAGE_SIZE)
    ]


def _build_translation_table(
    spark: SparkSession, alphabet: Sequence[str]
) -> dict[int, str]:
    icu = spark._jvm.com.ibm.icu.text.Transliterator.getInstance(_ICU_TRANSFORM)
    icu_outputs = icu.transliterate("\n".join(alphabet)).split("\n")
    pairs = zip(alphabet, icu_outputs, strict=True)
    char_map = {
        char: _transliterate_character(char, latin.translate(_FOLDING_TABLE))
        for char, latin in pairs
    }
    return str.maketrans(char_map | NORMALIZATION_MAP | _CYRILLIC | _SYMBOLS | _KANA)


def _transliterate_character(character: str, icu_output: str) -> str:
    """Return a character's romanization with context markers, or the character if it has none."""
    name = unicodedata.name(character, "")
    category = unicodedata.category(character)
    sound_match = _UNICODE_NAME_SOUND.search(name)
    if category == "Nd":
        return str(int(character))
    if icu_output.isascii():
        romanized = icu_output
    elif sound_match:
        romanized = sound_match[1].lower()
    else:
        romanized = "" if category in ("Mn", "Mc", "Me", "Cf") else character
    if romanized.startswith("~") and category == "Lo":
        return GLIDE + romanized[1:]
    if ord(character) in _INDIC_SCRIPTS or not icu_output.isascii():
        if unicodedata.combining(character) == _VIRAMA_CLASS:
            return OWN_VOWEL
        if "VOWEL SIGN" in name:
            return OWN_VOWEL + romanized
        if re.fullmatch("[^aeiou]+a", romanized):
            return OWN_VOWEL * ("SUBJOINED" in name) + romanized[:-1] + INHERENT_VOWEL
    return romanized
