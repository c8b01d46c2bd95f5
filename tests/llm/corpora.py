"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = {
    "aa": "ta ko mi ru na se lo ki".split(),
    "bb": "sch ung ver ich ach ür st ei".split(),
    "cc": "до ра ми жу ле то ня ск".split(),
}


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    rows = [(doc_id, text, "aa", "web") for doc_id, text in enumerate(texts)]
    return make_df(spark, DOCUMENT_SCHEMA, rows).repartition(3, "doc_id")


def make_edge_case_texts() -> list[str | None]:
    """Return texts covering nulls, blanks, duplicates, whitespace variants and very long input."""
    rng = random.Random(5)
    duplicate_text = generate_text(rng, 120)
    return [
        None,
        "",
        " \t\n",
        "One",
        "one\x0bTWO\x0cthree\r\n",
        "É é no break \x1c \x00 😀 İ",
        "12 34 -- 56",
        "la " * 300,
        "same line\nsame line\n \n \nsame line \n#*$%&|<>",
        duplicate_text,
        duplicate_text,
        duplicate_text.replace(" ", " \n", 3),
        generate_text(rng, 70_000),
    ]
