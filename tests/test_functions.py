import math
import re
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rehabtally.functions import lists, stats
from rehabtally.functions.categories import bin_right_closed, recode
from rehabtally.functions.text import (
    extract_first_number,
    normalize_text,
    is_blank,
    remove_words,
    strip,
)
from tests.support import make_df


def apply(spark, function, values, data_type="string"):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(function(col("x"))).collect()]


def assert_cases(spark, function, cases, data_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, data_type))) == cases


def test_normalize_text_folds_latin_to_ascii_and_preserves_other_scripts(spark):
    cases = {
        " DİZ\xa0\tAğrısı\n": "diz agrisi",
        "IŞIK": "isik",
        "FUẞ Straße Æ ǽ Œ Ø Ł Đ ﬁ": "fuss strasse ae ae oe o l d fi",
        "Việt": "viet",
        "Шейный 按摩 किताब": "шейный 按摩 किताब",
        "a\u1dc4 v\u20d7 ⱥ ﬆ ﬅ ǅ Ə ɐ Ｗ ſ \N{ANGSTROM SIGN}": "a v a st st dz e a w s a",
        "   ": "",
        None: None,
    }
    assert_cases(spark, normalize_text, cases)


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.text("aZ5_,-çÇğİıIöŞüÉßÆøŁđ \t\n\xa0\N{EM SPACE}"), min_size=30, max_size=60
    )
)
def test_normalize_text_matches_unicode_decomposition(spark, texts):
    translation_table = str.maketrans(
        {"ı": "i", "ß": "ss", "æ": "ae", "ø": "o", "ł": "l", "đ": "d"}
    )

    def normalize_in_python(text):
        decomposed = unicodedata.normalize("NFD", re.sub(r"\s+", " ", text.lower()))
        return (
            decomposed.translate(translation_table)
            .encode("ascii", "ignore")
            .decode()
            .strip()
        )

    both_forms = texts + [unicodedata.normalize("NFD", text) for text in texts]
    assert (
        apply(spark, normalize_text, both_forms)
        == [normalize_in_python(text) for text in texts] * 2
    )


def test_remove_words_matches_only_whole_words(spark):
    cases = {
        "sol diz sol sol agrisi": "diz agrisi",
        "solunum konsol": "solunum konsol",
        "sol_diz sol2 жsol \U00020000sol": "sol_diz sol2 жsol \U00020000sol",
        "diz (sol)": "diz ()",
        "sag omuz": "sag omuz",
        "sol": "",
        None: None,
    }
    assert_cases(spark, lambda text: remove_words(text, ["sol"]), cases)


def test_extract_first_number_parses_only_first_ascii_digit_sequence(spark):
    cases = {
        "15 Seans": 15,
        "10-12": 10,
        "-2.5": 2,
        "Seans:\n007": 7,
        "00": 0,
        "9" * 30: 1e30,
    }
    cases["1" + "0" * 308] = 1e308
    assert_cases(
        spark,
        extract_first_number,
        cases | dict.fromkeys(["٣", "", None, "9" * 400 + " 5"]),
    )


def test_strip_and_is_blank_handle_unicode_whitespace(spark):
    assert_cases(
        spark, strip, {"\xa0 a b\t\n": "a b", "\N{IDEOGRAPHIC SPACE}": "", None: None}
    )
    assert_cases(spark, is_blank, {"": True, "\xa0\n": True, " a": False, None: None})


def test_list_functions_parse_comma_separated_values(spark):
    text = "A, A,,A"
    assert_cases(spark, lists.count_items, {text: 3, " ,\xa0": 0, "a\nb": 1, None: 0})
    assert_cases(
        spark,
        lists.split_items,
        {text: ["A", " A", "", "A"], "A,": ["A", ""], None: None},
    )
    assert_cases(
        spark, lambda c: lists.split_items(c, "none"), {"": [""], None: ["none"]}
    )
    assert_cases(spark, lists.distinct_items, {text: ["A", " A"], " ": [" "], None: []})
    assert_cases(
        spark,
        lists.normalized_items,
        {text: ["a"], " Ş  x ,\t, s x,": ["s x"], None: []},
    )


def test_bins_are_right_closed(spark):
    cases = {0.0: None, 18.0: "low", 18.5: "high", 30.0: "high", 31.0: None, None: None}
    assert_cases(
        spark,
        lambda age: bin_right_closed(age, [0, 18, 30], ["low", "high"]),
        cases,
        "double",
    )


def test_recode_uses_default_for_unmapped_and_null_values(spark):
    cases = {"a": "vowel", "A": "other", None: "other"}
    assert_cases(
        spark, lambda value: recode(value, {"vowel": ["a", "e"]}, "other"), cases
    )


def test_finite_or_null_replaces_nan_and_infinities_with_null(spark):
    values = [1.5, math.nan, math.inf, -math.inf, None]
    assert apply(spark, stats.finite_or_null, values, "double") == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_tail_probabilities_match_closed_forms(spark):
    def approx_relative(values):
        return pytest.approx(values, rel=1e-10, abs=0)

    *normal_p_values, null_p_value = apply(
        spark, stats.normal_p, [-1.0, 1.96, 30.0, 40.0, None], "double"
    )
    assert normal_p_values == approx_relative(
        [1, math.erfc(1.96 / 2**0.5), math.erfc(30 / 2**0.5), 0]
    )
    assert null_p_value is None
    chi_square_p_values = apply(
        spark, lambda h: stats.chi_square_p(h, lit(2)), [0.0, 6.0, 900.0], "double"
    )
    assert chi_square_p_values == approx_relative([1, math.exp(-3), math.exp(-450)])
    correlation_p_values = apply(
        spark, lambda r: stats.correlation_p(r, lit(4)), [0.0, -0.3, 1.0], "double"
    )
    assert correlation_p_values == approx_relative([1, 0.7, 0])
