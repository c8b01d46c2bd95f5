import unicodedata

from rehabtally.operators.transliterate import transliterate
from rehabtally.plans.grains import to_romanized_episodes
from rehabtally.queries.records import transliterate_all_scripts
from rehabtally.schema import VISIT_SCHEMA
from tests import odd_tables
from tests.support import make_df, collect_sorted_tuples


def test_transliteration_matches_romanized_spellings(spark):
    cases = {
        "Массаж  Спины": "massazh spiny",
        "MASSAZH spiny": "massazh spiny",
        "Γόνατο": "gonato",
        "按摩": "anmo",
        "Diz – 90° “Ağrı”": 'diz - 90deg "agri"',
        "el \U0001f600 bileği": "el u1f600 bilegi",
        "マッサージ きょう ﾘﾊﾋﾞﾘ": "massaji kyou rihabiri",
        "किताब व्यायाम": "kitaba vyayama",
        "마사지": "masaji",
        "ΏΜΟΥ": "omou",
        "Шейный Лёгких": "sheinyi liogkikh",
        "Müalicə ↑ ↓ £5 ١٥ 3×10": "mualice up down ps5 15 3x10",
        "ー": "u30fc",
        "": "",
        None: None,
    }
    cases |= {unicodedata.normalize("NFD", text): cases[text] for text in cases if text}
    df = make_df(spark, "typed string, text string", [(text, text) for text in cases])
    assert dict(collect_sorted_tuples(transliterate(df, ["text"]))) == cases


def test_letters_and_symbols_are_not_dropped_and_distinct_names_do_not_collide(spark):
    chars = [chr(code_point) for code_point in range(0x80, 0x20000, 23)]
    chars = [char for char in chars if unicodedata.category(char)[0] in "LS"]
    names = ["ព្យាបាល", "ខ្នង", "ນວດ", "ເຂົ່າ", "བསྐུ་མཉེ", "སྒལ་པ"]
    df = make_df(
        spark, "typed string, text string", [(text, text) for text in chars + names]
    )
    transliterated = dict(collect_sorted_tuples(transliterate(df, ["text"])))
    assert all(text and text.isascii() for text in transliterated.values())
    assert len({transliterated[name] for name in names}) == len(names)


def test_course_entered_in_two_scripts_merges_into_one_episode(spark):
    entries = [
        ("Сол Массаж Спины", "١٥"),
        ("MASSAZH spiny", "１５ Seans"),
        ("MASSAZH spiny", "15"),
    ]
    rows = [
        {"patient_id": 1, "treatment": name, "sessions_text": sessions}
        for name, sessions in entries
    ]
    [episode] = to_romanized_episodes(make_df(spark, VISIT_SCHEMA, rows)).collect()
    assert episode[:5] == (1, "massazh spiny", 15, "MASSAZH spiny", 3)
    assert episode.sessions_text == "15"


def test_transliteration_preserves_records_and_outputs_ascii(spark, odd_dir):
    actual = (
        transliterate_all_scripts(spark, odd_dir).sort("row_id").toArrow().to_pylist()
    )
    for row, source_row in zip(actual, odd_tables.make_visits(), strict=True):
        assert all(
            (row[name] is None) == (source_row[name] is None) for name in source_row
        )
        assert all(value.isascii() for value in row.values() if isinstance(value, str))
