"""Small input tables covering edge cases. All records are synthetic."""

import math
import random
import unicodedata
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql.types import DoubleType, StructField, StructType

from rehabtally.schema import (
    FEED_SCHEMA,
    REFERRAL_SCHEMA,
    VISIT_SCHEMA,
    WORKBOOK_SCHEMA,
)
from tests.support import write_parquet
from tests.workbook_files import records_to_sheet_rows, build_workbook

START = datetime(2024, 1, 1, 22, tzinfo=UTC)
LINE_MEASURES = ("l_discount", "l_extendedprice", "l_quantity", "l_tax")

_LONG_LIST = ",".join(f"Tanı {i}" for i in range(40))
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
_SPECIAL_CHARS = ("\N{REPLACEMENT CHARACTER}", "\N{GRINNING FACE}")
_VALUES_BY_COLUMN = {
    "age": [None, -1, 0, 18, 19, 30, 44, 45, 60, 71, 120, 121, 900],
    "sex": [None, "", " ", "Kadın", "kadın", "Erkek", "Erkek"],
    "blood_type": [None, "A+", "0-", "a+"],
    "nationality": [
        None,
        "Türkiye",
        "Türkiye",
        "Türkiye ",
        "Libya",
        "Tokelau",
        "Peru",
        "",
    ],
    "conditions": [
        None,
        "",
        " , ",
        "Gut",
        "Gut, GUT,,Gut",
        "Astım,Gut",
        "ASTIM ,",
        _LONG_LIST,
    ],
    "department": [
        None,
        "Bilinmiyor",
        "",
        "El Terapisi",
        "EL TERAPİSİ",
        "Göğüs,Nefes",
        *_SPECIAL_CHARS,
    ],
    "allergies": [None, None, "\t", "Polen", "POLEN, Toz"],
    "diagnoses": [None, None, "", "Diğer", "Bel ağrısı", "bel  agrisi", "x" * 3000],
    "treatment": [
        None,
        "",
        "Sol",
        "SOL DİZ  Ağrısı",
        unicodedata.normalize("NFD", "Diz\xa0Ağrısı\n"),
        "Sağ Diz Ağrısı",
        "Solunum (sol)",
        "Fußgewölbe Øvelse",
        "Массаж Шейный",
    ],
    "sessions_text": [
        None,
        "",
        "on beş",
        "0",
        "-2.5",
        "10+5",
        "12",
        "400",
        *["15 Seans"] * 6,
    ],
    "sites": [None, "Bel,", "Bel, Bel", " Diz\u3000", "diz", ""],
    "minutes_text": [None, "-", "20,5 Dakika", "5", "20 Dakika", "25", "999 dk"],
}


def records(count: int, seed: int) -> list[dict]:
    """Generate records with a hot patient key (a third of rows), duplicates and singleton values."""
    rng = random.Random(seed)
    rows: list[dict] = []
    for i in range(count):
        row = {name: rng.choice(values) for name, values in _VALUES_BY_COLUMN.items()}
        row["patient_id"] = (
            7 if rng.random() < 1 / 3 else rng.choice([None, -5, *range(40)])
        )
        if i % 19 == 0:
            row[rng.choice(["treatment", "diagnoses"])] = f"Özel {seed} {i}"
        if i % 17 == 0:
            row |= {"patient_id": 100 + i, "treatment": "Sabit", "sessions_text": "0"}
            row |= {"conditions": "Gut", "minutes_text": None}
        rows.append(rng.choice(rows) if i % 5 == 4 else row)
    return rows


def make_visits() -> list[dict]:
    return [{"row_id": 3 * i, **row} for i, row in enumerate(records(500, seed=1))]


def make_change_messages() -> list[dict]:
    """Generate out-of-order CDC updates, inserts and deletes, with some duplicate deliveries."""
    rng = random.Random(2)
    rows = []
    for message_id, record in enumerate(records(150, seed=2)):
        entered_at = START + timedelta(hours=rng.choice([0, 1, 2, 3, 30, 200]))
        rows.append(
            {
                "message_id": message_id,
                "row_id": rng.choice(
                    [0, 0, 3 * rng.randrange(60), 5000 + rng.randrange(20)]
                ),
                "entered_at": rng.choice([None, *[entered_at] * 7]),
                "sent_at": entered_at
                + timedelta(hours=rng.choice([-1, 0, 24, 24.001, 300])),
                "voided": rng.choice([None, False, False, False, True]),
                **record,
            }
        )
    rows += rng.sample(rows, 30)
    rng.shuffle(rows)
    return rows


def make_referrals() -> list[dict]:
    return [{"referral_id": i, **row} for i, row in enumerate(records(80, seed=3))]


def make_workbooks() -> list[dict]:
    """Generate workbook uploads: three valid files, one duplicate and three invalid files."""
    valid_files = [
        build_workbook(records_to_sheet_rows(records(60, seed)), shared=seed != 5)
        for seed in (4, 5, 6)
    ]
    contents = [
        *valid_files,
        valid_files[0],
        valid_files[1][:200],
        b"",
        build_workbook([["HastaNo"], [1]]),
    ]
    return [
        {
            "workbook_id": i,
            "file_name": "a.xlsx",
            "uploaded_at": START,
            "content": content,
        }
        for i, content in enumerate(contents, start=10)
    ]


def write(data_dir: Path, empty: bool = False) -> str:
    """Write all input tables to ``data_dir`` as Parquet."""
    rng = random.Random(7)

    def sample_measure() -> float | None:
        edge_value = rng.choice(
            [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 1.0, 1e6]
        )
        return edge_value if rng.random() < 0.2 else rng.lognormvariate(0, 1) - 1

    events = [
        (rng.choice([None, "", "view", "View"]), sample_measure()) for _ in range(300)
    ]
    events += [("constant", 0.1)] * 7 + [("single", 2.0), ("void", None)]
    line_items = [
        (rng.choice([None, 0.1, 0.2]), sample_measure(), sample_measure(), 0.1)
        for _ in range(200)
    ]
    line_item_schema = StructType(
        [StructField(name, DoubleType()) for name in LINE_MEASURES]
    )
    tables = {
        "visits": (VISIT_SCHEMA, make_visits()),
        "branch_visits": (VISIT_SCHEMA, make_visits()[::2]),
        "visit_feed": (FEED_SCHEMA, make_change_messages()),
        "referrals": (REFERRAL_SCHEMA, make_referrals()),
        "workbooks": (WORKBOOK_SCHEMA, make_workbooks()),
        "events": (
            StructType().add("event_type", "string").add("value", "double"),
            events,
        ),
        "lineitem": (line_item_schema, line_items),
    }
    for name, (schema, rows) in tables.items():
        write_parquet(
            data_dir / f"{name}.parquet" / "part-0.parquet",
            schema,
            [] if empty else rows,
        )
    return str(data_dir)
