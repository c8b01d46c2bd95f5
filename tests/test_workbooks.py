"""Test workbook ingestion. All records and corrupt files are synthetic."""

import pytest

from rehabtally.jobs.extra_columns import collapse_workbooks
from rehabtally.jobs.ingest import ingest_workbooks
from rehabtally.plans.uploads import audit_workbooks, infer_schema, with_row_id
from rehabtally.queries import reports
from rehabtally.schema import KEY_HEADERS, RECORD_COLUMNS, SHEET_HEADERS
from rehabtally.sources import workbooks as sheets
from rehabtally.sources.tables import read_published
from rehabtally.sources.workbook_folder import read_workbook_files
from tests import odd_tables
from tests.support import make_df, collect_sorted_tuples
from tests.workbook_files import RawCell, records_to_sheet_rows, build_workbook

KEY_COLUMNS = list(KEY_HEADERS)


def make_uploads_df(spark, *contents):
    return make_df(
        spark, "workbook_id bigint, content binary", enumerate(contents, start=1)
    )


def load(spark, *contents):
    return sheets.get_accepted_records(
        sheets.parse_workbooks(make_uploads_df(spark, *contents))
    )


@pytest.mark.parametrize(("shared", "count"), [(True, 60), (False, 60), (False, 6000)])
def test_records_round_trip_through_workbook(spark, shared, count):
    records = odd_tables.records(count, seed=8)
    loaded_df = load(
        spark, build_workbook(records_to_sheet_rows(records), shared)
    ).sort("sheet_row")
    expected = [
        {name: None if v == "" else v for name, v in row.items()} for row in records
    ]
    assert loaded_df.select(*RECORD_COLUMNS).toArrow().to_pylist() == expected


def test_headers_match_exactly_in_any_order_and_first_duplicate_is_used(spark):
    padding = [None] * 30
    headers = ["TedaviSuresi", "yas", *padding, "TedaviAdi", "HastaNo", "TedaviAdi"]
    loaded_df = load(
        spark, build_workbook([headers, [15, 40, *padding, "first", 7, "second"]])
    )
    assert collect_sorted_tuples(
        loaded_df, "patient_id", "age", "treatment", "sessions_text"
    ) == [(7, None, "first", "15")]


def test_row_is_loaded_if_any_cell_is_non_null(spark):
    error_cell = RawCell("e", "<v>#DIV/0!</v>")
    rows = [
        KEY_COLUMNS,
        [],
        ["NULL", "", error_cell],
        [None, None, None, None, "stray"],
        [None, " NA", "n/a"],
    ]
    loaded_df = load(spark, build_workbook(rows))
    assert collect_sorted_tuples(
        loaded_df, "sheet_row", "treatment", "sessions_text"
    ) == [
        (4, None, None),
        (5, " NA", None),
    ]


def test_integer_columns_accept_whole_numbers_and_digit_strings(spark):
    valid_cells = {
        -1: -1,
        54.0: 54,
        "007": 7,
        RawCell("n", "<v>1E3</v>"): 1000,
        2**53 + 1: 2**53 + 1,
    }
    invalid_cells = [
        54.5,
        "-1",
        "54.0",
        " 5",
        "5\n",
        "٣",
        "9" * 25,
        1e30,
        RawCell("b", "<v>1</v>"),
    ]
    content = build_workbook(
        [KEY_COLUMNS, *([cell] for cell in [*valid_cells, *invalid_cells])]
    )
    ids = [
        row[1]
        for row in collect_sorted_tuples(
            load(spark, content), "sheet_row", "patient_id"
        )
    ]
    assert ids == [*valid_cells.values(), *[None] * len(invalid_cells)]
    assert audit_workbooks(make_uploads_df(spark, content)).first().n_bad_cells == len(
        invalid_cells
    )


def test_parses_rich_text_formulas_and_cells_without_an_address(spark):
    header = "".join(f'<c t="str"><v>{name}</v></c>' for name in KEY_COLUMNS)
    runs = "<r><rPr><b/></rPr><t>Sol </t></r><r><t>Diz</t></r><rPh><t>hint</t></rPh>"
    cells = f'<c><f>3+4</f><v>7</v></c><c t="inlineStr"><is>{runs}</is></c><c/>'
    loaded_df = load(spark, build_workbook(f"<row>{header}</row><row>{cells}</row>"))
    assert collect_sorted_tuples(loaded_df, "sheet_row", "patient_id", "treatment") == [
        (2, 7, "Sol Diz")
    ]


def test_audit_and_quarantine_agree_on_every_file(spark, either_scale, output):
    valid = build_workbook(records_to_sheet_rows([{"patient_id": 1, "age": "old"}]))
    truncated_sheet = build_workbook('<row r="1"><c><v>1</v></c></row><row')
    headers_in_row_two = build_workbook([[], KEY_COLUMNS, [1]])
    contents = [
        valid,
        b"",
        b"a;b",
        valid[:-40],
        truncated_sheet,
        headers_in_row_two,
        valid,
        b"",
    ]
    uploads_df = make_uploads_df(
        spark, *contents, build_workbook([["Yas", *KEY_COLUMNS[::-1]]])
    )
    audit_rows = audit_workbooks(uploads_df).sort("workbook_id").collect()
    assert [row[1:2] + row[3:] for row in audit_rows] == [
        ("ok", 1, 1, 1),
        *(("unreadable", None, None, workbook_id) for workbook_id in (2, 3, 4, 5)),
        ("missing_key_header", 2, 0, 6),
        ("ok", 1, 1, 1),
        ("unreadable", None, None, 2),
        ("ok", 0, 0, 9),
    ]
    assert [row.missing_headers for row in audit_rows[-3:]] == [
        "",
        None,
        ",".join(sorted(SHEET_HEADERS.keys() - {"Yas", *KEY_COLUMNS})),
    ]
    result = ingest_workbooks(uploads_df, output)
    reasons = dict(collect_sorted_tuples(result.quarantine, "workbook_id", "reason"))
    assert collect_sorted_tuples(result.records, "workbook_id") == [(1,), (7,)]
    assert collect_sorted_tuples(result.accepted_files) == [
        (1, 1, 1),
        (7, 1, 1),
        (9, 0, 0),
    ]
    assert list(reasons) == [2, 3, 4, 5, 6, 8] and all(reasons.values())
    assert reasons[6] == "Row 1 lacks HastaNo, TedaviAdi, TedaviSuresi"


def test_infers_merged_schema_across_files(spark):
    first = build_workbook(
        [["id", "dose", "note", "NA", "id"], [54.0, 1, 5, 1, "x"], ["12", "nan"]]
    )
    second = build_workbook([["note", "dose", "spare", "id"], ["-3", 0.5, None, -1]])
    assert collect_sorted_tuples(
        infer_schema(make_uploads_df(spark, first, second, b"junk"))
    ) == [
        ("dose", 2, 2, 2, "double"),
        ("id", 2, 3, 3, "bigint"),
        ("note", 2, 2, 1, "string"),
        ("spare", 1, 0, 0, None),
    ]


def test_directory_read_includes_empty_files(spark, tmp_path):
    for name, content in {
        "003.xlsx": b"abc",
        "12.xlsx": b"",
        "notes.txt": b"x",
    }.items():
        (tmp_path / name).write_bytes(content)
    assert collect_sorted_tuples(read_workbook_files(spark, str(tmp_path))) == [
        (3, "003.xlsx", b"abc", None),
        (12, "12.xlsx", b"", None),
    ]


def test_every_file_in_directory_is_accepted_or_quarantined(spark, tmp_path, output):
    for name in ("3.xlsx", "003.xlsx", "4.XLSX", "_5.xlsx"):
        (tmp_path / name).write_bytes(build_workbook([KEY_COLUMNS, [1]]))
    (tmp_path / "6.xlsx").touch()
    result = ingest_workbooks(read_workbook_files(spark, str(tmp_path)), output)
    (hashed_id, _), *parsed_id_rows = collect_sorted_tuples(
        result.records, "workbook_id", "sheet_row"
    )
    assert (
        hashed_id < 0
        and parsed_id_rows == [(3, 2), (4, 2)]
        and result.accepted_files.count() == 3
    )
    id_collision, empty_file = collect_sorted_tuples(
        result.quarantine, "file_name", "status", "reason"
    )
    assert id_collision == (
        "003.xlsx",
        "clashing_id",
        "Its name gives the same id as 3.xlsx",
    )
    assert empty_file[:2] == ("6.xlsx", "unreadable")


def test_extra_columns_are_typed_across_files_and_aggregated(
    spark, either_scale, output
):
    extra_headers = ["Kilo", "Oda.No", "kilo", "Kilo", "NA"]
    first = [[*KEY_COLUMNS, *extra_headers], [1, "Diz", "15", 70.5, 7, "b", 9, "x"]]
    second = [
        ["Oda.No", "Kilo", *KEY_COLUMNS],
        ["7a", "80", 1, "diz", "15"],
        ["7a", 90, 1, "diz", "10"],
    ]
    rejected = [["Kilo"], ["heavy"]]
    files = enumerate(map(build_workbook, (first, second, rejected)))
    extras_df = collapse_workbooks(
        make_df(spark, "workbook_id long, content binary", files), output
    )
    assert [row[2:] for row in collect_sorted_tuples(extras_df)] == [
        (10, "Kilo", 1, 90, None),
        (10, "Oda.No", 1, None, "7a"),
        (15, "Kilo", 2, 75.25, None),
        (15, "Oda.No", 2, None, "7"),
        (15, "kilo", 1, None, "b"),
    ]
    columns = ("sessions", "extra_kilo", "extra_oda_no", "extra_kilo_")
    episodes, courses = (
        read_published(spark, output, name) for name in ("episodes", "courses")
    )
    assert collect_sorted_tuples(episodes, *columns) == [
        (10, 90, "7a", None),
        (15, 75.25, "7", "b"),
    ]
    assert collect_sorted_tuples(courses, *columns) == [(40 / 3, 240.5 / 3, "7a", "b")]


def test_files_with_non_numeric_names_are_loaded_or_quarantined(
    spark, tmp_path, output
):
    (tmp_path / "march.xlsx").write_bytes(build_workbook([KEY_COLUMNS, [1]]))
    (tmp_path / "a+b 100%.xlsx").write_bytes(b"abc")
    assert read_workbook_files(spark, str(tmp_path / "march.xlsx")).count() == 1
    result = ingest_workbooks(read_workbook_files(spark, str(tmp_path)), output)
    assert result.records.filter("workbook_id < 0").count() == 1
    assert collect_sorted_tuples(result.quarantine, "file_name") == [("a+b 100%.xlsx",)]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert read_workbook_files(spark, str(tmp_path)).isEmpty()


def test_row_ids_are_unique_and_ordered_by_workbook_and_row(spark, either_scale):
    keys = [
        (workbook_id, row)
        for workbook_id in (-(2**62), 1, 2, 3, 2**62, 2**62 + 1)
        for row in (2, 900)
    ]
    rows = [(*key, index) for index, key in enumerate(keys)]
    actual = collect_sorted_tuples(
        with_row_id(make_df(spark, "workbook_id bigint, sheet_row int, n int", rows))
    )
    assert [index for _, index in actual] == list(range(len(keys)))
    assert len({row_id for row_id, _ in actual}) == len(keys)


@pytest.mark.parametrize("folder", ["medium_dir", "empty_dir"])
def test_upload_queries_are_consistent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    audit_rows = reports.workbook_validation(spark, data_dir).collect()
    record_counts_df = (
        reports.workbook_ingest(spark, data_dir).groupBy("workbook_id").count()
    )
    file_counts = dict(
        collect_sorted_tuples(
            reports.workbook_schema_inference(spark, data_dir), "header", "n_files"
        )
    )
    assert dict(collect_sorted_tuples(record_counts_df)) == {
        row.workbook_id: row.n_records
        for row in audit_rows
        if row.status == "ok" and row.n_records
    }
    readable = [row for row in audit_rows if row.status != "unreadable"]
    assert file_counts.get("Yas", 0) == sum(
        "Yas" not in row.missing_headers for row in readable
    )
