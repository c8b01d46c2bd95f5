"""Helpers for building XLSX test files."""

import io
from collections.abc import Sequence
from typing import NamedTuple
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile, ZipInfo

from rehabtally.schema import SHEET_HEADERS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


class RawCell(NamedTuple):
    """A cell defined by its type attribute and inner XML."""

    kind: str
    xml: str


def records_to_sheet_rows(records: Sequence[dict]) -> list[list]:
    return [
        list(SHEET_HEADERS),
        *([r.get(c) for c in SHEET_HEADERS.values()] for r in records),
    ]


def build_workbook(rows: Sequence[Sequence] | str, shared: bool = True) -> bytes:
    """Build an XLSX file whose first sheet contains ``rows``, given as values or raw XML.

    A draft sheet is stored before it in the archive.
    """
    shared_strings: list[str] = []

    def build_cell_xml(address: str, value: object) -> str:
        if isinstance(value, str):
            text = f'<t xml:space="preserve">{escape(value)}</t>'
            shared_strings.append(text)
            shared_cell = RawCell("s", f"<v>{len(shared_strings) - 1}</v>")
            value = shared_cell if shared else RawCell("inlineStr", f"<is>{text}</is>")
        elif not isinstance(value, RawCell):
            value = RawCell("n", f"<v>{value}</v>")
        return f'<c r="{address}" t="{value.kind}">{value.xml}</c>'

    def build_row_xml(row_number: int, values: Sequence) -> str:
        cells = (
            build_cell_xml(f"{_to_column_letters(i)}{row_number}", v)
            for i, v in enumerate(values)
            if v is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>' if values else ""

    sheet_data = (
        rows
        if isinstance(rows, str)
        else "".join(build_row_xml(*r) for r in enumerate(rows, start=1))
    )
    relationships = {
        "draft": "worksheet worksheets/sheet1.xml",
        "main": "worksheet /xl/worksheets/b.xml",
    }
    parts = {
        "_rels/.rels": _build_relationships_xml(
            {"book": "officeDocument xl/workbook.xml"}
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>'
            '<sheet name="Records" sheetId="2" r:id="main"/>'
            '<sheet name="Draft" sheetId="1" r:id="draft"/></sheets></workbook>'
        ),
        "xl/worksheets/sheet1.xml": _build_sheet_xml(
            build_row_xml(1, [1]) + build_row_xml(2, [2])
        ),
        "xl/worksheets/b.xml": _build_sheet_xml(sheet_data),
    }
    if shared:
        relationships["strings"] = "sharedStrings sharedStrings.xml"
        items = "".join(f"<si>{text}</si>" for text in shared_strings)
        parts["xl/sharedStrings.xml"] = f'<sst xmlns="{_SPREADSHEET_NS}">{items}</sst>'
    parts["xl/_rels/workbook.xml.rels"] = _build_relationships_xml(relationships)
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name, text in parts.items():
            archive.writestr(ZipInfo(name), text, ZIP_DEFLATED)
    return buffer.getvalue()


def _build_sheet_xml(rows: str) -> str:
    return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'


def _build_relationships_xml(relationships: dict[str, str]) -> str:
    template = (
        f'<Relationship Id="{{}}" Type="{_DOCUMENT_RELS_NS}/{{}}" Target="{{}}"/>'
    )
    entries = "".join(
        template.format(rel_id, *rel.split()) for rel_id, rel in relationships.items()
    )
    return f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{entries}</Relationships>'


def _to_column_letters(index: int) -> str:
    return (_to_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
