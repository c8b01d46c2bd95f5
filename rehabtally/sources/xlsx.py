"""Extract cells from XLSX archives, the only workbook loading step Spark cannot do natively.

Cells are returned as raw values. Headers, missing values, types and validation are handled by Spark
in :mod:`rehabtally.sources.workbooks`. This module is pickled by value for executors, so it must
not import the rest of the library.
"""

import io
import posixpath
import string
from collections.abc import Iterator
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa

HEADER_ROW = 1
ROW_SCHEMA = pa.schema(
    {
        "workbook_id": pa.int64(),
        "sheet_row": pa.int32(),
        "error": pa.string(),
        "headers": pa.list_(pa.string()),
        "texts": pa.list_(pa.string()),
        "is_number": pa.list_(pa.bool_()),
    }
)

_ROWS_PER_BATCH = 5_000
_MAX_SHEET_ROW = 1_048_576
_MAX_TREE_BYTES = 4 << 20
_LETTER_VALUES = {
    letter: value for value, letter in enumerate(string.ascii_uppercase, start=1)
}
_EMPTY_CELL = (None, False)

Cells = dict[int, tuple[str, bool]]


def read_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse batches of (workbook_id, content) into the rows of each file's first sheet.

    Each file yields a metadata row with no cells and sheet_row set to ``HEADER_ROW``. If the file
    cannot be fully parsed, this is its only row and contains the error. In data rows, cells are
    aligned with the headers, followed by any cells that have no header.
    """
    rows: list[tuple] = []
    for batch in batches:
        for workbook_id, content in zip(
            batch["workbook_id"].to_pylist(), batch["content"]
        ):
            for row in _read_workbook_rows(content.as_py()):
                rows.append((workbook_id, *row))
                if len(rows) == _ROWS_PER_BATCH:
                    yield pa.record_batch(list(zip(*rows)), schema=ROW_SCHEMA)
                    rows = []
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=ROW_SCHEMA)


def _read_workbook_rows(content: bytes) -> Iterator[tuple]:
    """Yield data rows only if the whole sheet parses. Sheets too large to buffer are read twice."""
    header_cells: Cells = {}
    last_index_by_row: dict[int, int] = {}
    buffered_rows: list[tuple[int, Cells]] = []
    try:
        for index, (row_number, cells) in enumerate(_read_first_sheet(content)):
            last_index_by_row[row_number] = index
            if row_number == HEADER_ROW:
                header_cells = cells
            if index < _ROWS_PER_BATCH:
                buffered_rows.append((row_number, cells))
    except Exception as error:
        # Corrupt archives raise many unrelated exception types; none should block the other files.
        yield HEADER_ROW, f"{type(error).__name__}: {error}", None, None, None
        return
    columns = sorted(header_cells)
    headers = [header_cells[column][0] for column in columns]
    yield HEADER_ROW, None, headers, [], []
    rows = (
        buffered_rows
        if len(buffered_rows) < _ROWS_PER_BATCH
        else _read_first_sheet(content)
    )
    for index, (row_number, cells) in enumerate(rows):
        if row_number != HEADER_ROW and last_index_by_row[row_number] == index:
            aligned_cells = [cells.pop(column, _EMPTY_CELL) for column in columns]
            texts, is_number = zip(*aligned_cells, *cells.values())
            yield row_number, None, headers, texts, is_number


def _read_first_sheet(content: bytes) -> Iterator[tuple[int, Cells]]:
    """Yield (row number, non-empty cells by column number) from the first sheet in tab order."""
    archive = ZipFile(io.BytesIO(content))
    [workbook_path] = _get_related_parts(archive, "", "officeDocument").values()
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    namespace = workbook.tag.removesuffix("workbook")
    sheet_paths = _get_related_parts(archive, workbook_path, "worksheet")
    sheets = workbook.iter(f"{namespace}sheet")
    rel_ids = (
        value
        for sheet in sheets
        for name, value in sheet.items()
        if name.endswith("}id")
    )
    sheet_path = [sheet_paths[rel_id] for rel_id in rel_ids if rel_id in sheet_paths][0]
    shared_strings = [
        _extract_text(element, namespace)
        for path in _get_related_parts(archive, workbook_path, "sharedStrings").values()
        for element in _iter_elements(archive, path, f"{namespace}si")
    ]
    row_number = 0
    for row in _iter_elements(archive, sheet_path, f"{namespace}row"):
        row_number = int(row.get("r", row_number + 1))
        if not HEADER_ROW <= row_number <= _MAX_SHEET_ROW:
            raise ValueError(f"row number {row_number} is outside the sheet")
        if cells := _parse_cells(row, namespace, shared_strings):
            yield row_number, cells


def _get_related_parts(archive: ZipFile, part_path: str, kind: str) -> dict[str, str]:
    """Return the target paths of a part's relationships of type ``kind``, by relationship ID."""
    directory, name = posixpath.split(part_path)
    relationships = ElementTree.fromstring(
        archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
    )
    return {
        rel.get("Id"): posixpath.normpath(
            posixpath.join(directory, rel.get("Target"))
        ).lstrip("/")
        for rel in relationships
        if rel.get("Type", "").endswith(f"/{kind}")
    }


def _iter_elements(
    archive: ZipFile, path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield elements with ``tag``. Large parts are streamed, which is slower but saves memory."""
    if archive.getinfo(path).file_size <= _MAX_TREE_BYTES:
        yield from ElementTree.fromstring(archive.read(path)).iter(tag)
        return
    with archive.open(path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_cells(row: ElementTree.Element, namespace: str, shared: list[str]) -> Cells:
    cells, column = {}, 0
    for cell in row:
        cell_ref = cell.get("r")
        cell_type = cell.get("t", "n")
        column = _parse_column_number(cell_ref) if cell_ref else column + 1
        if cell_type == "inlineStr":
            text = _extract_text(cell[-1], namespace) if len(cell) else None
        else:
            text = cell.findtext(f"{namespace}v")
        if not text or cell_type == "e":
            continue
        if cell_type == "s":
            text = shared[int(text)]
        elif cell_type == "b":
            text = "FALSE" if text == "0" else "TRUE"
        cells[column] = (text, cell_type == "n")
    return cells


def _parse_column_number(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip(string.digits):
        column_number = column_number * 26 + _LETTER_VALUES[letter]
    return column_number


def _extract_text(element: ElementTree.Element, namespace: str) -> str:
    """Extract the text of a plain or rich text string element, excluding phonetic hints."""
    text = element.findtext(f"{namespace}t", "")
    for run in element.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return text
