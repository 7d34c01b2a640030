"""Helpers for building small xlsx files in tests."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape, quoteattr

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIP_TYPES_URI = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

Cell = str | float | None


def column_letters(column_index: int) -> str:
    quotient, remainder = divmod(column_index, 26)
    return (column_letters(quotient - 1) if quotient else "") + chr(
        ord("A") + remainder
    )


def build_sheet_xml(rows: Sequence[Sequence[Cell]]) -> str:
    """Serialize rows of inline strings and numbers to XML, omitting ``None`` cells."""

    def build_cell_xml(value: Cell, address: str) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def build_row_xml(row_number: int, values: Sequence[Cell]) -> str:
        cells = (
            build_cell_xml(value, f"{column_letters(i)}{row_number}")
            for i, value in enumerate(values)
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    return "".join(
        build_row_xml(row_number, values) for row_number, values in enumerate(rows, 1)
    )


def build_xlsx(sheets: Mapping[str, str], shared_strings: Sequence[str] = ()) -> bytes:
    """Build a workbook from each sheet's row XML. Sheet files are numbered in reverse tab order."""
    sheet_paths = {
        name: f"worksheets/sheet{len(sheets) - i}.xml" for i, name in enumerate(sheets)
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="id{i}"/>' for i, name in enumerate(sheets)
    )
    strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
    parts = {
        "_rels/.rels": _build_relationships_xml(
            [("officeDocument", "xl/workbook.xml")]
        ),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIP_TYPES_URI}"><sheets>{sheets_xml}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            [
                *(("worksheet", path) for path in sheet_paths.values()),
                ("sharedStrings", "/xl/texts.xml"),
            ]
        ),
        "xl/texts.xml": f"<sst {_MAIN_XMLNS}>{strings_xml}</sst>",
    }
    for name, rows_xml in sheets.items():
        parts[f"xl/{sheet_paths[name]}"] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, part_xml in parts.items():
            archive.writestr(name, part_xml)
    return buffer.getvalue()


def build_single_sheet_xlsx(*rows: Sequence[Cell]) -> bytes:
    """Build a workbook with a single sheet containing ``rows``."""
    return build_xlsx({"Data": build_sheet_xml(rows)})


def _build_relationships_xml(relationships: Sequence[tuple[str, str]]) -> str:
    relationships_xml = "".join(
        f'<Relationship Id="id{i}" Type="{_RELATIONSHIP_TYPES_URI}/{rel_type}" Target="{target}"/>'
        for i, (rel_type, target) in enumerate(relationships)
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{relationships_xml}</Relationships>'
