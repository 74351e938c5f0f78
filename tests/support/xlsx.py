"""Build minimal XLSX files for the tests."""

import io
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZipFile

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell styles by index: general, built-in date, custom date, number with a unit suffix.
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="[$-421]dd\\ mmm\\ yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0&quot; days&quot;"/></numFmts><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def build_workbook(
    rows_xml: str, shared_strings_xml: str = "", settings_xml: str = ""
) -> bytes:
    """Build a two-sheet workbook with the given rows on its first sheet.

    The first sheet is stored after the second in the archive, as ``sheet2.xml``.
    """
    parts = {
        "_rels/.rels": _build_relationships_xml(officeDocument="xl/workbook.xml"),
        "xl/workbook.xml": (
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{settings_xml}<sheets>'
            '<sheet name="Form" r:id="form"/><sheet name="Help" r:id="help"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            help="worksheets/sheet1.xml",
            form="/xl/worksheets/sheet2.xml",
            styles="styles.xml",
            sharedStrings="sharedStrings.xml",
        ),
        "xl/worksheets/sheet1.xml": _build_worksheet_xml(
            _build_rows_xml({1: ["Fill in the other sheet"]})
        ),
        "xl/worksheets/sheet2.xml": _build_worksheet_xml(rows_xml),
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES_XML}</styleSheet>",
        "xl/sharedStrings.xml": f"<sst {_MAIN_XMLNS}>{shared_strings_xml}</sst>",
    }
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def sheet_rows_to_workbooks(sheet_rows: list[tuple]) -> list[tuple]:
    """Convert ``sheet_rows`` rows to ``workbooks`` rows, one per file."""
    grids: dict[str, dict] = {}
    metadata: dict[str, tuple] = {}
    for file_name, row_no, kind, submitted_by, cells in sorted(
        sheet_rows, key=lambda row: row[:2]
    ):
        grids.setdefault(file_name, {})[row_no] = cells
        metadata.setdefault(file_name, (kind, submitted_by))
    return [
        (name, *metadata[name], build_workbook(_build_rows_xml(grid)))
        for name, grid in grids.items()
    ]


def _build_rows_xml(grid: dict[int, list]) -> str:
    def build_cell_xml(row_no: int, col_index: int, text: str) -> str:
        cell_ref = f"{chr(ord('A') + col_index)}{row_no}"
        return f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'

    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            build_cell_xml(row_no, col_index, text)
            for col_index, text in enumerate(cells)
            if text
        )
        + "</row>"
        for row_no, cells in grid.items()
    )


def _build_worksheet_xml(rows_xml: str) -> str:
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"


def _build_relationships_xml(**targets: str) -> str:
    relationships = (
        f'<Relationship Id="{name}" Target="{target}" '
        f'Type="{_RELATIONSHIPS_NS}/{"worksheet" if "worksheets" in target else name}"/>'
        for name, target in targets.items()
    )
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return (
        f'<Relationships xmlns="{namespace}">{"".join(relationships)}</Relationships>'
    )
