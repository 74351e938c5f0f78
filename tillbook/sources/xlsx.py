"""Extract cell text from an XLSX file's first sheet. Runs inside Spark tasks; see ``workbooks``."""

import io
import posixpath
import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from zipfile import ZipFile

# IDs of the built-in date and time number formats (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}

# Parts of a format code that are not placeholders: quoted or escaped text, colours and locales.
_FORMAT_LITERAL_PATTERN = re.compile(
    r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE
)
_NUMBER_PATTERN = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,3})?")
_CELL_ADDRESS_PATTERN = re.compile(r"([A-Z]{1,3})([0-9]{1,9})")


def read_first_sheet(file_bytes: bytes) -> dict[int, list[str | None]]:
    """Return the cell values of each non-empty row, starting at column A and keyed by row number."""
    with ZipFile(io.BytesIO(file_bytes)) as package:
        workbook_path = _read_relationships(package, "")["officeDocument"]
        part_paths = _read_relationships(package, workbook_path)
        workbook = ElementTree.fromstring(package.read(workbook_path))
        sheet = workbook.find("{*}sheets/{*}sheet")
        sheet_id = next(value for name, value in sheet.items() if name.endswith("}id"))
        cell_reader = _CellReader(package, part_paths, workbook)
        rows: dict[int, list[str | None]] = {}
        with package.open(part_paths[sheet_id]) as stream:
            for row_no, col_no, cell in _iter_cells(stream):
                if text := cell_reader.text(cell):
                    row = rows.setdefault(row_no, [])
                    row.extend([None] * (col_no - len(row)))
                    row[col_no - 1] = text
        return rows


class _CellReader:
    """Converts cells to text using the workbook's shared strings and date styles."""

    def __init__(self, package: ZipFile, part_paths: dict[str, str], workbook: Element):
        shared_strings, styles = (
            (
                ElementTree.fromstring(package.read(part_paths[part_type]))
                if part_paths.get(part_type) in package.namelist()
                else Element(part_type)
            )
            for part_type in ("sharedStrings", "styles")
        )
        self._strings = [
            _extract_text(item) for item in shared_strings.iterfind("{*}si")
        ]
        self._date_styles = _date_styles(styles)
        properties = workbook.find("{*}workbookPr")
        self._from_1904 = properties is not None and properties.get("date1904") in (
            "1",
            "true",
        )

    def text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(_extract_text(item) for item in cell.iterfind("{*}is"))
        value = cell.findtext(cell.tag[:-1] + "v")
        if not value:
            return None
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "b":
            return "TRUE" if value.strip() in ("1", "true") else "FALSE"
        if cell_type == "d":
            return (
                datetime.fromisoformat(value)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        if cell_type != "n" or not _NUMBER_PATTERN.fullmatch(value.strip()):
            return value
        number = Decimal(value)
        is_date = int(cell.get("s", 0)) in self._date_styles
        return self._date_text(number) if is_date else _format_plain_decimal(number)

    def _date_text(self, serial: Decimal) -> str:
        if self._from_1904:
            epoch = datetime(1904, 1, 1)
        else:
            # Excel treats 1900 as a leap year, so serial 60 is the nonexistent 29 February 1900.
            epoch = datetime(1899, 12, 31 if 1 <= serial < 60 else 30)
        seconds = int((serial * 86_400).to_integral_value(ROUND_HALF_UP))
        try:
            return (epoch + timedelta(seconds=seconds)).isoformat(" ")
        except OverflowError:
            return _format_plain_decimal(serial)


def _read_relationships(package: ZipFile, part_path: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    relationships = ElementTree.fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    targets = {}
    for rel in relationships:
        path = posixpath.normpath(posixpath.join(folder, rel.get("Target"))).lstrip("/")
        targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = path
    return targets


def _iter_cells(stream):
    """Yield ``(row_no, col_no, cell)``. A cell without an address follows the previous cell."""
    row_no = 0
    for _, row in ElementTree.iterparse(stream):
        if row.tag.rpartition("}")[2] != "row":
            continue
        row_no, col_no = int(row.get("r", row_no + 1)), 0
        if not 0 < row_no < 2**31:
            raise ValueError(f"row number {row_no} is out of range")
        for cell in row.findall(row.tag[:-3] + "c"):
            col_no += 1
            if address := cell.get("r"):
                letters, digits = _CELL_ADDRESS_PATTERN.fullmatch(
                    address.upper()
                ).groups()
                row_no, col_no = int(digits), 0
                for letter in letters:
                    col_no = col_no * 26 + ord(letter) - ord("A") + 1
            yield row_no, col_no, cell
        row.clear()


def _extract_text(item: Element) -> str:
    """Extract plain or rich text, excluding phonetic guides."""
    return "".join(
        (
            (child.text or "")
            if child.tag.rpartition("}")[2] == "t"
            else child.findtext("{*}t", "")
        )
        for child in item
        if child.tag.rpartition("}")[2] in ("t", "r")
    )


def _date_styles(styles: Element) -> set[int]:
    """Return the indexes of the cell styles that format a number as a date or time."""
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        placeholders = _FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.get("numFmtId"))] = any(
            char in placeholders for char in "ymdhs"
        )
    return {
        index
        for index, style in enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _format_plain_decimal(number: Decimal) -> str:
    text = f"{number:f}" if number else "0"
    return text.rstrip("0").rstrip(".") if "." in text else text
