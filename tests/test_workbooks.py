import pytest
from pyspark.errors import PySparkException

from tests.support.compare import assert_same_rows, run_sql, values
from tests.support.tables import make_df, make_sheet_rows
from tests.support.xlsx import sheet_rows_to_workbooks, build_workbook
from tillbook.queries import imports
from tillbook.queries.sql import render_statement
from tillbook.sources import workbooks
from tillbook.sources.xlsx import read_first_sheet

SHARED_STRINGS_XML = "<si><t> padded </t></si><si><r><t>ri</t></r><r><t>ch</t></r><rPh><t>x</t></rPh></si>"


@pytest.mark.parametrize(
    ("attributes", "content", "text"),
    [
        ('t="s"', "<v>0</v>", " padded "),
        ('t="s"', "<v>1</v>", "rich"),
        ('t="inlineStr"', "<is><t>a &amp; b</t></is>", "a & b"),
        ('t="inlineStr"', "<is><t></t></is>", None),
        ('s="3"', "", None),
        ("", "<v>2.000483403664E+12</v>", "2000483403664"),
        (
            "",
            "<v>123456789012345678901234567890123</v>",
            "123456789012345678901234567890123",
        ),
        ("", "<v>100.500</v>", "100.5"),
        ("", "<v>1E-7</v>", "0.0000001"),
        ("", "<v>-0.0</v>", "0"),
        ('s="3"', "<v>45285</v>", "45285"),
        ('s="1"', "<v>45285</v>", "2023-12-25 00:00:00"),
        ('s="2"', "<v>45285.999999</v>", "2023-12-26 00:00:00"),
        ('s="1"', "<v>1</v>", "1900-01-01 00:00:00"),
        ('s="1"', "<v>1E+12</v>", "1000000000000"),
        ('t="d"', "<v>2024-03-01T08:00:00Z</v>", "2024-03-01 08:00:00"),
        ('t="b"', "<v>1</v>", "TRUE"),
        ('t="e"', "<f>1/0</f><v>#DIV/0!</v>", "#DIV/0!"),
        ('t="str"', "<f>A1</f><v>007</v>", "007"),
        ("", "<f>2*3</f><v>6</v>", "6"),
    ],
)
def test_parses_cell_value_as_text(attributes, content, text):
    row_xml = f'<row r="4"><c r="B4" {attributes}>{content}</c></row>'
    assert read_first_sheet(build_workbook(row_xml, SHARED_STRINGS_XML)) == (
        {4: [None, text]} if text else {}
    )


def test_cells_without_references_get_sequential_positions():
    rows_xml = '<row r="2"><c r="AA2"><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>'
    assert read_first_sheet(build_workbook(rows_xml)) == {
        2: [None] * 26 + ["1", "2"],
        3: ["3"],
    }


def test_supports_1904_date_system():
    workbook = build_workbook(
        '<row><c s="1"><v>1</v></c></row>', settings_xml='<workbookPr date1904="1"/>'
    )
    assert read_first_sheet(workbook) == {1: ["1904-01-02 00:00:00"]}


def test_xlsx_round_trip_preserves_cells(spark, awkward_data):
    expected_sql = """
        SELECT * FROM (
            SELECT file_name, row_no, generate_subscripts(cells, 1) AS col_no,
                unnest(cells) AS cell_text
            FROM sheet_rows
        ) WHERE cell_text <> ''
    """
    decoded_df = imports.workbook_scan(spark, awkward_data)
    assert_same_rows(decoded_df.toArrow(), run_sql(expected_sql, awkward_data))


def test_workbook_import_matches_sheet_rows_import(spark, awkward_data):
    expected_sql = f"""
        SELECT file_name, verdict, po_number, o.po_date, o.supplier_id, rate, o.n_lines, grand_total
        FROM ({render_statement("purchase_form_check")})
        LEFT JOIN ({render_statement("purchase_import_job")}) o USING (file_name)
        UNION ALL BY NAME SELECT 'cut.xlsx' AS file_name, 'unreadable' AS verdict
    """
    imported_df = imports.workbook_purchase_import(spark, awkward_data)
    assert_same_rows(imported_df.toArrow(), run_sql(expected_sql, awkward_data))


def test_every_workbook_is_decoded_or_reported_unreadable(spark, tmp_path):
    valid_workbook = build_workbook("<row><c><v>1</v></c></row>")
    # Synthetic files, deliberately corrupted.
    corrupt_files = {
        "cut.xlsx": valid_workbook[:200],
        "no bytes é.xlsx": b"",
        "xml.xlsx": build_workbook("<row>"),
    }
    files = {
        "100% révisé.XLSX": valid_workbook,
        "blank.xlsx": build_workbook(""),
        "notes.txt": b"x",
        **corrupt_files,
    }
    for file_name, content in files.items():
        (tmp_path / file_name).write_bytes(content)
    files_df = workbooks.read_workbook_files(spark, str(tmp_path), "purchase", "boss")
    decoded_df = workbooks.decode_workbooks(files_df)
    assert values(workbooks.get_unreadable_files(decoded_df), "file_name") == sorted(
        corrupt_files
    )
    assert values(
        workbooks.get_readable_sheets(decoded_df), "file_name", "submitted_by", "cells"
    ) == [
        ("100% révisé.XLSX", "boss", []),
        ("100% révisé.XLSX", "boss", ["1"]),
        ("blank.xlsx", "boss", []),
    ]


def test_parse_flat_table_fails_on_unreadable_file(spark):
    files = sheet_rows_to_workbooks(
        make_sheet_rows("march.xlsx", "attendance", [], [["E1", " Ana", None, "HQ"]])
    )

    def parse_attendance(workbook_rows):
        decoded_df = workbooks.decode_workbooks(
            make_df(spark, "workbooks", workbook_rows)
        )
        return values(
            workbooks.parse_flat_table(decoded_df, "attendance_rows"),
            "full_name",
            "organisation",
        )

    assert parse_attendance(files) == [(" Ana", "HQ")]
    with pytest.raises(PySparkException, match="april.xlsx"):
        parse_attendance([*files, ("april.xlsx", "attendance", None, b"")])
