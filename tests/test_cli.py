import json

import pytest

from tests.support.compare import read_export, values
from tests.support.tables import (
    make_order_page,
    pos_order,
    make_sheet_rows,
    make_store_records,
    write_table,
)
from tests.support.xlsx import sheet_rows_to_workbooks
from tillbook import Books, cli


@pytest.fixture
def run(spark, make_tables, capsys):
    tables = make_tables(
        master_records=[
            *make_store_records(2, "TOKOVA NORTH"),
            *make_store_records(3, "TOKOVA EAST"),
            (8, "user", "boss", None, 1),
            (9, "organisation", "HQ", "office"),
        ],
        products=[(1, "A")],
        pos_responses=[make_order_page(1, [pos_order("a")])],
    )

    def invoke_cli(*args):
        cli.main([*map(str, args), "--tables", tables.folder])
        return json.loads(capsys.readouterr().out)

    return invoke_cli


def save_workbook(directory, lines):
    ((name, _, _, content),) = sheet_rows_to_workbooks(
        make_sheet_rows("form.xlsx", "any", [], lines)
    )
    directory.mkdir(parents=True)
    (directory / name).write_bytes(content)
    return directory


def test_close_day_reports_written_row_counts(run, tmp_path):
    summary = run(
        "close-day", "--books", tmp_path, "--days", "2024-01-05", "--vat", "12"
    )
    assert summary["load"]["rows"]["order_lines"] == 1
    assert (
        summary["posting"]["published"]
        and summary["posting"]["rows"]["invoice_heads"] == 1
    )


def test_search_finds_suppliers_imported_from_xlsx(run, tmp_path):
    inbox = save_workbook(tmp_path / "inbox", [["New Co"]])
    books_dir = tmp_path / "books"
    run(
        "import-suppliers", "--books", books_dir, "--xlsx", inbox, "--submitter", "boss"
    )
    path = run(
        "search-suppliers", "--with-books", books_dir, "--to", tmp_path, "--term", "co"
    )
    assert [row["supplier_name"] for row in read_export(path)] == ["NEW CO"]


def test_pay_is_calculated_from_xlsx_export(run, tmp_path):
    # This employee record is synthetic test data.
    attendance_row = [
        "E1",
        "Ana",
        None,
        "HQ",
        "Clerk",
        "2024-01-01",
        *[None] * 4,
        "08:30",
        "19:00",
    ]
    paths = run(
        "pay",
        "--to",
        tmp_path,
        "--xlsx",
        save_workbook(tmp_path / "clock", [attendance_row]),
    )
    assert read_export(paths["pay_summary"])[0]["overtime_total"] == "30000"


def test_query_is_exported_by_name(run, tmp_path):
    assert (
        read_export(run("query", "loaded_day_guard", "--to", tmp_path))[0]["blocked"]
        == "false"
    )


def test_job_requires_output_argument():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["post-sales", "--tables", "somewhere"])


def test_book_under_posts_sales_to_another_branch(spark, run, tmp_path):
    run("close-day", "--books", tmp_path, "--book-under", "TOKOVA NORTH", "TOKOVA EAST")
    assert values(Books(spark, str(tmp_path)).read("invoice_heads"), "branch_id") == [3]


def test_check_imports_validates_inbox_without_importing(run, tmp_path):
    inbox = save_workbook(
        tmp_path / "inbox" / "product", [["a", "Known already"]]
    ).parent
    path = run(
        "check-imports", "--inbox", inbox, "--submitter", "boss", "--to", tmp_path
    )
    assert [(row["verdict"], row["sku"]) for row in read_export(path)] == [
        ("existing_sku", "A")
    ]


def test_stock_enquiry_reflects_ledger_update(run, tmp_path):
    books_args = ("--books", tmp_path / "books")
    receipts_path = tmp_path / "receipts.parquet"
    write_table(receipts_path, "stock_ledger", [(1, 201, "2024-01-01", 5, 0)])
    assert run("prepare-lookups", *books_args)["published"]
    assert (
        run("update-ledger", *books_args, "--movements", receipts_path)["rows"][
            "later_movements"
        ]
        == 1
    )
    path = run("enquire-stock", *books_args, "--to", tmp_path, "--products", "1")
    (row,) = read_export(path)
    assert (row["location_id"], row["on_hand"]) == ("201", "5.000000")
