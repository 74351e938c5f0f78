from pathlib import Path

import pytest

from tests.support.compare import read_export
from tests.support.tables import make_store_records
from tillbook import Chain
from tillbook.operators.catalog import Search
from tillbook.plans import reports


def make_catalog_product(product_id: int, sku: str, name: str) -> dict:
    return {
        "product_id": product_id,
        "sku": sku.zfill(12),
        "product_name": name,
        "active": True,
    }


def test_export_is_sorted_across_part_files(make_tables, as_on_a_cluster, tmp_path):
    products = [
        make_catalog_product(n, str(n), f"name {n * 37 % 200:03d}") for n in range(200)
    ]
    path = reports.report_catalog(make_tables(products=products), str(tmp_path)).path
    rows = read_export(path)
    assert len(list(Path(path).glob("*.csv"))) > 1
    assert [row["product_name"] for row in rows] == [
        f"name {n:03d}" for n in range(200)
    ]
    assert rows[0]["sku"] == "000000000000"


def test_export_round_trips_notes_and_keeps_previous_exports(make_tables, tmp_path):
    notes = [' a, "b"\r\nc\\ ', "é\n"]
    tables = make_tables(
        master_records=make_store_records(2, "TOKOVA NORTH"),
        products=[(1, "A")],
        document_heads=[("T1", "transfer", "2024-01-05", 2, 2, None, None, 3)],
        transfer_lines=[(n, "T1", 1, 1, note) for n, note in enumerate(notes)],
    )
    exports = [
        reports.report_pending_transfers(tables, "tokova", str(tmp_path))
        for _ in range(2)
    ]
    paths = {export.path for export in exports}
    assert [[row["notes"] for row in read_export(path)] for path in paths] == [
        notes,
        notes,
    ]


def test_valuation_drops_zero_balances_regardless_of_value(make_tables, tmp_path):
    movements = [(1, 5, 0, 100), (1, 0, 5, 80), (2, 0, 2, 10), (3, 1, 0, 7)]
    tables = make_tables(
        master_records=make_store_records(2, "KIOSK TOKOVA"),
        products=[(1, "A", "Sold out"), (2, "B", "Oversold"), (3, "C", "In stock")],
        stock_ledger=[
            (product_id, 201, "2024-01-01", *rest) for product_id, *rest in movements
        ],
    )
    rows = read_export(
        reports.report_stock_valuation(tables, "tokova", str(tmp_path)).path
    )
    actual = [(row["display_name"], float(row["stock_value"])) for row in rows]
    assert actual == [("In stock", 7), ("Oversold", -20)]


def test_search_exports_are_sorted_by_searched_column(make_tables, tmp_path):
    names = {"3": "a_1", "2": "b_1", "1": "c11"}
    tables = make_tables(
        products=[make_catalog_product(int(n), n, name) for n, name in names.items()]
    )
    searches = [Search("name_contains", "_1"), Search("sku_prefix", "0")]
    path = reports.report_product_searches(tables, searches, str(tmp_path)).path
    actual = [
        [row["product_id"] for row in read_export(f"{path}/search_no={n}")]
        for n in (1, 2)
    ]
    assert actual == [["3", "2"], ["1", "2", "3"]]


@pytest.mark.parametrize(("mode", "term"), [("sku_prefix", ""), ("sku_suffix", "a")])
def test_search_rejects_unknown_mode_or_empty_term(mode, term):
    with pytest.raises(ValueError):
        Search(mode, term)


def test_reports_stores_with_multiple_accounts(make_tables, tmp_path):
    records = [
        *make_store_records(2, "TOKOVA NORTH"),
        *make_store_records(3, "TOKOVA EAST"),
        (900, "location", "", "001", 3),
    ]
    tables = make_tables(master_records=records)
    (row,) = read_export(
        reports.report_store_accounts(tables, Chain(), str(tmp_path)).path
    )
    assert list(row.values()) == ["3", "TOKOVA EAST", "2", "1", "1"]
