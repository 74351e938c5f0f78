"""Test queries on small synthetic datasets against hand-calculated results."""

import json
import random
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import groupby, permutations

import pytest

from tests.support.compare import values
from tests.support.tables import (
    make_df,
    make_order_page,
    make_sheet_rows,
    staged_line,
    make_store_records,
)
from tillbook.operators import baskets
from tillbook.queries.index import QUERIES

JANUARY, MARCH, APRIL = (date(2024, month, 1) for month in (1, 3, 4))
NORTH_STORE_RECORDS = make_store_records(2, "TOKOVA NORTH")


@pytest.fixture
def query(spark, make_tables):
    return lambda query_name, **rows_by_table: values(
        QUERIES[query_name](spark, make_tables(**rows_by_table).folder)
    )


def make_api_response(
    response_id: int, endpoint: str, payload: dict | str, status: int = 200
) -> dict:
    body = payload if isinstance(payload, str) else json.dumps(payload)
    return make_order_page(
        response_id, [], endpoint=endpoint, body=body, http_status=status
    )


def test_product_feed_item_succeeds_only_without_error_message(query):
    items = [
        {"sku": "a", "product_id": 7, "is_success": False},
        {"sku": "a", "error_message": "", "is_success": True},
    ]
    responses = [
        make_api_response(1, "create_products", {"products": items, "status": False}),
        make_api_response(
            2, "update_products", {"products": items, "error_message": ""}
        ),
        make_api_response(3, "update_products", {"error_message": "busy"}, status=503),
        make_api_response(4, "create_products", '{"products": ['),
        make_api_response(5, "create_products", {"products": []}),
        make_api_response(6, "orders", {"products": items}),
    ]
    assert query("product_feed_results", pos_responses=responses) == [
        (1, 1, "create_products", "a", "7", "succeeded", None),
        (1, 2, "create_products", "a", None, "failed", ""),
        (2, 0, "update_products", None, None, "batch_failed", ""),
        (3, 0, "update_products", None, None, "batch_failed", None),
        (4, 0, "create_products", None, None, "batch_failed", None),
    ]


def test_promotion_batch_status_depends_only_on_top_level_fields(query):
    item = {
        "promotion_id": "p",
        "promotion_title": "t",
        "is_active": True,
        "is_success": "true",
    }
    payloads = [
        {
            "status": True,
            "error_message": "",
            "promotions": [item, {"error_message": "no"}],
        },
        {"status": True, "error_message": "full", "promotions": []},
        {"status": 1, "promotions": [item]},
        "<html>",
    ]
    responses = [
        make_api_response(n, "create_promotions", payload, 500)
        for n, payload in enumerate(payloads)
    ]
    assert query("promotion_feed_results", pos_responses=responses) == [
        (0, 1, "p", "t", True, None, None, True),
        (0, 2, None, None, None, None, "no", True),
        (1, 0, None, None, None, None, "full", False),
        (2, 1, "p", "t", True, None, None, False),
        (3, 0, None, None, None, None, None, False),
    ]


def test_sku_is_retried_when_latest_attempt_per_endpoint_failed(query):
    def make_payload(*sku_errors):
        return {
            "products": [
                {"sku": sku, "error_message": error} for sku, error in sku_errors
            ]
        }

    responses = [
        make_api_response(
            1,
            "create_products",
            make_payload(("a", "x"), ("A", None), ("b", "x"), (" ", "x")),
        ),
        make_api_response(
            2, "create_products", make_payload(("a ", "y"), ("A", "z"), ("B", None))
        ),
        make_api_response(3, "update_products", make_payload(("b", "w"), ("a", None))),
    ]
    assert query(
        "feed_retry_queue", pos_responses=responses, products=[(9, "a"), (4, "A ")]
    ) == [
        ("create_products", "A", 4, 4, 2, 2, "z"),
        ("update_products", "B", None, 1, 1, 3, "w"),
    ]


def test_last_document_number_is_numeric_max_of_well_formed_numbers(query):
    document_numbers = (
        "TRSO2401059999 TRSO24010512 TRSO2401050001-A trso2401050002 TRSO240106"
    )
    document_numbers += " TR2024010000009 TRGDV24030041 TRPO24011234567890123"
    assert query(
        "last_document_numbers", document_heads=list(zip(document_numbers.split()))
    ) == [
        ("TR", "202401", 1, 9, "TR2024010000010"),
        ("TRGDV", "2403", 1, 41, "TRGDV24030042"),
        ("TRSO", "240105", 2, 9999, "TRSO24010510000"),
    ]


def test_paginated_fetch_is_complete_when_contiguous_through_last_page(query):
    page_specs = [
        (1, 0, True, 200),
        (1, 1, False, 503),
        (1, 1, None, 200),
        (1, 1, True, 200),
    ]
    page_specs += [
        (2, 0, True, 200),
        (2, 2, False, 200),
        (3, -1, False, 200),
        (None, 0, False, 200),
    ]
    pages = [
        make_api_response(
            n, "orders", {"orders": [{}, {}], "has_next_item": has_next}, status
        )
        | {"fetch_id": fetch_id, "page_no": page_no}
        for n, (fetch_id, page_no, has_next, status) in enumerate(page_specs)
    ]
    assert query("page_fetch_audit", pos_responses=pages) == [
        (1, 4, 1, 2, 4, True, None),
        (2, 2, 0, 2, 4, False, 1),
        (3, 1, 0, 0, 0, False, 0),
    ]


def test_each_order_load_is_reconciled_against_its_first_header(query):
    lines = [
        staged_line(1, order_id="o", subtotal_header=222, total_tax_amount=22),
        staged_line(2, order_id="o", subtotal_header=5, is_sync=True),
        staged_line(3, order_id="o", subtotal_header="111.5", created_at="2024-01-06"),
    ]
    assert query("order_header_reconciliation", order_lines=lines) == [
        ("o", datetime(2024, 1, 6), "TOKOVA NORTH", 1, Decimal("0.5"), -11)
    ]


def test_gross_margin_excludes_sales_at_fallback_cost(query):
    margins = query(
        "store_gross_margin",
        master_records=NORTH_STORE_RECORDS,
        products=[(1, "A"), (2, "B")],
        order_lines=[staged_line(1, quantity=3), staged_line(2, sku="B")],
        cost_layers=[
            (1, 1, 201, "2024-01-01", 2, 10),
            (2, 1, 201, "2024-01-02", 9, 25),
        ],
    )
    assert margins == [
        (JANUARY, 2, -1, 2, 1, Decimal("99.99"), 45, Decimal("54.99"), 100)
    ]


def test_backfill_uses_stock_as_of_sale_date(query):
    qty_by_date = {
        "2024-01-04": 9,
        "2024-01-05": 3,
        "2024-01-06": "2.9",
        "2024-01-07": 7,
    }
    shortages = query(
        "shortages_as_of_day",
        master_records=NORTH_STORE_RECORDS,
        products=[(1, "A")],
        order_lines=[
            staged_line(n, order_date=d, quantity=qty_by_date[d])
            for n, d in enumerate(qty_by_date)
        ],
        stock_ledger=[
            (1, 201, "2024-01-05T23:59", "2.5", 0),
            (1, 201, "2024-01-07", 5, 0),
        ],
    )
    assert shortages == [
        (date(2024, 1, 4), 2, 1, "pos-1", 201, 9, 0, True),
        (date(2024, 1, 5), 2, 1, "pos-1", 201, 3, Decimal("2.5"), False),
    ]


def test_shortage_is_covered_by_pending_transfers_and_other_warehouses(query):
    other_warehouses = [
        (210, "location", "BACK", "002", 2),
        (211, "location", "LOFT", "003", 2),
    ]
    balances = {201: 1, 210: 2, 211: -8}
    coverage = query(
        "shortage_transfer_cover",
        master_records=NORTH_STORE_RECORDS
        + make_store_records(3, "TOKOVA EAST")
        + other_warehouses,
        products=[(1, "A"), (2, "B")],
        order_lines=[
            staged_line(1, quantity=3),
            staged_line(2, quantity=4, order_date="2024-01-06"),
            staged_line(3, sku="B"),
        ],
        stock_ledger=[
            (1, location_id, "2024-01-01", qty, 0)
            for location_id, qty in balances.items()
        ],
        document_heads=[
            (f"T{n}", "transfer", "2024-01-01", 3, 2, None, None, n) for n in (2, 3)
        ],
        transfer_lines=[(1, "T3", 1, 4), (2, "T3", 1, None), (3, "T2", 2, 50)],
    )
    assert coverage == [(2, 1, 2, 6, 4, 2, True), (2, 2, 1, 1, 0, 0, False)]


def test_ledger_layer_reconciliation_includes_keys_from_either_side(query):
    ledger = [(product_id, 1, "2024-01-01", 5, 1) for product_id in (1, 2, 3)]
    layer_quantities = [(1, 6), (1, -2), (2, None), (4, 7)]
    layers = [
        (n, product_id, 1, "2024-01-01", qty)
        for n, (product_id, qty) in enumerate(layer_quantities)
    ]
    assert query(
        "ledger_layer_reconciliation", stock_ledger=ledger, cost_layers=layers
    ) == [
        (2, 1, 4, 0, 4, "both"),
        (3, 1, 4, 0, 4, "ledger"),
        (4, 1, 0, 7, -7, "layers"),
    ]


def test_suppliers_with_equal_spend_share_a_rank(query):
    orders = [
        ("X", "usd", "2"),
        ("X", "eur", "9"),
        ("Y", "idr", "30"),
        ("Z", "idr", "0.05"),
    ]
    rows = []
    for n, (supplier, currency, price) in enumerate(orders):
        header = ["2024-01-09", supplier, "TOKOVA NORTH", "10", currency]
        rows += make_sheet_rows(str(n), "purchase", header, [["A", "", "1", price]])
    spend = query(
        "supplier_monthly_spend",
        sheet_rows=rows,
        products=[(1, "A")],
        master_records=NORTH_STORE_RECORDS
        + [(n, "supplier", name) for n, name in enumerate("XYZ", start=5)],
        fx_rates=[(1, "USD", "2024-01-01", 15)],
    )
    assert spend == [
        (5, JANUARY, 2, 1, 33, 1),
        (6, JANUARY, 1, 0, 33, 1),
        (7, JANUARY, 1, 0, Decimal("0.06"), 3),
    ]


def test_supplier_search_is_literal_and_case_insensitive(query):
    names = ["ATELIÊ TRADING", "Atelie 100%", None]
    master_records = [(n, "supplier", name) for n, name in enumerate(names)] + [
        (9, "branch", "trading")
    ]
    matches = [
        row[:2] for row in query("supplier_search", master_records=master_records)
    ]
    assert matches == [("", 0), ("", 1), ("%", 1), ("ateliê", 0), ("trading", 0)]


def test_sku_validation_depends_on_form_kind_and_is_scoped_per_file(query):
    rows = [
        *make_sheet_rows(
            "f", "purchase", [None] * 5, [["a"], ["x"], [" X"], [None, "no SKU"]]
        ),
        *make_sheet_rows("f", "transfer", [None] * 5, [[]] * 4 + [["a"], ["A"]]),
        *make_sheet_rows("g", "product", [], [["a"], ["x"]]),
    ]
    assert query("import_sku_findings", sheet_rows=rows, products=[(1, "A")]) == [
        ("f", 8, "duplicate", "purchase", "X", None),
        ("f", 8, "missing", "purchase", "X", None),
        ("f", 9, "duplicate", "purchase", "X", None),
        ("f", 9, "missing", "purchase", "X", None),
        ("f", 10, "missing", "purchase", "", None),
        ("g", 2, "exists", "product", "A", 1),
    ]


def test_standard_payload_omits_blank_cells_and_full_payload_keeps_all_fields(query):
    lines = [["n", "Kite", None, "toy"], ["m", "Ball", "0", "toy", "shop"]]
    master_records = [(1, "user", "boss", None, 1), (2, "product_group", "TOY")]
    rows = make_sheet_rows("f", "product", [], lines)
    assert query(
        "product_create_payloads", sheet_rows=rows, master_records=master_records
    ) == [
        ("f", 2, "full", "N", "KITE", "", 0, "N", True, "pcs", False, 13),
        ("f", 2, "standard", "N", "KITE", None, None, "N", True, None, None, 8),
        ("f", 3, "full", "M", "BALL", "SHOP", 0, "M", True, "pcs", False, 13),
        ("f", 3, "standard", "M", "BALL", "SHOP", 0, "M", True, None, None, 10),
    ]


def test_month_end_stock_forward_fills_only_months_present_in_ledger(query):
    ledger = [
        *[(1, 1, "2024-01-31T23:59", 5, None, 10)] * 2,
        (1, 1, "2024-04-01", None, 12, "0.5"),
        (2, 1, "2024-03-02", 1, 0, None),
    ]
    assert query("month_end_stock_report", stock_ledger=ledger) == [
        (1, 1, JANUARY, 2, 0, 10, 0, 10, 0, 100, 0, 100),
        (1, 1, MARCH, 0, 10, 0, 0, 10, 100, 0, 0, 100),
        (1, 1, APRIL, 1, 10, 0, 12, -2, 100, 0, 6, 94),
        (2, 1, MARCH, 1, 0, 1, 0, 1, 0, 0, 0, 0),
        (2, 1, APRIL, 0, 1, 0, 0, 1, 0, 0, 0, 0),
    ]


def test_bulk_order_co_purchase_counts_are_exact_without_pair_expansion(spark):
    orders = [range(1, 13), range(6, 16), [12, 14], [12, 3], [12, 3], [20]]
    rows = [
        (str(n), product_id) for n, basket in enumerate(orders) for product_id in basket
    ]
    items_df = make_df(spark, "order_id string, product_id bigint", rows)
    top_pairs = values(baskets.find_top_co_purchases(items_df, count=2, bulk_size=4))
    assert top_pairs == values(
        baskets.find_top_co_purchases(items_df, count=2, bulk_size=99)
    )
    product_12_partners = [row[1:] for row in top_pairs if row[0] == 12]
    assert product_12_partners == [
        (3, 1, 3, 5, 3, 0.6, 1.2),
        (6, 2, 2, 5, 2, 0.4, pytest.approx(1.2)),
    ]


def test_overlapping_bulk_orders_match_brute_force_counts(spark):
    rng = random.Random(3)
    orders = [rng.sample(range(40), size) for size in [25] * 6 + [3] * 30]
    orders += [list(range(30, 70))] * 2
    rows = [
        (str(order_id), product_id)
        for order_id, order in enumerate(orders)
        for product_id in order
    ]
    pair_counts = Counter(pair for order in orders for pair in permutations(order, 2))
    ranked_pairs = sorted(
        pair_counts, key=lambda pair: (pair[0], -pair_counts[pair], pair[1])
    )
    top_pairs = [
        pair
        for _, group in groupby(ranked_pairs, lambda pair: pair[0])
        for pair in list(group)[:3]
    ]
    actual_df = baskets.find_top_co_purchases(
        make_df(spark, "order_id string, product_id bigint", rows), 3, 4
    )
    expected = sorted((*pair, pair_counts[pair]) for pair in top_pairs)
    assert values(actual_df, "product_id", "partner_id", "n_together") == expected
