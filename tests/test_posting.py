from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import read_export, corrupt_parquet_files, values
from tests.support.tables import (
    make_df,
    make_order_page,
    pos_order,
    staged_line,
    make_store_records,
    write_tables,
)
from tillbook import Books, Chain, PostingRules, Tables
from tillbook.operators import documents, stock
from tillbook.operators.stores import ACCOUNT_ID_COLUMNS
from tillbook.plans import approval, posting
from tillbook.plans.audit import post_and_audit
from tillbook.plans.staging import append_staging, read_staging
from tillbook.plans.upkeep import prepare_lookups
from tillbook.queries.posting import second_day_close

REFUND_FIELDS = {"quantity": -1, "subtotal_detail": -111, "tax_amount": -11}

# The main store-day covers two products, a gift, an unknown SKU and a stock shortage of B.
SHOP = {
    "master_records": make_store_records(2, "TOKOVA NORTH")
    + make_store_records(3, "tokova east"),
    "products": [(1, "A"), (2, "B")],
    "order_lines": [
        staged_line(
            1, quantity=2, subtotal_detail=22200, tax_amount=2200, amount_point="500.25"
        ),
        staged_line(2, subtotal_detail=9990, tax_amount=990, amount_point=None),
        staged_line(
            3, sku="B", subtotal_detail=5550, tax_amount=550, amount_point="500.25"
        ),
        staged_line(4, sku="GIFT", base_price=1),
        staged_line(5, sku="GONE"),
        staged_line(6, outlet_name="TOKOVA EAST", **REFUND_FIELDS),
        staged_line(7, sku="GONE", order_date="2024-01-06T10:00"),
    ],
    "stock_ledger": [(1, 201, "2024-01-01", 10, 0, 100)],
    "cost_layers": [
        (1, 1, 201, "2024-01-01", 2, 100),
        (2, 1, 201, "2024-01-02", 8, 400),
    ],
    "document_heads": [("TRSO2401050007", "sales_order", "2024-01-05", 2)],
}


def stage_lines(books: Books, *lines: dict) -> None:
    run = books.begin()
    append_staging(run, make_df(books.spark, "order_lines", list(lines)))
    run.publish()


@pytest.fixture(scope="module")
def posted(spark, tmp_path_factory) -> Books:
    """Return books with ``INPUT_TABLES`` posted by a retry after an interrupted first run."""
    opening_tables = Tables(spark, write_tables(tmp_path_factory.mktemp("shop"), SHOP))
    books = Books(spark, str(tmp_path_factory.mktemp("books")), opening_tables)
    interrupted_run = books.begin()
    posting.post_orders(interrupted_run, read_staging(interrupted_run), PostingRules())
    interrupted_run.finish_writing()
    assert not books.has("sales_order_heads")
    assert values(read_staging(books), "is_sync") == [None] * 7
    posting.post_sales(books)
    return books


def test_store_day_totals_match_expected_values(posted):
    north = posting.summarize_posted_chains(posted).filter("branch_id = 2").first()
    assert (north.n_lines, north.n_short) == (2, 1)
    assert (north.grand_total, north.tender_net) == (
        Decimal("36739.50"),
        Decimal("900.90"),
    )
    assert north.invoice_total == Decimal("36740.0121")
    assert north.cost_total == 2 * 100 + 400 + Decimal("999.12")


def test_document_numbers_continue_from_register_in_store_name_order(posted):
    columns = ("branch_id", "so_number", "do_number", "invoice_number")
    assert values(posting.summarize_posted_chains(posted), *columns) == [
        (2, "TRSO2401050009", "TRDO24010000002", "TR2024010000002"),
        (3, "TRSO2401050008", "TRDO24010000001", "TR2024010000001"),
    ]


def test_invoice_details_trace_back_to_order_details(posted):
    traced_df = posted.read("invoice_details").select(
        "product_id", "qty", "ref_detail_id"
    )
    for doc_type in ("goods_delivery", "delivery_order"):
        parent_ids = dict(
            values(posted.read(f"{doc_type}_details"), "detail_id", "ref_detail_id")
        )
        assert len(parent_ids) == 3
        traced_df = traced_df.replace(parent_ids, subset=["ref_detail_id"])
    order_details_df = posted.read("sales_order_details")
    assert values(traced_df) == values(
        order_details_df, "product_id", "qty", "detail_id"
    )


def test_posted_documents_have_final_status(posted):
    expected_statuses = {
        "sales_order_heads": 4,
        "delivery_order_heads": 5,
        "goods_delivery_heads": 4,
        "goods_delivery_details": 4,
        "invoice_heads": 3,
    }
    for table, status in expected_statuses.items():
        assert set(values(posted.read(table), "status")) == {status}
    columns = ("payment_id", "account", "billing_day", "currency", "rate", "created_by")
    expected = (2, "1103.100", 1, "IDR", 1, PostingRules.user)
    assert set(values(posted.read("sales_order_heads"), *columns)) == {expected}


def test_auxiliary_tables_and_sync_flags_cover_entire_store_day(posted):
    expenses_df = posted.read("customer_expenses")
    assert values(expenses_df, "trans_num", "customer_id") == [("TRSO2401050009", 202)]
    assert posted.read("document_links").count() == 4
    assert values(posted.read(posting.SHORTAGES), "product_id", "on_hand") == [(2, 0)]
    assert values(posted.read(posting.UNMATCHED_LINES), "id") == [5, 7]
    assert values(read_staging(posted).filter("is_sync"), "id") == [1, 2, 3, 4, 5, 6]


def test_new_document_chains_have_lineage_in_register(posted):
    lineage_df = documents.trace_lineage(posted.read("document_heads")).filter(
        "depth = 2"
    )
    assert values(lineage_df, "root_num") == ["TRSO2401050008", "TRSO2401050009"]


def test_posting_is_idempotent(posted):
    assert not posting.post_sales(posted).published


def test_approval_and_late_arriving_line_use_published_state(make_books):
    books = make_books(**SHOP)
    posting.post_sales(books)
    approval.approve_documents(books)

    balances = values(
        stock.compute_stock_on_hand(books.read("stock_ledger")),
        *stock.STOCK_KEY,
        "on_hand",
    )
    assert balances == [(1, 201, 7), (1, 301, 1), (2, 201, -1)]
    layers = values(books.read("cost_layers"), "layer_id", "location_id", "qty")
    assert layers == [(1, 201, 0), (2, 201, 7), (3, 301, 1)]
    receivables = values(books.read(approval.RECEIVABLES), "customer_id", "amount")
    assert receivables == [(202, Decimal("36740.01")), (302, -111)]
    assert not approval.approve_documents(books).published

    stage_lines(books, staged_line(8))
    late_chains_df = posting.summarize_posted_chains(posting.post_sales(books))
    totals = values(late_chains_df, "so_number", "grand_total", "cost_total")
    assert totals == [("TRSO2401050010", 111, 400)]
    assert values(books.read("sales_order_details"), "detail_id") == [1, 2, 3, 4]


def test_dates_chain_skipped_stores_host_stores_and_vat_are_configurable(make_books):
    sales = [
        ("2024-01-04", "MART A"),
        ("2024-01-05", "MART A"),
        ("2024-01-05", "MART B"),
    ]
    books = make_books(
        master_records=make_store_records(2, "MART A")
        + make_store_records(3, "MART B"),
        products=[(1, "A")],
        order_lines=[
            staged_line(n, order_date=day, outlet_name=name)
            for n, (day, name) in enumerate(sales)
        ],
        cost_layers=[(1, 1, 301, "2024-01-01", 5, 60)],
    )
    rules = PostingRules(
        Chain("mart", ("mart b",), {"Mart A": "Mart B"}), Decimal("12.5")
    )
    result = posting.post_sales(books, rules, date(2024, 1, 5), date(2024, 1, 5))
    totals = values(
        posting.summarize_posted_chains(result), "invoice_total", "cost_total"
    )
    assert totals == [(Decimal("112.5"), 60)]
    accounts = values(
        result.read("sales_order_heads"), "branch_id", *ACCOUNT_ID_COLUMNS
    )
    assert accounts == [(3, 301, 302, 203)]
    assert values(read_staging(books).filter("is_sync"), "id") == [1]


def test_posting_does_not_start_after_failed_load(make_books):
    books = make_books(**SHOP, pos_responses=[make_order_page(1, [])])
    failing_df = books.read("pos_responses").withColumn(
        "body", F.raise_error("lost").cast("string")
    )
    with pytest.raises(PySparkException, match="lost"):
        posting.close_day(failing_df, books)
    assert not books.has("sales_order_heads")


def test_mark_orders_delivered_only_updates_status(make_books):
    headers = [
        ("D1", "delivery_order", "2024-01-05", 2, 9, "x", "S1", 3),
        ("D2", "delivery_order", "2024-01-05", 2, None, None, None, 2),
        ("G1", "goods_delivery", "2024-01-05", 2, None, "Sales Delivery", "D1", 3),
        ("G2", "goods_delivery", "2024-01-05", 2, None, "Sales Delivery", "D2", 3),
    ]
    books = make_books(document_heads=headers)
    first_row, *other_rows = values(books.read("document_heads"))
    approval.mark_orders_delivered(books)
    assert values(books.read("document_heads")) == [(*first_row[:-1], 5), *other_rows]
    assert not approval.mark_orders_delivered(books).published


def test_lineage_handles_long_chain_and_path_into_cycle(spark):
    refs = {f"c{n}": f"c{n - 1}" for n in range(1, 71)} | {"x": "y", "y": "z", "z": "y"}
    headers = [{"trans_num": number, "ref_num": ref} for number, ref in refs.items()]
    lineage_df = documents.trace_lineage(make_df(spark, "document_heads", headers))
    expected = [(f"c{n}", "c1", n - 1, "dangling") for n in range(1, 71)]
    expected += [(number, None, None, "cycle") for number in "xyz"]
    assert values(lineage_df, "trans_num", "root_num", "depth", "ending") == sorted(
        expected
    )


def test_incremental_posting_reads_only_days_with_pending_lines(make_books):
    def make_sale(line_id, day, outlet="TOKOVA NORTH"):
        return staged_line(line_id, order_date=f"2024-01-0{day}", outlet_name=outlet)

    def run_posting(**kwargs):
        headers_df = posting.post_sales(books, **kwargs).read("sales_order_heads")
        return [
            (day.day, branch_id)
            for day, branch_id in values(headers_df, "doc_date", "branch_id")
        ]

    books = make_books(master_records=SHOP["master_records"], products=SHOP["products"])
    skip_east_rules = PostingRules(Chain(skipped_stores=("TOKOVA EAST",)))
    stage_lines(
        books,
        make_sale(1, 1),
        make_sale(2, 2),
        make_sale(3, 3, "TOKOVA EAST"),
        make_sale(4, 4),
    )
    assert run_posting(rules=skip_east_rules, last_day=date(2024, 1, 3)) == [
        (1, 2),
        (2, 2),
    ]

    assert corrupt_parquet_files(books.folder, "*/*/*=2024-01-01/*") == 2
    stage_lines(books, make_sale(5, 2), make_sale(6, 5, "ELSEWHERE"))
    assert run_posting(rules=skip_east_rules) == [(2, 2), (4, 2)]
    assert run_posting() == [(3, 3)]
    assert values(books.read("sales_order_details"), "qty") == [1] * 5
    assert values(books.read(posting.UNMATCHED_LINES), "id") == [3, 6]


def test_ledger_is_filtered_to_sold_stock_keys(spark):
    ledger_df = make_df(spark, "stock_ledger", [(1, 1), (1, 1), (1, 2), (2, 1)])
    assert (
        values(
            stock.filter_ledger_by_sales(ledger_df, ledger_df.limit(1)),
            *stock.STOCK_KEY,
        )
        == [(1, 1)] * 2
    )


def test_booked_value_plus_variance_equals_consumed_layer_value(make_books):
    days = ("2024-01-05", "2024-01-06")
    books = make_books(
        master_records=SHOP["master_records"],
        products=SHOP["products"],
        order_lines=[
            staged_line(n, order_date=day, quantity=2) for n, day in enumerate(days)
        ],
        cost_layers=[
            (1, 1, 201, "2024-01-01", 2, 100),
            (2, 1, 201, "2024-01-02", 2, 400),
        ],
    )
    posting.post_sales(books)
    approval.approve_documents(books)
    assert values(books.read("stock_ledger"), "out_qty", "unit_cost") == [(2, 100)] * 2
    assert values(books.read("cost_layers"), "qty") == [0, 0]
    variances_df = books.read(approval.COST_VARIANCES)
    assert values(variances_df, "booked_value", "variance", "layer_value") == [
        (400, 600, 1000)
    ]


def test_second_close_continues_from_approved_first_close(spark, make_tables):
    def make_page(request_day, order_day):
        timestamps = {
            "order_date": f"{order_day}T09:00:00",
            "modified_at": f"{request_day}T09:00:00",
        }
        return make_order_page(
            len(pages), [pos_order(len(pages), **timestamps)], request_day=request_day
        )

    pages = []
    mar_9 = "2024-03-09"
    mar_10 = "2024-03-10"
    for days in (
        (mar_9, mar_9),
        (mar_9, mar_9),
        (mar_10, mar_9),
        (mar_10, mar_10),
        (mar_10, mar_10),
    ):
        pages.append(make_page(*days))
    tables = make_tables(
        master_records=SHOP["master_records"],
        products=SHOP["products"],
        pos_responses=pages,
        stock_ledger=[(1, 201, "2024-01-01", 3, 0, 100)],
        cost_layers=[
            (1, 1, 201, "2024-01-01", 2, 100),
            (2, 1, 201, "2024-01-02", 1, 400),
        ],
    )
    columns = (
        "close_no",
        "so_number",
        "do_number",
        "n_short",
        "cost_total",
        "n_new_lines",
    )
    assert values(second_day_close(spark, tables.folder), *columns, "n_fallback") == [
        (1, "TRSO2403090001", "TRDO24030000001", 0, 200, 2, 0),
        (2, "TRSO2403090002", "TRDO24030000002", 0, 400, 1, 0),
        (2, "TRSO2403100001", "TRDO24030000003", 1, 2 * Decimal("999.12"), 2, 1),
    ]


def test_extreme_order_dates_do_not_block_later_postings(make_books):
    books = make_books(**{**SHOP, "order_lines": [staged_line(1)]})
    posting.post_sales(books)
    days = [date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    stage_lines(
        books,
        *(staged_line(n, order_date=f"{day}T10:00") for n, day in enumerate(days, 2)),
    )
    assert (
        values(posting.post_sales(books).read("sales_order_heads"), "doc_date") == days
    )
    assert not posting.post_sales(books).published


@pytest.mark.parametrize(("tables", "chains"), [(SHOP, [(1, 2), (1, 3)]), ({}, [])])
def test_second_close_succeeds_without_new_sales(spark, make_tables, tables, chains):
    result_df = second_day_close(spark, make_tables(**tables).folder)
    assert values(result_df, "close_no", "branch_id") == chains


def test_audit_reconciles_all_lines_and_includes_days_without_sales(
    make_books, tmp_path
):
    def run_audit(first_day, last_day):
        date_range = date(2024, 1, first_day), date(2024, 1, last_day)
        report = post_and_audit(books, str(tmp_path), host_store_rules, *date_range)
        exported_columns = list(map(list, read_export(report.path)))
        assert exported_columns == [report.rows.columns] * report.rows.count()
        return [
            (day.day, *rest) for day, *rest in values(report.rows.drop("invoice_total"))
        ]

    extra_lines = [staged_line(8, is_sync=True), staged_line(9, is_sync=False)]
    extra_lines.append(staged_line(10, outlet_name=None))
    books = make_books(**{**SHOP, "order_lines": SHOP["order_lines"] + extra_lines})
    host_store_rules = PostingRules(Chain(booked_under={"TOKOVA EAST": "TOKOVA NORTH"}))
    prepare_lookups(books)
    corrupt_parquet_files(books.opening.folder, "order_lines")
    assert run_audit(5, 6) == [
        (5, None, "unknown_store", 1, 0, 0, 0, 111, 0, None, 0, 1),
        (5, 2, "posted", 7, 111, 111, 111, 111, 37740, "TR2024010000002", 3, 0),
        (5, 3, "posted", 1, 0, 0, 0, 0, -111, "TR2024010000001", 0, 0),
        (6, 2, "no_sales", 1, 0, 0, 0, 111, 0, None, 0, 1),
        (6, 3, "no_sales", 0, 0, 0, 0, 0, 0, None, 0, 0),
    ]
    corrupt_parquet_files(books.folder, "order_lines/*/*/*")
    assert run_audit(7, 7) == [
        (7, branch, "no_sales", *[0] * 6, None, 0, 0) for branch in (2, 3)
    ]
    assert books.read("invoice_heads").count() == 2
