"""Check that stock and document number lookups avoid full scans without changing results."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support.compare import count_scanned_rows, corrupt_parquet_files, values
from tests.support.tables import (
    make_df,
    make_sheet_rows,
    staged_line,
    make_store_records,
    write_table,
)
from tillbook.operators import fifo
from tillbook.operators.stock import STOCK_KEY
from tillbook.plans import approval, imports, posting, stockroom, upkeep
from tillbook.sources.tables import conform_to_table
from tillbook.streaming.batches import read_table_stream
from tillbook.streaming.sales import stream_post_sales

INPUT_TABLES = {
    "master_records": [
        *make_store_records(2, "TOKOVA NORTH"),
        *make_store_records(3, "TOKOVA EAST"),
        (9, "user", "boss", None, 1),
    ],
    "products": [(1, "A"), (2, "B")],
    "stock_ledger": [
        (1, 201, "2024-01-01", 3, 0),
        (1, 301, "2024-01-01", 9, 0),
        (2, 201, "2024-01-01", 5, None),
    ],
    "cost_layers": [
        (1, 1, 201, "2024-01-02", 1, 400),
        (2, 1, 201, "2024-01-01", 2, 100),
        (3, 1, 301, "2024-01-01", 9, None),
    ],
    "document_heads": [
        ("TRSO2401050007", "sales_order", "2023-12-31", 2),
        ("TR2024010000041", "goods_delivery", "2024-01-02", 2),
        ("TRSO2312310099", "sales_order", "2023-12-31", 2),
        ("by hand", "sales_order", "2024-01-05", 2),
    ],
}


def get_balances(books, **filters):
    layers_df = stockroom.query_stock_layers(books, **filters).filter("layer_no <= 1")
    return values(layers_df, *STOCK_KEY, "opening_qty", "on_hand")


def test_ledger_update_skips_snapshotted_movements_and_is_idempotent(spark, make_books):
    books = make_books(**INPUT_TABLES)
    assert get_balances(books, warehouses=[201]) == [(1, 201, 0, 3), (2, 201, 0, 0)]
    upkeep.prepare_lookups(books)
    assert not upkeep.prepare_lookups(books).published
    corrupt_parquet_files(books.opening.folder, "stock_ledger")

    backdated_df = make_df(spark, "stock_ledger", [(2, 201, "2020-01-01", None, 1)] * 2)
    assert stockroom.update_ledger(books, backdated_df, "monday").published
    assert not stockroom.update_ledger(books, backdated_df, "monday").published
    corrupt_parquet_files(books.folder, "stock_ledger/*/*")
    assert get_balances(books, products=[2]) == [(2, 201, 0, 3)]

    corrupt_parquet_files(books.folder, "*/*/location_id=301/*")
    assert upkeep.prepare_lookups(books).published
    assert get_balances(books, warehouses=[201]) == [(1, 201, 3, 3), (2, 201, 3, 3)]


def test_stock_query_by_day_prunes_other_days_and_stores(make_books):
    other_store_line = staged_line(
        3, order_date="2024-01-06T10:00", outlet_name="TOKOVA EAST"
    )
    books = make_books(
        **INPUT_TABLES,
        order_lines=[staged_line(1), staged_line(2, sku="B"), other_store_line],
    )
    upkeep.prepare_lookups(books)
    all_rows = values(stockroom.query_stock_layers(books))
    assert [row[:4] + row[5:9] for row in all_rows] == [
        (1, 201, 1, 2, 2, 100, 2, 200),
        (1, 201, 2, 1, 1, 400, 3, 600),
        (1, 301, 1, 3, 9, 0, 9, 0),
        (2, 201, 0, *[None] * 5),
    ]
    for pattern in ("*/*/location_id=301/*", "*/*/order_day=2024-01-06/*"):
        corrupt_parquet_files(books.folder, pattern)
    day_rows = values(stockroom.query_stock_layers(books, [date(2024, 1, 5)]))
    assert day_rows == [row for row in all_rows if row[1] == 201]


def test_product_filter_scans_small_fraction_of_stock_rows(spark, make_books):
    books, num_rows = make_books(), 60_000
    columns = ("id layer_id", "id % 20000 product_id", "id % 3 location_id")
    df = spark.range(num_rows).selectExpr(*columns)
    run = books.begin()
    run.append_all(
        {
            table: conform_to_table(df, table)
            for table in ("cost_layers", "stock_ledger")
        }
    )
    run.publish()
    upkeep.prepare_lookups(books)
    for table in (stockroom.COST_LAYERS, stockroom.BALANCE_SNAPSHOT):
        assert (
            3
            <= count_scanned_rows(books.read(table.name).filter("product_id = 777"))
            <= num_rows / 25
        )


def test_micro_batch_skips_ledger_and_prunes_other_stores_and_months(
    spark, make_books, tmp_path
):
    def post_batch(*lines):
        write_table(tmp_path / f"{lines[0]['id']}.parquet", "order_lines", list(lines))
        stream_df = read_table_stream(spark, str(tmp_path), "order_lines")
        stream_post_sales(stream_df, books).awaitTermination()

    books = make_books(**INPUT_TABLES)
    post_batch(staged_line(1, quantity=2))
    approval.approve_documents(books)
    for table in ("stock_ledger", "cost_layers", "document_heads"):
        corrupt_parquet_files(books.opening.folder, table)
    for pattern in (
        "stock_ledger/*",
        "*/*/location_id=301",
        "*/*/_month=2312",
        "*/*/_month=none",
    ):
        corrupt_parquet_files(books.folder, f"{pattern}/*")
    post_batch(staged_line(2))
    post_batch(staged_line(3, quantity=2))
    chains_df = posting.summarize_posted_chains(books)
    assert values(
        chains_df, "so_number", "invoice_number", "n_short", "cost_total"
    ) == [
        ("TRSO2401050008", "TR2024010000042", 0, 200),
        ("TRSO2401050009", "TR2024010000043", 0, 400),
        ("TRSO2401050010", "TR2024010000044", 1, 2 * Decimal("999.12")),
    ]


def test_compaction_preserves_stock_and_register_partitioning(spark, make_books):
    books = make_books(**INPUT_TABLES, order_lines=[staged_line(1)])
    upkeep.prepare_lookups(books)
    posting.post_sales(books)
    approval.approve_documents(books)
    tables = ("cost_layers", "document_heads")
    rows_before = [values(books.read(table)) for table in tables]
    assert upkeep.compact_recent(books).published
    assert [values(books.read(table)) for table in tables] == rows_before
    partition_dirs = [name for table in tables for name in books.begin().folders(table)]
    assert [name.split("=")[1] for name in partition_dirs] == [
        "201",
        "301",
        "2312",
        "2401",
        "none",
    ]


def test_transfer_approval_consumes_stock_and_is_idempotent(spark, make_books):
    def dispatch_transfer(name, *quantities):
        header = ["2023-12-30", "TOKOVA NORTH", "TOKOVA EAST", "SHOP", "SHOP"]
        rows = make_sheet_rows(
            name, "transfer", header, [["A", "", quantity] for quantity in quantities]
        )
        sheets_df = make_df(spark, "sheet_rows", rows)
        return imports.import_transfers(
            sheets_df, books, datetime(2024, 1, 9), approve=True
        )

    books = make_books(**INPUT_TABLES)
    dispatch_transfer("first", "1.5", "0", "-1", "2")
    second_details_df = dispatch_transfer("second", "1").read("goods_delivery_details")
    assert values(second_details_df, "cost_is_fallback") == [True]
    assert not approval.approve_transfers(books).published

    columns = (
        "ref_line_id",
        "piece_no",
        "layer_id",
        "qty",
        "unit_cost",
        "destination_branch_id",
    )
    assert values(books.read(approval.IN_TRANSIT), *columns) == [
        (1, 1, 4, 1, 100, 3),
        (1, 2, 2, 0.5, 100, 3),
        (4, 1, 2, 1.5, 100, 3),
        (4, 2, 1, 0.5, 400, 3),
        (5, 1, 1, 0.5, 400, 3),
        (5, 2, None, 0.5, Decimal("999.12"), 3),
    ]
    assert values(books.read("cost_layers"), "layer_id", "qty") == [
        (1, 0),
        (2, 0),
        (3, 9),
        (4, 0),
    ]
    assert books.read("stock_ledger").count() == 3 + 5
    assert get_balances(books, products=[1]) == [(1, 201, 0, -0.5), (1, 301, 0, 9)]


@pytest.mark.parametrize("is_spread_out", [False, True])
def test_fifo_allocation_matches_sequential_reference(spark, request, is_spread_out):
    if is_spread_out:
        request.getfixturevalue("as_on_a_cluster")
    rng = random.Random(5)
    days = ("2024-01-01", "2024-01-02", "2024-01-03")
    layers = [
        (n, rng.randrange(5), 1, rng.choice(days), rng.randint(-1, 4))
        for n in range(60)
    ]
    demand = [(n, rng.randrange(1, 6), 1, rng.randint(-1, 4)) for n in range(60)]

    remaining = {layer: layer[4] for layer in sorted(layers, key=lambda row: row[3])}
    expected = []
    for demand_id, product_id, _, unmet_qty in demand:
        allocations = []
        for layer in remaining:
            if (
                layer[1] == product_id
                and (allocated_qty := min(unmet_qty, remaining[layer])) > 0
            ):
                allocations.append((layer[0], allocated_qty))
                remaining[layer], unmet_qty = (
                    remaining[layer] - allocated_qty,
                    unmet_qty - allocated_qty,
                )
        allocations += [(None, unmet_qty)] * (unmet_qty > 0)
        expected += [
            (demand_id, piece_no, *allocation)
            for piece_no, allocation in enumerate(allocations, 1)
        ]

    schema = "id bigint, product_id bigint, location_id bigint, qty decimal(18,6)"
    layers_df = make_df(spark, "cost_layers", layers)
    actual_df = fifo.allocate_demand_to_layers(
        make_df(spark, schema, demand), layers_df, "id"
    )
    assert values(actual_df, "id", "piece_no", "layer_id", "qty") == expected
