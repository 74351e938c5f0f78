"""Check that transfers are received exactly once and keep their stock date and unit cost."""

from datetime import datetime

from tests.support.compare import corrupt_parquet_files, values
from tests.support.tables import make_df, make_sheet_rows, make_store_records
from tillbook.plans import imports, stockroom, upkeep
from tillbook.plans.receiving import (
    COUNT_DISCREPANCIES,
    TRANSFER_RECEIPTS,
    receive_transfers,
)

INPUT_TABLES = {
    "master_records": [
        *make_store_records(2, "TOKOVA NORTH"),
        *make_store_records(3, "TOKOVA EAST"),
        (8, "location", "BACK ROOM", "002", 3),
        (9, "user", "boss", None, 1),
    ],
    "products": [(1, "A")],
    "stock_ledger": [(1, 201, "2024-01-01", 5, 0)],
    "cost_layers": [
        (1, 1, 201, "2024-01-02", 3, 400),
        (2, 1, 201, "2024-01-01", 2, 100),
        (7, 1, 401, "2024-01-01", 1, 1),
    ],
}
ARRIVAL_TIME = datetime(2024, 1, 10, 8)


def test_receives_counted_quantities_in_fifo_order_exactly_once(
    spark, make_books, as_on_a_cluster
):
    def receive(*counts):
        counts_df = make_df(
            spark, "ref_line_id bigint, counted_qty decimal(18,6)", list(counts)
        )
        return receive_transfers(books, ARRIVAL_TIME, counts_df)

    books = make_books(**INPUT_TABLES)
    upkeep.prepare_lookups(books, staging=False)
    header = ["2024-01-09", "TOKOVA NORTH", "TOKOVA EAST", "SHOP", "SHOP"]
    form_rows = make_sheet_rows(
        "form", "transfer", header, [["A", "", "4"], ["A", "", "2"]]
    )
    imports.import_transfers(
        make_df(spark, "sheet_rows", form_rows), books, ARRIVAL_TIME, approve=True
    )

    first_run = receive(
        (1, 1), (1, 2.5), (1, 2.5), (2, 9), (2, None), (None, 1), (77, 1)
    )
    assert values(
        first_run.read(TRANSFER_RECEIPTS), "layer_id", "stock_date", "qty", "unit_cost"
    ) == [
        (8, datetime(2024, 1, 1), 2, 100),
        (9, datetime(2024, 1, 2), 0.5, 400),
        (10, datetime(2024, 1, 2), 1, 400),
        (11, ARRIVAL_TIME, 1, 100),
    ]
    discrepancies = values(
        first_run.read(COUNT_DISCREPANCIES), "ref_line_id", "finding"
    )
    assert discrepancies == [(1, "short"), (2, "surplus"), (77, "not_sent")]

    second_run = receive((1, 2), (2, 2))
    assert not second_run.published
    assert values(second_run.read(COUNT_DISCREPANCIES), "ref_line_id", "finding") == [
        (1, "below_received")
    ]

    corrupt_parquet_files(books.folder, "cost_layers/*/location_id=401/*")
    remaining_df = receive_transfers(books, ARRIVAL_TIME).read(TRANSFER_RECEIPTS)
    assert values(remaining_df, "layer_id", "ref_line_id", "piece_no", "qty") == [
        (12, 1, 2, 1.5)
    ]
    layers_df = stockroom.query_stock_layers(books, warehouses=[301])
    assert values(layers_df, "layer_no", "on_hand") == [
        (layer_no, 6) for layer_no in range(1, 6)
    ]


def test_receiving_is_noop_without_dispatched_transfers(make_books):
    assert not receive_transfers(make_books(**INPUT_TABLES), ARRIVAL_TIME).published
