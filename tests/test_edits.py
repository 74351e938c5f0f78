from datetime import date

from tests.support.compare import corrupt_parquet_files, values
from tests.support.tables import (
    make_df,
    make_order_detail,
    make_order_page,
    pos_order,
    staged_line,
    make_store_records,
)
from tillbook.plans import edits, ingest, posting
from tillbook.plans.staging import read_staging
from tillbook.sources.schemas import SCHEMAS


def make_order_version(order_id: str, hour: int, *quantities: int, **fields) -> dict:
    details = [make_order_detail(quantity=quantity) for quantity in quantities]
    modified_at = f"2024-01-05T{hour}:00:00"
    return pos_order(order_id, modified_at=modified_at, order_details=details, **fields)


def pages(books, response_id: int, *orders: dict):
    return make_df(
        books.spark, "pos_responses", [make_order_page(response_id, list(orders))]
    )


def test_merge_replaces_pending_orders_and_only_logs_edits_to_locked_orders(make_books):
    books = make_books(
        order_lines=[
            staged_line(1, order_id="copied"),
            staged_line(2, order_id="copied", order_date="2024-01-04T10:00"),
            staged_line(3, order_id="held"),
            staged_line(4, order_id="held", is_sync=False),
            staged_line(5),
        ]
    )
    original_rows = values(read_staging(books))
    responses_df = pages(
        books,
        1,
        *(
            make_order_version("copied", 12, 7, 8, 9),
            make_order_version("copied", 12, 1),
            make_order_version("copied", 11, 2),
        ),
        *(make_order_version("held", 11, 5), make_order_version("new", 11, 1)),
        *(make_order_version("twice", 10, 1), make_order_version("twice", 11, 4)),
    )
    ingest.load_orders(responses_df, books)
    merge_result = edits.merge_edits(
        responses_df.union(pages(books, 2, make_order_version("not loaded", 11, 1))),
        books,
    )

    edit_log_df = merge_result.read(edits.ORDER_EDITS)
    assert values(edit_log_df, "order_id", "action", "n_before", "qty_change") == [
        ("copied", "replaced", 2, 22),
        ("held", "locked", 2, 3),
        ("twice", "replaced", 1, 3),
    ]
    staging_df = read_staging(books)
    assert staging_df.dtypes == list(SCHEMAS["order_lines"].items())
    assert values(staging_df.filter("id <= 5")) == original_rows[2:]
    expected_new_rows = [
        (6, "new", 1),
        (8, "copied", 7),
        (9, "copied", 8),
        (10, "copied", 9),
        (11, "twice", 4),
    ]
    assert (
        values(staging_df.filter("id > 5"), "id", "order_id", "quantity")
        == expected_new_rows
    )
    assert (
        values(books.read(edits.REPLACED_LINES).drop("run_no"))[:2] == original_rows[:2]
    )
    assert values(books.read(edits.LOCKED_EDITS), "order_id", "subtotal_change") == [
        ("held", -111)
    ]
    assert not edits.merge_edits(responses_df, books).published
    assert not ingest.load_orders(responses_df, books).published


def test_stale_version_is_ignored_and_posting_uses_edit_and_locks_order(make_books):
    def merge_and_get_actions(response_id, order, days=None):
        merge_result = edits.merge_edits(pages(books, response_id, order), books, days)
        return values(merge_result.read(edits.ORDER_EDITS), "action")

    books = make_books(
        master_records=make_store_records(2, "TOKOVA NORTH"),
        products=[(1, "A")],
        order_lines=[
            staged_line(1, order_id="a"),
            staged_line(2, order_date="2024-01-01", is_sync=True),
        ],
    )
    assert (
        merge_and_get_actions(1, make_order_version("a", 15, 3), [date(2024, 1, 6)])
        == []
    )
    assert merge_and_get_actions(
        1, make_order_version("a", 15, 3, order_date="2024-01-04T09:00:00")
    ) == ["replaced"]
    assert merge_and_get_actions(2, make_order_version("a", 14, 9)) == []
    posting_result = posting.post_sales(books)
    assert values(posting_result.read("sales_order_heads"), "doc_date") == [
        date(2024, 1, 4)
    ]
    assert values(posting_result.read("invoice_details"), "qty") == [3]
    corrupt_parquet_files(books.folder, "order_lines/*/order_day=2024-01-01/*")
    assert merge_and_get_actions(3, make_order_version("a", 16, 4)) == ["locked"]
