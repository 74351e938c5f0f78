import json
from datetime import date
from decimal import Decimal
from pathlib import Path

from tests.support.compare import values
from tests.support.tables import (
    make_df,
    make_order_detail,
    make_order_page,
    pos_order,
    staged_line,
)
from tillbook.operators import orders
from tillbook.plans import ingest, upkeep
from tillbook.plans.staging import read_staging, deduplicate_staging
from tillbook.sources.responses import read_page_files
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.tables import Tables


def test_tenders_are_allocated_equally_across_paid_lines(spark):
    def make_order(order_id, prices, **payments):
        transactions = [
            {"gateway": gateway, "amount": n}
            for gateway, amounts in payments.items()
            for n in amounts
        ]
        details = [make_order_detail(base_price=price) for price in prices]
        return pos_order(order_id, order_details=details, transactions=transactions)

    raw_orders = [
        make_order(
            "a", [50000, 10000, 1], points=[3000, 1000], voucher=[500], cash=[9]
        ),
        make_order("b", [5, 5, 5], points=[100]),
        make_order("c", [1, 0], voucher=[700]),
        pos_order("d"),
    ]
    pages_df = make_df(spark, "pos_responses", [make_order_page(1, raw_orders)])
    lines_df = orders.flatten_order_lines(orders.scan_order_pages(pages_df))
    sorted_lines = values(
        lines_df, "order_id", "line_no", "amount_point", "amount_voucher"
    )
    allocations = [row[2:] for row in sorted_lines]
    one_third = Decimal("33.333333")
    assert allocations == [
        (2000, 250),
        (2000, 250),
        (0, 0),
        *[(one_third, 0)] * 3,
        *[(0, 0)] * 3,
    ]
    assert values(orders.order_tenders(pages_df), "lost_amount") == [0, 0, 0, 700]


def test_parsing_preserves_precision_and_uses_last_duplicate_json_key(spark):
    body = '{"orders":[{"order_id":"x","order_id":"y","total_amount":123456789012.123456}]}'
    pages_df = make_df(spark, "pos_responses", [make_order_page(1, [], body=body)])
    actual = values(orders.scan_order_headers(pages_df), "order_id", "total_amount")
    assert actual == [("y", Decimal("123456789012.123456"))]


def test_load_stages_only_new_valid_orders_and_is_idempotent(make_books):
    invalid_details = [make_order_detail(), make_order_detail(quantity="n/a")]
    books = make_books(
        order_lines=[staged_line(40, order_id="old")],
        pos_responses=[
            make_order_page(
                1,
                [pos_order("old"), pos_order("edited", order_details=invalid_details)],
            ),
            make_order_page(
                2, [pos_order("edited", order_details=[make_order_detail()] * 2)]
            ),
            make_order_page(
                3, [pos_order("edited"), pos_order("it's", customer_last_name="O'Neil")]
            ),
            # Synthetic, intentionally invalid API responses.
            make_order_page(4, [], body='{"orders":[{"order_id":"cut"}'),
            make_order_page(5, [pos_order("refused")], http_status=503),
        ],
    )
    first_run = ingest.load_orders(books.read("pos_responses"), books)

    staged_df = read_staging(books)
    assert staged_df.dtypes == list(SCHEMAS["order_lines"].items())
    expected = [
        (40, "old", None),
        (41, "edited", ""),
        (42, "edited", ""),
        (43, "it's", "O'Neil"),
    ]
    assert values(staged_df, "id", "order_id", "customer_last_name") == expected
    assert values(first_run.read(ingest.LOADED_DAYS)) == [(date(2024, 1, 5), 1, True)]
    quarantined = values(
        books.read(ingest.QUARANTINE), "response_id", "reason", "flawed_order"
    )
    reasons = {response_id: reason for response_id, reason, _ in quarantined}
    assert (
        reasons == {1: "bad_amount", 4: "bad_json", 5: "http_error"}
        and len(quarantined) == 3
    )
    assert json.loads(quarantined[0][2])["order_details"][1]["quantity"] == "n/a"

    assert not ingest.load_orders(books.read("pos_responses"), books).published


def test_page_files_load_incrementally_by_day(spark, make_books, tmp_path):
    for response_id, day in enumerate(["2024-01-05", "2024-01-06"]):
        order = pos_order(
            day, order_date=f"{day}T09:00:00", modified_at=f"{day}T09:00:00"
        )
        page_path = tmp_path / f"request_day={day}" / f"{response_id}-7-0.json"
        page_path.parent.mkdir()
        page_path.write_text(json.dumps({"orders": [order]}, indent=2))
    books = make_books()
    pages_df = read_page_files(spark, str(tmp_path))
    assert values(pages_df, "response_id", "fetch_id", "page_no") == [
        (0, 7, 0),
        (1, 7, 0),
    ]

    ingest.load_orders(pages_df, books, [date(2024, 1, 6)])
    ingest.load_orders(pages_df, books)
    upkeep.compact(books, "order_lines")
    assert values(read_staging(books), "id", "order_id") == [
        (1, "2024-01-06"),
        (2, "2024-01-05"),
    ]
    assert values(read_staging(books, first_day=date(2024, 1, 6)), "id") == [1]


def test_deduplicate_staging_separates_duplicates_and_is_idempotent(spark, tmp_path):
    detail_ids = {1: "d", 2: "d", 3: None, 4: None, 5: "D"}
    lines = [
        staged_line(n, order_id="o", order_detail_id=detail_id)
        for n, detail_id in detail_ids.items()
    ]
    lines = make_df(spark, "order_lines", lines)
    first_output = Tables(spark, str(tmp_path / "once"))
    assert values(deduplicate_staging(lines, first_output), "id", "kept_id") == [(2, 1)]
    assert values(first_output.read("order_lines")) == values(lines.filter("id != 2"))
    second_output = Tables(spark, str(tmp_path / "twice"))
    assert deduplicate_staging(
        first_output.read("order_lines"), second_output
    ).isEmpty()


def test_json_numbers_preserve_their_original_text(spark):
    ids = ["1.50", "1.5", "1e3", "-0", "0.0000001", "1234567890" * 4, "12", '{"a":1}']
    amount = "1.23456789012123456e11"
    json_like_id = 'say "order_id": 1.50'
    json_orders = [
        f'{{"order_id": {order_id},"total_amount":{amount},"subtotal":"{amount}"}}'
        for order_id in ids
    ]
    json_orders.append(json.dumps({"order_id": json_like_id}))
    pages = [make_order_page(1, [], body=f'{{"orders":[{",".join(json_orders)}]}}')]
    pages.append(make_order_page(2, [], body='{"orders":[{"order_id":01.50}]}'))
    orders_df = orders.filter_order_rows(
        orders.scan_order_headers(make_df(spark, "pos_responses", pages))
    )
    assert values(orders_df, "order_id") == sorted([*ids, json_like_id])
    exact_amount = Decimal("123456789012.123456")
    assert set(values(orders_df, "total_amount", "subtotal_header")) == {
        (exact_amount, exact_amount),
        (None, None),
    }


def test_payments_invalidate_order_only_when_line_allocation_overflows(spark):
    transactions = [{"gateway": "points", "amount": 600_000_000_000}] * 2 + [
        {"amount": "n/a"}
    ]
    raw_orders = [
        pos_order(n, transactions=transactions, order_details=[make_order_detail()] * n)
        for n in (1, 2)
    ]
    pages_df = make_df(spark, "pos_responses", [make_order_page(1, raw_orders)])
    errors = values(orders.scan_order_pages(pages_df), "order_id", "flaw")
    assert errors == [("1", "bad_amount"), ("2", None)]


def test_empty_and_misnamed_page_files_are_quarantined(spark, make_books, tmp_path):
    folder = tmp_path / "request_day=2024-01-05"
    folder.mkdir()
    (folder / "2.json").touch()
    for name in ("1.json", "copy of 1.json"):
        (folder / name).write_text(json.dumps({"orders": [pos_order(name)]}))
    books = make_books()
    pages_df = read_page_files(spark, str(tmp_path))
    ingest.load_orders(pages_df, books, [date(2024, 1, 5)])
    assert values(read_staging(books), "order_id") == ["1.json"]
    reasons = values(books.read(ingest.QUARANTINE), "reason")
    assert reasons == ["misnamed: copy of 1.json", "no_body"]
    assert not ingest.load_orders(pages_df, books).published


def test_incremental_batch_does_not_scan_staging_and_writes_one_file_per_day(
    spark, make_books
):
    def stage_batch(*order_ids):
        pages = [
            make_order_page(n, [pos_order(order_id)])
            for n, order_id in enumerate(order_ids)
        ]
        with books.begin() as run:
            ingest.stage_orders(run, make_df(spark, "pos_responses", pages))
            return run.publish().read("order_lines")

    books = make_books(order_lines=[staged_line(40, order_id="old")])
    stage_batch("a")
    for path in books.read("order_lines").inputFiles():
        Path(path.removeprefix("file://")).write_text(
            "spoilt on purpose, so that reading it fails"
        )
    appended_df = stage_batch("old", "a", *"bcdefgh")
    assert values(appended_df, "id", "order_id") == list(enumerate("bcdefgh", start=42))
    assert len(appended_df.inputFiles()) == 1
