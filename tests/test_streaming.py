import re
from datetime import datetime
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import values
from tests.support.tables import (
    make_order_page,
    pos_order,
    make_sheet_rows,
    staged_line,
    make_store_records,
    write_table,
)
from tests.support.xlsx import sheet_rows_to_workbooks, build_workbook
from tillbook.plans import ingest, posting
from tillbook.plans.intake import UNREADABLE_WORKBOOKS
from tillbook.plans.staging import POSTED_LINES, read_staging
from tillbook.sources.books import Run
from tillbook.sources.schemas import SCHEMAS
from tillbook.streaming import batches, inbox, sales, stock
from tillbook.streaming.batches import publish_batches, read_table_stream

MASTER_TABLES = {
    "master_records": make_store_records(2, "TOKOVA NORTH"),
    "products": [(1, "A"), (2, "B")],
}


@pytest.fixture
def crash_once(monkeypatch):
    """Run a stream that fails after publishing a micro-batch but before Spark commits it."""

    def run_until_crash(start_stream) -> None:
        original_publish = Run.publish

        def publish_then_fail(self, covered=None):
            result = original_publish(self, covered)
            if covered:
                raise RuntimeError("power cut")
            return result

        with monkeypatch.context() as patch:
            patch.setattr(Run, "publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                start_stream().awaitTermination()

    return run_until_crash


@pytest.fixture
def feed(spark, tmp_path, crash_once):
    """Stream two micro-batches, crashing on the first so it is replayed before the second."""

    def run_batches(stream_job, books, table, first_batch, second_batch) -> None:
        def start_stream():
            return stream_job(read_table_stream(spark, str(tmp_path), table), books)

        write_table(tmp_path / "1.parquet", table, first_batch)
        crash_once(start_stream)
        write_table(tmp_path / "2.parquet", table, second_batch)
        start_stream().awaitTermination()

    return run_batches


def test_order_stream_deduplicates_keeping_first_valid_version(make_books, feed):
    books = make_books(order_lines=[staged_line(1, order_id="old")])
    first_batch = [
        make_order_page(
            1, [pos_order("a", total_amount=1), pos_order("b", total_amount=None)]
        )
    ]
    second_batch = [
        make_order_page(
            2, [pos_order(order_id, total_amount=2) for order_id in ("a", "b", "old")]
        )
    ]
    feed(sales.stream_ingest_orders, books, "pos_responses", first_batch, second_batch)
    staged = values(read_staging(books), "id", "order_id", "total_amount")
    assert staged == [(1, "old", 0), (2, "a", 1), (3, "b", 2)]
    assert values(books.read(ingest.QUARANTINE), "order_id", "reason") == [
        ("b", "bad_amount")
    ]


def test_daily_sales_rounds_after_aggregation_and_quarantines_late_lines(
    make_books, feed
):
    books = make_books(**MASTER_TABLES)
    first_batch = [
        staged_line(1, subtotal_detail="0.004"),
        staged_line(2, sku="B", order_date="2030-01-01", created_at="2024-01-05"),
    ]
    second_batch = [
        staged_line(3, subtotal_detail="0.004"),
        staged_line(4, created_at="2024-01-06"),
    ]
    feed(sales.stream_daily_sales, books, "order_lines", first_batch, second_batch)
    daily_sales = values(
        books.read(sales.DAILY_SALES), "product_id", "qty", "gross_total"
    )
    assert daily_sales == [(1, 2, Decimal("0.01")), (2, 1, 111)]
    late_df = books.read(sales.LATE_LINES)
    assert values(late_df, "id") == [4] and late_df.columns == list(
        SCHEMAS["order_lines"]
    )
    # The date partition with no sales in the second batch stays in the first run's directory.
    file_paths = "".join(books.read(sales.DAILY_SALES).inputFiles())
    run_partitions = re.findall(r"run=0+(\d)-\w+/sales_date=(\d+)", file_paths)
    assert sorted(run_partitions) == [("1", "2030"), ("2", "2024")]


def test_late_lines_create_new_document_chain_without_double_posting(make_books, feed):
    books = make_books(**MASTER_TABLES)
    first_batch = [staged_line(1)]
    second_batch = [staged_line(1), staged_line(2, quantity=5)]
    feed(sales.stream_post_sales, books, "order_lines", first_batch, second_batch)
    chains = values(
        posting.summarize_posted_chains(books), "so_number", "invoice_number", "n_short"
    )
    assert chains == [(f"TRSO240105000{n}", f"TR202401000000{n}", 1) for n in (1, 2)]
    assert values(books.read("invoice_details"), "detail_id", "qty") == [(1, 1), (2, 5)]
    assert values(books.read(POSTED_LINES), "id") == [1, 2]


@pytest.mark.parametrize("fold_at", [1, 16])
def test_balances_include_duplicate_and_backdated_movements(
    make_books, feed, monkeypatch, fold_at
):
    monkeypatch.setattr(stock, "_FOLD_AT", fold_at)
    books = make_books()
    first_batch = [(1, 1, "2024-03-01", 5, None)] * 2 + [(2, 1, "2024-03-01", 1, 0)]
    feed(
        stock.stream_stock_balances,
        books,
        "stock_ledger",
        first_batch,
        [(1, 1, "2020-01-01", None, 3)],
    )
    balances = values(
        stock.read_current_balances(books), "on_hand", "n_movements", "last_moved_at"
    )
    assert balances == [(1, 1, datetime(2024, 3, 1)), (7, 3, datetime(2024, 3, 1))]


def test_workbook_stream_ingests_each_file_exactly_once(
    make_books, crash_once, tmp_path
):
    books = make_books(**MASTER_TABLES)
    ((file_name, _, _, content),) = sheet_rows_to_workbooks(
        make_sheet_rows("new.xlsx", "product", [], [["a"], ["Z"], ["A"]])
    )

    def start_stream():
        return inbox.stream_workbook_folder(str(tmp_path), "product", None, books)

    (tmp_path / file_name).write_bytes(content)
    crash_once(start_stream)
    # Synthetic file, deliberately truncated.
    (tmp_path / "cut.xlsx").write_bytes(content[:50])
    (tmp_path / "blank.xlsx").write_bytes(build_workbook(""))
    start_stream().awaitTermination()
    (tmp_path / "empty.xlsx").touch()
    start_stream().awaitTermination()
    assert values(books.read(inbox.INBOX_CHECKS)) == [
        ("blank.xlsx", "product", True, 0, 0),
        ("cut.xlsx", "product", False, 0, 0),
        ("empty.xlsx", "product", False, 0, 0),
        ("new.xlsx", "product", True, 3, 2),
    ]
    assert values(books.read("sheet_rows"), "row_no") == [0, 1, 2, 3, 4]
    assert values(books.read(UNREADABLE_WORKBOOKS), "file_name") == [
        "cut.xlsx",
        "empty.xlsx",
    ]


@pytest.mark.parametrize("by_executors", [True, False])
def test_workbook_stream_tracks_files_separately_per_form_kind(
    spark, make_books, tmp_path, by_executors
):
    books = make_books(**MASTER_TABLES)
    inbox_dir = str(tmp_path)
    if not by_executors:
        hadoop_conf = spark._jsc.hadoopConfiguration()
        hadoop_conf.set("fs.viewfs.mounttable.inboxes.link./in", tmp_path.as_uri())
        inbox_dir = "viewfs://inboxes/in"
    for kind in ("product", "purchase"):
        (tmp_path / kind).mkdir()
        (tmp_path / kind / "empty.xlsx").touch()
        inbox.stream_workbook_folder(
            f"{inbox_dir}/{kind}", kind, None, books
        ).awaitTermination()
    assert values(books.read(UNREADABLE_WORKBOOKS), "kind") == ["product", "purchase"]


def test_page_stream_ingests_files_once_and_skips_empty_triggers(
    make_books, crash_once, tmp_path
):
    books = make_books()
    partition_dir = tmp_path / "request_day=2024-01-05"
    partition_dir.mkdir()

    def write_page(page_number, order_ids):
        page = make_order_page(
            page_number, [pos_order(order_id) for order_id in order_ids]
        )
        (partition_dir / f"{page_number}.json").write_text(page["body"])

    def start_stream():
        return sales.stream_page_folder(str(tmp_path), books)

    write_page(2, "ab")
    crash_once(start_stream)
    write_page(2, "x")
    write_page(1, "bc")
    (partition_dir / "3.json").touch()
    start_stream().awaitTermination()
    start_stream().awaitTermination()
    assert books.begin().number == 3
    assert values(read_staging(books), "id", "order_id") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    assert values(books.read(ingest.QUARANTINE), "response_id") == [3]


def test_failed_run_files_are_reprocessed_and_file_log_is_compacted(
    outbox, tmp_path_factory, monkeypatch
):
    monkeypatch.setattr(batches, "_COMPACT_EVERY", 2)
    landing_dir = tmp_path_factory.mktemp("landing")
    call_counter = count()

    def append_files(run, files_df):
        run.append("contents", files_df.select("content"))
        if next(call_counter) == 0:
            raise OSError("stopped before publishing")

    def process_available_files():
        batches.publish_files(
            str(landing_dir), "*", outbox, "notes", append_files
        ).awaitTermination()

    (landing_dir / "one").write_text("1")
    with pytest.raises(StreamingQueryException, match="stopped before publishing"):
        process_available_files()
    process_available_files()
    (landing_dir / "two").write_text("2")
    process_available_files()
    assert values(outbox.read("contents")) == [b"1", b"2"]
    assert values(outbox.read("files_of_notes"), "entry") == ["one", "two"]
    assert len(outbox.begin().folders("files_of_notes")) == 1


def test_stream_periodically_compacts_small_files(
    spark, make_books, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "_COMPACT_EVERY", 2)
    books = make_books()
    for page_number, order_ids in enumerate(("a", "b", "ac"), 1):
        page = make_order_page(
            page_number, [pos_order(order_id) for order_id in order_ids]
        )
        write_table(tmp_path / f"{page_number}.parquet", "pos_responses", [page])
        pages_df = read_table_stream(spark, str(tmp_path), "pos_responses")
        sales.stream_ingest_orders(pages_df, books).awaitTermination()
    assert values(read_staging(books), "id", "order_id") == [
        (1, "a"),
        (2, "b"),
        (3, "c"),
    ]
    file_paths = "".join(books.read("order_lines").inputFiles())
    assert sorted(re.findall(r"run=0+(\d)-", file_paths)) == ["3", "4"]


def test_batch_is_retried_on_concurrent_publish_conflict(spark, outbox, tmp_path):
    attempts = count()

    def append_batch(run, batch_df):
        if next(attempts) == 0:
            concurrent_run = outbox.begin()
            concurrent_run.append("other", spark.range(1))
            concurrent_run.publish()
        run.append("rates", batch_df)

    landing_dir = tmp_path / "landing"
    write_table(landing_dir / "1.parquet", "fx_rates", [(1, "USD")])
    rates_df = read_table_stream(spark, str(landing_dir), "fx_rates")
    publish_batches(rates_df, outbox, "rates", append_batch).awaitTermination()
    assert (values(outbox.read("rates"), "rate_id"), values(outbox.read("other"))) == (
        [1],
        [0],
    )
