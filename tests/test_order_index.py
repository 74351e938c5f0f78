"""Test that load cost scales with batch size, not with the number of orders already staged."""

import re
from datetime import date

import pytest

from tests.support.compare import count_scanned_rows, corrupt_parquet_files, values
from tests.support.tables import (
    make_df,
    make_order_page,
    pos_order,
    staged_line,
    write_table,
)
from tillbook.plans import ingest, order_index, upkeep
from tillbook.plans.staging import append_staging, read_staging
from tillbook.sources.books import Run
from tillbook.streaming.batches import read_table_stream
from tillbook.streaming.sales import stream_ingest_orders

HISTORY_SIZE = 50_000


@pytest.fixture
def books(spark, make_books):
    """Return books with ``HISTORY_SIZE`` staged orders (``old-0``, ...), all on one past date."""
    books = make_books()
    columns = (
        "id",
        "concat('old-', id) order_id",
        "timestamp_ntz '2020-01-01' order_date",
    )
    with books.begin() as run:
        append_staging(run, spark.range(HISTORY_SIZE).selectExpr(*columns))
        run.publish()
    return books


@pytest.fixture
def probed(monkeypatch):
    """Return a list that records the number of rows scanned by each index lookup."""
    scan_counts = []
    original_entries_for = order_index.entries_for

    def spy_entries_for(run, orders):
        entries_df = original_entries_for(run, orders)
        scan_counts.append(count_scanned_rows(entries_df))
        return entries_df

    monkeypatch.setattr(order_index, "entries_for", spy_entries_for)
    return scan_counts


def load(books, *order_ids):
    pages_df = make_df(
        books.spark,
        "pos_responses",
        [make_order_page(1, list(map(pos_order, order_ids)))],
    )
    return values(ingest.load_orders(pages_df, books).read("order_lines"), "order_id")


def test_small_load_scans_fraction_of_index_and_skips_existing_orders(books, probed):
    new_order_ids = [f"new-{n:03d}" for n in range(200)]
    assert load(books, *new_order_ids) == new_order_ids
    upkeep.compact(books, order_index.STAGED_ORDERS.name)
    assert load(books, "old-123", "newer") == ["newer"]
    assert probed[0] == 0 and 0 < probed[1] <= HISTORY_SIZE / 50


@pytest.mark.parametrize("broadcast_hashes", [0, 10])
def test_load_above_probe_limit_skips_existing_orders(
    books, set_conf, monkeypatch, broadcast_hashes
):
    set_conf({order_index.PROBE_LIMIT_CONF: "2"})
    monkeypatch.setattr(order_index, "_BROADCAST_HASHES", broadcast_hashes)
    assert load(books, "old-7", "new", "old-49999") == ["new"]


def test_scanned_rows_stay_bounded_across_micro_batches_and_restart(
    spark, books, probed, tmp_path
):
    corrupt_parquet_files(books.folder, "order_lines/*/*/*")
    for batch_ids in (range(10), range(10, 20)):
        for n in batch_ids:
            page = make_order_page(
                n, [pos_order(f"new-{n}"), pos_order(f"old-{n}"), pos_order("again")]
            )
            write_table(tmp_path / f"{n}.parquet", "pos_responses", [page])
        pages_df = read_table_stream(
            spark, str(tmp_path), "pos_responses", files_per_batch=1
        )
        stream_ingest_orders(pages_df, books).awaitTermination()
    # Each of a batch's three IDs scans at most one 500-row page, regardless of history size.
    assert len(probed) == 20 and max(probed) <= 3 * 500
    staged_order_ids = values(read_staging(books, date(2024, 1, 1)), "order_id")
    assert staged_order_ids == sorted(["again", *(f"new-{n}" for n in range(20))])


def test_load_prunes_staging_partitions_to_requested_days(
    spark, make_books, monkeypatch
):
    books = make_books(
        order_lines=[staged_line(1), staged_line(2, order_date="2024-01-04T10:00")]
    )
    upkeep.prepare_lookups(books)
    assert load(books, "first") == ["first"]
    corrupt_parquet_files(books.folder, "order_lines/*/order_day=2024-01-04/*")
    plans, original_note = {}, Run.note

    def spy_note(run, table, rows, **options):
        plans[table] = rows._jdf.queryExecution().sparkPlan().toString()
        original_note(run, table, rows, **options)

    monkeypatch.setattr(Run, "note", spy_note)
    assert load(books, "order-2", "second") == ["second"]
    assert re.search(r"PartitionFilters: \[[^\]]*order_day", plans[ingest.LOADED_DAYS])
    assert values(books.read(ingest.LOADED_DAYS), "n_existing") == [1, 2]
