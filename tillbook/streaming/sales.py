"""Streaming order ingestion, daily sales aggregation and sales posting.

None of these streams uses a watermark. Tills can reconnect days late and past days get reloaded,
and a late sale must never be dropped. State is stored in the books instead.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.config import Chain, PostingRules
from tillbook.functions.money import total
from tillbook.operators import orders, sales
from tillbook.operators.frames import union_by_name
from tillbook.operators.sales import SALES_COLUMNS, SALES_KEY, SALES_SUMS
from tillbook.operators.stores import resolve_store_accounts
from tillbook.plans.ingest import stage_orders
from tillbook.plans.posting import post_lines
from tillbook.plans.staging import POSTED_LINES, read_posted_line_ids
from tillbook.plans.upkeep import prepare_lookups
from tillbook.sources.books import Books, Run
from tillbook.sources.partitioned import PartitionedTable, distinct_values
from tillbook.sources.responses import (
    PAGE_FILE_GLOB,
    files_to_pages,
    get_day_folder_globs,
)
from tillbook.sources.scratch import materialize
from tillbook.streaming.batches import publish_batches, publish_files

DAILY_SALES = "daily_sales"
LATE_LINES = "late_lines"

_DAILY_SALES_TABLE = PartitionedTable(DAILY_SALES, "sales_date")


def stream_ingest_orders(
    responses: DataFrame, books: Books, every: str | None = None
) -> StreamingQuery:
    """Stage each order once as pages arrive, keeping the first valid version as a batch load does.

    Each micro-batch looks up its own IDs in the staged order index and reads no other history.
    """
    return publish_batches(
        orders.filter_order_pages(responses), books, "orders", stage_orders, every
    )


def stream_page_folder(
    folder: str,
    books: Books,
    days: Collection[date] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``stream_ingest_orders``, for page files moved into daily partition folders.

    See ``read_page_files`` for the layout. Empty and misnamed files are quarantined, once each.
    """

    def process_files(run: Run, files: DataFrame) -> None:
        stage_orders(run, files_to_pages(files))

    return publish_files(
        folder,
        PAGE_FILE_GLOB,
        books,
        "orders",
        process_files,
        every,
        get_day_folder_globs(days),
    )


def stream_daily_sales(
    lines: DataFrame, books: Books, chain: Chain = Chain(), every: str | None = None
) -> StreamingQuery:
    """Update ``daily_sales`` incrementally; lines loaded after their order date go to ``late_lines``.

    The table stores unrounded sums alongside the amounts, so rounding errors do not accumulate
    across batches. Each batch reads and overwrites only the date partitions it has sales for.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        is_late = F.to_date("created_at") > F.to_date("order_date")
        run.append(LATE_LINES, batch.filter(is_late))
        on_time_lines = batch.filter(~is_late)
        stores = resolve_store_accounts(run.read("master_records"), chain)
        sums = materialize(
            sales.aggregate_daily_sums(on_time_lines, stores, run.read("products"))
        )
        days = distinct_values(sums, "sales_date")
        if run.has(DAILY_SALES):
            grouped = union_by_name(sums, _DAILY_SALES_TABLE.read(run, days)).groupBy(
                *SALES_KEY
            )
            sums = grouped.agg(*(total(name).alias(name) for name in SALES_SUMS))
        unrounded_columns = (name for name in SALES_SUMS if name != "qty")
        daily_sales = sums.select(
            *SALES_KEY, *sales.rounded_amounts(), *unrounded_columns
        )
        _DAILY_SALES_TABLE.append(
            run, daily_sales, replacing=_DAILY_SALES_TABLE.folders(run, days)
        )

    return publish_batches(lines, books, "daily_sales", process_batch, every)


def stream_post_sales(
    lines: DataFrame,
    books: Books,
    rules: PostingRules = PostingRules(),
    every: str | None = None,
) -> StreamingQuery:
    """Post lines as they are staged. Late lines for a store-day create an additional document chain.

    Lines are identified by their staging ``id``, so those already posted by a nightly run on the
    same books are skipped. The tables are first partitioned for lookups, so a batch reads only its
    stores' balances and cost layers and its months' document numbers, and never scans the ledger.
    """

    def process_batch(run: Run, batch: DataFrame) -> None:
        if run.has(POSTED_LINES):
            bounds = F.collect_set(F.to_date("order_date")), F.min("id"), F.max("id")
            days, min_id, max_id = batch.agg(*bounds).first()
            posted_ids = read_posted_line_ids(run, days=days).filter(
                F.col("id").between(min_id, max_id)
            )
            batch = batch.join(posted_ids, "id", "left_anti")
        post_lines(run, batch, rules)

    prepare_lookups(books, staging=False)
    return publish_batches(
        lines.select(*SALES_COLUMNS), books, "posting", process_batch, every
    )
