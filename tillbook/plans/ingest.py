"""Order ingestion: load landed API pages into staging, each order atomically and exactly once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import is_in_date_range
from tillbook.operators import fetches, orders
from tillbook.operators.ordering import add_running_total
from tillbook.operators.orders import LANDING_KEY
from tillbook.plans import order_index
from tillbook.plans.staging import append_lines, get_last_line_id, read_staged_lines
from tillbook.sources.books import Books, Receipt, Run
from tillbook.sources.scratch import materialize

QUARANTINE = "order_quarantine"
LOADED_DAYS = "loaded_days"


def load_orders(
    responses: DataFrame, books: Books, days: Sequence[date] | None = None
) -> Receipt:
    """Stage new orders from the pages requested for ``days``, or from all pages by default.

    Days that already have staged orders are reported in ``loaded_days`` but not rejected. Orders
    are deduplicated by id, so a load is idempotent and can complete a partially loaded day.
    """
    with books.begin() as run:
        responses = filter_by_request_days(responses, days)
        requested_days = fetches.get_requested_days(responses)
        staged_lines = read_staged_lines(run, days=requested_days)
        run.note(
            LOADED_DAYS,
            fetches.count_staged_orders_by_day(requested_days, staged_lines),
        )
        stage_orders(run, responses)
        return run.publish()


def filter_by_request_days(
    responses: DataFrame, days: Sequence[date] | None
) -> DataFrame:
    """Return the responses requested for ``days``, or all responses if ``days`` is None."""
    return responses.filter(is_in_date_range(F.col("request_day"), None, None, days))


def stage_orders(run: Run, responses: DataFrame) -> None:
    """Stage the lines of new orders with their lineage, and quarantine invalid orders.

    Deduplication and id assignment use a narrow projection with one row per order. The wide rows
    are read only for the write.
    """
    order_index.ensure_index(run)
    landed_orders = materialize(orders.scan_order_pages(responses))
    quarantine_invalid_orders(run, landed_orders)
    index_entries = order_index.entries_for(
        run, orders.select_valid_versions(landed_orders)
    )
    order_index.append_index_entries(
        run,
        *stage_order_versions(
            run, landed_orders, orders.select_new_orders(landed_orders, index_entries)
        )
    )


def stage_order_versions(
    run: Run, landed_orders: DataFrame, versions: DataFrame
) -> tuple[DataFrame, int]:
    """Stage the lines of the given order versions with new ids. Return the versions and count."""
    last_line_id = get_last_line_id(run)
    versions = add_running_total(versions, LANDING_KEY, "n_lines", "lines_through")
    n_orders, n_lines = versions.agg(
        F.count("*"), F.zeroifnull(F.sum("n_lines"))
    ).first()
    selected_orders = landed_orders.join(
        versions.select(*LANDING_KEY, "lines_through"), list(LANDING_KEY)
    )
    line_id = (
        F.col("lines_through") - F.col("n_lines") + F.col("line_no") + last_line_id
    )
    lines = orders.flatten_order_lines(selected_orders).withColumn("id", line_id)
    append_lines(run, lines, versions, last_line_id + n_lines)
    return versions, n_orders


def quarantine_invalid_orders(run: Run, landed_orders: DataFrame) -> None:
    """Quarantine invalid orders and unreadable pages, skipping those already quarantined."""
    invalid_records = orders.build_quarantine_records(landed_orders)
    if run.has(QUARANTINE):
        # Response ids increase over time, so predicate pushdown skips older quarantine records.
        min_id, max_id = invalid_records.agg(
            F.min("response_id"), F.max("response_id")
        ).first()
        existing_records = run.read(QUARANTINE).filter(
            F.col("response_id").between(min_id, max_id)
        )
        invalid_records = invalid_records.join(
            existing_records, list(LANDING_KEY), "left_anti"
        )
    run.append(QUARANTINE, invalid_records)
