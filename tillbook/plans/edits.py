"""Merge edits to orders that changed after they were staged.

Ingestion keeps the first version of an order. This job merges later versions into staging while the
order is still pending. Once it is posted or held, the difference is reported to accounting instead.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import edits, orders
from tillbook.operators.frames import lookup_join
from tillbook.operators.orders import LANDING_KEY
from tillbook.plans import order_index
from tillbook.plans.ingest import filter_by_request_days, stage_order_versions
from tillbook.plans.staging import STAGING, read_staging
from tillbook.sources.books import Books, Receipt, Run
from tillbook.sources.partitioned import distinct_values
from tillbook.sources.scratch import materialize

ORDER_EDITS = "order_edits"
LOCKED_EDITS = "locked_order_edits"
REPLACED_LINES = "replaced_order_lines"


def merge_edits(
    responses: DataFrame, books: Books, days: Sequence[date] | None = None
) -> Receipt:
    """Merge edits from the pages requested for ``days`` (all pages by default) into staging.

    Every edit is logged in ``order_edits``. A pending order's lines are replaced with those of its
    latest version under new ids, and the old lines are archived in ``replaced_order_lines``. Changes
    to a locked order go to ``locked_order_edits``. In both cases the version is recorded in the order
    index, so neither it nor an older version is merged again. Unstaged orders are left to ingestion.

    Only the day partitions containing edited orders are read, and only those with replaced lines
    are rewritten.
    """
    with books.begin() as run:
        order_index.ensure_index(run)
        landed_orders = materialize(
            orders.scan_order_pages(filter_by_request_days(responses, days))
        )
        versions = orders.select_valid_versions(landed_orders)
        index_entries = order_index.entries_for(run, versions)
        latest_edits = materialize(edits.get_latest_edits(versions, index_entries))

        staged_days = distinct_values(
            _filter_by_order_ids(index_entries, latest_edits), "order_day"
        )
        staged_lines = materialize(
            _filter_by_order_ids(read_staging(run, days=staged_days), latest_edits)
        )
        edited_lines = orders.flatten_order_lines(
            landed_orders.join(latest_edits, list(LANDING_KEY), "left_semi")
        )
        classified_edits = materialize(edits.compare_edits(edited_lines, staged_lines))
        run.append(
            ORDER_EDITS, classified_edits.withColumn("run_no", F.lit(run.number))
        )
        run.append(
            LOCKED_EDITS,
            classified_edits.filter(F.col("action") == edits.LOCKED).drop("action"),
        )
        order_index.append_index_entries(run, latest_edits, classified_edits.count())

        replaced_orders = classified_edits.filter(F.col("action") == edits.REPLACED)
        _archive_replaced_lines(
            run, _filter_by_order_ids(staged_lines, replaced_orders), replaced_orders
        )
        stage_order_versions(
            run, landed_orders, _filter_by_order_ids(latest_edits, replaced_orders)
        )
        return run.publish()


def _archive_replaced_lines(
    run: Run, lines: DataFrame, replaced_orders: DataFrame
) -> None:
    """Move the lines of the replaced orders from staging to the history table."""
    run.append(REPLACED_LINES, lines.withColumn("run_no", F.lit(run.number)))
    affected_days = distinct_values(lines, F.to_date("order_date"))
    STAGING.rewrite(
        run,
        affected_days,
        lambda staged_lines: _filter_by_order_ids(
            staged_lines, replaced_orders, "left_anti"
        ),
    )


def _filter_by_order_ids(
    df: DataFrame, order_keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return lookup_join(df, order_keys.select("order_id"), "order_id", how)
