"""Read and write the staging table (opening and incrementally loaded lines) and its metadata.

Lines are partitioned by order day. Narrow auxiliary tables keep nightly processing incremental:

- ``posted_lines`` holds the ids that posting has processed, which avoids rewriting 43 columns to
  update one flag. ``read_staging`` applies them on read.
- ``staged_orders`` lets a load identify new orders; see ``order_index``.
- ``waiting_days`` holds the store-days that may have pending lines. ``is_new`` marks those that no
  posting run has examined since they received lines.

Each is built from a full table scan by the first job that needs it, then maintained by later loads.
"""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import is_in_date_range
from tillbook.operators import sales, staging
from tillbook.plans import order_index
from tillbook.plans.ids import get_last_id, record_last_id
from tillbook.session import submit_in_background
from tillbook.sources.books import Books, Run
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables, conform_to_table

POSTED_LINES = "posted_lines"
PENDING_DAYS = "waiting_days"

_PARTITION_COLUMN = "order_day"
STAGING = PartitionedTable(
    "order_lines", _PARTITION_COLUMN, partial(F.to_date, "order_date")
)
_POSTED_LINES_TABLE = PartitionedTable(POSTED_LINES, "sales_date")
# Lineage columns of a loaded line, stored in addition to the declared schema.
_LINEAGE_COLUMN_TYPES = {"response_id": "bigint", "order_no": "int", "line_no": "int"}


def read_staging(
    books: Books | Run,
    first_day: date | None = None,
    last_day: date | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Return the rows of ``read_staged_lines`` with their current ``is_sync`` flag."""
    run = books.begin() if isinstance(books, Books) else books
    lines = read_staged_lines(run, first_day, last_day, days)
    if not run.has(POSTED_LINES):
        return lines
    return staging.mark_synced(
        lines, read_posted_line_ids(run, first_day, last_day, days)
    )


def read_staged_lines(
    run: Run,
    first_day: date | None = None,
    last_day: date | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Read lines as originally loaded for a range of order days, optionally limited to ``days``."""
    lines = STAGING.read(run, days)
    if _PARTITION_COLUMN in lines.columns:
        # Enables partition pruning. Unpartitioned opening lines have a null in this column.
        lines = lines.filter(
            F.isnull(_PARTITION_COLUMN)
            | is_in_date_range(F.col(_PARTITION_COLUMN), first_day, last_day, days)
        )
    lines = lines.filter(
        is_in_date_range(F.col("order_date").cast("date"), first_day, last_day, days)
    )
    return lines.drop(_PARTITION_COLUMN, *_LINEAGE_COLUMN_TYPES)


def read_posted_line_ids(
    run: Run,
    first_day: date | None = None,
    last_day: date | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Return the ``id`` of each staged line that a posting run has flagged as posted."""
    flags = _POSTED_LINES_TABLE.read(run, days)
    return flags.filter(
        is_in_date_range(F.col("sales_date"), first_day, last_day, days)
    ).select("id")


def read_unposted_lines(
    run: Run,
    first_day: date | None = None,
    last_day: date | None = None,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Return the staged lines that are pending or on hold."""
    lines = staging.filter_unposted_lines(
        read_staged_lines(run, first_day, last_day, days)
    )
    if not run.has(POSTED_LINES):
        return lines
    return lines.join(
        read_posted_line_ids(run, first_day, last_day, days), "id", "left_anti"
    )


def compute_pending_days(run: Run) -> DataFrame:
    """Compute the ``waiting_days`` rows from a full scan of the staging table."""
    return staging.get_distinct_store_days(
        sales.filter_pending_lines(read_staged_lines(run)), is_new=True
    )


def append_posted_flags(run: Run, flags: DataFrame) -> None:
    """Mark lines as posted by appending their ``id`` and ``sales_date``."""
    _POSTED_LINES_TABLE.append(run, flags)


def append_staging(run: Run, lines: DataFrame) -> None:
    """Append lines with preassigned ids to the staging table and index their orders."""
    line_count, max_id = lines.agg(F.count("*"), F.max("id")).first()
    append_lines(run, lines, lines, max(get_last_line_id(run), max_id or 0))
    order_index.ensure_index(run)
    order_index.append_index_entries(run, lines, line_count)


def append_lines(run: Run, lines: DataFrame, orders: DataFrame, max_id: int) -> None:
    """Append the lines of ``orders``, which only needs ``order_date`` and ``outlet_name``."""
    STAGING.append(run, conform_to_table(lines, "order_lines", _LINEAGE_COLUMN_TYPES))
    if run.has(PENDING_DAYS):
        run.append(PENDING_DAYS, staging.get_distinct_store_days(orders, is_new=True))
    record_last_id(run, STAGING.name, max_id)


def get_last_line_id(run: Run) -> int:
    """Return the highest id ever used in the staging table, or 0 if there is none."""
    return get_last_id(run, STAGING.name, "id")


def ensure_staging_partitioned(run: Run) -> None:
    """Partition the opening lines by day and build the pending-days table, if not already done."""
    STAGING.lay_out(run)
    if not run.has(PENDING_DAYS):
        run.append(PENDING_DAYS, compute_pending_days(run))


def deduplicate_staging(lines: DataFrame, target: Tables) -> DataFrame:
    """Write the deduplicated staging table to ``target`` and return the removed duplicates.

    The earliest version is kept, and later duplicates are written to ``removed_order_lines`` in
    ``target``. The input is not modified.
    """
    flagged = staging.flag_duplicate_lines(
        lines, materialize(staging.get_first_versions(lines))
    )
    deduplicated = flagged.filter(~F.col("is_copy")).select(*SCHEMAS["order_lines"])
    write_future = submit_in_background(
        target.spark, deduplicated.write.parquet, target.path("order_lines")
    )
    duplicates = flagged.filter("is_copy").select(
        *SCHEMAS["order_lines"], "kept_id", "kept_posted"
    )
    duplicates_path = target.path("removed_order_lines")
    duplicates.write.parquet(duplicates_path)
    write_future.result()
    return target.spark.read.schema(duplicates.schema).parquet(duplicates_path)
