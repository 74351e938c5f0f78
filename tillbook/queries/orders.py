"""Queries on landed order pages and the staging table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators import fetches, orders, staging
from tillbook.operators.edits import CHANGE_COLUMNS
from tillbook.operators.orders import LANDING_KEY
from tillbook.plans import edits, ingest
from tillbook.plans.staging import read_staging, deduplicate_staging
from tillbook.queries.trial import read_tables, create_trial_books
from tillbook.sources.scratch import materialize, new_scratch_path
from tillbook.sources.tables import Tables


def order_page_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed header row per landed order, quarantining unparseable pages."""
    columns = (
        "order_date",
        "modified_at",
        "outlet_name",
        "customer_id",
        "customer_first_name",
        "customer_email",
        "subtotal_header",
        "discount_percentage_header",
        "total_bonus",
        "total_amount",
        "n_lines",
    )
    landed = _scan_and_quarantine(spark, data_dir, orders.scan_order_headers, *columns)
    return orders.filter_order_rows(landed).select(
        *LANDING_KEY, "request_day", "order_id", *columns
    )


def order_intake_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed order would load and, if not, why. Quarantine invalid orders."""
    landed = _scan_and_quarantine(spark, data_dir, orders.scan_order_pages)
    classified = orders.classify_landed_orders(
        landed, Tables(spark, data_dir).read("order_lines")
    )
    return classified.select(*LANDING_KEY, "order_id", "outcome")


def order_tenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amounts paid by points and by voucher for each landed order."""
    return orders.order_tenders(Tables(spark, data_dir).read("pos_responses"))


def loaded_day_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which requested days already have staged orders."""
    responses, lines = read_tables(spark, data_dir, "pos_responses", "order_lines")
    return fetches.count_staged_orders_by_day(
        fetches.get_requested_days(responses), lines
    )


def page_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which paginated fetches are incomplete and where to resume them."""
    return fetches.audit_page_fetches(Tables(spark, data_dir).read("pos_responses"))


def order_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed pages and return the order lines written."""
    books = create_trial_books(spark, data_dir)
    result = ingest.load_orders(books.read("pos_responses"), books)
    return result.read("order_lines").select(
        "order_id",
        "line_no",
        "order_date",
        "outlet_name",
        "customer_id",
        "customer_email",
        "total_amount",
        "order_detail_id",
        "product_id",
        "sku",
        "quantity",
        "base_price",
        "subtotal_detail",
        "discount_percentage_detail",
        "tax_amount",
        "amount_point",
        "amount_voucher",
        "created_at",
        "is_sync",
    )


def order_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load that fails after writing but before publishing, then rerun it twice.

    Returns the staging table's totals by order day, which must match a single successful load.
    """
    books = create_trial_books(spark, data_dir)
    responses = books.read("pos_responses")
    interrupted_run = books.begin()
    ingest.stage_orders(interrupted_run, responses)
    interrupted_run.finish_writing()
    ingest.load_orders(responses, books)
    ingest.load_orders(responses, books)
    return (
        read_staging(books)
        .groupBy(F.to_date("order_date").alias("order_day"))
        .agg(
            F.count_distinct("order_id").alias("n_orders"),
            F.count("*").alias("n_lines"),
            F.count_distinct("id").alias("n_ids"),
            F.count_if(F.isnull("is_sync")).alias("n_waiting"),
            *line_control_totals(),
        )
    )


def order_edit_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all pages, merge their edits and return one row per edited order with its changes."""
    books = create_trial_books(spark, data_dir)
    ingest.load_orders(books.read("pos_responses"), books)
    merged_edits = edits.merge_edits(books.read("pos_responses"), books).read(
        edits.ORDER_EDITS
    )
    line_counts = (
        read_staging(books).groupBy("order_id").agg(F.count("*").alias("n_after"))
    )
    output_columns = (
        "order_id",
        "response_id",
        "modified_at",
        "action",
        "n_before",
        "n_after",
        *CHANGE_COLUMNS,
    )
    return merged_edits.join(line_counts, "order_id").select(*output_columns)


def restaged_order_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the staging table and return the removed duplicate lines."""
    lines = Tables(spark, data_dir).read("order_lines")
    duplicates = deduplicate_staging(
        lines, Tables(spark, new_scratch_path(spark, "cleaned"))
    )
    return duplicates.select(
        "id", "order_id", "order_detail_id", "subtotal_detail", "kept_id", "kept_posted"
    )


def order_header_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged orders whose header amounts do not match their line totals."""
    return staging.find_header_mismatches(Tables(spark, data_dir).read("order_lines"))


def line_control_totals() -> list[Column]:
    """Return the aggregate expressions for the control totals of staging lines."""
    return [
        total("subtotal_detail").alias("subtotal"),
        total("amount_point").alias("points"),
        total("amount_voucher").alias("vouchers"),
    ]


def _scan_and_quarantine(
    spark: SparkSession,
    data_dir: str,
    scan: Callable[[DataFrame], DataFrame],
    *columns: str
) -> DataFrame:
    run = create_trial_books(spark, data_dir).begin()
    landed = scan(run.read("pos_responses"))
    quarantine_columns = (
        *LANDING_KEY,
        "request_day",
        "order_id",
        "flaw",
        "flawed_order",
    )
    landed = materialize(landed.select(*quarantine_columns, *columns))
    ingest.quarantine_invalid_orders(run, landed)
    run.publish()
    return landed
