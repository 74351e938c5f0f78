"""Audit a posting run: verify that every staged sale was posted, or report why it was not."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import PostingRules
from tillbook.functions.times import month_start, list_month_starts, is_in_date_range
from tillbook.operators import audit
from tillbook.operators.frames import lookup_join
from tillbook.operators.sales import STORE_DAY_KEY
from tillbook.operators.stores import resolve_store_accounts
from tillbook.plans.posting import post_sales
from tillbook.plans.reports import Report, export_sorted
from tillbook.plans.staging import POSTED_LINES, read_staging
from tillbook.sources.books import Books, Receipt
from tillbook.sources.partitioned import distinct_values
from tillbook.sources.scratch import materialize


def post_and_audit(
    books: Books,
    folder: str,
    rules: PostingRules = PostingRules(),
    first_day: date | None = None,
    last_day: date | None = None,
) -> Report:
    """Post the sales in a date range and export a reconciliation row per store and day.

    Lines come from the snapshot before posting; flags and invoices come from the run's output. Days
    without sales are included: the whole range if both bounds are given, otherwise the days in range
    of the months that have lines. Only staging lines within the range are read.
    """
    snapshot = books.begin()
    posting_result = post_sales(books, rules, first_day, last_day)
    stores = materialize(
        resolve_store_accounts(snapshot.read("master_records"), rules.chain)
    )
    lines = read_staging(snapshot, first_day, last_day)
    outcomes = audit.summarize_line_outcomes(
        lines, posting_result.read(POSTED_LINES), stores, snapshot.read("products")
    )
    outcomes = materialize(outcomes)
    if first_day and last_day:
        months = list_month_starts(first_day, last_day)
    else:
        months = distinct_values(outcomes, month_start("sales_date"))
    calendar = audit.build_store_calendar(stores, months)
    calendar = calendar.filter(
        is_in_date_range(F.col("sales_date"), first_day, last_day)
    )
    audit_rows = audit.audit_store_days(
        outcomes, calendar, stores, _get_invoices_by_store(posting_result, stores)
    )
    return export_sorted(audit_rows, folder, "till_to_books_audit", STORE_DAY_KEY)


def _get_invoices_by_store(posting_result: Receipt, stores: DataFrame) -> DataFrame:
    """Match invoices to stores by delivery address, as a store may be invoiced under another branch."""
    addresses = posting_result.read("delivery_order_heads").select(
        F.col("trans_num").alias("ref_num"), "customer_location_id"
    )
    deliveries = posting_result.read("goods_delivery_heads").select(
        "trans_num", "ref_num"
    )
    invoices = posting_result.read("invoice_heads").select(
        "trans_num", "doc_date", "invoice_total"
    )
    invoices_with_address = invoices.join(deliveries, "trans_num").join(
        addresses, "ref_num"
    )
    store_invoices = lookup_join(
        invoices_with_address,
        stores.select("customer_location_id", "branch_id"),
        "customer_location_id",
    )
    return store_invoices.selectExpr(
        "doc_date as sales_date",
        "branch_id",
        "trans_num as invoice_number",
        "invoice_total",
    )
