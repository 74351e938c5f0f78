"""Sales posting: turn pending lines into a numbered, costed document chain per store and day."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import PostingRules
from tillbook.functions.money import multiply_exact, null_to_zero, round_half_up
from tillbook.functions.times import is_in_date_range
from tillbook.operators import sales, sales_documents, staging, stock
from tillbook.operators.documents import (
    APPROVED,
    CLOSED,
    DELIVERED,
    OPEN,
    DocumentTables,
    advance_status,
)
from tillbook.operators.frames import lookup_join
from tillbook.operators.ordering import add_global_row_number
from tillbook.operators.sales import SALES_COLUMNS, SALES_KEY, STORE_DAY_KEY
from tillbook.operators.sales_documents import PostingDraft
from tillbook.operators.stores import resolve_store_accounts
from tillbook.plans import stockroom
from tillbook.plans.filing import (
    append_documents,
    read_register_for_periods,
    reserve_detail_ids,
)
from tillbook.plans.ingest import load_orders
from tillbook.plans.staging import (
    POSTED_LINES,
    PENDING_DAYS,
    compute_pending_days,
    append_posted_flags,
    read_unposted_lines,
)
from tillbook.sources.books import Books, Receipt, Run
from tillbook.sources.partitioned import distinct_values
from tillbook.sources.scratch import materialize

SHORTAGES = "shortages"
UNMATCHED_LINES = "unmatched_lines"


class DailyCloseResult(NamedTuple):
    """Results of the daily close's load and posting jobs."""

    load: Receipt
    posting: Receipt


def post_sales(
    books: Books,
    rules: PostingRules = PostingRules(),
    first_day: date | None = None,
    last_day: date | None = None,
) -> Receipt:
    """Post pending sales for all stores within a date range, which is unbounded by default.

    Documents, auxiliary tables and posted flags are published atomically. A failed run therefore
    consumes no document numbers and flags no lines, and a repeated run posts nothing.

    The first run scans the whole staging table. Later runs read only the days that have new lines,
    or on which a postable store still has pending lines.
    """
    with books.begin() as run:
        days, skipped_store_days = _resolve_days_to_read(
            run, rules, first_day, last_day
        )
        lines = read_unposted_lines(run, first_day, last_day, days).select(
            *SALES_COLUMNS
        )
        if run.has(POSTED_LINES):
            # Posting reads the lines several times, so materialize to apply the posted flags once.
            lines = materialize(lines)
        pending_store_days = staging.get_distinct_store_days(
            sales.filter_pending_lines(lines), is_new=False
        )
        if draft := post_lines(run, lines, rules):
            pending_store_days = pending_store_days.join(
                draft.chains, ["sales_date", "store_key"], "left_anti"
            )
        run.note(
            PENDING_DAYS,
            pending_store_days.unionByName(skipped_store_days),
            replace=True,
        )
        return run.publish()


def close_day(
    responses: DataFrame,
    books: Books,
    rules: PostingRules = PostingRules(),
    days: Sequence[date] | None = None,
    post_from: date | None = None,
    last_day: date | None = None,
) -> DailyCloseResult:
    """Run the daily close: load the pages for ``days`` and, on success, post all pending sales.

    Sales before ``post_from``, such as the start of the open accounting period, stay pending. Pages
    and sales after ``last_day`` are deferred to a later close.
    """
    responses = responses.filter(is_in_date_range(F.col("request_day"), None, last_day))
    load_result = load_orders(responses, books, days)
    return DailyCloseResult(load_result, post_sales(books, rules, post_from, last_day))


def post_lines(run: Run, lines: DataFrame, rules: PostingRules) -> PostingDraft | None:
    """Run both posting phases for the given staging lines and add all outputs to the run."""
    draft = post_orders(run, lines, rules)
    if draft:
        post_deliveries_and_invoices(run, draft)
    return draft


def post_orders(run: Run, lines: DataFrame, rules: PostingRules) -> PostingDraft | None:
    """Write auxiliary tables, posted flags, sales orders and delivery orders (posting phase 1).

    Sales that exceed stock on hand are still posted, and logged in ``shortages``. Returns None if
    there is nothing to post, except on the first run, which always creates the tables.
    """
    products = run.read("products")
    stores = resolve_store_accounts(run.read("master_records"), rules.chain)
    _log_unmatched(run, sales.find_unmatched_lines(lines, stores, products), lines)
    daily_sales = assign_sales_detail_ids(
        run, sales.aggregate_daily_sales(lines, stores, products)
    )
    if run.has(SHORTAGES) and daily_sales.isEmpty():
        return None

    draft = build_posting_draft(run, daily_sales, stores, rules)
    append_posted_flags(run, staging.select_lines_to_flag(lines, draft.chains))
    delivery_orders = sales_documents.delivery_orders(draft)
    delivered_orders = DocumentTables(
        advance_status(delivery_orders.heads, APPROVED, DELIVERED),
        delivery_orders.details,
    )
    append_documents(
        run,
        sales_order=sales_documents.sales_orders(draft),
        delivery_order=delivered_orders,
    )
    run.append(
        "customer_expenses", sales_documents.customer_expenses(draft.chains, rules)
    )
    balances = stock.compute_stock_on_hand(
        stockroom.read_movements_for_demand(run, daily_sales)
    )
    shortages = stock.find_stock_shortages(draft.lines, balances)
    run.append(
        SHORTAGES, shortages.select(*daily_sales.columns, "on_hand", "so_number")
    )
    return draft


def post_deliveries_and_invoices(run: Run, draft: PostingDraft) -> None:
    """Write closed goods deliveries, their invoices and the document links (posting phase 2)."""
    cost_layers = stockroom.read_layers_for_demand(run, draft.chains)
    headers, details = sales_documents.sales_goods_deliveries(draft, cost_layers)
    closed_deliveries = DocumentTables(
        advance_status(headers, APPROVED, CLOSED), advance_status(details, OPEN, CLOSED)
    )
    append_documents(
        run,
        goods_delivery=closed_deliveries,
        invoice=sales_documents.sales_invoices(draft),
    )
    run.append("document_links", sales_documents.document_links(draft.chains))


def assign_sales_detail_ids(run: Run, daily_sales: DataFrame) -> DataFrame:
    """Materialize the daily sales and assign each row the ``detail_id`` for its detail lines."""
    numbered_sales = add_global_row_number(daily_sales, SALES_KEY, "detail_id")
    last_id = reserve_detail_ids(run, numbered_sales.count())
    return numbered_sales.withColumn("detail_id", last_id + F.col("detail_id"))


def build_posting_draft(
    run: Run, daily_sales: DataFrame, stores: DataFrame, rules: PostingRules
) -> PostingDraft:
    """Aggregate ``assign_sales_detail_ids`` output by store and day and assign document numbers."""
    first_id = F.min("detail_id").alias("first_detail_id")
    totals = sales.store_day_totals(daily_sales, rules.vat_pct, first_id)
    register = read_register_for_periods(run, daily_sales, "sales_date")
    chains = materialize(sales_documents.assign_chain_numbers(totals, stores, register))
    return PostingDraft(
        chains, sales_documents.build_chain_lines(daily_sales, chains), rules
    )


def summarize_posted_chains(source: Books | Receipt) -> DataFrame:
    """Join the posted documents into one row per chain, with its numbers, counts and totals."""
    sales_orders = source.read("sales_order_heads").select(
        F.col("trans_num").alias("so_number"),
        F.col("doc_date").alias("sales_date"),
        "branch_id",
        "grand_total",
    )
    delivery_orders = source.read("delivery_order_heads").select(
        F.col("trans_num").alias("do_number"), F.col("ref_num").alias("so_number")
    )
    deliveries = source.read("goods_delivery_heads").select(
        "trans_num", F.col("ref_num").alias("do_number")
    )
    invoices = source.read("invoice_heads").select(
        "trans_num", "extra_discount", "invoice_total"
    )
    line_cost = multiply_exact(F.col("qty"), F.col("unit_cost"))
    costs = (
        source.read("goods_delivery_details")
        .groupBy("trans_num")
        .agg(
            F.count("*").alias("n_lines"),
            round_half_up(F.sum(line_cost), 6).alias("cost_total"),
        )
    )
    shortage_counts = (
        source.read(SHORTAGES).groupBy("so_number").agg(F.count("*").alias("n_short"))
    )
    chains = (
        sales_orders.join(delivery_orders, "so_number")
        .join(shortage_counts, "so_number", "left")
        .join(deliveries, "do_number")
        .join(invoices, "trans_num")
        .join(costs, "trans_num")
    )
    return chains.select(
        *STORE_DAY_KEY,
        "so_number",
        "do_number",
        F.col("trans_num").alias("invoice_number"),
        "n_lines",
        null_to_zero("n_short").alias("n_short"),
        "grand_total",
        F.col("extra_discount").alias("tender_net"),
        "invoice_total",
        "cost_total",
    )


def _log_unmatched(run: Run, unmatched: DataFrame, lines: DataFrame) -> None:
    """Log each unmatched line once. Ids increase, so predicate pushdown skips older log entries."""
    if run.has(UNMATCHED_LINES):
        min_id, max_id = lines.agg(F.min("id"), F.max("id")).first()
        logged = run.read(UNMATCHED_LINES).filter(F.col("id").between(min_id, max_id))
        unmatched = unmatched.join(logged, "id", "left_anti")
    run.append(UNMATCHED_LINES, unmatched)


def _resolve_days_to_read(
    run: Run, rules: PostingRules, first_day: date | None, last_day: date | None
) -> tuple[list[date] | None, DataFrame]:
    """Return the days in range to read (None for all) and the pending store-days on other days."""
    in_range = is_in_date_range(F.col("sales_date"), first_day, last_day)
    if not run.has(PENDING_DAYS):
        return None, compute_pending_days(run).filter(~in_range)
    pending_store_days = run.read(PENDING_DAYS)
    stores = resolve_store_accounts(run.read("master_records"), rules.chain).select(
        "store_key", "postable"
    )
    eligible_store_days = lookup_join(
        pending_store_days.filter(in_range), stores, "store_key"
    ).filter("is_new or postable")
    days = distinct_values(eligible_store_days, "sales_date")
    return (
        days,
        pending_store_days.filter(
            ~is_in_date_range(F.col("sales_date"), None, None, days)
        ).distinct(),
    )
