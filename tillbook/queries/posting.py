"""Queries for sales posting and accounting documents."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import PostingRules
from tillbook.functions.money import null_to_zero, round_half_up, total
from tillbook.functions.rules import literal_columns
from tillbook.operators import documents, numbering, sales, sales_documents, staging
from tillbook.operators.documents import DocumentTables
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.sales import STORE_DAY_KEY
from tillbook.operators.sales_documents import PostingDraft
from tillbook.plans import approval, audit, posting
from tillbook.plans.filing import append_documents
from tillbook.plans.staging import POSTED_LINES, append_posted_flags, read_staging
from tillbook.queries.trial import (
    create_export_folder,
    published,
    read_sales_inputs,
    create_trial_books,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

_RULES = PostingRules()
_FIRST_CLOSE_DATE = date(2024, 3, 9)
_CHAIN_DOCUMENT_TYPES = ("sales_order", "delivery_order", "goods_delivery", "invoice")


def sales_posting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post all pending sales and return one row per document chain written."""
    return posting.summarize_posted_chains(
        posting.post_sales(create_trial_books(spark, data_dir))
    )


def daily_close_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all POS pages, post all sales and return each chain with its count of new lines."""
    books = create_trial_books(spark, data_dir)
    close = posting.close_day(books.read("pos_responses"), books)
    return _build_close_summary(spark, data_dir, close)


def second_day_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two daily closes with an approval in between and return one row per chain from both.

    The second close continues the first's document numbering and uses the remaining cost layers.
    """
    books = create_trial_books(spark, data_dir)
    first_close = posting.close_day(
        books.read("pos_responses"), books, last_day=_FIRST_CLOSE_DATE
    )
    approval.approve_documents(books)
    second_close = posting.close_day(books.read("pos_responses"), books)

    def summarize_close(close_no: int, close: posting.DailyCloseResult) -> DataFrame:
        details = close.posting.read("goods_delivery_details")
        fallback_counts = details.groupBy(F.col("trans_num").alias("invoice_number"))
        fallback_counts = fallback_counts.agg(
            F.count_if("cost_is_fallback").alias("n_fallback")
        )
        summary = _build_close_summary(spark, data_dir, close)
        joined = summary.join(fallback_counts, "invoice_number")
        return joined.select(
            F.lit(close_no).alias("close_no"), *summary.columns, "n_fallback"
        )

    return union_by_name(
        summarize_close(1, first_close), summarize_close(2, second_close)
    )


def till_to_books_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post all sales and export an audit of POS line outcomes per store and calendar day."""
    return audit.post_and_audit(
        create_trial_books(spark, data_dir), create_export_folder(spark)
    ).rows


def sales_posting_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure after the delivery orders are written, then rerun posting twice.

    Returns the published documents, which must match those of a single uninterrupted run.
    """
    books = create_trial_books(spark, data_dir)
    interrupted_run = books.begin()
    posting.post_orders(interrupted_run, read_staging(interrupted_run), _RULES)
    interrupted_run.finish_writing()
    posting.post_sales(books)
    posting.post_sales(books)

    def union_document_tables(
        tables_by_kind: dict[str, str], *columns: str
    ) -> DataFrame:
        return union_by_name(
            *(
                books.read(table).select(
                    *literal_columns(doc_kind=kind), "trans_num", *columns
                )
                for kind, table in tables_by_kind.items()
            )
        )

    header_tables = {kind: f"{kind}_heads" for kind in _CHAIN_DOCUMENT_TYPES}
    header_tables["customer_expense"] = "customer_expenses"
    headers = union_document_tables(header_tables, "doc_date", "branch_id", "status")
    details = union_document_tables(
        {kind: f"{kind}_details" for kind in _CHAIN_DOCUMENT_TYPES}
    )
    with_counts = headers.join(
        details.groupBy(*details.columns).count(), details.columns, "left"
    )
    return with_counts.withColumn("count", null_to_zero("count")).withColumnsRenamed(
        {"doc_date": "sales_date", "count": "n_details"}
    )


def document_approval_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post all sales, approve their documents and summarize the effects per store.

    The columns cover stock ledger issues and returns, cost layer depletion and the receivable from
    the store's customer. ``cost_of_goods`` and ``cost_variance`` sum to ``layer_value_lost``, up
    to rounding.
    """
    books = create_trial_books(spark, data_dir)
    posting.post_sales(books)
    layers_before = books.read("cost_layers")
    approval_result = approval.approve_documents(books)
    net_out_qty = F.col("out_qty") - F.col("in_qty")
    movements = approval_result.read("stock_ledger").groupBy("location_id")
    movement_totals = movements.agg(
        F.count("*").alias("n_movements"),
        total("out_qty").alias("qty_out"),
        total("in_qty").alias("qty_returned"),
        round_half_up(F.sum(net_out_qty * F.col("unit_cost")), 6).alias(
            "cost_of_goods"
        ),
    )
    layer_deltas = union_by_name(
        layers_before, books.read("cost_layers").withColumn("qty", -F.col("qty"))
    )
    layer_totals = union_by_name(
        layer_deltas, approval_result.read("stock_ledger")
    ).groupBy("location_id")
    layer_totals = layer_totals.agg(
        (total("qty") + total("in_qty")).alias("layer_qty_used"),
        total("in_qty").alias("layer_qty_added"),
        round_half_up(F.sum(F.col("qty") * F.col("unit_cost")), 6).alias(
            "layer_value_lost"
        ),
    )
    variances = approval_result.read(approval.COST_VARIANCES).groupBy("location_id")
    variances = variances.agg(
        round_half_up(F.sum("variance"), 6).alias("cost_variance")
    )
    by_customer = approval_result.read(approval.RECEIVABLES).groupBy(
        "branch_id", "customer_id"
    )
    receivables = by_customer.agg(
        F.count("*").alias("n_invoices"), F.sum("amount").alias("receivable")
    )
    _, stores, _ = read_sales_inputs(spark, data_dir)
    per_store = receivables.join(stores.select("branch_id", "location_id"), "branch_id")
    metric_columns = []
    for totals in (movement_totals, layer_totals, variances):
        per_store = per_store.join(totals, "location_id", "left")
        metric_columns += [
            null_to_zero(name).alias(name) for name in totals.columns[1:]
        ]
    return per_store.select(
        "branch_id", "location_id", *receivables.columns[1:], *metric_columns
    )


def last_document_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last used and next available document number per series and period."""
    return numbering.last_document_numbers(
        Tables(spark, data_dir).read("document_heads")
    )


def sales_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one sales order per store-day and return the details joined to their headers."""
    orders = _write_documents(
        spark, data_dir, "sales_order", sales_documents.sales_orders
    )
    return _join_details_to_headers(orders).select(
        F.col("trans_num").alias("so_number"),
        "line_no",
        "detail_id",
        "doc_date",
        "branch_id",
        "location_id",
        "customer_id",
        "product_id",
        "qty",
        "price",
        "line_total",
        "grand_total",
        "head_status",
        "detail_status",
    )


def delivery_order_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a delivery order for each sales order and return one row per header."""
    orders = _write_documents(
        spark, data_dir, "delivery_order", sales_documents.delivery_orders
    )
    detail_totals = orders.details.groupBy("trans_num").agg(
        F.count("*").alias("n_details"), total("qty").alias("total_qty")
    )
    return orders.heads.join(detail_totals, "trans_num").select(
        F.col("trans_num").alias("do_number"),
        F.col("ref_num").alias("so_number"),
        "doc_date",
        "due_date",
        "branch_id",
        "location_id",
        "customer_location_id",
        "grand_total",
        "notes",
        "status",
        "n_details",
        "total_qty",
    )


def goods_delivery_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a costed goods delivery for each delivery order and return one row per detail."""
    layers = Tables(spark, data_dir).read("cost_layers")
    build = partial(sales_documents.sales_goods_deliveries, layers=layers)
    deliveries = _write_documents(spark, data_dir, "goods_delivery", build)
    return _join_details_to_headers(deliveries).select(
        F.col("trans_num").alias("delivery_number"),
        "line_no",
        "ref_num",
        "trans_type",
        "doc_date",
        "location_id",
        "subject_id",
        "product_id",
        "qty",
        "received_qty",
        "unit_cost",
        "head_status",
        "detail_status",
    )


def sales_invoice_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an invoice for each goods delivery and return the details joined to their headers."""
    invoices = _write_documents(
        spark, data_dir, "invoice", sales_documents.sales_invoices
    )
    return _join_details_to_headers(invoices).select(
        F.col("trans_num").alias("invoice_number"),
        "line_no",
        "doc_date",
        "branch_id",
        "location_id",
        "product_id",
        "qty",
        "price",
        "vat_pct",
        "line_total",
        "extra_discount",
        "invoice_total",
        F.col("head_status").alias("status"),
    )


def customer_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each store-day's points and vouchers, net of VAT, as a customer expense."""
    expenses = sales_documents.customer_expenses(
        _build_numbered_chains(spark, data_dir), _RULES
    )
    published_expenses = published(expenses, "customer_expenses")
    return published_expenses.select(
        "trans_num", "doc_date", "customer_id", "amount", "status"
    )


def document_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the links between the documents of each chain."""
    links = sales_documents.document_links(_build_numbered_chains(spark, data_dir))
    return published(links, "document_links")


def staging_sync_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the lines of every store-day with pending sales and return one row per staging line."""
    books = create_trial_books(spark, data_dir)
    lines, stores, products = read_sales_inputs(spark, data_dir)
    store_days = (
        sales.aggregate_daily_sums(lines, stores, products)
        .select(*STORE_DAY_KEY)
        .distinct()
    )
    run = books.begin()
    append_posted_flags(
        run,
        staging.select_lines_to_flag(
            lines, materialize(lookup_join(store_days, stores, "branch_id"))
        ),
    )
    changes = (
        run.publish().read(POSTED_LINES).select("id", F.lit(True).alias("changed"))
    )
    flagged = read_staging(books).select("id", "is_sync").join(changes, "id", "left")
    return flagged.fillna({"changed": False})


def document_status_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark stored delivery orders as delivered and return each order's old and new status."""
    books = create_trial_books(spark, data_dir)

    def read_statuses(column_name: str) -> DataFrame:
        orders = books.read("document_heads").filter(
            F.col("doc_kind") == "delivery_order"
        )
        return orders.select("trans_num", F.col("status").alias(column_name))

    old_statuses = read_statuses("old_status")
    approval.mark_orders_delivered(books)
    is_changed = ~F.col("old_status").eqNullSafe(F.col("new_status"))
    return old_statuses.join(read_statuses("new_status"), "trans_num").withColumn(
        "changed", is_changed
    )


def document_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored document to its root order or transfer and identify broken chains."""
    return documents.trace_lineage(Tables(spark, data_dir).read("document_heads"))


def _build_close_summary(
    spark: SparkSession, data_dir: str, close: posting.DailyCloseResult
) -> DataFrame:
    _, stores, products = read_sales_inputs(spark, data_dir)
    new_line_counts = (
        sales.aggregate_daily_sums(close.load.read("order_lines"), stores, products)
        .groupBy(*STORE_DAY_KEY)
        .agg(F.sum("n_till_lines").alias("n_new_lines"))
    )
    summary = posting.summarize_posted_chains(close.posting).join(
        new_line_counts, list(STORE_DAY_KEY), "left"
    )
    return summary.withColumn("n_new_lines", null_to_zero("n_new_lines"))


def _build_numbered_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    lines, stores, products = read_sales_inputs(spark, data_dir)
    totals = sales.store_day_totals(
        sales.aggregate_daily_sales(lines, stores, products)
    )
    existing_headers = Tables(spark, data_dir).read("document_heads")
    return sales_documents.assign_chain_numbers(totals, stores, existing_headers)


def _write_documents(
    spark: SparkSession,
    data_dir: str,
    kind: str,
    build: Callable[[PostingDraft], DocumentTables],
) -> DocumentTables:
    """Write one document type for all pending sales, in its state before the next posting step."""
    run = create_trial_books(spark, data_dir).begin()
    lines, stores, products = read_sales_inputs(spark, data_dir)
    daily_sales = posting.assign_sales_detail_ids(
        run, sales.aggregate_daily_sales(lines, stores, products)
    )
    append_documents(
        run,
        **{kind: build(posting.build_posting_draft(run, daily_sales, stores, _RULES))},
    )
    result = run.publish()
    return DocumentTables(result.read(f"{kind}_heads"), result.read(f"{kind}_details"))


def _join_details_to_headers(document: DocumentTables) -> DataFrame:
    details = document.details.withColumnRenamed("status", "detail_status")
    return lookup_join(
        details, document.heads.withColumnRenamed("status", "head_status"), "trans_num"
    )
