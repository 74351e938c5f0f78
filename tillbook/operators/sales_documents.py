"""Build each store-day's document chain: sales order, delivery order, goods delivery and invoice.

To keep the documents consistent, all are projections of two DataFrames: ``chains`` with one row
per store-day, and ``lines`` with one row per product sold. A line's four detail rows share the
same ``detail_id``, since each table has its own id space.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import HOME_CURRENCY, NO_ID, PostingRules
from tillbook.functions.money import PERCENT_TYPE, null_to_zero
from tillbook.functions.rules import literal_columns
from tillbook.operators import documents, numbering
from tillbook.operators.documents import (
    APPROVED,
    CLOSED,
    STANDARD_PAYMENT_ID,
    STANDARD_UNIT_ID,
    DocumentTables,
)
from tillbook.operators.fifo import fifo_unit_cost
from tillbook.operators.frames import lookup_join
from tillbook.operators.sales import STORE_DAY_KEY, net_amount
from tillbook.operators.stock import STOCK_KEY

# Ledger account for trade receivables, and a store's credit term in days.
RECEIVABLES_ACCOUNT = "1103.100"
BILLING_DAY = 1

CHAIN_NUMBER_SERIES = {
    "so_number": numbering.SALES_ORDERS,
    "do_number": numbering.DELIVERY_ORDERS,
    "invoice_number": numbering.SALES_DELIVERIES,
}


class PostingDraft(NamedTuple):
    """The results of ``assign_chain_numbers`` and ``build_chain_lines``, plus the posting rules."""

    chains: DataFrame
    lines: DataFrame
    rules: PostingRules


def assign_chain_numbers(
    totals: DataFrame, stores: DataFrame, existing_headers: DataFrame
) -> DataFrame:
    """Assign each store-day its three document numbers, ordered by date and then store name.

    Numbering continues from ``existing_headers``. A period has at most 31 rows per store, so a
    plain window is safe here.
    """
    store_lookup = stores.select(
        "branch_id",
        "booked_branch_id",
        "store_key",
        F.upper("branch_name").alias("store_name"),
    )
    chains = lookup_join(totals, store_lookup, "branch_id")
    sales_date = F.col("sales_date")
    # Delivery order periods contain those of the other series, so all windows share one shuffle.
    chains = chains.withColumn(
        "month", numbering.DELIVERY_ORDERS.period(sales_date)
    ).repartition("month")
    counters = numbering.get_counters_by_month(
        existing_headers, *CHAIN_NUMBER_SERIES.values()
    )
    chains = chains.join(counters, "month", "left")
    for col_name, series in CHAIN_NUMBER_SERIES.items():
        period = series.period(sales_date)
        row_number = F.row_number().over(
            Window.partitionBy("month", period).orderBy(sales_date, "store_name")
        )
        last_counter = F.try_element_at(
            "last_counters", F.concat(F.lit(series.prefix), period)
        )
        chains = chains.withColumn(
            col_name, series.number(period, null_to_zero(last_counter) + row_number)
        )
    return chains.drop("store_name", "month", "last_counters")


def build_chain_lines(numbered_sales: DataFrame, chains: DataFrame) -> DataFrame:
    """Add the chain's document numbers, ``line_no`` and amounts to each sales row.

    A store-day's rows must have consecutive ``detail_id`` values starting at the chain's
    ``first_detail_id``. Line numbers can then be derived without sorting a store-day in one task.
    """
    chain_numbers = chains.select(
        *STORE_DAY_KEY, *CHAIN_NUMBER_SERIES, "first_detail_id"
    )
    return lookup_join(numbered_sales, chain_numbers, STORE_DAY_KEY).withColumns(
        {
            "line_no": (F.col("detail_id") - F.col("first_detail_id") + 1).cast("int"),
            "price": null_to_zero("unit_price"),
            "line_total": net_amount(),
        }
    )


def sales_orders(draft: PostingDraft) -> DocumentTables:
    """Build one order per store-day for the amount charged at the POS, with details at net prices."""
    chains, lines, rules = draft
    headers = chains.select(
        *_header_key_columns("so_number"),
        "location_id",
        "customer_id",
        "customer_location_id",
        "grand_total",
        *literal_columns(
            salesperson_id=NO_ID,
            payment_id=STANDARD_PAYMENT_ID,
            account=RECEIVABLES_ACCOUNT,
            billing_day=BILLING_DAY,
            currency=HOME_CURRENCY,
            rate=1,
            status=CLOSED,
        ),
        *_stamp(rules),
    )
    details = lines.select(
        *_detail_key_columns("so_number"),
        "product_id",
        "qty",
        "price",
        "line_total",
        *literal_columns(
            unit_id=STANDARD_UNIT_ID, discount=0, vat_pct=0, status=APPROVED
        ),
    )
    return DocumentTables(headers, details)


def delivery_orders(draft: PostingDraft) -> DocumentTables:
    """Build a delivery order for each sales order, due the same day."""
    chains, lines, rules = draft
    headers = chains.select(
        *_header_key_columns("do_number"),
        F.col("so_number").alias("ref_num"),
        F.col("sales_date").alias("due_date"),
        "location_id",
        "customer_location_id",
        "grand_total",
        F.concat_ws(" - ", "do_number", F.col("sales_date").cast("string")).alias(
            "notes"
        ),
        *literal_columns(payment_id=STANDARD_PAYMENT_ID, status=APPROVED),
        *_stamp(rules),
    )
    details = lines.select(
        *_detail_key_columns("do_number"),
        F.col("detail_id").alias("ref_detail_id"),
        "qty",
        *literal_columns(status=APPROVED),
    )
    return DocumentTables(headers, details)


def sales_goods_deliveries(draft: PostingDraft, layers: DataFrame) -> DocumentTables:
    """Build the outbound goods deliveries, with FIFO costs from ``layers``."""
    chains, lines, rules = draft
    headers = chains.select(
        *_header_key_columns("invoice_number"),
        F.col("do_number").alias("ref_num"),
        "location_id",
        F.col("customer_id").alias("subject_id"),
        *_stamp(rules),
    )
    demand = lines.select("detail_id", "invoice_number", "line_no", *STOCK_KEY, "qty")
    details = fifo_unit_cost(demand, layers, rules.fallback_cost).withColumns(
        {"trans_num": F.col("invoice_number"), "ref_detail_id": F.col("detail_id")}
    )
    return DocumentTables(
        documents.goods_delivery_heads(headers, documents.SALES_DELIVERY),
        documents.goods_delivery_details(details, received_qty=F.col("qty")),
    )


def sales_invoices(draft: PostingDraft) -> DocumentTables:
    """Build an invoice for each goods delivery, with points and vouchers as an extra discount."""
    chains, lines, rules = draft
    headers = chains.select(
        *_header_key_columns("invoice_number"),
        F.col("sales_date").alias("due_date"),
        "customer_id",
        F.col("tender_net").alias("extra_discount"),
        "invoice_total",
        *literal_columns(
            location_id=NO_ID, currency=HOME_CURRENCY, rate=1, status=APPROVED
        ),
        *_stamp(rules),
    )
    details = lines.select(
        *_detail_key_columns("invoice_number"),
        F.col("detail_id").alias("ref_detail_id"),
        "product_id",
        "qty",
        "price",
        F.lit(rules.vat_pct).cast(PERCENT_TYPE).alias("vat_pct"),
        "line_total",
        *literal_columns(unit_id=STANDARD_UNIT_ID, discount=0),
    )
    return DocumentTables(headers, details)


def customer_expenses(chains: DataFrame, rules: PostingRules) -> DataFrame:
    """Build each store-day's points and vouchers expense, net of VAT, keyed by sales order number."""
    return chains.filter(F.col("tender_net") > 0).select(
        *_header_key_columns("so_number"),
        "customer_id",
        F.col("tender_net").alias("amount"),
        *literal_columns(status=APPROVED),
        *_stamp(rules),
    )


def document_links(chains: DataFrame) -> DataFrame:
    """Link each delivery order to its sales order and each invoice to its goods delivery."""
    links = F.stack(
        F.lit(2),
        *(F.lit("delivery_to_order"), "do_number", "so_number"),
        *(F.lit("invoice_to_delivery"), "invoice_number", "invoice_number"),
    )
    return chains.select(
        links.alias("link_type", "from_number", "to_number"), *STORE_DAY_KEY
    )


def _header_key_columns(number_col: str) -> list[Column]:
    source_columns = {
        "trans_num": number_col,
        "doc_date": "sales_date",
        "branch_id": "booked_branch_id",
    }
    return [F.col(source).alias(name) for name, source in source_columns.items()]


def _detail_key_columns(number_col: str) -> list[Column | str]:
    return ["detail_id", F.col(number_col).alias("trans_num"), "line_no"]


def _stamp(rules: PostingRules) -> list[Column]:
    """Return the audit columns. ``created_at`` is the sales date, so reruns write identical rows."""
    created_at = F.col("sales_date").cast("timestamp_ntz")
    return [F.lit(rules.user).alias("created_by"), created_at.alias("created_at")]
