"""Aggregate staged point-of-sale (POS) lines into daily sales per store."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import NO_ID, PostingRules
from tillbook.functions.money import (
    multiply_exact,
    null_to_zero,
    round_half_up,
    divide_and_round,
    total,
)
from tillbook.functions.rules import first_matching_label
from tillbook.functions.text import normalize_join_key, null_to_empty
from tillbook.functions.times import month_start
from tillbook.operators.frames import lookup_join
from tillbook.operators.masters import build_sku_lookup
from tillbook.operators.stores import ACCOUNT_ID_COLUMNS

STORE_DAY_KEY = ("sales_date", "branch_id")
SALES_KEY = (*STORE_DAY_KEY, "product_id", "pos_product_id")

# Maps each unrounded daily sales sum to the staging column it aggregates.
SALES_SUMS = {
    "qty": "quantity",
    "subtotal": "subtotal_detail",
    "tax": "tax_amount",
    "point_shares": "amount_point",
    "voucher_shares": "amount_voucher",
}

# Staging columns required to compute sales.
SALES_COLUMNS = (
    "id",
    "order_id",
    "order_date",
    "created_at",
    "outlet_name",
    "product_id",
    "sku",
    "base_price",
    "is_sync",
    *SALES_SUMS.values(),
)


def is_paid(base_price: Column) -> Column:
    """Return whether a line is a paid sale. The POS prices gifts and promotion triggers at 1 or less."""
    return base_price > 1


def filter_pending_lines(lines: DataFrame) -> DataFrame:
    """Return the paid lines that are neither posted nor on hold."""
    return lines.filter(F.isnull("is_sync") & is_paid(F.col("base_price")))


def add_sales_keys(lines: DataFrame) -> DataFrame:
    """Add ``sales_date`` and the join keys, and replace ``product_id`` with ``pos_product_id``."""
    key_columns = {
        "sales_date": F.to_date("order_date"),
        "store_key": normalize_join_key("outlet_name"),
        "sku_key": normalize_join_key("sku"),
        "pos_product_id": null_to_empty("product_id"),
    }
    return lines.withColumns(key_columns).drop("product_id")


def enrich_sales_lines(
    keyed_lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Keep rows with a postable store and a known SKU, replacing the join keys with ids."""
    accounts = stores.filter("postable").select(
        "store_key", "branch_id", *ACCOUNT_ID_COLUMNS
    )
    with_store = lookup_join(keyed_lines, accounts, "store_key", "inner")
    return lookup_join(with_store, build_sku_lookup(products), "sku_key", "inner").drop(
        "store_key", "sku_key"
    )


def aggregate_daily_sums(
    lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate postable lines by ``SALES_KEY`` into unrounded ``SALES_SUMS`` and ``n_till_lines``.

    Join keys map one-to-one to ids, so the lines are aggregated before any join. The only large
    shuffle then carries partial sums, even when sales are skewed toward one store or product.
    """
    daily_sums = (
        add_sales_keys(filter_pending_lines(lines))
        .groupBy("sales_date", "store_key", "sku_key", "pos_product_id")
        .agg(
            F.count("*").alias("n_till_lines"),
            *(total(column).alias(name) for name, column in SALES_SUMS.items()),
        )
    )
    return enrich_sales_lines(daily_sums, stores, products)


def rounded_amounts() -> list[Column]:
    """Return the daily sales amount columns, each rounded once from the ``SALES_SUMS``."""
    return [
        divide_and_round(F.col("subtotal") - F.col("tax"), F.col("qty"), 2).alias(
            "unit_price"
        ),
        F.col("qty"),
        round_half_up("subtotal", 2).alias("gross_total"),
        round_half_up("point_shares", 2).alias("points"),
        round_half_up("voucher_shares", 2).alias("vouchers"),
    ]


def aggregate_daily_sales(
    lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate pending lines into sales per day, store and product.

    ``unit_price`` is net of tax, and null when refunds bring the net quantity to zero.
    """
    return aggregate_daily_sums(lines, stores, products).select(
        *SALES_KEY, *ACCOUNT_ID_COLUMNS, *rounded_amounts()
    )


def find_unmatched_lines(
    lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the pending lines that ``aggregate_daily_sales`` excludes, with the reason."""
    pending_lines = add_sales_keys(filter_pending_lines(lines))
    with_store = lookup_join(
        pending_lines, stores.select("store_key", "skipped", "postable"), "store_key"
    )
    reason = F.coalesce(
        store_validation_error(), F.when(F.isnull("product_id"), "unknown_sku")
    )
    return (
        lookup_join(with_store, build_sku_lookup(products), "sku_key")
        .select(
            "id",
            "sales_date",
            "outlet_name",
            "sku",
            "subtotal_detail",
            reason.alias("reason"),
        )
        .filter(F.isnotnull("reason"))
    )


def store_validation_error() -> Column:
    """Return the reason a row joined to the stores cannot be posted, or null if it is postable."""
    return first_matching_label(
        {
            "unknown_store": F.isnull("postable"),
            "skipped_store": F.col("skipped"),
            "incomplete_store": ~F.col("postable"),
        }
    )


def net_amount() -> Column:
    """Return the booked amount of a daily sales row: rounded net price times quantity."""
    return multiply_exact(F.col("qty"), null_to_zero("unit_price")).cast(
        "decimal(38,8)"
    )


def store_day_totals(
    sales: DataFrame, vat_pct: Decimal = PostingRules.vat_pct, *extra_aggs: Column
) -> DataFrame:
    """Aggregate order and invoice totals per store-day, along with any ``extra_aggs``.

    The order's ``grand_total`` is based on the amounts charged at the POS, while ``invoice_total``
    is based on rounded net prices and the standard VAT rate. ``invoice_gap`` is their difference.
    """
    vat_factor = F.lit(1 + Decimal(vat_pct) / 100)
    totals = sales.groupBy(*STORE_DAY_KEY, *ACCOUNT_ID_COLUMNS).agg(
        F.count("*").alias("n_lines"),
        F.sum(F.col("points") + F.col("vouchers")).alias("tenders"),
        F.sum(F.col("gross_total") - F.col("points") - F.col("vouchers")).alias(
            "grand_total"
        ),
        F.sum(net_amount()).alias("net_total"),
        *extra_aggs,
    )
    tender_net = divide_and_round(F.bround("tenders", 0), vat_factor, 2)
    # The casts leave precision for the carry digit; otherwise Spark would reduce the scale.
    taxable = F.col("net_total").cast("decimal(33,8)") - tender_net.cast(
        "decimal(27,2)"
    )
    invoice_total = (taxable * vat_factor).cast("decimal(37,10)")
    return totals.withColumns(
        {
            "tender_net": tender_net,
            "invoice_total": invoice_total.cast("decimal(38,10)"),
            "invoice_gap": invoice_total - F.col("grand_total").cast("decimal(29,2)"),
        }
    )


def compute_gross_margin(costed_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly gross margin by store and product group.

    Sales that use the fallback cost are reported separately as ``uncosted_revenue``.
    """
    is_fallback = F.col("cost_is_fallback")
    cost = multiply_exact(F.col("qty"), F.col("unit_cost"))

    def sum_if(condition: Column, value: Column) -> Column:
        return round_half_up(null_to_zero(F.sum(F.when(condition, value))), 2)

    grouped = lookup_join(
        costed_sales, products.select("product_id", "group_id"), "product_id"
    ).groupBy(
        month_start("sales_date").alias("month_start"),
        "branch_id",
        F.coalesce("group_id", F.lit(NO_ID)).alias("group_id"),
    )
    return grouped.agg(
        F.count("*").alias("n_lines"),
        F.count_if(is_fallback).alias("n_fallback"),
        sum_if(~is_fallback, net_amount()).alias("revenue"),
        sum_if(~is_fallback, cost).alias("cost"),
        (sum_if(~is_fallback, net_amount()) - sum_if(~is_fallback, cost)).alias(
            "margin"
        ),
        sum_if(is_fallback, net_amount()).alias("uncosted_revenue"),
    )
