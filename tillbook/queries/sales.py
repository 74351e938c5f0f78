"""Queries for stores and their daily sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import Chain
from tillbook.operators import baskets, estimates, fifo, sales, stores
from tillbook.operators.frames import lookup_join
from tillbook.operators.sales import STORE_DAY_KEY
from tillbook.operators.stores import ACCOUNT_ID_COLUMNS
from tillbook.plans import reports
from tillbook.queries.trial import (
    create_export_folder,
    read_tables,
    read_sales_inputs,
    get_pending_sales,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

# The annex's sales are posted to the pilot store's accounts.
ANNEX, PILOT = "TOKOVA ANNEX", "TOKOVA PILOT"


def store_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain's stores with the warehouse, customer and address used for posting."""
    report = reports.report_store_accounts(
        Tables(spark, data_dir), Chain(), create_export_folder(spark)
    )
    return report.rows.select(
        "branch_id", "branch_name", "skipped", *ACCOUNT_ID_COLUMNS, "postable"
    )


def daily_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per store, day and product, including amounts paid by points or voucher."""
    return get_pending_sales(spark, data_dir)


def unmatched_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending sales that posting would exclude, with the reason."""
    return sales.find_unmatched_lines(*read_sales_inputs(spark, data_dir))


def store_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order total, invoice total and their difference for each store-day."""
    return sales.store_day_totals(get_pending_sales(spark, data_dir)).select(
        *STORE_DAY_KEY,
        "n_lines",
        "tenders",
        "grand_total",
        "tender_net",
        "net_total",
        "invoice_total",
        "invoice_gap",
    )


def store_override_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales per store-day, including the annex mapped to the pilot store's accounts."""
    table_names = ("order_lines", "products", "master_records")
    lines, products, master_records = read_tables(spark, data_dir, *table_names)
    chain = Chain(skipped_stores=(PILOT,), booked_under={ANNEX: PILOT})
    accounts = stores.resolve_store_accounts(master_records, chain)
    daily_totals = (
        sales.aggregate_daily_sales(lines, accounts, products)
        .groupBy(*STORE_DAY_KEY, *ACCOUNT_ID_COLUMNS)
        .agg(
            F.count("*").alias("n_lines"),
            *(F.sum(c).alias(c) for c in ("qty", "gross_total")),
        )
    )
    return lookup_join(
        daily_totals, accounts.select("branch_id", "booked_branch_id"), "branch_id"
    ).select(
        "sales_date",
        F.col("branch_id").alias("source_branch_id"),
        F.col("booked_branch_id").alias("branch_id"),
        *ACCOUNT_ID_COLUMNS,
        "n_lines",
        "qty",
        "gross_total",
    )


def store_gross_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly gross margin by store and product group using FIFO costs."""
    layers, products = read_tables(spark, data_dir, "cost_layers", "products")
    costed_sales = fifo.fifo_unit_cost(
        materialize(get_pending_sales(spark, data_dir)), layers
    )
    return sales.compute_gross_margin(costed_sales, products)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-purchased products for each product, with confidence and lift."""
    items = baskets.get_basket_items(
        *read_tables(spark, data_dir, "order_lines", "products")
    )
    return baskets.find_top_co_purchases(items)


def approx_store_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and shopper counts for each outlet, per month and overall."""
    return estimates.estimate_outlet_order_counts(
        Tables(spark, data_dir).read("order_lines")
    )


def store_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest week's forecast and actual demand per store and product."""
    tables = Tables(spark, data_dir)
    return reports.report_demand_forecast(
        tables, Chain(), create_export_folder(spark)
    ).rows
