"""Queries for stock, shortages and costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.config import Chain
from tillbook.operators import estimates, fifo, stock
from tillbook.operators.sales import SALES_KEY
from tillbook.plans import reports
from tillbook.plans.posting import SHORTAGES
from tillbook.queries.trial import (
    create_export_folder,
    published,
    read_tables,
    get_pending_sales,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

_COSTED_COLUMNS = (*SALES_KEY, "qty", "unit_cost", "cost_is_fallback")


def stock_on_hand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time stock balance per product and warehouse."""
    return stock.compute_stock_on_hand(
        Tables(spark, data_dir).read("stock_ledger")
    ).drop("last_moved_at")


def stock_shortages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the products whose sales exceed the store's stock on hand."""
    shortages = stock.find_stock_shortages(
        get_pending_sales(spark, data_dir), stock_on_hand(spark, data_dir)
    )
    return published(shortages, SHORTAGES).drop("customer_id", "customer_location_id")


def shortages_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales that exceeded the store's stock as of the sales date."""
    ledger = Tables(spark, data_dir).read("stock_ledger")
    return stock.shortages_as_of_day(_get_pending_demand(spark, data_dir), ledger)


def shortage_transfer_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether pending transfers or a store's other warehouses would cover each shortage."""
    tables = Tables(spark, data_dir)
    balances = stock_on_hand(spark, data_dir)
    return stock.compute_shortage_coverage(
        stock.find_stock_shortages(get_pending_sales(spark, data_dir), balances),
        reports.get_pending_transfer_lines(tables, Chain.name),
        balances,
        tables.read("master_records"),
    )


def fifo_sales_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the FIFO cost of each day's sales without depleting the store's cost layers."""
    layers = Tables(spark, data_dir).read("cost_layers")
    return fifo.fifo_unit_cost(
        materialize(_get_pending_demand(spark, data_dir)), layers
    ).select(*_COSTED_COLUMNS)


def fifo_depletion_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill FIFO costs in date order, depleting the layers, and write the remaining layers."""
    layers = Tables(spark, data_dir).read("cost_layers")
    costed_sales = materialize(
        fifo.compute_fifo_depleting_cost(
            materialize(_get_pending_demand(spark, data_dir)), layers
        )
    )
    remaining_layers = fifo.consume_layers(
        layers, fifo.sum_stock_used(costed_sales)
    ).filter(F.col("qty") > 0)
    published(remaining_layers, "remaining_layers")
    return costed_sales.select(*_COSTED_COLUMNS, "stock_left")


def ledger_layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between the stock ledger and the cost layers."""
    return stock.find_ledger_layer_mismatches(
        *read_tables(spark, data_dir, "stock_ledger", "cost_layers")
    )


def stock_valuation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the quantity and value of stock by product and warehouse."""
    tables = Tables(spark, data_dir)
    return reports.report_stock_valuation(
        tables, Chain.name, create_export_folder(spark)
    ).rows


def month_end_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly roll-forward of stock quantity and value."""
    return reports.report_month_end_stock(
        Tables(spark, data_dir), create_export_folder(spark)
    ).rows


def pending_transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transfer lines that stores have not yet dispatched."""
    tables = Tables(spark, data_dir)
    return reports.report_pending_transfers(
        tables, Chain.name, create_export_folder(spark)
    ).rows


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of each product's receipt costs."""
    return estimates.estimate_receipt_cost_quantiles(
        Tables(spark, data_dir).read("stock_ledger")
    )


def _get_pending_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_pending_sales(spark, data_dir).select(*SALES_KEY, "location_id", "qty")
