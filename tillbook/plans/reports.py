"""Reports and searches, exported with column headers. Each reads the input tables or the books."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillbook.config import CatalogRules, Chain
from tillbook.operators import catalog, forecast, stock, stores, suggestions, transfers
from tillbook.operators.catalog import Search
from tillbook.sources.exports import export_report
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import TableSource


class Report(NamedTuple):
    """A report job's result rows and export path."""

    rows: DataFrame
    path: str


def report_stock_valuation(source: TableSource, chain_name: str, folder: str) -> Report:
    """Export the quantity and value of the chain's stock, sorted by product name."""
    df = stock.compute_stock_valuation(
        *map(source.read, ("stock_ledger", "products", "master_records")), chain_name
    )
    sort_by = ["display_name", "branch_name", "location_name"]
    return export_sorted(df, folder, "stock_valuation", sort_by)


def report_month_end_stock(source: TableSource, folder: str) -> Report:
    """Export each month's opening balance, receipts, issues and closing balance."""
    df = stock.compute_monthly_stock(source.read("stock_ledger"))
    return export_sorted(
        df, folder, "month_end_stock", [*stock.STOCK_KEY, "month_start"]
    )


def report_pending_transfers(
    source: TableSource, chain_name: str, folder: str
) -> Report:
    """Export the transfer lines that stores have yet to dispatch, sorted by store and date."""
    df = get_pending_transfer_lines(source, chain_name)
    return export_sorted(
        df, folder, "pending_transfers", ["origin_name", "doc_date", "line_id"]
    )


def get_pending_transfer_lines(source: TableSource, chain_name: str) -> DataFrame:
    """Return the rows of ``report_pending_transfers`` without exporting them."""
    tables = ("document_heads", "transfer_lines", "products", "master_records")
    return transfers.find_pending_transfers(*map(source.read, tables), chain_name)


def report_catalog(
    source: TableSource, folder: str, rules: CatalogRules = CatalogRules()
) -> Report:
    """Export the chain's active products, sorted by name."""
    df = catalog.build_product_catalog(source.read("products"), rules)
    return Report(
        df, export_report(df, folder, "catalog", ["product_name", "product_id"])
    )


def report_product_searches(
    source: TableSource,
    searches: Sequence[Search],
    folder: str,
    rules: CatalogRules = CatalogRules(),
) -> Report:
    """Export catalog matches, partitioned by search and sorted by the searched field."""
    product_catalog = catalog.build_product_catalog(source.read("products"), rules)
    df = catalog.search_products(product_catalog, searches)
    sort_by = ["found_in", "product_id"]
    return Report(
        df, export_report(df, folder, "product_search", sort_by, ["search_no"])
    )


def report_supplier_searches(
    source: TableSource, terms: Sequence[str], folder: str
) -> Report:
    """Export matching suppliers, partitioned by search and sorted by name."""
    df = catalog.search_suppliers(source.read("master_records"), terms)
    sort_by = ["supplier_name", "supplier_id"]
    return Report(
        df, export_report(df, folder, "supplier_search", sort_by, ["search_no"])
    )


def report_store_accounts(source: TableSource, chain: Chain, folder: str) -> Report:
    """Return the stores' accounts, and export stores with multiple accounts of the same kind."""
    accounts = stores.resolve_store_accounts(source.read("master_records"), chain)
    ambiguous = stores.find_ambiguous_accounts(accounts)
    return Report(
        accounts, export_report(ambiguous, folder, "ambiguous_accounts", ["branch_id"])
    )


def report_demand_forecast(source: TableSource, chain: Chain, folder: str) -> Report:
    """Backtest the forecast on the latest week, and export its error alongside naive baselines."""
    accounts = stores.resolve_store_accounts(source.read("master_records"), chain)
    demand = forecast.aggregate_daily_demand(
        source.read("order_lines"), accounts, source.read("products")
    )
    predictions = forecast.forecast_last_week(materialize(demand))
    return Report(
        predictions,
        export_report(
            forecast.compute_forecast_errors(predictions), folder, "forecast_errors"
        ),
    )


def report_group_suggestions(source: TableSource, folder: str) -> Report:
    """Suggest a group for every product, and export the accuracy on the holdout set."""
    predictions = suggestions.suggest_groups(
        source.read("products"), source.read("master_records")
    )
    predictions = materialize(predictions)
    accuracy = suggestions.evaluate_suggestion_accuracy(predictions)
    return Report(predictions, export_report(accuracy, folder, "suggestion_accuracy"))


def export_sorted(
    df: DataFrame, folder: str, name: str, sort_by: Sequence[str]
) -> Report:
    """Export ``df`` sorted, materializing it first because a global sort reads its input twice."""
    df = materialize(df)
    return Report(df, export_report(df, folder, name, sort_by))
