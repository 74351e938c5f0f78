"""Product catalog and supplier queries."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.catalog import Search
from tillbook.plans import reports
from tillbook.queries.trial import create_export_folder
from tillbook.sources.tables import Tables

# Predefined searches covering every match mode, accented characters and SQL wildcard characters.
PRODUCT_SEARCHES = (
    Search("sku_prefix", "kx-"),
    Search("sku_contains", "07"),
    Search("name_prefix", "b"),
    Search("name_contains", "crème"),
    Search("name_contains", "0%"),
    Search("name_contains", "o_"),
)
SUPPLIER_TERMS = ("trading", "ateliê", "%", "")


def product_catalog_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the chain's active products."""
    return reports.report_catalog(
        Tables(spark, data_dir), create_export_folder(spark)
    ).rows


def product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalog products that match the predefined searches."""
    tables = Tables(spark, data_dir)
    report = reports.report_product_searches(
        tables, PRODUCT_SEARCHES, create_export_folder(spark)
    )
    return report.rows.drop("search_no", "found_in")


def supplier_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the suppliers that match the predefined search terms."""
    tables = Tables(spark, data_dir)
    report = reports.report_supplier_searches(
        tables, SUPPLIER_TERMS, create_export_folder(spark)
    )
    return report.rows.drop("search_no")


def product_group_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a product group for each product based on its name."""
    return reports.report_group_suggestions(
        Tables(spark, data_dir), create_export_folder(spark)
    ).rows
