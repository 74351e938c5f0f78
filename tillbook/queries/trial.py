"""Helpers for running jobs from queries: input tables and temporary output locations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators import sales, stores
from tillbook.sources.books import Books
from tillbook.sources.scratch import new_scratch_path
from tillbook.sources.tables import Tables

# Numbers, titles and priorities depend on the run time, so queries pin it to be reproducible.
RUN_TIME = datetime(2024, 3, 11)

# Tables required to validate an import form.
FORM_TABLES = ("sheet_rows", "products", "master_records")


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named input tables."""
    return [Tables(spark, data_dir).read(table) for table in table_names]


def create_trial_books(spark: SparkSession, data_dir: str) -> Books:
    """Create temporary books with the input tables as opening data and no published runs."""
    return Books(spark, new_scratch_path(spark, "books"), Tables(spark, data_dir))


def create_trial_outbox(spark: SparkSession) -> Books:
    """Create an empty temporary outbox."""
    return Books(spark, new_scratch_path(spark, "outbox"))


def create_export_folder(spark: SparkSession) -> str:
    """Return a new scratch path for exports."""
    return new_scratch_path(spark, "exports")


def published(df: DataFrame, table: str, file_format: str = "parquet") -> DataFrame:
    """Publish ``df`` as a table in new temporary books and read it back from storage."""
    run = Books(df.sparkSession, new_scratch_path(df.sparkSession, "books")).begin()
    run.append(table, df, file_format=file_format)
    return run.publish().read(table)


def read_sales_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the staging lines, store accounts and products."""
    table_names = ("order_lines", "master_records", "products")
    lines, master_records, products = read_tables(spark, data_dir, *table_names)
    return lines, stores.resolve_store_accounts(master_records), products


def get_pending_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily sales that have not been posted yet."""
    return sales.aggregate_daily_sales(*read_sales_inputs(spark, data_dir))
