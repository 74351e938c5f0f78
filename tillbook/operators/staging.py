"""Staging table maintenance: duplicate detection, header reconciliation and sync flags."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import TOTAL_TYPE
from tillbook.functions.text import normalize_join_key
from tillbook.operators.frames import lookup_join
from tillbook.operators.sales import add_sales_keys


def flag_duplicate_lines(lines: DataFrame, first_versions: DataFrame) -> DataFrame:
    """Add ``is_copy`` and, for duplicated lines, the columns from ``get_first_versions``."""
    joined = lookup_join(lines, first_versions, ("order_id", "order_detail_id"))
    return joined.withColumn(
        "is_copy", (F.col("id") > F.col("kept_id")).eqNullSafe(True)
    )


def get_first_versions(lines: DataFrame) -> DataFrame:
    """Return the lowest id (``kept_id``) of each duplicated order line and whether it is posted.

    Duplicates are rare, so joining the result back seldom shuffles the wide staging rows.
    """
    return (
        lines.filter(F.isnotnull("order_detail_id"))
        .groupBy("order_id", "order_detail_id")
        .agg(
            F.min("id").alias("kept_id"),
            F.min_by(F.col("is_sync").eqNullSafe(True), "id").alias("kept_posted"),
            F.count("*").alias("n_copies"),
        )
        .filter(F.col("n_copies") > 1)
        .drop("n_copies")
    )


def find_header_mismatches(lines: DataFrame) -> DataFrame:
    """Return the order loads whose header subtotal or tax differs from the sum of their lines."""

    def header_detail_diff(header_col: str, detail_col: str) -> Column:
        return (F.min_by(header_col, "id") - F.sum(detail_col)).cast(TOTAL_TYPE)

    order_loads = lines.groupBy("order_id", "created_at").agg(
        F.min_by("outlet_name", "id").alias("outlet_name"),
        F.count("*").alias("n_lines"),
        header_detail_diff("subtotal_header", "subtotal_detail").alias("subtotal_gap"),
        header_detail_diff("total_tax_amount", "tax_amount").alias("tax_gap"),
    )
    return order_loads.filter((F.col("subtotal_gap") != 0) | (F.col("tax_gap") != 0))


def filter_unposted_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that are pending or on hold."""
    return lines.filter(~F.col("is_sync").eqNullSafe(True))


def get_distinct_store_days(lines: DataFrame, is_new: bool) -> DataFrame:
    """Return the distinct ``sales_date`` and ``store_key`` pairs, tagged with ``is_new``."""
    key_columns = F.to_date("order_date").alias("sales_date"), normalize_join_key(
        "outlet_name"
    ).alias("store_key")
    return lines.select(*key_columns).distinct().withColumn("is_new", F.lit(is_new))


def select_lines_to_flag(lines: DataFrame, posted_days: DataFrame) -> DataFrame:
    """Return the id and date of each unflagged line matching ``posted_days`` on date and store key.

    Gifts and unknown SKUs are included because the whole day is closed. Flags are applied by id,
    so a line that arrives after the run has read the table stays pending.
    """
    posted_keys = posted_days.select("sales_date", "store_key")
    unposted_lines = add_sales_keys(filter_unposted_lines(lines))
    return lookup_join(
        unposted_lines, posted_keys, posted_keys.columns, "left_semi"
    ).select("id", "sales_date")


def mark_synced(lines: DataFrame, flags: DataFrame) -> DataFrame:
    """Set ``is_sync`` to true for lines whose id is in ``flags``, leaving the rest unchanged."""
    flagged = lines.join(flags.select("id", F.lit(True).alias("flag")), "id", "left")
    return flagged.withColumn("is_sync", F.coalesce("flag", "is_sync")).select(
        *lines.columns
    )
