"""Pre-load checks on paginated order fetches."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.json_values import parse_json_boolean
from tillbook.functions.money import null_to_zero
from tillbook.functions.times import is_in_date_range
from tillbook.operators.frames import union_by_name
from tillbook.operators.orders import filter_order_pages, page_validation_error
from tillbook.sources.partitioned import distinct_values
from tillbook.sources.responses import parse_bodies
from tillbook.sources.tables import repartition_scan


def get_requested_days(responses: DataFrame) -> list[date]:
    """Return the distinct days for which order pages were requested."""
    return distinct_values(filter_order_pages(responses), "request_day")


def count_staged_orders_by_day(
    days: Collection[date], staged_lines: DataFrame
) -> DataFrame:
    """Count the orders already staged for each of ``days``, pruning the scan to those days."""
    order_day = F.col("order_date").cast("date")
    orders = staged_lines.filter(is_in_date_range(order_day, None, None, days))
    request_day = F.explode(F.lit(list(map(str, days))).cast("array<date>")).alias(
        "request_day"
    )
    requested_days = staged_lines.sparkSession.range(1, numPartitions=1).select(
        request_day
    )
    return (
        union_by_name(
            orders.select(order_day.alias("request_day"), "order_id"), requested_days
        )
        .groupBy("request_day")
        .agg(F.count_distinct("order_id").alias("n_existing"))
        .withColumn("blocked", F.col("n_existing") > 0)
    )


def audit_page_fetches(responses: DataFrame) -> DataFrame:
    """Report whether each fetch reached its last page and, if not, the page to resume from."""
    is_fetched = F.isnotnull("has_next")
    page_no = F.col("page_no")
    fetches = (
        _parse_pages(responses)
        .groupBy("fetch_id")
        .agg(
            F.sum("n_responses").alias("n_responses"),
            F.sum("n_failed").alias("n_failed"),
            F.count_if(is_fetched).alias("n_pages"),
            null_to_zero(F.sum("n_orders")).alias("n_orders"),
            F.bool_or(is_fetched & (page_no == 0)).alias("started"),
            F.min(F.when(F.col("announced") & ~is_fetched, page_no)).alias("first_gap"),
            F.min(F.when(~F.col("has_next"), page_no)).alias("last_page"),
        )
    )
    first_missing_page = F.when(F.col("started"), F.col("first_gap")).otherwise(0)
    is_complete = (F.col("last_page") < first_missing_page).eqNullSafe(True)
    return fetches.select(
        "fetch_id",
        "n_responses",
        "n_failed",
        "n_pages",
        "n_orders",
        is_complete.alias("complete"),
        F.when(~is_complete, first_missing_page).cast("int").alias("resume_page"),
    )


def _parse_pages(responses: DataFrame) -> DataFrame:
    """Summarize each page from its first valid response; ``has_next`` is null if it has none.

    A valid response also emits a placeholder row that marks the next page as ``announced``.
    This lets an aggregation detect gaps without sorting a fetch's pages.
    """
    order_pages = repartition_scan(
        filter_order_pages(responses).filter(F.isnotnull("fetch_id"))
    )
    parsed = parse_bodies(
        order_pages, "orders array<struct<order_id string>>, has_next_item variant"
    )
    page_rows = parsed.select(
        "fetch_id",
        "response_id",
        F.col("page_no").cast("bigint"),
        page_validation_error().isNull().alias("readable"),
        null_to_zero(F.array_size("content.orders")).alias("n_orders"),
        parse_json_boolean(F.col("content.has_next_item"))
        .eqNullSafe(True)
        .alias("has_next"),
    ).withColumn("ahead", F.explode(F.lit([0, 1])))
    is_current_page = F.col("ahead") == 0
    is_valid = F.col("readable") & (F.col("page_no") >= 0)
    valid_response_id = F.when(is_current_page & is_valid, F.col("response_id"))
    return page_rows.groupBy(
        "fetch_id", (F.col("page_no") + F.col("ahead")).alias("page_no")
    ).agg(
        F.count_if(is_current_page).alias("n_responses"),
        F.count_if(is_current_page & ~F.col("readable")).alias("n_failed"),
        F.min_by("n_orders", valid_response_id).alias("n_orders"),
        F.min_by("has_next", valid_response_id).alias("has_next"),
        F.bool_or(~is_current_page & is_valid).alias("announced"),
    )
