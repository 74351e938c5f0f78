"""Reconcile point-of-sale data with accounting by classifying the outcome of every staged line."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import null_to_zero, total
from tillbook.functions.rules import first_matching_label
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.masters import build_sku_lookup
from tillbook.operators.sales import (
    STORE_DAY_KEY,
    is_paid,
    store_validation_error,
    add_sales_keys,
)

# Line outcomes in order of precedence. The first match applies, so each line has exactly one.
LINE_OUTCOMES = ("earlier", "held", "gift", "unmatched", "posted")


def summarize_line_outcomes(
    lines: DataFrame, flagged_ids: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate line counts and ``subtotal`` by store-day and outcome (the ``fate`` column).

    ``lines`` is the snapshot that a posting run read, and ``flagged_ids`` are the ids it flagged.
    Lines with no matching store have a null ``branch_id``.
    """
    is_sync = F.col("is_sync")
    exclusion_reason = first_matching_label(
        {"earlier": is_sync, "held": ~is_sync, "gift": ~is_paid(F.col("base_price"))}
    )
    lines_with_flags = add_sales_keys(lines).join(
        flagged_ids.select("id", F.lit(1).alias("flag")), "id", "left"
    )
    sku_totals = lines_with_flags.groupBy(
        "sales_date", "store_key", "sku_key", exclusion_reason.alias("set_aside")
    ).agg(
        F.count("*").alias("n_lines"),
        F.count("flag").alias("n_flagged"),
        F.count_if(is_sync.isNull() & F.isnull("flag")).alias("n_waiting"),
        total("subtotal_detail").alias("subtotal"),
    )
    enriched = lookup_join(
        sku_totals, stores.select("store_key", "branch_id", "postable"), "store_key"
    )
    enriched = lookup_join(enriched, build_sku_lookup(products), "sku_key")
    is_postable = F.col("postable") & F.isnotnull("product_id")
    posting_outcome = first_matching_label({"posted": is_postable}, "unmatched")
    return enriched.groupBy(
        *STORE_DAY_KEY, F.coalesce("set_aside", posting_outcome).alias("fate")
    ).agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_lines", "n_flagged", "n_waiting", "subtotal")
        )
    )


def build_store_calendar(stores: DataFrame, months: Collection[date]) -> DataFrame:
    """Build one row per store and day in ``months``, each month given by its first day."""
    month_starts = F.lit(list(map(str, months))).cast("array<date>")
    days = F.explode(F.sequence("month", F.last_day("month"))).alias("sales_date")
    return stores.withColumn("month", F.explode(month_starts)).select(days, "branch_id")


def audit_store_days(
    line_outcomes: DataFrame,
    calendar: DataFrame,
    stores: DataFrame,
    invoices: DataFrame,
) -> DataFrame:
    """Return totals by outcome and the invoice for each store-day in ``calendar`` or with lines."""
    is_posted = F.col("fate") == "posted"
    totals = {
        f"{outcome}_total": F.when(F.col("fate") == outcome, F.col("subtotal"))
        for outcome in LINE_OUTCOMES
    }
    counts = {
        "n_staged": F.col("n_lines"),
        "n_postable": F.when(is_posted, F.col("n_lines")),
        "n_flagged_unposted": F.when(~is_posted, F.col("n_flagged")),
        "n_waiting": F.col("n_waiting"),
    }
    store_days = union_by_name(line_outcomes, calendar, invoices).groupBy(
        *STORE_DAY_KEY
    )
    store_days = store_days.agg(
        *(total(amount).alias(name) for name, amount in totals.items()),
        *(null_to_zero(F.sum(count)).alias(name) for name, count in counts.items()),
        *(F.max(name).alias(name) for name in ("invoice_number", "invoice_total")),
    )
    sales_status = first_matching_label(
        {"no_sales": F.col("n_postable") == 0}, "posted"
    )
    return lookup_join(
        store_days, stores.select("branch_id", "skipped", "postable"), "branch_id"
    ).select(
        *STORE_DAY_KEY,
        F.coalesce(store_validation_error(), sales_status).alias("outcome"),
        "n_staged",
        *totals,
        "invoice_number",
        "invoice_total",
        "n_flagged_unposted",
        "n_waiting",
    )
