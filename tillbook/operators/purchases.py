"""Purchase form validation, exchange rate lookup, order creation and supplier spend aggregation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.config import HOME_CURRENCY, NO_ID
from tillbook.functions.money import (
    MONEY_TYPE,
    parse_cell_number,
    null_to_zero,
    percent_to_factor,
    add_percent,
    total,
    to_wide_decimal,
    multiply_wide_decimal,
    round_wide_decimal,
    sum_wide_decimals,
)
from tillbook.functions.rules import literal_columns, first_matching_label
from tillbook.functions.text import normalize_join_key, null_to_empty
from tillbook.functions.times import parse_cell_date, timestamp_ntz_literal, month_start
from tillbook.operators import forms, numbering
from tillbook.operators.documents import (
    CLOSED,
    OPEN,
    STANDARD_PAYMENT_ID,
    STANDARD_UNIT_ID,
)
from tillbook.operators.forms import ACCEPTED, PURCHASE
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.masters import build_name_lookup
from tillbook.operators.ordering import add_group_row_number

TOO_LARGE = "too_large"


def parse_purchase_headers(sheets: DataFrame) -> DataFrame:
    """Parse each purchase form's header. Blank VAT becomes 0 and unparseable VAT becomes null."""
    return forms.parse_form_headers(sheets, PURCHASE).select(
        "file_name",
        "submitter",
        parse_cell_date("date").alias("po_date"),
        normalize_join_key("supplier").alias("supplier_key"),
        normalize_join_key("branch").alias("branch_key"),
        _parse_vat_pct("vat").alias("vat_pct"),
        F.upper(null_to_empty("currency")).alias("currency"),
    )


def parse_purchase_lines(sheets: DataFrame, products: DataFrame) -> DataFrame:
    """Parse form lines into ``product_id``, ``qty`` and ``price``, with null for invalid values."""
    lines = forms.with_product_ids(
        forms.parse_form_lines(sheets, PURCHASE), products
    ).drop("sku", "name")
    return lines.withColumns(
        {name: parse_cell_number(F.col(name)) for name in ("qty", "price")}
    )


def validate_purchase_forms(
    sheets: DataFrame, lines: DataFrame, masters: DataFrame
) -> DataFrame:
    """Return one row per form with its ids, totals and validation ``verdict``.

    Totals entered on the sheet are ignored. Overflow never fails the job: ``grand_total`` is null
    if it or any other total is 1e32 or more.
    """
    amount = F.col("qty") * F.col("price")
    line_stats = lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.count("product_id").alias("n_known"),
        F.count_distinct("product_id").alias("n_products"),
        F.bool_or(_has_invalid_number()).alias("has_bad_number"),
        total("qty").alias("total_qty"),
        to_wide_decimal(F.try_sum(F.floor(amount)), F.sum(F.pmod(amount, 1))).alias(
            "net"
        ),
        F.max(F.abs(amount)).alias("largest_line"),
    )
    headers = parse_purchase_headers(sheets).join(line_stats, "file_name", "left")
    for kind in ("supplier", "branch"):
        headers = lookup_join(headers, build_name_lookup(masters, kind), f"{kind}_key")
    verdict = first_matching_label(
        {
            "missing_sku": F.col("n_known") < F.col("n_lines"),
            "duplicate_sku": F.col("n_products") < F.col("n_lines"),
            "unknown_branch": F.isnull("branch_id"),
            "unknown_supplier": F.isnull("supplier_id"),
            "bad_number": F.isnull("vat_pct") | F.col("has_bad_number"),
            "bad_date": F.isnull("po_date"),
            "no_lines": F.isnull("n_lines"),
        },
        ACCEPTED,
    )
    headers = headers.withColumns(
        {
            "net_total": round_wide_decimal(F.col("net"), 6),
            "gross": multiply_wide_decimal(
                F.col("net"), percent_to_factor(F.col("vat_pct")), 8
            ),
        }
    )
    max_line_total = add_percent(F.col("largest_line"), F.col("vat_pct"))
    is_in_range = F.isnotnull("net_total") & max_line_total.isNotNull()
    return headers.select(
        "file_name",
        "submitter",
        "po_date",
        "supplier_id",
        "branch_id",
        "vat_pct",
        "currency",
        null_to_zero("n_lines").alias("n_lines"),
        "total_qty",
        "net_total",
        F.when(is_in_range, round_wide_decimal(F.col("gross"), 6)).alias("grand_total"),
        verdict.alias("verdict"),
    )


def reject_oversized_forms(validated_forms: DataFrame) -> DataFrame:
    """Set the verdict to ``too_large`` for accepted forms whose totals overflow."""
    is_oversized = (F.col("verdict") == ACCEPTED) & F.isnull("grand_total")
    return validated_forms.withColumn(
        "verdict", F.when(is_oversized, TOO_LARGE).otherwise(F.col("verdict"))
    )


def build_purchase_error_candidates(
    sheets: DataFrame, validated_forms: DataFrame, lines: DataFrame
) -> list[DataFrame]:
    """Return the sheet rows that could cause each rejection verdict; see ``forms.rejections``."""
    line_error_conditions = {
        "missing_sku": F.isnull("product_id"),
        "duplicate_sku": F.col("is_duplicate"),
        "bad_number": _has_invalid_number(),
    }
    fields_by_verdict = {
        "unknown_branch": ["branch"],
        "unknown_supplier": ["supplier"],
        "bad_number": ["vat"],
        "bad_date": ["date"],
    }
    candidate_headers = validated_forms.filter(
        (F.col("verdict") != "bad_number") | F.isnull("vat_pct")
    )
    return [
        forms.flag_invalid_rows(
            forms.mark_duplicates(lines, "product_id"), line_error_conditions
        ),
        forms.get_invalid_header_rows(
            sheets, candidate_headers, PURCHASE, fields_by_verdict
        ),
    ]


def join_fx_rate_asof(headers: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Add the ``rate`` for each row's ``currency`` as of its ``po_date``, with its id and date.

    Uses the latest rate on or before that date, breaking ties by the last one entered. The home
    currency has rate 1, and a missing rate defaults to 0. The as-of window runs over distinct
    currency and date pairs, so its size is bounded by the calendar regardless of the form count.
    """
    join_keys = ("currency", "po_date")
    quote = F.struct("rate_date", "rate_id", "rate")
    quotes = fx_rates.filter(F.isnotnull("rate_date")).select(
        normalize_join_key("currency").alias("currency"),
        F.col("rate_date").alias("po_date"),
        quote.alias("quote"),
    )
    currency_dates = union_by_name(headers.select(*join_keys), quotes).filter(
        F.col("currency") != HOME_CURRENCY
    )
    asof_window = Window.partitionBy("currency").orderBy("po_date")
    effective_rates = currency_dates.groupBy(*join_keys).agg(
        F.max("quote").alias("quote")
    )
    effective_rates = effective_rates.withColumn(
        "quote", F.max("quote").over(asof_window)
    )
    rate = F.when(F.col("currency") == HOME_CURRENCY, 1).otherwise(
        null_to_zero("quote.rate")
    )
    return lookup_join(headers, effective_rates, join_keys).select(
        *headers.columns,
        "quote.rate_id",
        "quote.rate_date",
        rate.cast(MONEY_TYPE).alias("rate"),
        (rate == 0).alias("rate_missing"),
    )


def assign_purchase_numbers(
    validated_forms: DataFrame, existing_headers: DataFrame
) -> DataFrame:
    """Assign each accepted form a ``trans_num`` within its order month, in file name order."""
    series = numbering.PURCHASE_ORDERS
    po_date = F.col("po_date")
    accepted_forms = forms.filter_accepted(validated_forms).withColumn(
        "month", series.period(po_date)
    )
    ranked = add_group_row_number(accepted_forms, ["month"], ["file_name"], "turn")
    return numbering.assign_document_numbers(
        ranked, existing_headers, series, po_date, F.col("turn"), "trans_num"
    )


def purchase_order_heads(
    orders: DataFrame, fx_rates: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a header per numbered form. The exchange rate is stored but not applied to amounts."""
    return join_fx_rate_asof(orders, fx_rates).select(
        "trans_num",
        F.col("po_date").alias("doc_date"),
        "file_name",
        "supplier_id",
        "branch_id",
        "currency",
        "rate",
        "n_lines",
        "total_qty",
        "net_total",
        "grand_total",
        *literal_columns(
            location_id=NO_ID, payment_id=STANDARD_PAYMENT_ID, status=CLOSED
        ),
        F.col("submitter").alias("created_by"),
        timestamp_ntz_literal(run_time).alias("created_at"),
    )


def purchase_order_details(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the detail rows for the numbered forms, with VAT-inclusive line totals."""
    order_lookup = orders.select("file_name", "trans_num", "vat_pct", "po_date")
    return lookup_join(lines, order_lookup, "file_name", "inner").select(
        "file_name",
        "row_no",
        "trans_num",
        "product_id",
        "qty",
        "price",
        "vat_pct",
        add_percent(F.col("qty") * F.col("price"), F.col("vat_pct")).alias(
            "line_total"
        ),
        F.col("po_date").alias("needed_on"),
        *literal_columns(status=OPEN, unit_id=STANDARD_UNIT_ID, discount=0),
    )


def aggregate_monthly_spend(orders: DataFrame) -> DataFrame:
    """Aggregate monthly spend per supplier in the home currency and rank suppliers by it.

    A spend that overflows is null and ranks first.
    """
    converted = orders.withColumn("spend_idr", to_wide_decimal(F.col("grand_total")))
    converted = converted.withColumn(
        "spend_idr", multiply_wide_decimal(F.col("spend_idr"), F.col("rate"), 6)
    )
    spend = converted.groupBy(
        "supplier_id", month_start("po_date").alias("month_start")
    ).agg(
        F.count("*").alias("n_orders"),
        F.count_if(F.col("rate") == 0).alias("n_without_rate"),
        sum_wide_decimals(F.col("spend_idr")).alias("spend_idr"),
    )
    spend = spend.withColumn("spend_idr", round_wide_decimal(F.col("spend_idr"), 2))
    # Each monthly partition has at most one row per supplier in the master data.
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc_nulls_first("spend_idr")
    )
    return spend.withColumn("spend_rank", F.rank().over(rank_window))


def _parse_vat_pct(col_name: str) -> Column:
    return parse_cell_number(F.coalesce(col_name, F.lit("0")))


def _has_invalid_number() -> Column:
    return F.isnull("qty") | F.isnull("price")
