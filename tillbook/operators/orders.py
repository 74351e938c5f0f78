"""Parse, validate and deduplicate raw order pages into staging order lines."""

from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.json_values import parse_json_amount, parse_json_timestamp
from tillbook.functions.money import (
    MONEY_TYPE,
    PERCENT_TYPE,
    TOTAL_TYPE,
    null_to_zero,
    divide_and_round,
)
from tillbook.functions.rules import first_matching_label
from tillbook.functions.text import null_to_empty
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.sales import is_paid
from tillbook.sources.responses import HTTP_OK, parse_bodies
from tillbook.sources.tables import repartition_scan

# Order header and line fields, as named by the point-of-sale (POS) service.
CUSTOMER_STRING_FIELDS = (
    "customer_first_name",
    "customer_last_name",
    "customer_phone_number",
    "customer_email",
)
ORDER_STRING_FIELDS = (
    "order_id",
    "order_reference",
    "outlet_id",
    "outlet_name",
    "outlet_code",
    "customer_id",
    *CUSTOMER_STRING_FIELDS,
)
ORDER_TIMESTAMP_FIELDS = ("order_date", "modified_at")
ORDER_AMOUNT_TYPES = {
    "total_order_amount": MONEY_TYPE,
    "discount_percentage": PERCENT_TYPE,
    "total_discount_amount": MONEY_TYPE,
    "total_promotion_amount": MONEY_TYPE,
    "subtotal": MONEY_TYPE,
    "total_tax_amount": MONEY_TYPE,
    "total_additional_final_amount": MONEY_TYPE,
    "total_additional_subtotal_amount": MONEY_TYPE,
    "total_additional_order_amount": MONEY_TYPE,
    "rounding_amount": MONEY_TYPE,
    "total_amount": MONEY_TYPE,
    "total_bonus": MONEY_TYPE,
    "buying_price": MONEY_TYPE,
}
LINE_STRING_FIELDS = ("order_detail_id", "product_id", "product_name", "sku")
LINE_AMOUNT_TYPES = {
    "quantity": MONEY_TYPE,
    "base_price": MONEY_TYPE,
    "total_order_amount": MONEY_TYPE,
    "subtotal": MONEY_TYPE,
    "discount_amount": MONEY_TYPE,
    "discount_percentage": PERCENT_TYPE,
    "discount_order_amount": MONEY_TYPE,
    "tax_percentage": PERCENT_TYPE,
    "tax_amount": MONEY_TYPE,
}
OPTIONAL_AMOUNT_FIELDS = ("discount_percentage", "total_bonus")

# Maximum lengths of the accounting database's text columns, in characters.
MAX_STRING_LENGTHS = {"customer_phone_number": 50, "product_name": 510}
DEFAULT_MAX_STRING_LENGTH = 100

# Identifies an order by its response and its position within that response.
LANDING_KEY = ("response_id", "order_no")

_ORDER_SUMMARY_COLUMNS = (
    "order_id",
    "order_date",
    "modified_at",
    "outlet_name",
    "n_lines",
)

# Validation errors that are normal for this feed, so the orders are skipped, not quarantined.
_EXPECTED_SKIP_REASONS = ("outside_window", "no_lines")


def _build_string_schema(*field_groups: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for group in field_groups for name in group)


# Order schema fragments. Values are read as strings and cast individually to distinguish missing
# values from malformed ones.
_HEADER_SCHEMA = _build_string_schema(
    ORDER_STRING_FIELDS, ORDER_TIMESTAMP_FIELDS, ORDER_AMOUNT_TYPES
)
_PAYMENTS_SCHEMA = "transactions array<struct<gateway string, amount string>>"
_LINES_SCHEMA = f"order_details array<struct<{_build_string_schema(LINE_STRING_FIELDS, LINE_AMOUNT_TYPES)}>>"
_PRICES_SCHEMA = "order_details array<struct<base_price string>>"


def filter_order_pages(responses: DataFrame) -> DataFrame:
    """Return the responses from the orders endpoint."""
    return responses.filter(F.col("endpoint") == "orders")


def scan_order_pages(responses: DataFrame) -> DataFrame:
    """Parse and validate order pages into one row per order, in a single pass over the JSON.

    Lines stay nested in ``lines``, so the whole order is validated without a shuffle. ``flaw`` is
    the validation error, or null. A page without orders yields one row with a null ``order_no``,
    whose ``flaw`` is set if the page is unreadable; ``filter_order_rows`` drops those rows.
    """
    raw_orders = _explode_orders(
        responses, _HEADER_SCHEMA, _PAYMENTS_SCHEMA, _LINES_SCHEMA
    )
    lines = F.transform(_coalesce_empty_array(F.col("raw.order_details")), _parse_line)
    typed_orders = raw_orders.select(
        "*", *_header_columns(), *_tender_columns(), lines.alias("lines")
    )
    error = F.when(F.isnull("order_no"), F.col("flaw")).otherwise(
        _order_validation_error()
    )
    return _finalize_orders(typed_orders.withColumn("flaw", error))


def scan_order_headers(responses: DataFrame) -> DataFrame:
    """Parse order headers with page-level validation only, at half the cost of ``scan_order_pages``."""
    raw_orders = _explode_orders(responses, _HEADER_SCHEMA, _PRICES_SCHEMA)
    return _finalize_orders(raw_orders.select("*", *_header_columns()))


def filter_order_rows(parsed_orders: DataFrame) -> DataFrame:
    """Drop the placeholder rows that ``scan_order_pages`` emits for empty or unreadable pages."""
    return parsed_orders.filter(F.isnotnull("order_no"))


def order_tenders(responses: DataFrame) -> DataFrame:
    """Compute each order's point and voucher totals, and the amount with no paid line to allocate to."""
    raw_orders = _explode_orders(
        responses, "order_id string", _PAYMENTS_SCHEMA, _PRICES_SCHEMA
    )
    tenders = filter_order_rows(raw_orders).select(
        *LANDING_KEY, "raw.order_id", *_tender_columns()
    )
    unallocated_amount = F.when(
        F.col("paid_lines") == 0, F.col("points") + F.col("vouchers")
    )
    return tenders.withColumn("lost_amount", null_to_zero(unallocated_amount))


def build_quarantine_records(parsed_orders: DataFrame) -> DataFrame:
    """Return invalid orders with their raw JSON, and unreadable pages as order 0, each with a reason."""
    return parsed_orders.filter(_should_quarantine()).select(
        "response_id",
        null_to_zero("order_no").alias("order_no"),
        "request_day",
        "order_id",
        F.col("flaw").alias("reason"),
        "flawed_order",
    )


def classify_landed_orders(
    parsed_orders: DataFrame, staged_lines: DataFrame
) -> DataFrame:
    """Add each order's ``outcome``: its validation error, ``already_staged``, ``repeated`` or ``new``.

    The service resends an order whenever it is edited. Deduplication keeps the first valid version.
    """
    orders = filter_order_rows(parsed_orders)
    position = F.struct(*LANDING_KEY)
    valid_orders = orders.filter(F.isnull("flaw")).select(
        "order_id", position.alias("place")
    )
    # When the batch is small enough to broadcast, Spark filters the staging table during the scan.
    staged_ids, landed_ids = (
        df.select("order_id").distinct() for df in (staged_lines, valid_orders)
    )
    existing_ids = staged_ids.join(landed_ids, "order_id", "left_semi")
    versions = (
        union_by_name(valid_orders, existing_ids.withColumn("is_staged", F.lit(True)))
        .groupBy("order_id")
        .agg(F.min("place").alias("first_place"), F.max("is_staged").alias("is_staged"))
    )
    dedup_status = first_matching_label(
        {
            "already_staged": F.col("is_staged"),
            "repeated": position > F.col("first_place"),
        },
        "new",
    )
    classified = lookup_join(orders, versions, "order_id").withColumn(
        "outcome", F.coalesce("flaw", dedup_status)
    )
    return classified.drop("first_place", "is_staged")


def select_valid_versions(parsed_orders: DataFrame) -> DataFrame:
    """Select the ``LANDING_KEY``, ID, timestamps, outlet and line count of each valid order version."""
    return (
        filter_order_rows(parsed_orders)
        .filter(F.isnull("flaw"))
        .select(*LANDING_KEY, *_ORDER_SUMMARY_COLUMNS)
    )


def select_new_orders(parsed_orders: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Select the first valid version of each unstaged order, as in ``select_valid_versions``."""
    return select_valid_versions(
        classify_landed_orders(parsed_orders, staged_lines).filter(
            F.col("outcome") == "new"
        )
    )


def flatten_order_lines(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per line, with the header columns and a 1-based ``line_no``."""
    lines = orders.select("*", F.posexplode("lines").alias("index", "line"))
    flattened = lines.select(
        "*",
        "line.*",
        (F.col("index") + 1).alias("line_no"),
        F.col("request_day").cast("timestamp_ntz").alias("created_at"),
    )
    return prorate_tenders(flattened.drop("lines", "index", "line"))


def prorate_tenders(lines: DataFrame) -> DataFrame:
    """Split each order's points and vouchers equally across its paid lines, regardless of price."""
    is_paid_line = is_paid(F.col("base_price"))
    return lines.withColumns(
        {
            "amount_point": null_to_zero(
                F.when(is_paid_line, _prorated_share("points"))
            ),
            "amount_voucher": null_to_zero(
                F.when(is_paid_line, _prorated_share("vouchers"))
            ),
        }
    )


def page_validation_error() -> Column:
    """Return the validation error for a parsed response, or null if it is a readable page."""
    return first_matching_label(
        {
            "http_error": F.col("http_status") != HTTP_OK,
            "no_body": F.isnull("body"),
            "bad_json": F.isnull("content"),
        }
    )


def _explode_orders(responses: DataFrame, *schema_fragments: str) -> DataFrame:
    """Explode pages into one ``raw`` struct per order, parsing only the given schema fragments."""
    schema = f"orders array<struct<{', '.join(schema_fragments)}>>"
    error = (
        F.coalesce("file_flaw", page_validation_error())
        if "file_flaw" in responses.columns
        else page_validation_error()
    )
    pages = parse_bodies(
        repartition_scan(filter_order_pages(responses)), schema
    ).withColumn("flaw", error)
    # An inner explode would add a filter below the projection, causing each body to be parsed again.
    elements = F.posexplode_outer(F.when(F.isnull("flaw"), F.col("content.orders")))
    raw_orders = pages.select(
        "response_id", "request_day", "flaw", elements.alias("order_no", "raw")
    )
    return raw_orders.withColumn("order_no", F.col("order_no") + 1)


def _header_columns() -> list[Column | str]:
    raw = F.col("raw")
    return [
        *(f"raw.{name}" for name in ORDER_STRING_FIELDS),
        *(
            parse_json_timestamp(raw[name]).alias(name)
            for name in ORDER_TIMESTAMP_FIELDS
        ),
        *_parse_amounts(raw, ORDER_AMOUNT_TYPES, "header"),
        F.size(_coalesce_empty_array(raw["order_details"])).alias("n_lines"),
    ]


def _tender_columns() -> list[Column]:
    payments = F.col("raw.transactions")
    prices = F.col("raw.order_details.base_price")
    paid_prices = F.filter(
        _coalesce_empty_array(prices),
        lambda price: is_paid(parse_json_amount(price, MONEY_TYPE)),
    )
    return [
        _sum_gateway_payments(payments, "points").alias("points"),
        _sum_gateway_payments(payments, "voucher").alias("vouchers"),
        F.size(paid_prices).alias("paid_lines"),
    ]


def _finalize_orders(orders: DataFrame) -> DataFrame:
    """Apply the staging table's defaults and keep the raw JSON only for quarantined orders."""
    optional_amounts = (
        _staging_column_name(name, "header") for name in OPTIONAL_AMOUNT_FIELDS
    )
    return orders.withColumns(
        {
            "customer_id": F.nullif("customer_id", F.lit("")),
            **{name: null_to_empty(name) for name in CUSTOMER_STRING_FIELDS},
            **{name: F.coalesce(name, F.lit(Decimal(0))) for name in optional_amounts},
            "flawed_order": F.when(_should_quarantine(), F.to_json("raw")),
        }
    ).drop("raw")


def _order_validation_error() -> Column:
    def has_null_amount(line: Column) -> Column:
        return _any(
            line[_staging_column_name(name, "detail")].isNull()
            for name in LINE_AMOUNT_TYPES
        )

    header_has_null_amount = _any(
        F.isnull(_staging_column_name(name, "header")) for name in ORDER_AMOUNT_TYPES
    )
    share_overflows = (F.col("paid_lines") > 0) & (
        _prorated_share("points") + _prorated_share("vouchers")
    ).isNull()
    in_window = F.to_date("modified_at") == F.col("request_day")
    return first_matching_label(
        {
            "outside_window": ~in_window.eqNullSafe(True),
            "no_lines": F.col("n_lines") == 0,
            "bad_key": (null_to_empty("order_id") == "") | F.isnull("order_date"),
            "bad_amount": header_has_null_amount
            | F.exists("lines", has_null_amount)
            | share_overflows,
            "too_long": _exceeds_max_length(F.col("raw"), ORDER_STRING_FIELDS)
            | F.exists(
                "lines", lambda line: _exceeds_max_length(line, LINE_STRING_FIELDS)
            ),
        }
    )


def _should_quarantine() -> Column:
    return ~F.col("flaw").isin(*_EXPECTED_SKIP_REASONS)


def _staging_column_name(field: str, level: str) -> str:
    """Append ``_header`` or ``_detail`` to amount fields present on both orders and lines."""
    return (
        f"{field}_{level}"
        if field in ORDER_AMOUNT_TYPES and field in LINE_AMOUNT_TYPES
        else field
    )


def _parse_amounts(
    raw: Column, amount_types: Mapping[str, str], level: str
) -> list[Column]:
    """Parse amounts into staging columns. Missing optional amounts become 0, so null means invalid."""
    return [
        parse_json_amount(
            (
                F.coalesce(raw[name], F.lit("0"))
                if name in OPTIONAL_AMOUNT_FIELDS
                else raw[name]
            ),
            data_type,
        ).alias(_staging_column_name(name, level))
        for name, data_type in amount_types.items()
    ]


def _parse_line(raw: Column) -> Column:
    string_columns = (raw[name].alias(name) for name in LINE_STRING_FIELDS)
    return F.struct(*string_columns, *_parse_amounts(raw, LINE_AMOUNT_TYPES, "detail"))


def _sum_gateway_payments(transactions: Column, gateway: str) -> Column:
    payments = F.filter(
        _coalesce_empty_array(transactions),
        lambda payment: payment["gateway"] == gateway,
    )
    return F.aggregate(
        payments,
        F.lit(0).cast(TOTAL_TYPE),
        lambda acc, payment: acc
        + null_to_zero(parse_json_amount(payment["amount"], MONEY_TYPE)),
    )


def _prorated_share(tender_column: str) -> Column:
    return divide_and_round(F.col(tender_column), F.col("paid_lines"), 6).try_cast(
        MONEY_TYPE
    )


def _exceeds_max_length(record: Column, fields: Iterable[str]) -> Column:
    return _any(
        F.length(record[name]) > MAX_STRING_LENGTHS.get(name, DEFAULT_MAX_STRING_LENGTH)
        for name in fields
    )


def _coalesce_empty_array(array: Column) -> Column:
    return F.coalesce(array, F.array())


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
