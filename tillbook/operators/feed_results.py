"""Parse the point-of-sale service's responses to product and promotion requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.json_values import parse_json_boolean
from tillbook.functions.money import null_to_zero
from tillbook.functions.rules import first_matching_label
from tillbook.functions.text import normalize_join_key, null_to_empty
from tillbook.operators.frames import lookup_join
from tillbook.operators.masters import build_sku_lookup
from tillbook.sources.responses import HTTP_OK, parse_bodies

_PRODUCT_RESPONSE_SCHEMA = """
    error_message string,
    products array<struct<product_id string, sku string, error_message string>>
"""
_PROMOTION_RESPONSE_SCHEMA = """
    status variant,
    error_message string,
    promotions array<struct<
        promotion_id string, promotion_title string, is_active variant, is_success variant,
        error_message string
    >>
"""


def parse_product_results(responses: DataFrame) -> DataFrame:
    """Return a ``succeeded`` or ``failed`` row per product, or one ``batch_failed`` row as item 0.

    The service's own success flags are unreliable, so success means there is no error message.
    """
    product_responses = responses.filter(
        F.col("endpoint").isin("create_products", "update_products")
    )
    content = F.when(F.col("http_status") == HTTP_OK, F.col("content"))
    is_rejected = content.isNull() | content["error_message"].isNotNull()
    items = _explode_items(
        parse_bodies(product_responses, _PRODUCT_RESPONSE_SCHEMA),
        F.when(~is_rejected, content["products"]),
        batch_failed=is_rejected,
        batch_error=content["error_message"],
    )
    batch_failed = F.col("batch_failed")
    outcome = first_matching_label(
        {"batch_failed": batch_failed, "failed": F.isnotnull("item.error_message")},
        "succeeded",
    )
    return items.filter(batch_failed | (F.col("item_no") > 0)).select(
        "response_id",
        "item_no",
        "endpoint",
        "item.sku",
        F.col("item.product_id").alias("pos_product_id"),
        outcome.alias("outcome"),
        F.coalesce("batch_error", "item.error_message").alias("error_message"),
    )


def parse_promo_results(responses: DataFrame) -> DataFrame:
    """Return a row per promotion. A response with none yields item 0, with the batch error."""
    promo_responses = responses.filter(F.col("endpoint") == "create_promotions")
    content = F.col("content")
    batch_ok = parse_json_boolean(content["status"]) & (
        null_to_empty(content["error_message"]) == ""
    )
    items = _explode_items(
        parse_bodies(promo_responses, _PROMOTION_RESPONSE_SCHEMA),
        content["promotions"],
        batch_ok=batch_ok.eqNullSafe(True),
        batch_error=content["error_message"],
    )
    is_item = F.col("item_no") > 0
    error = F.when(is_item, F.col("item.error_message")).otherwise(F.col("batch_error"))
    return items.select(
        "response_id",
        "item_no",
        "item.promotion_id",
        "item.promotion_title",
        *(
            parse_json_boolean(F.col(f"item.{flag}")).alias(flag)
            for flag in ("is_active", "is_success")
        ),
        error.alias("error_message"),
        "batch_ok",
    )


def build_retry_queue(results: DataFrame, products: DataFrame) -> DataFrame:
    """Return the SKUs in ``parse_product_results`` whose latest attempt at an endpoint failed.

    Uses two aggregations instead of a window, so a frequently resent SKU does not cause skew.
    """
    key_cols = ("endpoint", "sku_key")
    attempts = results.withColumns(
        {
            "sku_key": normalize_join_key("sku"),
            "turn": F.struct("response_id", "item_no"),
        }
    ).filter(F.isnotnull("sku_key"))
    last_successes = (
        attempts.filter(F.col("outcome") == "succeeded")
        .groupBy(*key_cols)
        .agg(F.max("turn").alias("last_success"))
    )
    is_after_last_success = F.isnull("last_success") | (
        F.col("turn") > F.col("last_success")
    )
    queue = (
        lookup_join(attempts, last_successes, key_cols)
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_if(is_after_last_success).alias("n_failed_since"),
            F.max("response_id").alias("last_response_id"),
            F.max_by("error_message", "turn").alias("error_message"),
        )
        .filter(F.col("n_failed_since") > 0)
    )
    return queue.join(build_sku_lookup(products), "sku_key", "left").select(
        "endpoint",
        F.col("sku_key").alias("sku"),
        "product_id",
        "n_attempts",
        "n_failed_since",
        "last_response_id",
        "error_message",
    )


def _explode_items(
    parsed: DataFrame, array: Column, **batch_columns: Column
) -> DataFrame:
    """Explode ``array`` into ``item`` rows numbered from 1, or one row numbered 0 if it has none.

    Of the response body, only the ``batch_columns`` values are carried onto each row.
    """
    elements = F.posexplode_outer(array).alias("index", "item")
    items = parsed.withColumns(batch_columns).select(
        "response_id", "endpoint", *batch_columns, elements
    )
    return items.withColumn("item_no", null_to_zero(F.col("index") + 1))
