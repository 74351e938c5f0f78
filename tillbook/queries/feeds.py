"""Queries on point-of-sale (POS) service requests and responses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import (
    feed_results,
    product_feed,
    products,
    promotions,
    requests,
)
from tillbook.operators.promotion_sales import aggregate_promotion_sales
from tillbook.operators.requests import Endpoint
from tillbook.plans import feeds
from tillbook.queries.trial import (
    FORM_TABLES,
    RUN_TIME,
    published,
    read_tables,
    create_trial_books,
    create_trial_outbox,
)
from tillbook.sources.books import Receipt
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables

_SHEET_ROW_KEY = ("file_name", "row_no")
_PRODUCT_FIELDS = ("sku", "name", "product_type", "price")
_PROMOTION_FIELDS = ("promotion_title", "promotion_type", "item")


def product_create_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the POS-only product sheets and return one row per record in the request bodies."""
    sheets = Tables(spark, data_dir).read("sheet_rows")
    queued = feeds.enqueue_product_creations(sheets, create_trial_outbox(spark))
    return _read_sparse_records(queued, requests.CREATE_PRODUCTS)


def product_update_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue the product update sheets and return one row per patch in the request bodies."""
    sheets = Tables(spark, data_dir).read("sheet_rows")
    queued = feeds.enqueue_product_updates(sheets, create_trial_outbox(spark))
    return _read_sparse_records(queued, requests.UPDATE_PRODUCTS)


def product_create_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each new product's standard and full JSON payloads and return their parsed fields."""
    sheets, product_master, master_records = read_tables(spark, data_dir, *FORM_TABLES)
    candidates = materialize(
        products.build_product_candidates(sheets, product_master, master_records)
    )
    validated = products.validate_product_forms(sheets, candidates, master_records)
    lines = products.select_lines_to_create(candidates, validated)
    payload_variants = F.create_map(
        F.lit("standard"),
        product_feed.build_standard_record(),
        F.lit("full"),
        product_feed.build_full_record(),
    )
    records = lines.select(
        *_SHEET_ROW_KEY, F.explode(payload_variants).alias("shape", "record")
    )
    stored_records = published(records, "product_records", "json")
    output_fields = (
        *_PRODUCT_FIELDS,
        "barcode",
        "taxable",
        "unit_of_measurement",
        "require_shipping",
    )
    return stored_records.withColumn(
        "fields", F.from_json("record", product_feed.RECORD_SCHEMA)
    ).select(
        *_SHEET_ROW_KEY,
        "shape",
        *(f"fields.{name}" for name in output_fields),
        F.size(F.json_object_keys("record")).alias("n_keys"),
    )


def pos_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all creation and update sheets into the POS catalog mirror and return the mirror."""
    books = create_trial_books(spark, data_dir)
    feeds.upsert_catalog_mirror(books.read("sheet_rows"), books)
    return books.read(feeds.CATALOG_MIRROR)


def promotion_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign of each promotion form, with array columns as '|'-delimited strings."""
    sheets = Tables(spark, data_dir).read("sheet_rows")
    return promotions.parse_campaigns(sheets, RUN_TIME.date()).withColumns(
        {
            "outlets": F.array_join("outlets", "|"),
            "weekdays": F.array_join("weekdays", "|"),
            "time_ranges": _format_time_ranges("time_ranges"),
        }
    )


def promotion_special_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fixed-price promotion per product for campaigns without a trigger product."""
    return promotions.select_special_price_promotions(
        _load_promotions(spark, data_dir)
    ).select(*_SHEET_ROW_KEY, *_PROMOTION_FIELDS, "discount_type", "quantity", "amount")


def promotion_buy_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one buy-X-get-Y promotion per product for campaigns with a trigger product."""
    return promotions.select_buy_get_promotions(
        _load_promotions(spark, data_dir)
    ).select(
        *_SHEET_ROW_KEY,
        *_PROMOTION_FIELDS,
        "quantity",
        "reward_sku",
        "reward_item",
        "reward_type",
        "reward_source",
        "reward_quantity",
        "minimum_order",
        "amount",
    )


def promotion_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue all campaigns and return one row per promotion in the request bodies."""
    sheets = Tables(spark, data_dir).read("sheet_rows")
    queued = feeds.enqueue_promotions(
        sheets, create_trial_outbox(spark), RUN_TIME.date()
    )
    records = feeds.read_queued_records(
        queued, requests.CREATE_PROMOTIONS, promotions.RECORD_SCHEMA
    )
    return records.select(
        *_SHEET_ROW_KEY,
        "batch_no",
        "item_no",
        *_PROMOTION_FIELDS,
        "quantity",
        "amount",
        "description",
        "priority",
        "start_date",
        "end_date",
        *(
            F.array_join(name, "|").alias(name)
            for name in ("outlet_visibility", "valid_weekdays")
        ),
        _format_time_ranges("range_time").alias("range_time"),
        "allow_multiply",
    )


def promotion_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales per special-price promotion within its outlets, dates and time ranges."""
    sheets, lines = read_tables(spark, data_dir, "sheet_rows", "order_lines")
    campaigns = materialize(promotions.parse_campaigns(sheets, RUN_TIME.date()))
    all_promotions = promotions.build_promotions(sheets, campaigns, RUN_TIME.date())
    special_prices = promotions.select_special_price_promotions(all_promotions).select(
        *_SHEET_ROW_KEY, "item"
    )
    return aggregate_promotion_sales(materialize(special_prices), campaigns, lines)


def product_feed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the responses to product requests into successes, product errors and batch errors."""
    return feed_results.parse_product_results(
        Tables(spark, data_dir).read("pos_responses")
    )


def promotion_feed_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POS response for each promotion and whether its batch succeeded."""
    return feed_results.parse_promo_results(
        Tables(spark, data_dir).read("pos_responses")
    )


def feed_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs whose latest create or update request failed."""
    results = materialize(product_feed_results(spark, data_dir))
    return feed_results.build_retry_queue(
        results, Tables(spark, data_dir).read("products")
    )


def _read_sparse_records(queued: Receipt, endpoint: Endpoint) -> DataFrame:
    return feeds.read_queued_records(
        queued, endpoint, product_feed.RECORD_SCHEMA
    ).select(
        *_SHEET_ROW_KEY,
        "item_no",
        *_PRODUCT_FIELDS,
        *product_feed.SPARSE_FIELDS,
        "n_keys",
    )


def _load_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets = Tables(spark, data_dir).read("sheet_rows")
    run_date = RUN_TIME.date()
    return promotions.build_promotions(
        sheets, promotions.parse_campaigns(sheets, run_date), run_date
    )


def _format_time_ranges(column_name: str) -> Column:
    formatted_ranges = F.transform(
        column_name,
        lambda time_range: F.concat_ws("-", time_range["start"], time_range["end"]),
    )
    return F.array_join(formatted_ranges, "|")
