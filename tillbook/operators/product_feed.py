"""Build product records for the point-of-sale (POS) service and maintain a mirror of its catalogue.

Records are structs serialised with ``to_json``, which omits null fields. The service leaves a
field unchanged when its key is missing, whereas an empty value would clear it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.json_values import to_json_number, to_json_object
from tillbook.functions.money import MONEY_TYPE, parse_cell_number, null_to_zero
from tillbook.functions.rules import literal_columns, first_matching_label
from tillbook.functions.text import normalize_join_key, trim_to_null
from tillbook.operators import forms
from tillbook.operators.forms import POS_CREATE, FormLayout
from tillbook.operators.frames import lookup_join, union_by_name

# Constant fields for each record format. Each format extends the previous one.
SPARSE_FIELDS = {"continue_selling_when_sold_out": True, "is_active": True}
STANDARD_FIELDS = {
    **SPARSE_FIELDS,
    "type": "standard",
    "taxable": True,
    "track_inventory": True,
}
FULL_FIELDS = {
    **STANDARD_FIELDS,
    "require_shipping": False,
    "need_scale": False,
    "unit_of_measurement": "pcs",
}

# Schema covering the fields of all record formats.
RECORD_SCHEMA = f"""
    sku string, name string, product_type string, price {MONEY_TYPE}, barcode string,
    continue_selling_when_sold_out boolean, is_active boolean,
    type string, taxable boolean, track_inventory boolean,
    require_shipping boolean, need_scale boolean, unit_of_measurement string
"""

_PATCHED_FIELDS = ("name", "price", "product_type")


def parse_feed_lines(sheets: DataFrame, layout: FormLayout) -> DataFrame:
    """Parse POS-only sheets into typed lines, with the validation error or null in ``fault``."""
    price = parse_cell_number(F.col("price"))
    error = first_matching_label(
        {
            "blank_sku": F.isnull("sku"),
            "bad_price": F.isnotnull("price") & price.isNull(),
        }
    )
    return forms.parse_form_lines(sheets, layout).select(
        "file_name",
        "row_no",
        "cells",
        "sku",
        "name",
        F.col("pos_type").alias("product_type"),
        price.alias("price"),
        error.alias("fault"),
    )


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines from ``parse_feed_lines``, with the error as ``verdict``."""
    invalid_lines = lines.filter(F.isnotnull("fault"))
    return invalid_lines.select(
        "file_name", F.col("fault").alias("verdict"), "row_no", "cells"
    )


def find_rejected_files(lines: DataFrame, layout: FormLayout) -> DataFrame:
    """Return the rejected files. An invalid line rejects a whole create file, but not an update file."""
    fatal_errors = filter_invalid_lines(lines).filter(F.lit(layout == POS_CREATE))
    most_severe_error = F.max_by("verdict", F.col("verdict") == "blank_sku")
    return fatal_errors.groupBy("file_name").agg(most_severe_error.alias("verdict"))


def filter_sendable_lines(lines: DataFrame, rejected_files: DataFrame) -> DataFrame:
    """Return the valid lines from ``parse_feed_lines``, excluding those in ``rejected_files``."""
    valid_lines = lines.filter(F.isnull("fault")).drop("cells", "fault")
    return lookup_join(valid_lines, rejected_files, "file_name", "left_anti")


def build_sparse_record() -> Column:
    """Build the JSON record for a ``filter_sendable_lines`` row, omitting blank cells."""
    price = to_json_number(F.col("price")).alias("price")
    return to_json_object(
        "sku", "name", "product_type", price, *literal_columns(**SPARSE_FIELDS)
    )


def build_standard_record() -> Column:
    """Build the JSON record for an imported product, omitting a blank type or price."""
    price = F.when(F.col("has_price"), F.col("price"))
    return _build_new_product_record(trim_to_null("pos_type"), price, STANDARD_FIELDS)


def build_full_record() -> Column:
    """Build the JSON record for an imported product, with every field set explicitly."""
    return _build_new_product_record(F.col("pos_type"), F.col("price"), FULL_FIELDS)


def build_initial_mirror(products: DataFrame) -> DataFrame:
    """Seed the catalogue mirror with the SKUs and names from the product master."""
    normalized = products.withColumn("sku", normalize_join_key("sku")).filter(
        F.isnotnull("sku")
    )
    names_by_sku = normalized.groupBy("sku").agg(
        F.min_by("product_name", "product_id").alias("name")
    )
    return names_by_sku.select(
        "sku",
        "name",
        F.lit(None).cast(MONEY_TYPE).alias("price"),
        F.lit(None).cast("string").alias("product_type"),
        *literal_columns(origin="master", n_updates=0),
    )


def flag_ignored_records(
    creations: DataFrame, updates: DataFrame, mirror: DataFrame
) -> DataFrame:
    """Return all records with a skip reason or null in ``ignored``, as if applied in sheet order.

    A SKU exists either from the start or from its first create record. That position determines
    the outcome of all its records, so they do not need to be replayed sequentially.
    """
    records = union_by_name(
        creations.withColumn("is_creation", F.lit(True)),
        updates.withColumn("is_creation", F.lit(False)),
    ).withColumns(
        {"sku": normalize_join_key("sku"), "place": F.struct("file_name", "row_no")}
    )
    first_seen = (
        union_by_name(
            records.filter("is_creation").select("sku", "place"),
            mirror.select("sku", F.lit(True).alias("was_present")),
        )
        .groupBy("sku")
        .agg(
            F.min("place").alias("created_at"),
            F.max("was_present").alias("was_present"),
        )
    )
    is_present = (
        F.col("was_present") | (F.col("created_at") < F.col("place"))
    ).eqNullSafe(True)
    is_creation = F.col("is_creation")
    skip_reason = first_matching_label(
        {
            "already_present": is_creation & is_present,
            "unknown_sku": ~is_creation & ~is_present,
        }
    )
    return lookup_join(records, first_seen, "sku").select(
        *records.columns, skip_reason.alias("ignored")
    )


def compute_mirror_upserts(flagged_records: DataFrame, mirror: DataFrame) -> DataFrame:
    """Compute the mirror row to upsert for each affected SKU, using each field's latest non-null value."""
    latest_values = (
        F.max_by(field, F.when(F.isnotnull(field), F.col("place"))).alias(
            f"sent_{field}"
        )
        for field in _PATCHED_FIELDS
    )
    patches = (
        flagged_records.filter(F.isnull("ignored"))
        .groupBy("sku")
        .agg(*latest_values, F.count_if(~F.col("is_creation")).alias("n_sent"))
    )
    return patches.join(mirror, "sku", "left").select(
        "sku",
        *(F.coalesce(f"sent_{field}", field).alias(field) for field in _PATCHED_FIELDS),
        F.coalesce("origin", F.lit("created")).alias("origin"),
        (null_to_zero("n_updates") + F.col("n_sent")).alias("n_updates"),
    )


def _build_new_product_record(
    product_type: Column, price: Column, constant_fields: dict
) -> Column:
    return to_json_object(
        "sku",
        F.col("product_name").alias("name"),
        product_type.alias("product_type"),
        to_json_number(price).alias("price"),
        F.col("sku").alias("barcode"),
        *literal_columns(**constant_fields),
    )
