"""Normalise and validate new-product sheets, and build the rows for the product master."""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import PRODUCT_ADMINS
from tillbook.functions.money import parse_cell_number, null_to_zero
from tillbook.functions.rules import literal_columns, first_matching_label
from tillbook.functions.text import null_to_empty
from tillbook.functions.times import timestamp_ntz_literal
from tillbook.operators import forms
from tillbook.operators.documents import STANDARD_UNIT_ID
from tillbook.operators.forms import ACCEPTED, PRODUCT
from tillbook.operators.frames import lookup_join
from tillbook.operators.masters import get_master_records
from tillbook.operators.ordering import get_max_id, add_global_row_number
from tillbook.sources.tables import conform_to_table

# Barcode template for a product's standard unit, formatted with the product ID.
BARCODE_FORMAT = "RW1-%d-1"


def normalize_product_rows(sheets: DataFrame, masters: DataFrame) -> DataFrame:
    """Parse product sheet lines, uppercase their text, and add ``group_id`` and a ``usable`` flag.

    A blank price becomes 0, and ``has_price`` distinguishes it from an explicit 0. An unparseable
    price becomes null.
    """
    text_fields = {
        "sku": "sku",
        "product_name": "name",
        "group_text": "group",
        "pos_type": "pos_type",
    }
    rows = forms.parse_form_lines(sheets, PRODUCT).select(
        "file_name",
        "row_no",
        "cells",
        *(
            F.upper(null_to_empty(field)).alias(name)
            for name, field in text_fields.items()
        ),
        parse_cell_number(F.coalesce("price", F.lit("0"))).alias("price"),
        F.isnotnull("price").alias("has_price"),
        (F.isnotnull("sku") & F.isnotnull("name")).alias("usable"),
    )
    return resolve_category(rows, masters)


def resolve_category(rows: DataFrame, masters: DataFrame) -> DataFrame:
    """Add ``group_id``: the lowest ID of a product group whose name ends with ``group_text``.

    There are few groups, so their names are exploded into all suffixes to allow an equi-join.
    """
    groups = get_master_records(masters, "product_group").dropna()
    group_name = F.upper(F.rtrim("product_group_name"))
    suffixes = (
        groups.withColumn(
            "n_letters", F.explode(F.sequence(F.lit(0), F.length(group_name)))
        )
        .groupBy(F.right(group_name, F.col("n_letters")).alias("group_text"))
        .agg(F.min("product_group_id").alias("group_id"))
    )
    return lookup_join(rows, suffixes, "group_text")


def build_product_candidates(
    sheets: DataFrame, products: DataFrame, masters: DataFrame
) -> DataFrame:
    """Return the normalised lines, with ``existing_id`` set if a product already has the SKU."""
    rows = forms.with_product_ids(normalize_product_rows(sheets, masters), products)
    return rows.withColumnRenamed("product_id", "existing_id")


def validate_product_forms(
    sheets: DataFrame,
    candidates: DataFrame,
    masters: DataFrame,
    admins: Iterable[str] = PRODUCT_ADMINS,
) -> DataFrame:
    """Return one row per file with its ``verdict``, ensuring that no SKU is created twice.

    Each file is first validated independently. If several valid files contain the same SKU, all
    but the first by file name are rejected.
    """
    is_usable = F.col("usable")
    line_checks = candidates.groupBy("file_name").agg(
        F.count_if(is_usable).alias("n_usable"),
        F.count_if(~is_usable).alias("n_skipped"),
        F.count_distinct(F.when(is_usable, F.col("sku"))).alias("n_skus"),
        *(
            F.bool_or(is_usable & condition).alias(error)
            for error, condition in _line_error_conditions().items()
        ),
    )
    headers = forms.parse_form_headers(sheets, PRODUCT).join(
        line_checks, "file_name", "left"
    )
    status = first_matching_label(
        {
            "not_allowed": ~F.col("allowed"),
            "no_lines": null_to_zero("n_usable") == 0,
            "existing_sku": F.col("existing_sku"),
            "duplicate_sku": F.col("n_skus") < F.col("n_usable"),
            "unknown_group": F.col("unknown_group"),
            "bad_price": F.col("bad_price"),
        },
        ACCEPTED,
    )
    per_file_results = forms.with_permission(headers, PRODUCT, masters, admins).select(
        "file_name",
        "submitter",
        null_to_zero("n_usable").alias("n_usable"),
        null_to_zero("n_skipped").alias("n_skipped"),
        status.alias("verdict"),
    )
    conflicting_files = (
        _flag_cross_file_duplicates(candidates, forms.filter_accepted(per_file_results))
        .filter("is_claimed")
        .select("file_name", F.lit("claimed_sku").alias("late_verdict"))
        .distinct()
    )
    results = per_file_results.join(conflicting_files, "file_name", "left")
    return results.withColumn("verdict", F.coalesce("late_verdict", "verdict")).drop(
        "late_verdict"
    )


def build_product_error_candidates(
    candidates: DataFrame, validated_forms: DataFrame
) -> list[DataFrame]:
    """Return the sheet rows that could cause each rejection, for building the rejection report."""
    lines = forms.mark_duplicates(candidates.filter("usable"), "sku")
    valid_files = validated_forms.filter(F.col("verdict").isin(ACCEPTED, "claimed_sku"))
    return [
        forms.flag_invalid_rows(
            lines, {**_line_error_conditions(), "duplicate_sku": F.col("is_duplicate")}
        ),
        forms.flag_invalid_rows(
            _flag_cross_file_duplicates(candidates, valid_files),
            {"claimed_sku": F.col("is_claimed")},
        ),
    ]


def find_skipped_product_lines(candidates: DataFrame) -> DataFrame:
    """Return the lines skipped without rejecting their file, with the reason as ``verdict``."""
    has_sku = F.col("sku") != ""
    skip_conditions = {"blank_sku": ~has_sku, "blank_name": has_sku & ~F.col("usable")}
    return forms.flag_invalid_rows(candidates, skip_conditions)


def select_lines_to_create(
    candidates: DataFrame, validated_forms: DataFrame
) -> DataFrame:
    """Select the usable lines of accepted files, with the submitter as ``created_by``."""
    accepted_files = forms.filter_accepted(validated_forms).select(
        "file_name", F.col("submitter").alias("created_by")
    )
    lines = candidates.filter("usable").drop("cells", "usable", "existing_id")
    return lookup_join(lines, accepted_files, "file_name", "inner")


def assign_product_ids(
    lines: DataFrame, products: DataFrame, masters: DataFrame
) -> DataFrame:
    """Assign a product ID, family ID and barcode to each new product, in sheet order."""
    default_type_id = (
        get_master_records(masters, "product_type")
        .agg(F.min("product_type_id"))
        .scalar()
    )
    product_id = get_max_id(products, "product_id") + F.col("turn")
    return add_global_row_number(lines, ["file_name", "row_no"], "turn").withColumns(
        {
            "product_id": product_id,
            "family_id": get_max_id(masters, "record_id") + F.col("turn"),
            "type_id": default_type_id,
            "barcode": F.format_string(BARCODE_FORMAT, product_id),
            "active": F.lit(True),
        }
    )


def build_product_master_rows(
    new_products: DataFrame, run_time: datetime
) -> dict[str, DataFrame]:
    """Build the rows to insert for the output of ``assign_product_ids``, keyed by table name.

    Each product gets one unit and a product family with the same name as the product.
    """
    families = new_products.select(
        F.col("family_id").alias("record_id"),
        F.lit("product_family").alias("kind"),
        F.col("product_name").alias("record_name"),
    )
    units = new_products.select(
        "product_id",
        "barcode",
        *literal_columns(
            unit_id=STANDARD_UNIT_ID, qty=1, buy_price=0, sell_price=0, net_sell_price=0
        ),
    )
    imported_products = new_products.select(
        "product_id",
        "file_name",
        "row_no",
        "sku",
        "product_name",
        "pos_type",
        "price",
        "has_price",
        timestamp_ntz_literal(run_time).alias("created_at"),
    )
    return {
        "products": conform_to_table(
            new_products.withColumn("family_ref", F.col("family_id")), "products"
        ),
        "master_records": conform_to_table(families, "master_records"),
        "product_units": units,
        "imported_products": imported_products,
    }


def _flag_cross_file_duplicates(
    candidates: DataFrame, valid_files: DataFrame
) -> DataFrame:
    """Return the usable lines of valid files, flagging SKUs that appear in an earlier valid file."""
    lines = lookup_join(
        candidates.filter("usable"), valid_files, "file_name", "left_semi"
    )
    first_file_by_sku = lines.groupBy("sku").agg(F.min("file_name").alias("first_file"))
    is_duplicate = F.col("first_file") < F.col("file_name")
    return lookup_join(lines, first_file_by_sku, "sku").withColumn(
        "is_claimed", is_duplicate
    )


def _line_error_conditions() -> dict[str, Column]:
    return {
        "existing_sku": F.isnotnull("existing_id"),
        "unknown_group": F.isnull("group_id"),
        "bad_price": F.isnull("price"),
    }
