"""Spreadsheet imports: layouts, SKU validation, submitter permissions and rejections.

Files are identified by a column rather than processed one at a time. Their lines stay distributed
across the cluster, and file-level results are computed by aggregation.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import HEAD_OFFICE_BRANCH_ID, PRODUCT_ADMINS
from tillbook.functions.text import (
    is_not_blank,
    normalize_join_key,
    matches_any,
    trim_to_null,
    null_to_empty,
)
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.masters import build_sku_lookup, get_master_records

ACCEPTED = "accepted"

# Sentinel row number for file-level errors, and the verdicts that are not tied to a specific row.
WHOLE_FILE_ROW = 0
_WHOLE_FILE_VERDICTS = ("not_allowed", "no_lines")


@dataclass(frozen=True)
class FormLayout:
    """Cell layout of a form type: header values are in column B, and lines start at column A."""

    kind: str
    first_line_row: int
    line_fields: tuple[str, ...]
    header_fields: tuple[str, ...] = ()


_PRODUCT_FIELDS = ("sku", "name", "price", "group", "pos_type")

PURCHASE = FormLayout(
    "purchase",
    7,
    ("sku", "name", "qty", "price"),
    ("date", "supplier", "branch", "vat", "currency"),
)
TRANSFER = FormLayout(
    "transfer",
    7,
    ("sku", "name", "qty"),
    (
        "date",
        "origin_branch",
        "destination_branch",
        "origin_warehouse",
        "destination_warehouse",
    ),
)
PROMOTION = FormLayout(
    "promotion",
    9,
    ("sku", "name", "qty", "price"),
    (
        "name",
        "description",
        "dates",
        "outlets",
        "trigger_sku",
        "weekdays",
        "time_ranges",
    ),
)
PRODUCT = FormLayout("product", 2, _PRODUCT_FIELDS)
POS_CREATE = FormLayout("pos_create", 2, _PRODUCT_FIELDS)
POS_UPDATE = FormLayout("pos_update", 2, _PRODUCT_FIELDS)
SUPPLIER = FormLayout("supplier", 2, ("name",))


def filter_by_layout(sheets: DataFrame, layout: FormLayout) -> DataFrame:
    """Return the rows of files with the given layout."""
    return sheets.filter(F.col("kind") == layout.kind)


def is_line_row(*layouts: FormLayout) -> Column:
    """Check whether a sheet row is a non-blank line below the header in any of the layouts."""
    first_rows = (
        F.when(F.col("kind") == layout.kind, layout.first_line_row)
        for layout in layouts
    )
    return (F.col("row_no") >= F.coalesce(*first_rows)) & is_not_blank(
        F.concat_ws("", "cells")
    )


def cell_text(index: int) -> Column:
    """Return the trimmed text of the cell at a 0-based index, or null if blank or missing."""
    return trim_to_null(F.get("cells", index))


def parse_form_headers(sheets: DataFrame, layout: FormLayout) -> DataFrame:
    """Return one row per file with its ``submitter`` and the layout's header fields as text."""
    header_values = (
        F.max(F.when(F.col("row_no") == row_no, cell_text(1))).alias(field)
        for row_no, field in enumerate(layout.header_fields, start=1)
    )
    grouped_by_file = filter_by_layout(sheets, layout).groupBy("file_name")
    return grouped_by_file.agg(
        F.min_by("submitted_by", "row_no").alias("submitter"), *header_values
    )


def parse_form_lines(sheets: DataFrame, layout: FormLayout) -> DataFrame:
    """Return one row per line with its ``cells`` and the layout's line fields as text."""
    fields = (
        cell_text(index).alias(field) for index, field in enumerate(layout.line_fields)
    )
    lines = filter_by_layout(sheets, layout).filter(is_line_row(layout))
    return lines.select("file_name", "row_no", "cells", *fields)


def with_product_ids(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add the ``product_id`` for each line's ``sku``, or null if not in the product master."""
    keyed = lines.withColumn("sku_key", normalize_join_key("sku"))
    return lookup_join(keyed, build_sku_lookup(products), "sku_key").drop("sku_key")


def mark_duplicates(lines: DataFrame, *columns: str) -> DataFrame:
    """Add ``is_duplicate``: whether another line of the file has the same non-null ``columns``."""
    key_cols = ("file_name", *columns)
    duplicate_keys = lines.groupBy(*key_cols).count().filter(F.col("count") > 1)
    joined = lookup_join(lines, duplicate_keys, key_cols)
    return joined.withColumn("is_duplicate", F.isnotnull("count")).drop("count")


def validate_skus(sheets: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per SKU finding: ``missing``, ``duplicate`` or (new products) ``exists``."""
    kind = F.col("kind")
    lines = (
        sheets.filter(kind.isin(PURCHASE.kind, TRANSFER.kind, PRODUCT.kind))
        .filter(is_line_row(PURCHASE, TRANSFER, PRODUCT))
        .select("file_name", "row_no", "kind", F.upper(cell_text(0)).alias("sku"))
    )
    is_known = F.isnotnull("product_id")
    findings = F.array(
        F.when((kind != PRODUCT.kind) & ~is_known, "missing"),
        F.when((kind != TRANSFER.kind) & F.col("is_duplicate"), "duplicate"),
        F.when((kind == PRODUCT.kind) & is_known, "exists"),
    )
    enriched = with_product_ids(mark_duplicates(lines, "kind", "sku"), products)
    return enriched.select(
        "file_name",
        "row_no",
        F.explode(findings).alias("finding"),
        "kind",
        null_to_empty("sku").alias("sku"),
        "product_id",
    ).filter(F.isnotnull("finding"))


def with_permission(
    headers: DataFrame,
    layout: FormLayout,
    masters: DataFrame,
    admins: Iterable[str] = PRODUCT_ADMINS,
) -> DataFrame:
    """Add the submitter's ``user_branch_id``, and whether the import is ``allowed``.

    Head office users may import anything. Other users may transfer stock out of their own branch,
    and may add products only if they are in ``admins``.
    """
    users = (
        get_master_records(masters, "user", branch_id="parent_id")
        .withColumn("user_key", normalize_join_key("user_name"))
        .groupBy("user_key")
        .agg(
            F.min("user_id").alias("user_id"),
            F.min_by("branch_id", "user_id").alias("branch_id"),
        )
    )
    enriched = lookup_join(
        headers.withColumn("user_key", normalize_join_key("submitter")),
        users,
        "user_key",
    )
    if layout == TRANSFER:
        enriched = lookup_join(
            enriched, get_master_records(masters, "branch"), "branch_id"
        )
        has_permission = normalize_join_key("branch_name") == normalize_join_key(
            "origin_branch"
        )
    else:
        has_permission = F.isnotnull("user_id") & matches_any("submitter", admins)
    is_allowed = (F.col("branch_id") == HEAD_OFFICE_BRANCH_ID) | has_permission
    return enriched.select(
        *headers.columns,
        F.col("branch_id").alias("user_branch_id"),
        is_allowed.eqNullSafe(True).alias("allowed"),
    )


def check_import_permissions(sheets: DataFrame, masters: DataFrame) -> DataFrame:
    """Check whether the submitter of each transfer and product file is allowed to import it."""
    permissions_by_kind = (
        with_permission(parse_form_headers(sheets, layout), layout, masters).select(
            "file_name",
            F.lit(layout.kind).alias("kind"),
            "submitter",
            "user_branch_id",
            "allowed",
        )
        for layout in (TRANSFER, PRODUCT)
    )
    return union_by_name(*permissions_by_kind)


def filter_accepted(forms: DataFrame) -> DataFrame:
    """Return the forms whose ``verdict`` is ``ACCEPTED``."""
    return forms.filter(F.col("verdict") == ACCEPTED)


def flag_invalid_rows(
    df: DataFrame, error_conditions: Mapping[str, Column]
) -> DataFrame:
    """Return each sheet row once per verdict in ``error_conditions`` whose condition it meets."""
    verdicts = F.array(
        *(F.when(condition, verdict) for verdict, condition in error_conditions.items())
    )
    flagged = df.select(
        "file_name", F.explode(verdicts).alias("verdict"), "row_no", "cells"
    )
    return flagged.filter(F.isnotnull("verdict"))


def get_header_rows(sheets: DataFrame, layout: FormLayout) -> DataFrame:
    """Return the header rows of files with the given layout."""
    return filter_by_layout(sheets, layout).filter(
        F.col("row_no").between(1, len(layout.header_fields))
    )


def get_invalid_header_rows(
    sheets: DataFrame,
    files: DataFrame,
    layout: FormLayout,
    fields_by_verdict: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Return the header rows that each file's verdict refers to, including missing rows."""
    row_nos = (
        F.when(F.col("verdict") == verdict, layout.header_fields.index(field) + 1)
        for verdict in fields_by_verdict
        for field in fields_by_verdict[verdict]
    )
    row_no = F.explode(F.array_compact(F.array(*row_nos))).alias("row_no")
    header_cells = get_header_rows(sheets, layout).select(
        "file_name", "row_no", "cells"
    )
    return files.select("file_name", "verdict", row_no).join(
        header_cells, ["file_name", "row_no"], "left"
    )


def rejections(files: DataFrame, invalid_row_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return the invalid rows that match each rejected file's verdict.

    File-level verdicts are reported with the row number ``WHOLE_FILE_ROW``.
    """
    rejected_files = files.filter(F.col("verdict") != ACCEPTED).select(
        "file_name", "verdict"
    )
    file_errors = rejected_files.filter(F.col("verdict").isin(*_WHOLE_FILE_VERDICTS))
    row_errors = lookup_join(
        union_by_name(*invalid_row_dfs),
        rejected_files,
        rejected_files.columns,
        "left_semi",
    )
    return union_by_name(
        file_errors.withColumn("row_no", F.lit(WHOLE_FILE_ROW)), row_errors
    )
