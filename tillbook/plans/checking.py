"""Validate import forms, either as part of an import or as a standalone dry run."""

from collections.abc import Iterable, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import PRODUCT_ADMINS
from tillbook.functions.text import null_to_empty
from tillbook.operators import (
    forms,
    product_feed,
    products,
    promotions,
    purchases,
    transfers,
)
from tillbook.operators.frames import union_by_name
from tillbook.plans.intake import build_unreadable_rejections
from tillbook.plans.reports import Report
from tillbook.sources import workbooks
from tillbook.sources.exports import export_report
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import TableSource


class ValidationResult(NamedTuple):
    """Files of one form type with their ``verdict``, their lines, and the rows that caused rejections."""

    files: DataFrame
    lines: DataFrame
    rejections: DataFrame


def validate_purchases(sheets: DataFrame, masters: TableSource) -> ValidationResult:
    """Validate purchase forms against the products, branches and suppliers."""
    lines = materialize(
        purchases.parse_purchase_lines(sheets, masters.read("products"))
    )
    files = purchases.validate_purchase_forms(
        sheets, lines, masters.read("master_records")
    )
    files = materialize(files)
    error_candidates = purchases.build_purchase_error_candidates(sheets, files, lines)
    return ValidationResult(files, lines, forms.rejections(files, error_candidates))


def validate_transfers(sheets: DataFrame, masters: TableSource) -> ValidationResult:
    """Validate transfer forms against the products, warehouses and users."""
    lines = materialize(transfers.transfer_lines(sheets, masters.read("products")))
    files = transfers.validate_transfer_forms(
        sheets, lines, masters.read("master_records")
    )
    files = materialize(files)
    error_candidates = transfers.build_transfer_error_candidates(sheets, files, lines)
    return ValidationResult(files, lines, forms.rejections(files, error_candidates))


def validate_products(
    sheets: DataFrame, masters: TableSource, admins: Iterable[str] = PRODUCT_ADMINS
) -> ValidationResult:
    """Validate new-product files against the products, groups and users, and against each other."""
    master_records = masters.read("master_records")
    lines = materialize(
        products.build_product_candidates(
            sheets, masters.read("products"), master_records
        )
    )
    files = materialize(
        products.validate_product_forms(sheets, lines, master_records, admins)
    )
    return ValidationResult(
        files,
        lines,
        forms.rejections(files, products.build_product_error_candidates(lines, files)),
    )


def validate_imports(
    sources: Mapping[str, DataFrame], masters: TableSource, folder: str
) -> Report:
    """Export the files that an import would reject, with the sheet rows that caused each rejection.

    Each entry in ``sources`` holds sheet rows or XLSX files and is validated independently. Row 0
    denotes a file-level error. Nothing is published, so every file can still be imported later.
    """
    rejection_dfs = (
        _build_rejections(source, masters).select(F.lit(name).alias("source"), "*")
        for name, source in sources.items()
    )
    rejections = materialize(union_by_name(*rejection_dfs))
    sort_cols = ["source", "file_name", "kind", "row_no"]
    return Report(
        rejections, export_report(rejections, folder, "import_rejections", sort_cols)
    )


def _build_rejections(sheets: DataFrame, masters: TableSource) -> DataFrame:
    rejection_dfs = []
    if "file_bytes" in sheets.columns:
        decoded = materialize(workbooks.decode_workbooks(sheets))
        rejection_dfs.append(
            build_unreadable_rejections(workbooks.get_unreadable_files(decoded))
        )
        sheets = workbooks.get_readable_sheets(decoded)

    # The date only sets a campaign's priority, which does not affect validation.
    campaigns = promotions.parse_campaigns(sheets, date.today())
    pos_create_lines = product_feed.parse_feed_lines(sheets, forms.POS_CREATE)
    rejected_files = product_feed.find_rejected_files(
        pos_create_lines, forms.POS_CREATE
    )
    rejections_by_layout = {
        forms.PURCHASE: validate_purchases(sheets, masters).rejections,
        forms.TRANSFER: validate_transfers(sheets, masters).rejections,
        forms.PRODUCT: validate_products(sheets, masters).rejections,
        forms.PROMOTION: promotions.build_campaign_rejections(sheets, campaigns),
        forms.POS_CREATE: forms.rejections(
            rejected_files, [product_feed.filter_invalid_lines(pos_create_lines)]
        ),
    }
    for layout, rejections in rejections_by_layout.items():
        sku = F.when(
            F.col("row_no") >= layout.first_line_row,
            F.upper(null_to_empty(forms.cell_text(0))),
        )
        rejection_dfs.append(
            rejections.withColumns({"kind": F.lit(layout.kind), "sku": sku})
        )
    return union_by_name(*rejection_dfs).select(
        "file_name", "kind", "row_no", "verdict", "sku"
    )
