"""Resolve new supplier requests and build their master data rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.rules import literal_columns
from tillbook.functions.times import timestamp_ntz_literal
from tillbook.operators import forms
from tillbook.operators.frames import lookup_join
from tillbook.operators.masters import build_name_lookup
from tillbook.operators.ordering import get_max_id, add_global_row_number
from tillbook.sources.tables import conform_to_table

# Used as a supplier's tax number until accounting enters the real one.
PLACEHOLDER_TAX_NUMBER = "111.111.111.1-111.111"


def resolve_requested_suppliers(sheets: DataFrame, masters: DataFrame) -> DataFrame:
    """Deduplicate the requested names and resolve each to an existing or new ``supplier_id``.

    New suppliers are flagged as ``inserted`` and are assigned ids in order of first request.
    """
    lines = forms.parse_form_lines(sheets, forms.SUPPLIER).filter(F.isnotnull("name"))
    requests = lines.groupBy(F.upper("name").alias("supplier_key")).agg(
        F.count("*").alias("n_requests"),
        F.min(F.struct("file_name", "row_no")).alias("first_request"),
    )
    joined = requests.join(
        build_name_lookup(masters, "supplier"), "supplier_key", "left"
    )
    new_names_first = ["is_known", "first_request"]
    numbered = add_global_row_number(
        joined.withColumn("is_known", F.isnotnull("supplier_id")),
        new_names_first,
        "turn",
    )
    new_id = get_max_id(masters, "record_id") + F.col("turn")
    return numbered.select(
        F.col("supplier_key").alias("supplier_name"),
        F.coalesce("supplier_id", new_id).alias("supplier_id"),
        (~F.col("is_known")).alias("inserted"),
        "n_requests",
        "first_request.file_name",
    )


def build_supplier_master_rows(
    requested_suppliers: DataFrame, sheets: DataFrame, run_time: datetime
) -> dict[str, DataFrame]:
    """Build rows for the new suppliers, keyed by table name. Each is active, with placeholder details."""
    new_suppliers = requested_suppliers.filter("inserted")
    records = new_suppliers.select(
        F.col("supplier_id").alias("record_id"),
        F.lit("supplier").alias("kind"),
        F.col("supplier_name").alias("record_name"),
    )
    details = lookup_join(
        new_suppliers, forms.parse_form_headers(sheets, forms.SUPPLIER), "file_name"
    ).select(
        "supplier_id",
        "supplier_name",
        *literal_columns(active=True, tax_number=PLACEHOLDER_TAX_NUMBER),
        *literal_columns(contact_person="", address="", phone="", fax="", email=""),
        F.col("submitter").alias("created_by"),
        timestamp_ntz_literal(run_time).alias("created_at"),
    )
    return {
        "master_records": conform_to_table(records, "master_records"),
        "supplier_details": details,
    }
