"""Warehouse transfers: form validation, document creation, dispatch and pending transfers."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import NO_ID
from tillbook.functions.money import parse_cell_number, null_to_zero
from tillbook.functions.rules import literal_columns, first_matching_label
from tillbook.functions.text import normalize_join_key, starts_with_term
from tillbook.functions.times import parse_cell_date, timestamp_ntz_literal
from tillbook.operators import documents, forms, numbering
from tillbook.operators.documents import (
    APPROVED,
    CANCELLED,
    OPEN,
    TRANSFER_REQUEST,
    DocumentTables,
)
from tillbook.operators.fifo import fifo_transfer_cost
from tillbook.operators.forms import ACCEPTED, TRANSFER
from tillbook.operators.frames import lookup_join
from tillbook.operators.masters import get_master_records, warehouses
from tillbook.operators.ordering import chunk_number, add_global_row_number

LINES_PER_TRANSFER = 300

ROUTE_COLUMNS = (
    "origin_branch_id",
    "origin_location_id",
    "destination_branch_id",
    "destination_location_id",
)


def transfer_lines(sheets: DataFrame, products: DataFrame) -> DataFrame:
    """Parse transfer lines. ``product_id`` is null for an unknown SKU, and ``qty`` if unparseable."""
    lines = forms.with_product_ids(
        forms.parse_form_lines(sheets, TRANSFER), products
    ).drop("sku", "name")
    return lines.withColumn("qty", parse_cell_number(F.col("qty")))


def resolve_transfer_route(headers: DataFrame, masters: DataFrame) -> DataFrame:
    """Add ``ROUTE_COLUMNS`` by looking up the origin and destination names; unmatched names get nulls.

    For transfers between branches the destination location is ``NO_ID``, because the receiving
    branch decides where to store the goods.
    """
    warehouse_lookup = (
        warehouses(masters)
        .withColumns(
            {
                name: normalize_join_key(name)
                for name in ("branch_name", "location_name")
            }
        )
        .groupBy("branch_name", "location_name")
        .agg(F.min_by("branch_id", "location_id"), F.min("location_id"))
    )
    join_keys = ("branch_key", "warehouse_key")
    for side in ("origin", "destination"):
        key_exprs = dict(
            zip(
                join_keys,
                (
                    normalize_join_key(f"{side}_branch"),
                    normalize_join_key(f"{side}_warehouse"),
                ),
            )
        )
        id_lookup = warehouse_lookup.toDF(
            *join_keys, f"{side}_branch_id", f"{side}_location_id"
        )
        headers = lookup_join(
            headers.withColumns(key_exprs), id_lookup, join_keys
        ).drop(*join_keys)
    is_inter_branch = F.col("origin_branch_id") != F.col("destination_branch_id")
    return headers.withColumn(
        "destination_location_id",
        F.when(is_inter_branch, NO_ID).otherwise(F.col("destination_location_id")),
    )


def validate_transfer_forms(
    sheets: DataFrame, lines: DataFrame, masters: DataFrame
) -> DataFrame:
    """Return one row per form with its date, route and ``verdict``. Duplicate SKUs are allowed."""
    line_checks = lines.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(
            F.bool_or(condition).alias(verdict)
            for verdict, condition in _line_error_conditions().items()
        ),
    )
    headers = forms.parse_form_headers(sheets, TRANSFER).join(
        line_checks, "file_name", "left"
    )
    headers_with_route = resolve_transfer_route(
        forms.with_permission(headers, TRANSFER, masters), masters
    )
    doc_date = parse_cell_date("date")
    verdict = first_matching_label(
        {
            "not_allowed": ~F.col("allowed"),
            "unknown_source": F.isnull("origin_branch_id"),
            "unknown_destination": F.isnull("destination_branch_id"),
            "missing_sku": F.col("missing_sku"),
            "bad_number": F.col("bad_number"),
            "bad_date": doc_date.isNull(),
            "no_lines": F.isnull("n_lines"),
        },
        ACCEPTED,
    )
    return headers_with_route.select(
        "file_name",
        "submitter",
        doc_date.alias("doc_date"),
        *ROUTE_COLUMNS,
        null_to_zero("n_lines").alias("n_lines"),
        verdict.alias("verdict"),
    )


def build_transfer_error_candidates(
    sheets: DataFrame, validated_forms: DataFrame, lines: DataFrame
) -> list[DataFrame]:
    """Return the candidate error rows for each verdict; see ``forms.rejections``."""
    fields_by_verdict = {
        "unknown_source": ["origin_branch", "origin_warehouse"],
        "unknown_destination": ["destination_branch", "destination_warehouse"],
        "bad_date": ["date"],
    }
    return [
        forms.flag_invalid_rows(lines, _line_error_conditions()),
        forms.get_invalid_header_rows(
            sheets, validated_forms, TRANSFER, fields_by_verdict
        ),
    ]


def number_accepted_lines(validated_forms: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the accepted forms' lines with their origin as ``location_id`` and row number as ``turn``.

    All lines are numbered in one distributed sort. A line's position in its file is then its offset
    from the file's first line, so even the largest file is never sorted in a single task.
    """
    origins = forms.filter_accepted(validated_forms).selectExpr(
        "file_name", "origin_location_id as location_id"
    )
    accepted_lines = lookup_join(lines.drop("cells"), origins, "file_name", "inner")
    return add_global_row_number(accepted_lines, ["file_name", "row_no"], "turn")


def build_transfer_documents(
    validated_forms: DataFrame,
    numbered_lines: DataFrame,
    register: DataFrame,
    last_line_id: Column,
    run_time: datetime,
) -> DocumentTables:
    """Split the accepted forms into transfers of at most ``LINES_PER_TRANSFER`` lines.

    Transfers are numbered in the month of the run. Heads and details each keep ``turn``, their
    1-based row number within this import.
    """
    accepted_forms = forms.filter_accepted(validated_forms).drop("n_lines", "verdict")
    chunks = _assign_transfer_numbers(
        numbered_lines, accepted_forms, register, run_time
    )
    heads = chunks.select(
        "trans_num",
        "turn",
        "file_name",
        "doc_date",
        F.col("doc_date").alias("due_date"),
        *ROUTE_COLUMNS,
        *literal_columns(status=APPROVED),
        F.col("submitter").alias("created_by"),
        timestamp_ntz_literal(run_time).alias("created_at"),
    )
    return DocumentTables(
        heads, _build_transfer_details(numbered_lines, chunks, last_line_id)
    )


def build_transfer_goods_deliveries(
    transfers: DocumentTables,
    numbered_lines: DataFrame,
    layers: DataFrame,
    register: DataFrame,
    last_detail_id: Column,
) -> DocumentTables:
    """Build one goods delivery per transfer, costed at its origin, with a received quantity of 0."""
    numbered_heads = numbering.assign_document_numbers(
        transfers.heads.withColumnRenamed("trans_num", "ref_num"),
        register,
        numbering.TRANSFER_DELIVERIES,
        F.to_date("created_at"),
        F.col("turn"),
        "trans_num",
    )
    origin_renames = {
        "origin_branch_id": "branch_id",
        "origin_location_id": "location_id",
    }
    heads = documents.goods_delivery_heads(
        numbered_heads.withColumnsRenamed(origin_renames).select(
            "*", *literal_columns(subject_id=NO_ID)
        ),
        TRANSFER_REQUEST,
    )
    lines = transfers.details.select(
        (last_detail_id + F.col("turn")).alias("detail_id"),
        F.col("trans_num").alias("ref_num"),
        F.col("line_id").alias("ref_detail_id"),
        "line_no",
        "turn",
    )
    costs = fifo_transfer_cost(
        numbered_lines.select("turn", "product_id", "location_id", "qty"), layers
    )
    costed_lines = lines.join(heads.select("ref_num", "trans_num"), "ref_num").join(
        costs, "turn"
    )
    return DocumentTables(
        heads, documents.goods_delivery_details(costed_lines, received_qty=F.lit(0))
    )


def find_pending_transfers(
    heads: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    masters: DataFrame,
    chain_name: str,
) -> DataFrame:
    """Return the lines of non-cancelled transfers that their origin store has not yet dispatched.

    A store is a branch whose name starts with ``chain_name``.
    """
    branches = get_master_records(masters, "branch")
    stores = branches.filter(starts_with_term("branch_name", chain_name))
    deliveries = documents.filter_goods_deliveries(heads, TRANSFER_REQUEST)
    dispatched = lookup_join(deliveries, stores, "branch_id", "left_semi")
    dispatched = dispatched.select(F.col("ref_num").alias("trans_num")).distinct()

    active_transfers = heads.filter(
        (F.col("doc_kind") == "transfer") & (F.col("status") != CANCELLED)
    )
    origins = stores.toDF("branch_id", "origin_name")
    destinations = branches.toDF("destination_branch_id", "destination_name")
    store_transfers = lookup_join(active_transfers, origins, "branch_id", "inner")
    store_transfers = lookup_join(
        store_transfers, destinations, "destination_branch_id", "inner"
    )
    pending_lines = lookup_join(
        lines,
        store_transfers.join(dispatched, "trans_num", "left_anti"),
        "trans_num",
        "inner",
    )
    return lookup_join(pending_lines, products, "product_id", "inner").select(
        "line_id",
        "trans_num",
        "doc_date",
        "origin_name",
        "destination_branch_id",
        "destination_name",
        "product_id",
        "product_name",
        "qty",
        "notes",
    )


def _assign_transfer_numbers(
    numbered_lines: DataFrame,
    accepted_forms: DataFrame,
    register: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Return one row per transfer with its file's columns, ``part_no`` in that file and document number."""
    file_stats = numbered_lines.groupBy("file_name").agg(
        F.min("turn").alias("first_turn"),
        chunk_number(F.count("*"), LINES_PER_TRANSFER).alias("n_parts"),
    )
    part_no = F.explode(F.sequence(F.lit(1), "n_parts"))
    chunks = file_stats.join(accepted_forms, "file_name").withColumn("part_no", part_no)
    numbered_chunks = add_global_row_number(chunks, ["file_name", "part_no"], "turn")
    return numbering.assign_document_numbers(
        numbered_chunks,
        register,
        numbering.TRANSFERS,
        F.lit(run_time.date()),
        F.col("turn"),
        "trans_num",
    )


def _build_transfer_details(
    numbered_lines: DataFrame, chunks: DataFrame, last_line_id: Column
) -> DataFrame:
    file_starts = chunks.filter(F.col("part_no") == 1).select("file_name", "first_turn")
    line_offset = F.col("turn") - F.col("first_turn")
    chunked_lines = lookup_join(numbered_lines, file_starts, "file_name").withColumn(
        "part_no", chunk_number(line_offset + 1, LINES_PER_TRANSFER)
    )
    transfer_numbers = chunks.select("file_name", "part_no", "trans_num", "submitter")
    return lookup_join(
        chunked_lines, transfer_numbers, ("file_name", "part_no")
    ).select(
        (last_line_id + F.col("turn")).alias("line_id"),
        "trans_num",
        (line_offset % LINES_PER_TRANSFER + 1).cast("int").alias("line_no"),
        "turn",
        "file_name",
        "row_no",
        "product_id",
        "qty",
        F.col("submitter").alias("notes"),
        *literal_columns(unit_id=documents.STANDARD_UNIT_ID, status=OPEN),
    )


def _line_error_conditions() -> dict[str, Column]:
    return {"missing_sku": F.isnull("product_id"), "bad_number": F.isnull("qty")}
