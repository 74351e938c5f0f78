"""Shared accounting document logic: codes, the header register, status transitions and lineage."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import TOTAL_TYPE
from tillbook.functions.rules import literal_columns
from tillbook.functions.text import matches_any
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import conform_to_table

# The accounting system's status codes.
OPEN = 1
CANCELLED = 2
APPROVED = 3
CLOSED = 4
DELIVERED = 5

# The accounting system's ids for the standard unit of measure, payment method and sender.
STANDARD_UNIT_ID = 1
STANDARD_PAYMENT_ID = 2
STANDARD_SENDER_ID = 2

# The accounting system's goods delivery types.
SALES_DELIVERY = "Sales Delivery"
TRANSFER_REQUEST = "Transfer Request"


class DocumentTables(NamedTuple):
    """The header and detail tables of one document type, joined on ``trans_num``."""

    heads: DataFrame
    details: DataFrame


def build_register_entries(heads: DataFrame, doc_kind: str) -> DataFrame:
    """Convert new headers to ``document_heads`` rows, from which later runs continue numbering."""
    return conform_to_table(
        heads.withColumn("doc_kind", F.lit(doc_kind)), "document_heads"
    )


def filter_goods_deliveries(heads: DataFrame, trans_type: str) -> DataFrame:
    """Filter the register to goods deliveries of the given type."""
    return heads.filter(
        (F.col("doc_kind") == "goods_delivery")
        & matches_any("trans_type", [trans_type])
    )


def goods_delivery_heads(deliveries: DataFrame, trans_type: str) -> DataFrame:
    """Build header rows in the schema shared by sales and transfer deliveries."""
    return deliveries.select(
        "trans_num",
        "ref_num",
        "doc_date",
        "branch_id",
        "location_id",
        "subject_id",
        *literal_columns(
            trans_type=trans_type,
            sender_id=STANDARD_SENDER_ID,
            shipping_fee=0,
            status=APPROVED,
        ),
        "created_by",
        "created_at",
    )


def goods_delivery_details(lines: DataFrame, received_qty: Column) -> DataFrame:
    """Build detail rows in the schema shared by sales and transfer deliveries."""
    return lines.select(
        "detail_id",
        "trans_num",
        "line_no",
        "ref_detail_id",
        "product_id",
        F.col("qty").cast(TOTAL_TYPE),
        received_qty.cast(TOTAL_TYPE).alias("received_qty"),
        "unit_cost",
        "cost_is_fallback",
        *literal_columns(
            unit_id=STANDARD_UNIT_ID, returned_qty=0, lost_qty=0, status=OPEN
        ),
    )


def advance_status(
    documents: DataFrame,
    from_status: int,
    to_status: int,
    condition: Column | None = None,
) -> DataFrame:
    """Change ``from_status`` to ``to_status``, only on rows that match ``condition`` if given."""
    should_update = F.col("status") == from_status
    if condition is not None:
        should_update &= condition
    return documents.withColumn(
        "status", F.when(should_update, to_status).otherwise(F.col("status"))
    )


def mark_delivered(heads: DataFrame) -> DataFrame:
    """Return delivery orders with ``old_status``, marking approved ones delivered once shipped."""
    delivered = (
        filter_goods_deliveries(heads, SALES_DELIVERY)
        .select(F.col("ref_num").alias("trans_num"), F.lit(True).alias("has_delivery"))
        .distinct()
    )
    orders = heads.filter(F.col("doc_kind") == "delivery_order")
    orders = orders.withColumn("old_status", F.col("status")).join(
        delivered, "trans_num", "left"
    )
    return advance_status(orders, APPROVED, DELIVERED, F.col("has_delivery")).drop(
        "has_delivery"
    )


def trace_lineage(heads: DataFrame) -> DataFrame:
    """Follow each document's ``ref_num`` chain back to its root document.

    ``ending`` is ``complete``, ``dangling`` if the root references a number that does not exist,
    or ``cycle``. Uses pointer jumping: each iteration joins a path to the path of the document it
    has reached, doubling its length, so a chain of a million takes twenty iterations. The shortest
    unresolved path always resolves in the next iteration unless it runs into a cycle, so the loop
    stops when an iteration resolves none.
    """
    paths = heads.select(
        "trans_num",
        F.col("trans_num").alias("root_num"),
        F.col("doc_kind").alias("root_kind"),
        F.lit(0).cast("bigint").alias("depth"),
        F.col("ref_num").alias("next_num"),
        F.when(F.isnull("ref_num"), "complete").alias("ending"),
    )
    is_resolved = F.isnotnull("ending")
    resolved = paths.filter(is_resolved)
    unresolved = paths.filter(~is_resolved)
    while True:
        paths = materialize(
            _extend_paths(unresolved, union_by_name(resolved, unresolved))
        )
        resolved = union_by_name(resolved, paths.filter(is_resolved))
        unresolved = paths.filter(~is_resolved)
        n_resolved, n_paths = paths.agg(F.count("ending"), F.count("*")).first()
        if n_resolved in (0, n_paths):
            break
    lineage = union_by_name(
        resolved, unresolved.select("trans_num", F.lit("cycle").alias("ending"))
    )
    return lineage.select(
        "trans_num", "root_num", "root_kind", F.col("depth").cast("int"), "ending"
    )


def _extend_paths(unresolved: DataFrame, paths: DataFrame) -> DataFrame:
    next_paths = paths.select(
        F.col("trans_num").alias("next_num"), F.struct("*").alias("onward")
    )
    return lookup_join(unresolved, next_paths, "next_num").select(
        "trans_num",
        F.coalesce("onward.root_num", "root_num").alias("root_num"),
        F.coalesce("onward.root_kind", "root_kind").alias("root_kind"),
        F.coalesce(F.col("depth") + 1 + F.col("onward.depth"), "depth").alias("depth"),
        "onward.next_num",
        F.nvl2("onward", "onward.ending", F.lit("dangling")).alias("ending"),
    )
