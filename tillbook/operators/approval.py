"""Stock and receivable updates that result from approving goods deliveries and invoices."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import (
    EXACT_PRODUCT_TYPE,
    TOTAL_TYPE,
    multiply_exact,
    null_to_zero,
    round_half_up,
    total,
)
from tillbook.operators.documents import TRANSFER_REQUEST
from tillbook.operators.fifo import consume_layers, allocate_demand_to_layers
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.ordering import add_global_row_number
from tillbook.operators.stock import STOCK_KEY
from tillbook.sources.tables import conform_to_table


def get_delivered_lines(heads: DataFrame, details: DataFrame) -> DataFrame:
    """Return the detail lines of the given goods deliveries, with their location and timestamp."""
    head_attributes = heads.select(
        "trans_num",
        "location_id",
        F.col("doc_date").cast("timestamp_ntz").alias("moved_at"),
    )
    return lookup_join(details, head_attributes, "trans_num", "inner").select(
        "detail_id",
        "ref_detail_id",
        "trans_num",
        *STOCK_KEY,
        "moved_at",
        "qty",
        "unit_cost",
    )


def build_ledger_movements(lines: DataFrame) -> DataFrame:
    """Build one stock ledger row per delivered line: outbound, or inbound for a refund."""
    qty_columns = {
        "in_qty": F.greatest(-F.col("qty"), F.lit(0)),
        "out_qty": F.greatest("qty", F.lit(0)),
    }
    return conform_to_table(lines.withColumns(qty_columns), "stock_ledger")


def deplete_layers(lines: DataFrame, layers: DataFrame) -> DataFrame:
    """Return the layers that outbound lines consume (FIFO), with ``qty`` left and ``qty_taken``.

    Layers never go below zero. Any excess delivered shows as a discrepancy between ledger and layers.
    """
    outbound_lines = lines.filter(F.col("qty") > 0)
    usage = outbound_lines.groupBy(*STOCK_KEY).agg(total("qty").alias("stock_used"))
    return consume_layers(layers, usage).filter(F.col("qty_taken") > 0)


def compute_cost_variances(lines: DataFrame, depleted_layers: DataFrame) -> DataFrame:
    """Compute the consumed layer value minus the booked value, per product and warehouse.

    A delivery is costed from the layers as of posting time, or at the fallback cost, and the ledger
    uses the document's cost. The ``variance`` is what accounting must add to the cost of goods so
    that the ledger and the layers decrease by the same value.
    """

    def select_value(
        df: DataFrame, qty_col: str, value_col: str, *extra_cols: str
    ) -> DataFrame:
        value = multiply_exact(F.col(qty_col), F.col("unit_cost"))
        return df.select(*STOCK_KEY, *extra_cols, value.alias(value_col))

    booked = select_value(
        lines.filter(F.col("qty") > 0), "qty", "booked_value", "moved_at"
    )
    grouped = union_by_name(
        booked, select_value(depleted_layers, "qty_taken", "layer_value")
    ).groupBy(*STOCK_KEY)
    value_cols = ("booked_value", "layer_value")
    sums = (
        null_to_zero(F.sum(name)).cast(EXACT_PRODUCT_TYPE).alias(name)
        for name in value_cols
    )
    totals = grouped.agg(F.max("moved_at").alias("moved_at"), *sums)
    variance = F.col("layer_value") - F.col("booked_value")
    return totals.withColumn("variance", variance).filter(variance != 0)


def build_return_layers(lines: DataFrame, last_layer_id: Column) -> DataFrame:
    """Build a new cost layer for each refunded line, at the line's booked cost."""
    refunds = add_global_row_number(
        lines.filter(F.col("qty") < 0), ["detail_id"], "turn"
    )
    layer_columns = {
        "layer_id": last_layer_id + F.col("turn"),
        "stock_date": F.col("moved_at"),
        "qty": -F.col("qty"),
    }
    return conform_to_table(refunds.withColumns(layer_columns), "cost_layers")


def compute_stock_in_transit(
    lines: DataFrame, layers: DataFrame, heads: DataFrame, transfers: DataFrame
) -> DataFrame:
    """Return each transfer line's allocation from each cost layer, with its destination.

    All lines, including sales, are allocated in id order. Any quantity that the layers cannot cover
    becomes a final allocation at the line's own cost.
    """
    destination_cols = ("destination_branch_id", "destination_location_id")
    destinations = transfers.select(
        F.col("trans_num").alias("ref_num"), *destination_cols
    )
    routes = heads.filter(F.col("trans_type") == TRANSFER_REQUEST).join(
        destinations, "ref_num"
    )
    transfer_lines = lookup_join(
        lines, routes.select("trans_num", *destination_cols), "trans_num", "inner"
    )
    transfer_lines = transfer_lines.drop("qty").withColumnRenamed(
        "unit_cost", "booked_cost"
    )
    is_covered = F.isnotnull("layer_id")
    cost = F.when(is_covered, null_to_zero("unit_cost")).otherwise(F.col("booked_cost"))
    return lookup_join(
        allocate_demand_to_layers(lines, layers, "detail_id"),
        transfer_lines,
        "detail_id",
        "inner",
    ).select(
        F.col("ref_detail_id").alias("ref_line_id"),
        "piece_no",
        F.col("trans_num").alias("delivery_number"),
        *STOCK_KEY,
        *destination_cols,
        "stock_date",
        "qty",
        cost.cast(TOTAL_TYPE).alias("unit_cost"),
        is_covered.alias("covered"),
        "layer_id",
    )


def build_receivables(invoices: DataFrame) -> DataFrame:
    """Build one receivable per invoice, with the amount rounded to two decimal places."""
    return invoices.select(
        "trans_num",
        "branch_id",
        "customer_id",
        "doc_date",
        "due_date",
        "currency",
        round_half_up("invoice_total", 2).alias("amount"),
    )
