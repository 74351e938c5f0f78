"""Receive transferred goods into stock at their destination.

A transfer line is split into pieces, one per cost layer it consumed. Each received piece becomes
a new layer with the original date and cost, so a transfer preserves both the age and the value of
the stock.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import NO_ID
from tillbook.functions.money import MONEY_TYPE, null_to_zero, total
from tillbook.functions.times import timestamp_ntz_literal
from tillbook.operators.frames import lookup_join
from tillbook.operators.ordering import (
    accumulate,
    apply_with_skew_handling,
    add_global_row_number,
)
from tillbook.operators.stores import SALES_LOCATION_CODE
from tillbook.sources.tables import conform_to_table

LINE_ID_COLUMN = "ref_line_id"
PIECE_KEY = (LINE_ID_COLUMN, "piece_no")


def add_received_qty(sent_pieces: DataFrame, receipts: DataFrame | None) -> DataFrame:
    """Add ``received_qty``, the total quantity across each piece's receipts."""
    if receipts is None:
        return sent_pieces.withColumn("received_qty", F.lit(0).cast(MONEY_TYPE))
    received_totals = receipts.groupBy(*PIECE_KEY).agg(
        F.sum("qty").alias("received_qty")
    )
    pieces = sent_pieces.join(received_totals, list(PIECE_KEY), "left")
    return pieces.withColumn(
        "received_qty", null_to_zero("received_qty").cast(MONEY_TYPE)
    )


def fill_destination_locations(pieces: DataFrame, masters: DataFrame) -> DataFrame:
    """Fill in ``destination_location_id`` where an inter-branch transfer leaves it unset.

    Defaults to the receiving branch's sales location, falling back to its lowest location id. If
    the branch no longer has any locations, the id is null and the goods stay in transit.
    """
    is_non_sales = ~F.col("record_code").eqNullSafe(SALES_LOCATION_CODE)
    locations = masters.filter(F.col("kind") == "location")
    default_locations = locations.groupBy(
        F.col("parent_id").alias("destination_branch_id")
    )
    default_locations = default_locations.agg(
        F.min_by("record_id", F.struct(is_non_sales, "record_id")).alias("shelf")
    )
    location_id = F.coalesce(F.nullif("destination_location_id", F.lit(NO_ID)), "shelf")
    with_defaults = lookup_join(pieces, default_locations, "destination_branch_id")
    return with_defaults.withColumn("destination_location_id", location_id).drop(
        "shelf"
    )


def get_max_counts(counts: DataFrame) -> DataFrame:
    """Return the maximum ``counted_qty`` per line, ignoring nulls.

    Counts are cumulative, so the maximum is also the latest.
    """
    valid_counts = counts.select(
        F.col(LINE_ID_COLUMN).cast("bigint"), F.col("counted_qty").cast(MONEY_TYPE)
    ).dropna()
    return valid_counts.groupBy(LINE_ID_COLUMN).agg(
        F.max("counted_qty").alias("counted_qty")
    )


def arrivals(
    pieces: DataFrame, counts: DataFrame | None, received_at: datetime
) -> DataFrame:
    """Return the newly received ``qty`` of each piece.

    Without ``counts``, the full outstanding quantity is received. Otherwise each line's count is
    allocated to its pieces in order, oldest stock first. A piece with no source cost layer has no
    stock date, so it uses ``received_at``.
    """
    pieces = pieces.filter(F.isnotnull("destination_location_id"))
    arrived_qty = F.col("qty")
    if counts is not None:
        pieces = lookup_join(pieces, counts, LINE_ID_COLUMN, "inner").withColumn(
            "through", F.col("qty")
        )
        add_running_total = partial(
            accumulate,
            keys=[LINE_ID_COLUMN],
            order=["piece_no"],
            folds={"through": F.sum},
        )
        pieces = apply_with_skew_handling(add_running_total, [pieces], [LINE_ID_COLUMN])
        preceding_qty = F.col("through").cast(MONEY_TYPE) - F.col("qty")
        arrived_qty = F.least("qty", F.col("counted_qty") - preceding_qty)
    return pieces.filter(arrived_qty > F.col("received_qty")).select(
        *PIECE_KEY,
        "delivery_number",
        "product_id",
        F.col("destination_location_id").alias("location_id"),
        F.coalesce("stock_date", timestamp_ntz_literal(received_at)).alias(
            "stock_date"
        ),
        timestamp_ntz_literal(received_at).alias("received_at"),
        (arrived_qty - F.col("received_qty")).cast(MONEY_TYPE).alias("qty"),
        F.col("unit_cost").cast(MONEY_TYPE),
    )


def assign_layer_ids(new_receipts: DataFrame, last_layer_id: Column) -> DataFrame:
    """Assign each receipt a sequential ``layer_id``, ordered by line and piece."""
    numbered = add_global_row_number(new_receipts, PIECE_KEY, "layer_id")
    return numbered.withColumn("layer_id", last_layer_id + F.col("layer_id"))


def build_ledger_movements(new_receipts: DataFrame) -> DataFrame:
    """Build an inbound stock ledger row for each receipt."""
    movement_columns = {
        "moved_at": F.col("received_at"),
        "in_qty": F.col("qty"),
        "out_qty": F.lit(0),
    }
    return conform_to_table(new_receipts.withColumns(movement_columns), "stock_ledger")


def find_count_discrepancies(pieces: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the counts that do not reconcile with the transfer, each labeled with a ``finding``.

    For ``not_sent`` and ``surplus``, nothing beyond the sent quantity is booked. For
    ``below_received``, earlier receipts are not reversed. For ``short``, the remainder stays in
    transit.
    """
    agg_exprs = total("qty").alias("sent_qty"), total("received_qty").alias(
        "received_before"
    )
    compared = counts.join(
        pieces.groupBy(LINE_ID_COLUMN).agg(*agg_exprs), LINE_ID_COLUMN, "left"
    )
    counted_qty = F.col("counted_qty")
    sent_qty = F.col("sent_qty")
    finding = (
        F.when(sent_qty.isNull(), "not_sent")
        .when(counted_qty > sent_qty, "surplus")
        .when(counted_qty < F.col("received_before"), "below_received")
        .when(counted_qty < sent_qty, "short")
    )
    return compared.withColumn("finding", finding).filter(F.isnotnull("finding"))
