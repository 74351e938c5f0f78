"""First-in-first-out (FIFO) inventory costing.

Running sums give each cost layer of a product and warehouse a cumulative quantity interval, oldest
first. A demand's cost is derived from the single layer whose interval contains its quantity.
Demands are matched to layers with a union and sort instead of a range join, so the work scales
with the sum of their row counts rather than the product.
"""

from collections.abc import Iterator
from decimal import Decimal
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import FALLBACK_COST
from tillbook.functions.money import (
    MONEY_TYPE,
    EXACT_PRODUCT_TYPE,
    TOTAL_TYPE,
    multiply_exact,
    null_to_zero,
    round_half_up,
    divide_and_round,
    total,
    truncate_quantity,
)
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.ordering import (
    accumulate,
    apply_with_skew_handling,
    add_group_row_number,
)
from tillbook.operators.stock import STOCK_KEY
from tillbook.sources.schemas import to_ddl
from tillbook.sources.scratch import materialize

_FIFO_ORDER = ("stock_date", "layer_id")
_SALES_ORDER = ("sales_date", "pos_product_id")

# Quantities have six decimal places, so this is the largest possible fractional part.
_MAX_FRACTION = Decimal("0.999999")


def fifo_unit_cost(
    demand: DataFrame, layers: DataFrame, fallback_cost: Decimal = FALLBACK_COST
) -> DataFrame:
    """Add ``unit_cost``, the average cost of the oldest stock that covers each row's ``qty``.

    Rows are costed independently, without depleting the layers. Coverage is checked in whole
    units, so a layer of 2.2 covers 2.7. A row that the layers cannot cover gets ``fallback_cost``
    for its entire quantity and is flagged with ``cost_is_fallback``. ``demand`` is scanned three
    times and should be cheap to recompute.
    """
    return _with_fallback_cost(
        apply_with_skew_handling(
            _with_covering_layer_cost, [demand, layers], STOCK_KEY
        ),
        fallback_cost,
    )


def fifo_transfer_cost(
    demand: DataFrame, layers: DataFrame, fallback_cost: Decimal = FALLBACK_COST
) -> DataFrame:
    """Apply ``fifo_unit_cost`` to transfers, truncating demand and layers to whole units first."""
    truncated_qty = truncate_quantity(F.col("qty")).cast(MONEY_TYPE)
    costed = fifo_unit_cost(
        demand.withColumns({"uncut_qty": F.col("qty"), "qty": truncated_qty}),
        layers.withColumn("qty", truncated_qty),
        fallback_cost,
    )
    return costed.withColumn("qty", F.col("uncut_qty")).drop("uncut_qty")


def compute_fifo_depleting_cost(
    sales: DataFrame, layers: DataFrame, fallback_cost: Decimal = FALLBACK_COST
) -> DataFrame:
    """Cost daily sales in date order, depleting the stock available to later sales.

    A layer is available from the day of its ``stock_date``. A sale is either allocated in full or
    not at all, and refunds do not restock. Besides the cost columns, adds ``stock_left`` (the
    balance after the row) and ``stock_used`` (cumulative usage, including the row).
    """
    positive_layers = layers.filter(F.col("qty") > 0)
    return _with_fallback_cost(
        apply_with_skew_handling(
            _with_consumed_cost, [sales, positive_layers], STOCK_KEY
        ),
        fallback_cost,
    )


def sum_stock_used(costed_sales: DataFrame) -> DataFrame:
    """Return total usage per product and warehouse from ``compute_fifo_depleting_cost`` output."""
    return costed_sales.groupBy(*STOCK_KEY).agg(F.max("stock_used").alias("stock_used"))


def consume_layers(layers: DataFrame, usage: DataFrame) -> DataFrame:
    """Deduct the ``stock_used`` in ``usage`` from the positive-quantity layers, oldest first.

    ``qty`` becomes the layer's remaining quantity, and ``qty_taken`` is the quantity consumed.
    """
    cumulative_layers = apply_with_skew_handling(
        _with_cumulative_totals, [layers.filter(F.col("qty") > 0)], STOCK_KEY
    )
    cumulative_remaining = F.greatest(
        F.col("qty_through") - null_to_zero("stock_used"), F.lit(0)
    )
    remaining_qty = F.least("qty", cumulative_remaining).cast(MONEY_TYPE)
    consumed = lookup_join(
        cumulative_layers, usage.select(*STOCK_KEY, "stock_used"), STOCK_KEY
    )
    consumed = consumed.withColumns(
        {"qty": remaining_qty, "qty_taken": F.col("qty") - remaining_qty}
    )
    return consumed.select(*layers.columns, "qty_taken")


def with_layer_running_totals(layers: DataFrame) -> DataFrame:
    """Number the layers in FIFO order and add running totals, treating null amounts as 0."""
    qty = null_to_zero("qty")
    cost = null_to_zero("unit_cost")
    increments = {"layer_no": F.lit(1), "running_qty": qty, "running_value": qty * cost}
    aggregators = dict.fromkeys(increments, F.sum)
    add_running_sums = partial(
        accumulate, keys=STOCK_KEY, order=_FIFO_ORDER, folds=aggregators
    )
    return apply_with_skew_handling(
        add_running_sums, [layers.withColumns(increments)], STOCK_KEY
    ).select(
        *STOCK_KEY,
        F.col("layer_no").cast("int"),
        "layer_id",
        "stock_date",
        qty.alias("qty"),
        cost.alias("unit_cost"),
        F.col("running_qty").cast(TOTAL_TYPE),
        round_half_up("running_value", 6).alias("running_value"),
    )


def allocate_demand_to_layers(
    demand: DataFrame, layers: DataFrame, sequence_col: str
) -> DataFrame:
    """Allocate demands to FIFO layers in order of ``sequence_col``, which must be unique.

    Returns ``sequence_col``, a 1-based ``piece_no``, ``qty``, and the layer's ``layer_id``,
    ``stock_date`` and ``unit_cost``. Any shortfall is a final row with null layer columns. Only
    positive demands and layers are used, and the output has fewer rows than the two combined.
    """
    demand = demand.filter(F.col("qty") > 0).select(
        *STOCK_KEY, F.col(sequence_col).alias("turn"), "qty"
    )
    demand_keys = demand.select(*STOCK_KEY).distinct()
    layers = lookup_join(
        layers.filter(F.col("qty") > 0), demand_keys, STOCK_KEY, "left_semi"
    )
    allocations = materialize(
        apply_with_skew_handling(
            _intersect_demand_with_layers, [demand, materialize(layers)], STOCK_KEY
        )
    )
    numbered = add_group_row_number(allocations, ["turn"], ["point"], "piece_no")
    return numbered.select(
        F.col("turn").alias(sequence_col),
        F.col("piece_no").cast("int"),
        "qty",
        *_FIFO_ORDER,
        "unit_cost",
    )


def _intersect_demand_with_layers(
    demand: DataFrame, layers: DataFrame, split: bool
) -> DataFrame:
    """Intersect the cumulative quantity intervals of demands and layers, one row per overlap."""
    cumulative_demand = demand.withColumn("qty_through", F.col("qty"))
    cumulative_demand = accumulate(
        cumulative_demand, STOCK_KEY, ["turn"], {"qty_through": F.sum}, split
    )

    def select_endpoints(df: DataFrame, name: str, *extra_cols: str) -> DataFrame:
        endpoint = F.col("qty_through").cast(TOTAL_TYPE)
        interval = F.struct(
            (endpoint - F.col("qty")).alias("start"), *extra_cols
        ).alias(name)
        return df.select(
            *STOCK_KEY, endpoint.alias("point"), F.lit(name).alias("end_of"), interval
        )

    endpoints = union_by_name(
        select_endpoints(cumulative_demand, "demand", "turn"),
        select_endpoints(
            _with_cumulative_totals(layers, split), "layer", *_FIFO_ORDER, "unit_cost"
        ),
    )
    aggregators = {"demand": F.min, "layer": F.min}
    matched = accumulate(
        endpoints, STOCK_KEY, [F.desc("point"), "end_of"], aggregators, split
    )
    stock_totals = layers.groupBy(*STOCK_KEY).agg(total("qty").alias("stock"))
    start = F.greatest("demand.start", F.coalesce("layer.start", "stock"))
    allocations = lookup_join(
        matched.filter(F.isnotnull("demand")), stock_totals, STOCK_KEY
    ).select(
        "demand.turn",
        "point",
        (F.col("point") - start).cast(MONEY_TYPE).alias("qty"),
        "layer.*",
    )
    # When a demand and a layer share an endpoint, the first of the two rows is an empty allocation.
    return allocations.filter(F.col("qty") > 0)


def _with_covering_layer_cost(
    demand: DataFrame, layers: DataFrame, split: bool
) -> DataFrame:
    qty, layer = F.col("qty"), F.col("layer")
    max_demand = demand.groupBy(*STOCK_KEY).agg(F.max(qty).alias("largest_demand"))
    cumulative_layers = _with_cumulative_totals(
        lookup_join(layers, max_demand, STOCK_KEY, "inner"), split
    )
    start = F.col("qty_through") - qty
    # Prune layers that start beyond the largest demand: they are never the first to cover one.
    candidate_layers = cumulative_layers.filter(
        (start == 0) | (start < F.col("largest_demand"))
    )
    whole_units = truncate_quantity(qty)
    upper_bound = start + F.when(
        whole_units >= 0, whole_units + _MAX_FRACTION
    ).otherwise(whole_units)
    matched = _join_first_covering_layer(
        demand, qty, candidate_layers, upper_bound, split
    )

    is_single_layer = (layer["qty_through"] == layer["qty"]) & (layer["qty"] >= qty)
    average_cost = divide_and_round(_cumulative_value_at(qty), qty, 6)
    cost = F.when(is_single_layer, layer["unit_cost"]).when(qty > 0, average_cost)
    return matched.withColumn("unit_cost", cost).drop("layer")


def _with_consumed_cost(sales: DataFrame, layers: DataFrame, split: bool) -> DataFrame:
    """Cost each fulfilled sale from the difference in cumulative value before and after it."""
    allocated = _allocate_stock(sales, layers, split)
    cumulative_layers = materialize(_with_cumulative_totals(layers, split))
    consumed_qty = F.when(F.col("is_served"), F.col("qty"))
    offsets = {
        "before": F.col("stock_used") - null_to_zero(consumed_qty),
        "after": F.col("stock_used"),
    }
    for name, offset in offsets.items():
        matched = _join_first_covering_layer(
            allocated, offset, cumulative_layers, F.col("qty_through"), split
        )
        allocated = matched.withColumn(
            name, null_to_zero(_cumulative_value_at(offset))
        ).drop("layer")
    cost = divide_and_round(F.col("after") - F.col("before"), consumed_qty, 6)
    return allocated.withColumn("unit_cost", cost).drop(*offsets, "is_served")


def _with_cumulative_totals(layers: DataFrame, split: bool) -> DataFrame:
    """Add the cumulative quantity and value in FIFO order, including the current layer."""
    qty = null_to_zero("qty")
    initial_values = {
        "qty": qty,
        "qty_through": qty,
        "value_through": qty * null_to_zero("unit_cost"),
    }
    aggregators = {"qty_through": F.sum, "value_through": F.sum}
    return accumulate(
        layers.withColumns(initial_values), STOCK_KEY, _FIFO_ORDER, aggregators, split
    )


def _join_first_covering_layer(
    demand: DataFrame,
    offset: Column,
    layers: DataFrame,
    upper_bound: Column,
    split: bool,
) -> DataFrame:
    """Add ``layer``: the oldest layer whose ``upper_bound`` is at least the demand's ``offset``.

    With rows sorted by descending bound, this is the running minimum of the layers in FIFO order.
    That holds even when negative layers make the bounds non-monotonic.
    """
    cost = null_to_zero("unit_cost").alias("unit_cost")
    layer = F.struct(*_FIFO_ORDER, "qty", cost, "qty_through", "value_through")
    # Layers sort before demands on ties. The hash lets equal demands span range partitions.
    combined = union_by_name(
        demand.withColumns({"point": offset, "tie": F.xxhash64(*demand.columns)}),
        layers.select(*STOCK_KEY, upper_bound.alias("point"), layer.alias("layer")),
    )
    sort_order = [F.desc("point"), F.asc_nulls_first("tie")]
    matched = accumulate(combined, STOCK_KEY, sort_order, {"layer": F.min}, split)
    return matched.filter(F.isnotnull("tie")).drop("point", "tie")


def _cumulative_value_at(offset: Column) -> Column:
    """Return the value of the oldest ``offset`` units, given the ``layer`` covering that offset."""
    layer = F.col("layer")
    unused_value = multiply_exact(layer["qty_through"] - offset, layer["unit_cost"])
    return (layer["value_through"].cast(EXACT_PRODUCT_TYPE) - unused_value).cast(
        EXACT_PRODUCT_TYPE
    )


def _with_fallback_cost(df: DataFrame, fallback_cost: Decimal) -> DataFrame:
    return df.withColumns(
        {
            "unit_cost": F.coalesce("unit_cost", F.lit(fallback_cost)).cast(TOTAL_TYPE),
            "cost_is_fallback": F.isnull("unit_cost"),
        }
    )


def _allocate_stock(sales: DataFrame, layers: DataFrame, split: bool) -> DataFrame:
    """Add ``is_served``, ``stock_left`` and ``stock_used`` to each sale.

    For stock keys with no shortage, every sale is fulfilled and running sums give the balances.
    The remaining keys fall back to sequential allocation.
    """
    receipts = layers.groupBy(
        *STOCK_KEY, F.to_date("stock_date").alias("sales_date")
    ).agg(total("qty").alias("received"))
    requested_qty = F.greatest("qty", F.lit(0))
    deltas = {
        "stock_left": null_to_zero("received") - requested_qty,
        "stock_used": requested_qty,
    }
    timeline = union_by_name(sales, receipts).withColumns(
        {"is_served": requested_qty > 0, **deltas}
    )
    balances = accumulate(
        timeline, STOCK_KEY, _SALES_ORDER, dict.fromkeys(deltas, F.sum), split
    )
    balances = materialize(balances)
    shortage_keys = (
        balances.filter(F.col("stock_left") < 0).select(*STOCK_KEY).distinct()
    )
    fully_stocked = lookup_join(balances, shortage_keys, STOCK_KEY, "left_anti")
    reallocated = _allocate_stock_sequentially(
        lookup_join(balances, shortage_keys, STOCK_KEY, "left_semi").drop(
            "is_served", *deltas
        )
    )
    return (
        union_by_name(fully_stocked, reallocated)
        .filter(F.isnull("received"))
        .drop("received")
    )


def _allocate_stock_sequentially(timeline: DataFrame) -> DataFrame:
    """Allocate stock row by row for the keys where ``_allocate_stock`` finds a shortage.

    Whether a sale is fulfilled then depends on which earlier ones were, which a window function
    cannot express. Each task makes one pass over its sorted rows, tracking remaining and used
    stock. Sales and receipts are pre-aggregated by day, so the rows per product scale with the
    number of days rather than sales volume.
    """
    timeline = timeline.repartition(*STOCK_KEY).sortWithinPartitions(
        *STOCK_KEY, *_SALES_ORDER
    )
    input_cols = (*STOCK_KEY, "received", "qty")
    output_types = {
        "is_served": "boolean",
        "stock_left": TOTAL_TYPE,
        "stock_used": TOTAL_TYPE,
    }

    def allocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrow_types = (pa.bool_(), pa.decimal128(38, 6), pa.decimal128(38, 6))
        current_key, remaining, used = None, 0, 0
        for batch in batches:
            results = []
            for *key, received, qty in zip(
                *(batch[name].to_pylist() for name in input_cols)
            ):
                if key != current_key:
                    current_key, remaining, used = key, 0, 0
                is_served = received is None and 0 < qty <= remaining
                if is_served:
                    remaining, used = remaining - qty, used + qty
                elif received is not None:
                    remaining += received
                results.append((is_served, remaining, used))
            for name, values, data_type in zip(
                output_types, zip(*results), arrow_types
            ):
                batch = batch.append_column(name, pa.array(values, data_type))
            if results:
                yield batch

    return timeline.mapInArrow(
        allocate_partition, to_ddl({**dict(timeline.dtypes), **output_types})
    )
