"""Stock balances, shortages and valuation from the stock ledger."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import (
    TOTAL_TYPE,
    null_to_zero,
    round_half_up,
    total,
    truncate_quantity,
)
from tillbook.functions.rules import first_matching_label
from tillbook.functions.text import contains_term, parse_id
from tillbook.functions.times import month_start
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.masters import get_master_records, warehouses
from tillbook.operators.ordering import accumulate, apply_with_skew_handling
from tillbook.sources.scratch import materialize

STOCK_KEY = ("product_id", "location_id")

_MAX_BROADCAST_SALES_ROWS = 1_000_000


def stock_balance(in_qty: Column, out_qty: Column) -> Column:
    """Return inbound minus outbound quantity, or 0 if either is null, as the accounting system does."""
    return null_to_zero(in_qty - out_qty).cast(TOTAL_TYPE)


def compute_stock_on_hand(ledger: DataFrame) -> DataFrame:
    """Compute the all-time balance per product and warehouse. ``ledger`` may be a streaming DataFrame."""
    return ledger.groupBy(*STOCK_KEY).agg(
        stock_balance(F.sum("in_qty"), F.sum("out_qty")).alias("on_hand"),
        F.count("*").alias("n_movements"),
        F.max("moved_at").alias("last_moved_at"),
    )


def aggregate_movements(movements: DataFrame) -> DataFrame:
    """Pre-aggregate movements to one row per product and warehouse, preserving their balance.

    A direction with no recorded quantity stays null, and the result can be aggregated again.
    """
    qty_sums = (
        F.sum(name).cast(TOTAL_TYPE).alias(name) for name in ("in_qty", "out_qty")
    )
    return movements.groupBy(*STOCK_KEY).agg(
        *qty_sums, F.max("moved_at").alias("moved_at")
    )


def compute_opening_and_current_balances(
    movements: DataFrame, required_keys: DataFrame
) -> DataFrame:
    """Compute ``opening_qty`` from the ``in_snapshot`` movements and ``on_hand`` from all movements.

    Every product and warehouse pair in ``required_keys`` gets a row, even if it has no movements.
    """
    qty_cols = (F.col("in_qty"), F.col("out_qty"))
    snapshot_sums = (F.sum(F.when(F.col("in_snapshot"), qty)) for qty in qty_cols)
    return (
        union_by_name(movements, required_keys.select(*STOCK_KEY))
        .groupBy(*STOCK_KEY)
        .agg(
            stock_balance(*snapshot_sums).alias("opening_qty"),
            stock_balance(*map(F.sum, qty_cols)).alias("on_hand"),
        )
    )


def filter_ledger_by_sales(ledger: DataFrame, sales: DataFrame) -> DataFrame:
    """Filter the ledger to the products and warehouses in ``sales`` with a broadcast semi join.

    A batch too large to broadcast matches most of the ledger, so the filter is skipped: aggregating
    the full ledger is cheaper in that case.
    """
    if sales.count() > _MAX_BROADCAST_SALES_ROWS:
        return ledger
    return ledger.join(
        F.broadcast(sales.select(*STOCK_KEY)), list(STOCK_KEY), "left_semi"
    )


def compute_monthly_stock(ledger: DataFrame) -> DataFrame:
    """Compute the monthly stock roll-forward per product and warehouse, from its first month onward.

    Only months with a movement anywhere in the ledger are included. That list is bounded by the
    calendar, so it is safe to collect to the driver.
    """
    flow_aggs = {
        f"{direction}_{measure}": round_half_up(
            null_to_zero(F.sum(F.col(f"{direction}_qty") * factor)), 6
        )
        for measure, factor in (("qty", 1), ("value", F.col("unit_cost")))
        for direction in ("in", "out")
    }
    monthly_flows = ledger.groupBy(
        *STOCK_KEY, month_start("moved_at").alias("month")
    ).agg(
        F.count("*").alias("n_movements"),
        *(agg_expr.alias(name) for name, agg_expr in flow_aggs.items()),
    )
    monthly_flows = materialize(monthly_flows)
    (distinct_months,) = monthly_flows.agg(
        F.collect_set(F.col("month").cast("string"))
    ).first()
    months = F.lit(distinct_months).cast("array<date>")

    month_window = Window.partitionBy(*STOCK_KEY).orderBy("month")
    closing_cols = {
        f"closing_{measure}": F.sum(
            F.col(f"in_{measure}") - F.col(f"out_{measure}")
        ).over(month_window)
        for measure in ("qty", "value")
    }
    valid_until = F.coalesce(
        F.date_sub(F.lead("month").over(month_window), 1), F.array_max(months)
    )
    closing_balances = monthly_flows.withColumns({**closing_cols, "until": valid_until})
    covered_months = F.filter(
        months, lambda month: month.between(F.col("month"), F.col("until"))
    )
    has_movements = F.col("month_start") == F.col("month")
    forward_filled = closing_balances.withColumn(
        "month_start", F.explode(covered_months)
    ).withColumns(
        {
            name: F.when(has_movements, F.col(name)).otherwise(0)
            for name in ("n_movements", *flow_aggs)
        }
    )

    def build_roll_forward_columns(measure: str) -> list[Column]:
        inflow, outflow, closing = (
            F.col(f"{prefix}_{measure}") for prefix in ("in", "out", "closing")
        )
        return [
            (closing - inflow + outflow).alias(f"opening_{measure}"),
            inflow,
            outflow,
            closing,
        ]

    return forward_filled.select(
        *STOCK_KEY,
        "month_start",
        "n_movements",
        *build_roll_forward_columns("qty"),
        *build_roll_forward_columns("value"),
    )


def has_insufficient_stock(on_hand: Column) -> Column:
    """Return whether ``on_hand`` is less than the row's ``qty``, comparing whole units only."""
    return truncate_quantity(on_hand) < truncate_quantity(F.col("qty"))


def find_stock_shortages(sales: DataFrame, balances: DataFrame) -> DataFrame:
    """Return the daily sales rows that exceed ``on_hand`` in ``balances``, checking each independently."""
    sales_with_stock = lookup_join(
        sales, balances.select(*STOCK_KEY, "on_hand"), STOCK_KEY
    )
    return sales_with_stock.withColumn("on_hand", null_to_zero("on_hand")).filter(
        has_insufficient_stock(F.col("on_hand"))
    )


def shortages_as_of_day(sales: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the daily sales rows that exceed the stock as of the end of their sales date.

    ``still_short`` indicates whether they also exceed current stock. Sales and daily movements are
    unioned into one timeline, which avoids a range join of each sale to all earlier movements.
    """
    daily_movements = ledger.groupBy(
        *STOCK_KEY, F.to_date("moved_at").alias("sales_date")
    ).agg(F.sum("in_qty").alias("moved_in"), F.sum("out_qty").alias("moved_out"))
    compute_running_totals = partial(
        accumulate,
        keys=STOCK_KEY,
        order=["sales_date", F.asc_nulls_first("pos_product_id")],
        folds={"moved_in": F.sum, "moved_out": F.sum},
    )
    timeline = apply_with_skew_handling(
        compute_running_totals,
        [materialize(union_by_name(sales, daily_movements))],
        STOCK_KEY,
    )
    on_hand = stock_balance(F.col("moved_in"), F.col("moved_out"))
    shortages = timeline.filter(has_insufficient_stock(on_hand)).select(
        *sales.columns, on_hand.alias("on_hand")
    )
    current_stock = compute_stock_on_hand(ledger).select(
        *STOCK_KEY, F.col("on_hand").alias("today")
    )
    still_short = has_insufficient_stock(null_to_zero("today")).alias("still_short")
    return lookup_join(shortages, current_stock, STOCK_KEY).select(
        *shortages.columns, still_short
    )


def compute_shortage_coverage(
    shortages: DataFrame,
    pending_transfers: DataFrame,
    balances: DataFrame,
    masters: DataFrame,
) -> DataFrame:
    """Determine whether pending transfers and a store's other warehouses would cover each shortfall."""
    join_keys = ["branch_id", "product_id"]
    # A store sells from one location, so all its rows for a product have the same balance.
    shortfalls = shortages.groupBy(*join_keys).agg(
        F.count_distinct("sales_date").alias("short_days"),
        (F.sum("qty") - F.max("on_hand")).alias("shortfall"),
        F.greatest(F.max("on_hand"), F.lit(0)).alias("shop_stock"),
    )
    inbound = pending_transfers.groupBy(
        F.col("destination_branch_id").alias("branch_id"), "product_id"
    ).agg(total("qty").alias("inbound_qty"))
    locations = get_master_records(masters, "location", branch_id="parent_id")
    branch_stock = (
        lookup_join(
            balances.filter(F.col("on_hand") > 0), locations, "location_id", "inner"
        )
        .groupBy(*join_keys)
        .agg(total("on_hand").alias("branch_stock"))
    )
    inbound_qty = null_to_zero("inbound_qty")
    other_stock = null_to_zero("branch_stock") - F.col("shop_stock")
    return (
        shortfalls.join(inbound, join_keys, "left")
        .join(branch_stock, join_keys, "left")
        .select(
            *join_keys,
            "short_days",
            "shortfall",
            inbound_qty.alias("inbound_qty"),
            other_stock.alias("other_stock"),
            (inbound_qty + other_stock >= F.col("shortfall")).alias("covered"),
        )
    )


def find_ledger_layer_mismatches(ledger: DataFrame, layers: DataFrame) -> DataFrame:
    """Return quantity mismatches between the ledger, which determines shortages, and the cost layers."""
    layer_totals = layers.groupBy(*STOCK_KEY).agg(total("qty").alias("layer_qty"))
    found_in = first_matching_label(
        {"ledger": F.isnull("layer_qty"), "layers": F.isnull("on_hand")}, "both"
    )
    joined = compute_stock_on_hand(ledger).join(layer_totals, list(STOCK_KEY), "full")
    return joined.select(
        *STOCK_KEY,
        null_to_zero("on_hand").alias("on_hand"),
        null_to_zero("layer_qty").alias("layer_qty"),
        (null_to_zero("on_hand") - null_to_zero("layer_qty")).alias("gap"),
        found_in.alias("found_in"),
    ).filter(F.col("gap") != 0)


def compute_stock_valuation(
    ledger: DataFrame, products: DataFrame, masters: DataFrame, chain_name: str
) -> DataFrame:
    """Compute stock quantity and value in the chain's warehouses, grouped by display names.

    The ledger is aggregated by id before names are joined. Zero balances are dropped; negative
    balances are kept because they are what users of the report look for.
    """
    net_qty = F.col("in_qty") - F.col("out_qty")
    stock = ledger.groupBy(*STOCK_KEY).agg(
        F.sum(net_qty).alias("qty"),
        F.sum(net_qty * F.col("unit_cost")).alias("stock_value"),
    )
    chain_warehouses = warehouses(masters).filter(
        contains_term("branch_name", chain_name)
    )
    chain_stock = lookup_join(stock, chain_warehouses, "location_id", "inner")
    group_cols = (
        "sku",
        "display_name",
        "branch_name",
        "location_name",
        "product_group",
        "product_type",
    )
    return (
        lookup_join(
            chain_stock, _build_product_labels(products, masters), "product_id", "inner"
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("qty").cast(TOTAL_TYPE).alias("qty"),
            round_half_up(F.sum("stock_value"), 6).alias("stock_value"),
        )
        .filter(F.col("qty") != 0)
    )


def _build_product_labels(products: DataFrame, masters: DataFrame) -> DataFrame:
    enriched = products.withColumns(
        {
            "product_family_id": parse_id("family_ref"),
            "product_group_id": F.col("group_id"),
            "product_type_id": F.col("type_id"),
        }
    )
    families = get_master_records(masters, "product_family", known_family="record_id")
    enriched = lookup_join(enriched, families, "product_family_id")
    for kind in ("product_group", "product_type"):
        enriched = lookup_join(
            enriched, get_master_records(masters, kind), f"{kind}_id"
        )
    return enriched.select(
        "product_id",
        "sku",
        F.nvl2("known_family", "product_family_name", "product_name").alias(
            "display_name"
        ),
        F.col("product_group_name").alias("product_group"),
        F.col("product_type_name").alias("product_type"),
    )
