"""Precomputed stock lookup tables that let batches and queries avoid scanning the full history.

A balance is a ``balance_snapshot`` row plus the ``later_movements`` rows, which aggregate the
ledger entries appended since the snapshot. The split is by arrival order rather than movement date,
so backdated movements need no special handling. Both tables and the cost layers are partitioned by
warehouse and sorted by product: a warehouse filter prunes partitions, and a product filter skips
Parquet pages. ``upkeep.prepare_lookups`` creates this layout. Until it has run, the same functions
scan the full ledger and the opening layers, with identical results.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.config import Chain
from tillbook.operators import fifo, sales, stock
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.stock import STOCK_KEY
from tillbook.operators.stores import resolve_store_accounts
from tillbook.plans.ids import get_last_id, record_last_id
from tillbook.plans.staging import read_unposted_lines
from tillbook.sources.books import Books, Receipt, Run
from tillbook.sources.partitioned import (
    PartitionedTable,
    distinct_values,
    build_in_filter,
)
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import conform_to_table

BALANCE_SNAPSHOT = PartitionedTable(
    "balance_snapshot", "location_id", sort_by=["product_id"]
)
POST_SNAPSHOT_MOVEMENTS = PartitionedTable(
    "later_movements", "location_id", sort_by=["product_id"]
)
COST_LAYERS = PartitionedTable(
    "cost_layers", "location_id", sort_by=["product_id", "layer_id"]
)
STOCK_TABLES = (BALANCE_SNAPSHOT, POST_SNAPSHOT_MOVEMENTS, COST_LAYERS)
LEDGER_UPDATES = "ledger_updates"


def update_ledger(books: Books, movements: DataFrame, name: str) -> Receipt:
    """Append a batch of movements, such as a day's receipts, unless ``name`` is already loaded."""
    with books.begin() as run:
        update = books.spark.range(1, numPartitions=1).select(F.lit(name).alias("name"))
        if not run.unseen(update, LEDGER_UPDATES, ["name"]).isEmpty():
            run.append(LEDGER_UPDATES, update)
            append_movements(run, conform_to_table(movements, "stock_ledger"))
        return run.publish()


def query_stock_layers(
    books: Books,
    days: Collection[date] | None = None,
    products: Collection[int] | None = None,
    warehouses: Collection[int] | None = None,
    chain: Chain = Chain(),
) -> DataFrame:
    """Return cost layers, numbered oldest first, with the balances of their product and warehouse.

    Covers the stock keys of the unposted sales on ``days`` (all days by default). If only
    ``products`` or ``warehouses`` is given, covers every matching key with a movement or a layer.
    ``opening_qty`` is the snapshot balance and ``on_hand`` is the current balance. A key without
    layers yields one row with ``layer_no`` 0.
    """
    run = books.begin()
    stock_filter = build_in_filter("product_id", products) & build_in_filter(
        "location_id", warehouses
    )
    sold_keys = None
    if days is not None or (products is None and warehouses is None):
        stores = resolve_store_accounts(run.read("master_records"), chain)
        lines = read_unposted_lines(run, days=days)
        daily_sums = sales.aggregate_daily_sums(
            lines, stores, run.read("products")
        ).filter(stock_filter)
        sold_keys = materialize(daily_sums.select(*STOCK_KEY).distinct())
        warehouses = distinct_values(sold_keys, "location_id")

    movements = _read_movements(run, warehouses).filter(stock_filter)
    layers = COST_LAYERS.read(run, warehouses).filter(stock_filter)
    if sold_keys is not None:
        movements = lookup_join(movements, sold_keys, STOCK_KEY, "left_semi")
        layers = lookup_join(layers, sold_keys, STOCK_KEY, "left_semi")
    balances = stock.compute_opening_and_current_balances(
        movements, layers if sold_keys is None else sold_keys
    )
    layers_with_totals = fifo.with_layer_running_totals(layers)
    result = lookup_join(balances, layers_with_totals, STOCK_KEY).fillna(
        {"layer_no": 0}
    )
    return result.select(*layers_with_totals.columns, "opening_qty", "on_hand")


def append_movements(run: Run, movements: DataFrame) -> None:
    """Append ledger rows. All ledger writes must use this to keep the stored balances in sync."""
    run.append("stock_ledger", movements)
    if run.has(BALANCE_SNAPSHOT.name):
        POST_SNAPSHOT_MOVEMENTS.append(run, stock.aggregate_movements(movements))


def refresh_balance_snapshot(run: Run) -> None:
    """Build the snapshot from the full ledger, or merge later movements into its partitions."""
    if not run.has(BALANCE_SNAPSHOT.name):
        balances = stock.aggregate_movements(run.read("stock_ledger"))
        BALANCE_SNAPSHOT.append(run, balances)
        POST_SNAPSHOT_MOVEMENTS.append(run, balances.limit(0))
    elif folders := run.folders(POST_SNAPSHOT_MOVEMENTS.name):
        deltas = run.read(POST_SNAPSHOT_MOVEMENTS.name)
        warehouses = distinct_values(deltas, "location_id")
        BALANCE_SNAPSHOT.rewrite(
            run,
            warehouses,
            lambda snapshot: stock.aggregate_movements(union_by_name(snapshot, deltas)),
        )
        POST_SNAPSHOT_MOVEMENTS.append(run, deltas.limit(0), folders)


def read_movements_for_demand(run: Run, demand: DataFrame) -> DataFrame:
    """Read the rows that sum to the balances of the products and warehouses in ``demand``."""
    warehouses = (
        distinct_values(demand, "location_id")
        if run.has(BALANCE_SNAPSHOT.name)
        else None
    )
    return stock.filter_ledger_by_sales(_read_movements(run, warehouses), demand)


def read_layers_for_demand(run: Run, demand: DataFrame) -> DataFrame:
    """Read all cost layers of the warehouses in ``demand``. The result may include others too."""
    return COST_LAYERS.read_for(run, demand, "location_id")


def reserve_layer_ids(run: Run, count: int) -> Column:
    """Reserve ``count`` layer ids and return the id preceding them. Call at most once per run."""
    last_id = 0
    if count:
        last_id = get_last_id(run, COST_LAYERS.name, "layer_id")
        record_last_id(run, COST_LAYERS.name, last_id + count)
    return F.lit(last_id).cast("bigint")


def upsert_layers(run: Run, updates: DataFrame) -> None:
    """Upsert cost layers by ``layer_id``, rewriting only the affected warehouse partitions."""

    def apply_updates(layers: DataFrame) -> DataFrame:
        return union_by_name(layers.join(updates, "layer_id", "left_anti"), updates)

    COST_LAYERS.rewrite(run, distinct_values(updates, "location_id"), apply_updates)


def _read_movements(run: Run, warehouses: Collection[int] | None) -> DataFrame:
    if not run.has(BALANCE_SNAPSHOT.name):
        return run.read("stock_ledger").withColumn("in_snapshot", F.lit(False))
    return union_by_name(
        BALANCE_SNAPSHOT.read(run, warehouses).withColumn("in_snapshot", F.lit(True)),
        POST_SNAPSHOT_MOVEMENTS.read(run, warehouses).withColumn(
            "in_snapshot", F.lit(False)
        ),
    )
