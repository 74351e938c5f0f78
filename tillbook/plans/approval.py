"""Jobs that approve stored documents and repair stale statuses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import approval, documents, numbering
from tillbook.operators.documents import TRANSFER_REQUEST
from tillbook.operators.frames import union_by_name
from tillbook.plans import stockroom
from tillbook.plans.filing import DOCUMENT_REGISTER
from tillbook.sources.books import Books, Receipt, Run
from tillbook.sources.partitioned import distinct_values
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import conform_to_table

APPROVED_DELIVERIES = "approved_deliveries"
COST_VARIANCES = "cost_variances"
IN_TRANSIT = "stock_in_transit"
RECEIVABLES = "customer_receivables"


def approve_documents(books: Books) -> Receipt:
    """Approve published goods deliveries and invoices, skipping those already approved.

    Sales and transfer deliveries add ledger movements and deplete cost layers, so the next posting
    run sees the remaining stock. Differences between the value removed from the ledger and from the
    layers go to ``cost_variances``. Transferred stock is recorded in ``stock_in_transit``, and
    invoices become receivables.
    """
    with books.begin() as run:
        if run.has("goods_delivery_heads"):
            _approve_deliveries(run, run.read("goods_delivery_heads"))
        if run.has("invoice_heads"):
            new_invoices = run.unseen(
                run.read("invoice_heads"), RECEIVABLES, ["trans_num"]
            )
            run.append(RECEIVABLES, approval.build_receivables(new_invoices))
        return run.publish()


def approve_transfers(books: Books) -> Receipt:
    """Like ``approve_documents``, but only for dispatched transfers. Destination stock is unchanged."""
    with books.begin() as run:
        if run.has("goods_delivery_heads"):
            heads = run.read("goods_delivery_heads")
            _approve_deliveries(
                run, heads.filter(F.col("trans_type") == TRANSFER_REQUEST)
            )
        return run.publish()


def mark_orders_delivered(books: Books) -> Receipt:
    """Mark delivery orders in the register as delivered if they have a goods delivery."""
    with books.begin() as run:
        orders = documents.mark_delivered(run.read(DOCUMENT_REGISTER.name))
        updated_orders = orders.filter(F.col("status") != F.col("old_status"))
        updated_orders = materialize(
            conform_to_table(updated_orders, DOCUMENT_REGISTER.name)
        )

        def upsert_orders(heads: DataFrame) -> DataFrame:
            return union_by_name(
                heads.join(updated_orders, "trans_num", "left_anti"), updated_orders
            )

        DOCUMENT_REGISTER.rewrite(
            run,
            distinct_values(updated_orders, numbering.number_month()),
            upsert_orders,
        )
        return run.publish()


def _approve_deliveries(run: Run, heads: DataFrame) -> None:
    """Approve new deliveries. Returns become cost layers first, so outbound lines can consume them."""
    heads = run.unseen(heads, APPROVED_DELIVERIES, ["trans_num"])
    lines = materialize(
        approval.get_delivered_lines(heads, run.read("goods_delivery_details"))
    )
    run.append(APPROVED_DELIVERIES, heads.select("trans_num", "trans_type", "doc_date"))
    stockroom.append_movements(run, approval.build_ledger_movements(lines))

    n_refunds = lines.filter(F.col("qty") < 0).count()
    return_layers = approval.build_return_layers(
        lines, stockroom.reserve_layer_ids(run, n_refunds)
    )
    layers = union_by_name(stockroom.read_layers_for_demand(run, lines), return_layers)
    depleted_layers = materialize(approval.deplete_layers(lines, layers))
    run.append(COST_VARIANCES, approval.compute_cost_variances(lines, depleted_layers))
    unused_return_layers = return_layers.join(depleted_layers, "layer_id", "left_anti")
    stockroom.upsert_layers(
        run,
        union_by_name(
            conform_to_table(depleted_layers, "cost_layers"), unused_return_layers
        ),
    )
    if run.has("transfer_heads"):
        transfers = run.read("transfer_heads")
        run.append(
            IN_TRANSIT,
            approval.compute_stock_in_transit(lines, layers, heads, transfers),
        )
