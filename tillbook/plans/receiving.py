"""Receive approved transfers at their destinations, in full or by counted quantity."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillbook.operators import receipts
from tillbook.plans import stockroom
from tillbook.plans.approval import IN_TRANSIT
from tillbook.sources.books import Books, Receipt
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import conform_to_table

TRANSFER_RECEIPTS = "transfer_receipts"
COUNT_DISCREPANCIES = "transfer_count_findings"


def receive_transfers(
    books: Books, received_at: datetime, counts: DataFrame | None = None
) -> Receipt:
    """Post in-transit goods to the stock ledger and cost layers of their destination warehouses.

    Without ``counts``, everything is received in full. Otherwise ``counted_qty`` is the cumulative
    quantity received for transfer line ``ref_line_id``, so resubmitting a count is idempotent.
    ``transfer_receipts`` records the quantity received per in-transit row and the resulting cost
    layer. ``transfer_count_findings`` records counts that differ from the quantity shipped.
    """
    with books.begin() as run:
        if not run.has(IN_TRANSIT):
            return run.publish()
        previous_receipts = (
            run.read(TRANSFER_RECEIPTS) if run.has(TRANSFER_RECEIPTS) else None
        )
        in_transit = receipts.add_received_qty(run.read(IN_TRANSIT), previous_receipts)
        if counts is not None:
            counts = materialize(receipts.get_max_counts(counts))
            run.note(
                COUNT_DISCREPANCIES,
                receipts.find_count_discrepancies(in_transit, counts),
            )
        with_locations = receipts.fill_destination_locations(
            in_transit, run.read("master_records")
        )
        new_receipts = materialize(
            receipts.arrivals(with_locations, counts, received_at)
        )
        n_receipts = new_receipts.count()
        new_receipts = receipts.assign_layer_ids(
            new_receipts, stockroom.reserve_layer_ids(run, n_receipts)
        )
        run.append(TRANSFER_RECEIPTS, new_receipts)
        if n_receipts:
            stockroom.append_movements(
                run, receipts.build_ledger_movements(new_receipts)
            )
            stockroom.COST_LAYERS.append(
                run, conform_to_table(new_receipts, "cost_layers")
            )
        return run.publish()
