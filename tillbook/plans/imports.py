"""Import purchases, transfers, products and suppliers into the books.

Each file is imported atomically and independently of the others; see ``intake``.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import PRODUCT_ADMINS
from tillbook.functions.times import timestamp_ntz_literal
from tillbook.operators import forms, products, purchases, suppliers, transfers
from tillbook.operators.documents import DocumentTables
from tillbook.operators.ordering import get_max_id
from tillbook.plans import checking, stockroom
from tillbook.plans.approval import approve_transfers
from tillbook.plans.feeds import enqueue_imported_products, enqueue_promotions
from tillbook.plans.filing import (
    append_documents,
    read_register_for_periods,
    reserve_detail_ids,
)
from tillbook.plans.intake import ImportBatch
from tillbook.sources.books import Books, Receipt
from tillbook.sources.tables import conform_to_table

MIXED_KINDS = ("product", "purchase", "transfer", "promotion")
SUPPLIER_REQUESTS = "supplier_requests"


def import_purchases(
    sheets: DataFrame, books: Books, run_time: datetime, *, retry: bool = False
) -> Receipt:
    """Import purchase forms as numbered purchase orders with totals and exchange rates."""
    with books.begin() as run:
        batch = ImportBatch(run, sheets, forms.PURCHASE, retry)
        validated_forms, lines, rejections = checking.validate_purchases(
            batch.sheets, run
        )
        validated_forms = purchases.reject_oversized_forms(validated_forms)
        oversized_forms = validated_forms.filter(
            F.col("verdict") == purchases.TOO_LARGE
        )
        batch.record(
            validated_forms,
            rejections,
            oversized_forms.withColumn("row_no", F.lit(forms.WHOLE_FILE_ROW)),
        )

        orders = purchases.assign_purchase_numbers(
            validated_forms, read_register_for_periods(run, validated_forms, "po_date")
        )
        headers = purchases.purchase_order_heads(orders, run.read("fx_rates"), run_time)
        details = purchases.purchase_order_details(orders, lines)
        append_documents(run, purchase_order=DocumentTables(headers, details))
        return run.publish()


def import_transfers(
    sheets: DataFrame,
    books: Books,
    run_time: datetime,
    dispatch: bool = False,
    *,
    approve: bool = False,
    retry: bool = False,
) -> Receipt:
    """Import transfer forms as numbered transfers; ``dispatch`` also creates goods deliveries.

    ``approve`` dispatches the transfers and then deducts the stock in a separate run. If the job
    fails between the two steps, the next run approves the transfers that are still open.
    """
    with books.begin() as run:
        batch = ImportBatch(run, sheets, forms.TRANSFER, retry)
        validated_forms, lines, rejections = checking.validate_transfers(
            batch.sheets, run
        )
        batch.record(validated_forms, rejections)

        register = read_register_for_periods(
            run, validated_forms, timestamp_ntz_literal(run_time).cast("date")
        )
        numbered_lines = transfers.number_accepted_lines(validated_forms, lines)
        last_line_id = get_max_id(run.read("transfer_lines"), "line_id")
        transfer_docs = transfers.build_transfer_documents(
            validated_forms, numbered_lines, register, last_line_id, run_time
        )
        run.append(
            "transfer_lines", conform_to_table(transfer_docs.details, "transfer_lines")
        )
        headers = transfer_docs.heads.withColumn("branch_id", F.col("origin_branch_id"))
        documents = {
            "transfer": DocumentTables(
                headers.drop("turn"), transfer_docs.details.drop("turn")
            )
        }
        if dispatch or approve:
            last_detail_id = reserve_detail_ids(run, numbered_lines.count())
            documents["goods_delivery"] = transfers.build_transfer_goods_deliveries(
                transfer_docs,
                numbered_lines,
                stockroom.read_layers_for_demand(run, numbered_lines),
                register,
                last_detail_id,
            )
        append_documents(run, **documents)
        result = run.publish()
    if approve:
        approve_transfers(books)
    return result


def import_products(
    sheets: DataFrame,
    books: Books,
    outbox: Books,
    run_time: datetime,
    admins: Iterable[str] = PRODUCT_ADMINS,
    *,
    retry: bool = False,
) -> Receipt:
    """Add products to the master, each with a family and a barcode, and enqueue them for the POS.

    Requests are built from the published products. If the job fails between the two steps, the
    next run enqueues the missing requests.
    """
    with books.begin() as run:
        batch = ImportBatch(run, sheets, forms.PRODUCT, retry)
        validated_forms, candidate_lines, rejections = checking.validate_products(
            batch.sheets, run, admins
        )
        batch.record(
            validated_forms,
            rejections,
            products.find_skipped_product_lines(candidate_lines),
        )

        lines = products.select_lines_to_create(candidate_lines, validated_forms)
        new_products = products.assign_product_ids(
            lines, run.read("products"), run.read("master_records")
        )
        run.append_all(products.build_product_master_rows(new_products, run_time))
        result = run.publish()
    enqueue_imported_products(books, outbox)
    return result


def import_mixed(
    sheets: DataFrame,
    books: Books,
    outbox: Books,
    run_time: datetime,
    *,
    retry: bool = False,
) -> dict[str, Receipt]:
    """Import files of all ``MIXED_KINDS``, and return the run result for each kind.

    Products are imported first so that the other files can reference their SKUs. Each kind is
    published separately; if the job fails partway, the next run imports the rest.
    """
    return {
        "product": import_products(sheets, books, outbox, run_time, retry=retry),
        "purchase": import_purchases(sheets, books, run_time, retry=retry),
        "transfer": import_transfers(sheets, books, run_time, retry=retry),
        "promotion": enqueue_promotions(sheets, outbox, run_time.date(), retry=retry),
    }


def import_suppliers(sheets: DataFrame, books: Books, run_time: datetime) -> Receipt:
    """Add missing suppliers to the master, and log all requested ids in ``supplier_requests``."""
    with books.begin() as run:
        batch = ImportBatch(run, sheets, forms.SUPPLIER)
        batch.record(batch.all_accepted())
        requested_suppliers = suppliers.resolve_requested_suppliers(
            batch.sheets, run.read("master_records")
        )
        run.append_all(
            suppliers.build_supplier_master_rows(
                requested_suppliers, batch.sheets, run_time
            )
        )
        run.note(SUPPLIER_REQUESTS, requested_suppliers)
        return run.publish()
