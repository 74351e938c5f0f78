"""Shared helpers for writing new documents to the books.

The document register is partitioned by numbering month. A job that continues a number sequence
reads only the partitions for the months of its own documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators import numbering
from tillbook.operators.documents import DocumentTables, build_register_entries
from tillbook.operators.frames import union_by_name
from tillbook.plans.ids import get_last_id, record_last_id
from tillbook.sources.books import Run
from tillbook.sources.partitioned import PartitionedTable

DOCUMENT_REGISTER = PartitionedTable("document_heads", "_month", numbering.number_month)


def append_documents(run: Run, **documents: DocumentTables) -> None:
    """Append to ``<kind>_heads`` and ``<kind>_details``, and add the headers to the register.

    Invoices are not registered because they reuse the number of their goods delivery.
    """
    entries = []
    for kind, (headers, details) in documents.items():
        run.append_all({f"{kind}_details": details, f"{kind}_heads": headers})
        if kind != "invoice":
            entries.append(build_register_entries(headers, kind))
    if entries:
        DOCUMENT_REGISTER.append(run, union_by_name(*entries))


def read_register_for_periods(
    run: Run, documents: DataFrame, date_col: Column | str
) -> DataFrame:
    """Read the register partitions needed to number documents dated by ``date_col``."""
    return DOCUMENT_REGISTER.read_for(run, documents, numbering.format_month(date_col))


def reserve_detail_ids(run: Run, count: int) -> Column:
    """Reserve ``count`` ids for posted or dispatched lines, and return the previous last id."""
    last_id = get_last_id(run, "goods_delivery_details", "detail_id")
    record_last_id(run, "goods_delivery_details", last_id + count)
    return F.lit(last_id).cast("bigint")
