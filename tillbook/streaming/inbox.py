"""Decode XLSX files and validate their SKUs as they arrive in the import inbox."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators import forms
from tillbook.plans.intake import UNREADABLE_WORKBOOKS
from tillbook.sources import workbooks
from tillbook.sources.books import Books, Run
from tillbook.sources.folders import executors_can_list
from tillbook.sources.scratch import materialize
from tillbook.streaming.batches import publish_batches, publish_files

INBOX_CHECKS = "inbox_checks"

_CHECKED_LAYOUTS = (forms.PURCHASE, forms.TRANSFER, forms.PROMOTION, forms.PRODUCT)


def stream_workbook_inbox(
    files: DataFrame, books: Books, every: str | None = None
) -> StreamingQuery:
    """Append each incoming workbook to ``sheet_rows`` for the import jobs and validate its SKUs.

    Unreadable files are recorded in ``unreadable_workbooks`` and do not fail the query.
    """
    return publish_batches(files, books, "inbox", _ingest_workbooks, every)


def stream_workbook_folder(
    folder: str,
    kind: str,
    submitted_by: str | None,
    books: Books,
    every: str | None = None,
) -> StreamingQuery:
    """Like ``stream_workbook_inbox``, for XLSX files moved into a folder, including empty ones.

    The executors list the folder and open only new files, so each form kind can have a folder of
    any size. Falls back to Spark's file source if the executors cannot list the file system.
    """

    def process_files(run: Run, files: DataFrame) -> None:
        _ingest_workbooks(run, workbooks.files_to_workbooks(files, kind, submitted_by))

    stream_name = f"inbox_{kind}"
    if executors_can_list(books.spark, folder):
        return publish_files(
            folder, workbooks.XLSX_FILE_GLOB, books, stream_name, process_files, every
        )

    def process_batch(run: Run, batch: DataFrame) -> None:
        empty_files = workbooks.read_empty_workbook_files(
            books.spark, folder, kind, submitted_by
        )
        _ingest_workbooks(
            run,
            batch.unionByName(
                run.unseen(empty_files, UNREADABLE_WORKBOOKS, ["file_name", "kind"])
            ),
        )

    files = workbooks.read_workbook_stream(books.spark, folder, kind, submitted_by)
    return publish_batches(files, books, stream_name, process_batch, every)


def check_skus(decoded: DataFrame, products: DataFrame) -> DataFrame:
    """Return each decoded file's readable flag, line count and number of lines with a known SKU."""
    is_line = forms.is_line_row(*_CHECKED_LAYOUTS)
    rows = decoded.filter(
        F.col("kind").isin([layout.kind for layout in _CHECKED_LAYOUTS])
    )
    rows = rows.withColumns(
        {"is_line": is_line, "sku": F.when(is_line, forms.cell_text(0))}
    )
    return (
        forms.with_product_ids(rows, products)
        .groupBy("file_name", "kind")
        .agg(
            (F.count("problem") == 0).alias("readable"),
            F.count_if("is_line").alias("n_lines"),
            F.count("product_id").alias("n_known"),
        )
    )


def _ingest_workbooks(run: Run, files: DataFrame) -> None:
    decoded = materialize(workbooks.decode_workbooks(files))
    readable = workbooks.get_readable_sheets(decoded)
    data_rows = readable.filter(F.col("row_no") > 0)
    # Keep the placeholder row 0 of an empty workbook, so that an import can report a result for it.
    placeholders = readable.filter(F.col("row_no") == 0).join(
        data_rows, ["file_name", "kind"], "left_anti"
    )
    run.append("sheet_rows", data_rows.unionByName(placeholders))
    run.append(UNREADABLE_WORKBOOKS, workbooks.get_unreadable_files(decoded))
    run.append(INBOX_CHECKS, check_skus(decoded, run.read("products")))
