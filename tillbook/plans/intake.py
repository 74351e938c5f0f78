"""Shared logic for spreadsheet imports: process each file once and log its outcome.

Jobs accept ``sheets``: either rows with the ``sheet_rows`` schema, or XLSX files with the
``workbooks`` schema. A file is identified by its name and kind. It is validated only once, unless
``retry`` is set to reprocess rejected files, for example after adding their missing products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators import forms
from tillbook.operators.forms import FormLayout
from tillbook.operators.frames import union_by_name
from tillbook.sources import workbooks
from tillbook.sources.books import Run
from tillbook.sources.scratch import materialize

IMPORT_LOG = "import_log"
REJECTIONS = "import_rejections"
UNREADABLE_WORKBOOKS = "unreadable_workbooks"


class ImportBatch:
    """The files of one kind that a run has to validate. ``sheets`` holds their rows."""

    def __init__(
        self, run: Run, source: DataFrame, layout: FormLayout, retry: bool = False
    ):
        self._run = run
        self._stamp = F.lit(layout.kind).alias("kind"), F.lit(run.number).alias(
            "run_no"
        )
        self._unreadable: list[DataFrame] = []
        self.sheets = forms.filter_by_layout(source, layout)
        if run.has(IMPORT_LOG):
            processed_files = (
                forms.filter_accepted(run.read(IMPORT_LOG))
                if retry
                else run.read(IMPORT_LOG)
            )
            self.sheets = self.sheets.join(
                processed_files, ["file_name", "kind"], "left_anti"
            )
        if "file_bytes" in source.columns:
            decoded = materialize(workbooks.decode_workbooks(self.sheets))
            unreadable_files = workbooks.get_unreadable_files(decoded)
            run.append(UNREADABLE_WORKBOOKS, unreadable_files)
            self._unreadable = [build_unreadable_rejections(unreadable_files)]
            self.sheets = workbooks.get_readable_sheets(decoded)

    def record(self, verdicts: DataFrame, *rejections: DataFrame) -> None:
        """Log each file's ``verdict``, and the rows that were rejected or caused a rejection.

        Both logs include ``run_no``; the highest value gives a retried file's current status.
        """
        columns = ("file_name", *self._stamp, "verdict")
        self._run.append(
            IMPORT_LOG, union_by_name(verdicts, *self._unreadable).select(*columns)
        )
        if rejections:
            rejected_rows = union_by_name(*rejections, *self._unreadable)
            self._run.append(
                REJECTIONS, rejected_rows.select(*columns, "row_no", "cells")
            )

    def all_accepted(self, but: DataFrame | None = None) -> DataFrame:
        """Return an accepted verdict for every file, overridden by any verdicts in ``but``."""
        files = self.sheets.select(
            "file_name", F.lit(forms.ACCEPTED).alias("verdict")
        ).distinct()
        return (
            files
            if but is None
            else union_by_name(but, files.join(but, "file_name", "left_anti"))
        )


def build_unreadable_rejections(unreadable_files: DataFrame) -> DataFrame:
    """Build a file-level rejection for each file that could not be decoded."""
    verdict = F.lit("unreadable")
    row_no = F.lit(forms.WHOLE_FILE_ROW)
    return unreadable_files.select(
        "file_name", "kind", verdict.alias("verdict"), row_no.alias("row_no")
    )
