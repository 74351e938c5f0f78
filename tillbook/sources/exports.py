"""Export human-readable reports as sorted files with column headers."""

from collections.abc import Sequence
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame

# Use the RFC 4180 quoting that spreadsheets expect, and preserve whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_report(
    report: DataFrame,
    folder: str,
    name: str,
    sort_by: Sequence[str] = (),
    split_by: Sequence[str] = (),
    file_format: str = "csv",
) -> str:
    """Write the report to a new timestamped directory under ``folder/name`` and return its path.

    Previous exports are preserved. The sort is distributed: reading the part files in filename
    order yields the rows in sorted order. The output is partitioned by ``split_by``.
    """
    path = (
        f"{folder}/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid4().hex[:8]}"
    )
    if sort_by:
        report = report.orderBy(*split_by, *sort_by)
    writer = report.write.format(file_format).partitionBy(*split_by)
    writer.options(**(CSV_OPTIONS if file_format == "csv" else {})).save(path)
    return path
