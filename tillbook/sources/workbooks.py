"""Read XLSX import files and decode them into rows of strings on the executors."""

import sys
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.rules import literal_columns
from tillbook.sources import xlsx
from tillbook.sources.files import SharedPath
from tillbook.sources.folders import read_files
from tillbook.sources.schemas import SCHEMAS, to_ddl
from tillbook.sources.tables import conform_to_table, repartition_scan

# Serialize the decoder with the tasks, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

XLSX_FILE_GLOB = "*.[xX][lL][sS][xX]"

_FILES_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_ROWS_PER_BATCH = 10_000

_DECODED_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "row_no": pa.int32(),
        "kind": pa.string(),
        "submitted_by": pa.string(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)


def read_workbook_files(
    spark: SparkSession, folder: str, kind: str, submitted_by: str | None = None
) -> DataFrame:
    """Read the XLSX files in a folder into the ``workbooks`` schema."""
    return files_to_workbooks(
        read_files(spark, folder, XLSX_FILE_GLOB), kind, submitted_by
    )


def read_workbook_folders(
    spark: SparkSession,
    folder: str,
    kinds: Iterable[str],
    submitted_by: str | None = None,
) -> DataFrame:
    """Read XLSX files from the subfolders named after ``kinds``, skipping missing subfolders."""
    existing_kinds = [
        kind for kind in kinds if (SharedPath(spark, folder) / kind).exists()
    ]
    if not existing_kinds:
        raise FileNotFoundError(
            f"{folder} has no subfolder that is named after a kind of form"
        )
    dfs = (
        read_workbook_files(spark, f"{folder}/{kind}", kind, submitted_by)
        for kind in existing_kinds
    )
    return reduce(DataFrame.unionByName, dfs)


def read_empty_workbook_files(
    spark: SparkSession, folder: str, kind: str, submitted_by: str | None = None
) -> DataFrame:
    """Read zero-byte XLSX files, which file streams skip but which still need a validation result."""
    files = read_files(spark, folder, XLSX_FILE_GLOB).filter(F.col("size") == 0)
    return files_to_workbooks(
        files.withColumn("content", F.lit(b"")), kind, submitted_by
    )


def read_workbook_stream(
    spark: SparkSession, folder: str, kind: str, submitted_by: str | None = None
) -> DataFrame:
    """Return a stream of the XLSX files that are moved into a folder."""
    reader = spark.readStream.format("binaryFile").schema(_FILES_SCHEMA)
    return files_to_workbooks(
        reader.load(folder, pathGlobFilter=XLSX_FILE_GLOB), kind, submitted_by
    )


def decode_workbooks(workbooks: DataFrame) -> DataFrame:
    """Decode each workbook's first sheet into the ``sheet_rows`` schema, plus ``problem``.

    Every file also emits a placeholder row 0 with no cells, so empty and corrupt files are not lost.
    For a corrupt file this is the only row, and ``problem`` holds the error message.
    """
    schema = to_ddl({**SCHEMAS["sheet_rows"], "problem": "string"})
    return repartition_scan(workbooks.select(*SCHEMAS["workbooks"])).mapInArrow(
        _decode_batches, schema
    )


def get_readable_sheets(decoded: DataFrame) -> DataFrame:
    """Return the rows of successfully decoded files, for any import that takes ``sheet_rows``."""
    return decoded.filter(F.isnull("problem")).drop("problem")


def get_unreadable_files(decoded: DataFrame) -> DataFrame:
    """Return the files that could not be decoded, with the failure reason."""
    unreadable = decoded.filter(F.isnotnull("problem"))
    return unreadable.select(
        "file_name", "kind", "submitted_by", F.col("problem").alias("reason")
    )


def parse_flat_table(decoded: DataFrame, table: str) -> DataFrame:
    """Parse sheets with a header row into an input table, such as attendance, by column position.

    An unreadable file raises an error, since skipping it would silently leave the table incomplete.
    """
    failure = F.raise_error(F.concat_ws(": ", "file_name", "problem"))
    records = decoded.filter(
        F.when(F.isnull("problem"), F.col("row_no") > 1).otherwise(failure)
    )
    columns = (
        F.get("cells", index).alias(name) for index, name in enumerate(SCHEMAS[table])
    )
    return conform_to_table(records.select(*columns), table)


def explode_sheet_cells(sheets: DataFrame) -> DataFrame:
    """Return one row per non-null cell."""
    cells = sheets.select(
        "file_name", "row_no", F.posexplode("cells").alias("index", "cell_text")
    )
    return cells.filter(F.isnotnull("cell_text")).select(
        "file_name", "row_no", (F.col("index") + 1).alias("col_no"), "cell_text"
    )


def files_to_workbooks(
    files: DataFrame, kind: str, submitted_by: str | None
) -> DataFrame:
    """Convert the ``path`` and ``content`` of files to the ``workbooks`` schema."""
    workbooks = files.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        *literal_columns(kind=kind, submitted_by=submitted_by),
        F.col("content").alias("file_bytes"),
    )
    return conform_to_table(workbooks, "workbooks")


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[dict] = []
    for batch in batches:
        for workbook in batch.to_pylist():
            rows.extend(_decode_workbook(workbook))
            if len(rows) >= _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, _DECODED_SCHEMA)
                rows = []
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _DECODED_SCHEMA)


def _decode_workbook(workbook: dict) -> list[dict]:
    sheet, error_message = {}, None
    try:
        sheet = xlsx.read_first_sheet(workbook.pop("file_bytes"))
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives and XML raise too many error types to list, and must not block other files.
        error_message = f"{type(error).__name__}: {error}"
    return [
        {**workbook, "row_no": row_no, "cells": cells, "problem": error_message}
        for row_no, cells in {**sheet, 0: []}.items()
    ]
