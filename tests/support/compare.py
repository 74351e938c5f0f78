"""Helpers for collecting and comparing results, and for querying input tables with DuckDB."""

import csv
from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook import Books
from tillbook.plans import feeds
from tillbook.sources.schemas import SCHEMAS


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as scalars for a single column. Nulls sort first."""
    df = df.select(*(columns or df.columns))
    sorted_rows = sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )
    return sorted_rows if len(df.columns) > 1 else [row[0] for row in sorted_rows]


def read_export(path: str) -> list[dict[str, str]]:
    """Read the rows of an exported CSV report in file order, without Spark."""
    rows = []
    for part_path in sorted(Path(path).rglob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def read_request_bodies(outbox: Books) -> list[str]:
    """Read the request bodies directly from disk, ordered by request name."""
    files = values(feeds.list_request_body_files(outbox), "request", "path")
    return [
        Path(unquote(urlparse(path).path)).read_text(encoding="utf-8")
        for _, path in files
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the DataFrame and count the rows its file scans read. The plan must not shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    row_metrics = (
        leaves.apply(n).metrics().apply("numOutputRows") for n in range(leaves.size())
    )
    return sum(metric.value() for metric in row_metrics)


def corrupt_parquet_files(base_dir: str, pattern: str) -> int:
    """Corrupt the Parquet files matching the glob pattern, to verify that a job never reads them."""
    paths = list(Path(base_dir).glob(f"{pattern}.parquet"))
    assert paths, f"nothing to spoil under {pattern}"
    for path in paths:
        path.write_text("spoilt on purpose, so that reading it fails")
    return len(paths)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that the columns and rows match, counting duplicates and ignoring row order."""
    assert actual.column_names == expected.column_names
    actual_counts = _count_rows(actual)
    expected_counts = _count_rows(expected)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows such as {sorted(unexpected, key=repr)[:2]}, "
        f"{len(missing)} missing rows such as {sorted(missing, key=repr)[:2]}"
    )


def _count_rows(table: pa.Table) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in table.columns)))
