"""Build input tables from Python rows. All names, people and amounts are synthetic test data."""

import json
import re
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.orders import LINE_AMOUNT_TYPES, ORDER_AMOUNT_TYPES
from tillbook.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def make_arrow_table(column_types: dict[str, str], rows: list) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples in column order.

    Decimals, dates and timestamps may be given as strings.
    """
    rows = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    data = {name: [row.get(name) for row in rows] for name in column_types}
    return pa.table(
        {
            name: _make_arrow_column(sql_type, data[name])
            for name, sql_type in column_types.items()
        }
    )


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from rows. ``schema`` is an input table name or 'name type, name type'."""
    column_types = SCHEMAS.get(schema) or dict(
        column.split() for column in schema.split(", ")
    )
    ddl = ", ".join(f"{name} {sql_type}" for name, sql_type in column_types.items())
    return spark.createDataFrame(make_arrow_table(column_types, rows), ddl)


def write_table(path: Path, table: str, rows: list) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(SCHEMAS[table], rows), path)


def write_tables(data_dir: Path, rows_by_table: dict[str, list]) -> str:
    for table in SCHEMAS:
        write_table(data_dir / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(data_dir)


def make_store_records(branch_id: int, name: str) -> list[tuple]:
    """Build the master records required to post a store's sales.

    The location, customer and customer location IDs end in 1, 2 and 3 respectively.
    """
    base_id = branch_id * 100
    return [
        (branch_id, "branch", name),
        (base_id + 1, "location", "SHOP", "001", branch_id),
        (base_id + 2, "customer", name, str(branch_id)),
        (base_id + 3, "customer_location", "TILL", None, base_id + 2),
    ]


def staged_line(line_id: int, **values) -> dict:
    """Build a pending staging line, by default one unit of SKU A for 111, including 11 tax."""
    zero_amounts = {
        name: 0
        for name, sql_type in SCHEMAS["order_lines"].items()
        if "decimal" in sql_type
    }
    order_date = values.get("order_date", "2024-01-05T10:00")
    defaults = {
        "id": line_id,
        "order_id": f"order-{line_id}",
        "order_date": order_date,
        "created_at": order_date[:10],
        "outlet_name": "TOKOVA NORTH",
        "product_id": "pos-1",
        "sku": "A",
        "quantity": 1,
        "base_price": 111,
        "subtotal_detail": 111,
        "tax_amount": 11,
    }
    return {**zero_amounts, **defaults, **values}


def make_order_detail(**values) -> dict:
    defaults = {
        "sku": "A",
        "quantity": 1,
        "base_price": 111,
        "subtotal": 111,
        "tax_amount": 11,
    }
    return {**dict.fromkeys(LINE_AMOUNT_TYPES, 0), **defaults, **values}


def pos_order(order_id, **values) -> dict:
    """Build a valid single-line order payload in the point-of-sale API format."""
    defaults = {
        "order_id": order_id,
        "order_date": "2024-01-05T10:00:00",
        "modified_at": "2024-01-05T10:00:00",
        "outlet_name": "TOKOVA NORTH",
        "order_details": [make_order_detail()],
    }
    return {**dict.fromkeys(ORDER_AMOUNT_TYPES, 0), **defaults, **values}


def make_order_page(response_id: int, orders: list, **values) -> dict:
    """Build a ``pos_responses`` row holding one page of orders, by default for 2024-01-05."""
    defaults = {
        "response_id": response_id,
        "endpoint": "orders",
        "received_at": "2024-01-06",
        "fetch_id": 1,
        "request_day": "2024-01-05",
        "page_no": 0,
        "http_status": 200,
        "body": json.dumps({"orders": orders, "has_next_item": False}),
    }
    return {**defaults, **values}


def make_sheet_rows(
    file_name: str,
    kind: str,
    header: list,
    lines: list,
    submitted_by: str | None = "boss",
) -> list:
    """Build the sheet rows of one form: header values in column B, column titles, then line items."""
    grid = [*(["label", value] for value in header), ["titles"], *lines]
    return [
        (file_name, row_no, kind, submitted_by, cells)
        for row_no, cells in enumerate(grid, start=1)
    ]


def _make_arrow_column(sql_type: str, values: list) -> pa.Array:
    if sql_type.startswith("decimal"):
        arrow_type = pa.decimal128(*map(int, re.findall(r"\d+", sql_type)))
        return pa.array(
            [None if v is None else Decimal(str(v)) for v in values], arrow_type
        )
    parse = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}.get(
        sql_type
    )
    values = [parse(v) if parse and isinstance(v, str) else v for v in values]
    return pa.array(values, _ARROW_TYPES[sql_type])
