"""Schemas of the input tables."""

from collections.abc import Mapping

from tillbook.functions.money import MONEY_TYPE, PERCENT_TYPE

ID = "bigint"
TEXT = "string"
TIME = "timestamp_ntz"

SCHEMAS: Mapping[str, Mapping[str, str]] = {
    # Staged point-of-sale order lines, denormalized with the order header.
    "order_lines": {
        "id": ID,
        "order_id": TEXT,
        "order_reference": TEXT,
        "order_date": TIME,
        "outlet_id": TEXT,
        "outlet_name": TEXT,
        "outlet_code": TEXT,
        "customer_id": TEXT,
        "customer_first_name": TEXT,
        "customer_last_name": TEXT,
        "customer_phone_number": TEXT,
        "customer_email": TEXT,
        "total_order_amount_header": MONEY_TYPE,
        "discount_percentage_header": PERCENT_TYPE,
        "total_discount_amount": MONEY_TYPE,
        "total_promotion_amount": MONEY_TYPE,
        "subtotal_header": MONEY_TYPE,
        "total_tax_amount": MONEY_TYPE,
        "total_additional_final_amount": MONEY_TYPE,
        "total_additional_subtotal_amount": MONEY_TYPE,
        "total_additional_order_amount": MONEY_TYPE,
        "rounding_amount": MONEY_TYPE,
        "total_amount": MONEY_TYPE,
        "total_bonus": MONEY_TYPE,
        "buying_price": MONEY_TYPE,
        "order_detail_id": TEXT,
        "product_id": TEXT,
        "product_name": TEXT,
        "sku": TEXT,
        "quantity": MONEY_TYPE,
        "base_price": MONEY_TYPE,
        "total_order_amount_detail": MONEY_TYPE,
        "subtotal_detail": MONEY_TYPE,
        "discount_amount": MONEY_TYPE,
        "discount_percentage_detail": PERCENT_TYPE,
        "discount_order_amount": MONEY_TYPE,
        "tax_percentage": PERCENT_TYPE,
        "tax_amount": MONEY_TYPE,
        "is_sync": "boolean",
        "created_at": TIME,
        "updated_at": TIME,
        "amount_point": MONEY_TYPE,
        "amount_voucher": MONEY_TYPE,
    },
    # Raw point-of-sale API responses.
    "pos_responses": {
        "response_id": ID,
        "endpoint": TEXT,
        "received_at": TIME,
        "fetch_id": ID,
        "request_day": "date",
        "page_no": "int",
        "http_status": "int",
        "body": TEXT,
    },
    "products": {
        "product_id": ID,
        "sku": TEXT,
        "product_name": TEXT,
        "type_id": ID,
        "group_id": ID,
        "family_ref": TEXT,
        "active": "boolean",
        "created_by": TEXT,
    },
    # Branches, locations, customers, suppliers, users and other master data, distinguished by kind.
    "master_records": {
        "record_id": ID,
        "kind": TEXT,
        "record_name": TEXT,
        "record_code": TEXT,
        "parent_id": ID,
    },
    "fx_rates": {
        "rate_id": ID,
        "currency": TEXT,
        "rate_date": "date",
        "rate": MONEY_TYPE,
    },
    "stock_ledger": {
        "product_id": ID,
        "location_id": ID,
        "moved_at": TIME,
        "in_qty": MONEY_TYPE,
        "out_qty": MONEY_TYPE,
        "unit_cost": MONEY_TYPE,
    },
    # Remaining quantity and unit cost of each stock receipt.
    "cost_layers": {
        "layer_id": ID,
        "product_id": ID,
        "location_id": ID,
        "stock_date": TIME,
        "qty": MONEY_TYPE,
        "unit_cost": MONEY_TYPE,
    },
    # Headers of all numbered documents.
    "document_heads": {
        "trans_num": TEXT,
        "doc_kind": TEXT,
        "doc_date": "date",
        "branch_id": ID,
        "destination_branch_id": ID,
        "trans_type": TEXT,
        "ref_num": TEXT,
        "status": "bigint",
    },
    "transfer_lines": {
        "line_id": ID,
        "trans_num": TEXT,
        "product_id": ID,
        "qty": MONEY_TYPE,
        "notes": TEXT,
    },
    # Import spreadsheets, with one record of string cells per sheet row.
    "sheet_rows": {
        "file_name": TEXT,
        "row_no": "int",
        "kind": TEXT,
        "submitted_by": TEXT,
        "cells": "array<string>",
    },
    "workbooks": {
        "file_name": TEXT,
        "kind": TEXT,
        "submitted_by": TEXT,
        "file_bytes": "binary",
    },
    # Time clock export, with one row per employee and day.
    "attendance_rows": {
        "employee_id": TEXT,
        "full_name": TEXT,
        "branch_name": TEXT,
        "organisation": TEXT,
        "job_position": TEXT,
        "work_date": TEXT,
        "shift": TEXT,
        "schedule_in": TEXT,
        "schedule_out": TEXT,
        "attendance_code": TEXT,
        "check_in": TEXT,
        "check_out": TEXT,
        "late_in": TEXT,
    },
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
