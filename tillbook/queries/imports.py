"""Queries on purchase, transfer, product and supplier imports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import MONEY_TYPE, null_to_zero
from tillbook.operators import (
    forms,
    product_feed,
    products,
    promotions,
    purchases,
    requests,
    transfers,
)
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.receipts import PIECE_KEY
from tillbook.operators.stock import STOCK_KEY, compute_stock_on_hand
from tillbook.operators.transfers import ROUTE_COLUMNS
from tillbook.plans import checking, feeds, imports
from tillbook.plans.approval import IN_TRANSIT
from tillbook.plans.intake import IMPORT_LOG, UNREADABLE_WORKBOOKS
from tillbook.plans.receiving import TRANSFER_RECEIPTS, receive_transfers
from tillbook.queries.trial import (
    FORM_TABLES,
    RUN_TIME,
    create_export_folder,
    published,
    read_tables,
    create_trial_books,
    create_trial_outbox,
)
from tillbook.sources import workbooks
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of each workbook's first sheet, recording unreadable files separately."""
    decoded = materialize(
        workbooks.decode_workbooks(Tables(spark, data_dir).read("workbooks"))
    )
    published(workbooks.get_unreadable_files(decoded), UNREADABLE_WORKBOOKS)
    return workbooks.explode_sheet_cells(decoded)


def import_sku_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sheet rows whose SKU is unknown, duplicated, or submitted as new but already exists."""
    return forms.validate_skus(*read_tables(spark, data_dir, "sheet_rows", "products"))


def import_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each file that an import would reject, with the sheet rows that fail validation."""
    tables = Tables(spark, data_dir)
    sources = {name: tables.read(name) for name in ("sheet_rows", "workbooks")}
    return checking.validate_imports(sources, tables, create_export_folder(spark)).rows


def import_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the submitter of each transfer or product file is authorized to import it."""
    return forms.check_import_permissions(
        *read_tables(spark, data_dir, "sheet_rows", "master_records")
    )


def purchase_form_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase form's header, with names resolved to ids, and its validation result."""
    header_columns = ("po_date", "supplier_id", "branch_id", "vat_pct", "currency")
    return _load_validated_purchases(spark, data_dir).select(
        "file_name", *header_columns, "n_lines", "verdict"
    )


def purchase_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exchange rate as of each purchase form's date, skipping undated forms."""
    sheets, rates = read_tables(spark, data_dir, "sheet_rows", "fx_rates")
    headers = purchases.parse_purchase_headers(
        forms.get_header_rows(sheets, forms.PURCHASE)
    )
    dated_headers = headers.filter(F.isnotnull("po_date")).select(
        "file_name", "po_date", "currency"
    )
    return purchases.join_fx_rate_asof(dated_headers, rates)


def purchase_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase order detail lines built from the accepted forms."""
    table_names = ("sheet_rows", "products", "document_heads")
    sheets, product_master, document_register = read_tables(
        spark, data_dir, *table_names
    )
    orders = purchases.assign_purchase_numbers(
        _load_accepted_purchases(spark, data_dir), document_register
    )
    details = purchases.purchase_order_details(
        orders, purchases.parse_purchase_lines(sheets, product_master)
    )
    return details.withColumnRenamed("trans_num", "po_number").drop(
        "unit_id", "discount"
    )


def supplier_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accepted purchases by supplier and month, in the base currency."""
    orders = _load_accepted_purchases(spark, data_dir)
    rates = Tables(spark, data_dir).read("fx_rates")
    return purchases.aggregate_monthly_spend(purchases.join_fx_rate_asof(orders, rates))


def purchase_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all purchase forms and return the purchase order headers written."""
    books = create_trial_books(spark, data_dir)
    result = imports.import_purchases(books.read("sheet_rows"), books, RUN_TIME)
    return result.read("purchase_order_heads").select(
        "file_name",
        F.col("trans_num").alias("po_number"),
        F.col("doc_date").alias("po_date"),
        "supplier_id",
        "branch_id",
        "currency",
        "rate",
        "n_lines",
        "total_qty",
        "net_total",
        "grand_total",
        "status",
        "created_by",
    )


def workbook_purchase_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import purchase orders directly from XLSX files and return each file's validation result."""
    books = create_trial_books(spark, data_dir)
    result = imports.import_purchases(books.read("workbooks"), books, RUN_TIME)
    files = result.read(IMPORT_LOG).join(
        result.read("purchase_order_heads"), "file_name", "left"
    )
    return files.select(
        "file_name",
        "verdict",
        F.col("trans_num").alias("po_number"),
        F.col("doc_date").alias("po_date"),
        "supplier_id",
        "rate",
        "n_lines",
        "grand_total",
    )


def transfer_form_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer form's route, resolved to ids, and its validation result."""
    sheets, product_master, master_records = read_tables(spark, data_dir, *FORM_TABLES)
    lines = transfers.transfer_lines(sheets, product_master)
    return transfers.validate_transfer_forms(sheets, lines, master_records).drop(
        "submitter"
    )


def transfer_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all transfer forms and return the lines written, joined to their headers."""
    books = create_trial_books(spark, data_dir)
    result = imports.import_transfers(books.read("sheet_rows"), books, RUN_TIME)
    headers = result.read("transfer_heads").select(
        "trans_num", "doc_date", *ROUTE_COLUMNS
    )
    lines = result.read("transfer_details").join(headers, "trans_num")
    key_columns = ("file_name", "row_no", "trans_num", "line_id")
    return lines.select(
        *key_columns, "doc_date", *ROUTE_COLUMNS, "product_id", "qty", "notes"
    )


def transfer_dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import and dispatch all transfer forms and return the costed delivery lines written."""
    books = create_trial_books(spark, data_dir)
    result = imports.import_transfers(
        books.read("sheet_rows"), books, RUN_TIME, dispatch=True
    )
    headers = result.read("goods_delivery_heads").select(
        "trans_num", "ref_num", "location_id"
    )
    sheet_rows = result.read("transfer_details").select(
        "file_name", "row_no", F.col("line_id").alias("ref_detail_id")
    )
    details = result.read("goods_delivery_details").join(headers, "trans_num")
    return details.join(sheet_rows, "ref_detail_id").select(
        "file_name",
        "row_no",
        F.col("trans_num").alias("delivery_number"),
        "ref_num",
        F.col("ref_detail_id").alias("ref_line_id"),
        "location_id",
        "product_id",
        F.col("qty").cast(MONEY_TYPE),
        F.col("received_qty").cast(MONEY_TYPE),
        "unit_cost",
        "cost_is_fallback",
    )


def transfer_approval_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import, dispatch and approve all transfers and return in-transit allocations by receipt."""
    books = create_trial_books(spark, data_dir)
    imports.import_transfers(books.read("sheet_rows"), books, RUN_TIME, approve=True)
    return books.read(IN_TRANSIT).drop("layer_id", "destination_location_id")


def transfer_receipt_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispatch and receive all transfers and return each new cost layer with its stock on hand."""
    books = create_trial_books(spark, data_dir)
    imports.import_transfers(books.read("sheet_rows"), books, RUN_TIME, approve=True)
    receipts = (
        receive_transfers(books, RUN_TIME)
        .read(TRANSFER_RECEIPTS)
        .select(*PIECE_KEY, "layer_id")
    )
    layers = receipts.join(books.read("cost_layers"), "layer_id")
    return lookup_join(
        layers, compute_stock_on_hand(books.read("stock_ledger")), STOCK_KEY
    ).select(
        *PIECE_KEY, "layer_id", *STOCK_KEY, "stock_date", "qty", "unit_cost", "on_hand"
    )


def product_rows_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized rows of the new-product files, with their product groups."""
    sheets, master_records = read_tables(
        spark, data_dir, "sheet_rows", "master_records"
    )
    return products.normalize_product_rows(sheets, master_records).select(
        "file_name",
        "row_no",
        "sku",
        "product_name",
        "price",
        "group_text",
        "pos_type",
        "group_id",
        "usable",
    )


def product_form_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each new-product file."""
    sheets, product_master, master_records = read_tables(spark, data_dir, *FORM_TABLES)
    candidates = materialize(
        products.build_product_candidates(sheets, product_master, master_records)
    )
    return products.validate_product_forms(sheets, candidates, master_records).drop(
        "submitter"
    )


def product_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all new-product files and return the rows written to the product master."""
    books = create_trial_books(spark, data_dir)
    outbox = create_trial_outbox(spark)
    result = imports.import_products(books.read("sheet_rows"), books, outbox, RUN_TIME)
    sheet_rows = result.read("imported_products").select(
        "product_id", "file_name", "row_no"
    )
    new_products = result.read("products").join(
        result.read("product_units"), "product_id"
    )
    return new_products.join(sheet_rows, "product_id").select(
        "file_name",
        "row_no",
        "product_id",
        F.col("family_ref").cast("bigint").alias("family_id"),
        "sku",
        "product_name",
        "group_id",
        "type_id",
        "barcode",
        "active",
        "created_by",
    )


def supplier_insert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert requested suppliers that do not exist yet and return each requested name and id."""
    books = create_trial_books(spark, data_dir)
    result = imports.import_suppliers(books.read("sheet_rows"), books, RUN_TIME)
    return result.read(imports.SUPPLIER_REQUESTS).drop("file_name")


def workbook_folder_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import XLSX files of all kinds and return the lines written (row 0 for a file with none)."""
    books = create_trial_books(spark, data_dir)
    outbox = create_trial_outbox(spark)
    results_by_kind = imports.import_mixed(
        books.read("workbooks"), books, outbox, RUN_TIME
    )
    queued_products = feeds.read_queued_records(
        outbox, requests.CREATE_PRODUCTS, product_feed.RECORD_SCHEMA
    )
    new_products = books.read("imported_products").select(
        "file_name", "row_no", "product_id"
    )
    new_products = new_products.join(books.read("product_units"), "product_id")
    lines_by_kind = {
        "product": queued_products.drop("barcode").join(
            new_products, ["file_name", "row_no"]
        ),
        "purchase": books.read("purchase_order_details"),
        "transfer": books.read("transfer_details"),
        "promotion": feeds.read_queued_records(
            outbox, requests.CREATE_PROMOTIONS, promotions.RECORD_SCHEMA
        ),
    }
    select_exprs_by_kind = {
        "product": ["barcode as record_ref", "product_id", "price"],
        "purchase": ["trans_num as record_ref", "product_id", "qty", "price"],
        "transfer": ["trans_num as record_ref", "product_id", "qty"],
        "promotion": [
            "promotion_title as record_ref",
            "quantity as qty",
            "amount as price",
        ],
    }
    line_dfs = (
        lines_by_kind[kind].selectExpr(
            "file_name", "row_no", f"'{kind}' as kind", *select_exprs_by_kind[kind]
        )
        for kind in results_by_kind
    )
    import_log = union_by_name(
        *(result.read(IMPORT_LOG) for result in results_by_kind.values())
    )
    return import_log.join(
        union_by_name(*line_dfs), ["file_name", "kind"], "left"
    ).select(
        "file_name",
        null_to_zero("row_no").alias("row_no"),
        "kind",
        "verdict",
        "record_ref",
        "product_id",
        "qty",
        "price",
    )


def _load_accepted_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = materialize(_load_validated_purchases(spark, data_dir))
    return forms.filter_accepted(purchases.reject_oversized_forms(validated))


def _load_validated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    sheets, product_master, master_records = read_tables(spark, data_dir, *FORM_TABLES)
    return purchases.validate_purchase_forms(
        sheets, purchases.parse_purchase_lines(sheets, product_master), master_records
    )
