"""Command-line interface with one subcommand per job. Run ``tillbook --help`` to list them."""

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook.config import (
    EXEMPT_POSITIONS,
    SCHEDULE_EXEMPT_POSITIONS,
    Chain,
    PostingRules,
)
from tillbook.operators.catalog import SEARCH_MODES, Search
from tillbook.operators.stock import STOCK_KEY
from tillbook.plans import (
    approval,
    feeds,
    imports,
    ingest,
    payroll,
    posting,
    reports,
    staging,
)
from tillbook.plans.audit import post_and_audit
from tillbook.plans.checking import validate_imports
from tillbook.plans.edits import merge_edits
from tillbook.plans.handover import export_new_rows_to_database
from tillbook.plans.receiving import receive_transfers
from tillbook.plans.stockroom import query_stock_layers, update_ledger
from tillbook.plans.upkeep import compact, prepare_lookups
from tillbook.queries.index import QUERIES
from tillbook.session import build_session
from tillbook.sources import workbooks
from tillbook.sources.books import Books, Receipt
from tillbook.sources.database import Database, extract_table
from tillbook.sources.exports import export_report
from tillbook.sources.responses import read_page_files
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import Tables, TableSource
from tillbook.streaming.batches import read_table_stream
from tillbook.streaming.inbox import stream_workbook_folder
from tillbook.streaming.sales import (
    stream_daily_sales,
    stream_ingest_orders,
    stream_page_folder,
    stream_post_sales,
)
from tillbook.streaming.stock import stream_stock_balances

_OPTIONS = {
    "--tables": dict(required=True, help="folder of the input tables"),
    "--books": dict(
        required=True, help="folder of the books that the job publishes to"
    ),
    "--with-books": dict(
        dest="books", help="also read what jobs have published to these books"
    ),
    "--outbox": dict(
        required=True, help="folder of the requests for the point-of-sale service"
    ),
    "--to": dict(required=True, help="folder to write the result to"),
    "--format": dict(default="csv", choices=("csv", "parquet", "json")),
    "--pages": dict(
        help="folder of order page files, instead of the pos_responses table"
    ),
    "--days": dict(
        nargs="+", type=date.fromisoformat, help="the days to take (default: all)"
    ),
    "--first-day": dict(type=date.fromisoformat, help="first sales day to post"),
    "--last-day": dict(type=date.fromisoformat, help="last sales day to post"),
    "--chain": dict(default=Chain.name, help="name that the chain's branches carry"),
    "--skip": dict(
        nargs="*", default=Chain.skipped_stores, help="stores that are not posted"
    ),
    "--book-under": dict(
        nargs=2,
        action="append",
        metavar=("STORE", "HOST"),
        help="post a store's sales under another's accounts; may be repeated",
    ),
    "--vat": dict(type=Decimal, default=PostingRules.vat_pct, help="VAT in percent"),
    "--xlsx": dict(help="folder of XLSX files, instead of the input table"),
    "--inbox": dict(help="folder with a subfolder of XLSX files for each kind of form"),
    "--retry": dict(action="store_true", help="also judge the rejected files again"),
    "--kind": dict(required=True, help="kind of form in the folder, such as purchase"),
    "--submitter": dict(help="login of whoever handed the XLSX files in"),
    "--run-time": dict(
        type=datetime.fromisoformat, help="store-local time (default: now)"
    ),
    "--dispatch": dict(action="store_true", help="also make the goods deliveries"),
    "--approve": dict(
        action="store_true", help="dispatch, and take the goods out of stock"
    ),
    "--products": dict(nargs="+", type=int, help="ids of the products to ask about"),
    "--warehouses": dict(nargs="+", type=int, help="ids of the locations to ask about"),
    "--movements": dict(
        required=True, help="Parquet data of ledger rows; a path is taken once"
    ),
    "--counts": dict(
        help="Parquet data of ref_line_id and counted_qty (default: all arrived)"
    ),
    "--title-prefix": dict(
        help="start of the promotions' titles (default: the run's MMdd)"
    ),
    "--by-schedule": dict(
        action="store_true", help="use the earlier, schedule-based rules"
    ),
    "--exempt": dict(nargs="*", help="job titles that earn no overtime"),
    "--mode": dict(required=True, choices=SEARCH_MODES),
    "--term": dict(default="", help="literal text to look for, in any case"),
    "--landing": dict(required=True, help="folder in which the stream's files arrive"),
    "--every": dict(
        help="how often to look, such as '1 minute' (default: catch up and stop)"
    ),
    "--connection": dict(
        required=True, type=Path, help="JSON file: 'url' and JDBC 'properties'"
    ),
    "--db-table": dict(required=True, help="table in the accounting database"),
    "--id-column": dict(
        required=True, help="whole-number column that identifies its rows"
    ),
    "--key": dict(required=True, nargs="+", help="columns that identify a row"),
    "name": dict(metavar="table", help="table of the books"),
    "table": dict(choices=SCHEMAS, metavar="table", help="input table that it becomes"),
    "names": dict(nargs="+", metavar="table", help="tables of the books"),
    "query": dict(choices=QUERIES, metavar="query", help="one of: %(choices)s"),
}
_CHAIN_OPTIONS = ("--chain", "--skip", "--book-under")
_POSTING_OPTIONS = (*_CHAIN_OPTIONS, "--vat")
_SHEET_OPTIONS = ("--xlsx", "--submitter")


class Call:
    """Command context that resolves parsed arguments into data sources and configuration."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args
        self.tables = Tables(spark, args.tables)

    def books(self) -> Books:
        return Books(self.spark, self.args.books, self.tables)

    def source(self) -> TableSource:
        return self.books() if getattr(self.args, "books", None) else self.tables

    def outbox(self) -> Books:
        return Books(self.spark, self.args.outbox)

    def chain(self) -> Chain:
        return Chain(
            self.args.chain, tuple(self.args.skip), dict(self.args.book_under or ())
        )

    def rules(self) -> PostingRules:
        return PostingRules(self.chain(), self.args.vat)

    def run_time(self) -> datetime:
        return self.args.run_time or datetime.now()

    def pages(self) -> DataFrame:
        if self.args.pages:
            return read_page_files(self.spark, self.args.pages, self.args.days)
        return self.tables.read("pos_responses")

    def sheets(self, kind: str) -> DataFrame:
        if self.args.xlsx:
            folder = self.args.xlsx
            submitter = self.args.submitter
            return workbooks.read_workbook_files(self.spark, folder, kind, submitter)
        return self.source().read("sheet_rows")

    def inbox(self, kinds: Sequence[str], fallback_table: str) -> DataFrame:
        if self.args.inbox:
            folder = self.args.inbox
            submitter = self.args.submitter
            return workbooks.read_workbook_folders(self.spark, folder, kinds, submitter)
        return self.source().read(fallback_table)

    def database(self) -> Database:
        return Database(**json.loads(self.args.connection.read_text()))

    def arrivals(self, table: str) -> DataFrame:
        return read_table_stream(self.spark, self.args.landing, table)


_COMMANDS: dict[str, tuple[Callable[[Call], object], Sequence[str]]] = {}


def _register_command(*options: str) -> Callable:
    """Register a function as a subcommand named after it, with its docstring as the help text."""

    def register(handler: Callable[[Call], object]) -> Callable[[Call], object]:
        _COMMANDS[handler.__name__.strip("_").replace("_", "-")] = (handler, options)
        return handler

    return register


@_register_command("--books", "--pages", "--days")
def _load_orders(call: Call) -> Receipt:
    """Load new orders from the landed API pages into staging."""
    return ingest.load_orders(call.pages(), call.books(), call.args.days)


@_register_command("--books", "--pages", "--days")
def _merge_edits(call: Call) -> Receipt:
    """Update unposted orders to their latest version and list edits to posted orders."""
    return merge_edits(call.pages(), call.books(), call.args.days)


@_register_command("--books", "--to", "--first-day", "--last-day", *_POSTING_OPTIONS)
def _post_and_audit(call: Call) -> str:
    """Post pending sales and export an audit of line outcomes by store and day."""
    date_range = call.args.first_day, call.args.last_day
    return post_and_audit(call.books(), call.args.to, call.rules(), *date_range).path


@_register_command("--books", "--first-day", "--last-day", *_POSTING_OPTIONS)
def _post_sales(call: Call) -> Receipt:
    """Post pending sales as document chains."""
    return posting.post_sales(
        call.books(), call.rules(), call.args.first_day, call.args.last_day
    )


@_register_command(
    "--books", "--pages", "--days", "--first-day", "--last-day", *_POSTING_OPTIONS
)
def _close_day(call: Call) -> dict:
    """Load the orders, then post the sales."""
    date_filters = call.args.days, call.args.first_day, call.args.last_day
    return posting.close_day(
        call.pages(), call.books(), call.rules(), *date_filters
    )._asdict()


@_register_command("--books")
def _approve(call: Call) -> Receipt:
    """Apply deliveries and invoices to stock, cost layers and receivables."""
    return approval.approve_documents(call.books())


@_register_command("--books", "--run-time", "--counts")
def _receive_transfers(call: Call) -> Receipt:
    """Receive in-transit goods into stock at their destinations."""
    counts_df = call.spark.read.parquet(call.args.counts) if call.args.counts else None
    return receive_transfers(call.books(), call.run_time(), counts_df)


@_register_command("--books")
def _advance_statuses(call: Call) -> Receipt:
    """Mark delivery orders as delivered once their goods have shipped."""
    return approval.mark_orders_delivered(call.books())


@_register_command("--with-books", "--to")
def _clean_staging(call: Call) -> dict:
    """Write a deduplicated copy of the staging table."""
    has_books = call.args.books is not None
    lines_df = (
        staging.read_staging(call.books())
        if has_books
        else call.tables.read("order_lines")
    )
    removed_df = staging.deduplicate_staging(lines_df, Tables(call.spark, call.args.to))
    return {"removed": removed_df.count()}


@_register_command("--books", "names")
def _compact(call: Call) -> Receipt:
    """Compact the small per-run directories of the given tables."""
    return compact(call.books(), *call.args.names)


@_register_command("--books")
def _prepare_lookups(call: Call) -> Receipt:
    """Optimize the layout of stock, document numbers and staging for selective reads."""
    return prepare_lookups(call.books())


@_register_command("--books", "--movements")
def _update_ledger(call: Call) -> Receipt:
    """Append stock movements to the ledger and update the stored balances."""
    path = call.args.movements
    return update_ledger(call.books(), call.spark.read.parquet(path), path)


@_register_command(
    "--books", "--to", "--days", "--products", "--warehouses", *_CHAIN_OPTIONS
)
def _enquire_stock(call: Call) -> str:
    """Export stock balances and cost layers, filtered by product, warehouse or sales date."""
    args = call.args
    layers_df = query_stock_layers(
        call.books(), args.days, args.products, args.warehouses, call.chain()
    )
    return reports.export_sorted(
        layers_df, args.to, "stock_enquiry", [*STOCK_KEY, "layer_no"]
    ).path


@_register_command("--with-books", "--to", "--inbox", "--submitter")
def _check_imports(call: Call) -> str:
    """Dry-run an import and export the files it would reject, with reasons."""
    sheets_df = call.inbox((*imports.MIXED_KINDS, "pos_create"), "sheet_rows")
    sources = {call.args.inbox or "sheet_rows": sheets_df}
    return validate_imports(sources, call.source(), call.args.to).path


@_register_command("--books", *_SHEET_OPTIONS, "--run-time", "--retry")
def _import_purchases(call: Call) -> Receipt:
    """Import purchase forms as purchase orders."""
    sheets_df = call.sheets("purchase")
    return imports.import_purchases(
        sheets_df, call.books(), call.run_time(), retry=call.args.retry
    )


@_register_command(
    "--books", *_SHEET_OPTIONS, "--run-time", "--retry", "--dispatch", "--approve"
)
def _import_transfers(call: Call) -> Receipt:
    """Import transfer forms as transfers."""
    options = {
        name: getattr(call.args, name) for name in ("dispatch", "approve", "retry")
    }
    sheets_df = call.sheets("transfer")
    return imports.import_transfers(sheets_df, call.books(), call.run_time(), **options)


@_register_command("--books", "--outbox", *_SHEET_OPTIONS, "--run-time", "--retry")
def _import_products(call: Call) -> Receipt:
    """Add products to the product master and queue them for the POS service."""
    sheets_df = call.sheets("product")
    books = call.books()
    retry = call.args.retry
    return imports.import_products(
        sheets_df, books, call.outbox(), call.run_time(), retry=retry
    )


@_register_command(
    "--books", "--outbox", "--inbox", "--submitter", "--run-time", "--retry"
)
def _import_workbooks(call: Call) -> dict:
    """Import products, purchases, transfers and promotions from XLSX files in a single job."""
    files_df = call.inbox(imports.MIXED_KINDS, "workbooks")
    retry = call.args.retry
    return imports.import_mixed(
        files_df, call.books(), call.outbox(), call.run_time(), retry=retry
    )


@_register_command("--books", *_SHEET_OPTIONS, "--run-time")
def _import_suppliers(call: Call) -> Receipt:
    """Add the requested suppliers that do not already exist."""
    return imports.import_suppliers(
        call.sheets("supplier"), call.books(), call.run_time()
    )


@_register_command("--outbox", "--with-books", *_SHEET_OPTIONS)
def _send_creations(call: Call) -> Receipt:
    """Queue requests that create products in the POS service only."""
    return feeds.enqueue_product_creations(call.sheets("pos_create"), call.outbox())


@_register_command("--outbox", "--with-books", *_SHEET_OPTIONS)
def _send_updates(call: Call) -> Receipt:
    """Queue requests that update product names, prices or types in the POS service."""
    return feeds.enqueue_product_updates(call.sheets("pos_update"), call.outbox())


@_register_command(
    "--outbox", "--with-books", *_SHEET_OPTIONS, "--run-time", "--title-prefix"
)
def _send_promotions(call: Call) -> Receipt:
    """Queue requests that create promotions."""
    sheets_df = call.sheets("promotion")
    run_date = call.run_time().date()
    return feeds.enqueue_promotions(
        sheets_df, call.outbox(), run_date, call.args.title_prefix
    )


@_register_command("--books")
def _mirror_catalog(call: Call) -> Receipt:
    """Upsert creation and update sheets into the POS catalog mirror."""
    return feeds.upsert_catalog_mirror(call.source().read("sheet_rows"), call.books())


@_register_command("--with-books", "--to", "--chain")
def _report_stock(call: Call) -> str:
    """Export the quantity and value of stock."""
    return reports.report_stock_valuation(
        call.source(), call.args.chain, call.args.to
    ).path


@_register_command("--with-books", "--to")
def _report_month_end(call: Call) -> str:
    """Export the monthly stock roll-forward."""
    return reports.report_month_end_stock(call.source(), call.args.to).path


@_register_command("--with-books", "--to", "--chain")
def _report_transfers(call: Call) -> str:
    """Export the transfer lines pending dispatch."""
    return reports.report_pending_transfers(
        call.source(), call.args.chain, call.args.to
    ).path


@_register_command("--with-books", "--to")
def _report_catalog(call: Call) -> str:
    """Export the active product catalog."""
    return reports.report_catalog(call.source(), call.args.to).path


@_register_command("--with-books", "--to", "--mode", "--term")
def _search_products(call: Call) -> str:
    """Export the catalog products that match a search."""
    search = Search(call.args.mode, call.args.term)
    return reports.report_product_searches(call.source(), [search], call.args.to).path


@_register_command("--with-books", "--to", "--term")
def _search_suppliers(call: Call) -> str:
    """Export the suppliers whose name contains a term."""
    return reports.report_supplier_searches(
        call.source(), [call.args.term], call.args.to
    ).path


@_register_command("--to", "--xlsx", "--by-schedule", "--exempt")
def _pay(call: Call) -> dict:
    """Export overtime pay, meal allowances and late deductions."""
    args = call.args
    if args.xlsx:
        files_df = workbooks.read_workbook_files(call.spark, args.xlsx, "attendance")
        attendance_df = materialize(
            workbooks.parse_flat_table(
                workbooks.decode_workbooks(files_df), "attendance_rows"
            )
        )
    else:
        attendance_df = call.tables.read("attendance_rows")
    run_payroll = payroll.run_overtime_pay
    exempt_positions = EXEMPT_POSITIONS
    if args.by_schedule:
        run_payroll = payroll.run_schedule_pay
        exempt_positions = SCHEDULE_EXEMPT_POSITIONS
    exempt_positions = exempt_positions if args.exempt is None else args.exempt
    return run_payroll(
        attendance_df,
        call.tables.read("master_records"),
        args.to,
        exempt_positions=exempt_positions,
    ).paths


@_register_command("table", "--connection", "--db-table", "--id-column")
def _extract(call: Call) -> dict:
    """Extract a table from the accounting database into the input tables directory."""
    args = call.args
    extracted_df = extract_table(
        call.database(), args.db_table, call.tables, args.table, args.id_column
    )
    return {args.table: extracted_df.count()}


@_register_command("name", "--books", "--key", "--connection", "--db-table")
def _hand_over(call: Call) -> Receipt:
    """Append the new rows of a published table to the accounting database."""
    args = call.args
    return export_new_rows_to_database(
        call.books(), args.name, args.key, call.database(), args.db_table
    )


@_register_command("--books", "--landing", "--every")
def _stream_orders(call: Call) -> None:
    """Stream orders from incoming API responses into staging."""
    responses_df = call.arrivals("pos_responses")
    stream_ingest_orders(responses_df, call.books(), call.args.every).awaitTermination()


@_register_command("--books", "--landing", "--every", "--days")
def _stream_pages(call: Call) -> None:
    """Stream orders from incoming JSON page files into staging."""
    args = call.args
    stream_page_folder(
        args.landing, call.books(), args.days, args.every
    ).awaitTermination()


@_register_command("--books", "--landing", "--every", *_CHAIN_OPTIONS)
def _stream_daily_sales(call: Call) -> None:
    """Incrementally aggregate daily sales for each store."""
    lines_df = call.arrivals("order_lines")
    stream_daily_sales(
        lines_df, call.books(), call.chain(), call.args.every
    ).awaitTermination()


@_register_command("--books", "--landing", "--every", *_POSTING_OPTIONS)
def _stream_posting(call: Call) -> None:
    """Post sales as order lines arrive."""
    lines_df = call.arrivals("order_lines")
    stream_post_sales(
        lines_df, call.books(), call.rules(), call.args.every
    ).awaitTermination()


@_register_command("--books", "--landing", "--every")
def _stream_stock(call: Call) -> None:
    """Incrementally update stock balances as movements arrive."""
    movements_df = call.arrivals("stock_ledger")
    stream_stock_balances(
        movements_df, call.books(), call.args.every
    ).awaitTermination()


@_register_command("--books", "--landing", "--every", "--kind", "--submitter")
def _stream_inbox(call: Call) -> None:
    """Decode incoming XLSX files and validate their SKUs."""
    args = call.args
    inbox_args = args.landing, args.kind, args.submitter
    stream_workbook_folder(*inbox_args, call.books(), args.every).awaitTermination()


@_register_command("query", "--to", "--format")
def _query(call: Call) -> str:
    """Export the result of a predefined query."""
    result_df = QUERIES[call.args.query](call.spark, call.args.tables)
    return export_report(
        result_df, call.args.to, call.args.query, file_format=call.args.format
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = argparse.ArgumentParser(
        "tillbook", description="A retail back office on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in ("--tables", *options):
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result, if any, as a single line of JSON."""
    args = build_parser().parse_args(argv)
    result = args.run(Call(SparkSession.getActiveSession() or build_session(), args))
    if result is not None:
        print(json.dumps(result, default=_describe))


def _describe(receipt: Receipt) -> dict:
    row_counts = {table: receipt.read(table).count() for table in receipt.tables}
    return {"published": receipt.published, "rows": row_counts}
