import json
from datetime import datetime

from tests.support.compare import read_request_bodies, values
from tests.support.tables import make_df, make_sheet_rows, make_store_records
from tests.support.xlsx import sheet_rows_to_workbooks, build_workbook
from tillbook.operators import forms
from tillbook.plans import feeds, imports, reports
from tillbook.plans.intake import IMPORT_LOG, REJECTIONS
from tillbook.queries import imports as queries

RUN_TIME = datetime(2024, 3, 10, 0, 30)
MASTER_TABLES = {
    "products": [(1, "A"), (2, "B")],
    "master_records": [
        *make_store_records(2, "TOKOVA NORTH"),
        *make_store_records(3, "TOKOVA EAST"),
        (10, "user", "boss", None, 1),
        (11, "user", "clerk", None, 3),
        (20, "supplier", "Acme"),
        (30, "product_group", "TOY LOCAL"),
        (40, "product_type", "GOODS"),
    ],
}


def make_purchase_sheet(file_name, lines, day="2024-01-09", supplier="ACME"):
    return make_sheet_rows(
        file_name, "purchase", [day, supplier, "TOKOVA NORTH", "11", "usd"], lines
    )


def make_transfer_sheet(file_name, lines, by="boss"):
    header = ["2024-01-09", "TOKOVA NORTH", "TOKOVA EAST", "SHOP", "SHOP"]
    return make_sheet_rows(file_name, "transfer", header, lines, by)


def read_rejected_rows(books):
    return values(books.read(REJECTIONS), "file_name", "verdict", "row_no")


def test_purchase_import_is_atomic_per_file_and_idempotent(spark, make_books):
    lines = [["A", "", "2", "1000", "wrong total"], ["b", "", "3", "500"]]
    sheets = [
        *make_purchase_sheet("good", lines),
        *make_purchase_sheet("early", lines, day="2023-12-31"),
        *make_purchase_sheet("missing", [lines[0], lines[0], ["GONE", "", "1", "1"]]),
        *make_purchase_sheet("twice", [*lines, lines[0]]),
        *make_purchase_sheet("stranger", lines, supplier="NOBODY"),
    ]
    rates = [(1, "USD", "2024-01-01", 15000), (2, "USD", "2024-01-10", 15500)]
    books = make_books(**MASTER_TABLES, fx_rates=rates)
    imports.import_purchases(make_df(spark, "sheet_rows", sheets), books, RUN_TIME)

    assert read_rejected_rows(books) == [
        ("missing", "missing_sku", 9),
        ("stranger", "unknown_supplier", 2),
        ("twice", "duplicate_sku", 7),
        ("twice", "duplicate_sku", 9),
    ]
    assert values(books.read("purchase_order_details"), "line_total") == [
        1665,
        1665,
        2220,
        2220,
    ]

    sheets += make_purchase_sheet("later", lines, day="2024-01-10")
    imports.import_purchases(make_df(spark, "sheet_rows", sheets), books, RUN_TIME)
    headers_df = books.read("purchase_order_heads")
    assert values(
        headers_df, "trans_num", "file_name", "rate", "grand_total", "created_at"
    ) == [
        ("TRPO23120000001", "early", 0, 3885, RUN_TIME),
        ("TRPO24010000001", "good", 15000, 3885, RUN_TIME),
        ("TRPO24010000002", "later", 15500, 3885, RUN_TIME),
    ]
    assert books.read(IMPORT_LOG).count() == 6


def test_transfers_are_split_numbered_and_dispatched_in_one_run(spark, make_books):
    books = make_books(**MASTER_TABLES, cost_layers=[(1, 1, 201, "2024-01-01", 5, 70)])
    sheets = make_transfer_sheet("waits", [["B", "", "1"]]) + make_transfer_sheet(
        "foreign", [["A", "", "1"]], by="clerk"
    )
    imports.import_transfers(make_df(spark, "sheet_rows", sheets), books, RUN_TIME)
    assert read_rejected_rows(books) == [
        ("foreign", "not_allowed", forms.WHOLE_FILE_ROW)
    ]
    assert not books.has("goods_delivery_heads")

    sheets = make_df(
        spark,
        "sheet_rows",
        sheets + make_transfer_sheet("long", [["A", "", "2.5"]] * 601),
    )
    imports.import_transfers(sheets, books, RUN_TIME, dispatch=True)
    line_counts_df = (
        books.read("transfer_details").groupBy("trans_num", "status").count()
    )
    expected = [
        (f"TRPT2403000000{n}", 1, size)
        for n, size in enumerate([1, 300, 300, 1], start=1)
    ]
    assert values(line_counts_df) == expected
    assert values(books.read("transfer_lines"), "line_id") == list(range(1, 603))
    assert (
        books.read("transfer_heads")
        .filter("status = 3 and due_date = doc_date")
        .count()
        == 4
    )
    headers_df = books.read("goods_delivery_heads")
    assert set(values(headers_df, "trans_type", "subject_id", "status")) == {
        ("Transfer Request", -1, 3)
    }
    details_df = books.read("goods_delivery_details")
    assert (
        values(details_df, "received_qty", "unit_cost", "status") == [(0, 70, 1)] * 601
    )
    pending_df = reports.get_pending_transfer_lines(books, "TOKOVA")
    assert values(pending_df, "trans_num") == ["TRPT24030000001"]

    assert not imports.import_transfers(
        sheets, books, RUN_TIME, dispatch=True
    ).published


def test_product_import_creates_families_units_and_one_request(
    spark, make_books, outbox
):
    def make_product_sheet(file_name, *skus):
        return make_sheet_rows(
            file_name, "product", [], [[sku, "Kite", None, "local"] for sku in skus]
        )

    # File 3 is rejected because file 2 claims N3, even though file 2 conflicts with file 1 on N2.
    sheets = (
        make_product_sheet("1", "n1", None, "n2")
        + make_product_sheet("2", "N2", "N3")
        + make_product_sheet("3", "N3")
    )
    sheets = make_df(spark, "sheet_rows", sheets + make_product_sheet("4", "a"))
    books = make_books(**MASTER_TABLES)
    imports.import_products(sheets, books, outbox, RUN_TIME)

    assert read_rejected_rows(books) == [
        ("1", "blank_sku", 3),
        ("2", "claimed_sku", 2),
        ("3", "claimed_sku", 2),
        ("4", "existing_sku", 2),
    ]
    assert values(books.read("products").filter("product_id > 2")) == [
        (3, "N1", "KITE", 40, 30, "304", True, "boss"),
        (4, "N2", "KITE", 40, 30, "305", True, "boss"),
    ]
    families_df = books.read("master_records").filter("kind = 'product_family'")
    assert values(families_df, "record_id", "record_name") == [
        (304, "KITE"),
        (305, "KITE"),
    ]
    units = values(books.read("product_units"), "barcode", "sell_price")
    assert units == [("RW1-3-1", 0), ("RW1-4-1", 0)]

    assert not imports.import_products(sheets, books, outbox, RUN_TIME).published
    (body,) = read_request_bodies(outbox)
    records = json.loads(body)["products"]
    assert [(record["sku"], record["price"], len(record)) for record in records] == [
        ("N1", 0, 13),
        ("N2", 0, 13),
    ]


def test_supplier_import_inserts_only_new_suppliers(spark, make_books):
    books = make_books(**MASTER_TABLES)
    existing_records = values(books.read("master_records"))
    sheets = make_sheet_rows(
        "1", forms.SUPPLIER.kind, [], [["zeta "], ["acme"], ["Alpha"], ["ZETA"]]
    )
    imports.import_suppliers(make_df(spark, "sheet_rows", sheets), books, RUN_TIME)
    sheets += make_sheet_rows("2", forms.SUPPLIER.kind, [], [["alpha"]])
    second_run = imports.import_suppliers(
        make_df(spark, "sheet_rows", sheets), books, RUN_TIME
    )

    requests_df = second_run.read(imports.SUPPLIER_REQUESTS)
    assert values(requests_df, "supplier_id", "inserted") == [(305, False)]
    new_records = [
        (304, "supplier", "ZETA", None, None),
        (305, "supplier", "ALPHA", None, None),
    ]
    assert values(books.read("master_records")) == existing_records + new_records
    details = values(
        books.read("supplier_details"), "active", "tax_number", "phone", "created_by"
    )
    assert details == [(True, "111.111.111.1-111.111", "", "boss")] * 2


def test_files_with_same_name_and_different_kinds_are_both_enqueued(
    spark, make_books, outbox
):
    def make_sheet_df(kind):
        return make_df(
            spark,
            "sheet_rows",
            make_sheet_rows("f", kind, [], [["N", "Kite", "5", "local"]]),
        )

    feeds.enqueue_product_creations(make_sheet_df("pos_create"), outbox)
    imports.import_products(
        make_sheet_df("product"), make_books(**MASTER_TABLES), outbox, RUN_TIME
    )
    assert [
        len(json.loads(body)["products"][0]) for body in read_request_bodies(outbox)
    ] == [5, 13]


def test_amount_overflow_does_not_block_other_files(spark, make_books):
    huge = "899999999999"
    high_tax_header = ["2024-01-09", "ACME", "TOKOVA NORTH", huge, "idr"]
    sheets = [
        *make_purchase_sheet("good", [["A", "", "2", "1000"]]),
        *make_purchase_sheet("missing", [["GONE", "", huge, huge]] * 200),
        *make_sheet_rows(
            "vast",
            "purchase",
            high_tax_header,
            [["A", "", huge, huge], ["B", "", huge, f"-{huge}"]],
        ),
    ]
    books = make_books(
        **MASTER_TABLES, sheet_rows=sheets, workbooks=sheet_rows_to_workbooks(sheets)
    )
    imports.import_purchases(books.read("sheet_rows"), books, RUN_TIME)
    expected_statuses = [
        ("good", "accepted"),
        ("missing", "missing_sku"),
        ("vast", "too_large"),
    ]
    assert values(books.read(IMPORT_LOG), "file_name", "verdict") == expected_statuses
    assert values(books.read("purchase_order_heads"), "grand_total") == [2220]

    query_args = spark, books.opening.folder
    assert (
        values(queries.workbook_purchase_import(*query_args), "file_name", "verdict")
        == expected_statuses
    )
    assert values(queries.purchase_order_lines(*query_args), "line_total") == [2220]
    assert values(queries.supplier_monthly_spend(*query_args), "n_orders") == [1]


def test_large_purchase_is_imported_when_totals_do_not_overflow(make_books):
    price, count = 899999999999, 200
    books = make_books(
        master_records=MASTER_TABLES["master_records"],
        products=[(n, f"S{n}") for n in range(count)],
        fx_rates=[(1, "USD", "2024-01-01", 16000)],
        sheet_rows=make_purchase_sheet(
            "large", [[f"S{n}", "", str(price), str(price)] for n in range(count)]
        ),
    )
    imports.import_purchases(books.read("sheet_rows"), books, RUN_TIME)
    net = count * price**2
    assert net > 10**26
    totals = values(books.read("purchase_order_heads"), "net_total", "grand_total")
    assert totals == [(net, net * 111 // 100)]
    spend_df = queries.supplier_monthly_spend(books.spark, books.opening.folder)
    assert values(spend_df, "spend_idr") == [net * 111 * 160]


def test_rejected_files_are_revalidated_only_on_retry(spark, make_books):
    sheets = make_purchase_sheet("a", [["NEW", "", "1", "1"]]) + make_purchase_sheet(
        "b", [["A", "", "1", "1"]]
    )
    books = make_books(**MASTER_TABLES, sheet_rows=sheets)

    def run_import(retry=False):
        return imports.import_purchases(
            books.read("sheet_rows"), books, RUN_TIME, retry=retry
        )

    run_import()
    repair_run = books.begin()
    repair_run.append("products", make_df(spark, "products", [(3, "NEW")]))
    repair_run.publish()
    assert [
        run_import().published,
        run_import(True).published,
        run_import(True).published,
    ] == [False, True, False]
    headers = values(books.read("purchase_order_heads"), "trans_num", "file_name")
    assert headers == [("TRPO24010000001", "b"), ("TRPO24010000002", "a")]
    log = values(books.read(IMPORT_LOG), "file_name", "run_no", "verdict")
    assert log == [("a", 1, "missing_sku"), ("a", 3, "accepted"), ("b", 1, "accepted")]


def test_import_rejections_lists_only_rows_that_caused_each_rejection(
    spark, make_tables
):
    valid_line = ["A", "", "1", "1"]
    bad_destination_header = ["2024-01-09", "TOKOVA NORTH", "MOON", "SHOP", "SHOP"]
    sheets = [
        *make_purchase_sheet("fine", [valid_line]),
        *make_purchase_sheet(
            "gaps", [[" x ", "", "1", "1"], ["A", "", "?"], [None, "nameless"]]
        ),
        *make_purchase_sheet("numbers", [valid_line, ["b", "", "1"]]),
        *make_purchase_sheet("undated", [valid_line])[1:],
        *make_sheet_rows("route", "transfer", bad_destination_header, [valid_line]),
        *make_transfer_sheet("foreign", [valid_line], by="clerk"),
        *make_sheet_rows(
            "tills", "pos_create", [], [["p", "", "?"], [None, "nameless"]]
        ),
        *make_sheet_rows("twice", "product", [], [["n", "Kite"], ["N", "Kite"], ["n"]]),
        *make_sheet_rows(
            "weekday", "promotion", ["", "", "2024-03-01", "", "", "someday"], []
        ),
    ]
    # The second workbook is synthetic and intentionally corrupt.
    workbooks = [
        ("blank", "transfer", "boss", build_workbook("")),
        ("broken", "supplier", None, b"PK"),
    ]
    folder = make_tables(**MASTER_TABLES, sheet_rows=sheets, workbooks=workbooks).folder
    rejections = values(queries.import_rejections(spark, folder))
    assert [row[0] for row in rejections] == ["sheet_rows"] * 11 + ["workbooks"] * 3
    assert [row[1:] for row in rejections] == [
        ("foreign", "transfer", 0, "not_allowed", None),
        ("gaps", "purchase", 7, "missing_sku", "X"),
        ("gaps", "purchase", 9, "missing_sku", ""),
        ("numbers", "purchase", 8, "bad_number", "B"),
        ("route", "transfer", 3, "unknown_destination", None),
        ("route", "transfer", 5, "unknown_destination", None),
        ("tills", "pos_create", 3, "blank_sku", ""),
        ("twice", "product", 2, "duplicate_sku", "N"),
        ("twice", "product", 3, "duplicate_sku", "N"),
        ("undated", "purchase", 1, "bad_date", None),
        ("weekday", "promotion", 6, "bad_weekday", None),
        ("blank", "transfer", 2, "unknown_source", None),
        ("blank", "transfer", 4, "unknown_source", None),
        ("broken", "supplier", 0, "unreadable", None),
    ]


def test_folder_import_processes_products_before_other_kinds(spark, make_tables):
    sheets = [
        *make_purchase_sheet("1", [["new", "", "2", "7"]]),
        *make_transfer_sheet("2", [["NEW", "", "3"]]),
        *make_sheet_rows(
            "3",
            "promotion",
            ["", "", "2024-03-01", "", "", "", ""],
            [["new", "", "4", "6"]],
        ),
        *make_sheet_rows("4", "product", [], [["new", "Kite", "9", "local"]]),
        *make_sheet_rows("5", "promotion", ["", "", "2024-03-01"], []),
    ]
    workbooks = [*sheet_rows_to_workbooks(sheets), ("6", "product", "boss", b"")]
    folder = make_tables(**MASTER_TABLES, workbooks=workbooks).folder
    assert values(queries.workbook_folder_import_job(spark, folder)) == [
        ("1", 7, "purchase", "accepted", "TRPO24010000001", 3, 2, 7),
        ("2", 7, "transfer", "accepted", "TRPT24030000001", 3, 3, None),
        ("3", 9, "promotion", "accepted", "0311-new", None, 4, 6),
        ("4", 2, "product", "accepted", "RW1-3-1", 3, None, 9),
        ("5", 0, "promotion", "accepted", None, None, None, None),
        ("6", 0, "product", "unreadable", None, None, None, None),
    ]
