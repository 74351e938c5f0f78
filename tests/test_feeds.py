import json
import re
from datetime import date

from tests.support.compare import read_request_bodies, values
from tests.support.tables import make_df, make_sheet_rows
from tillbook.operators import requests
from tillbook.operators.ordering import HOT_GROUP_ROWS_CONFIG_KEY
from tillbook.plans import feeds
from tillbook.plans.intake import IMPORT_LOG, REJECTIONS

CONSTANT_FIELDS = {"continue_selling_when_sold_out": True, "is_active": True}
SHEET_LINES = [
    [" a ", 'Tea "7"', "0"],
    ["b", None, "12,5"],
    ["c", " ", "2.50", None, "Shop"],
]


def read_json_bodies(outbox):
    return [json.loads(body) for body in read_request_bodies(outbox)]


def test_invalid_row_rejects_entire_product_creation_file(spark, outbox):
    rows = make_sheet_rows("bad", "pos_create", [], SHEET_LINES) + make_sheet_rows(
        "good", "pos_create", [], SHEET_LINES[:1]
    )
    sheets_df = make_df(spark, "sheet_rows", rows)
    feeds.enqueue_product_creations(sheets_df, outbox)
    assert not feeds.enqueue_product_creations(sheets_df, outbox).published
    assert read_json_bodies(outbox) == [
        {"products": [{"sku": "a", "name": 'Tea "7"', "price": 0, **CONSTANT_FIELDS}]}
    ]
    assert values(outbox.read(IMPORT_LOG), "verdict") == ["accepted", "bad_price"]
    assert values(outbox.read(REJECTIONS), "file_name", "row_no", "cells") == [
        ("bad", 3, SHEET_LINES[1])
    ]


def test_product_updates_skip_only_invalid_rows(spark, outbox):
    sheets_df = make_df(
        spark, "sheet_rows", make_sheet_rows("mixed", "pos_update", [], SHEET_LINES)
    )
    feeds.enqueue_product_updates(sheets_df, outbox)
    assert not feeds.enqueue_product_updates(sheets_df, outbox).published
    (body,) = read_request_bodies(outbox)
    _, patch = json.loads(body)["products"]
    assert patch == {
        "sku": "c",
        "product_type": "Shop",
        "price": 2.5,
        **CONSTANT_FIELDS,
    }
    assert '"price":2.5,' in body
    assert values(outbox.read(REJECTIONS), "verdict", "row_no") == [("bad_price", 3)]


def test_promotions_are_enqueued_in_batches_of_100(spark, outbox):
    flash_header = [
        "Sale",
        "now",
        "2024-03-01",
        "A, B",
        "T",
        "Senin, rabu",
        "10:00-10:59, x",
    ]
    regular_header = ["Sale", None, "2024-03-01,2024-03-09", None, None, "senin", None]
    rows = [
        *make_sheet_rows("flash", "promotion", flash_header, [["s", None, "9", "5"]]),
        *make_sheet_rows(
            "long",
            "promotion",
            regular_header,
            [[f"s{n}", None, "2"] for n in range(101)],
        ),
        *make_sheet_rows("undated", "promotion", [None] * 7, [["s"]]),
    ]
    sheets_df = make_df(spark, "sheet_rows", rows)
    feeds.enqueue_promotions(sheets_df, outbox, date(2024, 2, 10), "X")
    assert not feeds.enqueue_promotions(
        sheets_df, outbox, date(2024, 2, 10), "X"
    ).published

    (buy_get,), full_batch, (special_price,) = read_json_bodies(outbox)
    common_fields = dict(
        condition="product", visibility=["pos"], priority=20, allow_multiply="true"
    )
    assert buy_get == {
        **common_fields,
        "promotion_title": "X-s",
        "description": "Sale now",
        "promotion_type": "buy_get",
        "item": "T",
        "quantity": 1,
        "amount": 5,
        "reward_type": "specific_amount",
        "reward_source": "product",
        "reward_sku": "s",
        "reward_item": "s",
        "reward_quantity": 1,
        "minimum_order": 1,
        "outlet_visibility": ["A", "B"],
        "start_date": "03/01/2024",
        "end_date": "03/01/2024",
        "valid_weekdays": ["Monday", "Wednesday"],
        "range_time": [{"start": "10:00", "end": "10:59"}],
    }
    assert [record["item"] for record in full_batch] == [f"s{n}" for n in range(100)]
    assert special_price == {
        **common_fields,
        "promotion_title": "X-s100",
        "description": "Sale ",
        "promotion_type": "product",
        "item": "s100",
        "quantity": 2,
        "discount_type": "specific_amount",
        "outlet_visibility": [],
        "start_date": "03/01/2024",
        "end_date": "03/09/2024",
    }
    rejected = values(outbox.read(REJECTIONS), "verdict", "row_no")
    assert rejected == [("bad_date", 3)]


def test_each_file_produces_one_valid_json_body_regardless_of_size(
    spark, outbox, set_conf
):
    set_conf({"spark.sql.files.maxRecordsPerFile": "50000"})
    sizes = [1, 10_001, 300_000]
    sheets_df = make_df(
        spark, "file_name string, size int", list(zip("abc", sizes))
    ).selectExpr(
        "*", "'pos_create' as kind", "explode(sequence(size + 1, 2)) as row_no"
    )
    sheets_df = sheets_df.selectExpr(
        "*", "array(string(row_no - 1)) as cells"
    ).repartition(5)
    feeds.enqueue_product_creations(sheets_df, outbox)
    queued_skus = [
        [int(record["sku"]) for record in body["products"]]
        for body in read_json_bodies(outbox)
    ]
    assert queued_skus == [list(range(1, size + 1)) for size in sizes]
    records_df = feeds.read_queued_records(
        outbox, requests.CREATE_PRODUCTS, "sku string"
    )
    assert records_df.filter("sku = item_no and row_no = item_no + 1").count() == sum(
        sizes
    )


def test_request_bodies_are_written_to_one_folder_with_one_file_per_request(
    spark, outbox
):
    for offset in (0, 60):
        file_names = [f"f{number:03d}" for number in range(offset, offset + 60)]
        rows = [
            row
            for name in file_names
            for row in make_sheet_rows(name, "pos_update", [], [[name], ["]}"]])
        ]
        run = feeds.enqueue_product_updates(make_df(spark, "sheet_rows", rows), outbox)
        paths = values(feeds.list_request_body_files(run), "path")
        assert (
            len(set(paths)) == 60
            and len({path.rpartition("/")[0] for path in paths}) == 1
        )
    queued_skus = [
        [record["sku"] for record in body["products"]]
        for body in read_json_bodies(outbox)
    ]
    assert queued_skus == [[f"f{number:03d}", "]}"] for number in range(120)]
    records_df = feeds.read_queued_records(
        outbox, requests.UPDATE_PRODUCTS, "sku string"
    )
    assert records_df.filter("sku = if(item_no = 1, file_name, ']}')").count() == 240


def test_large_request_body_is_numbered_using_range_partitions(
    spark, outbox, as_on_a_cluster, set_conf, monkeypatch
):
    monkeypatch.setattr(requests, "_RECORDS_PER_LINE", 3)
    rows = make_sheet_rows("long", "pos_create", [], [[str(n)] for n in range(1, 501)])
    rows += make_sheet_rows("short", "pos_create", [], [["1"], ["2"]])
    feeds.enqueue_product_creations(make_df(spark, "sheet_rows", rows), outbox)
    set_conf(
        {HOT_GROUP_ROWS_CONFIG_KEY: "100", "spark.sql.files.maxPartitionBytes": "4096"}
    )
    records_df = feeds.read_queued_records(
        outbox, requests.CREATE_PRODUCTS, "sku string"
    )
    plan = records_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"windowspecdefinition\(request#\d+, _range#", plan)
    expected_positions = [("long", n) for n in range(1, 501)] + [
        ("short", 1),
        ("short", 2),
    ]
    assert values(records_df, "file_name", "item_no", "sku") == [
        (f, n, str(n)) for f, n in expected_positions
    ]


def test_catalog_mirror_upserts_incrementally_and_applies_each_file_once(
    spark, make_books
):
    books = make_books(products=[(1, "a ", "Old")])
    rows = [
        *make_sheet_rows("1", "pos_update", [], [["A", None, "5"], ["N", "Too early"]]),
        *make_sheet_rows("2", "pos_create", [], [["n", "New", "1"], ["A", "Again"]]),
    ]
    feeds.upsert_catalog_mirror(make_df(spark, "sheet_rows", rows), books)
    rows += make_sheet_rows("3", "pos_update", [], [["N", None, "0"], ["a", "Renamed"]])
    feeds.upsert_catalog_mirror(make_df(spark, "sheet_rows", rows), books)

    assert values(books.read(feeds.CATALOG_MIRROR)) == [
        ("A", "Renamed", 5, None, "master", 2),
        ("N", "New", 0, None, "created", 1),
    ]
    ignored = values(books.read(feeds.IGNORED_RECORDS), "sku", "ignored")
    assert ignored == [("A", "already_present"), ("N", "unknown_sku")]
