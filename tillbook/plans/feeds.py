"""Queue point-of-sale (POS) API requests in an outbox for a separate sender to post.

The outbox is a ``Books`` folder. ``request_bodies`` stores each body as one JSON file,
``requests`` lists them, and ``request_items`` maps each record to its source sheet row. The
outbox logs processed files by name and kind, so each body is enqueued only once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators import product_feed, promotions, requests
from tillbook.operators.forms import (
    POS_CREATE,
    POS_UPDATE,
    PRODUCT,
    PROMOTION,
    FormLayout,
)
from tillbook.operators.requests import Endpoint
from tillbook.plans.intake import ImportBatch
from tillbook.session import submit_in_background
from tillbook.sources.books import Books, Receipt, Run
from tillbook.sources.partitioned import distinct_values
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import TableSource

REQUESTS = "requests"
REQUEST_BODIES = "request_bodies"
REQUEST_ITEMS = "request_items"
CATALOG_MIRROR = "pos_catalog"
IGNORED_RECORDS = "pos_catalog_ignored"

# Use RawLocalFileSystem so Hadoop does not write an unused checksum file per body on mounted disks.
_PLAIN_FILE_OPTIONS = {
    "compression": "none",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def enqueue_product_creations(sheets: DataFrame, outbox: Books) -> Receipt:
    """Enqueue one request per sheet of POS-only products. An invalid line rejects its file."""
    return _enqueue_product_sheets(sheets, outbox, POS_CREATE, requests.CREATE_PRODUCTS)


def enqueue_product_updates(sheets: DataFrame, outbox: Books) -> Receipt:
    """Enqueue one request of partial updates per sheet. Invalid lines are skipped individually."""
    return _enqueue_product_sheets(sheets, outbox, POS_UPDATE, requests.UPDATE_PRODUCTS)


def enqueue_imported_products(books: Books, outbox: Books) -> Receipt:
    """Enqueue one request of full records for each imported product file not yet enqueued."""
    with outbox.begin() as run:
        imported = books.read("imported_products").withColumn(
            "kind", F.lit(PRODUCT.kind)
        )
        new_products = run.unseen(imported, REQUEST_ITEMS, ["file_name", "kind"])
        _enqueue_records(
            run,
            new_products,
            PRODUCT,
            product_feed.build_full_record(),
            requests.CREATE_PRODUCTS,
        )
        return run.publish()


def enqueue_promotions(
    sheets: DataFrame,
    outbox: Books,
    run_date: date,
    title_prefix: str | None = None,
    *,
    retry: bool = False,
) -> Receipt:
    """Enqueue the promotions of accepted campaigns, at most 100 per request."""
    with outbox.begin() as run:
        batch = ImportBatch(run, sheets, PROMOTION, retry)
        campaigns = materialize(promotions.parse_campaigns(batch.sheets, run_date))
        batch.record(
            campaigns, promotions.build_campaign_rejections(batch.sheets, campaigns)
        )
        promotion_rows = promotions.build_promotions(
            batch.sheets, campaigns, run_date, title_prefix
        )
        _enqueue_records(
            run,
            promotion_rows,
            PROMOTION,
            promotions.build_promotion_record(),
            requests.CREATE_PROMOTIONS,
        )
        return run.publish()


def list_request_body_files(outbox: TableSource) -> DataFrame:
    """Return each queued ``request`` with its ``endpoint`` and the ``path`` of its body file."""
    files = requests.add_file_keys(outbox.read(REQUEST_BODIES)).drop("line").distinct()
    request_files = outbox.read(REQUESTS).join(files, list(requests.FILE_KEY))
    return request_files.select("request", "path", "endpoint", "n_records")


def read_queued_records(
    outbox: TableSource, endpoint: Endpoint, record_schema: str
) -> DataFrame:
    """Parse an endpoint's stored request bodies and join each record to its source sheet row."""
    endpoint_requests = outbox.read(REQUESTS).filter(F.col("endpoint") == endpoint.name)
    records = requests.parse_body_records(
        outbox.read(REQUEST_BODIES), endpoint_requests, endpoint, record_schema
    )
    return outbox.read(REQUEST_ITEMS).join(records, ["request", "item_no"])


def upsert_catalog_mirror(sheets: DataFrame, books: Books) -> Receipt:
    """Upsert creation and update sheets into the POS catalog mirror, in file name order.

    The mirror is initialized from the product master. ``books`` must not be the outbox, whose
    import log would mark the same files as already processed.
    """
    with books.begin() as run:
        is_first_run = not run.has(CATALOG_MIRROR)
        initial_mirror = product_feed.build_initial_mirror(run.read("products"))
        mirror = initial_mirror if is_first_run else run.read(CATALOG_MIRROR)
        creations, updates = (
            _ingest_product_sheets(run, sheets, layout)
            for layout in (POS_CREATE, POS_UPDATE)
        )
        flagged_records = materialize(
            product_feed.flag_ignored_records(creations, updates, mirror)
        )
        if is_first_run or not flagged_records.isEmpty():
            upserts = product_feed.compute_mirror_upserts(flagged_records, mirror)
            merged = mirror.join(upserts, "sku", "left_anti").unionByName(upserts)
            run.append(CATALOG_MIRROR, merged, replacing=run.folders(CATALOG_MIRROR))
        run.append(
            IGNORED_RECORDS,
            flagged_records.filter(F.isnotnull("ignored")).drop("place"),
        )
        return run.publish()


def _enqueue_product_sheets(
    sheets: DataFrame, outbox: Books, layout: FormLayout, endpoint: Endpoint
) -> Receipt:
    with outbox.begin() as run:
        lines = _ingest_product_sheets(run, sheets, layout)
        _enqueue_records(
            run, lines, layout, product_feed.build_sparse_record(), endpoint
        )
        return run.publish()


def _ingest_product_sheets(
    run: Run, sheets: DataFrame, layout: FormLayout
) -> DataFrame:
    """Log the layout's new files and their invalid lines, and return the lines to send."""
    batch = ImportBatch(run, sheets, layout)
    lines = materialize(product_feed.parse_feed_lines(batch.sheets, layout))
    rejected_files = product_feed.find_rejected_files(lines, layout)
    batch.record(
        batch.all_accepted(but=rejected_files), product_feed.filter_invalid_lines(lines)
    )
    return product_feed.filter_sendable_lines(lines, rejected_files)


def _enqueue_records(
    run: Run, lines: DataFrame, layout: FormLayout, record: Column, endpoint: Endpoint
) -> None:
    records = materialize(lines.select("file_name", "row_no", record.alias("record")))
    # Set the parallelism explicitly, or Spark would write thousands of small files from one task.
    num_partitions = run.spark.sparkContext.defaultParallelism
    bodies = requests.summarize_request_bodies(
        records, layout.kind, endpoint, num_partitions
    )
    line_counts_future = submit_in_background(
        run.spark, distinct_values, bodies, "n_lines"
    )
    request_items = requests.assign_records_to_requests(records, layout.kind, endpoint)

    folder_exprs = []
    for n_lines in line_counts_future.result() or [1]:
        matches_line_count = F.col("n_lines") == n_lines
        body_lines = requests.build_body_lines(
            request_items, bodies.filter(matches_line_count), endpoint, num_partitions
        )
        write_options = {"maxRecordsPerFile": n_lines, **_PLAIN_FILE_OPTIONS}
        folder = run.append(
            REQUEST_BODIES, body_lines, file_format="text", options=write_options
        )
        folder_exprs.append(F.when(matches_line_count, folder))
    run.append(
        REQUESTS,
        requests.assign_file_numbers(bodies).withColumn(
            "folder", F.coalesce(*folder_exprs)
        ),
    )
    run.append(REQUEST_ITEMS, request_items.drop("record"))
