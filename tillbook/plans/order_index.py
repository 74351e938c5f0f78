"""The ``staged_orders`` index: the ids, days and versions of all staged orders.

A load must detect duplicates of any age, so this table grows without bound and is optimized for
point lookups. It is partitioned and sorted by a hash of the order id, with a Bloom filter on that
hash. A small load opens only the buckets for its own ids, and reads rows only where a Bloom filter
reports a match. New orders therefore normally require no row reads.

Each write picks a bucket count based on its size, so a micro-batch adds a single file. A bucket
number is a 1 bit followed by the leading bits of the hash, so a lookup does not need to know how
many buckets each write used.
"""

import math
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.sources.books import Run
from tillbook.sources.partitioned import PartitionedTable, build_in_filter
from tillbook.sources.tables import conform_to_schema

STAGED_ORDERS = PartitionedTable("staged_orders", "_bucket", sort_by=["id_hash"])

PROBE_LIMIT_CONF = "spark.tillbook.probedOrders"
DEFAULT_PROBE_LIMIT = 10_000

# The version columns are null for the opening orders, which predate all landed pages.
_INDEX_COLUMN_TYPES = {
    "order_id": "string",
    "order_day": "date",
    "modified_at": "timestamp_ntz",
    "response_id": "bigint",
    "order_no": "int",
}
_ID_HASH = "shiftrightunsigned(xxhash64(order_id), 1)"
_HASH_BITS = 63
_MAX_BUCKET_BITS = 12
_BROADCAST_HASHES = 2_000_000
# Each filter is probed with every id in a load, so the per-id false positive rate must be very low.
_BLOOM_FILTER_FPP = 1e-7


def entries_for(run: Run, orders: DataFrame) -> DataFrame:
    """Return a superset of the index entries that match an ``order_id`` in ``orders``.

    A load larger than ``spark.tillbook.probedOrders`` would match most Bloom filters, so it scans
    the index instead, with a broadcast semi-join if its hashes are few enough to broadcast.
    """
    if not run.has(STAGED_ORDERS.name):
        return _to_index_entries(run.read("order_lines"))
    probe_limit = int(run.spark.conf.get(PROBE_LIMIT_CONF, str(DEFAULT_PROBE_LIMIT)))
    lookup_keys = orders.selectExpr(f"{_ID_HASH} as id_hash")
    hashes = [row.id_hash for row in lookup_keys.take(probe_limit + 1)]
    if len(hashes) > probe_limit:
        entries = run.read(STAGED_ORDERS.name)
        if lookup_keys.count() <= _BROADCAST_HASHES:
            entries = entries.join(F.broadcast(lookup_keys), "id_hash", "left_semi")
        return entries.select(*_INDEX_COLUMN_TYPES)
    prefix_lengths = range(_MAX_BUCKET_BITS + 1)
    buckets = {
        (1 << bits) + (id_hash >> _HASH_BITS - bits)
        for id_hash in hashes
        for bits in prefix_lengths
    }
    return (
        STAGED_ORDERS.read(run, buckets)
        .filter(build_in_filter("id_hash", set(hashes)))
        .select(*_INDEX_COLUMN_TYPES)
    )


def ensure_index(run: Run) -> None:
    """Build the index from the opening orders if it does not exist. Call before adding orders."""
    if not run.has(STAGED_ORDERS.name):
        opening_lines = run.read("order_lines")
        append_index_entries(run, opening_lines, opening_lines.count())


def append_index_entries(run: Run, orders: DataFrame, count: int) -> None:
    """Index the given orders or order lines. ``count`` is the approximate number of orders."""
    _write_index_entries(run, _to_index_entries(orders).distinct(), count)


def merge_entries(run: Run, entries: DataFrame, replacing: Collection[str]) -> None:
    """Compact the entries of the ``replacing`` folders into one, rebucketed for their row count."""
    _write_index_entries(run, entries, entries.count(), replacing)


def _to_index_entries(orders: DataFrame) -> DataFrame:
    return conform_to_schema(
        orders.withColumn("order_day", F.to_date("order_date")), _INDEX_COLUMN_TYPES
    )


def _write_index_entries(
    run: Run, entries: DataFrame, count: int, replacing: Collection[str] = ()
) -> None:
    # Bucket count and bucket size both grow with the square root of the row count.
    bucket_bits = min((math.isqrt(count) // 32).bit_length(), _MAX_BUCKET_BITS)
    bucket = F.shiftright("id_hash", _HASH_BITS - bucket_bits) + (1 << bucket_bits)
    bloom_filter_options = {
        "parquet.enable.dictionary#id_hash": False,
        "parquet.bloom.filter.enabled#id_hash": True,
        "parquet.bloom.filter.expected.ndv#id_hash": (count >> bucket_bits) + 16,
        "parquet.bloom.filter.fpp#id_hash": _BLOOM_FILTER_FPP,
        "parquet.bloom.filter.max.bytes": 16 << 20,
    }
    bucketed_entries = entries.withColumn("id_hash", F.expr(_ID_HASH)).withColumn(
        "_bucket", bucket
    )
    STAGED_ORDERS.append(run, bucketed_entries, replacing, bloom_filter_options)
