"""Update stock balances incrementally as ledger movements arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.frames import union_by_name
from tillbook.operators.stock import STOCK_KEY, compute_stock_on_hand
from tillbook.sources.books import Books, Run
from tillbook.streaming.batches import publish_batches

BALANCES = "stock_balances"

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Compact the table after this many batches, dropping superseded rows to keep reads cheap.
_FOLD_AT = 16


def stream_stock_balances(
    movements: DataFrame,
    books: Books,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Write the balances updated by each micro-batch, for ``read_current_balances`` to read.

    Running totals are held in Spark's state store, one row per product and warehouse. State never
    expires, so back-dated movements always count. Use the RocksDB state store for a large catalogue.

    Every batch checkpoints all ``state_partitions``, however few movements it has, so about one per
    core is best. The count is fixed on first start and defaults to the number of shuffle partitions.
    """

    def process_batch(run: Run, updates: DataFrame) -> None:
        if len(folders := run.folders(BALANCES)) < _FOLD_AT:
            run.append(BALANCES, updates)
        else:
            run.append(
                BALANCES,
                _get_latest_balances(union_by_name(run.read(BALANCES), updates)),
                replacing=folders,
            )

    conf = movements.sparkSession.conf
    original_partitions = conf.get(_PARTITIONS_SETTING)
    conf.set(_PARTITIONS_SETTING, state_partitions or original_partitions)
    try:
        return publish_batches(
            compute_stock_on_hand(movements), books, BALANCES, process_batch, every
        )
    finally:
        conf.set(_PARTITIONS_SETTING, original_partitions)


def read_current_balances(books: Books) -> DataFrame:
    """Return the latest balance written by the stream for each product and warehouse."""
    return _get_latest_balances(books.read(BALANCES))


def _get_latest_balances(balances: DataFrame) -> DataFrame:
    measures = F.struct(*balances.drop(*STOCK_KEY).columns)
    latest = balances.groupBy(*STOCK_KEY).agg(
        F.max_by(measures, "n_movements").alias("latest")
    )
    return latest.select(*STOCK_KEY, "latest.*")
