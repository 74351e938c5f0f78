"""Stream files from a landing folder and commit each micro-batch exactly once."""

from collections.abc import Callable, Collection
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillbook.plans.upkeep import compact_recent
from tillbook.sources.books import Books, ConcurrentRunError, Run
from tillbook.sources.folders import read_files
from tillbook.sources.schemas import SCHEMAS, to_ddl
from tillbook.sources.scratch import materialize, scratch_scope

# Maximum attempts per batch when concurrent jobs keep committing first.
_MAX_ATTEMPTS = 5
# Each batch adds a folder to every table it writes. Compact small folders after this many batches.
_COMPACT_EVERY = 32


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land under ``folder``, using the schema of ``table``."""
    reader = spark.readStream.schema(to_ddl(SCHEMAS[table])).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def publish_batches(
    stream: DataFrame,
    books: Books,
    name: str,
    process_batch: Callable[[Run, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that applies ``process_batch`` to each micro-batch and commits it as one run.

    The batch ID is committed atomically with the run's tables, so a batch replayed after a crash is
    skipped. The checkpoint is stored in the books folder, as neither is usable without the other.
    ``every`` is the trigger interval, such as "1 minute". Without it the query stops once caught up.
    """

    def commit_if_new(run: Run, df: DataFrame, batch_id: int) -> None:
        if batch_id > run.last_batch(name):
            process_batch(run, df)
            run.publish({name: batch_id})

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(books.spark):
            # Compute even a replayed batch, since stateful operators save their state as they run.
            # Reading it back on the caller's session enables adaptive query execution.
            df = materialize(batch, books.spark)
            _run_with_conflict_retry(
                books, lambda run: commit_if_new(run, df, batch_id)
            )
        _compact_if_due(books, batch_id + 1)

    return _start(stream, books, name, handle_batch, every)


def publish_files(
    folder: str,
    pattern: str,
    books: Books,
    name: str,
    process_files: Callable[[Run, DataFrame], None],
    every: str | None = None,
    subfolders: Collection[str] | None = None,
) -> StreamingQuery:
    """Like ``publish_batches``, for files moved into a folder, in the ``read_files`` schema.

    Spark's file source lists files on the driver, keeps every path there, and skips empty files.
    Here the stream only provides triggers. On each trigger the executors list the folder, and an
    anti-join with the ``files_of_<name>`` table finds the new files. They are recorded there in the
    same run that processes them, so each file name is ingested exactly once, even after a crash.
    A trigger with no new files commits nothing.
    """
    log_table = f"files_of_{name}"

    def commit_new_files(run: Run, batch_id: int) -> int:
        processed = run.read(log_table) if run.has(log_table) else None
        files = materialize(
            read_files(books.spark, folder, pattern, subfolders, but=processed)
        )
        if files.select("entry").isEmpty():
            return 0
        run.append(
            log_table, files.select("entry", "size", "modified_at").hint("rebalance")
        )
        process_files(run, files)
        run.publish({log_table: batch_id})
        return len(run.folders(log_table)) + 1

    def poll_folder(_: DataFrame, batch_id: int) -> None:
        if n_writes := _run_with_conflict_retry(
            books, lambda run: commit_new_files(run, batch_id)
        ):
            _compact_if_due(books, n_writes)

    rate_stream = books.spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return _start(rate_stream, books, log_table, poll_folder, every)


def _run_with_conflict_retry(
    books: Books, operation: Callable[[Run], int | None]
) -> int | None:
    """Execute ``operation`` in a run, retrying in a new run if a concurrent job commits first."""
    for _ in range(_MAX_ATTEMPTS - 1):
        with suppress(ConcurrentRunError), books.begin() as run:
            return operation(run)
    with books.begin() as run:
        return operation(run)


def _compact_if_due(books: Books, n_batches: int) -> None:
    if n_batches % _COMPACT_EVERY == 0:
        # On a commit conflict, leave the folders for the next compaction.
        with suppress(ConcurrentRunError):
            compact_recent(books)


def _start(
    stream: DataFrame,
    books: Books,
    name: str,
    batch_handler: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{books.folder}/_progress/{name}")
        .trigger(**trigger)
        .foreachBatch(batch_handler)
        .start()
    )
