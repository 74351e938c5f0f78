"""Table maintenance jobs that improve read performance without changing query results."""

from collections.abc import Sequence
from itertools import groupby

from tillbook.plans import order_index, stockroom
from tillbook.plans.filing import DOCUMENT_REGISTER
from tillbook.plans.staging import ensure_staging_partitioned
from tillbook.sources.books import OPENING, Books, Receipt, Run
from tillbook.sources.files import SharedPath

# A folder this large justifies its own scan task, so it is only compacted on explicit request.
_LARGE_FOLDER_BYTES = 128 << 20

# Custom writers for tables whose layout involves more than a partition column.
_WRITERS = {
    order_index.STAGED_ORDERS.name: order_index.merge_entries,
    **{
        table.name: table.append
        for table in (DOCUMENT_REGISTER, *stockroom.STOCK_TABLES)
    },
}


def prepare_lookups(books: Books, staging: bool = True) -> Receipt:
    """Partition the opening tables so that small jobs read only the partitions they need.

    Aggregates the ledger into a balance snapshot, and partitions the cost layers by warehouse, the
    document register by document-number month and, if ``staging`` is set, the staged lines by day.
    This takes a one-time full scan. Subsequent jobs maintain the layout, and calling this again
    only refreshes the snapshot.
    """
    with books.begin() as run:
        stockroom.refresh_balance_snapshot(run)
        stockroom.COST_LAYERS.lay_out(run)
        DOCUMENT_REGISTER.lay_out(run)
        if staging:
            ensure_staging_partitioned(run)
        return run.publish()


def compact(books: Books, *tables: str) -> Receipt:
    """Compact the output of many small runs, such as streaming micro-batches, into a single run."""
    with books.begin() as run:
        for table in tables:
            _compact_writes(
                run, table, list(_group_folders_by_write(run, table).values())
            )
        return run.publish()


def compact_recent(books: Books) -> Receipt:
    """Compact each table's small writes since its last large write, which is not read."""
    with books.begin() as run:
        for table in run.formats():
            small_writes = []
            for write_id, folders in reversed(
                _group_folders_by_write(run, table).items()
            ):
                if (
                    SharedPath(books.spark, books.path(table, write_id)).size()
                    >= _LARGE_FOLDER_BYTES
                ):
                    break
                small_writes.append(folders)
            _compact_writes(run, table, small_writes)
        return run.publish()


def _group_folders_by_write(run: Run, table: str) -> dict[str, list[str]]:
    """Group a table's active folders by write id, oldest first, excluding the opening data."""
    writes = groupby(run.folders(table), lambda folder: folder.partition("/")[0])
    return {
        write_id: list(folders) for write_id, folders in writes if write_id != OPENING
    }


def _compact_writes(run: Run, table: str, writes: Sequence[list[str]]) -> None:
    # Skip text tables: each file is one document, and a shuffle would split or reorder its lines.
    if len(writes) < 2 or run.formats()[table] == "text":
        return
    folders = [folder for write in writes for folder in write]
    df = run.read(table, folders)
    if table in _WRITERS:
        _WRITERS[table](run, df, folders)
    else:
        partition_columns = sorted(
            {
                folder.split("/")[1].partition("=")[0]
                for folder in folders
                if "/" in folder
            }
        )
        df = df.hint("rebalance", *partition_columns)
        run.append(
            table, df, partition_columns, run.formats()[table], replacing=folders
        )
