"""Incremental export of published rows to the accounting database."""

from collections.abc import Sequence

from tillbook.sources.books import OPENING, Books, Receipt
from tillbook.sources.database import Database, append_to_database
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.scratch import materialize


def export_new_rows_to_database(
    books: Books, table: str, key_cols: Sequence[str], database: Database, db_table: str
) -> Receipt:
    """Append the rows added to ``table`` since the last export to ``db_table``.

    Exported keys are logged in ``handed_over_<table>`` after the database write succeeds. An export
    that fails in between is repeated in full, so the database should enforce a unique constraint
    on ``key_cols``.
    """
    log_table = f"handed_over_{table}"
    with books.begin() as run:
        # The opening rows came from the database, so exclude them, even after a table rewrite.
        folders = run.folders(table)
        added_rows = run.read(table, [name for name in folders if name != OPENING])
        if books.opening and table in SCHEMAS and OPENING not in folders:
            opening_rows = books.opening.read(table)
            added_rows = added_rows.join(
                opening_rows, list(key_cols), "left_anti"
            ).select(added_rows.columns)
        new_rows = materialize(run.unseen(added_rows, log_table, key_cols))
        append_to_database(new_rows, database, db_table)
        run.append(log_table, new_rows.select(*key_cols))
        return run.publish()
