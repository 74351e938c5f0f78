"""Track each table's last assigned id in a single-row counter table to avoid full scans."""

from pyspark.sql import functions as F

from tillbook.sources.books import Run


def get_last_id(run: Run, table: str, column: str) -> int:
    """Return the id published by ``record_last_id``, falling back to the table's maximum, or 0."""
    if run.has(_counter_name(table)):
        return run.read(_counter_name(table)).first()[0]
    return (run.read(table).agg(F.max(column)).first()[0] or 0) if run.has(table) else 0


def record_last_id(run: Run, table: str, last_id: int) -> None:
    """Record the last assigned id, to be published with the rows. Call once per run and table."""
    run.note(
        _counter_name(table),
        run.spark.range(last_id, last_id + 1, numPartitions=1),
        replace=True,
    )


def _counter_name(table: str) -> str:
    return f"last_id_of_{table}"
