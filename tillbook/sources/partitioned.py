"""Tables partitioned by day, warehouse or similar, with partition-level reads and overwrites.

The requested partition values are collected to the driver first, so they must have low cardinality.
Unlike Spark's dynamic partition pruning, this needs no broadcast and never lists other partitions.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.books import Run

# Parquet skips pages of a sorted file using min/max statistics, so a lookup reads about this many rows.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 500}


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by ``column``, which is either computed by ``derive`` or already present.

    The table's initial rows are unpartitioned. Every read includes them until a rewrite moves them
    into partitions.
    """

    name: str
    column: str
    derive: Callable[[], Column] | None = None
    sort_by: Sequence[str] = ()

    def folders(self, run: Run, values: Collection | None) -> list[str]:
        """Return the active folders that may contain the partition values, or all of them for None."""
        if values is None:
            return run.folders(self.name)
        partitions = {"", *(f"{self.column}={value}" for value in values)}
        return [
            name
            for name in run.folders(self.name)
            if name.partition("/")[2] in partitions
        ]

    def read(self, run: Run, values: Collection | None) -> DataFrame:
        """Read all rows from the folders that may contain the partition values."""
        return run.read(self.name, self.folders(run, values))

    def read_for(self, run: Run, rows: DataFrame, value: Column | str) -> DataFrame:
        """Read the partitions matching ``value`` in ``rows``, or everything if none can be pruned."""
        can_prune = self.folders(run, []) != run.folders(self.name)
        return self.read(run, distinct_values(rows, value) if can_prune else None)

    def append(
        self,
        run: Run,
        rows: DataFrame,
        replacing: Collection[str] = (),
        options: Mapping[str, object] | None = None,
    ) -> None:
        """Append rows in few files per partition. Skewed partitions are split across tasks."""
        rows = rows.withColumn(self.column, self.derive()) if self.derive else rows
        if self.sort_by:
            rows = rows.orderBy(self.column, *self.sort_by)
            options = _SMALL_PAGE_OPTIONS | (options or {})
        else:
            rows = rows.hint("rebalance", self.column)
        run.append(self.name, rows, [self.column], options=options, replacing=replacing)

    def rewrite(
        self, run: Run, values: Collection, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the rows from ``read`` and overwrite them. No-op without values."""
        if values:
            self.append(
                run, transform(self.read(run, values)), self.folders(run, values)
            )

    def lay_out(self, run: Run) -> None:
        """Move all unpartitioned rows, including the initial ones, into their partitions."""
        if unpartitioned := self.folders(run, []):
            self.append(run, run.read(self.name, unpartitioned), unpartitioned)


def distinct_values(rows: DataFrame, value: Column | str) -> list:
    """Collect the distinct non-null values of a low-cardinality column, such as a date or master ID."""
    return rows.agg(F.collect_set(value)).first()[0]


def build_in_filter(column_name: str, values: Collection[int] | None) -> Column:
    """Build an IN predicate, always true for None. Uses SQL because ``isin`` is slow to build."""
    if not values:
        return F.lit(values is None)
    return F.expr(f"{column_name} in ({', '.join(f'{value:d}L' for value in values)})")
