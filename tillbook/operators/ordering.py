"""Skew-safe running totals and gapless row numbers that spread large groups across tasks."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.sources.scratch import materialize

HOT_GROUP_ROWS_CONFIG_KEY = "spark.tillbook.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 200_000

WindowAggregator = Callable[[str], Column]


def apply_with_skew_handling(
    transform: Callable[..., DataFrame],
    inputs: Sequence[DataFrame],
    keys: Sequence[str],
) -> DataFrame:
    """Run ``transform(*inputs, split=...)`` separately on hot keys and on all other keys.

    A key is hot if its row count across the inputs exceeds the configured limit for one task to
    sort. Detection reads only the key columns. Usually there are no hot keys, and ``transform``
    runs once with ``split=False``.
    """
    threshold = int(
        inputs[0].sparkSession.conf.get(
            HOT_GROUP_ROWS_CONFIG_KEY, str(DEFAULT_HOT_GROUP_ROWS)
        )
    )
    group_sizes = (
        union_by_name(*(df.select(*keys) for df in inputs)).groupBy(*keys).count()
    )
    hot_keys = group_sizes.filter(F.col("count") > threshold).drop("count")
    if hot_keys.isEmpty():
        return transform(*inputs, split=False)
    hot_keys = materialize(hot_keys)

    def filter_inputs(how: str) -> list[DataFrame]:
        return [lookup_join(df, hot_keys, keys, how) for df in inputs]

    return union_by_name(
        transform(*filter_inputs("left_anti"), split=False),
        transform(*filter_inputs("left_semi"), split=True),
    )


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    folds: Mapping[str, WindowAggregator],
    split: bool,
) -> DataFrame:
    """Replace each column in ``folds`` with its inclusive running aggregate within the group.

    Each aggregate must be able to merge its own partial results: ``F.sum``, ``F.min``, ``F.max``.
    Without ``split`` this is a plain window. With it, rows are range-partitioned evenly and each
    partition is seeded with the aggregate of the preceding ones. See ``apply_with_skew_handling``.
    """
    windowed = _apply_running_window(rows, keys, order, folds)
    if not split:
        return windowed

    # Range bounds are sampled, so materialize to ensure both plans see the same partitioning.
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_totals = partitioned.groupBy(*keys, "_range").agg(
        *(agg_func(name).alias(name) for name, agg_func in folds.items())
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = partition_totals.select(
        *keys,
        "_range",
        (F.count("*").over(preceding_window) > 0).alias("_carried"),
        *(
            agg_func(name).over(preceding_window).alias(name)
            for name, agg_func in folds.items()
        ),
    ).filter("_carried")
    seeded = _apply_running_window(
        union_by_name(partitioned, seed_rows),
        [*keys, "_range"],
        [F.desc_nulls_last("_carried"), *order],
        folds,
    )
    return seeded.filter(F.isnull("_carried")).select(
        *(
            F.col(field.name).cast(field.dataType.simpleString())
            for field in windowed.schema
        )
    )


def add_group_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number within each group, with skew handling."""
    add_running_count = partial(
        accumulate, keys=keys, order=order, folds={output_col: F.sum}
    )
    return apply_with_skew_handling(
        add_running_count, [rows.withColumn(output_col, F.lit(1))], keys
    )


def add_global_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a 1-based row number over all rows. The result is cheap to reuse.

    Rows are sorted across the cluster and materialized with their position in their partition.
    Only each partition's size and first id are collected to the driver, to compute its offset.
    """
    position_cols = {
        "_range": F.spark_partition_id(),
        output_col: F.monotonically_increasing_id(),
    }
    sorted_df = materialize(rows.orderBy(*order).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.count("*"), F.min(output_col)).collect()
    )
    if not partition_stats:
        return sorted_df.drop("_range").limit(0)

    offsets = [0] * (partition_stats[-1][0] + 1)
    next_number = 1
    for partition_id, row_count, first_id in partition_stats:
        offsets[partition_id] = next_number - first_id
        next_number += row_count
    offset = F.expr(f"array({', '.join(map(str, offsets))})[_range]")
    return sorted_df.withColumn(output_col, F.col(output_col) + offset).drop("_range")


def add_running_total(
    rows: DataFrame, order: Sequence[str], amount_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the inclusive running sum of the integer ``amount_col`` over all rows.

    As in ``add_global_row_number``, only per-partition totals are collected to the driver.
    """
    sorted_df = materialize(
        rows.orderBy(*order).withColumn("_range", F.spark_partition_id())
    )
    partition_totals = dict(
        sorted_df.groupBy("_range").agg(F.sum(amount_col)).collect()
    )
    offsets = [0]
    for partition_id in range(max(partition_totals, default=0)):
        offsets.append(offsets[-1] + partition_totals.get(partition_id, 0))
    offset = F.expr(f"array({', '.join(map(str, offsets))})[_range]")
    windowed = _apply_running_window(
        sorted_df.withColumn(output_col, F.col(amount_col)),
        ["_range"],
        order,
        {output_col: F.sum},
    )
    return windowed.withColumn(output_col, offset + F.col(output_col)).drop("_range")


def get_max_id(df: DataFrame, id_col: str) -> Column:
    """Return the highest id, or 0 if ``df`` is empty, as the offset for assigning new ids."""
    return F.lit(df.agg(F.max(id_col)).first()[0] or 0).cast("bigint")


def chunk_number(position: Column, chunk_size: int) -> Column:
    """Return the 1-based chunk number for a 1-based row ``position``."""
    return (F.call_function("div", position - 1, F.lit(chunk_size)) + 1).cast("int")


def _apply_running_window(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    folds: Mapping[str, WindowAggregator],
) -> DataFrame:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: agg_func(name).over(running_window) for name, agg_func in folds.items()}
    )
