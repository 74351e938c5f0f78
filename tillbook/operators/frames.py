"""DataFrame join, union and projection helpers shared by the operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    No broadcast hint is used: Spark broadcasts the lookup table if it is under the size threshold,
    and otherwise splits skewed partitions. However, it skips that optimization when the join shares
    a shuffle with an upstream or downstream aggregation on the same key. Joining on an expression
    equivalent to the key forces a separate shuffle, and adds no cost to a broadcast join.
    """
    key_aliases = {key: f"_{key}" for key in ([on] if isinstance(on, str) else on)}
    conditions = (
        f"greatest({left}, {left}) = greatest({right}, {right})"
        for left, right in key_aliases.items()
    )
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(" and ".join(conditions)), how
    )
    return joined.drop(*key_aliases.values())


def union_by_name(df: DataFrame, *others: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown for expensive expressions.

    Spark pushes a filter below a projection by inlining the projected expressions, once per
    reference. It cannot push a filter below the generator that produces its inputs, so the columns
    are passed through one.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    computed = df.withColumn("_values", values).drop(*columns)
    return computed.select("*", F.inline(F.array("_values"))).drop("_values")
