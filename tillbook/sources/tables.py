"""Read the input tables from a folder of Parquet datasets."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.schemas import SCHEMAS, to_ddl


class TableSource(Protocol):
    """Interface for reading tables by name from the input tables, the books, a run or its result."""

    def read(self, table: str) -> DataFrame:
        """Return ``table`` as a DataFrame."""


@dataclass(frozen=True)
class Tables:
    """A folder with one ``<table>.parquet`` file or directory per table."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema, which avoids a schema inference job."""
        return self.spark.read.schema(to_ddl(SCHEMAS[table])).parquet(self.path(table))

    def path(self, table: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{table}.parquet"


def conform_to_table(
    df: DataFrame, table: str, extra_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform to an input table's schema plus ``extra_columns``, filling missing columns with null."""
    return conform_to_schema(df, {**SCHEMAS[table], **(extra_columns or {})})


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast exactly the given columns, filling missing ones with null."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"cast({name if name in existing_columns else 'null'} as {data_type}) as {name}"
            for name, data_type in columns.items()
        )
    )


def repartition_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores when its rows are expensive to decode.

    JSON and XML compress so well that a single input split can take minutes to parse. A scan that
    already has enough partitions is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
