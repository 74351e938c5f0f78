"""Scratch space for intermediate results, kept on shared storage to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that lasts until the current scope or the application ends."""
    parent = _scoped_folder.get() or _get_application_folder(
        spark, _get_shared_folder(spark)
    )
    return f"{parent}/{prefix}-{uuid4().hex}"


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique shared path that outlives all scratch scopes, for files that executors fetch."""
    return f"{_get_application_folder(spark, _get_shared_folder(spark))}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to scratch Parquet files and read it back, on ``read_session`` if given.

    Unlike a cache, the result survives executor loss, supports column pruning for each consumer,
    and has accurate size statistics that Spark can use to decide whether to broadcast it.
    """
    spark = read_session or df.sparkSession
    folder = new_scratch_path(spark, "step")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data materialized inside the block on exit, so that jobs do not fill the disk."""
    location = new_scratch_path(spark, "scope")
    folder = SharedPath(spark, location).make_temporary_folder()
    token = _scoped_folder.set(location)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _get_shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _get_application_folder(spark: SparkSession, shared_folder: str) -> str:
    location = f"{shared_folder.rstrip('/')}/tillbook-{uuid4().hex}"
    SharedPath(spark, location).make_temporary_folder()
    return location
