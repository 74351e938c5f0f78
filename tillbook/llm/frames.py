"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.driver_memory import release_driver_memory
from tillbook.operators.frames import union_by_name
from tillbook.sources.files import SharedPath
from tillbook.sources.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PLAIN_PARQUET_OPTIONS = {
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}

_use_plain_parquet: ContextVar[bool] = ContextVar("writes_plainly", default=False)


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared scratch storage and delete its upstream shuffle files.

    The shuffle files are not needed after the write, but Spark would keep them until its next
    garbage collection, so a multi-step job would need disk space for all its shuffles at once.
    Driver memory held by earlier steps is also released periodically.
    """
    return written(rows, new_scratch_path(rows.sparkSession, "step"))


@contextmanager
def briefly_checkpointed(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary checkpoint that is deleted on exit. Checkpoints derived from it remain."""
    path = new_scratch_path(rows.sparkSession, "brief")
    temp_dir = SharedPath(rows.sparkSession, path).make_temporary_folder()
    try:
        yield written(rows, f"{path}/rows")
    finally:
        temp_dir.remove()


@contextmanager
def writing_digests() -> Iterator[None]:
    """Disable Parquet dictionaries and statistics in this context; they do not benefit digests."""
    token = _use_plain_parquet.set(True)
    try:
        yield
    finally:
        _use_plain_parquet.reset(token)


def apply_in_passes(
    rows: DataFrame,
    key: str,
    num_passes: int,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to one hash bucket of keys at a time to limit shuffle disk usage."""
    pass_id = assign_pass(key, num_passes)
    return union_by_name(
        *(
            checkpoint_to_parquet(transform(rows.filter(pass_id == i)))
            for i in range(num_passes)
        )
    )


def assign_pass(key: Column | str, num_passes: int) -> Column:
    """Return a key's pass number, salted to be independent of other ``hash_bucket`` assignments."""
    return hash_bucket(num_passes, F.lit("pass"), key)


def keeping_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to checkpoint its result and delete its intermediate tables."""

    @wraps(operator)
    def wrapper(rows: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        result_path = new_scratch_path(rows.sparkSession, "result")
        with scratch_scope(rows.sparkSession):
            return written(operator(rows, *args, **kwargs), result_path)

    return wrapper


def named(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def sanitize_text(name: str) -> Column:
    """Cast to string, mapping null to an empty string and invalid UTF-8 to U+FFFD."""
    return F.make_valid_utf8(F.coalesce(named(name).cast("string"), F.lit("")))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim the result."""
    return F.trim(
        F.regexp_replace(text, r"(?:[\x09-\x0D]| [\x09-\x0D ])[\x09-\x0D ]*+", " ")
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluated once. Spark would recompute it in array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is expanded by a generator so that downstream filters do not cause recomputation.
    """
    new_columns = F.inline(F.array(struct_col))
    new_names = {name.lower() for name in rows.select(new_columns).columns}
    return rows.select(
        *(named(name) for name in rows.columns if name.lower() not in new_names),
        new_columns,
    )


def deduplicate_by_id(rows: DataFrame, id_column: str, *rank_by: str) -> DataFrame:
    """Keep the row with the greatest ``rank_by`` values per id. Rows with a null id are all kept.

    Ids are usually unique, so check that first: it reads only the id column and avoids shuffling
    full rows.
    """
    key = named(id_column)
    if rows.agg(F.count(key) == F.count_distinct(key)).first()[0]:
        return rows
    row_alias = temp_column_name()
    max_row = F.max_by(F.struct("*"), F.struct(*map(named, rank_by))).alias(row_alias)
    deduplicated = (
        rows.filter(key.isNotNull()).groupBy(key).agg(max_row).select(f"{row_alias}.*")
    )
    return deduplicated.union(rows.filter(key.isNull()))


def select_unique_texts(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select non-null ``id`` and ``text`` columns, plus any extra columns, deduplicated by id."""
    deduplicated = deduplicate_by_id(docs, id_column, text_column).filter(
        named(id_column).isNotNull()
    )
    return deduplicated.select(
        named(id_column).cast("bigint").alias("id"),
        sanitize_text(text_column).alias("text"),
        *extra_columns,
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, which stays exact for values beyond double precision."""
    return F.call_function("div", dividend, F.lit(divisor))


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash keys uniformly into ``[0, num_buckets)``. The result is deterministic across retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def written(rows: DataFrame, path: str) -> DataFrame:
    """Like ``checkpoint_to_parquet``, but write to ``path``, which must not already exist."""
    spark = rows.sparkSession
    options = _PLAIN_PARQUET_OPTIONS if _use_plain_parquet.get() else {}
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.options(**options).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    release_driver_memory(spark)
    return spark.read.schema(rows.schema).parquet(path)
