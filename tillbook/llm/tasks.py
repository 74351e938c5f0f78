"""Helpers for running Arrow and NumPy code on executors in bounded-size chunks.

Functions passed to these helpers must return their columns in the order of the declared schema.
"""

import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook.llm.frames import with_struct_fields
from tillbook.llm.texts import find_run_starts
from tillbook.operators.frames import union_by_name
from tillbook.sources.files import SharedPath
from tillbook.sources.scratch import new_persistent_path

Columns = Sequence[pa.Array | np.ndarray | list]

CHUNK_SIZE = 2 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 8_000_000


def iter_chunk_slices(
    values: pa.Array | pa.ChunkedArray, size: int = CHUNK_SIZE
) -> Iterator[slice]:
    """Slice a string or list array into chunks of about ``size`` bytes or elements.

    A value is never split across chunks.
    """
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    chunk_ids = np.cumsum(length_func(values).fill_null(0).to_numpy() + 1) // size
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def column(table: pa.Table, name: str) -> pa.Array:
    """Return a table column as a single contiguous array."""
    return table[name].combine_chunks()


def map_values(
    df: DataFrame,
    input_col: Column,
    func: Callable[..., Columns],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Add the columns that ``func`` computes from a string or list column, one value per row.

    The matching rows of the ``beside`` columns are passed to ``func`` as extra arguments.
    """
    arrow_schema = _prepare_arrow_task(df, schema)

    def run(*batch: pa.Array) -> pa.Array:
        inputs = (
            [array[chunk] for array in batch]
            for chunk in iter_chunk_slices(batch[0], chunk_size)
        )
        results = (_to_record_batch(func(*arrays), arrow_schema) for arrays in inputs)
        return pa.concat_arrays([result.to_struct_array() for result in results])

    return with_struct_fields(
        df, F.arrow_udf(run, StructType.fromDDL(schema))(input_col, *beside)
    )


def map_texts(
    texts_df: DataFrame,
    func: Callable[[pa.Array, pa.Array], Columns],
    schema: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Map the ``id`` and ``text`` columns of each chunk of documents to any number of rows."""
    arrow_schema = _prepare_arrow_task(texts_df, schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_gc_once()
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], chunk_size):
                yield _to_record_batch(
                    func(batch["id"][chunk], batch["text"][chunk]), arrow_schema
                )

    return texts_df.select("id", "text").mapInArrow(run, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[Columns]],
    schema: str,
    gather_bytes: int = 0,
) -> DataFrame:
    """Map each batch to any number of output batches, streaming each one as it is produced.

    Input batches smaller than ``gather_bytes`` are first coalesced with the batches that follow.
    """
    arrow_schema = _prepare_arrow_task(df, schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_gc_once()
        batches = _coalesce_batches(batches, gather_bytes)
        return (
            _to_record_batch(result, arrow_schema)
            for batch in batches
            for result in func(batch)
        )

    return df.mapInArrow(run, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
    num_groups: int | None = None,
) -> DataFrame:
    """Map each group to any number of rows. The caller must bound the group size.

    Keys must be integers. Groups are sliced from a sorted stream because ``applyInArrow`` opens
    an Arrow stream per group, which costs more than processing a small group. If ``num_groups``
    is given, the key must be in ``[0, num_groups)`` and ``repartition_round_robin`` is used.
    """

    def apply_per_group(table: pa.Table, groups: list[slice]) -> Iterator[Columns]:
        return (func(table[group]) for group in groups)

    return map_small_groups(df, keys, apply_per_group, schema, num_groups)


def map_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, list[slice]], Iterable[Columns]],
    schema: str,
    num_groups: int | None = None,
    gather_bytes: int = 0,
) -> DataFrame:
    """Like ``map_groups``, but pass ``func`` a table of complete groups and a slice for each."""
    arrow_schema = _prepare_arrow_task(df, schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _freeze_gc_once()
        for table, groups in _iter_complete_groups(
            _coalesce_batches(batches, gather_bytes), keys
        ):
            results = [result for result in func(table, groups) if len(result[0])]
            if results:
                yield _to_record_batch(
                    [_concat_arrays(arrays) for arrays in zip(*results)], arrow_schema
                )

    df = (
        repartition_round_robin(df, *keys, num_groups)
        if num_groups
        else df.repartition(*keys)
    )
    return df.sortWithinPartitions(*keys).mapInArrow(run, schema)


def repartition_round_robin(df: DataFrame, key: str, num_groups: int) -> DataFrame:
    """Assign groups to partitions round-robin by an ``int`` key in ``[0, num_groups)``.

    This avoids the skew that hash partitioning causes with a few large groups.
    """
    num_partitions = min(
        num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return df.repartitionById(num_partitions, F.col(key))


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Map each cogroup to any number of rows, skipping keys that are missing from either side."""
    arrow_schema = _prepare_arrow_task(left, schema)

    def run(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        if not left_group.num_rows or not right_group.num_rows:
            return arrow_schema.empty_table()
        return pa.Table.from_batches(
            [_to_record_batch(func(left_group, right_group), arrow_schema)]
        )

    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(run, schema)


def map_with_build_side(
    build_df: DataFrame,
    probe_df: DataFrame,
    key: str,
    num_groups: int,
    make_probe_func: Callable[
        [pa.Table], Callable[[pa.RecordBatch], Iterable[Columns]]
    ],
    schema: str,
) -> DataFrame:
    """Stream batches of ``probe_df`` against the buffered ``build_df`` rows with the same key.

    Keys are ``int`` values in ``[0, num_groups)``. The caller must bound the number of build rows
    per key; the probe side can be any size.
    """
    arrow_schema = _prepare_arrow_task(build_df, schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group = build_batches = probe_func = None
        for batch in batches:
            sort_keys = (
                2 * batch[key].to_numpy().astype(np.int64) + batch["_passes"].to_numpy()
            )
            for start, stop in pairwise([*find_run_starts(sort_keys), len(batch)]):
                group, is_probe = divmod(sort_keys[start], 2)
                if group != current_group:
                    current_group, build_batches, probe_func = group, [], None
                if not is_probe:
                    build_batches.append(batch[start:stop])
                elif build_batches:
                    probe_func = probe_func or make_probe_func(
                        pa.Table.from_batches(build_batches)
                    )
                    yield from (
                        _to_record_batch(result, arrow_schema)
                        for result in probe_func(batch[start:stop])
                    )

    df = union_by_name(
        build_df.withColumn("_passes", F.lit(0)),
        probe_df.withColumn("_passes", F.lit(1)),
    )
    return (
        repartition_round_robin(df, key, num_groups)
        .sortWithinPartitions(key, "_passes")
        .mapInArrow(run, schema)
    )


def map_partitions(
    df: DataFrame, func: Callable[[Iterable[pa.RecordBatch]], Columns], schema: str
) -> DataFrame:
    """Reduce each partition's batches to a few partial-aggregate rows for Spark to combine."""
    arrow_schema = _prepare_arrow_task(df, schema)
    return df.mapInArrow(
        lambda batches: iter([_to_record_batch(func(batches), arrow_schema)]), schema
    )


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    pending, pending_bytes = [], 0
    for batch in batches:
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= min_bytes:
            batch = pa.concat_batches(pending) if len(pending) > 1 else batch
            pending = []
            pending_bytes = 0
            yield batch
    if pending:
        yield pa.concat_batches(pending)


def _iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, list[slice]]]:
    """Yield tables of complete groups, along with the slice of each group.

    The last group of a batch is buffered because it may continue in the next batch.
    """
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        key_values = np.column_stack([table[key].to_numpy() for key in keys])
        starts = [
            0,
            *(
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            ).tolist(),
        ]
        if len(starts) > 1:
            yield table[: starts[-1]], [slice(*bounds) for bounds in pairwise(starts)]
        pending = table[starts[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending), [slice(0, sum(map(len, pending)))]


def _concat_arrays(
    arrays: Sequence[pa.Array] | Sequence[np.ndarray],
) -> pa.Array | np.ndarray:
    return (
        pa.concat_arrays(arrays)
        if isinstance(arrays[0], pa.Array)
        else np.concatenate(arrays)
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)


def _prepare_arrow_task(df: DataFrame, schema: str) -> pa.Schema:
    spark = df.sparkSession
    _ship_package(spark)
    # Cap the batch size because several copies of each batch are held off-heap. Spark reads this
    # limit at execution time, so it cannot be scoped to a single plan. It does not affect results,
    # and a value set by the caller takes precedence.
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def _freeze_gc_once() -> None:
    """Exclude existing objects, mostly module state, from garbage collection, once per worker.

    Workers run a collection after every task, and scanning these objects costs more than a short
    task does.
    """
    gc.collect()
    gc.freeze()


@cache
def _ship_package(spark: SparkSession) -> None:
    """Zip this package and distribute it so that executors can import it.

    Skipped when running from an archive, which Spark has already distributed.
    """
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{new_persistent_path(spark, 'code')}.zip"
    SharedPath(spark, zip_path).write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
