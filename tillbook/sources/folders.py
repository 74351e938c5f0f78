"""Distributed listing and reading of directories that contain many small files.

Spark's built-in readers hold every path on the driver and skip zero-byte files. Here each directory
is listed by a task, the listing is materialized to shared storage, and a file is opened lazily,
only when its content is needed. This requires a file system that Arrow supports, such as a mounted
disk, HDFS, S3 or GCS. Other file systems fall back to Spark's reader, with the same result.
"""

from collections.abc import Collection, Iterator
from fnmatch import fnmatchcase

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.files import SharedPath
from tillbook.sources.scratch import materialize

_LISTING_SCHEMA = "path string, size bigint, modified_at timestamp"
_ROWS_PER_BATCH = 10_000
# Target bytes per task, and the estimated cost in bytes of opening a file.
_TASK_BYTES, _OPENING_BYTES = 128 << 20, 128 << 10


def read_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    subfolders: Collection[str] | None = None,
    but: DataFrame | None = None,
) -> DataFrame:
    """Return the ``path``, ``size``, ``modified_at`` and ``content`` of files matching a glob.

    Reads ``folder`` itself or, if ``subfolders`` is given, the subdirectories matching any of its
    globs. Names starting with a dot or an underscore are ignored, as are files added after the
    listing. The ``entry`` column holds each file's path relative to ``folder``; files whose
    ``entry`` appears in ``but`` are excluded.
    """

    def add_entry_and_filter(df: DataFrame) -> DataFrame:
        relative_path = F.substring_index("path", "/", -1 if subfolders is None else -2)
        df = df.withColumn("entry", relative_path)
        return df if but is None else df.join(but.select("entry"), "entry", "left_anti")

    if not (resolved := _resolve_filesystem(spark, folder)):
        return add_entry_and_filter(
            _read_files_with_spark(spark, folder, pattern, subfolders)
        )

    filesystem, root = resolved
    parent_dirs = spark.range(1, numPartitions=1).select(F.lit(root).alias("path"))
    parallelism = spark.sparkContext.defaultParallelism
    if subfolders is not None:
        parent_dirs = _list_children(
            parent_dirs, filesystem, fs.FileType.Directory, subfolders
        )
        parent_dirs = parent_dirs.repartition(parallelism, "path")
    listing = materialize(
        add_entry_and_filter(
            _list_children(parent_dirs, filesystem, fs.FileType.File, [pattern])
        )
    )
    estimated_bytes = listing.agg(F.sum(F.col("size") + _OPENING_BYTES)).first()[0] or 0

    @F.udf("binary", useArrow=False)
    def read_content(path: str) -> bytes:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()

    repartitioned = listing.repartition(
        max(parallelism, estimated_bytes // _TASK_BYTES), "path"
    )
    return repartitioned.withColumn("content", read_content("path"))


def executors_can_list(spark: SparkSession, folder: str) -> bool:
    """Return whether ``read_files`` can list this folder on the executors and open files lazily."""
    return _resolve_filesystem(spark, folder) is not None


def _resolve_filesystem(
    spark: SparkSession, folder: str
) -> tuple[fs.FileSystem, str] | None:
    try:
        filesystem, root = fs.FileSystem.from_uri(
            SharedPath(spark, folder).uri().replace("s3a:", "s3:")
        )
        return (
            (filesystem, root)
            if filesystem.get_file_info(root).type == fs.FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def _list_children(
    parent_dirs: DataFrame,
    filesystem: fs.FileSystem,
    file_type: fs.FileType,
    patterns: Collection[str],
) -> DataFrame:
    """List the immediate children of each ``path`` that match ``file_type`` and any pattern."""
    arrow_types = {
        "path": pa.string(),
        "size": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }

    def should_include(child: fs.FileInfo) -> bool:
        matches_pattern = any(
            fnmatchcase(child.base_name, pattern) for pattern in patterns
        )
        return (
            matches_pattern
            and child.type == file_type
            and not child.base_name.startswith((".", "_"))
        )

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parent in (path for batch in batches for path in batch["path"].to_pylist()):
            children = list(
                filter(
                    should_include, filesystem.get_file_info(fs.FileSelector(parent))
                )
            )
            for start in range(0, len(children), _ROWS_PER_BATCH):
                rows = (
                    (f.path, f.size, f.mtime)
                    for f in children[start : start + _ROWS_PER_BATCH]
                )
                yield pa.record_batch(list(zip(*rows)), pa.schema(arrow_types))

    return parent_dirs.select("path").mapInArrow(list_directories, _LISTING_SCHEMA)


def _read_files_with_spark(
    spark: SparkSession, folder: str, pattern: str, subfolders: Collection[str] | None
) -> DataFrame:
    """Read files with Spark's ``binaryFile`` source.

    Spark lists zero-byte files but never scans them, so they are recovered from its file listing.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", pattern)
    scan = reader.load(folder, recursiveFileLookup=subfolders is not None)
    jvm = spark._jvm
    uris = spark._jsparkSession.createDataset(
        jvm.scala.Predef.genericWrapArray(scan._jdf.inputFiles()).toSeq(),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    decoded_path = F.url_decode(F.replace("value", F.lit("+"), F.lit("%2B")))
    listed_files = DataFrame(uris.toDF(), spark).select(decoded_path.alias("path"))
    # Normalize the join key: the listing and the scan format URIs without a host differently.
    normalized_path = F.regexp_replace("path", r"\A(\w+):///", "$1:/").alias("path")
    scanned_files = scan.select(
        normalized_path,
        F.expr("length as size"),
        F.expr("modificationTime as modified_at"),
        "content",
    )
    empty_files = listed_files.select(normalized_path).join(
        scanned_files, "path", "left_anti"
    )
    empty_files = empty_files.withColumns({"size": F.lit(0), "content": F.lit(b"")})
    all_files = scanned_files.unionByName(empty_files, allowMissingColumns=True)
    if subfolders is None:
        return all_files
    dir_names = SharedPath(spark, folder).subfolders()
    matching_dirs = [
        name
        for name in dir_names
        if any(fnmatchcase(name, glob) for glob in subfolders)
    ]
    return all_files.filter(
        F.split_part("path", F.lit("/"), F.lit(-2)).isin(matching_dirs)
    )
