"""Serialize point-of-sale request bodies to text lines and parse them back into records.

Each body is a single JSON document, split into one line per 10,000 records so that no cell holds
a large body in full. Bodies are padded with blank lines until the line count is a power of eight.
Bodies with the same line count share a folder, and the writer rolls over to a new file after
exactly that many lines. This gives each body its own file without the overhead of a folder per
body.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.ordering import chunk_number, add_group_row_number
from tillbook.sources.scratch import materialize

# Identifies a body's file in the outbox: output folder, writer task and file index within the task.
FILE_KEY = ("folder", "writer", "file_no")

_RECORDS_PER_LINE = 10_000
_BODY_PATH_PATTERN = r"/run=([^/]+)/part-(\d+)-[^/]+-c(\d+)\.txt\z"


@dataclass(frozen=True)
class Endpoint:
    """An endpoint's JSON envelope around the record array and its maximum records per request."""

    name: str
    before: str = ""
    after: str = ""
    batch_size: int = 2**31 - 1


CREATE_PRODUCTS = Endpoint("create_products", '{"products":', "}")
UPDATE_PRODUCTS = Endpoint("update_products", '{"products":', "}")
CREATE_PROMOTIONS = Endpoint("create_promotions", batch_size=100)


def assign_records_to_requests(
    records: DataFrame, kind: str, endpoint: Endpoint
) -> DataFrame:
    """Batch each file's records in ``row_no`` order, assigning a ``request`` and an ``item_no``."""
    position = F.col("place")
    batch_size = endpoint.batch_size
    numbered = add_group_row_number(records, ["file_name"], ["row_no"], "place")
    return numbered.withColumn("batch_no", chunk_number(position, batch_size)).select(
        *_request_columns(kind, endpoint),
        ((position - 1) % batch_size + 1).cast("int").alias("item_no"),
        F.lit(kind).alias("kind"),
        "file_name",
        "row_no",
        "batch_no",
        "record",
    )


def summarize_request_bodies(
    records: DataFrame, kind: str, endpoint: Endpoint, n_writers: int
) -> DataFrame:
    """Return one row per ``request`` with its ``n_records``, padded ``n_lines`` and ``writer``."""
    record_count = F.col("count")
    batch_size = endpoint.batch_size
    batch_numbers = F.explode(
        F.sequence(F.lit(1), chunk_number(record_count, batch_size))
    )
    n_records = F.least(
        record_count - (F.col("batch_no") - 1) * batch_size, F.lit(batch_size)
    )
    last_line_index = chunk_number(n_records, _RECORDS_PER_LINE) - 1
    octal_digits = F.when(
        last_line_index > 0, F.length(F.conv(last_line_index, 10, 8))
    ).otherwise(0)
    bodies = records.groupBy("file_name").count().withColumn("batch_no", batch_numbers)
    bodies = bodies.select(
        *_request_columns(kind, endpoint),
        n_records.alias("n_records"),
        F.pow(8, octal_digits).cast("int").alias("n_lines"),
    )
    return bodies.withColumn("writer", F.pmod(F.hash("request"), n_writers))


def assign_file_numbers(bodies: DataFrame) -> DataFrame:
    """Add ``file_no``, the zero-based index of each body's file within its writer's output."""
    writer_window = Window.partitionBy("n_lines", "writer").orderBy("request")
    return bodies.withColumn("file_no", F.row_number().over(writer_window) - 1)


def build_body_lines(
    batched_records: DataFrame, bodies: DataFrame, endpoint: Endpoint, n_writers: int
) -> DataFrame:
    """Serialize the given bodies to sorted ``line`` rows, with one partition per writer."""
    line_no = F.col("line_no")
    last_line_no = chunk_number(F.col("n_records"), _RECORDS_PER_LINE)
    items = lookup_join(
        batched_records.select("request", "item_no", "record"),
        bodies,
        "request",
        "inner",
    )
    items = items.withColumn(
        "line_no", chunk_number(F.col("item_no"), _RECORDS_PER_LINE)
    )
    sorted_records = F.sort_array(F.collect_list(F.struct("item_no", "record")))[
        "record"
    ]
    lines = items.groupBy(*bodies.columns, "line_no").agg(
        F.array_join(sorted_records, ",").alias("text")
    )
    text = F.concat(
        F.when(line_no == 1, f"{endpoint.before}[").otherwise(","),
        "text",
        F.when(line_no == last_line_no, f"]{endpoint.after}").otherwise(""),
    )
    n_padding_lines = F.when(
        line_no == last_line_no, F.col("n_lines") - last_line_no
    ).otherwise(0)
    padding = F.array_repeat(F.lit(""), n_padding_lines)
    padded_lines = F.posexplode(F.array_prepend(padding, text)).alias(
        "blank_no", "line"
    )
    output_lines = lines.select("writer", "request", "line_no", padded_lines)
    output_lines = output_lines.repartitionById(n_writers, F.col("writer"))
    return output_lines.sortWithinPartitions("request", "line_no", "blank_no").select(
        "line"
    )


def add_file_keys(lines: DataFrame) -> DataFrame:
    """Add the ``path`` and ``FILE_KEY`` columns of each line's input file."""
    folder, writer, file_no = (
        F.regexp_extract("path", _BODY_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    key_columns = dict(zip(FILE_KEY, (folder, writer.cast("int"), file_no.cast("int"))))
    return lines.withColumn("path", F.input_file_name()).withColumns(key_columns)


def parse_body_records(
    lines: DataFrame, bodies: DataFrame, endpoint: Endpoint, record_schema: str
) -> DataFrame:
    """Parse stored bodies into records with ``request``, ``item_no``, ``n_keys`` and their fields."""
    position = F.struct(F.input_file_block_start(), F.monotonically_increasing_id())
    lines = (
        add_file_keys(lines)
        .withColumn("position", position)
        .filter(F.col("line") != "")
    )

    def get_body_lines(selected_bodies: DataFrame) -> DataFrame:
        matched = lookup_join(lines, selected_bodies, FILE_KEY, "inner")
        return matched.select("request", "n_records", "position", "line")

    numbered = get_body_lines(bodies.filter("n_lines = 1")).withColumn(
        "line_no", F.lit(1)
    )
    if not (multiline := bodies.filter("n_lines > 1")).isEmpty():
        # Positions depend on the input splits, so materialize them before downstream plans use
        # them. Sort only the positions to avoid shuffling a large body's text into a single task.
        multiline = materialize(get_body_lines(multiline))
        line_numbers = add_group_row_number(
            multiline.select("request", "position"),
            ["request"],
            ["position"],
            "line_no",
        )
        numbered = union_by_name(
            numbered, multiline.join(line_numbers, ["request", "position"])
        )

    line = F.col("line")
    is_last = F.col("line_no") == chunk_number(F.col("n_records"), _RECORDS_PER_LINE)
    start = F.when(F.col("line_no") == 1, len(endpoint.before) + 1).otherwise(1)
    end = F.length(line) - F.when(is_last, len(endpoint.after) + 1).otherwise(0)
    json_array = F.concat(F.lit("["), line.substr(start + 1, end - start), F.lit("]"))
    fields = F.from_json(json_array, f"array<struct<{record_schema}>>").alias("fields")
    n_keys = F.transform(
        F.from_json(json_array, "array<map<string, string>>"), F.size
    ).alias("n_keys")
    records = numbered.select(
        "request", "line_no", F.posexplode(F.arrays_zip(fields, n_keys))
    )
    item_no = ((F.col("line_no") - 1) * _RECORDS_PER_LINE + F.col("pos") + 1).cast(
        "int"
    )
    return records.select(
        "request", item_no.alias("item_no"), "col.n_keys", "col.fields.*"
    )


def _request_columns(kind: str, endpoint: Endpoint) -> list[Column]:
    """Return the ``endpoint`` column and a ``request`` name unique to each file and ``batch_no``."""
    file_slug = F.substring(F.regexp_replace("file_name", "[^A-Za-z0-9.]+", "_"), 1, 60)
    file_name_hash = F.substring(F.sha2("file_name", 256), 1, 24)
    request_name = F.format_string(
        f"{endpoint.name}-{kind}-%s-%s-%06d", file_slug, file_name_hash, "batch_no"
    )
    return [F.lit(endpoint.name).alias("endpoint"), request_name.alias("request")]
