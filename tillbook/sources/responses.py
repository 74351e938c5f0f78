"""Read and parse point-of-sale API responses from a landing table or a folder of page files."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.sources.folders import read_files
from tillbook.sources.tables import conform_to_table

HTTP_OK = 200
PAGE_FILE_GLOB = "*.json"

_END_SENTINEL = "tillbook: end of body"
_PAGE_FILE_PATTERN = r"\A([0-9]+)(?:-([0-9]+)-([0-9]+))?\.json\z"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches numbers whose text survives a round trip through a variant unchanged.
_PLAIN_NUMBER_PATTERN = r"(?:0|-?[1-9]\d{0,17}+(?:\.\d{0,17}[1-9])?)[\s,}]"


def parse_bodies(responses: DataFrame, schema: str) -> DataFrame:
    """Parse ``body`` with ``schema`` into ``content``, null unless it is one complete JSON object.

    A type mismatch nulls only the affected value. Bodies are parsed as ``variant`` because
    ``from_json`` reads numbers in string fields as doubles, which loses precision. Both parsers
    stop after the first JSON value, so a sentinel is appended to detect trailing content.
    """
    # Keep the last value of a duplicate key, as other JSON parsers do, instead of rejecting the body.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    body = _quote_numeric_values(F.col("body"), re.findall(r"(\w+) string", schema))
    with_sentinel = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(f',"{_END_SENTINEL}"]'))
    )
    is_complete = F.try_variant_get("marked", "$[1]", "string") == _END_SENTINEL
    content = F.when(
        is_complete, F.try_variant_get("marked", "$[0]", f"struct<{schema}>")
    )
    return (
        responses.withColumn("marked", with_sentinel)
        .withColumn("content", content)
        .drop("marked")
    )


def read_page_files(
    spark: SparkSession, folder: str, days: Collection[date] | None = None
) -> DataFrame:
    """Read order page files into the ``pos_responses`` schema, optionally only for ``days``.

    The layout is ``request_day=<yyyy-MM-dd>/<response id>[-<fetch id>-<page no>].json``. Response
    IDs increase in arrival order and break ties between versions of an order. An empty file has a
    null body. A misnamed file gets a negative ID and a ``file_flaw`` that sends it to quarantine.
    """
    return files_to_pages(
        read_files(spark, folder, PAGE_FILE_GLOB, get_day_folder_globs(days))
    )


def get_day_folder_globs(days: Collection[date] | None) -> list[str]:
    """Return glob patterns for the page subfolders of the given days, or of all days for None."""
    return [f"request_day={day}" for day in (["*"] if days is None else days)]


def files_to_pages(files: DataFrame) -> DataFrame:
    """Convert the ``read_files`` output for a page folder to the ``pos_responses`` schema."""
    day = F.regexp_extract("path", r"/request_day=([^/]+)/[^/]+\z", 1)
    files = files.select(
        F.substring_index("path", "/", -1).alias("name"),
        day.try_cast("date").alias("request_day"),
        F.col("modified_at").alias("received_at"),
        F.when(F.col("size") > 0, F.col("content").cast("string")).alias("body"),
    )
    response_id, fetch_id, page_no = (
        F.regexp_extract("name", _PAGE_FILE_PATTERN, group).try_cast("bigint")
        for group in (1, 2, 3)
    )
    fallback_id = F.xxhash64("request_day", "name").bitwiseOR(-(2**63))
    pages = files.withColumns(
        {
            "response_id": F.coalesce(response_id, fallback_id),
            "endpoint": F.lit("orders"),
            "fetch_id": fetch_id,
            "page_no": page_no,
            "http_status": F.lit(HTTP_OK),
            "file_flaw": F.when(
                response_id.isNull(), F.concat(F.lit("misnamed: "), "name")
            ),
        }
    )
    return conform_to_table(pages, "pos_responses", {"file_flaw": "string"})


def _quote_numeric_values(body: Column, string_keys: list[str]) -> Column:
    """Quote the numeric values of ``string_keys`` that parsing would normalize, such as 1.50.

    Quotes inside a JSON string are always escaped, so a quoted word before a colon is always a key.
    """
    colon = r"\s*+:\s*+"
    needs_quotes = rf'(?=\w++"{colon}(?!{_PLAIN_NUMBER_PATTERN})[-\d])'
    key_pattern = "|".join(dict.fromkeys(string_keys))
    return F.regexp_replace(
        body, f'("{needs_quotes}(?:{key_pattern})"{colon})({_NUMBER_PATTERN})', '$1"$2"'
    )
