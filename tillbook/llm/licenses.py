"""Detect licenses by the digest of their canonical form.

Canonicalization follows the SPDX matching guidelines: it ignores case, whitespace, punctuation,
comment markers, list numbering, copyright lines and equivalent spellings. Any other edit changes
the digest, so a modified license never matches the original.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.frames import evaluate_once, named, sanitize_text
from tillbook.llm.license_texts import LONG_LICENSE_DIGESTS, iter_license_texts
from tillbook.operators.frames import lookup_join

# Maps each spelling variant to its canonical spelling.
EQUIVALENT_SPELLINGS = {
    "&": " and ",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "centre": "center",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "non-": "non",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "per cent": "percent",
    "programme": "program",
    "recognis": "recogniz",
    "sub-licens": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
}

_LINE_START_PATTERN = r"\n[^\p{L}\p{N}\n©]*+"
_COPYRIGHT_PATTERN = r"(?i:copyright:? *+(?:\(c\)|©|\d{4}|[<\[{]y)|c\) *+\d{4}|©)"
_COPYRIGHT_LINE_PATTERN = _COPYRIGHT_PATTERN + r"[^\n]*+"
# Match up to the next capitalized sentence, skipping initials, plus any "All rights reserved".
_COPYRIGHT_SENTENCE_PATTERN = (
    _COPYRIGHT_PATTERN
    + r"[^\n]*?(?<![ .]\p{L})[.;] ++(?=\p{Lu})(?i:all rights reserved[.;] ++(?=\p{L}))?"
)
_LIST_NUMBER_PATTERN = r"(?:\d\d?|[a-h]|i{1,3}|iv)[.)][ \t]"
_MAX_BROADCAST_LICENSES = 100_000


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Load short licenses, standard notices and one-line statements as ``license`` and ``text``."""
    license_ids, texts = zip(*iter_license_texts())
    return spark.createDataFrame(pa.table({"license": license_ids, "text": texts}))


def read_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of text files, each named after its license, such as the SPDX list."""
    license_id = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(path, wholetext=True)
    return files.select(license_id.alias("license"), F.col("value").alias("text"))


def compute_license_digests(licenses: DataFrame) -> DataFrame:
    """Return each ``license`` with the byte ``size`` and ``digest`` of its canonical text."""
    canonical = licenses.select(
        "license", _join_lines(canonicalize_lines(sanitize_text("text"))).alias("form")
    )
    return canonical.filter("form != ''").select(
        "license",
        F.octet_length("form").alias("size"),
        F.sha2("form", 256).alias("digest"),
    )


def scan_licenses(
    docs: DataFrame,
    known: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against the ``known`` licenses.

    Returns the id, the SHA-256 ``digest`` of the canonical text, the ``license`` that matches the
    full text (or null), and the sorted ``licenses`` matched at any of the three levels. If several
    licenses have the same canonical text, the first by name is used. ``known`` defaults to
    ``load_builtin_licenses`` plus the common long licenses, which are stored only as digests.

    Texts are never truncated, and text following a copyright sentence on the same line is scanned
    too. Null text is treated as empty and matches nothing. Rows are deduplicated by id (including
    null) and digest. Other columns are ignored, and empty input produces an empty result.
    """
    known = (
        _get_builtin_digests(docs.sparkSession)
        if known is None
        else compute_license_digests(known)
    )
    known = known.groupBy(F.col("digest").alias("key"), "size").agg(
        F.min("license").alias("found")
    )
    known_count, known_sizes = known.agg(F.count("*"), F.collect_set("size")).first()

    def hash_segments(lines: Column) -> Column:
        paragraphs = F.transform(F.split(lines, "\n ?\n"), _join_lines)
        segments = F.concat(
            F.transform(F.split(lines, "\n"), lambda line: F.trim(line)), paragraphs
        )
        # A segment can only match a known license of the same size, so skip hashing the others.
        segments = F.filter(
            segments, lambda segment: F.octet_length(segment).isin(known_sizes)
        )
        return F.transform(
            F.array_prepend(segments, _join_lines(lines)),
            lambda segment: F.sha2(segment, 256),
        )

    variants = _get_text_variants(sanitize_text(text_column))
    keys = F.array(
        F.transform(
            variants,
            lambda text: evaluate_once(canonicalize_lines(text), hash_segments),
        )
    )
    hashed = docs.select(named(id_column).alias("id"), F.explode(keys).alias("keys"))
    hashed = hashed.select(
        "id",
        F.transform("keys", lambda variant_keys: variant_keys[0]).alias("entire"),
        F.explode(F.array_distinct(F.flatten("keys"))).alias("key"),
    )
    known = F.broadcast(known) if known_count <= _MAX_BROADCAST_LICENSES else known
    matched = lookup_join(hashed, known, "key")
    return matched.groupBy(
        F.col("id").alias(id_column), F.col("entire")[0].alias("digest")
    ).agg(
        F.min(F.when(F.array_contains("entire", F.col("key")), F.col("found"))).alias(
            "license"
        ),
        F.sort_array(F.collect_set("found")).alias("licenses"),
    )


def canonicalize_lines(text: Column) -> Column:
    """Return the canonical form of a text: only letters, digits, single spaces and newlines."""
    text = F.concat(F.lit("\n"), F.lower(text))
    text = F.regexp_replace(
        text,
        f"{_LINE_START_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_NUMBER_PATTERN})",
        "\n",
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")


def _get_text_variants(text: Column) -> Column:
    """Return the text with a newline after each copyright sentence, and the original if different.

    Both are needed because the rest of the line may continue the notice or start the license.
    """
    text = F.concat(F.lit("\n"), text)
    split_text = F.regexp_replace(
        text, f"({_LINE_START_PATTERN}{_COPYRIGHT_SENTENCE_PATTERN})", "$1\n"
    )
    return F.array_distinct(F.array(split_text, text))


def _get_builtin_digests(spark: SparkSession) -> DataFrame:
    long_digests = pa.table(
        list(zip(*LONG_LICENSE_DIGESTS)), names=["license", "size", "digest"]
    )
    return compute_license_digests(load_builtin_licenses(spark)).unionByName(
        spark.createDataFrame(long_digests)
    )


def _join_lines(lines: Column) -> Column:
    """Join lines with single spaces.

    A leading "all rights reserved" line followed by other text belongs to the copyright notice and
    is dropped.
    """
    lines = F.regexp_replace(lines, r"\A\s*all rights reserved ?\n(?=\s*\S)", "")
    return F.trim(F.regexp_replace(lines, " ?\n[ \n]*", " "))
