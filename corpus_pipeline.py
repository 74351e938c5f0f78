"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last preserve the input columns
and update ``n_chars`` when the text changes. Null and empty texts pass through and are packed as a
single end token. Rows with the same id are collapsed by the first deduplication stage; rows with a
null id are never treated as duplicates. Texts are never truncated, and extra columns pass through
regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import queries
from tillbook.llm.frames import named, deduplicate_by_id, temp_column_name, written
from tillbook.llm.jaccard_join import near_duplicate_groups
from tillbook.llm.line_dedup import remove_duplicate_lines
from tillbook.llm.packing import pack_pieces
from tillbook.llm.pii import redact_pii
from tillbook.llm.toxicity import score_toxicity
from tillbook.sources.files import SharedPath
from tillbook.sources.scratch import new_scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by the grammar model trained on the labels in ``sf_dir``."""
    scored_df = score_toxicity(
        _to_operator_schema(docs), queries.toxicity_model(spark, sf_dir)
    )
    return _restore_input_schema(
        scored_df.filter(F.col("toxicity") < queries.TOXICITY_THRESHOLD), docs
    )


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate lines and drop documents left with only whitespace as a result."""
    deduped_df = remove_duplicate_lines(_to_operator_schema(docs))
    changed = F.col("n_removed") > 0
    return _restore_input_schema(
        deduped_df.filter(~changed | F.col("text").rlike(r"\S")), docs, changed
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    duplicate_id_col = temp_column_name()
    duplicates_df = near_duplicate_groups(docs).filter("doc_id != component_id")
    duplicates_df = duplicates_df.select(F.col("doc_id").alias(duplicate_id_col))
    unique_df = deduplicate_by_id(docs, "doc_id", "text")
    return unique_df.join(
        duplicates_df, F.col("doc_id") == F.col(duplicate_id_col), "left_anti"
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags."""
    return _restore_input_schema(
        redact_pii(_to_operator_schema(docs)), docs, changed=F.size("spans") > 0
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's sequence position and token ids."""
    packed_df = pack_pieces(
        queries.build_document_pieces(docs), queries.SEQUENCE_LIMITS
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_duplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet in shared storage.

    A stage's output is deleted as soon as the next stage finishes.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in STAGES:
        stage_path = new_scratch_path(spark, name)
        stage_dir = SharedPath(spark, stage_path).make_temporary_folder()
        with scratch_scope(spark):
            docs = written(stage(spark, docs, sf_dir), f"{stage_path}/documents")
        if previous_dir:
            previous_dir.remove()
        previous_dir = stage_dir
    return docs


def _to_operator_schema(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, nesting non-text columns in ``rest`` to avoid name collisions."""
    passthrough_struct = F.struct(*map(named, docs.drop("text").columns))
    return docs.select("doc_id", "text", passthrough_struct.alias("rest"))


def _restore_input_schema(
    operator_df: DataFrame, docs: DataFrame, changed: Column | None = None
) -> DataFrame:
    """Restore the columns of ``docs``, recomputing ``n_chars`` where ``changed`` is true."""
    columns = {name: F.col("rest")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if changed is not None and "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return operator_df.select(*(column.alias(name) for name, column in columns.items()))
