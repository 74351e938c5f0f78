"""Queries that run the corpus operators on ``documents``, ``labels`` and ``embeddings``."""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.embedding_dedup import find_embedding_near_duplicates
from tillbook.llm.frames import normalize_whitespace, sanitize_text
from tillbook.llm.jaccard_join import near_duplicate_groups
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.line_dedup import remove_duplicate_lines
from tillbook.llm.lm_scoring import score_documents
from tillbook.llm.neighbours import build_index, find_nearest_neighbours
from tillbook.llm.packing import SequenceLimits, pack_pieces
from tillbook.llm.pii import detect_pii
from tillbook.llm.pii_candidates import PII_KINDS, RULE_BASED_KINDS
from tillbook.llm.sentence_pieces import encode_pieces
from tillbook.llm.substring_dedup import remove_repeated_spans
from tillbook.llm.token_pieces import tokenize_into_pieces
from tillbook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tillbook.sources.tables import Tables, repartition_scan

TOXICITY_THRESHOLD = 0.3
SEQUENCE_LIMITS = SequenceLimits(tokens=2048)
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find same-label near-duplicates at cosine similarity 0.93 and flag the vectors to keep."""
    return find_embedding_near_duplicates(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a SHA-256 digest of the rule-based ones."""

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def serialize_spans(kinds: Sequence[str]) -> Column:
        spans = F.concat(*map(filter_by_kind, kinds))
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return detect_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in RULE_BASED_KINDS
        ),
        F.sha2(serialize_spans(RULE_BASED_KINDS), 256).alias("base_sha256"),
        serialize_spans(PII_KINDS).alias("spans"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's full-text license match and any line or paragraph license notices."""
    return scan_licenses(_read_repartitioned_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(
        _read_repartitioned_documents(spark, data_dir), 80, shingle_words=5
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each id divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(embeddings), embeddings.filter("vec_id % 20 = 0"), 20
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on six sevenths of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, training=~_is_held_out(7)).select(
        "doc_id",
        _is_held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_log10_probability").alias("base_score"),
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    model = toxicity_model(spark, data_dir)
    return score_toxicity(_read_repartitioned_documents(spark, data_dir), model).select(
        "doc_id",
        _is_held_out(4).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_clauses",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines from the documents, keeping the first occurrence."""
    deduplicated_df = remove_duplicate_lines(
        _read_repartitioned_documents(spark, data_dir)
    )
    return deduplicated_df.select("doc_id", "n_lines", "n_removed", "text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into sequences of at most 2048 tokens and return their positions."""
    pieces = build_document_pieces(_read_repartitioned_documents(spark, data_dir))
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LIMITS)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    encoded_df = encode_pieces(
        _read_repartitioned_documents(spark, data_dir), get_tokenizer_path(PIECE_MODEL)
    )
    return encoded_df.select(
        "doc_id", F.size("ids").alias("n_pieces"), "lossless", "ids"
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans seen in an earlier document; return word counts and a text digest."""
    return remove_repeated_spans(
        _read_repartitioned_documents(spark, data_dir), min_words=50
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace(sanitize_text("text")), 256).alias("kept_sha256"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the training split of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(4))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def build_document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces for packing, each with its ``ids`` and their checksum."""
    pieces = tokenize_into_pieces(
        docs, get_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_LIMITS.tokens, end_id=0
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file; ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(Tables(spark, data_dir).path(table))


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _is_held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2
