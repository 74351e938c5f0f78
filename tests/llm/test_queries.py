"""Test that the predefined corpus queries apply their documented parameters to full tables and texts."""

import random
import zlib
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from sentencepiece import SentencePieceProcessor

from tests.llm.corpora import documents, make_embeddings_df, words
from tests.support.compare import values
from tillbook.llm import queries, tasks


def run(query, df, data_dir):
    table = "documents" if "text" in df.columns else "embeddings"
    df.write.parquet(str(data_dir / f"{table}.parquet"))
    return query(df.sparkSession, str(data_dir))


def test_embedding_duplicates_uses_93_percent_cosine_threshold(spark, tmp_path):
    angles = [0, np.arccos(0.9301), -np.arccos(0.9299), 0]
    df = make_embeddings_df(
        spark, [[np.cos(angle), np.sin(angle)] for angle in angles], [1, 1, 1, 2]
    )
    result_df = run(queries.embedding_duplicates, df, tmp_path)
    assert values(result_df, "vec_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_nearest_vectors_returns_top_20_for_every_20th_vector(spark, tmp_path):
    df = make_embeddings_df(spark, [[1.0, float(n + 1)] for n in range(41)], [0] * 41)
    assert values(
        run(queries.nearest_vectors, df, tmp_path), "query_id", "rank", "vec_id"
    ) == [
        (query_id, rank, neighbor_id)
        for query_id in (0, 20, 40)
        for rank, neighbor_id in enumerate(
            [n for n in range(40, 0, -1) if n != query_id][:20], 1
        )
    ]


def test_near_duplicates_uses_80_percent_threshold_and_keeps_shipped_package(
    spark, tmp_path
):
    tasks._ship_package.cache_clear()
    text = words(random.Random(31), 104)
    df = documents(spark, [" ".join(part) for part in (text, text[:84], text[21:])])
    result_df = run(queries.near_duplicates, df, tmp_path)
    components = values(result_df, "doc_id", "n_shingles", "component_id")
    assert components == [(0, 100, 0), (1, 80, 0), (2, 79, 2)]
    shipped_files = spark.sparkContext.listFiles
    assert shipped_files and all(
        Path(urlparse(uri).path).exists() for uri in shipped_files
    )


def test_detects_licenses_and_duplicate_lines(spark, tmp_path):
    line = "Released under the MIT License."
    df = documents(spark, [line, f"A story.\n{line.replace('the', 'an')}"])
    assert values(run(queries.license_scan, df, tmp_path), "licenses") == [[], ["MIT"]]
    deduplicated_df = queries.deduplicated_lines(spark, str(tmp_path))
    assert values(deduplicated_df) == [(0, 1, 0, line), (1, 2, 1, "A story.")]


def test_language_model_holds_out_one_seventh_and_scores_large_text_in_full(
    spark, tmp_path
):
    counts = [300_000, *range(1, 30)]
    df = documents(
        spark, [" ".join(words(random.Random(count), count)) for count in counts]
    )
    scored_df = run(queries.language_model_scores, df, tmp_path)
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(30)]
    train_tokens = sum(
        count + 1 for count, is_held_out in zip(counts, held_out) if not is_held_out
    )
    assert values(scored_df, "doc_id", "held_out", "n_tokens", "train_tokens") == [
        (doc_id, held_out[doc_id], counts[doc_id] + 1, train_tokens)
        for doc_id in range(30)
    ]


def test_large_text_token_ids_match_sentencepiece(spark, tmp_path):
    text = " ".join(words(random.Random(32), 300_000))
    model = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.PIECE_MODEL)
    )
    (row,) = run(
        queries.sentence_piece_ids, documents(spark, [text]), tmp_path
    ).collect()
    assert row.lossless and np.array_equal(row.ids, model.encode(text))
