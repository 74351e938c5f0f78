import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import documents, make_false_positive_lines, words
from tests.support.compare import values
from tests.support.disk import measure_peak_disk_usage
from tillbook.llm import line_buckets, queries, similar_lines


def write_corpus(spark, data_dir, texts: list, ids: list) -> str:
    docs_df = documents(spark, texts, ids).selectExpr(
        "*",
        "string(null) as lang",
        "bigint(length(text)) as n_chars",
        "1 as toxicity",
        "2 as rest",
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    docs_df.selectExpr("doc_id", "int(null) as toxic").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    body_words = words(random.Random(18), 60)
    one_line = " ".join(body_words)
    rewrapped = f"{' '.join(body_words[:30])}\n{' '.join(body_words[30:])}"
    # The insult and the email address are synthetic test data.
    texts = [
        "Menu\nYou idiot!",
        f"Menu\n{one_line}",
        rewrapped,
        "menu",
        "MENU\nAsk a@b.org",
        None,
    ]
    data_dir = write_corpus(
        spark, tmp_path, [*texts, "", "", "menu"], [*range(6), 6, 6, None]
    )

    docs_df, ids_by_stage = queries.read_table(spark, data_dir, "documents"), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        assert docs_df.filter(
            "not n_chars <=> length(text) or toxicity != 1 or rest != 2"
        ).isEmpty()
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = values(docs_df, "doc_id")

    assert ids_by_stage["toxicity"] == [None, 1, 2, 3, 4, 5, 6, 6]
    assert ids_by_stage["line_dedup"] == [None, 1, 2, 4, 5, 6]
    assert (
        ids_by_stage["near_duplicates"]
        == ids_by_stage["pii"]
        == ids_by_stage["packing"]
        == [None, 1, 4, 5, 6]
    )
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.BYTE_TOKENIZER))
    token_ids = [
        np.frombuffer(ids, "<u4")[:-1].tolist()
        for _, ids in values(docs_df, "doc_id", "ids")
    ]
    assert tokenizer.decode_batch(token_ids) == [
        "menu",
        texts[1],
        "Ask [EMAIL]",
        "",
        "",
    ]
    assert set(values(docs_df, "sequence_id")) == {0}


def test_line_dedup_disk_usage_is_proportional_to_text_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(similar_lines, "_LEAST_ROOM", 1)
    lines = make_false_positive_lines(random.Random(36), 150)
    texts = [f"Menu\n{line}" for line in lines]
    data_dir = write_corpus(spark, tmp_path, [*texts, texts[3]], list(range(601)))
    docs_df = queries.read_table(spark, data_dir, "documents")
    stage = corpus_pipeline.STAGES[1][1]
    rows, peak_bytes = measure_peak_disk_usage(
        spark, lambda: values(stage(spark, docs_df, data_dir), "doc_id", "text")
    )
    assert rows == list(enumerate([texts[0], *lines[1:]]))
    assert 0 < peak_bytes < 2 * sum(map(len, texts))


def test_line_dedup_disk_usage_is_below_text_size_without_broadcast_joins(
    spark, tmp_path, monkeypatch, set_conf
):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    monkeypatch.setattr(similar_lines, "_LEAST_ROOM", 1)
    monkeypatch.setattr(line_buckets, "_BROADCAST_BUCKETS", -1)
    rng = random.Random(37)
    lines = [" ".join(words(rng, 50)) for _ in range(20_000)]
    texts = [*lines, *(f"{line} more" for line in lines[:850])]
    data_dir = write_corpus(spark, tmp_path, texts, list(range(len(texts))))
    docs_df = queries.read_table(spark, data_dir, "documents")
    stage = corpus_pipeline.STAGES[1][1]
    rows, peak_bytes = measure_peak_disk_usage(
        spark, lambda: values(stage(spark, docs_df, data_dir), "doc_id", "text")
    )
    assert rows == list(enumerate(lines))
    assert 0 < peak_bytes < 0.9 * sum(map(len, texts))


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_corpus_and_null_text(spark, tmp_path, texts):
    data_dir = write_corpus(spark, tmp_path, texts, list(range(len(texts))))
    assert values(corpus_pipeline.run(spark, data_dir), "length") == [1] * len(texts)


def test_large_text_is_not_truncated_by_any_stage(spark, tmp_path):
    rng = random.Random(30)
    lines = [" ".join(words(rng, 200)) for _ in range(1500)]
    # The email address is synthetic test data.
    data_dir = write_corpus(
        spark, tmp_path, ["\n".join([*lines, lines[0], "Ask a@b.org"])], [1]
    )
    pieces = values(corpus_pipeline.run(spark, data_dir), "piece", "ids")
    ids = np.frombuffer(b"".join(ids for _, ids in pieces), "<u4")[:-1].tolist()
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.BYTE_TOKENIZER))
    assert tokenizer.decode(ids).split("\n") == [*lines, "Ask [EMAIL]"]
