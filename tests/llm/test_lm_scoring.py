import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words
from tests.support.compare import values
from tillbook.llm.context_tree import compute_code_lengths
from tillbook.llm.lm_scoring import score_documents


class ReferenceContextTree:
    """Textbook sequential context-tree weighting (CTW), updating one context path per bit."""

    def __init__(self, depth: int):
        self.depth = depth
        self.nodes = defaultdict(lambda: ((0, 0), 0.0, 0.0, 0.0))

    def code(self, data: bytes, learn: bool) -> float:
        log_prob = 0.0
        padded = b"\xff" * self.depth + data + b"\xff"
        for pos in range(self.depth, len(padded)):
            bits = f"{padded[pos]:08b}"
            for bit_index in range(8):
                delta, bit = 0.0, int(bits[bit_index])
                for depth in range(self.depth, -1, -1):
                    key = padded[pos - depth : pos], bits[:bit_index]
                    counts, log_kt, log_children, prev_log_weighted = self.nodes[key]
                    log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
                    log_children += delta
                    log_sum = max(log_kt, log_children) + math.log1p(
                        math.exp(-abs(log_kt - log_children))
                    )
                    log_weighted = (
                        log_kt if depth == self.depth else log_sum - math.log(2)
                    )
                    delta = log_weighted - prev_log_weighted
                    if learn:
                        counts = counts[0] + 1 - bit, counts[1] + bit
                        self.nodes[key] = counts, log_kt, log_children, log_weighted
                log_prob += delta
        return log_prob / math.log(10)


@pytest.mark.parametrize("depth", [0, 4])
def test_scores_match_sequential_ctw_and_unigram_counts(spark, as_on_a_cluster, depth):
    rng = random.Random(6)
    texts = [
        " ".join(words(rng, rng.randint(1, 30))).title() for _ in range(30)
    ] + EDGE_CASE_TEXTS
    tokenized = [(text or "").encode().lower().split() for text in texts]
    model = ReferenceContextTree(depth)
    counts = Counter()
    for train_tokens in (tokens for i, tokens in enumerate(tokenized) if i % 3):
        model.code(b" ".join(train_tokens), learn=True)
        counts.update([*train_tokens, None])
    denominator = counts.total() + len(counts) + 1

    is_training = F.expr("doc_id % 3 > 0")
    result_df = score_documents(
        documents(spark, texts), is_training, depth, block_bytes=500
    )
    for row, tokens in zip(
        result_df.orderBy("doc_id").collect(), tokenized, strict=True
    ):
        token_counts = [counts[token] for token in [*tokens, None]]
        assert row.log10_probability == pytest.approx(
            model.code(b" ".join(tokens), False), rel=1e-7
        )
        bits = row.log10_probability * -math.log2(10)
        assert row.bits_per_byte * row.n_bytes == pytest.approx(bits)
        assert row.unigram_log10_probability == pytest.approx(
            sum(math.log10((count + 1) / denominator) for count in token_counts)
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.train_tokens == counts.total()


def test_next_byte_probabilities_sum_to_one_with_huge_counts(spark):
    count_expr = "if(id < 256, id % 7 * id * 1000000000, 0) as count"
    lengths_df = compute_code_lengths(
        spark.range(512).selectExpr("id as gram", count_expr), depth=1
    )
    totals_df = lengths_df.groupBy(F.expr("gram div 256")).agg(
        F.expr("sum(pow(2, -bits))")
    )
    assert [total for _, total in totals_df.collect()] == pytest.approx([1, 1])


def test_untrained_model_scores_eight_bits_per_byte(spark):
    texts = ["ab", "ab", None, "c"]
    docs = documents(spark, texts, [1, 1, 2, None], block=texts, training=texts)
    result_df = score_documents(docs, F.lit(None).cast("boolean"), depth=1)
    assert values(
        result_df, "doc_id", "n_bytes", "bits_per_byte", "n_known", "train_tokens"
    ) == [
        (1, 3, pytest.approx(8), 0, 0),
        (2, 1, pytest.approx(8), 0, 0),
    ]


def test_empty_input(spark):
    assert values(score_documents(documents(spark, []), F.lit(True), depth=1)) == []
