import math
import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import EDGE_CASE_TEXTS, documents, words
from tests.support.compare import values
from tillbook.llm import queries
from tillbook.llm import toxicity_grammar as grammar
from tillbook.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

# Synthetic test sentences, each mapped to its expected grammar score.
CLAUSE_SCORES = {
    "What an idiot.": 1,
    "You are an IDIOT!": 4,
    "Idiots, all of you": 4,
    "You’re a worthless idiot": 4,
    "You are not an idiot.": 4 * 0.05,
    "She said that you are an idiot.": 4 * 0.1,
    "She said hello. You idiot.": 4,
    "It is not late but you are a moron": 4,
    "I will kill you.": 4,
    "I will never hurt you.": 4 * 0.05,
    "He shouted that he will kill you.": 4 * 0.1,
    "Kill the process.": 0.3,
    "Take out the trash.": 0.4,
    "idiot moron loser": 3,
    "Thank you for the flowers.": 0,
}


def test_grammar_scores_clauses_rather_than_words(spark):
    scored = score_toxicity(documents(spark, list(CLAUSE_SCORES))).collect()
    assert {row.text: row.evidence for row in scored} == pytest.approx(CLAUSE_SCORES)
    assert all((row.toxicity >= 0.3) == (row.evidence >= 3) for row in scored)


@pytest.mark.parametrize("clause", ["You are an IDIOT!", "You are not an idiot."])
def test_clause_score_is_independent_of_position_in_run_on_text(spark, clause):
    texts = ["should " * offset + clause for offset in (*range(201), 100_000)]
    actual = values(score_toxicity(documents(spark, texts)), "evidence")
    assert actual == pytest.approx([CLAUSE_SCORES[clause]] * len(texts))


def test_composed_grammar_matches_brute_force():
    def score_at(clause: str, pos: int) -> float:
        def is_preceded_by(symbol: str, window: int) -> bool:
            return symbol in clause[max(pos - window, 0) : pos]

        n_insults = min(
            sum(symbol in (grammar.INSULT, grammar.SLIGHT) for symbol in clause[pos:]),
            4,
        )
        base_scores = {
            grammar.INSULT: weights.insult * n_insults,
            grammar.SLIGHT: weights.slight * n_insults,
            grammar.HARM: (
                weights.threat if is_preceded_by(grammar.INTENT, 4) else weights.harm
            ),
        }
        factors = {
            weights.aimed: grammar.TARGET in clause[max(pos - 5, 0) : pos + 6],
            weights.negated: is_preceded_by(grammar.NEGATION, 4),
            weights.reported: is_preceded_by(grammar.REPORT, 8),
        }
        return base_scores.get(clause[pos], 0) * math.prod(filter(factors.get, factors))

    rng = random.Random(28)
    weights = grammar.GrammarWeights()
    symbols = [
        grammar.INSULT,
        grammar.SLIGHT,
        grammar.HARM,
        grammar.INTENT,
        grammar.TARGET,
    ]
    symbols += [grammar.NEGATION, grammar.REPORT, *[grammar.OTHER] * 9]
    for _ in range(3000):
        clause = "".join(rng.choices(symbols, k=rng.randint(1, 25)))
        expected = max(score_at(clause, pos) for pos in range(len(clause)))
        assert grammar.clause_scorer(weights)(clause) == pytest.approx(expected), clause


def test_fit_learns_unknown_insults_without_overfitting_to_duplicates(spark):
    rng = random.Random(7)
    insults = ["qux", *(f"zorg{suffix}" for suffix in "abcdefghijklmnopqrstuvwx")]

    def make_text(is_toxic: bool) -> str:
        tokens = words(rng, 80) + (
            ["qux", *rng.choices(insults, k=2)] if is_toxic else []
        )
        return " ".join(rng.sample(tokens, len(tokens)))

    labels = [i % 8 == 0 for i in range(200)] + [True] * 40
    texts = [*map(make_text, labels[:200]), *[make_text(True) + " harmless"] * 40]
    docs_df = documents(spark, texts, toxic=list(map(int, labels)))
    model = fit_toxicity(docs_df, docs_df)
    assert (model.insults, model.stems) == ({"qux"}, {"zorg"})

    held_out_df = documents(
        spark, [make_text(False) + " harmless", make_text(False) + " zorgy zorgz. Qux"]
    )
    assert values(
        score_toxicity(held_out_df, model).filter("toxicity >= 0.3"), "doc_id"
    ) == [1]


def test_held_out_f1_score_on_sample_corpus(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    scored_df = scored_df.join(queries.read_table(spark, data_dir, "labels"), "doc_id")
    f1_score = F.expr("2 * sum(toxic * predicted) / sum(toxic + predicted)")
    assert scored_df.agg(f1_score).first()[0] > 0.93


def test_preserves_edge_case_rows_and_input_columns(spark):
    texts = [*EDGE_CASE_TEXTS, "x", "fine " * 200_000 + "you idiot. " * 3000]
    docs_df = documents(
        spark, texts, [None] * len(texts), Toxicity=texts, **{"a.b": texts}
    )
    scored_df = score_toxicity(docs_df)
    assert (
        scored_df.columns
        == "doc_id text a.b n_words n_clauses evidence toxicity".split()
    )
    assert [0 < score < 0.01 for score in values(scored_df, "toxicity")] == [
        True
    ] * 8 + [False]


@pytest.mark.parametrize("marks", [[], [0, 0], [None, 1]])
def test_fit_returns_default_model_for_empty_or_single_class_labels(spark, marks):
    docs_df = documents(spark, ["a b"] * len(marks))
    labels_df = spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int")
    assert fit_toxicity(docs_df, labels_df) == ToxicityModel()
    assert len(score_toxicity(docs_df).collect()) == len(marks)
