"""Score toxicity by matching clauses against a weighted pattern grammar.

The built-in lexicon is English. Fitting on labeled documents learns corpus-specific insults in any
language and calibrates the mapping from a text's total clause weight to a probability.
"""

import math
import re
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm import toxicity_grammar as grammar
from tillbook.llm.frames import checkpoint_to_parquet, named, sanitize_text
from tillbook.llm.tasks import Columns, map_values
from tillbook.operators.frames import lookup_join

_WORD_PATTERN = re.compile(r"\w+(?:'\w+)?")
_TOKEN_PATTERN = re.compile(rf"{_WORD_PATTERN.pattern}|[.!?;\n]")
_STEM_LENGTHS = range(3, 10)
_FORMS_PER_STEM = 3
# Expected fraction of an insult's occurrences that are in toxic documents.
_INSULT_PRECISION = 0.9
# Word count at which length normalization halves a text's evidence.
_PASSAGE_WORDS = 200
# Strength of the L2 regularization toward the initial coefficients.
_PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon (whole-word ``insults`` and prefix ``stems``) and its scoring weights.

    ``coefficients`` define the log odds of toxicity: the intercept, then the coefficients of
    ``log(1 + evidence)`` and ``log(1 + length-normalized evidence)``.
    """

    insults: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    weights: grammar.GrammarWeights = grammar.GrammarWeights()
    coefficients: tuple[float, float, float] = (-5.5, 1.5, 4.0)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 to each row, computed only from that row's full text.

    Also adds ``n_words``, ``n_clauses`` (matched clauses) and ``evidence`` (the sum of their
    weights). Existing columns with these names are replaced and all others are kept. A null or
    empty text gets the zero-evidence score, and long clauses are never truncated. Duplicate rows
    are kept, and empty input gives an empty result.
    """
    schema = "n_words bigint, n_clauses bigint, evidence double, toxicity double"
    return map_values(
        docs, sanitize_text(text_column), partial(_score_batch, model), schema
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    initial_model: ToxicityModel = ToxicityModel(),
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` labeled documents, sampled by id hash.

    A label above 0 means toxic. Rows with a null label or id are ignored, and duplicate ids are
    deduplicated by taking the maximum label and text. Returns ``initial_model`` unless the sample
    contains both classes.
    """
    id_col = named(id_column).alias("id")
    labels_df = labels.select(
        id_col, (named(label_column).cast("double") > 0).alias("toxic")
    ).dropna()
    labels_df = labels_df.groupBy("id").agg(F.max("toxic").alias("toxic"))
    labels_df = labels_df.join(docs.select(id_col), "id", "left_semi")
    sample_df = labels_df.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts_df = docs.select(id_col, sanitize_text(text_column).alias("text")).join(
        F.broadcast(sample_df), "id"
    )
    examples_df = texts_df.groupBy("id", "toxic").agg(F.max("text").alias("text"))
    examples_df = checkpoint_to_parquet(
        examples_df.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    if examples_df.agg(F.min("toxic"), F.max("toxic")).first() != (False, True):
        return initial_model

    insults, stems = _learn_lexicon(examples_df)
    model = replace(
        initial_model,
        insults=initial_model.insults | insults,
        stems=initial_model.stems | stems,
    )
    scored_df = score_toxicity(examples_df, model).select(
        "evidence", "n_words", "toxic"
    )
    evidence, n_words, is_toxic = np.array(sorted(scored_df.collect()), float).T
    coefficients = _fit_logistic(
        _build_features(evidence, n_words),
        is_toxic,
        np.array(initial_model.coefficients),
    )
    return replace(model, coefficients=tuple(coefficients.tolist()))


def _score_batch(model: ToxicityModel, texts: pa.Array) -> Columns:
    lookup_symbol = _build_symbol_lookup(model.insults, model.stems)
    score_clause = grammar.clause_scorer(model.weights)
    n_words, n_clauses, evidence = [], [], []
    for text in texts.to_pylist():
        symbols = "".join(
            map(lookup_symbol, _TOKEN_PATTERN.findall(_normalize_text(text)))
        )
        clauses = grammar.extract_candidate_clauses(symbols)
        n_words.append(len(symbols) - symbols.count(grammar.BREAK))
        n_clauses.append(len(clauses))
        evidence.append(math.fsum(map(score_clause, clauses)))
    features = _build_features(np.array(evidence), np.array(n_words))
    return (
        n_words,
        n_clauses,
        evidence,
        _sigmoid((features * model.coefficients).sum(axis=1)),
    )


def _normalize_text(text: str) -> str:
    return text.casefold().replace("’", "'")


@lru_cache(maxsize=1)
def _build_symbol_lookup(
    insults: frozenset[str], stems: frozenset[str]
) -> Callable[[str], str]:
    """Build a function that maps a token to its grammar symbol.

    The learned lexicon can reclassify an unknown word or a ``SLIGHT`` as an ``INSULT``, but never
    a word from another class, such as "you".
    """
    word_classes = grammar.WORD_CLASSES.items()
    symbol_by_word = {
        word: symbol for symbol, words in word_classes for word in words.split()
    }
    symbol_by_word["\n"] = grammar.BREAK
    prefixes = tuple(stems)

    @lru_cache(1 << 17)
    def lookup_symbol(token: str) -> str:
        symbol = symbol_by_word.get(token, grammar.OTHER)
        is_learned = token in insults or token.startswith(prefixes)
        return (
            grammar.INSULT
            if is_learned and symbol in (grammar.OTHER, grammar.SLIGHT)
            else symbol
        )

    return lookup_symbol


def _learn_lexicon(examples_df: DataFrame) -> tuple[set[str], set[str]]:
    """Return the words and stems that are significantly associated with toxic documents.

    The log-likelihood ratio threshold grows with vocabulary size to correct for multiple testing.
    Occurrences are deduplicated by their neighboring words, so copies of one toxic text do not
    inflate the counts of its rare words. Each word then counts only toward its best-scoring term,
    so a stem is not learned from evidence that belongs to a longer one.
    """
    tokenized_df = map_values(
        examples_df, F.col("text"), _split_words, "words array<string>"
    )
    occurrences_df = tokenized_df.selectExpr(
        "toxic",
        "inline(transform(words, (word, i) -> struct(word, hash(get(words, i - 1), "
        "get(words, i + 1)) as neighbours))) as (word, neighbours)",
    ).distinct()
    word_counts_df = occurrences_df.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    word_counts_df = checkpoint_to_parquet(word_counts_df)
    n_toxic, n_clean, vocab_size = word_counts_df.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    if not n_toxic or not n_clean:
        return set(), set()
    base_rate = n_toxic / (n_toxic + n_clean)
    expected_rate = max(_INSULT_PRECISION, (1 + base_rate) / 2)

    def find_significant_terms(df: DataFrame) -> DataFrame:
        log_ratio = F.sum("toxic") * math.log(expected_rate / base_rate)
        log_ratio += F.sum("clean") * math.log((1 - expected_rate) / (1 - base_rate))
        has_enough_forms = F.count_if(F.col("toxic") > 0) >= _FORMS_PER_STEM
        term_stats_df = df.groupBy("term", "whole").agg(
            log_ratio.alias("ratio"), has_enough_forms.alias("varied")
        )
        return term_stats_df.filter(f"ratio > ln({vocab_size}) and (whole or varied)")

    terms_df = word_counts_df.select("*", F.inline(_extract_terms(F.col("word"))))
    candidates_df = lookup_join(
        terms_df, find_significant_terms(terms_df), ["term", "whole"], "inner"
    )
    best_term = F.max(F.struct("ratio", "whole", "term")).alias("best")
    best_terms_df = candidates_df.groupBy("word", "toxic", "clean").agg(best_term)
    learned_terms = find_significant_terms(
        best_terms_df.select("toxic", "clean", "best.term", "best.whole")
    ).collect()
    stems = {row.term for row in learned_terms if not row.whole}
    return {row.term for row in learned_terms if row.whole}, stems


def _split_words(texts: pa.Array) -> Columns:
    return [
        [_WORD_PATTERN.findall(_normalize_text(text)) for text in texts.to_pylist()]
    ]


def _extract_terms(word: Column) -> Column:
    def build_term(text: Column, is_whole_word: bool) -> Column:
        return F.struct(text.alias("term"), F.lit(is_whole_word).alias("whole"))

    lengths = F.filter(
        F.lit(list(_STEM_LENGTHS)), lambda length: length <= F.length(word)
    )
    stems = F.transform(lengths, lambda length: build_term(F.left(word, length), False))
    return F.array_append(stems, build_term(word, True))


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    normalized_evidence = evidence / (1 + n_words / _PASSAGE_WORDS)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(normalized_evidence)]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression, L2-regularized toward ``prior``, using clipped Newton steps."""
    coefficients = prior.copy()
    for _ in range(100):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        coefficients -= step / max(1, np.abs(step).max())
    return coefficients
