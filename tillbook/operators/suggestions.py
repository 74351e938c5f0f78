"""Suggest product groups with a naive Bayes classifier over product name tokens.

The model is a DataFrame with one row per token. It is joined rather than collected to the driver,
so the vocabulary can scale with the product catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.rules import first_matching_label
from tillbook.functions.text import null_to_empty
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.masters import get_master_records

# Labelled products whose id is divisible by this are held out to measure accuracy.
HOLDOUT_MODULUS = 5

_SMOOTHING = 0.5

# Log-likelihoods are scaled by this factor and summed as integers, so the sum is independent
# of row order and identical names always get the same suggestion.
_SCORE_SCALE = 1_000_000

# Sentinel token appended to every name, so that every group is a candidate for every name.
_PRIOR_TOKEN = ""


def suggest_groups(products: DataFrame, masters: DataFrame) -> DataFrame:
    """Return each product's valid ``group_id``, its ``data_role`` and the group predicted from its name."""
    groups = get_master_records(masters, "product_group", group_id="record_id")
    data_role = first_matching_label(
        {
            "unlabelled": F.isnull("product_group_id"),
            "test": F.col("product_id") % HOLDOUT_MODULUS == 0,
        },
        "train",
    )
    tokens = lookup_join(
        products.withColumn("words", _tokenize_name()), groups, "group_id"
    ).select(
        "product_id",
        F.col("product_group_id").alias("group_id"),
        data_role.alias("data_role"),
        F.size("words").alias("n_words"),
        F.explode(F.array_append("words", _PRIOR_TOKEN)).alias("word"),
    )
    model = _train_naive_bayes(tokens.filter(F.col("data_role") == "train"))
    product_cols = ("product_id", "group_id", "data_role")
    scores = (
        lookup_join(tokens, model, "word")
        .select(*product_cols, "n_words", F.inline_outer("evidence"))
        .groupBy(*product_cols, "candidate")
        .agg(
            F.sum(F.col("weight") + F.col("per_word") * F.col("n_words")).alias("score")
        )
    )
    best_candidate = F.max_by("candidate", F.struct("score", -F.col("candidate")))
    return scores.groupBy(*product_cols).agg(best_candidate.alias("suggested_group_id"))


def evaluate_suggestion_accuracy(suggestions: DataFrame) -> DataFrame:
    """Compute the accuracy of the suggestions on the holdout set."""
    n_correct = F.count_if(F.col("suggested_group_id") == F.col("group_id"))
    return suggestions.filter(F.col("data_role") == "test").agg(
        F.count("*").alias("n_test"),
        n_correct.alias("n_right"),
        F.try_divide(n_correct, F.count("*")).alias("accuracy"),
    )


def _tokenize_name() -> Column:
    name = F.upper(null_to_empty("product_name"))
    return F.array_distinct(F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0))


def _train_naive_bayes(tokens: DataFrame) -> DataFrame:
    """Return one row per token, with its weights for the groups it occurred in as ``evidence``.

    A group's score is its log prior, plus the unseen-token log-likelihood (``per_word``) for each
    token in the name, plus each seen token's ``weight`` above that baseline. The model is therefore
    sparse: it stores only observed token and group pairs.
    """
    token_counts = tokens.groupBy("word", F.col("group_id").alias("candidate")).count()
    is_word = F.col("word") != _PRIOR_TOKEN
    count = F.col("count")
    vocab_size = token_counts.agg(F.count_distinct("word")).scalar()
    priors = (
        token_counts.groupBy("candidate")
        .agg(F.max(count).alias("n_names"), F.sum(count).alias("n_seen"))
        .select(
            F.lit(_PRIOR_TOKEN).alias("word"),
            "candidate",
            _scaled_log_likelihood(F.col("n_names")).alias("weight"),
            _scaled_log_likelihood(
                _SMOOTHING / (F.col("n_seen") + _SMOOTHING * vocab_size)
            ).alias("per_word"),
        )
    )
    token_weights = token_counts.filter(is_word).withColumns(
        {"weight": _scaled_log_likelihood(1 + count / _SMOOTHING), "per_word": F.lit(0)}
    )
    evidence = F.collect_list(F.struct("candidate", "weight", "per_word"))
    return (
        union_by_name(priors, token_weights)
        .groupBy("word")
        .agg(evidence.alias("evidence"))
    )


def _scaled_log_likelihood(likelihood: Column) -> Column:
    return F.round(F.log(likelihood) * _SCORE_SCALE).cast("bigint")
