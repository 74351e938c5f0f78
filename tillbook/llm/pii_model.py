"""Gradient-boosted classifier for candidate PII spans, trained in Spark ML and compiled to SQL."""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.llm.frames import checkpoint_to_parquet, hash_bucket, sanitize_text
from tillbook.llm.pii_candidates import FEATURE_VECTOR_SQL, RULE_BASED_KINDS, candidates
from tillbook.llm.pii_examples import generate_synthetic_examples

_TREE_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")
_NUM_FOLDS = 4


@dataclass(frozen=True)
class SpanModel:
    """A calibrated ``probability``, as SQL over a ``features`` array, and per-kind ``thresholds``.

    A kind without a threshold is never redacted. The model holds only strings and numbers, so it
    can be serialized as JSON.
    """

    probability: str
    thresholds: Mapping[str, float]


def fit_span_model(
    examples: DataFrame,
    max_examples: int = 20_000,
    *,
    trees: int = 16,
    depth: int = 6,
    recall_weight: float = 2.0,
) -> SpanModel:
    """Fit a model on up to ``max_examples`` rows of ``text`` and ``spans`` (kind, start, end).

    The trees are trained on three quarters of the texts. The held-out quarter is used to calibrate
    the margin with Platt scaling and to select, for each kind, the threshold that maximizes the
    F-beta score, where beta is ``recall_weight``.
    """
    sample_df = examples.select(sanitize_text("text").alias("text"), "spans")
    sample_df = checkpoint_to_parquet(
        sample_df.orderBy(F.xxhash64("text")).limit(max_examples)
    )
    spans_df = sample_df.withColumn("span", F.explode(candidates(F.col("text"))))
    label_predicate = (
        "s -> s.kind = span.kind and s.start = span.start and s.end = span.end"
    )
    spans_df = spans_df.filter(~F.col("span.kind").isin(*RULE_BASED_KINDS)).select(
        "span.kind",
        F.expr(FEATURE_VECTOR_SQL).alias("features"),
        F.expr(f"double(coalesce(exists(spans, {label_predicate}), false))").alias(
            "label"
        ),
        (hash_bucket(_NUM_FOLDS, "text") == 0).alias("held_out"),
    )
    spans_df = checkpoint_to_parquet(spans_df)

    gbt = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.5, maxBins=64, seed=1)
    train_df = spans_df.filter("not held_out").withColumn(
        "features", array_to_vector("features")
    )
    margin_sql = build_margin_sql(gbt.setCheckpointInterval(-1).fit(train_df))

    scored_df = spans_df.filter("held_out").selectExpr(
        "kind",
        "label",
        f"transform(array(features), features -> {margin_sql}) as margin",
    )
    scored_df = checkpoint_to_parquet(scored_df)
    platt = LogisticRegression(regParam=0.001, maxIter=20)
    platt = platt.fit(scored_df.withColumn("features", array_to_vector("margin")))

    def build_probability_sql(margin: str) -> str:
        return f"1 / (1 + exp(-({platt.coefficients[0]}d * ({margin}) + {platt.intercept}d)))"

    scored_df = scored_df.withColumn(
        "probability", F.expr(build_probability_sql("margin[0]"))
    )
    return SpanModel(
        build_probability_sql(margin_sql), _select_thresholds(scored_df, recall_weight)
    )


@cache
def default_span_model(spark: SparkSession) -> SpanModel:
    """Return a model trained on the synthetic examples, cached per Spark session."""
    return fit_span_model(generate_synthetic_examples(spark))


def build_margin_sql(gbt_model: GBTClassificationModel) -> str:
    """Build the SQL for the weighted sum of tree predictions over a ``features`` array."""
    return " + ".join(
        f"{weight}d * {_tree_to_sql(_TREE_NODE_PATTERN.finditer(tree.toDebugString))}"
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Convert one tree to SQL from the nodes of its debug string, which are listed in pre-order."""
    feature, threshold, prediction = next(nodes).groups()
    if prediction:
        return f"{prediction}d"
    return f"if(features[{feature}] <= {threshold}d, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"


def _select_thresholds(scored_df: DataFrame, recall_weight: float) -> dict[str, float]:
    """Select the threshold that maximizes the F-beta score for each kind.

    Each threshold is the midpoint between the lowest accepted probability and the next lower one.
    """
    cutoffs_df = scored_df.groupBy("kind", "probability").agg(
        F.sum("label").alias("right"), F.count("*").alias("proposed")
    )
    kind_window = Window.partitionBy("kind")
    desc_window = kind_window.orderBy(F.desc("probability"))
    denominator = recall_weight**2 * F.sum("right").over(kind_window) + F.sum(
        "proposed"
    ).over(desc_window)
    cutoffs_df = cutoffs_df.select(
        "kind",
        (F.sum("right").over(desc_window) / denominator).alias("merit"),
        (
            (F.col("probability") + F.lead("probability", 1, 0.0).over(desc_window)) / 2
        ).alias("threshold"),
    )
    best_threshold = F.max(F.struct("merit", "threshold"))["threshold"]
    return dict(
        cutoffs_df.filter("merit > 0").groupBy("kind").agg(best_threshold).collect()
    )
