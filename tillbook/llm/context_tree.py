"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over bytes, as Spark aggregations.

Each byte is encoded as eight binary decisions, each conditioned on the preceding bits. A decision
has a Krichevsky-Trofimov (KT) estimate for every context of 0 to ``depth`` preceding bytes. Each
context is weighted by the posterior probability that a longer context does not improve the model,
and predictions mix the estimates of all depths using those weights.

A ``gram`` is a byte n-gram (a byte and its context) packed into an integer, with the most recent
byte in the least significant position. A ``node`` is an n-gram whose least significant byte is
replaced by a 1 followed by the bits already encoded.
"""

import math
from functools import reduce
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import checkpoint_to_parquet
from tillbook.llm.texts import get_bytes_and_offsets

MAX_DEPTH = 6
# Never occurs in UTF-8, so it serves as both the end-of-text marker and the initial context padding.
BOUNDARY = b"\xff"


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram of every byte and end-of-text marker, and the n-gram count per text."""
    padded = pc.binary_join_element_wise(
        BOUNDARY * 7, texts.cast(pa.binary()), BOUNDARY, b""
    )
    data, offsets = get_bytes_and_offsets(padded)
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
    within_text = np.ones(len(windows), bool)
    within_text[offsets[1:-1, None] - np.arange(1, 8)] = False
    return (windows & _ngram_mask(depth))[within_text], np.diff(offsets) - 7


def compute_code_lengths(ngram_counts: DataFrame, depth: int) -> DataFrame:
    """Compute each ``gram``'s code length in ``bits`` from its training ``count``, which may be 0."""
    decisions = ngram_counts.selectExpr(
        "*", "explode(sequence(0, 7)) as later"
    ).selectExpr(
        "gram",
        "count",
        "(gram & -256) | shiftright(256 | (gram & 255), later + 1) as node",
        "getbit(gram, later) as bit",
    )
    leaves = decisions.groupBy("node").agg(
        F.expr("sum(count * (1 - bit))").alias("zeros"),
        F.expr("sum(count * bit)").alias("ones"),
    )
    levels = [
        checkpoint_to_parquet(leaves).withColumns(
            {"stop": F.lit(1.0), "weighted": _log_kt_estimate()}
        )
    ]
    for parent_depth in reversed(range(depth)):
        levels.insert(
            0, checkpoint_to_parquet(_compute_parent_weights(levels[0], parent_depth))
        )

    predictions = decisions.join(_mix_depth_probabilities(levels), "node")
    probability = F.when(F.col("bit") == 1, F.col("one")).otherwise(F.col("zero"))
    return predictions.groupBy("gram").agg((-F.sum(F.log2(probability))).alias("bits"))


def _compute_parent_weights(children: DataFrame, depth: int) -> DataFrame:
    """Weight each node at ``depth`` as the mean of its KT estimate and its children's product."""
    parents = children.groupBy(
        F.col("node").bitwiseAND(_ngram_mask(depth)).alias("node")
    ).agg(
        F.sum("zeros").alias("zeros"),
        F.sum("ones").alias("ones"),
        F.sum("weighted").alias("split"),
    )
    log_kt, log_split = F.col("own"), F.col("split")
    log_sum = F.greatest(log_kt, log_split) + F.log1p(F.exp(-F.abs(log_kt - log_split)))
    return parents.withColumn("own", _log_kt_estimate()).select(
        "node",
        "zeros",
        "ones",
        F.exp(log_kt - log_sum).alias("stop"),
        (log_sum - math.log(2)).alias("weighted"),
    )


def _mix_depth_probabilities(levels: list[DataFrame]) -> DataFrame:
    """Compute the probabilities of a ``zero`` and a ``one`` bit at each leaf node.

    From the root down, each depth takes its share of the weight remaining after shorter contexts.
    A node has at most 256 children, so these joins have no hot keys.
    """

    def add_level_contribution(nodes: DataFrame) -> DataFrame:
        return nodes.selectExpr(
            "node",
            "zero + rest * stop * (zeros + 0.5d) / (zeros + ones + 1) as zero",
            "one + rest * stop * (ones + 0.5d) / (zeros + ones + 1) as one",
            "rest * (1 - stop) as rest",
        )

    mixture = add_level_contribution(
        levels[0].selectExpr("*", "0d as zero", "0d as one", "1d as rest")
    )
    for depth, children in enumerate(levels[1:]):
        children = children.withColumn(
            "parent", F.col("node").bitwiseAND(_ngram_mask(depth))
        )
        mixture = add_level_contribution(
            children.join(mixture.withColumnRenamed("node", "parent"), "parent")
        )
    return mixture.drop("rest")


def _log_kt_estimate() -> Column:
    """Return the log Krichevsky-Trofimov probability of a node's ``zeros`` and ``ones`` counts."""
    zeros, ones = F.col("zeros"), F.col("ones")
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma with Stirling's series.

    The argument is shifted by eight to keep ten digits of accuracy for small inputs.
    """
    z = x + 8
    series = 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    shift_correction = F.log(reduce(mul, (x + i for i in range(8))))
    return (
        (z - 0.5) * F.log(z) - z + math.log(2 * math.pi) / 2 + series - shift_correction
    )


def _ngram_mask(depth: int) -> int:
    return 256 ** (depth + 1) - 1
