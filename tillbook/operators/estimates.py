"""Cheap approximate checks on loads and costs, using fixed-size mergeable sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import MONEY_TYPE
from tillbook.functions.text import normalize_join_key, null_to_empty

# 2^14 buckets keep the standard error of a distinct count under one percent.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

COST_QUANTILES = {"cost_p05": 0.05, "cost_p50": 0.5, "cost_p95": 0.95}

# Below this limit, an amount with six decimal places round-trips through a double without loss.
_MAX_EXACT_DOUBLE_COST = 10**9


def estimate_outlet_order_counts(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct orders and shoppers per outlet, by month and for ``all``.

    The lines are scanned once: the monthly sketches are merged to get the overall estimate.
    """
    monthly_sketches = (
        lines.withColumn("outlet", null_to_empty(normalize_join_key("outlet_name")))
        .groupBy("outlet", F.trunc(F.to_date("order_date"), "month").alias("month"))
        .agg(
            F.count("*").alias("n_lines"),
            _distinct_sketch("order_id").alias("orders"),
            _distinct_sketch("customer_id").alias("shoppers"),
        )
    )
    periods = F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("orders", "shoppers")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("outlet", "period")
        .agg(F.sum("n_lines").alias("n_lines"), *estimates)
    )


def filter_costed_receipts(ledger: DataFrame) -> DataFrame:
    """Filter the ledger to inbound movements with a known unit cost."""
    return ledger.filter((F.col("in_qty") > 0) & F.isnotnull("unit_cost"))


def estimate_receipt_cost_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate receipt cost quantiles per product. Each quantile is an observed cost.

    The sketch uses doubles, so the rare cost that exceeds double precision is recovered by a join.
    """
    costs = filter_costed_receipts(ledger).withColumn(
        "rough", F.col("unit_cost").cast("double")
    )
    approx_quantiles = F.percentile_approx(
        "rough", list(COST_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    product_quantiles = costs.groupBy("product_id").agg(
        F.count("*").alias("n_receipts"), approx_quantiles.alias("estimates")
    )
    large_costs = (
        costs.filter(
            ~F.col("unit_cost").between(-_MAX_EXACT_DOUBLE_COST, _MAX_EXACT_DOUBLE_COST)
        )
        .groupBy("product_id", "rough")
        .agg(F.min("unit_cost").alias("exact"))
    )
    cost = F.coalesce("exact", F.col("rough").try_cast(MONEY_TYPE))
    quantile_cols = (
        F.max(F.when(F.col("index") == index, cost)).alias(name)
        for index, name in enumerate(COST_QUANTILES)
    )
    return (
        product_quantiles.select("*", F.posexplode("estimates").alias("index", "rough"))
        .join(large_costs, ["product_id", "rough"], "left")
        .groupBy("product_id", "n_receipts")
        .agg(*quantile_cols)
    )


def _distinct_sketch(column: str) -> Column:
    """Build a HyperLogLog sketch. Values are hashed first because it would skip empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_BITS
    )
