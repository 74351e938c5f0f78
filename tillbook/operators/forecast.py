"""Weekly demand forecasting per store and product.

Most store-product pairs sell a few units a month, so their own history is mostly noise. The
forecast blends three weekly rates: the pair's quantity, its sales count times the chain's average
quantity per sale, and the sales expected from store size and product popularity. The blend weights
are fitted by forecasting the last training week from the weeks before it.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.frames import lookup_join
from tillbook.operators.sales import enrich_sales_lines, is_paid, add_sales_keys
from tillbook.sources.scratch import materialize

# Exponential decay factor: the weight of a week relative to the following week.
WEEKLY_DECAY = 0.95

# Prior blend weights, and the regularization strength as an equivalent number of pairs.
_DEFAULT_BLEND = np.array([0.0, 0.6, 0.4])
_DEFAULT_BLEND_WEIGHT = 2_000

# Weeks are counted back from the test week, which is week 0.
_TEST_WEEK, _FITTING_WEEK = 0, 1
_WEEKS = (_TEST_WEEK, _FITTING_WEEK)


def aggregate_daily_demand(
    lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate sales count and quantity per store, product and day.

    Includes both posted and unposted sales, and excludes refunds.
    """
    sales = add_sales_keys(
        lines.filter(is_paid(F.col("base_price")) & (F.col("quantity") > 0))
    )
    daily_sales = sales.groupBy("store_key", "sku_key", "sales_date").agg(
        F.count("*").alias("n_sales"), total("quantity").alias("qty")
    )
    return enrich_sales_lines(daily_sales, stores, products).select(
        "branch_id", "product_id", "sales_date", "n_sales", "qty"
    )


def forecast_last_week(demand: DataFrame) -> DataFrame:
    """Forecast the last seven days of demand for each pair with earlier history.

    Returns ``forecast_qty`` alongside ``actual_qty`` and the previous week's ``previous_qty``.
    ``demand`` is the output of ``aggregate_daily_demand``. It is scanned twice and should be cheap
    to recompute.
    """
    pairs = materialize(_aggregate_pair_history(demand))
    history_cols = [
        f"{name}_before_{week}" for name in ("sales", "qty") for week in _WEEKS
    ]
    chain_totals = pairs.agg(
        F.max("age").alias("age"), *(F.sum(c).alias(c) for c in history_cols)
    ).first()
    for key in ("branch_id", "product_id"):
        sales_totals = (
            F.sum(f"sales_before_{week}").alias(f"{key}_sales_{week}")
            for week in _WEEKS
        )
        pairs = lookup_join(pairs, pairs.groupBy(key).agg(*sales_totals), key)
    weights = _fit_blend(pairs, _estimate_weekly_rates(chain_totals, _FITTING_WEEK))
    rates = _estimate_weekly_rates(chain_totals, _TEST_WEEK)
    forecast = sum(weight * rate for weight, rate in zip(weights.tolist(), rates))
    return pairs.select(
        "branch_id",
        "product_id",
        "previous_qty",
        "actual_qty",
        F.round(F.greatest(forecast, F.lit(0.0)), 4).alias("forecast_qty"),
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Sum the squared errors of the forecast and of the previous-week and zero baselines."""
    predictions = {
        "forecast": "forecast_qty",
        "previous_week": "previous_qty",
        "zero": F.lit(0),
    }
    errors = (
        F.sum(F.pow(F.try_subtract(prediction, "actual_qty"), 2)).alias(f"{name}_error")
        for name, prediction in predictions.items()
    )
    return forecast.agg(F.count("*").alias("n_pairs"), *errors)


def _aggregate_pair_history(demand: DataFrame) -> DataFrame:
    """Aggregate each pair's test and fitting week quantities and the decayed sums before each."""
    last_day = demand.agg(F.max("sales_date")).scalar()
    age = F.col("age")
    decayed_sums = (
        F.sum(
            F.when(age > week, F.pow(WEEKLY_DECAY, age - week - 1) * F.col(column))
        ).alias(f"{name}_before_{week}")
        for name, column in (("sales", "n_sales"), ("qty", "qty"))
        for week in _WEEKS
    )
    return (
        demand.withColumn("age", F.floor(F.datediff(last_day, "sales_date") / 7))
        .groupBy("branch_id", "product_id")
        .agg(
            F.max(age).alias("age"),
            total(F.when(age == _TEST_WEEK, F.col("qty"))).alias("actual_qty"),
            total(F.when(age == _FITTING_WEEK, F.col("qty"))).alias("previous_qty"),
            *decayed_sums,
        )
        .filter(age > _TEST_WEEK)
    )


def _estimate_weekly_rates(chain_totals: Row, week: int) -> list[Column]:
    """Return the three estimates of a pair's quantity in ``week``, using only earlier weeks."""
    total_sales = chain_totals[f"sales_before_{week}"]
    total_qty = chain_totals[f"qty_before_{week}"]
    if not total_sales:
        return [F.lit(0.0)] * len(_DEFAULT_BLEND)
    effective_weeks = (1 - WEEKLY_DECAY ** (chain_totals["age"] - week)) / (
        1 - WEEKLY_DECAY
    )
    weekly_qty_per_sale = total_qty / total_sales / effective_weeks
    store_share = F.col(f"branch_id_sales_{week}") / total_sales
    expected_sales = store_share * F.col(f"product_id_sales_{week}")
    return [
        F.col(f"qty_before_{week}") / effective_weeks,
        F.col(f"sales_before_{week}") * weekly_qty_per_sale,
        expected_sales * weekly_qty_per_sale,
    ]


def _fit_blend(pairs: DataFrame, rates: list[Column]) -> np.ndarray:
    """Fit the blend weights with ridge regression, regularized toward the default blend.

    Spark aggregates the required moments in a single pass.
    """
    terms = [*rates, F.col("previous_qty").cast("double")]
    n_pairs, *sums = (
        pairs.filter(F.col("age") > _FITTING_WEEK)
        .agg(F.count("*"), *(F.sum(rate * term) for rate in rates for term in terms))
        .first()
    )
    if not any(sums):
        return _DEFAULT_BLEND
    moments = np.reshape(sums, (len(rates), len(terms)))
    gram, target = moments[:, :-1], moments[:, -1]
    penalty = _DEFAULT_BLEND_WEIGHT * gram.diagonal().mean() / n_pairs
    return np.linalg.solve(
        gram + penalty * np.eye(len(rates)), target + penalty * _DEFAULT_BLEND
    )
