"""Test approximate aggregates against exact results, and models against holdout data."""

from decimal import Decimal
from math import isfinite

from tests.support.compare import read_export, run_sql, values
from tests.support.tables import make_df
from tillbook import Chain, Tables
from tillbook.operators import estimates, forecast, suggestions
from tillbook.plans import reports
from tillbook.queries import sales, stock

DEMAND_SCHEMA = "branch_id bigint, product_id bigint, sales_date date, n_sales bigint, qty decimal(38,6)"
PRODUCT_GROUPS = [(1, "product_group", "TOYS"), (2, "product_group", "SNACKS")]


def test_approx_distinct_counts_are_within_tolerance(spark, sample_data, awkward_data):
    exact_counts_sql = """
        SELECT outlet, coalesce(month, 'all') AS period, count(*) AS lines,
            count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS shoppers
        FROM (
            SELECT *, coalesce(upper(rtrim(outlet_name, ' ')), '') AS outlet,
                strftime(order_date, '%Y-%m') AS month
            FROM order_lines
        ) GROUP BY outlet, ROLLUP (month)
    """
    for data_dir in (str(sample_data / "sf0.1"), awkward_data):
        exact_rows = run_sql(exact_counts_sql, data_dir).to_pylist()
        exact_by_key = {(row["outlet"], row["period"]): row for row in exact_rows}
        approx_rows = sales.approx_store_orders(spark, data_dir).collect()
        assert len(approx_rows) == len(exact_by_key)
        for row in approx_rows:
            expected = exact_by_key[row.outlet, row.period]
            assert row.n_lines == expected["lines"]
            for metric in ("orders", "shoppers"):
                assert abs(row[f"approx_{metric}"] - expected[metric]) <= max(
                    2, 0.05 * expected[metric]
                )


def test_approx_quantiles_are_observed_costs_within_rank_tolerance(
    spark, sample_data, awkward_data
):
    sorted_costs_sql = """
        SELECT product_id, list(unit_cost ORDER BY unit_cost) AS costs
        FROM stock_ledger WHERE in_qty > 0 AND unit_cost IS NOT NULL GROUP BY 1
    """
    for data_dir in (str(sample_data / "sf0.1"), awkward_data):
        exact_rows = run_sql(sorted_costs_sql, data_dir).to_pylist()
        costs_by_product = {row["product_id"]: row["costs"] for row in exact_rows}
        approx_rows = stock.approx_cost_quantiles(spark, data_dir).collect()
        assert len(approx_rows) == len(costs_by_product)
        for row in approx_rows:
            costs = costs_by_product[row.product_id]
            assert row.n_receipts == len(costs)
            assert row.cost_p05 <= row.cost_p50 <= row.cost_p95
            for column, quantile in estimates.COST_QUANTILES.items():
                ranks = [
                    rank
                    for rank, cost in enumerate(costs, start=1)
                    if cost == row[column]
                ]
                assert (
                    min(abs(rank - quantile * len(costs)) for rank in ranks)
                    <= 1 + len(costs) / 100
                )


def test_quantiles_preserve_decimal_precision(spark):
    costs = [
        Decimal("-123456789012.123457"),
        Decimal("0.1"),
        Decimal("999999999999.999999"),
    ]
    ledger_df = make_df(
        spark, "stock_ledger", [(1, 1, "2024-01-01", 1, 0, cost) for cost in costs]
    )
    assert values(estimates.estimate_receipt_cost_quantiles(ledger_df)) == [
        (1, 3, *costs)
    ]


def test_forecast_outperforms_naive_baselines(spark, sample_data, tmp_path):
    tables = Tables(spark, str(sample_data / "sf0.1"))
    (metrics,) = read_export(
        reports.report_demand_forecast(tables, Chain(), str(tmp_path)).path
    )
    assert float(metrics["forecast_error"]) < 0.7 * float(
        metrics["previous_week_error"]
    )
    assert float(metrics["forecast_error"]) < 0.7 * float(metrics["zero_error"])


def test_forecast_has_no_data_leakage_from_test_week(spark):
    history = [
        (1, 1, "2024-01-01", 1, 3),
        (1, 1, "2024-01-14", 2, 2),
        (2, 1, "2024-01-07", 1, 5),
    ]

    def run_forecast(*test_week_rows):
        return values(
            forecast.forecast_last_week(
                make_df(spark, DEMAND_SCHEMA, [*history, *test_week_rows])
            )
        )

    low_demand_rows = run_forecast((1, 1, "2024-01-21", 1, 1))
    high_demand_rows = run_forecast(
        (1, 1, "2024-01-15", 9, 900), (3, 3, "2024-01-21", 1, 1)
    )
    assert [row[:4] for row in high_demand_rows] == [(1, 1, 2, 900), (2, 1, 0, 0)]
    assert [row[4] for row in high_demand_rows] == [row[4] for row in low_demand_rows]
    assert all(isfinite(row[4]) and row[4] > 0 for row in high_demand_rows)


def test_forecast_handles_single_training_week(spark):
    demand_df = make_df(
        spark, DEMAND_SCHEMA, [(1, 1, "2024-01-14", 1, 4), (1, 1, "2024-01-21", 1, 1)]
    )
    assert values(forecast.forecast_last_week(demand_df), "forecast_qty") == [4.0]


def test_group_suggestions_meet_holdout_accuracy_threshold(
    spark, sample_data, tmp_path
):
    tables = Tables(spark, str(sample_data / "sf0.1"))
    report = reports.report_group_suggestions(tables, str(tmp_path))
    assert report.rows.count() == tables.read("products").count()
    assert float(read_export(report.path)[0]["accuracy"]) >= 0.75


def test_group_suggestions_are_fitted_on_training_split_only(spark):
    def get_suggestions(*examples):
        products = [
            (product_id, None, name, None, group_id)
            for product_id, name, group_id in examples
        ]
        suggestions_df = suggestions.suggest_groups(
            make_df(spark, "products", products),
            make_df(spark, "master_records", PRODUCT_GROUPS),
        )
        return [row[1:] for row in values(suggestions_df)]

    training_examples = [(1, "red kite", 1), (2, "blue kite", 1), (3, "rice crisp", 2)]
    assert get_suggestions(
        *training_examples, (5, "CRISP", 1), (6, "crisp", 99), (7, None, None)
    )[3:] == [
        (1, "test", 2),
        (None, "unlabelled", 2),
        (None, "unlabelled", 1),
    ]
    assert get_suggestions((5, "kite", 1)) == [(1, "test", None)]
