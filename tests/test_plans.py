"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.tables import make_df, staged_line
from tillbook.operators import orders
from tillbook.operators.frames import lookup_join
from tillbook.plans.staging import append_staging, read_staging
from tillbook.queries.index import QUERIES


@pytest.fixture
def plan(capsys, set_conf):
    truncation_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    set_conf(dict.fromkeys(truncation_keys, "9999"))

    def explain(df) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "store_day_totals",
        "fifo_sales_cost",
        "shortages_as_of_day",
        "page_fetch_audit",
        "purchase_fx_rates",
        "transfer_form_check",
        "product_rows_clean",
        "promotion_sales",
        "attendance_pay_detail",
    ],
)
def test_no_cross_joins_unpartitioned_windows_or_python_udfs(
    spark, awkward_data, plan, name
):
    plan_text = plan(QUERIES[name](spark, awkward_data))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|MapIn", plan_text)
    for window in re.findall(r"Window \[.*", plan_text):
        assert len(re.findall(r"\], \[", window)) == 2, f"no partition keys in {window}"


def test_daily_sales_prunes_columns_and_aggregates_before_join(
    spark, awkward_data, plan
):
    plan_lines = plan(QUERIES["daily_store_sales"](spark, awkward_data)).splitlines()
    scan_idx = next(
        n for n, line in enumerate(plan_lines) if "order_lines.parquet" in line
    )
    assert (
        "IsNull(is_sync)" in plan_lines[scan_idx]
        and "GreaterThan(base_price" in plan_lines[scan_idx]
    )
    assert plan_lines[scan_idx].partition("ReadSchema")[2].count(":") == 1 + 11
    above_scan = "\n".join(plan_lines[:scan_idx])
    assert above_scan.count("Exchange hashpartitioning") == 1
    assert above_scan.rindex("Join") < above_scan.index("Exchange hashpartitioning")


def test_response_body_is_parsed_once(spark, awkward_data, plan):
    responses_df = spark.read.parquet(f"{awkward_data}/pos_responses.parquet")
    names = (
        "order_tenders",
        "page_fetch_audit",
        "product_feed_results",
        "promotion_feed_results",
    )
    dfs = [QUERIES[name](spark, awkward_data) for name in names]
    dfs.append(orders.scan_order_pages(responses_df))
    assert [plan(df).count("parseJson") for df in dfs] == [1] * len(dfs)


def test_pay_filters_do_not_reparse_punches(spark, awkward_data, plan):
    plan_text = plan(QUERIES["attendance_pay_detail"](spark, awkward_data))
    assert not re.search(r"Filter .*regexp_extract", plan_text)


def test_date_range_prunes_staging_partitions(spark, make_books, plan):
    books = make_books()
    run = books.begin()
    append_staging(run, make_df(spark, "order_lines", [staged_line(1)]))
    run.publish()
    plan_text = plan(read_staging(books, date(2024, 1, 6)))
    assert re.search(
        r"PartitionFilters: \[[^\]]*order_day#\d+ >= 2024-01-06", plan_text
    )


def test_lookup_join_on_aggregated_table_splits_skewed_partition(spark, plan, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).withColumn(
        "key", F.expr("if(id % 3 = 0, 0, id)")
    )
    lookup_df = spark.range(100).groupBy(F.col("id").alias("key")).count()
    joined_df = lookup_join(skewed_df, lookup_df, "key")
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan(joined_df)
