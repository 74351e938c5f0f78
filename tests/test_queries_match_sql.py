"""Check that every query with a reference SQL statement returns exactly the same rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_rows, run_sql
from tests.support.settings import CLUSTER_LIKE_CONF
from tests.support.tables import write_tables
from tillbook.queries.index import QUERIES
from tillbook.queries.sql import render_statement, list_statement_names

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]

# Queries that assign sequence numbers or compute running totals are most sensitive to partitioning.
ORDERED_QUERIES = [
    "daily_close_job",
    "shortages_as_of_day",
    "purchase_import_job",
    "transfer_dispatch_job",
    "transfer_approval_job",
    "transfer_receipt_job",
    "order_edit_merge_job",
    "till_to_books_audit",
    "product_import_job",
    "promotion_feed_job",
    "month_end_stock_report",
    "products_bought_together",
]

CASES = [
    *((name, "awkward") for name in QUERIES_WITH_SQL),
    *((name, "sample") for name in QUERIES_WITH_SQL),
    *((name, "empty") for name in ORDERED_QUERIES),
    *((name, "spread out") for name in ORDERED_QUERIES),
]


@pytest.fixture(scope="module")
def settings(spark, awkward_data, sample_data, tmp_path_factory):
    """Map each test scenario to its Spark session and input directory."""
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        cluster_like_session.conf.set(key, value)
    return {
        "awkward": (spark, awkward_data),
        "sample": (spark, str(sample_data / "sf0.001")),
        "empty": (spark, write_tables(tmp_path_factory.mktemp("empty"), {})),
        "spread out": (cluster_like_session, awkward_data),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Yield a future per selected case, run concurrently as small queries leave most cores idle."""

    def run_query(name, setting):
        return QUERIES[name](*settings[setting]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["setting"])
        for item in request.session.items
        if item.originalname == "test_query_matches_its_statement"
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "setting"), CASES)
def test_query_matches_its_statement(results, settings, name, setting):
    _, data_dir = settings[setting]
    expected = run_sql(render_statement(name), data_dir)
    assert_same_rows(results[name, setting].result(), expected)
    if setting == "awkward":
        assert (
            expected.num_rows > 0
        ), "the awkward tables must give every query something to return"
