import os
from pathlib import Path

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.settings import CLUSTER_LIKE_CONF
from tests.support.tables import write_tables
from tillbook import Books, Tables, build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to verify that results ignore the session time zone.
        "spark.sql.session.timeZone": "America/Havana",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    """Return a directory of small tables populated with edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=7)
    )


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    """Return a factory that builds input tables from lists of rows; omitted tables are empty."""
    return lambda **rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), rows)
    )


@pytest.fixture
def make_books(spark, make_tables, tmp_path_factory):
    """Return a factory for empty ``Books`` that use the given rows as their initial data."""
    return lambda **rows: Books(
        spark, str(tmp_path_factory.mktemp("books")), make_tables(**rows)
    )


@pytest.fixture
def outbox(spark, tmp_path) -> Books:
    return Books(spark, str(tmp_path / "outbox"))


@pytest.fixture
def set_conf(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(settings: dict) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(set_conf):
    """Force the code paths used for large datasets for one test."""
    set_conf(CLUSTER_LIKE_CONF)
