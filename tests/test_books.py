from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.compare import values
from tests.support.tables import make_df
from tillbook.plans import upkeep
from tillbook.plans.ids import get_last_id, record_last_id
from tillbook.sources.books import ConcurrentRunError
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.schemas import SCHEMAS
from tillbook.sources.scratch import SHARED_FOLDER_SETTING, materialize


def publish(books, table, df):
    run = books.begin()
    run.append(table, df)
    return run.publish()


def test_writes_are_not_visible_until_published(spark, outbox):
    run = outbox.begin()
    run.append_all({"first": spark.range(2), "second": spark.range(3)})
    run.finish_writing()
    assert not outbox.has("first")
    with pytest.raises(KeyError):
        outbox.read("first")
    run.publish()
    assert (values(outbox.read("first")), values(outbox.read("second"))) == (
        [0, 1],
        [0, 1, 2],
    )


def test_publish_is_atomic_when_a_write_fails(spark, outbox):
    run = outbox.begin()
    run.append("sound", spark.range(2))
    run.append(
        "broken", spark.range(1).select(F.raise_error("lost").cast("int").alias("id"))
    )
    with pytest.raises(PySparkException, match="lost"):
        run.publish()
    assert not outbox.has("sound")


def test_concurrent_run_fails_if_another_publishes_first(spark, outbox):
    stale_run = outbox.begin()
    stale_run.append("numbers", spark.range(5, 6))
    publish(outbox, "numbers", spark.range(1))
    assert not stale_run.has("numbers")
    with pytest.raises(ConcurrentRunError):
        stale_run.publish()
    assert values(outbox.read("numbers")) == [0]


def test_notes_only_run_is_not_published_once_tables_exist(spark, outbox):
    for is_first_run in (True, False):
        run = outbox.begin()
        run.append("numbers", spark.range(0))
        run.note("remarks", spark.range(1))
        result = run.publish()
        assert result.published == is_first_run
        assert values(result.read("remarks")) == [0]
    assert values(outbox.read("remarks")) == [0]


def test_partition_rewrite_replaces_initial_appended_and_rewritten_rows(
    spark, make_books
):
    rates_table = PartitionedTable("fx_rates", "_odd", lambda: F.col("rate_id") % 2)
    books = make_books(fx_rates=[(1, "opening"), (2, "opening")])
    publish(books, "fx_rates", make_df(spark, "fx_rates", [(3, "appended")]))
    expected = {1: "opening", 2: "opening", 3: "appended"}

    def upsert(updates, target_df):
        updates_df = make_df(spark, "fx_rates", list(updates.items()))
        return target_df.join(updates_df, "rate_id", "left_anti").unionByName(
            updates_df
        )

    for updates in ({1: "a", 4: "a"}, {3: "b", 4: "b"}, {1: "c"}, {4: "d"}):
        run = books.begin()
        rates_table.rewrite(run, {key % 2 for key in updates}, partial(upsert, updates))
        rewritten_df = run.publish().read("fx_rates")
        expected |= updates
        assert values(books.read("fx_rates"), "rate_id", "currency") == sorted(
            expected.items()
        )
    assert values(rewritten_df, "rate_id") == [2, 4] and rewritten_df.columns == list(
        SCHEMAS["fx_rates"]
    )
    assert values(books.opening.read("fx_rates"), "currency") == ["opening", "opening"]


def test_run_result_returns_empty_df_for_unmodified_table(spark, outbox):
    publish(outbox, "numbers", spark.range(2))
    numbers_df = publish(outbox, "other", spark.range(1)).read("numbers")
    assert numbers_df.dtypes == [("id", "bigint")] and numbers_df.isEmpty()


def test_compact_merges_files_and_preserves_rows(spark, outbox):
    for start in range(3):
        publish(outbox, "numbers", spark.range(start, 3))
    upkeep.compact(outbox, "numbers")
    assert len(outbox.read("numbers").inputFiles()) == 1
    assert values(outbox.read("numbers")) == [0, 1, 1, 2, 2, 2]


def test_compact_recent_stops_at_last_large_directory(spark, outbox, monkeypatch):
    monkeypatch.setattr(upkeep, "_LARGE_FOLDER_BYTES", 10_000)
    for df in (spark.range(1), spark.range(1, 9000)):
        publish(outbox, "numbers", df.coalesce(1))
    historical_files = set(outbox.read("numbers").inputFiles())
    for number in (9000, 9001, 9002):
        publish(outbox, "numbers", spark.range(number, number + 1, numPartitions=1))
    assert upkeep.compact_recent(outbox).published
    current_files = set(outbox.read("numbers").inputFiles())
    assert (
        historical_files < current_files and len(current_files - historical_files) == 1
    )
    assert values(outbox.read("numbers")) == list(range(9003))
    assert not upkeep.compact_recent(outbox).published


def test_compact_skips_text_format_tables(spark, outbox):
    for name in ("a", "b"):
        run = outbox.begin()
        lines_df = spark.range(3, numPartitions=1).selectExpr(
            "string(id) line", f"'{name}' request"
        )
        run.append("bodies", lines_df, ["request"], "text")
        run.publish()
    assert not upkeep.compact(outbox, "bodies").published


def test_materialize_writes_to_shared_directory(spark):
    (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get(SHARED_FOLDER_SETTING) in file_uri


def test_run_cleans_up_only_its_own_scratch_files(spark, outbox):
    def create_scratch_file() -> Path:
        (file_uri,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(file_uri.removeprefix("file://"))

    preexisting_file = create_scratch_file()
    with outbox.begin():
        run_file = create_scratch_file()
        assert run_file.exists()
    assert preexisting_file.exists() and not run_file.exists()


def test_run_number_and_id_counters_persist_across_runs(outbox):
    for run_no in range(1, 20):
        run = outbox.begin()
        assert (run.number, get_last_id(run, "numbers", "id")) == (
            run_no,
            10 * (run_no - 1),
        )
        record_last_id(run, "numbers", 10 * run_no)
        run.publish({"stream": run_no})
