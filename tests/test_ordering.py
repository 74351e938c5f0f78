from itertools import accumulate as running
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import values
from tests.support.tables import make_df
from tillbook.operators import ordering


@pytest.mark.parametrize("split", [False, True])
def test_accumulate_matches_reference_implementation(spark, as_on_a_cluster, split):
    rng = Random(2)
    rows = [
        (rng.choice([1, 1, 1, 2, None]), seq_no, rng.choice([None, -3, 5, 8]))
        for seq_no in range(200)
    ]
    expected = []
    for key in (1, 2, None):
        group = [row for row in rows if row[0] == key]
        prefixes = running(([] if row[2] is None else [row[2]] for row in group))
        expected += [
            (row[1], sum(prefix) if prefix else None, min(prefix, default=None))
            for row, prefix in zip(group, prefixes)
        ]
    rng.shuffle(rows)
    input_df = make_df(spark, "key int, turn int, total int", rows).withColumn(
        "lowest", F.col("total")
    )
    aggregations = {"total": F.sum, "lowest": F.min}
    result_df = ordering.accumulate(input_df, ["key"], ["turn"], aggregations, split)
    assert values(result_df, "turn", "total", "lowest") == sorted(expected)


def test_group_row_number_splits_hot_key_across_partitions(
    spark, as_on_a_cluster, set_conf
):
    set_conf(
        {
            ordering.HOT_GROUP_ROWS_CONFIG_KEY: "100",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    df = spark.range(3000).withColumn("key", F.expr("if(id < 2000, -1, id % 50)"))
    numbered_df = ordering.add_group_row_number(df, ["key"], ["id"], "place")
    rows = numbered_df.withColumn("task", F.spark_partition_id()).collect()
    hot_key_rows = [row for row in rows if row.key == -1]
    assert len(rows) == 3000
    assert all(row.place == row.id + 1 for row in hot_key_rows)
    assert all(row.place == (row.id - 2000) // 50 + 1 for row in rows if row.key != -1)
    assert len({row.task for row in hot_key_rows}) > 4


def test_global_row_number_is_gapless_across_partitions(spark, as_on_a_cluster):
    df = spark.range(1000, numPartitions=4).select(
        (F.col("id") * 7 % 1000).alias("value")
    )
    numbered_df = ordering.add_global_row_number(df, ["value"], "place")
    assert values(numbered_df) == [(value, value + 1) for value in range(1000)]


def test_global_row_number_and_max_id_handle_empty_input(spark):
    empty_df = spark.range(10).filter("id < 0")
    assert ordering.add_global_row_number(empty_df, ["id"], "place").collect() == []
    assert spark.range(1).select(ordering.get_max_id(empty_df, "id")).first()[0] == 0
