"""Spark session configuration for the tests."""

from tillbook.operators.ordering import HOT_GROUP_ROWS_CONFIG_KEY

# Force small tables through the large-table code paths: no broadcast joins, multiple shuffle
# partitions, and every group treated as a hot key.
CLUSTER_LIKE_CONF = {
    HOT_GROUP_ROWS_CONFIG_KEY: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}
