"""Master data, and lookup tables that map user-entered names to ids.

Names are not unique in the master data. Lookups are deduplicated by keeping the lowest id per
normalized name, so each has one row per key and joining to it never causes fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.text import normalize_join_key


def get_master_records(masters: DataFrame, kind: str, **columns: str) -> DataFrame:
    """Return records of one kind as ``<kind>_id``, ``<kind>_name`` and the aliased ``columns``."""
    column_mapping = {
        f"{kind}_id": "record_id",
        f"{kind}_name": "record_name",
        **columns,
    }
    records = masters.filter(F.col("kind") == kind)
    return records.selectExpr(
        *(f"{source} as {alias}" for alias, source in column_mapping.items())
    )


def build_name_lookup(masters: DataFrame, kind: str) -> DataFrame:
    """Build a lookup from ``<kind>_key``, the normalized name, to ``<kind>_id``."""
    keyed = get_master_records(masters, kind).withColumn(
        f"{kind}_key", normalize_join_key(f"{kind}_name")
    )
    return keyed.groupBy(f"{kind}_key").agg(F.min(f"{kind}_id").alias(f"{kind}_id"))


def build_sku_lookup(products: DataFrame) -> DataFrame:
    """Build a lookup from normalized ``sku_key`` to ``product_id``, including inactive products."""
    keyed = products.select(normalize_join_key("sku").alias("sku_key"), "product_id")
    return keyed.groupBy("sku_key").agg(F.min("product_id").alias("product_id"))


def warehouses(masters: DataFrame) -> DataFrame:
    """Return each location of a known branch, with the location and branch ids and names."""
    locations = get_master_records(masters, "location", branch_id="parent_id")
    return locations.join(get_master_records(masters, "branch"), "branch_id")
