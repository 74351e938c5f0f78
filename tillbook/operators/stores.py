"""Resolve the chain's stores and the accounts their sales are posted to."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.config import Chain
from tillbook.functions.text import (
    contains_term,
    parse_id,
    normalize_key_value,
    normalize_join_key,
    matches_any,
)
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.masters import get_master_records
from tillbook.sources.scratch import materialize

# The code of the warehouse that a store sells from.
SALES_LOCATION_CODE = "001"

ACCOUNT_ID_COLUMNS = ("location_id", "customer_id", "customer_location_id")


def resolve_store_accounts(masters: DataFrame, chain: Chain = Chain()) -> DataFrame:
    """Return one row per store with its sales location, billing customer and delivery address.

    A store's customer is the one whose website field holds the branch id. If several records
    match, the lowest id is used and the ``n_`` columns give the match counts. Documents use
    ``booked_branch_id``, which is the store's own id unless it is booked under another store.

    The inputs are unioned and aggregated rather than joined. This keeps Spark's size estimate as
    small as the master table, so the planner can choose to broadcast the result up front.
    """
    branches = (
        get_master_records(masters, "branch")
        .filter(contains_term("branch_name", chain.name))
        .groupBy(F.upper(F.rtrim("branch_name")))
        .agg(F.min(F.struct("branch_id", "branch_name")).alias("first"))
        .select("first.*")
    )
    locations = get_master_records(
        masters, "location", branch_id="parent_id", code="record_code"
    )
    stores = (
        union_by_name(
            branches,
            locations.filter(F.col("code") == SALES_LOCATION_CODE),
            _get_branch_customers(masters),
        )
        .groupBy("branch_id")
        .agg(
            F.max("branch_name").alias("branch_name"),
            F.min("location_id").alias("location_id"),
            F.min("customer_id").alias("customer_id"),
            F.min_by("customer_location_id", "customer_id").alias(
                "customer_location_id"
            ),
            F.count("location_id").alias("n_locations"),
            F.count("customer_id").alias("n_customers"),
            F.zeroifnull(F.min_by("n_addresses", "customer_id")).alias(
                "n_customer_locations"
            ),
        )
        .filter(F.isnotnull("branch_name"))
    )
    is_skipped = matches_any("branch_name", chain.skipped_stores)
    has_required_ids = F.isnotnull("location_id") & F.isnotnull("customer_location_id")
    stores = stores.withColumns(
        {
            "store_key": normalize_join_key("branch_name"),
            "booked_branch_id": F.col("branch_id"),
            "skipped": is_skipped,
            "postable": has_required_ids & ~is_skipped,
        }
    )
    return (
        override_store_ids(stores, chain.booked_under) if chain.booked_under else stores
    )


def find_ambiguous_accounts(stores: DataFrame) -> DataFrame:
    """Return the stores with several candidates for an account id, for master data review."""
    count_cols = ("n_locations", "n_customers", "n_customer_locations")
    return stores.filter(F.greatest(*count_cols) > 1).select(
        "branch_id", "branch_name", *count_cols
    )


def override_store_ids(stores: DataFrame, booked_under: Mapping[str, str]) -> DataFrame:
    """Override the booked branch, location and customer ids of each store in ``booked_under``.

    The ids come from the host store it maps to, falling back to the store's own where the host has
    none. The delivery address is never overridden.
    """
    override_cols = ("booked_branch_id", "location_id", "customer_id")
    host_key_cases = (
        F.when(
            F.col("store_key") == normalize_key_value(store_name),
            normalize_key_value(host_name),
        )
        for store_name, host_name in booked_under.items()
    )
    host_lookup = stores.select(
        F.col("store_key").alias("host_key"), F.struct(*override_cols).alias("host")
    )
    stores_with_host = lookup_join(
        stores.withColumn("host_key", F.coalesce(*host_key_cases)),
        host_lookup,
        "host_key",
    )
    resolved_ids = {name: F.coalesce(f"host.{name}", name) for name in override_cols}
    # Materialize so Spark knows the result is small; the join inflates its size estimate.
    return materialize(
        stores_with_host.withColumns(resolved_ids).drop("host_key", "host")
    )


def _get_branch_customers(masters: DataFrame) -> DataFrame:
    """Return each customer that references a branch, with its lowest address id."""
    customers = get_master_records(masters, "customer", website="record_code")
    addresses = get_master_records(
        masters, "customer_location", customer_id="parent_id"
    )
    return (
        union_by_name(customers, addresses)
        .groupBy("customer_id")
        .agg(
            F.max(parse_id("website")).alias("branch_id"),
            F.min("customer_location_id").alias("customer_location_id"),
            F.count("customer_location_id").alias("n_addresses"),
        )
        .filter(F.isnotnull("branch_id"))
    )
