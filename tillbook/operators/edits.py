"""Detect newer versions of staged orders and compare them with the staged lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import TOTAL_TYPE, total
from tillbook.operators.frames import union_by_name
from tillbook.operators.orders import LANDING_KEY

REPLACED = "replaced"
LOCKED = "locked"

# Maps each reported delta to the staging column that it compares.
CHANGE_COLUMNS = {
    "qty_change": "quantity",
    "subtotal_change": "subtotal_detail",
    "points_change": "amount_point",
    "vouchers_change": "amount_voucher",
}


def get_latest_edits(versions: DataFrame, known_versions: DataFrame) -> DataFrame:
    """Return each known order's latest version, if it is newer than all its ``known_versions``.

    Ties on ``modified_at`` go to the version that landed first. A known order without a version is
    treated as older than any incoming version.
    """
    incoming = versions.select(
        "order_id", F.struct("*").alias("edit"), _version_sort_key().alias("offered")
    )
    existing = known_versions.select("order_id", _version_sort_key().alias("held"))
    compared = union_by_name(incoming, existing).groupBy("order_id")
    compared = compared.agg(
        F.max_by("edit", "offered").alias("edit"),
        (F.max("offered") > F.max("held")).alias("is_later"),
    )
    return compared.filter("is_later").select("edit.*")


def compare_edits(edited_lines: DataFrame, staged_lines: DataFrame) -> DataFrame:
    """Return each order's ``CHANGE_COLUMNS`` deltas (edited minus staged) and the ``action`` to take.

    An order with any posted or held line is locked, because accounting already depends on its lines.
    """
    is_edit = F.isnull("id")
    combined = union_by_name(
        edited_lines.select(
            "order_id", *LANDING_KEY, "modified_at", *CHANGE_COLUMNS.values()
        ),
        staged_lines.select("order_id", "id", "is_sync", *CHANGE_COLUMNS.values()),
    )
    deltas = (
        total(F.when(is_edit, F.col(column)).otherwise(-F.col(column)))
        .cast(TOTAL_TYPE)
        .alias(name)
        for name, column in CHANGE_COLUMNS.items()
    )
    return combined.groupBy("order_id").agg(
        *(F.max(name).alias(name) for name in (*LANDING_KEY, "modified_at")),
        F.when(F.count("is_sync") > 0, LOCKED).otherwise(REPLACED).alias("action"),
        F.count("id").alias("n_before"),
        F.count_if(is_edit).alias("n_edited"),
        *deltas,
    )


def _version_sort_key() -> Column:
    inverted_landing_key = (F.bitwise_not(name).alias(name) for name in LANDING_KEY)
    return F.struct("modified_at", *inverted_landing_key)
