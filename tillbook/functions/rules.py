"""Helpers for ordered rule evaluation and literal columns."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_matching_label(
    rules: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first rule whose condition is true. Null conditions do not match."""
    labels = (F.when(condition, label) for label, condition in rules.items())
    return F.coalesce(*labels, F.lit(default))


def literal_columns(**values: object) -> list[Column]:
    """Build one literal column per keyword. Integers are ``bigint`` to match ids and statuses."""
    return [
        (F.lit(value).cast("bigint") if type(value) is int else F.lit(value)).alias(
            name
        )
        for name, value in values.items()
    ]
