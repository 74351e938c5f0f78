"""Parse and serialize typed values in the point-of-sale service's JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import cast_if_matches
from tillbook.functions.times import ISO_DATE_PATTERN

_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]{1,4})?"
_TIMESTAMP_PATTERN = ISO_DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"


def parse_json_amount(text: Column, data_type: str) -> Column:
    """Parse a quoted or unquoted number as ``data_type``; null if invalid or on overflow."""
    return cast_if_matches(text, _NUMBER_PATTERN, data_type)


def parse_json_timestamp(text: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss with optional fractional seconds; null if invalid."""
    return cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_json_boolean(value: Column) -> Column:
    """Extract a boolean from a variant; null for other types, so "true" and 1 are not coerced."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def to_json_number(amount: Column) -> Column:
    """Cast an amount so ``to_json`` writes a number without trailing zeros: 2, not 2.000000."""
    return amount.cast("variant")


def to_json_object(*fields: Column | str) -> Column:
    """Serialize the fields as a JSON object, omitting nulls regardless of the session default."""
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
