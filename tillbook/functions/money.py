"""Exact decimal arithmetic.

Spark silently reduces the product or quotient of high-precision decimals to a scale of six.
Amounts are rounded only once, at the end, so these helpers preserve the full scale until then.
"""

from collections.abc import Callable
from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import cast_if_matches

MONEY_TYPE = "decimal(18,6)"
PERCENT_TYPE = "decimal(5,2)"
TOTAL_TYPE = "decimal(38,6)"

# Product of two amounts. One digit of headroom lets two products be added without losing scale.
EXACT_PRODUCT_TYPE = "decimal(37,12)"


def parse_cell_number(text: Column) -> Column:
    """Parse an amount from a trimmed spreadsheet cell; null unless in plain decimal notation."""
    return cast_if_matches(text, r"-?[0-9]{1,12}(?:\.[0-9]+)?", MONEY_TYPE)


def null_to_zero(amount: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are none."""
    return null_to_zero(F.sum(amount)).cast(TOTAL_TYPE)


def round_half_up(amount: Column | str, scale: int) -> Column:
    """Round the amount to ``scale`` decimal places, half away from zero."""
    return F.round(amount, scale).cast(f"decimal(38,{scale})")


def truncate_quantity(quantity: Column) -> Column:
    """Truncate the quantity toward zero."""
    return quantity.cast("bigint")


def multiply_exact(quantity: Column, price: Column) -> Column:
    """Return ``quantity * price`` at scale 12, even if the operands are high-precision sums."""
    units = truncate_quantity(quantity)
    fraction = (quantity - units).cast("decimal(6,6)")
    price = price.cast("decimal(31,6)")
    return (
        (units * price).cast(EXACT_PRODUCT_TYPE)
        + (fraction * price).cast(EXACT_PRODUCT_TYPE)
    ).cast(EXACT_PRODUCT_TYPE)


def divide_and_round(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide and round once, half away from zero, to a ``scale`` of at most six; null for x / 0.

    Spark rounds a quotient of these types at the sixth decimal place, so the target digit is
    shifted to that position. Double rounding would turn 1.0049996 into 1.01.
    """
    shift = F.lit(Decimal(10 ** (6 - scale)))
    quotient = F.try_divide(
        numerator.cast("decimal(38,12)"), (denominator * shift).cast(TOTAL_TYPE)
    )
    return (quotient * shift).cast(f"decimal(38,{scale})")


def percent_to_factor(percent: Column) -> Column:
    """Return the multiplier ``1 + percent / 100``, at scale 8."""
    return percent * F.lit(Decimal("0.01")) + 1


def add_percent(amount: Column, percent: Column) -> Column:
    """Increase the amount by ``percent``, rounding once to scale 6; null on overflow."""
    return round_half_up(F.try_multiply(amount, percent_to_factor(percent)), 6)


def to_wide_decimal(*terms: Column) -> Column:
    """Sum decimals exactly into a struct of a 38-digit ``whole`` and a ``part`` in [0, 1).

    This "wide decimal" preserves a scale that a single decimal of the same magnitude could not.
    """
    field_names = [f"term_{i}" for i in range(len(terms))]

    def sum_terms(struct: Column) -> Column:
        fraction = reduce(add, (F.pmod(struct[name], 1) for name in field_names))
        whole = reduce(
            F.try_add,
            (F.floor(struct[name]) for name in field_names),
            F.floor(fraction),
        )
        return F.struct(whole.alias("whole"), F.pmod(fraction, 1).alias("part"))

    return _evaluate_once(
        F.struct(*(term.alias(name) for term, name in zip(terms, field_names))),
        sum_terms,
    )


def sum_wide_decimals(amount: Column) -> Column:
    """Aggregate function: sum wide decimals. Fields are null if the sum or any input overflows."""
    whole = F.when(F.bool_and(amount["whole"].isNotNull()), F.try_sum(amount["whole"]))
    return to_wide_decimal(whole, F.sum(amount["part"]))


def multiply_wide_decimal(amount: Column, factor: Column, scale: int) -> Column:
    """Multiply a wide decimal of scale 12 or less by a ``decimal(19, scale)`` factor."""
    shift, factor = F.lit(Decimal(10**scale)), factor.cast(f"decimal(19,{scale})")

    def multiply(struct: Column) -> Column:
        low = F.pmod(struct["whole"], shift)
        high = ((struct["whole"] - low) / shift).cast("decimal(38,0)")
        high_product = F.try_multiply(high, (factor * shift).cast("decimal(19,0)"))
        return to_wide_decimal(high_product, low * factor, struct["part"] * factor)

    return _evaluate_once(amount, multiply)


def round_wide_decimal(amount: Column, scale: int) -> Column:
    """Round a wide decimal once, as ``round_half_up`` does; null on overflow."""

    def to_decimal(struct: Column) -> Column:
        whole, fraction = struct["whole"], struct["part"]
        carry = ((whole < 0) & (fraction > 0)).cast("decimal(1,0)")
        truncated = (whole + carry).try_cast(f"decimal({38 - scale},0)")
        return F.try_add(truncated, F.round(fraction - carry, scale)).cast(
            f"decimal(38,{scale})"
        )

    return _evaluate_once(amount, to_decimal)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inlining it at every reference would make chained expressions grow exponentially.
    """
    return F.transform(F.array(value), func)[0]
