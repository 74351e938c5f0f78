from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support.compare import values
from tests.support.tables import make_df
from tillbook.functions import json_values, money, text, times


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's output for each input in the ``text`` column."""

    def assert_outputs(expression, expected: dict) -> None:
        df = make_df(spark, "text string", [(value,) for value in expected])
        assert dict(df.select("text", expression).collect()) == expected

    return assert_outputs


def test_normalize_join_key_ignores_only_case_and_trailing_spaces(check):
    expected = {
        "são ": "SÃO",
        " a": " A",
        "a\t": "A\t",
        "straße": "STRASSE",
        "  ": None,
        None: None,
    }
    check(text.normalize_join_key("text"), expected)


def test_trimmed_and_is_not_blank_use_same_whitespace_characters(spark):
    characters = [chr(code) for code in range(0x3100)] + [
        "\N{ZERO WIDTH NO-BREAK SPACE}"
    ]
    df = make_df(spark, "text string", [(character,) for character in characters])
    for is_blank in (text.trimmed("text") == "", ~text.is_not_blank(F.col("text"))):
        assert {row.text for row in df.filter(is_blank).collect()} == set(
            text.WHITE_SPACE
        )


def test_parse_id_accepts_only_ascii_digits(check):
    invalid = ["7.0", "-7", "+7", "7\n", "٧", "9" * 25, ""]
    check(text.parse_id("text"), {" 007 ": 7, **dict.fromkeys(invalid)})


def test_parse_cell_number_accepts_only_plain_decimals(check):
    invalid = ["1e3", "1,5", ".5", "5.", "+1", "1" * 13, "999999999999.9999995", "1\n"]
    valid = {"-0.0000005": Decimal("-0.000001"), "007": 7}
    check(money.parse_cell_number(F.col("text")), {**valid, **dict.fromkeys(invalid)})


def test_parse_cell_date_requires_valid_calendar_date(check):
    invalid = ["2023-02-29", "2024-2-29", "0000-01-01", "2024", None]
    valid = {"\xa02024-02-29 x": date(2024, 2, 29)}
    check(times.parse_cell_date("text"), {**valid, **dict.fromkeys(invalid)})


def test_clock_times_are_classified_as_valid_missing_or_malformed(check):
    valid = {"0:00": 0, " 08:05\t": 485, "23:59": 1439}
    missing = [None, " ", "99:99"]
    malformed = ["24:00", "8:5", "08:30:00", "8 :30"]
    check(
        times.parse_clock_minutes("text"),
        {**valid, **dict.fromkeys(missing + malformed)},
    )
    not_malformed = dict.fromkeys([*valid, *missing], False)
    check(
        times.is_malformed_clock(F.col("text")),
        {**not_malformed, **dict.fromkeys(malformed, True)},
    )


def test_parse_json_timestamp_ignores_dst_gap_in_session_time_zone(check):
    invalid = [
        "2024-03-10 00:30:00",
        "2024-03-10T00:30:00Z",
        "2024-03-10T24:00:00",
        "2024-03-10",
    ]
    valid = {"2024-03-10T00:30:00.25": datetime(2024, 3, 10, 0, 30, 0, 250_000)}
    check(
        json_values.parse_json_timestamp(F.col("text")),
        {**valid, **dict.fromkeys(invalid)},
    )


def test_multiply_and_divide_match_arbitrary_precision_arithmetic(spark):
    rng = Random(1)

    def random_amount(digits: int) -> Decimal:
        return Decimal(rng.randint(-(10**digits), 10**digits) or 1).scaleb(-6)

    pairs = [
        (random_amount(rng.randint(1, 20)), random_amount(rng.randint(1, 16)))
        for _ in range(300)
    ]
    near_ties = [
        ("1004999.999999", "1000000"),
        ("-1.005", "1"),
        ("0.000001", "2.000001"),
    ]
    df = make_df(spark, "a decimal(38,6), b decimal(38,6)", pairs + near_ties)
    a, b = F.col("a"), F.col("b")
    result_df = df.select(
        a,
        b,
        money.multiply_exact(a, b),
        money.divide_and_round(a, b, 2),
        money.divide_and_round(a, b, 6),
    )
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        for a, b, product, quotient_2dp, quotient_6dp in result_df.collect():
            assert product == a * b
            assert quotient_2dp == (a / b).quantize(Decimal("0.01"))
            assert quotient_6dp == (a / b).quantize(Decimal("0.000001"))


def test_add_percent_rounds_only_once(spark):
    df = make_df(
        spark, "net decimal(38,12), vat decimal(18,6)", [("0.000000450451", 11)]
    )
    assert df.select(money.add_percent(df.net, df.vat)).first()[0] == Decimal(
        "0.000001"
    )


def test_wide_decimals_preserve_precision_until_result_overflows(spark):
    rng = Random(4)

    def random_decimal(precision: int, scale: int) -> Decimal:
        bound = 10 ** rng.randint(0, precision)
        return Decimal(f"{rng.randrange(1 - bound, bound)}e-{scale}")

    rows = [(n // 3, random_decimal(37, 12), random_decimal(18, 8)) for n in range(600)]
    rows += [
        (200, "-0.0000005", 1),
        (201, "-1", 1),
        (201, "0.0000005", 1),
        (202, "0.0000005", 1),
    ]
    rows += [(203, "1e22", "9999999999.99999999"), (204, "1e23", "1e9")]
    amounts_df = make_df(
        spark, "sum int, amount decimal(37,12), factor decimal(19,8)", rows
    )
    amounts_df = amounts_df.withColumn("amount", money.to_wide_decimal(F.col("amount")))
    amounts_df = amounts_df.withColumn(
        "amount", money.multiply_wide_decimal(F.col("amount"), F.col("factor"), 8)
    )
    sums_df = amounts_df.groupBy("sum").agg(
        money.sum_wide_decimals(F.col("amount")).alias("amount")
    )
    with localcontext(prec=80, rounding=ROUND_HALF_UP):
        exact_sums = [
            sum(Decimal(a) * Decimal(f) for key, a, f in rows if key == n)
            for n in range(205)
        ]
        expected = [
            round(total, 6) if abs(total) < 10**32 else None for total in exact_sums
        ]
    result_df = sums_df.withColumn(
        "amount", money.round_wide_decimal(F.col("amount"), 6)
    )
    assert values(result_df) == list(enumerate(expected))
