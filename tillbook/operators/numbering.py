"""Document numbers: a prefix, a period, and a counter that starts at 1 in each period."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import null_to_zero
from tillbook.operators.frames import lookup_join

# The substring shared by the period formats of all series.
_MONTH_FORMAT = "yyMM"


@dataclass(frozen=True)
class NumberSeries:
    """A document number series. ``period_format`` is a Spark date pattern."""

    prefix: str
    period_format: str
    width: int

    def period(self, date_col: Column | str) -> Column:
        """Format a date as a period of this series."""
        return F.date_format(date_col, self.period_format)

    def number(self, period: Column | str, counter: Column) -> Column:
        """Format the full document number. Counters longer than ``width`` are not truncated."""
        return F.format_string(f"{self.prefix}%s%0{self.width}d", period, counter)

    def parse(self, number: Column) -> Column:
        """Parse a document number into a struct of ``prefix``, ``period`` and ``counter``.

        Returns null for numbers outside this series, including manually edited ones such as those
        with a suffix.
        """
        period_start = len(self.prefix) + 1
        period_length = len(self.period_format)
        pattern = rf"\A{self.prefix}[0-9]{{{period_length}}}[0-9]{{1,12}}\z"
        parts = F.struct(
            F.lit(self.prefix).alias("prefix"),
            number.substr(period_start, period_length).alias("period"),
            number.substr(period_start + period_length, 12)
            .try_cast("bigint")
            .alias("counter"),
        )
        return F.when(number.rlike(pattern), parts)


# The accounting system's series. An invoice reuses the number of its goods delivery.
SALES_ORDERS = NumberSeries("TRSO", "yyMMdd", 4)
DELIVERY_ORDERS = NumberSeries("TRDO", "yyMM", 7)
SALES_DELIVERIES = NumberSeries("TR", "yyyyMM", 7)
PURCHASE_ORDERS = NumberSeries("TRPO", "yyMM", 7)
TRANSFERS = NumberSeries("TRPT", "yyMM", 7)
TRANSFER_DELIVERIES = NumberSeries("TRGDV", "yyMM", 4)

ALL_SERIES = (
    SALES_ORDERS,
    DELIVERY_ORDERS,
    SALES_DELIVERIES,
    PURCHASE_ORDERS,
    TRANSFERS,
    TRANSFER_DELIVERIES,
)


def get_series_counters(headers: DataFrame, *series: NumberSeries) -> DataFrame:
    """Return ``n_documents`` and ``last_counter`` per ``prefix`` and ``period`` in ``headers``."""
    parts = F.coalesce(*(s.parse(F.col("trans_num")) for s in series))
    parsed_numbers = headers.select(F.inline(F.array(parts))).filter(
        F.isnotnull("prefix")
    )
    return parsed_numbers.groupBy("prefix", "period").agg(
        F.count("*").alias("n_documents"), F.max("counter").alias("last_counter")
    )


def last_document_numbers(headers: DataFrame) -> DataFrame:
    """Return the last counter and the ``next_number`` for each series and period."""
    next_numbers = (
        F.when(
            F.col("prefix") == series.prefix,
            series.number("period", F.col("last_counter") + 1),
        )
        for series in ALL_SERIES
    )
    return get_series_counters(headers, *ALL_SERIES).withColumn(
        "next_number", F.coalesce(*next_numbers)
    )


def assign_document_numbers(
    documents: DataFrame,
    headers: DataFrame,
    series: NumberSeries,
    date_col: Column,
    offset: Column,
    output_col: str,
) -> DataFrame:
    """Add a document number whose counter is the period's last in ``headers`` plus ``offset``."""
    last_counters = get_series_counters(headers, series).select(
        "period", "last_counter"
    )
    joined = lookup_join(
        documents.withColumn("period", series.period(date_col)), last_counters, "period"
    )
    number = series.number("period", null_to_zero("last_counter") + offset)
    return joined.withColumn(output_col, number).drop("period", "last_counter")


def get_counters_by_month(headers: DataFrame, *series: NumberSeries) -> DataFrame:
    """Return a ``last_counters`` map per ``month`` (yyMM), keyed by prefix plus period."""
    month_offsets = (
        F.when(F.col("prefix") == s.prefix, s.period_format.index(_MONTH_FORMAT))
        for s in series
    )
    month = F.substr(
        "period", F.coalesce(*month_offsets) + 1, F.lit(len(_MONTH_FORMAT))
    ).alias("month")
    entries = F.collect_list(F.struct(F.concat("prefix", "period"), "last_counter"))
    grouped_by_month = get_series_counters(headers, *series).groupBy(month)
    return grouped_by_month.agg(F.map_from_entries(entries).alias("last_counters"))


def format_month(date_col: Column | str) -> Column:
    """Format a date as yyMM, the month format shared by all series."""
    return F.date_format(date_col, _MONTH_FORMAT)


def number_month() -> Column:
    """Extract the month from ``trans_num``, ignoring the date; ``none`` if no series matches."""
    prefix_pattern = "|".join(
        s.prefix + "[0-9]" * s.period_format.index(_MONTH_FORMAT) for s in ALL_SERIES
    )
    month = F.regexp_extract(
        "trans_num", rf"\A(?:{prefix_pattern})([0-9]{{{len(_MONTH_FORMAT)}}})", 1
    )
    return F.when(month != "", month).otherwise("none")
