"""Aggregate sales for each special-price promotion.

A campaign is active over time intervals: one from its start date to its end date, or several per
day for a flash sale. A SKU's sales at an outlet during an interval equal its running total at the
end minus its running total before the start. Interval boundaries are therefore unioned with the
sales and sorted by time, which avoids a range join between promotions and sales.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import null_to_zero, total
from tillbook.functions.text import normalize_join_key
from tillbook.functions.times import (
    ENGLISH_DAY_NAMES,
    MINUTES_PER_DAY,
    parse_clock_minutes,
    day_name,
)
from tillbook.operators import forms
from tillbook.operators.frames import lookup_join, union_by_name
from tillbook.operators.ordering import accumulate, apply_with_skew_handling
from tillbook.operators.sales import is_paid, add_sales_keys
from tillbook.sources.scratch import materialize

_SKU_STORE_KEY = ("sku_key", "store_key")
_OFFER_KEY = ("file_name", "sku_key")
_SALES_METRICS = ("n_lines", "qty", "gross_total")


def aggregate_promotion_sales(
    special_prices: DataFrame, campaigns: DataFrame, order_lines: DataFrame
) -> DataFrame:
    """Compute each special price's line count, quantity and revenue for its outlets, dates and hours.

    A sale counts once per promotion, even if the promotion's time ranges overlap, but may count
    towards several promotions. ``special_prices`` and ``campaigns`` are read more than once and
    should be cheap to read.
    """
    promotions = special_prices.select(
        "file_name", "row_no", normalize_join_key("item").alias("sku_key")
    )
    sales_by_minute = materialize(_aggregate_sales_by_minute(order_lines, promotions))
    compute_running_totals = partial(
        accumulate,
        keys=_SKU_STORE_KEY,
        order=["minute", F.asc_nulls_first("file_name")],
        folds=dict.fromkeys(_SALES_METRICS, F.sum),
    )
    boundaries = _build_offer_boundaries(
        promotions.select(*_OFFER_KEY).distinct(), campaigns, sales_by_minute
    )
    offer_sales = (
        apply_with_skew_handling(
            compute_running_totals,
            [union_by_name(sales_by_minute, materialize(boundaries))],
            _SKU_STORE_KEY,
        )
        .filter(F.isnotnull("sign"))
        .groupBy(*_OFFER_KEY)
        .agg(
            *(F.sum(F.col("sign") * F.col(name)).alias(name) for name in _SALES_METRICS)
        )
    )
    metrics = (null_to_zero(name).alias(name) for name in _SALES_METRICS)
    return lookup_join(promotions, offer_sales, _OFFER_KEY).select(
        "file_name", "row_no", *metrics
    )


def _aggregate_sales_by_minute(
    order_lines: DataFrame, promotions: DataFrame
) -> DataFrame:
    paid_lines = add_sales_keys(order_lines.filter(is_paid(F.col("base_price"))))
    minute = _epoch_minute(
        F.col("sales_date"), F.hour("order_date") * 60 + F.minute("order_date")
    )
    return (
        lookup_join(
            paid_lines, promotions.select("sku_key").distinct(), "sku_key", "inner"
        )
        .groupBy(*_SKU_STORE_KEY, "sales_date", minute.alias("minute"))
        .agg(
            F.count("*").alias("n_lines"),
            total("quantity").alias("qty"),
            total("subtotal_detail").alias("gross_total"),
        )
    )


def _build_offer_boundaries(
    offers: DataFrame, campaigns: DataFrame, sales_by_minute: DataFrame
) -> DataFrame:
    """Return each boundary's ``minute`` and ``sign`` per campaign, SKU and outlet that sold the SKU."""
    campaigns = forms.filter_accepted(campaigns).filter(
        F.col("start_date") <= F.col("end_date")
    )
    # Outlet names are already trimmed and non-empty, so uppercasing them gives the join key.
    store_keys = F.array_distinct(F.transform("outlets", lambda name: F.upper(name)))
    outlets = campaigns.select("file_name", F.explode(store_keys).alias("store_key"))
    outlet_offers = lookup_join(offers, outlets, "file_name", "inner")
    offers_with_sales = lookup_join(
        outlet_offers,
        sales_by_minute.select(*_SKU_STORE_KEY).distinct(),
        _SKU_STORE_KEY,
        "left_semi",
    )

    # Safe to collect to the driver: the number of distinct dates is small regardless of sales volume.
    (sales_dates_json,) = sales_by_minute.agg(
        F.to_json(F.collect_set("sales_date"))
    ).first()
    sales_dates = F.from_json(F.lit(sales_dates_json), "array<date>")
    date_range_boundaries = F.array(
        _boundary_struct(_epoch_minute(F.col("start_date"), F.lit(-1)), F.lit(-1)),
        _boundary_struct(
            _epoch_minute(F.col("end_date"), F.lit(MINUTES_PER_DAY - 1)), F.lit(1)
        ),
    )
    boundaries = F.when(F.size("time_ranges") == 0, date_range_boundaries).otherwise(
        _flash_sale_boundaries(sales_dates)
    )
    schedules = campaigns.withColumn("hours", _valid_time_ranges()).withColumn(
        "daily", _daily_boundaries()
    )
    return lookup_join(
        offers_with_sales,
        schedules.select("file_name", F.inline(boundaries)),
        "file_name",
        "inner",
    )


def _valid_time_ranges() -> Column:
    """Convert the campaign's time ranges to minutes, dropping unparseable or reversed ranges."""

    def to_minutes(interval: Column) -> Column:
        return F.struct(
            *(
                parse_clock_minutes(interval[field]).alias(field)
                for field in ("start", "end")
            )
        )

    intervals = F.transform("time_ranges", to_minutes)
    return F.filter(intervals, lambda interval: interval["start"] <= interval["end"])


def _daily_boundaries() -> Column:
    """Return the daily start and end boundaries of ``hours``, merging overlapping intervals."""

    def is_inside_interval(boundary: Column) -> Column:
        minute = boundary["minute"]
        return F.exists(
            "hours",
            lambda interval: (interval["start"] <= minute) & (minute < interval["end"]),
        )

    starts = F.transform(
        "hours", lambda interval: _boundary_struct(interval["start"] - 1, F.lit(-1))
    )
    ends = F.transform(
        "hours", lambda interval: _boundary_struct(interval["end"], F.lit(1))
    )
    return F.filter(
        F.array_union(starts, ends), lambda boundary: ~is_inside_interval(boundary)
    )


def _flash_sale_boundaries(sales_dates: Column) -> Column:
    """Repeat the ``daily`` boundaries for each sales date matching the campaign's dates and weekdays."""

    def is_active_on(day: Column) -> Column:
        matches_weekday = F.array_contains("weekdays", day_name(day, ENGLISH_DAY_NAMES))
        in_date_range = day.between(F.col("start_date"), F.col("end_date"))
        return in_date_range & ((F.size("weekdays") == 0) | matches_weekday)

    def build_day_boundaries(day: Column) -> Column:
        return F.transform(
            "daily",
            lambda boundary: _boundary_struct(
                _epoch_minute(day, boundary["minute"]), boundary["sign"]
            ),
        )

    return F.flatten(
        F.transform(F.filter(sales_dates, is_active_on), build_day_boundaries)
    )


def _boundary_struct(minute: Column, sign: Column) -> Column:
    """Build a boundary whose ``sign`` adds or subtracts the running total at ``minute``, inclusive."""
    return F.struct(minute.alias("minute"), sign.alias("sign"))


def _epoch_minute(day: Column, minute_of_day: Column) -> Column:
    return F.unix_date(day).cast("bigint") * MINUTES_PER_DAY + minute_of_day
