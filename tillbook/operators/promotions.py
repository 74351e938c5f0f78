"""Parse promotion campaign forms and build their records for the point-of-sale (POS) service."""

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.json_values import to_json_number, to_json_object
from tillbook.functions.money import MONEY_TYPE, parse_cell_number
from tillbook.functions.rules import literal_columns, first_matching_label
from tillbook.functions.text import split_comma_separated, null_to_empty, trimmed
from tillbook.functions.times import ENGLISH_DAY_NAMES, LOCAL_DAY_NAMES, parse_cell_date
from tillbook.operators import forms
from tillbook.operators.forms import ACCEPTED, PROMOTION
from tillbook.operators.frames import with_columns_no_pushdown, lookup_join

# Schema covering the fields of all promotion types.
RECORD_SCHEMA = f"""
    promotion_title string, description string, promotion_type string, condition string,
    item string, quantity {MONEY_TYPE}, amount {MONEY_TYPE}, discount_type string,
    reward_type string, reward_source string, reward_sku string, reward_item string,
    reward_quantity int, minimum_order int,
    visibility array<string>, outlet_visibility array<string>, start_date string, end_date string,
    valid_weekdays array<string>, range_time array<struct<start string, end string>>,
    priority int, allow_multiply string
"""


def parse_campaigns(sheets: DataFrame, run_date: date) -> DataFrame:
    """Parse each promotion form into one campaign row, with list fields as arrays and a ``verdict``.

    ``priority`` decreases over the month so that the newest campaign takes precedence at the POS.
    """
    dates = split_comma_separated("dates")
    first_date = F.get(dates, 0)
    local_to_english = F.map_from_arrays(
        F.lit([name.upper() for name in LOCAL_DAY_NAMES]),
        F.lit(list(ENGLISH_DAY_NAMES)),
    )
    weekdays = F.transform(
        split_comma_separated("weekdays"),
        lambda weekday: F.try_element_at(local_to_english, F.upper(weekday)),
    )
    time_ranges = F.filter(
        split_comma_separated("time_ranges"),
        lambda piece: F.size(F.split(piece, "-")) == 2,
    )
    parsed_columns = {
        "start_date": parse_cell_date(first_date),
        "end_date": parse_cell_date(F.coalesce(F.get(dates, 1), first_date)),
        "weekdays": F.when(F.forall(weekdays, F.isnotnull), weekdays),
    }
    error_conditions = {
        "bad_date": F.isnull("start_date") | F.isnull("end_date"),
        "bad_weekday": F.isnull("weekdays"),
    }
    return with_columns_no_pushdown(
        forms.parse_form_headers(sheets, PROMOTION), parsed_columns
    ).select(
        "file_name",
        F.concat_ws(" ", null_to_empty("name"), null_to_empty("description")).alias(
            "description"
        ),
        "trigger_sku",
        "start_date",
        "end_date",
        split_comma_separated("outlets").alias("outlets"),
        "weekdays",
        F.transform(time_ranges, _parse_time_range).alias("time_ranges"),
        F.lit(monthrange(run_date.year, run_date.month)[1] + 1 - run_date.day).alias(
            "priority"
        ),
        first_matching_label(error_conditions, ACCEPTED).alias("verdict"),
    )


def build_campaign_rejections(sheets: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the header row that caused each campaign's rejection."""
    fields_by_error = {"bad_date": ["dates"], "bad_weekday": ["weekdays"]}
    return forms.get_invalid_header_rows(sheets, campaigns, PROMOTION, fields_by_error)


def build_promotions(
    sheets: DataFrame,
    campaigns: DataFrame,
    run_date: date,
    title_prefix: str | None = None,
) -> DataFrame:
    """Build one promotion per line with a SKU in each accepted campaign, with the campaign's columns.

    Without a trigger SKU, the line's SKU gets a special price. With one, buying the trigger
    product gives one unit of the line's SKU at that price. Fields that belong only to the other
    promotion type are null.
    """
    lines = forms.parse_form_lines(sheets, PROMOTION).filter(F.isnotnull("sku"))
    has_trigger = F.isnotnull("trigger_sku")
    buy_get_fields = {
        "reward_type": "specific_amount",
        "reward_source": "product",
        "reward_sku": F.col("sku"),
        "reward_item": F.col("sku"),
        "reward_quantity": 1,
        "minimum_order": 1,
    }
    fields = {
        "promotion_title": F.concat_ws(
            "-", F.lit(title_prefix or f"{run_date:%m%d}"), "sku"
        ),
        "promotion_type": F.when(has_trigger, "buy_get").otherwise("product"),
        "item": F.coalesce("trigger_sku", "sku"),
        "quantity": F.when(has_trigger, 1).otherwise(parse_cell_number(F.col("qty"))),
        "amount": parse_cell_number(F.col("price")),
        "discount_type": F.when(~has_trigger, "specific_amount"),
        **{name: F.when(has_trigger, value) for name, value in buy_get_fields.items()},
    }
    campaign_lines = lookup_join(
        lines, forms.filter_accepted(campaigns), "file_name", "inner"
    )
    return campaign_lines.withColumns(fields).drop("cells", *PROMOTION.line_fields)


def select_special_price_promotions(promotions: DataFrame) -> DataFrame:
    """Select the promotions that set a special price for a product."""
    return promotions.filter(F.isnull("trigger_sku"))


def select_buy_get_promotions(promotions: DataFrame) -> DataFrame:
    """Select the promotions that require a trigger product in the basket."""
    return promotions.filter(F.isnotnull("trigger_sku"))


def build_promotion_record() -> Column:
    """Build the JSON record for a ``build_promotions`` row. Weekdays are sent only with time ranges."""
    is_flash_sale = F.size("time_ranges") > 0
    return to_json_object(
        "promotion_title",
        "description",
        "promotion_type",
        "item",
        *(to_json_number(F.col(name)).alias(name) for name in ("quantity", "amount")),
        "discount_type",
        "reward_type",
        "reward_source",
        "reward_sku",
        "reward_item",
        "reward_quantity",
        "minimum_order",
        F.col("outlets").alias("outlet_visibility"),
        *(
            F.date_format(name, "MM/dd/yyyy").alias(name)
            for name in ("start_date", "end_date")
        ),
        F.when(is_flash_sale, F.col("weekdays")).alias("valid_weekdays"),
        F.when(is_flash_sale, F.col("time_ranges")).alias("range_time"),
        "priority",
        *literal_columns(
            condition="product", visibility=["pos"], allow_multiply="true"
        ),
    )


def _parse_time_range(piece: Column) -> Column:
    start, end = (trimmed(F.substring_index(piece, "-", side)) for side in (1, -1))
    return F.struct(start.alias("start"), end.alias("end"))
