"""Date and time helpers. Times are store-local and timezone-naive."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import WHITESPACE_PATTERN

ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
MINUTES_PER_DAY = 1440

# Day names starting on Monday, as staff enter them and as the point-of-sale service expects them.
LOCAL_DAY_NAMES = ("Senin", "Selasa", "Rabu", "Kamis", "Jumat", "Sabtu", "Minggu")
ENGLISH_DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

_CLOCK_TIME_PATTERN = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"

# Sentinel the time clock exports for a missing punch.
_MISSING_PUNCH = "99:99"


def parse_cell_date(text: Column | str) -> Column:
    """Parse a yyyy-MM-dd prefix, ignoring leading whitespace; null if missing or invalid."""
    return _extract_or_null(
        text, rf"\A{WHITESPACE_PATTERN}*+({ISO_DATE_PATTERN})"
    ).try_cast("date")


def parse_clock_minutes(text: Column | str) -> Column:
    """Parse H:MM or HH:MM, ignoring outer whitespace, as minutes since midnight; null if invalid."""
    time_text = _extract_or_null(
        text,
        rf"\A{WHITESPACE_PATTERN}*+({_CLOCK_TIME_PATTERN}){WHITESPACE_PATTERN}*+\z",
    )
    hours, minutes = (
        F.substring_index(time_text, ":", index).cast("int") for index in (1, -1)
    )
    return hours * 60 + minutes


def is_malformed_clock(text: Column) -> Column:
    """Check whether the text is not a valid time, null, blank or the missing-punch sentinel."""
    is_valid = text.rlike(
        rf"\A{WHITESPACE_PATTERN}*+(?:{_CLOCK_TIME_PATTERN}|{_MISSING_PUNCH})?{WHITESPACE_PATTERN}*+\z"
    )
    return is_valid.eqNullSafe(False)


def format_clock_minutes(minutes: Column) -> Column:
    """Format minutes since midnight as HH:MM."""
    formatted = F.format_string("%02d:%02d", F.floor(minutes / 60), minutes % 60)
    return F.when(minutes.isNotNull(), formatted)


def day_name(day: Column | str, day_names: tuple[str, ...]) -> Column:
    """Look up the date's weekday in ``day_names``, which must start on Monday."""
    return F.get(F.lit(list(day_names)), F.weekday(day))


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def list_month_starts(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month that overlaps an inclusive date range."""
    start_month, end_month = (
        12 * day.year + day.month - 1 for day in (start_date, end_date)
    )
    return [
        date(month // 12, month % 12 + 1, 1)
        for month in range(start_month, end_month + 1)
    ]


def is_in_date_range(
    day: Column,
    start_date: date | None,
    end_date: date | None,
    dates: Collection[date] | None = None,
) -> Column:
    """Check that ``day`` is in an inclusive, optionally unbounded range and, if given, in ``dates``."""
    condition = F.lit(dates is None)
    if dates:
        # Parquet predicate pushdown works on a timestamp range, but not on a set of derived dates.
        condition = day.isin(*map(calendar_day, dates)) & is_in_date_range(
            day, min(dates), max(dates)
        )
    if start_date is not None:
        condition &= day >= calendar_day(start_date)
    if end_date is not None:
        condition &= day <= calendar_day(end_date)
    return condition


def calendar_day(day: date) -> Column:
    """Build a date literal. ``lit`` rejects years before 1000 and shifts ten days of October 1582."""
    return F.lit(str(day)).cast("date")


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the system and session time zones."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def _extract_or_null(text: Column | str, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
