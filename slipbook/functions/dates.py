"""Reporting calendar helpers, date parsing and date formatting."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full-match patterns for the billing month formats yyyy-MM and MM/yyyy.
YEAR_MONTH_PATTERN = r"\A([0-9]{4})-(0[1-9]|1[0-2])\z"
MONTH_YEAR_PATTERN = r"\A(0[1-9]|1[0-2])/([0-9]{4})\z"

WEEKLY_RUN_HOUR = 6
EARLIEST_BILLING_MONTH = date(1900, 1, 1)
VALID_DATE_RANGE = (date(2000, 1, 1), date(2099, 12, 31))


def format_date(date_col: Column | str) -> Column:
    """Format a date as dd/MM/yyyy."""
    return F.date_format(date_col, "dd/MM/yyyy")


def parse_billing_month(text: Column) -> Column:
    """Parse yyyy-MM or MM/yyyy to the first day of the month, or null if invalid."""
    month = F.when(
        text.rlike(YEAR_MONTH_PATTERN),
        F.make_date(text.substr(1, 4), text.substr(6, 2), F.lit(1)),
    ).when(
        text.rlike(MONTH_YEAR_PATTERN),
        F.make_date(text.substr(4, 4), text.substr(1, 2), F.lit(1)),
    )
    return F.when(month >= EARLIEST_BILLING_MONTH, month)


def month_index(date_col: Column | str) -> Column:
    """Return an index that increases by one per month, including across year boundaries."""
    return F.year(date_col) * 12 + F.month(date_col)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A plain literal would be shifted by the session time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month containing `day`, shifted by `month_offset` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def month_starts(after: date, until: date) -> list[date]:
    """Return the month start dates between `after` (exclusive) and `until` (inclusive).

    They are used as monthly period boundaries, so at least two are required.
    """
    num_months = (until.year - after.year) * 12 + until.month - after.month
    if num_months < 2:
        raise ValueError(
            f"there are fewer than two month starts after {after} until {until}"
        )
    return [month_start(after, offset) for offset in range(1, num_months + 1)]


def week_start(day: date, week_offset: int = 0) -> date:
    """Return the Monday of the week containing `day`, shifted by `week_offset` weeks."""
    return day + timedelta(days=-day.weekday(), weeks=week_offset)


def latest_weekly_run(timestamp: datetime) -> datetime:
    """Return the latest weekly run time (Monday 06:00) at or before `timestamp`."""
    day = (timestamp - timedelta(hours=WEEKLY_RUN_HOUR)).date()
    return datetime.combine(week_start(day), time(WEEKLY_RUN_HOUR))
