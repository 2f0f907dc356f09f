"""Date expressions for the reporting calendar: weekly uploads, months and fiscal quarters."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_sub,
    datediff,
    lit,
    month,
    next_day,
    quarter,
    sequence,
    trunc,
    year,
)

DAYS_BETWEEN_UPLOADS = 7
UPLOAD_WEEKDAY = "Thu"
FISCAL_YEAR_END_MONTH = 1


def align_to_weekday(date: Column | str, weekday: str = UPLOAD_WEEKDAY) -> Column:
    """Return the first ``weekday`` on or after ``date``."""
    return next_day(date_sub(date, 1), weekday)


def weekly_offsets(start: Column | str, end: Column | str) -> Column:
    """Return weekly upload offsets in days (0, 7, ...) from ``start`` to ``end`` (exclusive)."""
    return sequence(lit(0), datediff(end, start) - 1, lit(DAYS_BETWEEN_UPLOADS))


def month_start(date: Column | str) -> Column:
    """Return the first day of the calendar month."""
    return trunc(date, "month")


def fiscal_quarter_start(
    date: Column | str, year_end_month: int = FISCAL_YEAR_END_MONTH
) -> Column:
    """Return the fiscal quarter's first day: by default 1 February, May, August or November."""
    return add_months(
        trunc(add_months(date, -year_end_month), "quarter"), year_end_month
    )


def fiscal_quarter(
    date: Column | str, year_end_month: int = FISCAL_YEAR_END_MONTH
) -> Column:
    """Return the fiscal quarter number, from 1 to 4."""
    return quarter(add_months(date, -year_end_month))


def fiscal_year(
    date: Column | str, year_end_month: int = FISCAL_YEAR_END_MONTH
) -> Column:
    """Return the calendar year in which the fiscal year ends."""
    return year(add_months(date, -year_end_month)) + 1


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
