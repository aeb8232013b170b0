"""Calendar periods and their labels. Column arguments are passed by name."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, date_format, lit, lpad, quarter, trunc


def month_start(date_col: str | Column) -> Column:
    """Truncate the date to the first day of its month."""
    return trunc(date_col, "month")


def year_month(date_col: str) -> Column:
    """Format the month as a sortable string, such as ``2024-03``."""
    return date_format(date_col, "yyyy-MM")


def month_label(date_col: str) -> Column:
    """Format the month as a report label, such as ``Mar '24``."""
    return date_format(date_col, "MMM ''yy")


def month_number(date_col: str) -> str:
    """Return a SQL expression for the month as a ``yyyyMM`` integer, such as 202503."""
    return f"100 * year({date_col}) + month({date_col})"


def quarter_label(date_col: str) -> Column:
    """Format the calendar quarter as a report label, such as ``Q2'23``."""
    year = lpad((F.year(date_col) % 100).cast("string"), 2, "0")
    return concat(lit("Q"), quarter(date_col), lit("'"), year)


def quarter_number(date_col: str) -> Column:
    """Return a sequential index that increases by one each calendar quarter."""
    return F.year(date_col) * 4 + quarter(date_col)


def parse_quarter_label(label: str) -> int:
    """Parse a label like ``Q2'23`` into a :func:`quarter_number`, assuming years 2000-2099."""
    match = re.fullmatch(r"Q([1-4])'(\d\d)", label)
    if not match:
        raise ValueError(f"{label!r} is not a quarter label like Q2'23")
    return (2000 + int(match[2])) * 4 + int(match[1])


def subtract_months(day: dt.date, months: int) -> dt.date:
    """Subtract calendar months from a date, clamping to the last day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 - months, 12)
    return dt.date(
        year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1])
    )


def quarter_start(day: dt.date) -> dt.date:
    """Return the first day of the calendar quarter containing ``day``."""
    return dt.date(day.year, day.month - (day.month - 1) % 3, 1)
