"""Date parsing and formatting. Invalid date strings parse to null instead of raising an error."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat_ws,
    date_format,
    date_from_unix_date,
    floor,
    left,
    lit,
    octet_length,
    replace,
    substring,
    substring_index,
    trunc,
    try_to_date,
    unix_seconds,
    when,
)

from fundtally.functions.columns import ColumnOrName, as_column

# Date, month and run timestamp formats used in reports.
REPORT_DAY_FORMAT = "yyyy-MMM-dd"
MONTH_LABEL_FORMAT = "MM-yyyy"
RUN_STAMP_FORMAT = "%Y_%m_%d_%H%M%S"
RUN_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"

_MONTH_NAMES = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def parse_year_first(text: ColumnOrName) -> Column:
    """Parse a date such as ``2024-01-05`` or ``2024-1-5``."""
    text = as_column(text)
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"), text.try_cast("date"))


def parse_month_first(text: ColumnOrName) -> Column:
    """Parse a month-first date such as ``01/05/2024`` or ``1/5/2024`` (January 5)."""
    text = as_column(text)
    year = substring_index(text, "/", -1)
    month_and_day = substring_index(text, "/", 2)
    year_first = concat_ws("-", year, replace(month_and_day, lit("/"), lit("-")))
    return when(
        text.rlike(r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"), year_first.try_cast("date")
    )


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first of the month, for use as a year-month key."""
    return trunc(day, "month")


def month_index(day: ColumnOrName) -> Column:
    """Return an index in which consecutive months differ by one, even across year boundaries."""
    return F.year(day) * 12 + F.month(day)


def month_label(day: ColumnOrName) -> Column:
    """Format a date as a month label, e.g. ``02-2024``."""
    return date_format(day, MONTH_LABEL_FORMAT)


def format_report_day(day: ColumnOrName) -> Column:
    """Format a date for reports, e.g. ``2024-Feb-05``."""
    return date_format(day, REPORT_DAY_FORMAT)


def parse_report_day(text: ColumnOrName) -> Column:
    """Parse a date string produced by ``format_report_day``."""
    return try_to_date(text, REPORT_DAY_FORMAT)


def report_day_order(text: ColumnOrName) -> Column:
    """Return a chronological sort key for ``format_report_day`` output. Cheaper than parsing."""
    year = left(text, octet_length(text) - len("-MMM-dd")).try_cast("long")
    month = array_position(lit(_MONTH_NAMES), substring(text, -6, 3))
    return year * 10_000 + month * 100 + substring(text, -2, 2).try_cast("long")


def utc_day(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(instant) / 86_400).cast("int"))


def format_run_stamp(run_time: datetime) -> str:
    """Format the run time for folder and report names, e.g. ``2025_06_01_080000``."""
    return run_time.strftime(RUN_STAMP_FORMAT)


def format_run_time(run_time: datetime) -> str:
    """Format the run time for ``last_updated``, e.g. ``2025-06-01 08:00:00``."""
    return run_time.strftime(RUN_TIME_FORMAT)
