"""UTC calendar expressions.

Hours, weekdays and dates are derived from epoch seconds, so the
results are those of UTC whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO 8601 calendar date and time: 'T' or one space between, whole
# seconds with an optional fraction, then 'Z', a +hh:mm / -hh:mm offset,
# or nothing (read as UTC).
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

# English day names, Monday first (day_no 1 to 7).
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKEND_DAYS = ["Saturday", "Sunday"]

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc(text) -> Column:
    """ISO 8601 text to a UTC instant; null for anything else.

    Each row is judged on its own: a time alone, an impossible date,
    words, '' and null all give null.  Text without an offset is UTC.
    """
    text = _col(text)
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATETIME), zoned.try_cast("timestamp"))


def utc_hour(ts) -> Column:
    """Hour of day 0 to 23 in UTC."""
    seconds = F.unix_seconds(_col(ts))
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_day_no(ts) -> Column:
    """Day of week in UTC, Monday = 1 to Sunday = 7."""
    days = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY)
    # 1970-01-01 was a Thursday (day_no 4).
    return (F.pmod(days + 3, F.lit(7)) + 1).cast("int")


def day_name(day_no) -> Column:
    """English day name for a day_no 1 to 7; null stays null.

    ``get`` is used rather than ``element_at``: on a constant array the
    latter returns the last element for a null index.
    """
    day_no = _col(day_no)
    return F.when(day_no.isNotNull(), F.get(F.array(*[F.lit(d) for d in DAY_NAMES]), day_no - 1))


def day_no_of(weekday) -> Column:
    """day_no 1 to 7 for an English day name."""
    return F.array_position(F.array(*[F.lit(d) for d in DAY_NAMES]), _col(weekday)).cast("int")


def utc_weekday(ts) -> Column:
    """English name of the UTC weekday."""
    return day_name(utc_day_no(ts))


def is_weekend(weekday) -> Column:
    """Saturday or Sunday; false for null."""
    return F.coalesce(_col(weekday).isin(*WEEKEND_DAYS), F.lit(False))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    days = F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def day_type(flag) -> Column:
    """'Weekend' or 'Weekday' for a weekend flag; null stays null."""
    flag = _col(flag)
    return F.when(flag, F.lit("Weekend")).when(~flag, F.lit("Weekday"))
