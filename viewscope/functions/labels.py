"""Display labels for report values.

``format_number`` rounds halves to even on the exact binary value,
which is how Python formats floats, so labels read like '1,235'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_label(value) -> Column:
    """A whole number with thousands separators, such as '1,235'; null stays null."""
    value = _col(value)
    return F.when(value.isNotNull(), F.format_number(value, 0))


def signed_pct_label(value, decimals: int = 1) -> Column:
    """A percentage with a sign always, such as '+25.0%' or '-11.7%'."""
    value = _col(value)
    digits = F.regexp_replace(F.format_number(value, decimals), ",", "")
    signed = F.when(digits.startswith("-"), digits).otherwise(F.concat(F.lit("+"), digits))
    return F.when(value.isNotNull(), F.concat(signed, F.lit("%")))


def hour_label(hour) -> Column:
    """'7:00' for hour 7."""
    hour = _col(hour)
    return F.when(hour.isNotNull(), F.format_string("%d:00", hour))
