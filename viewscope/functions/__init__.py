"""Column expressions shared by the jobs."""

from viewscope.functions.calendar import (
    DAY_NAMES,
    day_name,
    day_no_of,
    day_type,
    is_weekend,
    parse_utc,
    utc_date,
    utc_day_no,
    utc_hour,
    utc_weekday,
)
from viewscope.functions.keys import UNKNOWN_GAME, blank_to_null, name_or_unknown, non_empty, normalize_key
from viewscope.functions.labels import count_label, hour_label, signed_pct_label
from viewscope.functions.text import bool_text, python_list, whole_number

__all__ = [
    "DAY_NAMES", "UNKNOWN_GAME", "blank_to_null", "bool_text", "count_label", "day_name",
    "day_no_of", "day_type", "hour_label", "is_weekend", "name_or_unknown", "non_empty",
    "normalize_key", "parse_utc", "python_list", "signed_pct_label", "utc_date", "utc_day_no",
    "utc_hour", "utc_weekday", "whole_number",
]
