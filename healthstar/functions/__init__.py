"""Column expressions (``Column -> Column``) used across the operators."""

from healthstar.functions.dates import (
    DAY_FIRST_FORMATS,
    MONTH_FIRST_FORMATS,
    day_month_readings,
    is_ambiguous_slash_date,
    is_slash_date,
    key_time,
    landing_key_for,
    month_label,
    parse_mixed_dates,
    valid_date,
)
from healthstar.functions.draws import hash_order, uniform
from healthstar.functions.numeric import (
    clamp_min,
    coerce_int,
    round_half_up_ratio,
    strip_whitespace,
)
from healthstar.functions.text import (
    normalize_zipcode,
    null_na_tokens,
    replace_sentinels,
    rtrim_length,
    title_case,
)

__all__ = [
    "DAY_FIRST_FORMATS",
    "MONTH_FIRST_FORMATS",
    "clamp_min",
    "coerce_int",
    "day_month_readings",
    "hash_order",
    "is_ambiguous_slash_date",
    "is_slash_date",
    "key_time",
    "landing_key_for",
    "month_label",
    "normalize_zipcode",
    "null_na_tokens",
    "parse_mixed_dates",
    "replace_sentinels",
    "round_half_up_ratio",
    "rtrim_length",
    "strip_whitespace",
    "title_case",
    "uniform",
    "valid_date",
]
